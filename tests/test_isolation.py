"""Tests for extracting from a source that rejects some IDs, using a fake server."""

import json
import os
from dataclasses import dataclass

from tallyhouse.plans import extract, isolation
from tallyhouse.session import register_pickle_by_value
from tallyhouse.sources.api import ApiResponse, Source
from tallyhouse.sources.servers import LiveServers
from tests.building import collect_sorted
from tests.test_extract import AS_OF, IDS

register_pickle_by_value(__name__)

UNITS = [f"u{i:03d}" for i in range(250)]


@dataclass
class FailingSource(Source):
    """Fake source that logs every request and returns 409 for ``bad`` units, 503 for ``down``."""

    log: str
    bad: frozenset
    down: frozenset = frozenset()

    def exchange(self, path: str) -> ApiResponse:
        base_path, *units = path.split("&orgUnit=")
        with open(self.log, "a") as log_file:
            log_file.write("x")
        if self.bad.intersection(units):
            return ApiResponse(409)
        if self.down.intersection(units):
            return ApiResponse(503)
        values = [
            {"orgUnit": unit, "period": base_path[-6:], "value": "1"} for unit in units
        ]
        return ApiResponse(200, json.dumps({"dataValues": values}))


def test_isolates_bad_ids_in_few_requests_without_bisecting_outages_or_duplicating_rows(
    spark, store, tmp_path
):
    bad_ids = frozenset(["u000", "u001", "u077", "u149"])
    log_path = str(tmp_path / "log")
    ids_df = spark.createDataFrame(
        [(1, unit) for unit in UNITS], "server_id long, source_id string"
    )

    def run_extract(
        window: str, unavailable_ids: frozenset = frozenset()
    ) -> list[tuple]:
        pull = extract.Pull(
            store,
            LiveServers({1: FailingSource(log_path, bad_ids, unavailable_ids)}, IDS, 2),
            "today",
        )
        failures_df = isolation.isolate_refused_ids(
            pull, ids_df, "F-CDRR", window, AS_OF
        )
        assert store.read(isolation.VALUE_REQUESTS).count() == os.path.getsize(log_path)
        return collect_sorted(failures_df, "period", "source_id", "outcome")

    refused = [("202002", unit, "refused") for unit in sorted(bad_ids)]
    failed = [("202002", unit, "failed") for unit in UNITS[200:]]
    assert run_extract("LAST_MONTH", frozenset(["u222"])) == refused + failed
    assert (initial_request_count := os.path.getsize(log_path)) <= 3 + 14 * len(bad_ids)

    # The rerun retries one request. Each of the two new months takes one request per bad ID, plus
    # three batched requests for the remaining IDs.
    months = "201912", "202001", "202002"
    assert run_extract("LAST_3_MONTHS") == [
        (month, *row[1:]) for month in months for row in refused
    ]
    assert os.path.getsize(log_path) == initial_request_count + 1 + 2 * (
        len(bad_ids) + 3
    )
    assert (
        len(run_extract("LAST_3_MONTHS")) == 12
        and os.path.getsize(log_path) == initial_request_count + 15
    )

    landed_df = store.read(extract.LANDED_VALUES)
    expected = [
        (month, unit) for month in months for unit in UNITS if unit not in bad_ids
    ]
    assert collect_sorted(landed_df, "period", "org_unit") == expected
    assert landed_df.select("seq").distinct().count() == len(expected)

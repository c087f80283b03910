"""Tests for API extraction, using saved responses and a mocked ``urlopen`` instead of a server."""

import base64
import io
import json
from contextlib import suppress
from dataclasses import replace
from datetime import date
from urllib.error import HTTPError, URLError

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tallyhouse.datasets import DATASETS
from tallyhouse.plans import extract
from tallyhouse.queries import upkeep
from tallyhouse.schemas import UNREADABLE_RESPONSES
from tallyhouse.sources import api
from tallyhouse.sources.servers import LiveServers, build_requests
from tests.building import collect_sorted, build_site_list
from tests.comparison import fetch

AS_OF = date(2020, 3, 15)
IDS = api.SourceIds("C", "S", "G", {"F-CDRR": "own", "D-MAPS": "summed"})
# Dummy URL and credentials for testing.
HTTP_SOURCE = api.HttpSource(
    "https://source.invalid/api/", "clerk", "made-up", attempts=3, first_pause=0
)


@pytest.fixture
def source(tmp_path):
    return api.FolderSource(str(tmp_path / "saved"))


def save(source: api.FolderSource, path: str, body: dict | str) -> None:
    with source.create(path) as file:
        file.write((body if isinstance(body, str) else json.dumps(body)).encode())


def mock_http_responses(monkeypatch, *outcomes) -> list:
    requests, remaining = [], list(outcomes)

    def fake_urlopen(request, timeout):
        requests.append(request)
        outcome = remaining.pop(0)
        if isinstance(outcome, int):
            raise HTTPError(request.full_url, outcome, "failed", {}, None)
        if isinstance(outcome, Exception):
            raise outcome
        return io.BytesIO(outcome.encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    return requests


def test_request_uses_basic_auth_and_retries_transient_errors(monkeypatch):
    requests = mock_http_responses(monkeypatch, 503, URLError("reset"), '{"name":"Ü"}')
    assert HTTP_SOURCE.get("dataSets.json") == '{"name":"Ü"}'
    assert requests[-1].full_url == "https://source.invalid/api/dataSets.json"
    credentials = requests[-1].unredirected_hdrs["Authorization"].removeprefix("Basic ")
    assert base64.b64decode(credentials) == b"clerk:made-up"
    assert "made-up" not in repr(HTTP_SOURCE)


@pytest.mark.parametrize("outcomes", [[404], [429, 500, TimeoutError()]])
def test_request_returns_none_on_permanent_error_or_exhausted_retries(
    monkeypatch, outcomes
):
    requests = mock_http_responses(monkeypatch, *outcomes)
    assert HTTP_SOURCE.get("dataSets.json") is None
    assert len(requests) == len(outcomes)


def test_authentication_failure_is_not_retried(monkeypatch):
    mock_http_responses(monkeypatch, 401)
    with pytest.raises(PermissionError):
        HTTP_SOURCE.get("dataSets.json")


def test_spark_tasks_fetch_through_http_source(spark, tmp_path):
    (tmp_path / "found.json").write_text("{}")
    requests = spark.createDataFrame(
        [("found.json",), ("missing.json",)], "path string"
    )
    responses = api.fetch(
        requests, replace(HTTP_SOURCE, base_url=tmp_path.as_uri()), connections=2
    )
    assert collect_sorted(responses) == [
        ("found.json", "{}", 200, 1),
        ("missing.json", None, None, 3),
    ]


def test_resumed_extract_retries_failed_requests_without_duplicates(
    spark, store, source
):
    units = [f"u{index:03d}" for index in range(230)]

    def save_response(batch: list[str], body: dict | str | None = None) -> None:
        values = [
            {"orgUnit": unit, "period": "202002", "value": '"é"\n'} for unit in batch
        ]
        path = (
            "dataValueSets.json?dataSet=own&period=202002&orgUnit="
            + "&orgUnit=".join(batch)
        )
        save(source, path, {"dataValues": values} if body is None else body)

    def run_extract(
        requested_units: list[str], expected_missing: list[str]
    ) -> list[tuple]:
        ids = spark.createDataFrame(
            [(1, unit) for unit in requested_units], "server_id long, source_id string"
        )
        pull = extract.Pull(
            store, LiveServers({1: source}, IDS, connections=2), "today"
        )
        missing = extract.extract_data_values(pull, ids, "F-CDRR", as_of=AS_OF)
        assert collect_sorted(missing, "source_id") == [
            (unit,) for unit in expected_missing
        ]
        return collect_sorted(store.read(extract.LANDED_VALUES), "org_unit", "value")

    save_response(units[:100])
    save_response(units[100:200], '{"dataValues":[{"orgUnit":"u100"},')
    save_response(units[200:], {})
    assert run_extract([*units, "u000", None], units[100:200]) == [
        (unit, '"é"\n') for unit in units[:100]
    ]
    assert store.read(UNREADABLE_RESPONSES).count() == 1

    # Adding an org unit between runs shifts every request batch boundary.
    save_response(["a", *units[100:199]])
    save_response(units[199:200])
    for _ in range(2):
        assert run_extract(["a", *units], []) == [
            (unit, '"é"\n') for unit in ["a", *units[:200]]
        ]
    assert store.read(extract.LANDED_VALUES).select("seq").distinct().count() == 201


def test_pull_follows_pagination_and_listings_and_rerun_fetches_only_missing(
    spark, store, source
):
    facilities_path = IDS.paths.units_at_level % 5
    members_path = IDS.paths.units_in_group % "g%2F1"
    for page, code in enumerate([1, 2, 3], start=1):
        suffix = f"&page={page}" if page > 1 else ""
        pager_with_count = {"page": page, "pageCount": 3}
        pager_without_count = {"page": page, "pageSize": 1}
        save(
            source,
            facilities_path + suffix,
            {"pager": pager_with_count, **build_site_list(code)},
        )
        save(
            source,
            members_path + suffix,
            {"pager": pager_without_count, **build_site_list(*[code][: 3 - page])},
        )
    save(
        source,
        IDS.paths.groups_in_set % "G",
        {"organisationUnitGroups": [{"id": "g/1"}]},
    )
    save(
        source,
        IDS.paths.dataset_metadata % "own",
        {"dataElements": [{"id": "e"}, {"id": "e"}]},
    )
    value_paths = [
        "dataValueSets.json?dataSet=summed&period=202002&orgUnitGroup=g%2F1",
        "dataValueSets.json?dataSet=own&period=202002&orgUnit=u1&orgUnit=u2&orgUnit=u3",
    ]
    for path in value_paths:
        save(source, path, {})

    def run_pull() -> list[tuple]:
        pull = extract.Pull(
            store, LiveServers({1: source}, IDS, connections=2), "today"
        )
        failed_requests = extract.fetch_live_api(pull, list(IDS.datasets), as_of=AS_OF)
        landed = collect_sorted(
            pull.responses(), "payload_seq", "endpoint", "request_key", "page", "body"
        )
        assert collect_sorted(failed_requests, "payload_seq") == [
            row[:1] for row in landed if not row[4]
        ]
        return landed

    first_run = run_pull()
    assert [row[0] for row in first_run] == list(range(len(first_run)))
    assert [row[1:4] for row in first_run if row[4]] == [
        ("central_grp", None, 1),
        *(("facility", None, page) for page in (1, 2, 3)),
        ("metadata", "own", 1),
        *(("satellite", "g/1", page) for page in (1, 2, 3)),
        ("datavalues", "D-MAPS", 1),
        ("datavalues", "F-CDRR", 1),
    ]

    save(source, IDS.paths.element % "e", "{}")
    save(source, value_paths[0], {"changed": "since"})
    assert run_pull() == [
        (*row[:4], "{}") if row[1] == "element" else row for row in first_run
    ]


def test_pull_from_recorded_servers_matches_sequential_client(spark, data_dir):
    recorded = fetch(
        data_dir, "SELECT * FROM source_responses ORDER BY response_id DESC"
    )
    valid_responses, expected = {}, {}
    for _, *request, status, body in recorded:
        with suppress(TypeError, ValueError):
            if status == 200 and isinstance(json.loads(body), dict):
                valid_responses[tuple(request)] = body

    def get(server, endpoint, key=None, period=None, ids=None, page=1) -> dict:
        request = server, endpoint, key, period, ids, page
        expected[request] = valid_responses.get(request)
        return json.loads(expected[request] or "{}")

    def list_entries(
        server, endpoint, key=None, array_field="organisationUnits"
    ) -> list[dict]:
        page_count = (get(server, endpoint, key).get("pager") or {}).get(
            "pageCount"
        ) or 1
        pages = [
            get(server, endpoint, key, page=page + 1) for page in range(page_count)
        ]
        entries = (entry for page in pages for entry in page.get(array_field) or [])
        return [entry for entry in entries if entry.get("id") is not None]

    for server in {row[1] for row in recorded}:
        for endpoint in ("county", "subcounty", "central", "standalone"):
            list_entries(server, endpoint)
        groups = list_entries(
            server, "central_grp", array_field="organisationUnitGroups"
        )
        for group in groups:
            list_entries(server, "satellite", group["id"])
        for dataset in list_entries(server, "datasets", array_field="dataSets"):
            for element in list_entries(
                server, "metadata", dataset["id"], "dataElements"
            ):
                get(server, "element", element["id"])
        for name in DATASETS:
            ids = sorted(
                {
                    entry["id"]
                    for entry in (
                        groups if name[0] == "D" else list_entries(server, "facility")
                    )
                }
            )
            for start in range(0, len(ids), 100):
                for period in ("202404", "202405", "202406"):
                    get(
                        server,
                        "datavalues",
                        name,
                        period,
                        ",".join(ids[start : start + 100]),
                    )

    landed = collect_sorted(upkeep.fetch_live_api(spark, data_dir))
    assert len(landed) == len(expected) and expected == {
        row[:6]: row[-1] for row in landed
    }


def test_pagination_rejects_inconsistent_page_count(spark):
    def count_next_pages(**pager: int) -> int:
        request = build_requests(spark.sql("SELECT 1L AS server_id"), "central")
        body = lit(json.dumps({"pager": pager}))
        return extract.build_next_page_requests(
            request.withColumn("body", body)
        ).count()

    assert count_next_pages(pageCount=3, total=1, pageSize=50) == 2
    assert count_next_pages(pageCount=20_000, total=999_999, pageSize=50) == 19_999
    with pytest.raises(SparkRuntimeException, match="contradicts itself"):
        count_next_pages(pageCount=2**31 - 1, total=120, pageSize=50)

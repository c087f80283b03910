"""Shuffle volume tests for pulls from recorded servers, using synthetic responses."""

import pytest

from tallyhouse import schemas
from tallyhouse.sources.payloads import arrival_order
from tallyhouse.sources.servers import REQUESTS, RecordedServers
from tallyhouse.workspace import materialize
from tests.building import create_df, collect_sorted
from tests.shuffles import recorded_shuffles, count_shuffled_rows


def test_shuffles_only_requested_bodies_exactly_once(spark):
    request_key = "datavalues", "F-CDRR", "202401"
    attempts = [(503, None), (200, "{"), (200, "{}"), (200, '{"late": 1}')]
    rows = [
        (1, *request_key, f"u{unit}", 1, *attempt)
        for unit in range(50)
        for attempt in attempts
    ]
    recorded_df = create_df(
        spark, schemas.SOURCE_RESPONSES, [(seq, *row) for seq, row in enumerate(rows)]
    )
    requests_df = create_df(
        spark,
        schemas.SOURCE_RESPONSES,
        [(0, 1, *request_key, "u0", 1), (0, 2, *request_key)],
    )
    requests_df = requests_df.selectExpr("* EXCEPT (ids)", "split(ids, ',') AS ids")
    with recorded_shuffles(spark) as shuffles:
        responses_df = materialize(
            RecordedServers(recorded_df).ask(REQUESTS.conform(requests_df))
        )
    assert collect_sorted(responses_df, "server_id", "body", "attempts") == [
        (1, "{}", 3),
        (2, None, 0),
    ]
    assert count_shuffled_rows(shuffles, "body") == len(attempts)


@pytest.mark.parametrize(
    ("responses", "kind"), [(922_337_203, "bigint"), (922_337_205, schemas.ARRIVAL_SEQ)]
)
def test_arrival_order_uses_bigint_unless_it_would_overflow(spark, responses, kind):
    max_seq_df = spark.range(1).selectExpr(
        f"{responses - 1}L payload_seq", f"{2**31 - 1} position"
    )
    result_df = max_seq_df.select(
        arrival_order(responses).alias("bounded"), arrival_order()
    )
    assert dict(result_df.dtypes)["bounded"] == kind
    assert collect_sorted(result_df) == [((responses - 1) * 10**10 + 2**31 - 1,) * 2]

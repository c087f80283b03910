from collections import defaultdict, deque
from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number

from tallyhouse.analytics.stock import stock_redistribution
from tallyhouse.operators.ordered import BLOCK_COLUMN, BlockedWindow, add_row_numbers
from tests.building import collect_sorted

pytestmark = pytest.mark.usefixtures("many_blocks")


def test_blocked_window_matches_native_window_and_splits_skewed_key(spark):
    df = spark.range(4000).selectExpr(
        "IF(id % 2 = 0, 20, pmod(hash(id), 40)) AS key",
        "id AS at",
        "pmod(hash(id, 1), 999) AS v",
    )
    blocked_window = BlockedWindow(["key"], ["at"])
    blocked_df = blocked_window.split(df)
    assert (
        max(size for _, size in blocked_df.groupBy(BLOCK_COLUMN).count().collect())
        < 1000
    )

    # This filter empties entire blocks in the middle of the skewed key's range.
    predicate = "key <> 20 OR at NOT BETWEEN 500 AND 3000"
    actual_df = blocked_window.running_sums(
        blocked_df.filter(predicate), total=col("v"), place=lit(1)
    )
    actual_df = blocked_window.running_maxima(actual_df, most=col("v"))
    actual_df = blocked_window.following(
        blocked_window.previous(actual_df, "v", "before"), "v", "after"
    )

    native_window = Window.partitionBy("key").orderBy("at")
    window_exprs = [F.sum("v"), row_number(), F.max("v"), lag("v"), lead("v")]
    expected_df = df.filter(predicate).select(
        "*", *(expr.over(native_window) for expr in window_exprs)
    )
    assert collect_sorted(actual_df.drop(BLOCK_COLUMN)) == collect_sorted(expected_df)


def test_rows_are_numbered_without_gaps_in_code_point_order(spark):
    codes = [*map(str, range(300)), "", "Z", "a", "é", "￮", "\U0001f3e5"]
    df = spark.createDataFrame([(code,) for code in codes], "code string")
    numbered_df = add_row_numbers(df, ["code"], "id", start=2**40)
    assert collect_sorted(numbered_df, "id", "code") == list(
        enumerate(sorted(codes), start=2**40)
    )


def test_redistribution_matches_sequential_greedy_allocation(spark):
    rng, month = Random(3), date(2024, 5, 1)
    sites = [
        (n, rng.choice([1, 1, 2]), rng.randrange(12), rng.randrange(6))
        for n in range(400)
    ]

    queues = defaultdict(list)
    for site_id, parent_id, stock, dispensed in sites:
        for side, packs in (
            ("gives", stock - 3 * dispensed),
            ("needs", dispensed - stock),
        ):
            if packs > 0:
                queues[parent_id, side].append([packs, site_id])
    expected = []
    for parent_id in (1, 2):
        donors, receivers = (
            deque(
                sorted(queues[parent_id, side], key=lambda entry: (-entry[0], entry[1]))
            )
            for side in ("gives", "needs")
        )
        while donors and receivers:
            packs = min(donors[0][0], receivers[0][0])
            expected.append((parent_id, 7, donors[0][1], receivers[0][1], packs))
            for queue in (donors, receivers):
                queue[0][0] -= packs
                if not queue[0][0]:
                    queue.popleft()

    sites_df = spark.createDataFrame(
        sites, "id long, parent_id long, count long, dispensed_packs long"
    )
    lines_df = sites_df.selectExpr(
        "id AS facility_id",
        "7 AS drug_id",
        "'F-CDRR' AS dataset",
        "count",
        "dispensed_packs",
    ).withColumn("period_begin", lit(month))
    assert collect_sorted(stock_redistribution(lines_df, sites_df, month)) == sorted(
        expected
    )

"""Validate sketch estimates and the audit sample against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil, sqrt
from statistics import mean

import pytest

from tallyhouse.analytics import sketches
from tallyhouse.analytics.reporting import audit_sample
from tallyhouse.queries import estimates
from tallyhouse.queries.inputs import Tables
from tallyhouse.queries.shared_sql import MONTHLY_STOCK_METRICS, cells
from tests.building import collect_sorted
from tests.comparison import fetch


def test_approx_reporting_units_are_close_to_exact_counts(spark, data_dir):
    exact = fetch(
        data_dir,
        """SELECT dataset, element, if(grouping(period) = 1, 'all', 'period'), coalesce(period, ''),
                  count(DISTINCT org_unit)
           FROM data_values WHERE value IS NOT NULL GROUP BY dataset, element, ROLLUP (period)""",
    )
    estimated = collect_sorted(estimates.approx_reporting_units(spark, data_dir))
    for (*key, count), (*exact_key, exact_count) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert key == exact_key
        assert count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_merges_large_overlapping_sketches(spark):
    values_df = spark.range(200_000).selectExpr(
        "'F-CDRR' AS dataset",
        "'e' AS element",
        "string(id DIV 100000) AS period",
        "string(id % 150000) AS org_unit",
        "'1' AS value",
    )
    estimates_df = sketches.estimate_reporting_units(
        sketches.build_unit_sketches(values_df)
    )
    unit_counts = dict(collect_sorted(estimates_df, "period", "units"))
    assert unit_counts == pytest.approx(
        {"0": 100_000, "1": 100_000, "": 150_000}, rel=0.03
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""WITH {MONTHLY_STOCK_METRICS} SELECT drug_id, list(dispensed_packs::DOUBLE ORDER BY dispensed_packs)
            FROM figures WHERE dispensed_packs IS NOT NULL GROUP BY drug_id ORDER BY drug_id""",
    )
    estimated = collect_sorted(estimates.approx_consumption_quantiles(spark, data_dir))
    for (drug_id, count, *quantiles), (expected_id, values) in zip(
        estimated, exact, strict=True
    ):
        assert (drug_id, count) == (expected_id, len(values))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_right(values, estimate) / count >= probability - 0.005
            assert bisect_left(values, estimate) / count <= probability + 0.005


def assert_frequent_values(
    actual_rows: list[tuple], exact_counts: dict[tuple, int]
) -> None:
    group_sizes = Counter()
    for key, count in exact_counts.items():
        group_sizes[key[:2]] += count
    for *key, estimate, size in actual_rows:
        assert size == group_sizes[tuple(key[:2])]
        assert (
            exact_counts[tuple(key)]
            >= 0.005 * size
            >= abs(estimate - exact_counts[tuple(key)])
        )
    frequent_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * group_sizes[key[:2]]
    }
    assert frequent_keys <= {row[:3] for row in actual_rows}


def test_finds_frequent_values_and_excludes_rare_values(spark, data_dir):
    exact = fetch(
        data_dir, f"WITH {cells()} SELECT dataset, category, value FROM versions"
    )
    estimated = collect_sorted(estimates.approx_frequent_values(spark, data_dir))
    assert_frequent_values(estimated, Counter(exact))


def test_finds_frequent_value_in_high_cardinality_input(spark):
    value_sql = "CASE WHEN id < 600 THEN 'early' WHEN id >= 59701 THEN 'late' ELSE string(id) END"
    versions_df = spark.range(60_000, numPartitions=2).selectExpr(
        "'d' AS dataset", "'c' AS category", f"{value_sql} AS value"
    )
    assert_frequent_values(
        collect_sorted(sketches.frequent_values(versions_df)),
        Counter(collect_sorted(versions_df)),
    )


def test_audit_sample_is_exactly_sized_deterministic_and_unbiased(
    spark, data_dir, many_blocks
):
    reports_df = Tables(spark, data_dir)["reports"]
    sample = collect_sorted(audit_sample(reports_df))
    assert sample == collect_sorted(audit_sample(reports_df.repartition(5)))
    assert sample != collect_sorted(audit_sample(reports_df, seed=1))

    strata = fetch(
        data_dir, "SELECT dataset, period_begin, count(*) FROM reports GROUP BY ALL"
    )
    sample_sizes = Counter(
        (dataset, month, size) for _, dataset, month, _, size in sample
    )
    assert sample_sizes == {stratum: ceil(stratum[2] / 50) for stratum in strata}

    percentile_ranks = fetch(
        data_dir,
        """SELECT report_id, (rank() OVER (peers ORDER BY report_id) - 0.5) / count(*) OVER peers
           FROM reports WINDOW peers AS (PARTITION BY dataset, period_begin)""",
    )
    rank_by_report = dict(percentile_ranks)
    assert abs(mean(rank_by_report[row[0]] for row in sample) - 0.5) <= 1.5 / sqrt(
        len(sample)
    )

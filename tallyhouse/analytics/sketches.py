"""Approximate aggregations using mergeable sketches, to avoid shuffling every value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tallyhouse.analytics.figures import aggregate_reported_measure
from tallyhouse.operators.cells import filter_reported_values
from tallyhouse.schemas import Table, text_columns

UNIT_SKETCHES = Table(
    "unit_sketches",
    {**text_columns("dataset", "element", "period"), "sketch": "binary"},
)

# 2**14 HyperLogLog registers have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the count error is at most 0.1 percent of the group's rows.
_MAX_TRACKED_VALUES = 5000
# The margin to both 0.5 and 1 percent exceeds that error, so both bounds hold in any row order.
_FREQUENT_SHARE_THRESHOLD = 0.0075


def build_unit_sketches(values: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the reporting units per dataset, element and period."""
    return (
        filter_reported_values(values).groupBy("element", "period", "dataset")
        # Hash the id first, because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("org_unit"), _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_reporting_units(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``units`` per period and across all periods, using only the sketches."""
    overall = sketches.groupBy("dataset", "element").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    scoped_sketches = sketches.withColumn("scope", lit("period")).unionByName(
        overall.withColumns({"scope": lit("all"), "period": lit("")})
    )
    units = hll_sketch_estimate("sketch").alias("units")
    return scoped_sketches.select("dataset", "element", "scope", "period", units)


def consumption_quantiles(stock_lines: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of monthly facility consumption per drug."""
    packs = col("dispensed_packs").cast("double")
    estimates = percentile_approx(packs, list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        aggregate_reported_measure(stock_lines, "dispensed_packs")
        .groupBy("drug_id")
        .agg(
            count("*").alias("figures"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def frequent_values(versions: DataFrame) -> DataFrame:
    """Find the most frequent raw values per dataset and category.

    Includes every value in at least 1 percent of the group's rows, and none below 0.5 percent.
    """
    top_k = int(1 / _FREQUENT_SHARE_THRESHOLD) + 1
    return (
        versions.groupBy("dataset", "category")
        .agg(
            count("*").alias("group_rows"),
            expr(f"approx_top_k(value, {top_k}, {_MAX_TRACKED_VALUES})").alias("top"),
        )
        .select(
            "dataset",
            "category",
            inline("top").alias("value", "row_estimate"),
            "group_rows",
        )
        .filter(col("row_estimate") >= col("group_rows") * _FREQUENT_SHARE_THRESHOLD)
    )

"""Exponential smoothing and linear trends for consumption series."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyhouse.analytics.figures import SERIES_KEYS, aggregate_reported_measure
from tallyhouse.functions.periods import month_index


def _snap_to_zero(value: Column, tolerance: float) -> Column:
    return when(F.abs(value) > tolerance, value).otherwise(0.0)


def smoothed_consumption(stock_lines: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Return monthly consumption with its exponentially ``smoothed`` level. Gaps cause no decay."""

    def append_level(acc: Column, packs: Column) -> Column:
        packs = packs.cast("double")
        next_level = alpha * packs + (1 - alpha) * try_element_at(acc, lit(-1))
        return concat(acc, array(coalesce(next_level, packs)))

    history = sort_array(collect_list(struct("period_begin", "dispensed_packs")))
    levels = aggregate(
        "month.dispensed_packs", array().cast("array<double>"), append_level
    )
    return (
        aggregate_reported_measure(stock_lines, "dispensed_packs")
        .groupBy(*SERIES_KEYS)
        .agg(history.alias("month"))
        .withColumn("level", levels)
        .select(*SERIES_KEYS, inline(arrays_zip("month", "level")))
        .select(
            *SERIES_KEYS, "month.*", _snap_to_zero(col("level"), 1e-9).alias("smoothed")
        )
    )


def consumption_trends(
    stock_lines: DataFrame, month: date, min_months: int = 6
) -> DataFrame:
    """Return each series' least-squares ``slope`` per month and its fitted value at ``month``."""
    packs = col("dispensed_packs").cast("double")
    month_offset = month_index("period_begin") - month_index(lit(month))
    return (
        aggregate_reported_measure(stock_lines, "dispensed_packs")
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("months"),
            _snap_to_zero(regr_slope(packs, month_offset), 1e-6).alias("slope"),
            _snap_to_zero(regr_intercept(packs, month_offset), 1e-6).alias("projected"),
        )
        .filter(col("months") >= min_months)
    )

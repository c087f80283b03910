"""Monthly aggregates per facility and drug, shared by the stock analyses.

A series is the time series for one facility and drug. It has one row per month regardless of how
many lines were reported, so every window and array over a series is bounded by the month count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, shiftright

from tallyhouse.datasets import FACILITY_PATIENTS, FACILITY_STOCK
from tallyhouse.functions.periods import month_index
from tallyhouse.functions.values import or_zero, sum_decimal
from tallyhouse.operators.reports import filter_reports
from tallyhouse.task_sizes import estimate_partition_count

SERIES_KEYS = ("facility_id", "drug_id")
# A month's opening balance, stock movements and closing count.
LEDGER_MEASURES = (
    "balance",
    "received",
    "dispensed_packs",
    "losses",
    "adjustments",
    "adjustments_neg",
    "count",
)


def filter_facility_stock_lines(stock_lines: DataFrame) -> DataFrame:
    """Return facility-level stock lines. Including central reports would double-count packs."""
    return filter_reports(stock_lines, datasets=[FACILITY_STOCK])


def filter_facility_patient_lines(patient_lines: DataFrame) -> DataFrame:
    """Return facility-level patient lines with a non-null total."""
    facility_lines = filter_reports(patient_lines, datasets=[FACILITY_PATIENTS])
    return facility_lines.filter(col("total").isNotNull())


def facilities_with_parent(facility: DataFrame) -> DataFrame:
    """Return ``facility_id`` and ``parent_id`` where a parent is set, even if it does not exist."""
    with_parent = facility.filter(col("parent_id").isNotNull())
    return with_parent.select(col("id").alias("facility_id"), "parent_id")


def aggregate_stock_measures(stock_lines: DataFrame, *measures: str) -> DataFrame:
    """Sum ``measures`` per series and month. A sum is null if all of its inputs are null.

    The aggregation and any window over a series share one shuffle, whose partition count scales
    with the input. Most groups have a single line, so map-side aggregation would only cost memory.
    """
    return (
        filter_facility_stock_lines(stock_lines)
        .repartition(estimate_partition_count(stock_lines), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "period_begin")
        .agg(*(sum_decimal(measure).alias(measure) for measure in measures))
    )


def aggregate_reported_measure(stock_lines: DataFrame, measure: str) -> DataFrame:
    """Sum one measure per series and month, pushing a not-null filter down to the scan."""
    return aggregate_stock_measures(
        stock_lines.filter(col(measure).isNotNull()), measure
    )


def net_movement() -> Column:
    """Return the month's net stock movement excluding dispensing, treating nulls as zero."""
    inflow = or_zero("received") + or_zero("adjustments")
    return inflow - or_zero("losses") - or_zero("adjustments_neg")


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` whose range frames count calendar months."""
    return Window.partitionBy(*keys).orderBy(month_index("period_begin"))


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def value_at_month_offset(column: str, months: int, window: WindowSpec) -> Column:
    """Return ``column`` exactly ``months`` later (earlier if negative), or null if missing."""
    return F.max(column).over(window.rangeBetween(months, months))


def doubled_median(values: Column) -> Column:
    """Return twice the median of a sorted array, or null if empty. Doubling avoids division."""
    size = F.size(values)
    return get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))

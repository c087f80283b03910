"""Point-in-time report status and approval backlog, reconstructed from the audit log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from tallyhouse.functions.periods import month_index
from tallyhouse.workspace import materialize


def report_status_intervals(logs: DataFrame, first: date, last: date) -> DataFrame:
    """Return each report's ``state`` intervals over the month starts from ``first`` to ``last``.

    ``since`` is the date the state was set. ``begins`` and ``ends`` are the inclusive, zero-based
    offsets of the month starts at which it applies. The state is the description of the latest
    log row before the month start, with ties broken by the lowest description. Rows with a null
    description or timestamp are ignored.
    """
    start_index = month_index(lit(first))
    max_offset = month_index(lit(last)) - start_index
    latest_first = Window.partitionBy("report_id", "begins").orderBy(
        desc("created"), "state"
    )
    next_begins = lead("begins").over(Window.partitionBy("report_id").orderBy("begins"))
    # The rank filter also runs map-side, reducing even heavily logged reports to one row per month.
    return (
        logs.selectExpr("report_id", "description AS state", "created")
        .dropna()
        .withColumn(
            "begins", greatest(month_index("created") + 1 - start_index, lit(0))
        )
        .filter(col("begins") <= max_offset)
        .withColumn("rank", row_number().over(latest_first))
        .filter("rank = 1")
        .select(
            "report_id",
            "state",
            to_date("created").alias("since"),
            "begins",
            coalesce(next_begins - 1, max_offset).alias("ends"),
        )
    )


def approval_backlog(
    logs: DataFrame, reports: DataFrame, first: date, last: date
) -> DataFrame:
    """Return report counts, facility counts and days waiting per dataset, month start and state.

    ``median_days`` is the lower median of the report ages. It is computed from a histogram of
    ages, so no single task has to process all of a state's individual reports.
    """
    group_keys = ["dataset", "cutoff", "state"]
    intervals = report_status_intervals(logs, first, last).join(
        reports.select("report_id", "dataset", "facility_id"), "report_id"
    )
    snapshots = (
        materialize(intervals)
        .withColumn("month", explode(sequence("begins", "ends")))
        .withColumn("cutoff", add_months(lit(first.replace(day=1)), "month"))
    )
    group_window = Window.partitionBy(*group_keys)
    age_stats = (
        snapshots.groupBy(*group_keys, datediff("cutoff", "since").alias("age"))
        .count()
        .withColumn("reached", 2 * F.sum("count").over(group_window.orderBy("age")))
        .withColumn("past_half", col("reached") >= F.sum("count").over(group_window))
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("report_count"),
            F.min(when(col("past_half"), col("age"))).alias("median_days"),
            F.max("age").alias("max_days"),
        )
    )
    facility_counts = snapshots.groupBy(*group_keys).agg(
        count_distinct("facility_id").alias("facilities")
    )
    return age_stats.join(facility_counts, group_keys).select(
        *group_keys, "report_count", "facilities", "median_days", "max_days"
    )

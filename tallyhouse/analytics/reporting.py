"""Reporting completeness, timeliness, gaps and audit sampling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    when,
    xxhash64,
)

from tallyhouse.analytics.figures import (
    monthly_window,
    cumulative_window,
    facilities_with_parent,
)
from tallyhouse.datasets import FACILITY_DATASETS
from tallyhouse.functions.periods import month_index, add_period_bounds, shift_month
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.operators.reports import filter_reports
from tallyhouse.operators.routing import REPORT_KEY


def reporting_completeness(
    facility: DataFrame, reports: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute the share of sites that submitted a report, per parent, facility dataset and month."""
    sites = facilities_with_parent(facility)
    expected_counts = (
        sites.groupBy("parent_id")
        .agg(count("*").alias("expected"))
        .withColumn("dataset", explode(lit(list(FACILITY_DATASETS))))
        .withColumn("period_begin", explode(lit(list(months))))
    )
    join_keys = ["parent_id", "dataset", "period_begin"]
    reported_counts = (
        filter_reports(reports, min(months), max(months), FACILITY_DATASETS)
        .select(*REPORT_KEY)
        .distinct()
        .join(sites, "facility_id")
        .groupBy(*join_keys)
        .agg(count("*").alias("reported"))
    )
    counts = expected_counts.join(reported_counts, join_keys, "left").fillna(
        0, "reported"
    )
    return counts.withColumn("rate", col("reported") / col("expected"))


def reporting_timeliness(values: DataFrame, deadline_days: int = 10) -> DataFrame:
    """Summarise the days from month end to each report's first entry, per dataset and month.

    Exact percentiles are computed from a histogram with one row per day of delay.
    """
    submissions = (
        values.filter(col("entered_at").isNotNull())
        .groupBy("org_unit", "period", "dataset")
        .agg(F.min("entered_at").cast("date").alias("entered"))
    )
    group_keys = ["dataset", "period_begin"]
    histogram = (
        add_period_bounds(submissions)
        .groupBy(*group_keys, datediff("entered", "period_end").alias("delay"))
        .count()
        .dropna(subset="delay")
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(
                cumulative_window(group_window.orderBy("delay"))
            ),
            "all": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("all") * percent, col("delay")))

    on_time_count = when(col("delay") <= deadline_days, col("count")).otherwise(0)
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("submissions"),
        F.sum(on_time_count).alias("on_time"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("delay").alias("max_days"),
    )


def reporting_gaps(reports: DataFrame, last_month: date) -> DataFrame:
    """Find consecutive unreported months between a facility's first report and ``last_month``."""
    reported_months = (
        filter_reports(reports, last=last_month).select(*REPORT_KEY).distinct()
    )
    next_report_month = lead("period_begin").over(
        monthly_window("facility_id", "dataset")
    )
    gap_end_exclusive = coalesce("next_filed", lit(shift_month(last_month, 1)))
    gaps = reported_months.withColumn("next_filed", next_report_month).select(
        "facility_id",
        "dataset",
        add_months("period_begin", 1).alias("gap_begin"),
        add_months(gap_end_exclusive, -1).alias("gap_end"),
        (month_index(gap_end_exclusive) - month_index("period_begin") - 1).alias(
            "months"
        ),
        col("next_filed").isNull().alias("ongoing"),
    )
    return gaps.filter(col("months") > 0)


def audit_sample(reports: DataFrame, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Sample one in every ``one_in`` reports, rounded up, stratified by dataset and month.

    Reports are ordered by a seeded hash of their id, so the same seed gives the same sample.
    """
    stratum_keys = ["dataset", "period_begin"]
    window = BlockedWindow(stratum_keys, ["lot", "report_id"])
    sample_hash = xxhash64("report_id", lit(seed)).alias("lot")
    blocks = window.split(reports.select("report_id", *REPORT_KEY, sample_hash))
    stratum_sizes = blocks.groupBy(*stratum_keys).agg(count("*").alias("stratum_size"))
    return (
        window.running_sums(blocks, draw=lit(1))
        .join(stratum_sizes, stratum_keys)
        .filter((col("draw") - 1) * one_in < col("stratum_size"))
        .select("report_id", *stratum_keys, "facility_id", "stratum_size")
    )

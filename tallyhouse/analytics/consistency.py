"""Reconciliation checks and outlier detection for reported stock and patient measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    nullifzero,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.analytics.figures import (
    SERIES_KEYS,
    monthly_window,
    doubled_median,
    value_at_month_offset,
    net_movement,
    filter_facility_stock_lines,
    aggregate_reported_measure,
    cumulative_window,
    aggregate_stock_measures,
    facilities_with_parent,
)
from tallyhouse.datasets import (
    CENTRAL_PATIENTS,
    CENTRAL_STOCK,
    FACILITY_PATIENTS,
    FACILITY_STOCK,
)
from tallyhouse.functions.periods import add_procurement_month
from tallyhouse.functions.values import or_zero, sum_decimal
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.reports import filter_reports
from tallyhouse.schemas import TOTAL


def stock_balance_check(stock_lines: DataFrame) -> DataFrame:
    """Return lines whose closing count differs from the opening balance plus stock movements."""
    expected = col("balance") + net_movement() - col("dispensed_packs")
    return stock_lines.filter(col("count") != expected).select(
        "report_id",
        "dataset",
        "facility_id",
        "period_begin",
        "drug_id",
        expected.cast(TOTAL).alias("expected"),
        "count",
        (col("count") - expected).cast(TOTAL).alias("difference"),
    )


def opening_balance_breaks(stock_lines: DataFrame) -> DataFrame:
    """Return months whose opening balance differs from the previous month's closing count."""
    previous_count = value_at_month_offset("count", -1, monthly_window(*SERIES_KEYS))
    return (
        aggregate_stock_measures(stock_lines, "balance", "count")
        .select(
            *SERIES_KEYS,
            "period_begin",
            previous_count.alias("previous_count"),
            "balance",
        )
        .withColumn("difference", (col("balance") - col("previous_count")).cast(TOTAL))
        .filter(col("difference") != 0)
    )


def issues_versus_receipts(procurement: DataFrame, stock_lines: DataFrame) -> DataFrame:
    """Compare the national store's issues with facility receipts per drug and month."""
    group_keys = ["drug_id", "period_begin"]
    issues = (
        add_procurement_month(procurement)
        .dropna(subset=group_keys)
        .select(*group_keys, "issues")
    )
    receipts = filter_facility_stock_lines(stock_lines).select(*group_keys, "received")
    return (
        union_all([issues, receipts])
        .groupBy(*group_keys)
        .agg(
            sum_decimal("issues").alias("issued"),
            sum_decimal("received").alias("received"),
        )
        .withColumn("gap", (or_zero("issued") - or_zero("received")).cast(TOTAL))
        .withColumn(
            "running_gap",
            F.sum("gap").over(cumulative_window(monthly_window("drug_id"))).cast(TOTAL),
        )
    )


def central_reconciliation(
    reports: DataFrame,
    stock_items: DataFrame,
    patient_items: DataFrame,
    facility: DataFrame,
) -> DataFrame:
    """Reconcile central report totals against the summed reports of each parent's child sites."""
    month_keys = ["facility_id", "period_begin"]

    def compare_totals(
        items: DataFrame,
        central_dataset: str,
        site_dataset: str,
        **measures: tuple[str, str]
    ) -> DataFrame:
        # Re-key headers to the parent and filter them before joining the much larger items table.
        central_headers = filter_reports(reports, datasets=[central_dataset]).select(
            "report_id", "dataset", *month_keys
        )
        site_headers = (
            filter_reports(reports, datasets=[site_dataset])
            .join(facilities_with_parent(facility), "facility_id")
            .withColumn("facility_id", col("parent_id"))
            .join(central_headers, month_keys, "left_semi")
            .select(*central_headers.columns)
        )

        def sum_for_dataset(dataset: str, column: str) -> Column:
            return sum_decimal(when(col("dataset") == dataset, col(column)))

        agg_exprs = (
            struct(
                sum_for_dataset(central_dataset, central_column).alias("central_total"),
                sum_for_dataset(site_dataset, site_column).alias("sites_total"),
            ).alias(measure)
            for measure, (central_column, site_column) in measures.items()
        )
        group_keys = [*month_keys, "target_id"]
        totals = (
            items.join(central_headers.unionByName(site_headers), "report_id")
            .groupBy(*group_keys)
            .agg(*agg_exprs)
        )
        by_measure = totals.unpivot(group_keys, list(measures), "measure", "sides")
        return by_measure.select("measure", *group_keys, "sides.*")

    stock_totals = compare_totals(
        stock_items.withColumnRenamed("drug_id", "target_id"),
        CENTRAL_STOCK,
        FACILITY_STOCK,
        consumed=("aggr_consumed", "dispensed_packs"),
        on_hand=("aggr_on_hand", "count"),
    )
    patient_totals = compare_totals(
        patient_items.withColumnRenamed("regimen_id", "target_id"),
        CENTRAL_PATIENTS,
        FACILITY_PATIENTS,
        patients=("total", "total"),
    )
    return (
        stock_totals.unionByName(patient_totals)
        .dropna(how="all", subset=["central_total", "sites_total"])
        .withColumn(
            "difference",
            (or_zero("central_total") - or_zero("sites_total")).cast(TOTAL),
        )
    )


def consumption_outliers(
    stock_lines: DataFrame, min_months: int = 6, deviations: int = 5
) -> DataFrame:
    """Return values more than ``deviations`` median absolute deviations from the series median.

    The median is scaled by 2 and the MAD by 4, so the comparison is exact in decimal arithmetic.
    """

    def doubled_deviation(packs: Column) -> Column:
        return packs + packs - col("twice_median")

    series = (
        aggregate_reported_measure(stock_lines, "dispensed_packs")
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(collect_list(struct("dispensed_packs", "period_begin"))).alias(
                "all"
            )
        )
        .filter(size("all") >= min_months)
        .withColumn("twice_median", doubled_median(col("all.dispensed_packs")))
    )
    abs_deviations = transform(
        "all.dispensed_packs", lambda packs: F.abs(doubled_deviation(packs))
    )
    deviation_x2 = doubled_deviation(col("dispensed_packs"))
    mad_x4 = col("four_mads")
    return (
        series.withColumn("distances", sort_array(abs_deviations))
        .withColumn("four_mads", doubled_median(col("distances")))
        .select(*SERIES_KEYS, "twice_median", "four_mads", inline("all"))
        .filter(F.abs(deviation_x2 + deviation_x2) > nullifzero(mad_x4) * deviations)
        .select(
            *SERIES_KEYS,
            "period_begin",
            "dispensed_packs",
            (col("twice_median").cast("double") / 2).alias("median"),
            (mad_x4.cast("double") / 4).alias("mad"),
            (2 * deviation_x2.cast("double") / mad_x4.cast("double")).alias("score"),
        )
    )

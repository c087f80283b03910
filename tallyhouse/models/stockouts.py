"""Predict which facilities will run out of a drug next month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    log1p,
    sort_array,
    when,
)

from tallyhouse.analytics.figures import (
    LEDGER_MEASURES,
    SERIES_KEYS,
    monthly_window,
    doubled_median,
    value_at_month_offset,
    net_movement,
    cumulative_window,
    aggregate_stock_measures,
)
from tallyhouse.functions.values import or_zero
from tallyhouse.models.linear import fit_logistic
from tallyhouse.operators.reports import filter_reports
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize

_RECENT_REPORTS = 6


def _label_in_stock_months(monthly_stock: DataFrame) -> DataFrame:
    """Return months that closed in stock, with point-in-time features and a next-month label."""
    window = monthly_window(*SERIES_KEYS)
    stock = col("count")
    dispensed = col("dispensed_packs")
    positive_packs = collect_list(when(dispensed > 0, dispensed.cast("double")))
    stockout_months = count_if(stock <= 0).over(cumulative_window(window))
    expected_stock = coalesce(col("balance") + net_movement() - dispensed, stock)
    labelled = monthly_stock.select(
        *SERIES_KEYS,
        "period_begin",
        stock.alias("on_hand"),
        greatest(expected_stock.cast("double"), lit(0.0)).alias("by_the_books"),
        sort_array(
            positive_packs.over(window.rowsBetween(1 - _RECENT_REPORTS, 0))
        ).alias("used"),
        # Additive smoothing towards a typical rate avoids extreme values for short histories.
        (
            (stockout_months + 0.4) / (count(stock).over(cumulative_window(window)) + 5)
        ).alias("empty_share"),
        (or_zero("received") > 0).alias("supplied"),
        (value_at_month_offset("count", 1, window) <= 0).alias("ran_out"),
    )
    median_consumption = or_zero(doubled_median(col("used")) / 2)
    return labelled.filter(col("on_hand") > 0).withColumn("used", median_consumption)


def _build_features() -> dict[str, Column]:
    def log_months_of_stock(stock_column: str, lower: float, upper: float) -> Column:
        """Return the log of the months of stock, clipped to the given bounds."""
        months = (col(stock_column).cast("double") + 0.5) / (col("used") + 0.5)
        return least(greatest(log(months), lit(lower)), lit(upper))

    return {
        "cover": log_months_of_stock("on_hand", -1.0, 1.5),
        "cover_near_one_month": log_months_of_stock("on_hand", -0.3, 0.3),
        "cover_by_the_books": log_months_of_stock("by_the_books", -0.5, 0.7),
        "size": log1p("used"),
        "no_recent_use": col("used") == 0,
        "empty_share": col("empty_share"),
        "supplied": col("supplied"),
    }


def predict_stockouts(
    stock_lines: DataFrame, month: date, penalty: float = 0.1
) -> DataFrame:
    """Return the next-month stock-out ``risk`` for each series in stock at the end of ``month``.

    A logistic regression is trained on all earlier month pairs; later reports are not read.
    ``penalty`` shrinks every risk towards the smoothed base rate.
    """
    monthly_stock = aggregate_stock_measures(
        filter_reports(stock_lines, last=month), *LEDGER_MEASURES
    )
    with small_tasks(stock_lines):
        in_stock = materialize(_label_in_stock_months(monthly_stock))
    risk = fit_logistic(
        in_stock.dropna(subset="ran_out"), _build_features(), col("ran_out"), penalty
    )
    return filter_reports(in_stock, month, month).select(
        *SERIES_KEYS, "on_hand", risk.alias("risk")
    )

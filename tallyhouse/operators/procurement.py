"""Transformations of the national store's procurement plan and supplier orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.datasets import FACILITY_STOCK, ORDER_OUTSTANDING, ORDER_RECEIVED
from tallyhouse.functions.periods import add_month_labels, add_procurement_month
from tallyhouse.functions.values import sum_decimal
from tallyhouse.operators.reports import filter_reports


def procurement_lines(
    procurement: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join supplier orders to their plan's ``drug_id`` and due month (``period_begin``)."""
    plan = add_procurement_month(procurement).select(
        col("id").alias("procurement_id"), "drug_id", "period_begin"
    )
    return orders.join(plan, "procurement_id", how)


def supplier_pipeline(order_lines: DataFrame, month: date) -> DataFrame:
    """Aggregate the orders due after ``month`` per drug, regardless of status."""
    return (
        order_lines.filter((col("period_begin") > month) & col("drug_id").isNotNull())
        .groupBy("drug_id")
        .agg(
            count("*").alias("order_count"),
            sum_decimal("quantity").alias("quantity"),
            F.min("period_begin").alias("first_month"),
            F.max("period_begin").alias("last_month"),
        )
    )


def national_stock(procurement: DataFrame, orders: DataFrame, month: date) -> DataFrame:
    """Return a month's issues, receipts and closing stock for each drug with an order due later."""
    pipeline = supplier_pipeline(procurement_lines(procurement, orders), month)
    movements = (
        filter_reports(add_procurement_month(procurement), month, month)
        .groupBy("drug_id", "period_begin")
        .agg(
            sum_decimal("issues").alias("issue_total"),
            sum_decimal("receipts").alias("received_total"),
            sum_decimal("closing").alias("soh_total"),
        )
    )
    return add_month_labels(movements.join(pipeline, "drug_id")).select(
        "drug_id",
        "period_year",
        col("short_month").alias("period_month"),
        "issue_total",
        "received_total",
        "soh_total",
        col("quantity").alias("supplier_total"),
    )


def national_consumption(stock_lines: DataFrame) -> DataFrame:
    """Sum packs ``consumed`` per drug and month across all facility-level reports."""
    return (
        filter_reports(stock_lines, datasets=[FACILITY_STOCK])
        .groupBy("drug_id", "period_begin")
        .agg(sum_decimal("dispensed_packs").alias("consumed"))
    )


def update_monthly_consumption(
    procurement: DataFrame, consumption: DataFrame
) -> DataFrame:
    """Overwrite the planner's estimate with reported consumption and flag those rows ``matched``.

    If a drug was reported with only blank values, its estimate is overwritten with null.
    """
    reported = consumption.withColumn("matched", lit(True))
    is_matched = col("matched").isNotNull()
    new_value = when(is_matched, col("consumed")).otherwise(col("monthly_consumption"))
    return (
        add_procurement_month(procurement)
        .join(reported, ["drug_id", "period_begin"], "left")
        .withColumns({"monthly_consumption": new_value, "matched": is_matched})
        .select(*procurement.columns, "matched")
    )


def reset_future_receipts(
    orders: DataFrame, procurement: DataFrame, month: date
) -> DataFrame:
    """Reopen orders that are marked received but due after ``month``, and flag them ``changed``."""
    status = col("procurement_status_id")
    is_future_receipt = (
        (status == ORDER_RECEIVED) & (col("period_begin") > month)
    ).eqNullSafe(True)
    new_status = when(is_future_receipt, ORDER_OUTSTANDING).otherwise(status)
    return (
        procurement_lines(procurement, orders, "left")
        .withColumns(
            {"procurement_status_id": new_status, "changed": is_future_receipt}
        )
        .select(*orders.columns, "changed")
    )

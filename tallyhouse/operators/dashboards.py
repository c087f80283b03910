"""Monthly totals per facility and product.

The input is report lines: items with their report's dataset, month and facility. A total is null
when all of its inputs are null, because "not reported" is not zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack, when

from tallyhouse.datasets import FACILITY_PATIENTS, FACILITY_STOCK
from tallyhouse.functions.periods import add_month_labels
from tallyhouse.functions.values import sum_decimal
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.reports import filter_reports

DASHBOARD_KEY = ("facility_id", "target_id", "dashboard", "period_year", "period_month")
CONSUMPTION = "consumption"


def _monthly_totals(lines: DataFrame, product_col: str, measure_col: str) -> DataFrame:
    totals = lines.groupBy("facility_id", product_col, "period_begin").agg(
        sum_decimal(measure_col).alias("total")
    )
    return add_month_labels(totals).select(
        "period_year", "period_month", "facility_id", product_col, "total"
    )


def monthly_consumption(stock_lines: DataFrame) -> DataFrame:
    """Sum packs dispensed per month, using facility-level reports only."""
    facility_lines = filter_reports(stock_lines, datasets=[FACILITY_STOCK])
    return _monthly_totals(facility_lines, "drug_id", "dispensed_packs")


def monthly_patients(patient_lines: DataFrame) -> DataFrame:
    """Sum patients per regimen and month, using facility-level reports only."""
    facility_lines = filter_reports(patient_lines, datasets=[FACILITY_PATIENTS])
    return _monthly_totals(facility_lines, "regimen_id", "total")


def monthly_stock(stock_lines: DataFrame) -> DataFrame:
    """Sum packs on hand per month, including both a central site's dispensary and its store."""
    return _monthly_totals(stock_lines, "drug_id", "count")


def dashboard_rows(stock_lines: DataFrame, patient_lines: DataFrame) -> DataFrame:
    """Union the three dashboards into one table keyed by ``DASHBOARD_KEY``."""
    dashboards = {
        CONSUMPTION: monthly_consumption(stock_lines),
        "patients": monthly_patients(patient_lines),
        "stock": monthly_stock(stock_lines),
    }
    column_renames = {"drug_id": "target_id", "regimen_id": "target_id"}
    return union_all(
        [
            totals.withColumnsRenamed(column_renames).withColumn("dashboard", lit(name))
            for name, totals in dashboards.items()
        ]
    )


def dashboard_figures(stock_lines: DataFrame, patient_lines: DataFrame) -> DataFrame:
    """Unpivot report lines into one ``figure`` row per ``dashboard`` they contribute to."""
    consumption_label = when(col("dataset") == FACILITY_STOCK, CONSUMPTION)
    unpivoted = stack(
        lit(2), consumption_label, "dispensed_packs", lit("stock"), "count"
    )
    stock = stock_lines.select("facility_id", "period_begin", "drug_id", unpivoted)
    patients = filter_reports(patient_lines, datasets=[FACILITY_PATIENTS]).select(
        "facility_id", "period_begin", "regimen_id", lit("patients"), "total"
    )
    output_cols = "facility_id", "period_begin", "target_id", "dashboard", "figure"
    return stock.union(patients).toDF(*output_cols).dropna(subset="dashboard")

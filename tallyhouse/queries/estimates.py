"""Sketch and ML model queries. Results are approximate, so they have no reference SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import sketches
from tallyhouse.functions.periods import shift_month
from tallyhouse.models import anomalies, forecast, imputation, regimens, stockouts
from tallyhouse.queries.inputs import CLOSED_MONTH, Tables, new_store

# The default cut-offs are early enough that actuals exist for the predicted months.
_FORECAST_FROM = shift_month(CLOSED_MONTH, -3)
_PREDICT_FROM = shift_month(CLOSED_MONTH, -1)


def approx_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting units per element, by period and overall, from stored sketches."""
    sketches_df = sketches.build_unit_sketches(Tables(spark, data_dir)["data_values"])
    store = new_store(spark, "sketches")
    store.replace_tables({sketches.UNIT_SKETCHES: sketches_df})
    return sketches.estimate_reporting_units(store.read(sketches.UNIT_SKETCHES))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly consumption quantiles per drug, as plausibility limits for new reports."""
    return sketches.consumption_quantiles(Tables(spark, data_dir).stock_lines())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw values per measure to detect defaults, placeholders and heaping."""
    return sketches.frequent_values(Tables(spark, data_dir).cell_versions())


def forecast_consumption(
    spark: SparkSession, data_dir: str, last_month: date = _FORECAST_FROM
) -> DataFrame:
    """Forecast consumption per facility and drug for the three months after ``last_month``."""
    return forecast.forecast_consumption(
        Tables(spark, data_dir).stock_lines(), last_month
    )


def predict_stockouts(
    spark: SparkSession, data_dir: str, month: date = _PREDICT_FROM
) -> DataFrame:
    """Predict stockout risk per facility and drug for the month after ``month``."""
    return stockouts.predict_stockouts(Tables(spark, data_dir).stock_lines(), month)


def impute_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing consumption values in stock reports."""
    return imputation.impute_consumption(Tables(spark, data_dir).stock_lines())


def packs_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate packs used per patient by drug and regimen, to convert targets into orders."""
    tables = Tables(spark, data_dir)
    return regimens.packs_per_patient(tables.stock_lines(), tables.patient_lines())


def segment_facilities(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Cluster facilities into six peer groups by regimen mix over the year up to ``month``."""
    trailing_year_df = Tables(spark, data_dir).patient_lines(
        shift_month(month, -11), month
    )
    return regimens.segment_facilities(trailing_year_df)


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reports by anomaly score for review before approval."""
    input_dfs = Tables(spark, data_dir).each("reports", "stock_items", "patient_items")
    return anomalies.report_anomaly_scores(*input_dfs)

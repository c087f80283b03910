"""Monthly patient count trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse.analytics.figures import (
    monthly_window,
    value_at_month_offset,
    filter_facility_patient_lines,
)
from tallyhouse.functions.values import safe_divide, sum_decimal
from tallyhouse.schemas import TOTAL


def regimen_mix(patient_lines: DataFrame) -> DataFrame:
    """Return each regimen's national share of patients per month, with the prior month's share."""
    patients = col("patients")
    national_total = F.sum(patients).over(Window.partitionBy("period_begin"))
    return (
        filter_facility_patient_lines(patient_lines)
        .groupBy("period_begin", "regimen_id")
        .agg(
            sum_decimal("total").alias("patients"),
            count_distinct("facility_id").alias("facilities"),
        )
        .withColumn("share", safe_divide(patients, national_total))
        .withColumn(
            "previous_share",
            value_at_month_offset("share", -1, monthly_window("regimen_id")),
        )
    )


def patient_growth(patient_lines: DataFrame) -> DataFrame:
    """Return monthly patients per facility with month-over-month and year-over-year changes."""
    patients = col("patients")
    window = monthly_window("facility_id")
    month_ago, year_ago = (
        value_at_month_offset("patients", -lag, window) for lag in (1, 12)
    )
    return (
        filter_facility_patient_lines(patient_lines)
        .groupBy("facility_id", "period_begin")
        .agg(sum_decimal("total").alias("patients"))
        .withColumns(
            {
                "month_change": (patients - month_ago).cast(TOTAL),
                "year_change": (patients - year_ago).cast(TOTAL),
                "year_ratio": safe_divide(patients, year_ago),
            }
        )
    )

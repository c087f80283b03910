"""Queries on drug consumption patterns and patient counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import consumption, patients
from tallyhouse.functions.periods import shift_month
from tallyhouse.models import trends
from tallyhouse.queries.inputs import AS_OF, CLOSED_MONTH, Tables
from tallyhouse.queries.shared_sql import MONTHLY_STOCK_METRICS, LINES


def top_drugs_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most dispensed drugs per parent site and quarter."""
    tables = Tables(spark, data_dir)
    return consumption.top_drugs_per_parent(tables.stock_lines(), tables["facility"])


TOP_DRUGS_PER_PARENT_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
totals AS (
    SELECT parent_id, date_trunc('quarter', period_begin)::DATE AS quarter_begin, drug_id,
           sum(dispensed_packs)::DECIMAL(28, 4) AS packs
    FROM figures JOIN facility ON id = facility_id WHERE parent_id IS NOT NULL
    GROUP BY ALL HAVING packs > 0
)
SELECT parent_id, quarter_begin,
       (row_number() OVER (peers ORDER BY packs DESC, drug_id))::INT AS rank, drug_id,
       packs AS dispensed_packs, packs::DOUBLE / sum(packs) OVER peers AS share
FROM totals WINDOW peers AS (PARTITION BY parent_id, quarter_begin) QUALIFY rank <= 5
"""


def facility_abc_classes(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Classify facilities by their share of each drug's consumption in the year ending ``month``."""
    trailing_year_df = Tables(spark, data_dir).stock_lines(
        shift_month(month, -11), month
    )
    return consumption.facility_abc_classes(trailing_year_df)


FACILITY_ABC_CLASSES_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
totals AS (
    SELECT drug_id, facility_id, sum(dispensed_packs)::DECIMAL(28, 4) AS packs FROM figures
    WHERE period_begin BETWEEN DATE '2023-06-01' AND DATE '2024-05-01' GROUP BY ALL HAVING packs > 0
),
ranked AS (
    SELECT *, row_number() OVER largest_first AS rank, sum(packs) OVER largest_first AS so_far,
           sum(packs) OVER (PARTITION BY drug_id) AS whole
    FROM totals WINDOW largest_first AS (PARTITION BY drug_id ORDER BY packs DESC, facility_id)
)
SELECT drug_id, facility_id, packs AS dispensed_packs, rank,
       so_far::DOUBLE / whole AS cumulative_share,
       CASE WHEN (so_far - packs) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - packs) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def drug_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of drugs dispensed in the same month, as delivery kit candidates."""
    return consumption.drug_bundles(Tables(spark, data_dir).stock_lines())


DRUG_BUNDLES_SQL = f"""
WITH RECURSIVE {MONTHLY_STOCK_METRICS},
dispensed AS (SELECT facility_id, period_begin, drug_id FROM figures WHERE dispensed_packs > 0),
subsets(facility_id, period_begin, drug_ids) AS (
    SELECT facility_id, period_begin, [drug_id] FROM dispensed
    UNION ALL
    SELECT facility_id, period_begin, list_append(drug_ids, drug_id)
    FROM subsets JOIN dispensed USING (facility_id, period_begin)
    WHERE len(drug_ids) < 4 AND drug_id > drug_ids[-1]
),
counted AS (
    SELECT drug_ids, count(*) AS baskets,
           (SELECT count(DISTINCT (facility_id, period_begin)) FROM dispensed) AS whole
    FROM subsets WHERE len(drug_ids) > 1 GROUP BY drug_ids
)
SELECT drug_ids, baskets, baskets / whole AS support FROM counted WHERE baskets * 50 >= whole
"""


def smoothed_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth consumption per facility and drug, as a stable basis for resupply."""
    return trends.smoothed_consumption(Tables(spark, data_dir).stock_lines())


SMOOTHED_CONSUMPTION_SQL = f"""
WITH {MONTHLY_STOCK_METRICS}
SELECT facility_id, drug_id, period_begin, dispensed_packs,
       list_reduce(list(dispensed_packs::DOUBLE) OVER series,
                   lambda level, packs: 0.3 * packs + 0.7 * level) AS smoothed
FROM figures WHERE dispensed_packs IS NOT NULL
WINDOW series AS (PARTITION BY facility_id, drug_id ORDER BY period_begin)
"""


def consumption_trends(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a linear consumption trend per facility and drug, extrapolated to the current month."""
    return trends.consumption_trends(Tables(spark, data_dir).stock_lines(), as_of)


CONSUMPTION_TRENDS_SQL = f"""
WITH {MONTHLY_STOCK_METRICS},
points AS (
    SELECT *, dispensed_packs::DOUBLE AS y, datediff('month', DATE '2024-07-01', period_begin) AS x
    FROM figures WHERE dispensed_packs IS NOT NULL
)
SELECT facility_id, drug_id, count(*) AS months, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS projected
FROM points GROUP BY ALL HAVING months >= 6
"""


def regimen_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regimen's national share of patients by month, with the prior month's share."""
    return patients.regimen_mix(Tables(spark, data_dir).patient_lines())


REGIMEN_MIX_SQL = f"""
WITH {LINES},
totals AS (
    SELECT period_begin, regimen_id, sum(total)::DECIMAL(28, 4) AS patients,
           count(DISTINCT facility_id) AS facilities
    FROM patient_lines WHERE dataset = 'F-MAPS' AND total IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT *, CASE WHEN sum(patients) OVER nation > 0
                   THEN patients::DOUBLE / sum(patients) OVER nation END AS share
    FROM totals WINDOW nation AS (PARTITION BY period_begin)
)
SELECT now.*, earlier.share AS previous_share
FROM shares AS now LEFT JOIN shares AS earlier ON earlier.regimen_id = now.regimen_id
 AND earlier.period_begin + INTERVAL 1 MONTH = now.period_begin
"""


def patient_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's patient count with month-over-month and year-over-year changes."""
    return patients.patient_growth(Tables(spark, data_dir).patient_lines())


PATIENT_GROWTH_SQL = f"""
WITH {LINES},
totals AS (
    SELECT facility_id, period_begin, sum(total)::DECIMAL(28, 4) AS patients
    FROM patient_lines WHERE dataset = 'F-MAPS' AND total IS NOT NULL GROUP BY ALL
)
SELECT now.*, (now.patients - m.patients)::DECIMAL(28, 4) AS month_change,
       (now.patients - y.patients)::DECIMAL(28, 4) AS year_change,
       CASE WHEN y.patients > 0 THEN now.patients::DOUBLE / y.patients END AS year_ratio
FROM totals AS now
LEFT JOIN totals AS m
       ON m.facility_id = now.facility_id AND m.period_begin + INTERVAL 1 MONTH = now.period_begin
LEFT JOIN totals AS y
       ON y.facility_id = now.facility_id AND y.period_begin + INTERVAL 1 YEAR = now.period_begin
"""

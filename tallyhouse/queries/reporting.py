"""Queries on the completeness and timeliness of facility reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import approvals, reporting
from tallyhouse.functions.periods import shift_month, window_months
from tallyhouse.queries.inputs import AS_OF, CLOSED_MONTH, Tables
from tallyhouse.queries.shared_sql import PERIOD_BEGIN, VALID_PERIOD


def reporting_completeness(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_12_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the share of facilities that reported, per parent site, dataset and month."""
    facility, reports = Tables(spark, data_dir).each("facility", "reports")
    return reporting.reporting_completeness(
        facility, reports, window_months(window, as_of)
    )


REPORTING_COMPLETENESS_SQL = """
WITH owed AS (
    SELECT *, unnest(range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE
              AS period_begin
    FROM (SELECT id AS facility_id, parent_id, unnest(['F-CDRR', 'F-MAPS']) AS dataset
          FROM facility WHERE parent_id IS NOT NULL)
)
SELECT parent_id, dataset, period_begin, count(DISTINCT owed.facility_id) AS expected,
       count(DISTINCT reports.facility_id) AS reported, reported / expected AS rate
FROM owed LEFT JOIN reports USING (facility_id, dataset, period_begin)
GROUP BY parent_id, dataset, period_begin
"""


def reporting_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from month end to report entry, to help size the backfill window."""
    return reporting.reporting_timeliness(Tables(spark, data_dir)["data_values"])


REPORTING_TIMELINESS_SQL = f"""
WITH delays AS (
    SELECT dataset, {PERIOD_BEGIN} AS period_begin,
           (min(entered_at)::DATE - last_day(period_begin))::INT AS delay
    FROM data_values WHERE {VALID_PERIOD} AND entered_at IS NOT NULL
    GROUP BY dataset, org_unit, period
)
SELECT dataset, period_begin, count(*) AS submissions, count(*) FILTER (delay <= 10) AS on_time,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days, max(delay) AS max_days
FROM delays GROUP BY ALL
"""


def reporting_gaps(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Find runs of consecutive missing months after a facility's first report in each dataset."""
    return reporting.reporting_gaps(Tables(spark, data_dir)["reports"], month)


REPORTING_GAPS_SQL = """
WITH owed AS (
    SELECT facility_id, dataset,
           unnest(range(min(period_begin), DATE '2024-06-01', INTERVAL 1 MONTH))::DATE
           AS period_begin
    FROM reports GROUP BY facility_id, dataset
),
missed AS (
    SELECT *, datediff('month', DATE '2000-01-01', period_begin)
              - row_number() OVER (PARTITION BY facility_id, dataset ORDER BY period_begin) AS run
    FROM owed ANTI JOIN reports USING (facility_id, dataset, period_begin)
)
SELECT facility_id, dataset, min(period_begin) AS gap_begin, max(period_begin) AS gap_end,
       count(*)::INT AS months, gap_end = DATE '2024-05-01' AS ongoing
FROM missed GROUP BY facility_id, dataset, run
"""


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 2% sample of reports for site audits, stratified by dataset and month."""
    return reporting.audit_sample(Tables(spark, data_dir)["reports"], seed=seed)


def approval_backlog(
    spark: SparkSession, data_dir: str, months: int = 24, as_of: date = AS_OF
) -> DataFrame:
    """Return report counts and time in status for each approval status, as of each month end."""
    logs, reports = Tables(spark, data_dir).each("report_logs", "reports")
    return approvals.approval_backlog(
        logs, reports, shift_month(as_of, 1 - months), as_of
    )


APPROVAL_BACKLOG_SQL = """
WITH standing AS (
    SELECT dataset, cutoff::DATE AS cutoff, description AS state, facility_id,
           (cutoff::DATE - logs.created::DATE)::INT AS age
    FROM report_logs AS logs JOIN reports USING (report_id)
    JOIN range(DATE '2022-08-01', DATE '2024-07-02', INTERVAL 1 MONTH) AS starts(cutoff)
      ON logs.created < cutoff
    WHERE description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_id, cutoff ORDER BY logs.created DESC, state) = 1
)
SELECT dataset, cutoff, state, count(*) AS report_count, count(DISTINCT facility_id) AS facilities,
       list(age ORDER BY age)[(count(*) + 1) // 2] AS median_days, max(age) AS max_days
FROM standing GROUP BY dataset, cutoff, state
"""

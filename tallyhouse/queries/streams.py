"""Streaming jobs, each run by replaying an input table in batches and restarting per batch."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.datasets import (
    CENTRAL_PATIENTS,
    FACILITY_DATASETS,
    FACILITY_STOCK,
    STANDALONE,
    STOCK_MEASURES,
)
from tallyhouse.operators.facilities import with_parent_code
from tallyhouse.operators.scope import select_values
from tallyhouse.queries import shared_sql as sql
from tallyhouse.queries.inputs import Tables, new_store
from tallyhouse.queries.loads import LOAD_FACILITY_STOCK_SQL
from tallyhouse.schemas import API_PAYLOADS, DATA_VALUES, FACILITY, STORED_STOCK_ITEMS
from tallyhouse.sources.payloads import DATA_VALUES_ENDPOINT, filter_by_endpoints
from tallyhouse.streaming import activity, alerts, ingest, reports
from tallyhouse.streaming.runner import replay


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming data-value responses into cells, processing each exactly once."""
    responses, categories = Tables(spark, data_dir).each("api_payloads", "category_map")
    store = new_store(spark, "stream")
    source = filter_by_endpoints(responses, DATA_VALUES_ENDPOINT)
    replay(
        source,
        API_PAYLOADS,
        lambda stream: ingest.ingest_payloads(stream, store, categories),
    )
    return store.read(ingest.INGESTED_CELLS).drop("written_on")


STREAM_PAYLOAD_INGEST_SQL = f"""
WITH {sql.RESPONSES}, {sql.RECORDS}
SELECT payload_seq, position, dataset, org_unit, period, element, category, value
FROM records JOIN category_map ON lower(records.combo) = lower(category_map.combo)
WHERE value IS NOT NULL
"""


def stream_standalone_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert standalone sites from incoming responses into the facility table."""
    tables = Tables(spark, data_dir)
    store = tables.copied("facility")
    source = filter_by_endpoints(tables["api_payloads"], STANDALONE)
    replay(
        source, API_PAYLOADS, lambda stream: ingest.keep_standalone_sites(stream, store)
    )
    return with_parent_code(store.read(FACILITY))


def stream_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of each cell as duplicates and corrections arrive."""
    values, categories = Tables(spark, data_dir).each("data_values", "category_map")
    store = new_store(spark, "stream")
    replay(
        values,
        DATA_VALUES,
        lambda stream: ingest.keep_latest_cells(stream, store, categories),
    )
    return store.read(ingest.LATEST_CELLS).drop("period_begin")


STREAM_LATEST_CELLS_SQL = f"""
WITH {sql.cells()}
SELECT dataset, org_unit, period, element, category, max(v.seq) AS seq,
       arg_max(v.value, v.seq) AS value, count(*) AS arrivals
FROM versions AS v GROUP BY ALL
"""


def stream_stock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update facility stock reports as their cells arrive."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, "stream")
    source = select_values(tables["data_values"], [FACILITY_STOCK])
    lookups = tables.lookups()
    replay(
        source,
        DATA_VALUES,
        lambda stream: reports.keep_stock_reports(stream, store, lookups),
    )
    items = reports.with_revisions(store, STORED_STOCK_ITEMS)
    return items.select("facility_id", "period_begin", "drug_id", *STOCK_MEASURES)


STREAM_STOCK_REPORTS_SQL = LOAD_FACILITY_STOCK_SQL


def stream_central_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain patient totals per parent site, replacing earlier values with corrections."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, "stream")
    source = select_values(tables["data_values"], [CENTRAL_PATIENTS])
    lookups = tables.lookups()
    replay(
        source,
        DATA_VALUES,
        lambda stream: reports.keep_central_patients(stream, store, lookups),
    )
    return reports.central_patient_totals(store)


STREAM_CENTRAL_PATIENTS_SQL = f"""
WITH {sql.load()} SELECT * EXCLUDE (dataset) FROM new_patients WHERE dataset = 'D-MAPS'
"""


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an org unit runs out of a product and another when it is restocked."""
    values, categories = Tables(spark, data_dir).each("data_values", "category_map")
    store = new_store(spark, "stream")
    source = select_values(values, [FACILITY_STOCK])
    replay(
        source,
        DATA_VALUES,
        lambda stream: alerts.raise_stockout_alerts(stream, store, categories),
    )
    return store.read(alerts.STOCKOUT_ALERTS).drop("written_on")


STREAM_STOCKOUT_ALERTS_SQL = f"""
WITH {sql.cells()},
taken AS (
    SELECT seq, org_unit, element, period, {sql.NUMBER} AS on_hand FROM versions
    WHERE dataset = 'F-CDRR' AND category = 'count' AND {sql.VALID_PERIOD} AND on_hand IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY org_unit, element ORDER BY seq)
)
SELECT *, if(on_hand <= 0, 'out', 'restocked') AS alert FROM taken
QUALIFY (on_hand <= 0)
        <> lag(on_hand <= 0, 1, false) OVER (PARTITION BY org_unit, element ORDER BY seq)
"""


def stream_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells entered per dataset over a seven-day sliding window."""
    values = Tables(spark, data_dir)["data_values"]
    store = new_store(spark, "stream")
    replay(
        values, DATA_VALUES, lambda stream: activity.keep_entry_counts(stream, store)
    )
    return store.read(activity.ENTRY_COUNTS)


STREAM_ENTRY_COUNTS_SQL = """
SELECT dataset, window_start, count(*) AS cells, count(*) - count(value) AS blank_cells
FROM (SELECT dataset, value, entered_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM data_values WHERE entered_at IS NOT NULL)
GROUP BY ALL
"""


def stream_entry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize data entry per org unit to track report completion time and duration."""
    values = Tables(spark, data_dir)["data_values"]
    store = new_store(spark, "stream")
    replay(
        values, DATA_VALUES, lambda stream: activity.keep_entry_sessions(stream, store)
    )
    return store.read(activity.ENTRY_SESSIONS).drop("end_month")


STREAM_ENTRY_SESSIONS_SQL = """
WITH paused AS (
    SELECT org_unit, entered_at, entered_at - INTERVAL 30 MINUTE
           > lag(entered_at) OVER (PARTITION BY org_unit ORDER BY entered_at) AS opens
    FROM data_values WHERE entered_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY org_unit ORDER BY entered_at) AS number
    FROM paused
)
SELECT org_unit, min(entered_at) AS session_start, max(entered_at) AS session_end, count(*) AS cells
FROM numbered GROUP BY org_unit, number
"""


def stream_report_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stock and patient reports by org unit and period, retaining unmatched reports."""
    values = Tables(spark, data_dir)["data_values"]
    store = new_store(spark, "stream")
    source = select_values(values, FACILITY_DATASETS)
    replay(
        source, DATA_VALUES, lambda stream: activity.keep_report_pairs(stream, store)
    )
    return store.read(activity.REPORT_PAIRS).drop("period_begin")


STREAM_REPORT_PAIRING_SQL = """
SELECT org_unit, period, min(entered_at) FILTER (dataset = 'F-CDRR') AS stock_at,
       min(entered_at) FILTER (dataset = 'F-MAPS') AS patients_at,
       CASE WHEN patients_at IS NULL THEN 'stock_only' WHEN stock_at IS NULL THEN 'patients_only'
            WHEN stock_at BETWEEN patients_at - INTERVAL 72 HOUR AND patients_at + INTERVAL 72 HOUR
            THEN 'paired' ELSE 'apart' END AS state
FROM data_values
WHERE dataset IN ('F-CDRR', 'F-MAPS') AND value IS NOT NULL AND entered_at IS NOT NULL
GROUP BY org_unit, period
"""

"""Report load queries, each run against a new store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from tallyhouse import schemas
from tallyhouse.datasets import (
    CENTRAL_PATIENTS,
    CENTRAL_STOCK,
    FACILITY_PATIENTS,
    FACILITY_STOCK,
    PATIENT_DATASETS,
    ROLLUP_MEASURES,
    STOCK_DATASETS,
    STOCK_MEASURES,
)
from tallyhouse.functions.periods import add_month_labels, relative_periods, shift_month
from tallyhouse.functions.values import sum_decimal
from tallyhouse.operators import cells, rejects, reports
from tallyhouse.operators.accounts import LOAD_RECONCILIATION
from tallyhouse.operators.forms import form_rows
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.reports import filter_reports, imported_id
from tallyhouse.operators.scope import select_values
from tallyhouse.plans import reconcile, report_load
from tallyhouse.plans.provenance import read_items
from tallyhouse.programme import STANDARD_PROGRAMME, STOCK, Measure, Programme
from tallyhouse.queries import shared_sql as sql
from tallyhouse.queries.inputs import AS_OF, Tables, midnight, new_store
from tallyhouse.sources.store import Snapshot, Store
from tallyhouse.workspace import materialize

_MONTH = ("facility_id", "period_begin")

# Category combos that the source has used for returned and donated packs since 2024.
RETURNS_AND_DONATIONS = Programme(
    (Measure("GiEscaPszqH", "returned"), Measure("Hnd6yORsIdi", "donated"))
)


def _load_all_months(spark: SparkSession, data_dir: str, dataset: str) -> Store:
    tables = Tables(spark, data_dir)
    store = new_store(spark, "reports")
    report_load.load_reports(
        store,
        tables["data_values"],
        tables.lookups(),
        [dataset],
        run_ts=midnight(AS_OF),
    )
    return store


def load_facility_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facility-level stock reports and return their items."""
    store = _load_all_months(spark, data_dir, FACILITY_STOCK)
    return store.read(schemas.STORED_STOCK_ITEMS).select(
        *_MONTH, "drug_id", *STOCK_MEASURES
    )


LOAD_FACILITY_STOCK_SQL = f"""
WITH {sql.load()}
SELECT facility_id, period_begin, drug_id, {sql.STOCK_COLUMNS}
FROM new_stock WHERE dataset = 'F-CDRR'
"""


def load_central_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load central stock reports, rolling up site consumption and stock to the parent site."""
    items = _load_all_months(spark, data_dir, CENTRAL_STOCK).read(
        schemas.STORED_STOCK_ITEMS
    )
    return items.select(*_MONTH, "drug_id", *STOCK_MEASURES, *ROLLUP_MEASURES.values())


LOAD_CENTRAL_STOCK_SQL = f"""
WITH {sql.load()} SELECT * EXCLUDE (dataset) FROM new_stock WHERE dataset = 'D-CDRR'
"""


def load_facility_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facility-level patient reports and return their items."""
    items = _load_all_months(spark, data_dir, FACILITY_PATIENTS).read(
        schemas.STORED_PATIENT_ITEMS
    )
    return items.select(*_MONTH, "regimen_id", col("total").cast(schemas.NUMBER))


LOAD_FACILITY_PATIENTS_SQL = f"""
WITH {sql.load()}
SELECT facility_id, period_begin, regimen_id, total::DECIMAL(18, 4) AS total
FROM new_patients WHERE dataset = 'F-MAPS'
"""


def load_central_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load central patient reports, rolling up patient counts per regimen to the parent site."""
    store = _load_all_months(spark, data_dir, CENTRAL_PATIENTS)
    return store.read(schemas.STORED_PATIENT_ITEMS).select(
        *_MONTH, "regimen_id", "total"
    )


LOAD_CENTRAL_PATIENTS_SQL = f"""
WITH {sql.load()} SELECT * EXCLUDE (dataset, sites) FROM new_patients WHERE dataset = 'D-MAPS'
"""


def load_added_measures(
    spark: SparkSession,
    data_dir: str,
    programme: Programme = RETURNS_AND_DONATIONS,
    after: str = "202312",
) -> DataFrame:
    """Load stock reports, evolving the schema to add a programme's measures after a given period.

    Returns all items. Earlier months are not rewritten, so their new columns read as null.
    """
    tables = Tables(spark, data_dir)
    store = new_store(spark, "reports")
    after_cutoff = col("period") > after
    for config, period_filter in (
        (STANDARD_PROGRAMME, ~after_cutoff),
        (programme, after_cutoff),
    ):
        values = tables["data_values"].filter(period_filter)
        lookups = tables.lookups(config)
        datasets = config.datasets(STOCK)
        report_load.load_reports(
            store, values, lookups, datasets, run_ts=midnight(AS_OF)
        )
    items = read_items(Snapshot(store), STOCK)
    key_cols = ("dataset", *_MONTH)
    return items.select(*key_cols, *items.drop("report_id", *key_cols).columns)


LOAD_ADDED_MEASURES_SQL = f"""
WITH added(combo, category) AS (VALUES ('giescapszqh', 'returned'), ('hnd6yorsidi', 'donated')),
extended AS (
    SELECT * FROM added
    UNION ALL SELECT * FROM category_map WHERE lower(combo) NOT IN (SELECT combo FROM added)
),
earlier AS (
    WITH {sql.load("(SELECT * FROM data_values WHERE period <= '202312')")} SELECT * FROM new_stock
),
later AS (
    WITH {sql.load("(SELECT * FROM data_values WHERE period > '202312')", categories="extended")}
    SELECT * FROM new_stock JOIN (
        SELECT dataset, facility_id, period_begin, target_id AS drug_id,
               max(num_value) FILTER (category = 'returned') AS returned,
               max(num_value) FILTER (category = 'donated') AS donated
        FROM decided WHERE reason IS NULL GROUP BY ALL
    ) USING (dataset, facility_id, period_begin, drug_id)
)
SELECT * FROM earlier UNION ALL BY NAME SELECT * FROM later
"""


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed values only if they reconcile, and return the reconciliation summary."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, "reports")
    reconcile.reconcile_load(
        store, tables["data_values"], tables.lookups(), run_ts=midnight(AS_OF)
    )
    return store.read(LOAD_RECONCILIATION)


RECONCILE_LOAD_SQL = f"""
WITH {sql.load()},
fates AS (
    SELECT v.dataset, v.period, num_value,
           CASE WHEN v.value IS NULL THEN 'blank'
                WHEN seq NOT IN (SELECT seq FROM versions) THEN 'unlisted'
                WHEN seq NOT IN (SELECT seq FROM cells) THEN 'superseded'
                WHEN summed IS NULL THEN 'discarded' WHEN reason IS NOT NULL THEN 'rejected'
                WHEN summed THEN 'summed' ELSE 'loaded' END AS fate
    FROM data_values AS v LEFT JOIN decided USING (seq)
),
given AS (
    SELECT dataset, period, {sql.PERIOD_BEGIN} AS period_begin, count(*) AS records,
           count(*) FILTER (fate = 'blank') AS blank,
           count(*) FILTER (fate = 'unlisted') AS unlisted,
           count(*) FILTER (fate = 'superseded') AS superseded,
           count(*) FILTER (fate = 'discarded') AS discarded,
           count(*) FILTER (fate = 'rejected') AS rejected,
           count(*) FILTER (fate = 'summed') AS summed, count(*) FILTER (fate = 'loaded') AS loaded,
           (sum(num_value) FILTER (fate IN ('summed', 'loaded')))::DECIMAL(28, 4) AS cell_sum
    FROM fates GROUP BY ALL
),
written AS (
    SELECT dataset, period_begin, count(DISTINCT facility_id) AS reports,
           count(coalesce(drug_id, regimen_id)) AS items,
           sum({sql.ITEM_SUM})::DECIMAL(28, 4) AS stored_sum
    FROM headers LEFT JOIN (SELECT * FROM new_stock UNION ALL BY NAME SELECT * FROM new_patients)
    USING (dataset, facility_id, period_begin) GROUP BY ALL
)
SELECT given.* EXCLUDE (period_begin), coalesce(reports, 0) AS report_count,
       coalesce(items, 0) AS item_count, stored_sum
FROM given LEFT JOIN written USING (dataset, period_begin)
"""


def run_monthly_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert last month's facility stock reports from raw responses into the stored reports.

    Returns that month's items after the load; ``reloaded`` flags the rows written by this run.
    """
    tables = Tables(spark, data_dir)
    store = tables.copied("reports", "stock_items")
    report_load.run_monthly_load(
        store, tables["api_payloads"], tables.lookups(), FACILITY_STOCK, as_of=as_of
    )
    partitions = {(FACILITY_STOCK, str(shift_month(as_of, -1)))}
    return store.read(schemas.STORED_STOCK_ITEMS, partitions).select(
        "facility_id",
        "drug_id",
        *STOCK_MEASURES,
        imported_id().isNull().alias("reloaded"),
    )


RUN_MONTHLY_LOAD_SQL = f"""
WITH {sql.RESPONSES}, {sql.RECORDS}, {sql.load("june_values")}, {sql.LINES}
SELECT facility_id, drug_id, {sql.STOCK_COLUMNS}, true AS reloaded
FROM new_stock WHERE dataset = 'F-CDRR'
UNION ALL
SELECT facility_id, drug_id, {sql.STOCK_COLUMNS}, false
FROM stock_lines ANTI JOIN headers USING (dataset, facility_id, period_begin)
WHERE dataset = 'F-CDRR' AND period_begin = DATE '2024-06-01'
"""


def backfill_reports(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_12_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill a window of all four datasets into the stored reports and summarise each report.

    ``kept_id`` is the original id of a report that the backfill did not overwrite.
    """
    tables = Tables(spark, data_dir)
    store = tables.copied("reports", "stock_items", "patient_items")
    report_load.backfill_reports(
        store, tables["data_values"], tables.lookups(), window=window, as_of=as_of
    )
    stock = filter_reports(
        store.read(schemas.STORED_STOCK_ITEMS), datasets=STOCK_DATASETS
    )
    patients = filter_reports(
        store.read(schemas.STORED_PATIENT_ITEMS), datasets=PATIENT_DATASETS
    )
    report_totals = (
        union_all([stock, patients])
        .groupBy("report_id")
        .agg(
            count("*").alias("item_count"),
            sum_decimal(coalesce("dispensed_packs", "total")).alias("quantity"),
            sum_decimal("aggr_consumed").alias("aggr_consumed"),
        )
    )
    return (
        store.read(schemas.STORED_REPORTS)
        .select(
            "report_id", "dataset", *_MONTH, imported_id().alias("kept_id"), "status"
        )
        .join(report_totals, "report_id", "left")
        .fillna(0, "item_count")
        .drop("report_id")
    )


BACKFILL_REPORTS_SQL = f"""
WITH {sql.load("(SELECT * FROM data_values WHERE period BETWEEN '202307' AND '202406')")},
kept AS (
    SELECT dataset, facility_id, period_begin, report_id, status
    FROM reports ANTI JOIN headers USING (dataset, facility_id, period_begin)
),
loaded AS (SELECT *, NULL::BIGINT AS report_id, 'pending' AS status FROM headers),
lines(dataset, facility_id, period_begin, kept_id, status, target_id, quantity, aggr_consumed) AS (
    SELECT kept.*, drug_id, dispensed_packs, aggr_consumed
    FROM kept LEFT JOIN stock_items USING (report_id) WHERE dataset LIKE '%CDRR'
    UNION ALL
    SELECT kept.*, regimen_id, total, NULL
    FROM kept LEFT JOIN patient_items USING (report_id) WHERE dataset LIKE '%MAPS'
    UNION ALL
    SELECT loaded.*, drug_id, dispensed_packs, aggr_consumed
    FROM loaded LEFT JOIN new_stock USING (dataset, facility_id, period_begin)
    WHERE dataset LIKE '%CDRR'
    UNION ALL
    SELECT loaded.*, regimen_id, total, NULL
    FROM loaded LEFT JOIN new_patients USING (dataset, facility_id, period_begin)
    WHERE dataset LIKE '%MAPS'
)
SELECT dataset, facility_id, period_begin, kept_id, status, count(target_id) AS item_count,
       sum(quantity)::DECIMAL(28, 4) AS quantity,
       sum(aggr_consumed)::DECIMAL(28, 4) AS aggr_consumed
FROM lines GROUP BY ALL
"""


def replace_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reload last month into the stored headers to show which approvals are reset to pending."""
    tables = Tables(spark, data_dir)
    store = tables.copied("reports")
    report_load.backfill_reports(
        store, tables["data_values"], tables.lookups(), window="LAST_MONTH", as_of=as_of
    )
    return store.read(schemas.STORED_REPORTS).select(
        "report_id", "dataset", *_MONTH, "status"
    )


REPLACE_REPORTS_SQL = f"""
WITH {sql.load("(SELECT * FROM data_values WHERE period = '202406')")}
SELECT report_id::VARCHAR AS report_id, dataset, facility_id, period_begin, status
FROM reports ANTI JOIN headers USING (dataset, facility_id, period_begin)
UNION ALL
SELECT concat_ws(':', dataset, facility_id, '202406'), *, 'pending' FROM headers
"""


def stage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed values into a staging table with the latest typed value per cell."""
    staged = cells.stage_cells(
        *Tables(spark, data_dir).each("data_values", "category_map")
    )
    store = new_store(spark, "staging")
    store.replace_tables({schemas.STAGED_CELLS: staged})
    return store.read(schemas.STAGED_CELLS)


STAGE_CELLS_SQL = f"""
WITH {sql.cells()}
SELECT dataset, org_unit, period, element, category, seq, period_begin,
       last_day(period_begin) AS period_end, num_value, date_value
FROM typed
"""


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine current cells that cannot be loaded, with the first matching rejection reason."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, "quarantine")
    with store.change() as txn:
        rows = materialize(form_rows(tables["data_values"], tables.lookups()))
        txn.replace(schemas.REJECTED_CELLS, rejects.rejected_cells(rows))
    quarantined = store.read(schemas.REJECTED_CELLS).drop("period_begin")
    return quarantined.withColumn("seq", col("seq").cast("bigint"))


REJECTED_CELLS_SQL = f"""
WITH {sql.load()}
SELECT seq, dataset, org_unit, period, element, category, value, reason FROM rejects
"""


def report_headers_and_logs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the header and log entry of each report that a load of landed values would write."""
    tables = Tables(spark, data_dir)
    headers = reports.build_headers(
        tables["data_values"], tables.lookups(), midnight(as_of)
    )
    return reports.report_logs(headers).select(
        "dataset",
        *_MONTH,
        "period_end",
        "status",
        "non_arv",
        "created",
        "updated",
        col("description").alias("log_description"),
        col("user_id").alias("log_user_id"),
    )


REPORT_HEADERS_AND_LOGS_SQL = f"""
WITH {sql.load()}
SELECT *, last_day(period_begin) AS period_end, 'pending' AS status,
       CASE WHEN dataset LIKE '%CDRR' THEN 0 END AS non_arv, TIMESTAMP '2024-07-15' AS created,
       TIMESTAMP '2024-07-15' AS updated, 'pending' AS log_description, 1::BIGINT AS log_user_id
FROM headers
"""


def last_month_consumption(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return last month's dispensed packs per facility and drug, directly from landed values."""
    tables = Tables(spark, data_dir)
    periods = relative_periods("LAST_MONTH", as_of)
    values = select_values(tables["data_values"], [FACILITY_STOCK], periods)
    items = reports.pivot_stock_items(
        form_rows(values, tables.lookups(), [FACILITY_STOCK])
    )
    return add_month_labels(items).select(
        "facility_id",
        "drug_id",
        "period_year",
        "period_month",
        col("dispensed_packs").alias("total"),
    )


LAST_MONTH_CONSUMPTION_SQL = f"""
SELECT facility_id, drug_id, 2024 AS period_year, 'June' AS period_month, dispensed_packs AS total
FROM ({LOAD_FACILITY_STOCK_SQL}) WHERE period_begin = DATE '2024-06-01'
"""

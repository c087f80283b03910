"""Queries for the dashboards, national stock and procurement tables, and month-end close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_format, lit, year

from tallyhouse import schemas
from tallyhouse.datasets import FACILITY_DATASETS
from tallyhouse.functions import periods
from tallyhouse.operators import dashboards, keys, procurement, reports
from tallyhouse.plans import dashboard_refresh, dashboard_upkeep, month_end, report_load
from tallyhouse.plans.importing import IMPORTABLE_TABLES
from tallyhouse.queries import shared_sql as sql
from tallyhouse.queries.inputs import AS_OF, DASHBOARD_MONTH, Tables, new_store
from tallyhouse.sources.bucketed import CO_BUCKETED_TABLES, write_bucketed
from tallyhouse.workspace import new_checkpoint_path


def refresh_dashboards(
    spark: SparkSession, data_dir: str, month: date = DASHBOARD_MONTH
) -> DataFrame:
    """Refresh one month of the dashboards and procurement tables, and return the dashboards."""
    tables = Tables(spark, data_dir)
    store = tables.copied("dashboard_totals", "procurement", "procurement_items")
    dashboard_refresh.refresh_dashboards(
        store, month, tables.stock_lines(), tables.patient_lines()
    )
    return store.read(schemas.STORED_DASHBOARDS)


def _refreshed_dashboards_sql(month_name: str) -> str:
    return f"""{sql.DASHBOARDS},
fresh AS (SELECT * FROM dashboards WHERE period_year = 2024 AND period_month = '{month_name}'),
refreshed AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT * FROM dashboard_totals
    ANTI JOIN fresh USING (dashboard, period_year, period_month, facility_id, target_id)
)"""


REFRESH_DASHBOARDS_SQL = (
    f"WITH {sql.LINES}, {_refreshed_dashboards_sql('April')} SELECT * FROM refreshed"
)


def backfill_dashboards(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_12_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Backfill a window with incremental dashboard updates, and compare old and new totals.

    ``change`` is ``added``, ``removed``, ``changed`` or ``same``; ``item_count`` is the new count.
    """
    tables = Tables(spark, data_dir)
    dashboard_table = dashboard_upkeep.COUNTED_DASHBOARDS
    store = tables.copied("reports", "stock_items", "patient_items", "procurement")
    dashboard_upkeep.enable_incremental_updates(store)
    old_df = store.read(dashboard_table).alias("old")
    report_load.backfill_dashboards(
        store, tables["data_values"], tables.lookups(), window=window, as_of=as_of
    )
    join_keys = ["dashboard", "period_begin", "facility_id", "target_id"]
    return old_df.join(
        store.read(dashboard_table).alias("new"), join_keys, "full"
    ).selectExpr(
        *join_keys,
        """CASE WHEN old.item_count IS NULL THEN 'added' WHEN new.item_count IS NULL THEN 'removed'
                WHEN old.total <=> new.total THEN 'same' ELSE 'changed' END AS change""",
        "old.total AS old_total",
        "new.total AS new_total",
        "coalesce(new.item_count, 0) AS item_count",
    )


def _dashboard_totals_sql(stock: str, patients: str) -> str:
    return f"""
SELECT dashboard, period_begin, facility_id, target_id, sum(figure)::DECIMAL(28, 4) AS total,
       count(*) AS n
FROM (
    SELECT 'consumption', period_begin, facility_id, drug_id, dispensed_packs
    FROM {stock} WHERE dataset = 'F-CDRR'
    UNION ALL SELECT 'stock', period_begin, facility_id, drug_id, count FROM {stock}
    UNION ALL SELECT 'patients', period_begin, facility_id, regimen_id, total
    FROM {patients} WHERE dataset = 'F-MAPS'
) AS stated(dashboard, period_begin, facility_id, target_id, figure)
GROUP BY ALL"""


BACKFILL_DASHBOARDS_SQL = f"""
WITH {sql.load("(SELECT * FROM data_values WHERE period BETWEEN '202307' AND '202406')")},
{sql.LINES},
stock_now AS (
    SELECT * FROM stock_lines ANTI JOIN headers USING (dataset, facility_id, period_begin)
    UNION ALL BY NAME SELECT * FROM new_stock
),
patients_now AS (
    SELECT * FROM patient_lines ANTI JOIN headers USING (dataset, facility_id, period_begin)
    UNION ALL BY NAME SELECT * FROM new_patients
)
SELECT dashboard, period_begin, facility_id, target_id,
       CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed'
            WHEN earlier.total IS DISTINCT FROM later.total THEN 'changed'
            ELSE 'same' END AS change,
       earlier.total AS old_total, later.total AS new_total, coalesce(later.n, 0) AS item_count
FROM ({_dashboard_totals_sql("stock_lines", "patient_lines")}) AS earlier
FULL JOIN ({_dashboard_totals_sql("stock_now", "patients_now")}) AS later
USING (dashboard, period_begin, facility_id, target_id)
"""


def month_end_close(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Sync, load and refresh last month from API payloads; return its dashboards by MFL code."""
    tables = Tables(spark, data_dir)
    store = tables.copied(*IMPORTABLE_TABLES)
    month_end.month_end_close(
        store, *tables.each("api_payloads", "category_map", "element_map"), as_of
    )
    last_month = lit(periods.shift_month(as_of, -1))
    mfl_codes_df = store.read(schemas.FACILITY).selectExpr(
        "id AS facility_id", "mflcode"
    )
    return (
        store.read(schemas.STORED_DASHBOARDS)
        .filter(col("period_year") == year(last_month))
        .filter(col("period_month") == date_format(last_month, "MMMM"))
        .join(mfl_codes_df, "facility_id")
        .select("dashboard", "mflcode", "target_id", "total")
    )


_IDS_IN_USE = """SELECT greatest((SELECT max(facility_id) FROM reports),
                                 (SELECT max(facility_id) FROM dashboard_totals))"""

MONTH_END_CLOSE_SQL = f"""
WITH {sql.RESPONSES}, {sql.UNITS}, {sql.RECORDS},
{sql.synced_facility_cte("centralised", "facility", "central_changes", _IDS_IN_USE)},
{sql.synced_facility_cte("merged", "centralised", "standalone_changes", _IDS_IN_USE)},
{sql.load("june_values", "merged")},
kept AS (SELECT * FROM reports ANTI JOIN headers USING (dataset, facility_id, period_begin)),
stock_lines AS (
    SELECT * FROM stock_items JOIN kept USING (report_id)
    UNION ALL BY NAME SELECT * FROM new_stock
),
patient_lines AS (
    SELECT * FROM patient_items JOIN kept USING (report_id)
    UNION ALL BY NAME SELECT * FROM new_patients
),
{_refreshed_dashboards_sql("June")}
SELECT dashboard, mflcode, target_id, total FROM refreshed JOIN merged ON merged.id = facility_id
WHERE period_year = 2024 AND period_month = 'June'
"""


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dashboards with all reported totals upserted over the estimates."""
    tables = Tables(spark, data_dir)
    reported_df = dashboards.dashboard_rows(
        tables.stock_lines(), tables.patient_lines()
    )
    return keys.replace_by_key(
        tables["dashboard_totals"], reported_df, dashboards.DASHBOARD_KEY
    )


REPLACE_BY_KEY_SQL = f"""
WITH {sql.LINES}, {sql.DASHBOARDS}
SELECT * FROM dashboards
UNION ALL
SELECT * FROM dashboard_totals
ANTI JOIN dashboards USING (dashboard, period_year, period_month, facility_id, target_id)
"""


def _dashboard_sql(name: str, product: str) -> str:
    return f"""
WITH {sql.LINES}, {sql.DASHBOARDS}
SELECT period_year, period_month, facility_id, target_id AS {product}, total
FROM dashboards WHERE dashboard = '{name}'
"""


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full consumption dashboard: packs dispensed per facility, drug and month."""
    return dashboards.monthly_consumption(Tables(spark, data_dir).stock_lines())


MONTHLY_CONSUMPTION_SQL = _dashboard_sql("consumption", "drug_id")


def monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full patient dashboard: patients per facility, regimen and month."""
    return dashboards.monthly_patients(Tables(spark, data_dir).patient_lines())


MONTHLY_PATIENTS_SQL = _dashboard_sql("patients", "regimen_id")


def monthly_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full stock dashboard: packs on hand per facility, drug and month."""
    return dashboards.monthly_stock(Tables(spark, data_dir).stock_lines())


MONTHLY_STOCK_SQL = _dashboard_sql("stock", "drug_id")


def filter_reports(
    spark: SparkSession, data_dir: str, month: date = DASHBOARD_MONTH
) -> DataFrame:
    """Return the facility-level reports that feed one month's dashboards."""
    headers_df = Tables(spark, data_dir)["reports"]
    return reports.filter_reports(headers_df, month, month, FACILITY_DATASETS)


FILTER_REPORTS_SQL = """
SELECT * FROM reports WHERE period_begin = DATE '2024-04-01' AND dataset IN ('F-CDRR', 'F-MAPS')
"""


def month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's year and month labels, as used by dashboards and procurement."""
    headers_df = Tables(spark, data_dir)["reports"]
    return periods.add_month_labels(headers_df.select("report_id", "period_begin"))


MONTH_LABELS_SQL = """
SELECT report_id, period_begin, year(period_begin)::INT AS period_year,
       monthname(period_begin) AS period_month, strftime(period_begin, '%b') AS short_month
FROM reports
"""


def report_lines(
    spark: SparkSession, data_dir: str, first: date = date(2024, 1, 1), months: int = 3
) -> DataFrame:
    """Export denormalised stock items (a quarter by default), partitioned by dataset and month."""
    tables = Tables(spark, data_dir)
    sites_df = tables["facility"].selectExpr(
        "id AS facility_id", "mflcode", "name AS facility_name"
    )
    lines_df = tables.stock_lines(first, periods.shift_month(first, months - 1))
    extract_df = lines_df.join(sites_df, "facility_id", "left").select(
        *("report_id", "dataset", "period_begin", "status"),
        *("facility_id", "mflcode", "facility_name"),
        *("drug_id", "received", "dispensed_packs", "count"),
    )
    output_path = new_checkpoint_path(spark, "report-lines")
    extract_df.write.partitionBy("dataset", "period_begin").parquet(output_path)
    return (
        spark.read.schema(extract_df.schema)
        .parquet(output_path)
        .select(*extract_df.columns)
    )


REPORT_LINES_SQL = f"""
WITH {sql.LINES}
SELECT report_id, dataset, period_begin, status, facility_id, mflcode, name AS facility_name,
       drug_id, received, dispensed_packs, count
FROM stock_lines LEFT JOIN facility ON facility.id = facility_id
WHERE period_begin BETWEEN DATE '2024-01-01' AND DATE '2024-03-01'
"""


def procurement_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per transaction year and month name, with the parsed month (null if invalid)."""
    plan_df, orders_df = Tables(spark, data_dir).each(
        "procurement", "procurement_items"
    )
    order_counts_df = (
        orders_df.join(plan_df, orders_df["procurement_id"] == plan_df["id"])
        .groupBy("transaction_year", "transaction_month")
        .agg(count("*").alias("order_count"))
    )
    return periods.add_procurement_month(order_counts_df)


PROCUREMENT_MONTH_SQL = f"""
WITH {sql.PROCUREMENT_PLAN}
SELECT transaction_year, transaction_month, count(*) AS order_count, period_begin
FROM procurement_items JOIN plan ON plan.id = procurement_id GROUP BY ALL
"""


def procurement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier order with its drug and the month in which it is due."""
    plan_df, orders_df = Tables(spark, data_dir).each(
        "procurement", "procurement_items"
    )
    lines_df = procurement.procurement_lines(plan_df, orders_df)
    return lines_df.select(*orders_df.columns, "drug_id", "period_begin")


PROCUREMENT_LINES_SQL = f"WITH {sql.PROCUREMENT_PLAN} SELECT * FROM order_lines"


def bucketed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket reports and procurement by their join keys, and read all lines without a shuffle.

    ``quantity`` is packs dispensed for ``stock``, the total for ``patients`` and packs ordered for
    ``order``. Each line has the id, month and facility (if any) of its parent report or plan row.
    """
    source = Tables(spark, data_dir)
    bucketed = Tables(spark, new_checkpoint_path(spark, "bucketed"))
    dfs_by_table = {
        table: source[table.name] for group in CO_BUCKETED_TABLES for table in group
    }
    write_bucketed(spark, dfs_by_table, bucketed.data_dir)
    orders_df = procurement.procurement_lines(
        *bucketed.each("procurement", "procurement_items")
    )
    header_cols = "report_id", "period_begin", "facility_id"
    return (
        bucketed.stock_lines()
        .selectExpr("'stock'", *header_cols, "drug_id", "dispensed_packs")
        .union(
            bucketed.patient_lines().selectExpr(
                "'patients'", *header_cols, "regimen_id", "total"
            )
        )
        .union(
            orders_df.selectExpr(
                "'order'",
                "procurement_id",
                "period_begin",
                "NULL",
                "drug_id",
                "quantity",
            )
        )
        .toDF(
            "kind", "owner_id", "period_begin", "facility_id", "target_id", "quantity"
        )
    )


BUCKETED_LINES_SQL = f"""
WITH {sql.LINES}, {sql.PROCUREMENT_PLAN}
SELECT 'stock' AS kind, report_id AS owner_id, period_begin, facility_id, drug_id AS target_id,
       dispensed_packs AS quantity
FROM stock_lines
UNION ALL
SELECT 'patients', report_id, period_begin, facility_id, regimen_id, total FROM patient_lines
UNION ALL SELECT 'order', procurement_id, period_begin, NULL, drug_id, quantity FROM order_lines
"""


def future_supplier_orders(
    spark: SparkSession, data_dir: str, month: date = DASHBOARD_MONTH
) -> DataFrame:
    """Aggregate supplier orders due after ``month`` per drug, with the first and last due month."""
    return procurement.supplier_pipeline(procurement_lines(spark, data_dir), month)


FUTURE_SUPPLIER_ORDERS_SQL = f"""
WITH {sql.PROCUREMENT_PLAN}
SELECT drug_id, count(*) AS order_count, sum(quantity)::DECIMAL(28, 4) AS quantity,
       min(period_begin) AS first_month, max(period_begin) AS last_month
FROM order_lines WHERE period_begin > DATE '2024-04-01' AND drug_id IS NOT NULL GROUP BY ALL
"""


def packs_on_order(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the packs on order per drug that are due after the month of ``as_of``."""
    future_orders_df = future_supplier_orders(
        spark, data_dir, periods.shift_month(as_of, 0)
    )
    return future_orders_df.select("drug_id", "quantity")


PACKS_ON_ORDER_SQL = f"""
WITH {sql.PROCUREMENT_PLAN}
SELECT drug_id, sum(quantity)::DECIMAL(28, 4) AS quantity
FROM order_lines WHERE period_begin > DATE '2024-07-01' AND drug_id IS NOT NULL GROUP BY ALL
"""


def national_stock(
    spark: SparkSession, data_dir: str, month: date = DASHBOARD_MONTH
) -> DataFrame:
    """Upsert a month's national issues, receipts, closing stock and future orders per drug."""
    plan_df, orders_df = Tables(spark, data_dir).each(
        "procurement", "procurement_items"
    )
    store = new_store(spark, "dashboards")
    with store.change() as txn:
        dashboard_refresh.upsert_national_stock(txn, plan_df, orders_df, month)
    return store.read(schemas.NATIONAL_STOCK)


NATIONAL_STOCK_SQL = f"""
WITH {sql.PROCUREMENT_PLAN}
SELECT drug_id, 2024 AS period_year, 'Apr' AS period_month,
       sum(issues)::DECIMAL(28, 4) AS issue_total, sum(receipts)::DECIMAL(28, 4) AS received_total,
       sum(closing)::DECIMAL(28, 4) AS soh_total, quantity AS supplier_total
FROM plan JOIN ({FUTURE_SUPPLIER_ORDERS_SQL}) USING (drug_id)
WHERE period_begin = DATE '2024-04-01' GROUP BY drug_id, quantity
"""


def national_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum packs dispensed across all facilities per drug and month."""
    return procurement.national_consumption(Tables(spark, data_dir).stock_lines())


NATIONAL_CONSUMPTION_SQL = f"""
WITH {sql.MONTHLY_STOCK_METRICS}
SELECT drug_id, period_begin, sum(dispensed_packs)::DECIMAL(28, 4) AS consumed
FROM figures GROUP BY ALL
"""


def update_monthly_consumption(
    spark: SparkSession, data_dir: str, month: date = DASHBOARD_MONTH
) -> DataFrame:
    """Write the procurement plan with a month's estimates replaced by reported consumption."""
    tables = Tables(spark, data_dir)
    consumption_df = procurement.national_consumption(tables.stock_lines(month, month))
    updated_df = procurement.update_monthly_consumption(
        tables["procurement"], consumption_df
    )
    stored_df = _write_flagged(schemas.STORED_PROCUREMENT, updated_df, "matched")
    return stored_df.drop("issues", "receipts", "closing")


UPDATE_MONTHLY_CONSUMPTION_SQL = f"""
WITH {sql.PROCUREMENT_PLAN},
april AS (SELECT * FROM ({NATIONAL_CONSUMPTION_SQL}) WHERE period_begin = DATE '2024-04-01')
SELECT id, drug_id, transaction_year, transaction_month,
       if(april.drug_id IS NULL, monthly_consumption, consumed) AS monthly_consumption,
       april.drug_id IS NOT NULL AS matched
FROM plan LEFT JOIN april USING (drug_id, period_begin)
"""


def reset_future_receipts(
    spark: SparkSession, data_dir: str, month: date = DASHBOARD_MONTH
) -> DataFrame:
    """Write the supplier orders, reopening any marked as received but due after ``month``."""
    orders_df, plan_df = Tables(spark, data_dir).each(
        "procurement_items", "procurement"
    )
    corrected_df = procurement.reset_future_receipts(orders_df, plan_df, month)
    return _write_flagged(schemas.PROCUREMENT_ITEMS, corrected_df, "changed")


RESET_FUTURE_RECEIPTS_SQL = f"""
WITH {sql.PROCUREMENT_PLAN},
flagged AS (
    SELECT *, id IN (
        SELECT id FROM order_lines
        WHERE procurement_status_id = 3 AND period_begin > DATE '2024-04-01'
    ) AS changed
    FROM procurement_items
)
SELECT * REPLACE (if(changed, 2, procurement_status_id) AS procurement_status_id) FROM flagged
"""


def _write_flagged(table: schemas.Table, rows: DataFrame, flag_col: str) -> DataFrame:
    """Write a table with an extra boolean column marking corrected rows, and read it back."""
    flagged_table = schemas.Table(table.name, {**table.columns, flag_col: "boolean"})
    store = new_store(rows.sparkSession, "procurement")
    store.replace_tables({flagged_table: rows})
    return store.read(flagged_table)

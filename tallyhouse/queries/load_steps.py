"""Queries for each step of a report load, to trace lineage from raw values to report items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from tallyhouse.datasets import CENTRAL_PATIENTS, CENTRAL_STOCK, DATASETS
from tallyhouse.functions import periods, text, values
from tallyhouse.operators import cells, forms, reports, rollups, routing
from tallyhouse.operators.scope import select_values
from tallyhouse.queries import shared_sql as sql
from tallyhouse.queries.inputs import AS_OF, Tables, midnight
from tallyhouse.schemas import STORED_LOGS, STORED_REPORTS

_ROW = ("facility_id", "period_begin", "target_id", "element")
_REPORT_ID = "concat_ws(':', dataset, facility_id, strftime(period_begin, '%Y%m'))"


def _current_cells(tables: Tables) -> DataFrame:
    return cells.dedupe_cells(tables.cell_versions())


def _cells_with_report_keys(
    spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    tables = Tables(spark, data_dir)
    lookups = tables.lookups()
    routed_df = routing.route_values(
        select_values(tables["data_values"], datasets), lookups
    )
    return routing.assign_report_keys(cells.dedupe_cells(routed_df), lookups.sites)


def _usable_rows(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return forms.filter_usable_rows(
        forms.form_rows(tables["data_values"], tables.lookups(), datasets)
    )


def scan_table(
    spark: SparkSession, data_dir: str, name: str = "data_values"
) -> DataFrame:
    """Read an input table with its declared schema, as the jobs do."""
    return Tables(spark, data_dir)[name]


SCAN_TABLE_SQL = "SELECT * FROM data_values"


def relative_periods(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the raw values that a load reads per relative window, dataset and period."""
    by_window = {
        window: periods.relative_periods(window, as_of)
        for window in periods.RELATIVE_WINDOWS
    }
    windows = array(
        *(when(col("period").isin(months), name) for name, months in by_window.items())
    )
    raw_df = Tables(spark, data_dir)["data_values"]
    return (
        select_values(raw_df, DATASETS, max(by_window.values(), key=len))
        .groupBy("dataset", "period")
        .agg(count("*").alias("landed"))
        .select(explode(array_compact(windows)).alias("window_name"), "*")
    )


RELATIVE_PERIODS_SQL = f"""
SELECT window_name, dataset, period, count(*) AS landed
FROM data_values JOIN (VALUES
    ('LAST_MONTH', '202406'), ('LAST_3_MONTHS', '202404'), ('LAST_6_MONTHS', '202401'),
    ('LAST_9_MONTHS', '202310'), ('LAST_12_MONTHS', '202307')
) AS windows(window_name, oldest) ON period BETWEEN oldest AND '202406'
WHERE {sql.VALID_PERIOD} GROUP BY ALL
"""


def filter_reported_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-null value."""
    return cells.filter_reported_values(Tables(spark, data_dir)["data_values"])


FILTER_REPORTED_VALUES_SQL = "SELECT * FROM data_values WHERE value IS NOT NULL"


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw combo spelling, with the lowercase form used as the join key."""
    combo_counts_df = Tables(spark, data_dir)["data_values"].groupBy("combo").count()
    spellings_df = combo_counts_df.selectExpr(
        "combo AS spelling", "combo", "count AS row_count"
    )
    return text.lowercase_columns(spellings_df, "combo")


FOLD_CASE_SQL = """
SELECT v.combo AS spelling, lower(v.combo) AS combo, count(*) AS row_count
FROM data_values AS v GROUP BY v.combo
"""


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported values that have a known combo, with the measure it maps to."""
    return Tables(spark, data_dir).cell_versions()


DECODE_CATEGORIES_SQL = f"WITH {sql.cells()} SELECT * FROM versions"


def dedupe_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cells, keeping the most recently ingested version of each."""
    return _current_cells(Tables(spark, data_dir))


DEDUPE_CELLS_SQL = f"WITH {sql.cells()} SELECT * FROM cells"


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw period string, with its start and end dates (null if invalid)."""
    raw_df = Tables(spark, data_dir)["data_values"]
    return periods.add_period_bounds(
        raw_df.groupBy("period").agg(count("*").alias("row_count"))
    )


PERIOD_BOUNDS_SQL = f"""
SELECT period, count(*) AS row_count, {sql.PERIOD_BEGIN} AS period_begin,
       last_day(period_begin) AS period_end
FROM data_values GROUP BY period
"""


def type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported string value with the number or date parsed from it."""
    parsed_df = values.parse_typed_values(Tables(spark, data_dir).cell_versions())
    return parsed_df.select("seq", "category", "value", "num_value", "date_value")


TYPE_VALUES_SQL = f"""
WITH {sql.cells()}
SELECT seq, category, value, CASE WHEN category <> 'expiry_date' THEN {sql.NUMBER} END AS num_value,
       CASE WHEN category = 'expiry_date' THEN {sql.DATE} END AS date_value
FROM versions
"""


def resolve_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the drug or regimen for each current cell."""
    tables = Tables(spark, data_dir)
    resolved_df = routing.resolve_element(_current_cells(tables), tables["element_map"])
    return resolved_df.select("seq", "element", "target_report", "target_id")


RESOLVE_ELEMENT_SQL = f"""
WITH {sql.cells()}
SELECT seq, element, target_report, target_id FROM cells LEFT JOIN element_map USING (element)
"""


def resolve_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the reporting facility and its parent for each current cell."""
    tables = Tables(spark, data_dir)
    resolved_df = routing.resolve_facility(
        _current_cells(tables), tables.lookups().sites
    )
    return resolved_df.select("seq", "org_unit", "site_id", "parent_id")


RESOLVE_FACILITY_SQL = f"""
WITH {sql.load()}
SELECT seq, org_unit, site_id, parent_id FROM cells LEFT JOIN sites USING (org_unit)
"""


def route_rollup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each central stock cell's roll-up flag and the facility it is assigned to."""
    routed_df = _cells_with_report_keys(spark, data_dir, CENTRAL_STOCK)
    return routed_df.select(
        "seq", "org_unit", "element", "category", "summed", "facility_id"
    )


ROUTE_ROLLUP_CELLS_SQL = f"""
WITH {sql.load()}
SELECT seq, org_unit, element, category, summed, facility_id FROM routed WHERE dataset = 'D-CDRR'
"""


def resolve_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent site that each central patient cell rolls up to, if any."""
    return _cells_with_report_keys(spark, data_dir, CENTRAL_PATIENTS).select(
        "seq", "org_unit", "facility_id"
    )


RESOLVE_PARENT_SQL = f"""
WITH {sql.load()} SELECT seq, org_unit, facility_id FROM routed WHERE dataset = 'D-MAPS'
"""


def attach_report_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report id of each cell that has a complete report key."""
    keyed_df = _cells_with_report_keys(spark, data_dir, *DATASETS).dropna(
        subset=routing.REPORT_KEY
    )
    return reports.attach_report_id(keyed_df).select("seq", "report_id")


ATTACH_REPORT_ID_SQL = f"""
WITH {sql.load()}
SELECT seq, {_REPORT_ID} AS report_id
FROM routed JOIN headers USING (dataset, facility_id, period_begin)
"""


def rollup_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum site consumption and stock on hand per parent, month and roll-up element."""
    rollup_df = rollups.rollup_stock(_usable_rows(spark, data_dir, CENTRAL_STOCK))
    return rollup_df.select(*_ROW, "aggr_consumed", "aggr_on_hand", "sites")


ROLLUP_STOCK_SQL = f"""
WITH {sql.load()}
SELECT facility_id, period_begin, target_id, element,
       (sum(num_value) FILTER (category = 'dispensed_packs'))::DECIMAL(28, 4) AS aggr_consumed,
       (sum(num_value) FILTER (category = 'count'))::DECIMAL(28, 4) AS aggr_on_hand,
       count(DISTINCT org_unit) AS sites
FROM checked WHERE rolls_up AND fault IS NULL GROUP BY ALL
"""


def rollup_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum site patient counts per parent, month and element."""
    rollup_df = rollups.rollup_patients(_usable_rows(spark, data_dir, CENTRAL_PATIENTS))
    return rollup_df.select(*_ROW, "total", "sites")


ROLLUP_PATIENTS_SQL = f"""
WITH {sql.load()}
SELECT facility_id, period_begin, target_id, element, sum(num_value)::DECIMAL(28, 4) AS total,
       count(*) AS sites
FROM checked WHERE dataset = 'D-MAPS' AND fault IS NULL GROUP BY ALL
"""


def drop_rollup_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption and stock on hand for the central stock rows that are not rolled up."""
    site_rows_df = rollups.drop_rollup_inputs(
        _usable_rows(spark, data_dir, CENTRAL_STOCK)
    )
    return site_rows_df.select(*_ROW, "dispensed_packs", "count")


DROP_ROLLUP_INPUTS_SQL = f"""
WITH {sql.load()}
SELECT facility_id, period_begin, target_id, element,
       max(num_value) FILTER (category = 'dispensed_packs') AS dispensed_packs,
       max(num_value) FILTER (category = 'count') AS count
FROM routed JOIN headers USING (dataset, facility_id, period_begin)
WHERE dataset = 'D-CDRR' AND target_id IS NOT NULL AND NOT summed AND category <> 'total'
GROUP BY ALL
"""


def append_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union site-level rows and roll-ups into the candidate rows for central stock report items."""
    rows_df = _usable_rows(spark, data_dir, CENTRAL_STOCK)
    union_df = rollups.append_rollups(
        rollups.drop_rollup_inputs(rows_df), rollups.rollup_stock(rows_df)
    )
    return union_df.select(
        *_ROW, "dispensed_packs", "count", "aggr_consumed", "aggr_on_hand"
    )


APPEND_ROLLUPS_SQL = f"""
SELECT * FROM ({DROP_ROLLUP_INPUTS_SQL})
UNION ALL BY NAME SELECT * EXCLUDE (sites) FROM ({ROLLUP_STOCK_SQL})
"""


def pivot_stock_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stock items that loading both stock datasets would write."""
    return reports.pivot_stock_items(_usable_rows(spark, data_dir, *DATASETS))


PIVOT_STOCK_ITEMS_SQL = f"""
WITH {sql.load()}
SELECT facility_id, period_begin, * EXCLUDE (facility_id, period_begin) FROM new_stock
"""


def pivot_patient_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the patient items that loading both patient datasets would write."""
    return reports.pivot_patient_items(_usable_rows(spark, data_dir, *DATASETS))


PIVOT_PATIENT_ITEMS_SQL = f"""
WITH {sql.load()} SELECT facility_id, period_begin, dataset, regimen_id, total FROM new_patients
"""


def report_headers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Preview the report headers that loading all datasets would write."""
    tables = Tables(spark, data_dir)
    headers_df = reports.build_headers(
        tables["data_values"], tables.lookups(), midnight(as_of)
    )
    return STORED_REPORTS.conform(headers_df)


REPORT_HEADERS_SQL = f"""
WITH {sql.load()}
SELECT {_REPORT_ID} AS report_id, 'pending' AS status, TIMESTAMP '2024-07-15' AS created,
       TIMESTAMP '2024-07-15' AS updated, dataset, period_begin,
       last_day(period_begin) AS period_end, CASE WHEN dataset LIKE '%CDRR' THEN 0 END AS non_arv,
       facility_id
FROM headers
"""


def report_logs(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Preview the audit log rows that loading all datasets would write."""
    return STORED_LOGS.conform(
        reports.report_logs(report_headers(spark, data_dir, as_of))
    )


REPORT_LOGS_SQL = f"""
SELECT report_id, status AS description, created, 1::BIGINT AS user_id, dataset, period_begin,
       facility_id
FROM ({REPORT_HEADERS_SQL})
"""


def audit_stamps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each stored report's last update time and the audit timestamps a reload would set."""
    stored_df = Tables(spark, data_dir)["reports"].selectExpr(
        "report_id", "updated AS last_updated"
    )
    return periods.add_audit_timestamps(stored_df, midnight(as_of))


AUDIT_STAMPS_SQL = """
SELECT report_id, reports.updated AS last_updated, TIMESTAMP '2024-07-15' AS created,
       TIMESTAMP '2024-07-15' AS updated
FROM reports
"""

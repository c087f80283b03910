"""Data quality checks on landed data and stored reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import consistency, quality
from tallyhouse.datasets import FACILITY_STOCK
from tallyhouse.functions.periods import relative_periods, window_months
from tallyhouse.operators import cells
from tallyhouse.operators.forms import form_rows
from tallyhouse.operators.procurement import procurement_lines
from tallyhouse.operators.reports import build_headers, pivot_stock_items
from tallyhouse.operators.scope import select_values
from tallyhouse.queries import shared_sql as sql
from tallyhouse.queries.inputs import AS_OF, Tables

_REPORT_TABLES = ("reports", "stock_items", "patient_items")


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data-value responses for parse errors, missing arrays and duplicates before a load."""
    return quality.payload_audit(Tables(spark, data_dir)["api_payloads"])


PAYLOAD_AUDIT_SQL = f"""
WITH {sql.RESPONSES}, {sql.RECORDS},
counted AS (SELECT payload_seq, count(*) AS listed, count(value) AS filled FROM records GROUP BY 1)
SELECT payload_seq, request_key AS dataset,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN json_type(doc, '$.dataValues') = 'ARRAY' THEN 'ok' ELSE 'no_values' END AS state,
       coalesce(listed, 0) AS entry_count, coalesce(listed - filled, 0) AS blank_count,
       CASE WHEN state = 'ok' THEN
           nullif(min(payload_seq) OVER (PARTITION BY request_key, body), payload_seq)
       END AS repeat_of
FROM responses LEFT JOIN counted USING (payload_seq) WHERE endpoint = 'datavalues'
"""


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source ids missing from the lookup tables, with the number of rows each affects."""
    tables = Tables(spark, data_dir).each(
        "data_values", "category_map", "facility", "element_map"
    )
    return quality.unmapped_codes(*tables)


UNMAPPED_CODES_SQL = """
SELECT kind, source_id, count(*) AS row_count, count(DISTINCT period) AS period_count,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT 'org_unit', org_unit, period, seq FROM data_values ANTI JOIN facility USING (org_unit)
    UNION ALL
    SELECT 'element', element, period, seq FROM data_values LEFT JOIN element_map USING (element)
    WHERE target_id IS NULL
    UNION ALL
    SELECT 'combo', lower(combo), period, seq FROM data_values
    WHERE lower(combo) NOT IN (SELECT lower(combo) FROM category_map)
) AS misses(kind, source_id, period, seq)
GROUP BY ALL
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the landed values, facility table and report tables."""
    tables = Tables(spark, data_dir).each("data_values", "facility", *_REPORT_TABLES)
    return quality.key_violations(*tables)


DUPLICATE_KEYS_SQL = """
SELECT table_name, key_values, count(*) AS row_count
FROM (
    SELECT 'data_values', [dataset, org_unit, period, element, lower(combo)] FROM data_values
    UNION ALL SELECT 'facility', [org_unit] FROM facility WHERE org_unit IS NOT NULL
    UNION ALL SELECT 'reports', [dataset, facility_id::TEXT, period_begin::TEXT] FROM reports
    UNION ALL SELECT 'stock_items', [report_id::TEXT, drug_id::TEXT] FROM stock_items
    UNION ALL SELECT 'patient_items', [report_id::TEXT, regimen_id::TEXT] FROM patient_items
) AS keyed(table_name, key_values)
GROUP BY ALL HAVING count(*) > 1
"""


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of corrected cells, which a last-write-wins load discards."""
    return cells.cell_history(Tables(spark, data_dir).cell_versions())


CELL_HISTORY_SQL = f"""
WITH {sql.cells()},
changes AS (
    SELECT *, lag(value) OVER (
        PARTITION BY dataset, org_unit, period, element, category ORDER BY seq) AS previous_value
    FROM versions QUALIFY value IS DISTINCT FROM previous_value
)
SELECT seq, dataset, org_unit, period, element, category, (row_number() OVER cell)::INT AS version,
       value, previous_value, lead(seq) OVER cell AS superseded_seq
FROM changes
WINDOW cell AS (PARTITION BY dataset, org_unit, period, element, category ORDER BY seq)
QUALIFY version > 1 OR superseded_seq IS NOT NULL
"""


def reload_diff(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_12_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the consumption and stock values that a reload would add, remove or change."""
    tables = Tables(spark, data_dir)
    months = window_months(window, as_of)
    lookups = tables.lookups()
    values = select_values(
        tables["data_values"], [FACILITY_STOCK], relative_periods(window, as_of)
    )
    return quality.reload_diff(
        build_headers(values, lookups),
        pivot_stock_items(form_rows(values, lookups, [FACILITY_STOCK])),
        tables.stock_lines(min(months), max(months)),
    )


RELOAD_DIFF_SQL = f"""
WITH reloaded AS (
    SELECT * FROM data_values WHERE dataset = 'F-CDRR' AND period BETWEEN '202307' AND '202406'
),
{sql.load("reloaded")}, {sql.MONTHLY_STOCK_METRICS},
stored AS (SELECT * FROM figures SEMI JOIN headers USING (facility_id, period_begin))
SELECT facility_id, period_begin, drug_id,
       CASE WHEN stored.drug_id IS NULL THEN 'added' WHEN new_stock.drug_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       stored.dispensed_packs AS old_dispensed, new_stock.dispensed_packs AS new_dispensed,
       stored.count AS old_count, new_stock.count AS new_count
FROM stored FULL JOIN new_stock USING (facility_id, period_begin, drug_id)
WHERE change <> 'changed' OR old_dispensed IS DISTINCT FROM new_dispensed
   OR old_count IS DISTINCT FROM new_count
"""


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned items, empty reports and dangling foreign keys left by failed loads."""
    table_names = (*_REPORT_TABLES, "facility", "procurement", "procurement_items")
    return quality.store_integrity_audit(*Tables(spark, data_dir).each(*table_names))


STORE_INTEGRITY_AUDIT_SQL = """
SELECT problem, subject_id, count(*) AS row_count
FROM (
    SELECT 'orphan_stock_items', report_id FROM stock_items ANTI JOIN reports USING (report_id)
    UNION ALL
    SELECT 'orphan_patient_items', report_id FROM patient_items ANTI JOIN reports USING (report_id)
    UNION ALL
    SELECT 'empty_report', report_id
    FROM reports ANTI JOIN stock_items USING (report_id) ANTI JOIN patient_items USING (report_id)
    UNION ALL
    SELECT 'unknown_facility', facility_id FROM reports ANTI JOIN facility ON id = facility_id
    UNION ALL
    SELECT 'missing_parent', f.id FROM facility AS f ANTI JOIN facility AS p ON p.id = f.parent_id
    UNION ALL
    SELECT 'orphan_order', i.id
    FROM procurement_items AS i ANTI JOIN procurement AS p ON p.id = i.procurement_id
) AS problems(problem, subject_id)
GROUP BY ALL
"""


def repeated_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate supplier orders, which would inflate the national supply pipeline."""
    plan, orders = Tables(spark, data_dir).each("procurement", "procurement_items")
    return quality.repeated_supplier_orders(procurement_lines(plan, orders))


REPEATED_SUPPLIER_ORDERS_SQL = f"""
WITH {sql.PROCUREMENT_PLAN}
SELECT procurement_id, drug_id, period_begin, quantity, count(*) AS orders, min(id) AS first_id,
       (sum(quantity) - quantity)::DECIMAL(28, 4) AS excess_packs
FROM order_lines WHERE quantity > 0
GROUP BY procurement_id, drug_id, period_begin, quantity HAVING count(*) > 1
"""


def facility_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of facilities that are likely duplicates entered under different codes."""
    return quality.facility_duplicates(Tables(spark, data_dir)["facility"])


# DuckDB computes Levenshtein distance on bytes, so map each pair's characters to one byte first.
FACILITY_DUPLICATES_SQL = r"""
WITH sites AS (
    SELECT *, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS plain FROM facility
),
related AS (
    SELECT a, b FROM sites AS a JOIN sites AS b ON a.org_unit = b.org_unit AND a.id < b.id
    UNION
    SELECT a, b FROM sites AS a JOIN sites AS b ON a.parent_id = b.parent_id AND a.id < b.id
),
renamed AS (
    SELECT *, array_to_string(list_distinct(string_split(a.plain || b.plain, '')), '') AS letters,
           array_to_string([chr(n::INT + 1) FOR n IN range(length(letters))], '') AS bytes
    FROM related
)
SELECT a.id AS id_a, b.id AS id_b,
       if(a.org_unit = b.org_unit, 'same_unit', 'similar_name') AS reason,
       if(a.plain = b.plain, 0, levenshtein(translate(a.plain, letters, bytes),
                                            translate(b.plain, letters, bytes)))::INT AS distance
FROM renamed WHERE reason = 'same_unit' OR (a.plain <> '' AND b.plain <> '' AND distance <= 2)
"""


def stock_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock items whose closing count differs from the opening balance plus net movements."""
    return consistency.stock_balance_check(Tables(spark, data_dir).stock_lines())


STOCK_BALANCE_CHECK_SQL = f"""
WITH {sql.LINES}
SELECT report_id, dataset, facility_id, period_begin, drug_id,
       (balance::DECIMAL(28, 4) + coalesce(received, 0) + coalesce(adjustments, 0) - dispensed_packs
        - coalesce(losses, 0) - coalesce(adjustments_neg, 0))::DECIMAL(28, 4) AS expected,
       count, (count - expected)::DECIMAL(28, 4) AS difference
FROM stock_lines WHERE difference <> 0
"""


def opening_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose opening balance differs from the previous month's closing count."""
    return consistency.opening_balance_breaks(Tables(spark, data_dir).stock_lines())


OPENING_BALANCE_BREAKS_SQL = f"""
WITH {sql.MONTHLY_STOCK_METRICS}
SELECT facility_id, drug_id, later.period_begin, earlier.count AS previous_count, later.balance,
       (later.balance - earlier.count)::DECIMAL(28, 4) AS difference
FROM figures AS later JOIN figures AS earlier USING (facility_id, drug_id)
WHERE later.period_begin = earlier.period_begin + INTERVAL 1 MONTH AND difference <> 0
"""


def issues_versus_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stock issued by the national store with facility receipts, per drug and month."""
    tables = Tables(spark, data_dir)
    return consistency.issues_versus_receipts(
        tables["procurement"], tables.stock_lines()
    )


ISSUES_VERSUS_RECEIPTS_SQL = f"""
WITH {sql.PROCUREMENT_PLAN}, {sql.MONTHLY_STOCK_METRICS},
sent AS (
    SELECT drug_id, period_begin, sum(issues)::DECIMAL(28, 4) AS issued FROM plan
    WHERE drug_id IS NOT NULL AND period_begin IS NOT NULL GROUP BY ALL
),
taken AS (
    SELECT drug_id, period_begin, sum(received)::DECIMAL(28, 4) AS received
    FROM figures GROUP BY ALL
)
SELECT drug_id, period_begin, issued, received,
       (coalesce(issued, 0) - coalesce(received, 0))::DECIMAL(28, 4) AS gap,
       (sum(gap) OVER (PARTITION BY drug_id ORDER BY period_begin))::DECIMAL(28, 4) AS running_gap
FROM sent FULL JOIN taken USING (drug_id, period_begin)
"""


def central_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each central site's totals against the sum of its child sites' own reports."""
    tables = Tables(spark, data_dir).each(*_REPORT_TABLES, "facility")
    return consistency.central_reconciliation(*tables)


CENTRAL_RECONCILIATION_SQL = f"""
WITH {sql.LINES},
stated(measure, dataset, facility_id, period_begin, target_id, central, own) AS (
    SELECT 'consumed', dataset, facility_id, period_begin, drug_id, aggr_consumed, dispensed_packs
    FROM stock_lines WHERE dataset LIKE '%CDRR'
    UNION ALL
    SELECT 'on_hand', dataset, facility_id, period_begin, drug_id, aggr_on_hand, count
    FROM stock_lines WHERE dataset LIKE '%CDRR'
    UNION ALL
    SELECT 'patients', dataset, facility_id, period_begin, regimen_id, total, total
    FROM patient_lines WHERE dataset LIKE '%MAPS'
),
central_side AS (
    SELECT measure, facility_id, period_begin, target_id,
           sum(central)::DECIMAL(28, 4) AS central_total
    FROM stated WHERE dataset LIKE 'D-%' AND central IS NOT NULL GROUP BY ALL
),
sites_side AS (
    SELECT measure, parent_id AS facility_id, period_begin, target_id,
           sum(own)::DECIMAL(28, 4) AS sites_total
    FROM stated JOIN facility ON facility.id = stated.facility_id
    WHERE dataset LIKE 'F-%' AND own IS NOT NULL AND EXISTS (
        SELECT 1 FROM reports AS r WHERE r.facility_id = facility.parent_id
        AND r.period_begin = stated.period_begin AND r.dataset = 'D' || stated.dataset[2:])
    GROUP BY ALL
)
SELECT measure, facility_id, period_begin, target_id, central_total, sites_total,
       (coalesce(central_total, 0) - coalesce(sites_total, 0))::DECIMAL(28, 4) AS difference
FROM central_side FULL JOIN sites_side USING (measure, facility_id, period_begin, target_id)
"""


def consumption_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumption outliers per facility and drug, which are likely data entry errors."""
    return consistency.consumption_outliers(Tables(spark, data_dir).stock_lines())


CONSUMPTION_OUTLIERS_SQL = f"""
WITH {sql.MONTHLY_STOCK_METRICS},
centred AS (
    SELECT *, median(dispensed_packs::DECIMAL(32, 6)) OVER series AS middle
    FROM figures WHERE dispensed_packs IS NOT NULL
    WINDOW series AS (PARTITION BY facility_id, drug_id) QUALIFY count(*) OVER series >= 6
),
measured AS (
    SELECT *,
           median(abs(dispensed_packs - middle)) OVER (PARTITION BY facility_id, drug_id) AS spread
    FROM centred
)
SELECT facility_id, drug_id, period_begin, dispensed_packs, middle::DOUBLE AS median,
       spread::DOUBLE AS mad, (dispensed_packs - middle)::DOUBLE / spread::DOUBLE AS score
FROM measured WHERE spread > 0 AND abs(dispensed_packs - middle) > 5 * spread
"""

"""Common table expressions (CTEs) shared by the queries' SQL statements, in DuckDB's dialect.

They implement each rule as simply as possible and share no code with the Spark jobs.
"""

VALID_PERIOD = "regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')"
PERIOD_BEGIN = f"CASE WHEN {VALID_PERIOD} THEN make_date(period[1:4]::INT, period[5:6]::INT, 1) END"
NUMBER = r"""CASE WHEN regexp_full_match(trim(value, ' '), '-?[0-9]{1,14}(\.[0-9]{1,4})?')
    THEN trim(value, ' ')::DECIMAL(18, 4) END"""
DATE = """CASE WHEN regexp_full_match(trim(value, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND trim(value, ' ') >= '0001' THEN try_cast(trim(value, ' ') AS DATE) END"""

RESPONSES = """
responses AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*\\{') THEN body END AS doc
    FROM api_payloads
)"""


def json_array_cte(name: str, array_field: str) -> str:
    """Build the CTE ``name``, which explodes a JSON array in ``responses`` into rows."""
    return f"""
{name} AS (
    SELECT payload_seq, endpoint, request_key,
           unnest(range(len(listed)))::INT AS position, unnest(listed) AS entry
    FROM (SELECT *, json_extract(doc, '$.{array_field}[*]') AS listed FROM responses)
)"""


RECORDS = f"""{json_array_cte("value_entries", "dataValues")},
records AS (
    SELECT payload_seq, position, request_key AS dataset, entry ->> 'orgUnit' AS org_unit,
           entry ->> 'period' AS period, entry ->> 'dataElement' AS element,
           entry ->> 'categoryOptionCombo' AS combo, entry ->> 'value' AS value
    FROM value_entries WHERE endpoint = 'datavalues'
),
june_values AS (
    SELECT row_number() OVER (ORDER BY payload_seq, position) AS seq, * FROM records
    WHERE period = '202406' AND org_unit IS NOT NULL AND element IS NOT NULL
      AND dataset IN ('F-CDRR', 'F-MAPS', 'D-CDRR', 'D-MAPS')
)"""

UNITS = f"""{json_array_cte("unit_entries", "organisationUnits")},
{json_array_cte("group_entries", "organisationUnitGroups")},
listed_units AS (
    SELECT payload_seq, position, endpoint AS category,
           CASE WHEN endpoint = 'satellite' THEN request_key END AS group_id,
           entry ->> 'id' AS org_unit, entry ->> 'code' AS mflcode, entry ->> 'name' AS name,
           entry ->> 'coordinates' AS coordinates
    FROM unit_entries
    WHERE endpoint IN ('central', 'standalone', 'satellite') AND (entry ->> 'id') IS NOT NULL
),
located_units AS (
    SELECT * EXCLUDE (pieces),
           CASE WHEN len(pieces) > 1 THEN pieces[1] ELSE '' END AS longitude,
           CASE WHEN len(pieces) > 1 THEN pieces[2] ELSE '' END AS latitude
    FROM (SELECT *, string_split(replace(replace(coordinates, '[', ''), ']', ''), ',') AS pieces
          FROM listed_units)
),
units AS (SELECT * EXCLUDE (coordinates) FROM located_units WHERE mflcode IS NOT NULL),
listings AS (
    SELECT entry ->> 'id' AS group_id, row_number() OVER (ORDER BY payload_seq, position) AS listing
    FROM group_entries WHERE endpoint = 'central_grp' AND (entry ->> 'id') IS NOT NULL
),
leaders AS (
    SELECT group_id, last(mflcode ORDER BY payload_seq, position) AS parent_mfl FROM units
    WHERE org_unit IN (SELECT org_unit FROM units WHERE category = 'central') GROUP BY group_id
),
central_changes AS (
    SELECT *, 0 AS listing, mflcode AS parent_mfl FROM units WHERE category = 'central'
    UNION ALL BY NAME
    SELECT units.* REPLACE (if(mflcode = parent_mfl, 'central', category) AS category), listing,
           coalesce(parent_mfl, mflcode) AS parent_mfl
    FROM units JOIN listings USING (group_id) LEFT JOIN leaders USING (group_id)
),
standalone_changes AS (
    SELECT *, 0 AS listing, mflcode AS parent_mfl FROM units WHERE category = 'standalone'
)"""


def synced_facility_cte(
    name: str, target: str, changes: str, max_id_sql: str = "SELECT 0"
) -> str:
    """Build the CTE ``name``: the facility table ``target`` after upserting ``changes``."""
    return f"""
{name}_folded AS (
    SELECT * REPLACE (lower(first_value(name) OVER in_turn) AS name) FROM {changes}
    WINDOW in_turn AS (PARTITION BY mflcode ORDER BY listing, payload_seq, position)
    QUALIFY lead(mflcode) OVER in_turn IS NULL
),
{name}_ids AS (
    SELECT mflcode, id, name FROM {target}
    UNION ALL
    SELECT mflcode, row_number() OVER (ORDER BY mflcode)
           + greatest((SELECT max(greatest(id, parent_id)) FROM {target}), ({max_id_sql})), name
    FROM {name}_folded ANTI JOIN {target} USING (mflcode)
),
{name} AS (
    SELECT * FROM {target} ANTI JOIN {name}_folded USING (mflcode)
    UNION ALL BY NAME
    SELECT own.*, category, org_unit, longitude, latitude, parent.id AS parent_id
    FROM {name}_folded AS folded JOIN {name}_ids AS own ON own.mflcode = folded.mflcode
    LEFT JOIN {name}_ids AS parent ON parent.mflcode = folded.parent_mfl
)"""


def with_parent_code(facility: str) -> str:
    """Build a query that selects each facility with its parent's MFL code."""
    return f"""
SELECT f.mflcode, f.id, f.name, f.category, f.org_unit, f.longitude, f.latitude,
       parent.mflcode AS parent_mfl
FROM {facility} AS f LEFT JOIN {facility} AS parent ON parent.id = f.parent_id"""


def cells(values: str = "data_values", categories: str = "category_map") -> str:
    """Build the ``versions``, ``cells`` and ``typed`` CTEs from a table of raw values."""
    return f"""
versions AS (
    SELECT seq, dataset, org_unit, period, element, category, value
    FROM {values} AS v JOIN {categories} AS c ON lower(v.combo) = lower(c.combo)
    WHERE value IS NOT NULL
),
cells AS (
    SELECT * FROM versions
    QUALIFY seq = max(seq) OVER (PARTITION BY dataset, org_unit, period, element, category)
),
typed AS (
    SELECT *, {PERIOD_BEGIN} AS period_begin,
           CASE WHEN category <> 'expiry_date' THEN {NUMBER} END AS num_value,
           CASE WHEN category = 'expiry_date' THEN {DATE} END AS date_value
    FROM cells
)"""


STOCK_COLUMNS = """balance, received, dispensed_packs, losses, adjustments, adjustments_neg, count,
    expiry_quant, expiry_date, out_of_stock, resupply"""


def load(
    values: str = "data_values",
    facility: str = "facility",
    categories: str = "category_map",
) -> str:
    """Build the report load CTEs: ``headers``, ``new_stock``, ``new_patients`` and ``rejects``."""
    return f"""{cells(values, categories)},
sites AS (
    SELECT f.org_unit, f.id AS site_id, parent.id AS parent_id
    FROM {facility} AS f LEFT JOIN {facility} AS parent ON parent.id = f.parent_id
    QUALIFY f.id = min(f.id) OVER (PARTITION BY f.org_unit)
),
routed AS (
    SELECT *, dataset = 'D-CDRR' AND target_report IS NOT DISTINCT FROM 'unknown' AS rolls_up,
           rolls_up OR dataset = 'D-MAPS' AS summed, if(summed, parent_id, site_id) AS facility_id
    FROM typed LEFT JOIN element_map USING (element) LEFT JOIN sites USING (org_unit)
    WHERE NOT rolls_up OR category IN ('dispensed_packs', 'count')
),
checked AS (
    SELECT *, CASE WHEN period_begin IS NULL THEN 'bad_period'
                   WHEN site_id IS NULL THEN 'unknown_facility'
                   WHEN facility_id IS NULL THEN 'no_parent'
                   WHEN target_id IS NULL THEN 'unknown_element'
                   WHEN (category = 'total') = (dataset LIKE '%CDRR') THEN 'bad_category'
                   WHEN num_value IS NULL AND date_value IS NULL THEN 'bad_value' END AS fault
    FROM routed
),
decided AS (
    SELECT *, coalesce(fault, CASE WHEN element <> arg_max(element, seq) OVER (
               PARTITION BY dataset, period, facility_id, target_id, category, summed, fault
           ) THEN 'duplicate_target' END) AS reason
    FROM checked
),
rejects AS (SELECT * FROM decided WHERE reason IS NOT NULL),
headers AS (
    SELECT DISTINCT dataset, facility_id, period_begin FROM routed
    WHERE facility_id IS NOT NULL AND period_begin IS NOT NULL
),
new_stock AS (
    SELECT dataset, facility_id, period_begin, target_id AS drug_id,
           max(own) FILTER (category = 'balance') AS balance,
           max(own) FILTER (category = 'received') AS received,
           max(own) FILTER (category = 'dispensed_packs') AS dispensed_packs,
           max(own) FILTER (category = 'losses') AS losses,
           max(own) FILTER (category = 'adjustments') AS adjustments,
           max(own) FILTER (category = 'adjustments_neg') AS adjustments_neg,
           max(own) FILTER (category = 'count') AS count,
           max(own) FILTER (category = 'expiry_quant') AS expiry_quant,
           max(date_value) AS expiry_date,
           max(own) FILTER (category = 'out_of_stock') AS out_of_stock,
           max(own) FILTER (category = 'resupply') AS resupply,
           (sum(part) FILTER (category = 'dispensed_packs'))::DECIMAL(28, 4) AS aggr_consumed,
           (sum(part) FILTER (category = 'count'))::DECIMAL(28, 4) AS aggr_on_hand
    FROM (SELECT *, if(summed, NULL, num_value) AS own, if(summed, num_value, NULL) AS part
          FROM decided WHERE reason IS NULL AND dataset LIKE '%CDRR')
    GROUP BY ALL
),
new_patients AS (
    SELECT dataset, facility_id, period_begin, target_id AS regimen_id,
           sum(num_value)::DECIMAL(28, 4) AS total, count(*) AS sites
    FROM decided WHERE reason IS NULL AND dataset LIKE '%MAPS' GROUP BY ALL
)"""


ITEM_SUM = """list_sum([balance, received, dispensed_packs, losses, adjustments, adjustments_neg,
    count, expiry_quant, out_of_stock, resupply, aggr_consumed, aggr_on_hand, total])"""


def reloaded_reports_cte(patient_items_sql: str = "SELECT * FROM patient_items") -> str:
    """Build the ``reloaded`` CTE: a summary of each stored report after applying a ``load``."""
    summary_columns = f"""count(coalesce(drug_id, regimen_id)) AS item_count, log_count,
           sum({ITEM_SUM})::DECIMAL(28, 4) AS measure_sum, min(expiry_date) AS first_expiry"""
    return f"""
kept AS (
    SELECT *, (SELECT count(*) FROM report_logs WHERE report_id = reports.report_id) AS log_count
    FROM reports ANTI JOIN headers USING (dataset, facility_id, period_begin)
),
reloaded AS (
    SELECT dataset, facility_id, period_begin, report_id AS kept_id, status, {summary_columns}
    FROM kept
    LEFT JOIN (SELECT * FROM stock_items UNION ALL BY NAME {patient_items_sql}) USING (report_id)
    GROUP BY ALL
    UNION ALL
    SELECT dataset, facility_id, period_begin, NULL, 'pending', {summary_columns}
    FROM (SELECT *, 1::BIGINT AS log_count FROM headers)
    LEFT JOIN (SELECT * FROM new_stock UNION ALL BY NAME SELECT * FROM new_patients)
    USING (dataset, facility_id, period_begin)
    GROUP BY ALL
)"""


LINES = """
stock_lines AS (SELECT * FROM stock_items JOIN reports USING (report_id)),
patient_lines AS (SELECT * FROM patient_items JOIN reports USING (report_id))"""

MONTHLY_STOCK_METRICS = f"""{LINES},
figures AS (
    SELECT facility_id, drug_id, period_begin, sum(balance)::DECIMAL(28, 4) AS balance,
           sum(received)::DECIMAL(28, 4) AS received,
           sum(dispensed_packs)::DECIMAL(28, 4) AS dispensed_packs,
           sum(count)::DECIMAL(28, 4) AS count, sum(out_of_stock)::DECIMAL(28, 4) AS out_of_stock,
           sum(resupply)::DECIMAL(28, 4) AS resupply
    FROM stock_lines WHERE dataset = 'F-CDRR' GROUP BY ALL
)"""

DASHBOARDS = """
dashboards AS (
    SELECT dashboard, year(period_begin)::INT AS period_year,
           monthname(period_begin) AS period_month, facility_id, target_id,
           sum(figure)::DECIMAL(28, 4) AS total
    FROM (
        SELECT 'consumption', period_begin, facility_id, drug_id, dispensed_packs
        FROM stock_lines WHERE dataset = 'F-CDRR'
        UNION ALL
        SELECT 'patients', period_begin, facility_id, regimen_id, total
        FROM patient_lines WHERE dataset = 'F-MAPS'
        UNION ALL
        SELECT 'stock', period_begin, facility_id, drug_id, count FROM stock_lines
    ) AS stated(dashboard, period_begin, facility_id, target_id, figure)
    GROUP BY ALL
)"""

PROCUREMENT_PLAN = """
plan AS (
    SELECT *, CASE WHEN transaction_year BETWEEN 1 AND 9999 THEN make_date(
               transaction_year,
               list_position(string_split('jan feb mar apr may jun jul aug sep oct nov dec', ' '),
                             lower(transaction_month)),
               1) END AS period_begin
    FROM procurement
),
order_lines AS (
    SELECT item.*, drug_id, period_begin
    FROM procurement_items AS item JOIN plan ON plan.id = item.procurement_id
)"""

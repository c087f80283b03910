"""Maintenance jobs that refresh or repair a report store, each writing to a new store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from tallyhouse import schemas
from tallyhouse.datasets import FACILITY_STOCK
from tallyhouse.operators.reports import (
    filter_reports,
    imported_id,
    with_content_summary,
)
from tallyhouse.plans import extract, pull_reload, reassign, repair
from tallyhouse.plans.report_load import load_reports
from tallyhouse.queries import shared_sql as sql
from tallyhouse.queries.inputs import AS_OF, Tables, new_store
from tallyhouse.sources.servers import REQUESTS, RecordedServers


def fetch_live_api(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_3_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Fetch every server's lists, metadata and values, and store each response with its request.

    Recorded responses are used in place of the live API. Unanswered requests, which a later run
    would retry, have a null ``response_id`` and ``body``.
    """
    servers = RecordedServers(Tables(spark, data_dir)["source_responses"])
    pull = extract.Pull(new_store(spark, "landing"), servers, str(as_of))
    unanswered = extract.fetch_live_api(pull, window=window, as_of=as_of)
    unanswered_flags = unanswered.select("payload_seq", lit(True).alias("unanswered"))
    return (
        pull.responses()
        .join(unanswered_flags, "payload_seq", "left")
        .withColumn("ids", array_join("ids", ","))
        .selectExpr(
            *REQUESTS.columns,
            "attempts",
            "IF(unanswered, NULL, response_id) AS response_id",
            "IF(unanswered, NULL, body) AS body",
        )
    )


def _paginated_requests_cte(name: str, first_pages: str) -> str:
    """Build the CTE ``name``: every page of the requests in ``first_pages``, with responses."""
    return f"""
{name} AS (
    SELECT request, page, response_id, body FROM (
        SELECT request, unnest(range(1, greatest(pages, 1) + 1))::INT AS page
        FROM (SELECT DISTINCT [server_id::VARCHAR, endpoint, request_key, period, ids] AS request,
                     1 AS page
              FROM ({first_pages}) AS first_pages(server_id, endpoint, request_key, period, ids))
        LEFT JOIN answers USING (request, page)
    ) LEFT JOIN answers USING (request, page)
)"""


def _listed_ids_sql(table: str, endpoint: str, array: str) -> str:
    return f"""(
    SELECT DISTINCT * FROM (
        SELECT request[1] AS server_id, unnest(body ->> '$.{array}[*].id') AS id
        FROM {table} WHERE request[2] = '{endpoint}'
    ) WHERE id IS NOT NULL)"""


_LISTS = """
SELECT server_id, unnest(['county', 'subcounty', 'facility', 'datasets', 'central', 'standalone',
                          'central_grp']), NULL, NULL, NULL
FROM source_responses"""
_GROUPS = _listed_ids_sql("lists", "central_grp", "organisationUnitGroups")
_DETAILS = f"""
SELECT server_id, 'satellite', id, NULL, NULL FROM {_GROUPS}
UNION ALL
SELECT server_id, 'metadata', id, NULL, NULL FROM {_listed_ids_sql("lists", "datasets", "dataSets")}"""
_ELEMENTS_AND_VALUES = f"""
SELECT server_id, 'element', id, NULL, NULL FROM {_listed_ids_sql("details", "metadata", "dataElements")}
UNION ALL
SELECT server_id, 'datavalues', kind || family, period, string_agg(id, ',' ORDER BY id)
FROM (SELECT *, (row_number() OVER (PARTITION BY server_id, kind ORDER BY id) - 1) // 100 AS chunk
      FROM (SELECT *, 'F-' AS kind FROM {_listed_ids_sql("lists", "facility", "organisationUnits")}
            UNION ALL SELECT *, 'D-' FROM {_GROUPS})),
     unnest(['CDRR', 'MAPS']) AS families(family),
     unnest(['202404', '202405', '202406']) AS periods(period)
GROUP BY server_id, kind, family, period, chunk"""

FETCH_LIVE_API_SQL = f"""
WITH recorded AS (
    SELECT *, [server_id::VARCHAR, endpoint, request_key, period, ids] AS request
    FROM source_responses
),
answers AS (
    SELECT request, page, response_id, body, (body ->> '$.pager.pageCount')::INT AS pages
    FROM (SELECT * FROM recorded
          WHERE status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*\\{{')
          QUALIFY response_id = min(response_id) OVER (PARTITION BY request, page))
),
{_paginated_requests_cte("lists", _LISTS)}, {_paginated_requests_cte("details", _DETAILS)}, {_paginated_requests_cte("rest", _ELEMENTS_AND_VALUES)}
SELECT request[1]::BIGINT AS server_id, request[2] AS endpoint, request[3] AS request_key,
       request[4] AS period, request[5] AS ids, page,
       (SELECT count(*) FROM recorded
        WHERE recorded.request = asked.request AND recorded.page = asked.page
          AND recorded.response_id <= coalesce(asked.response_id, recorded.response_id)
       ) AS attempts, response_id, body
FROM (FROM lists UNION ALL FROM details UNION ALL FROM rest) AS asked
"""


def pull_and_reload(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_3_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Reload facility stock reports from recorded servers and summarise each stored report.

    A server's data for a month is skipped if any response is missing. ``kept_id`` identifies the
    reports that were not replaced.
    """
    tables = Tables(spark, data_dir)
    store = tables.copied("reports", "report_logs", "stock_items")
    servers = RecordedServers(tables["source_responses"])
    pull_reload.pull_and_reload(
        store, servers, tables.lookups(), FACILITY_STOCK, window, as_of
    )

    headers, logs, items = (
        filter_reports(store.read(table), datasets=[FACILITY_STOCK])
        for table in (
            schemas.STORED_REPORTS,
            schemas.STORED_LOGS,
            schemas.STORED_STOCK_ITEMS,
        )
    )
    return with_content_summary(
        headers, logs, {schemas.STORED_STOCK_ITEMS: items}
    ).select(
        "facility_id",
        "period_begin",
        imported_id().alias("kept_id"),
        "status",
        "item_count",
        "log_count",
        "measure_sum",
    )


PULL_AND_RELOAD_SQL = f"""
WITH answers AS (
    SELECT * FROM source_responses
    WHERE status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*\\{{')
    QUALIFY response_id = min(response_id) OVER (
        PARTITION BY server_id, endpoint, request_key, period, ids, page)
),
lists AS (
    SELECT * FROM answers
    WHERE endpoint = 'facility' AND coalesce(request_key, period, ids) IS NULL
),
pages AS (
    SELECT server_id, unnest(range(1, greatest((body ->> '$.pager.pageCount')::INT, 1) + 1)) AS page
    FROM (SELECT DISTINCT server_id, 1 AS page FROM source_responses)
    LEFT JOIN lists USING (server_id, page)
),
listed AS (
    SELECT DISTINCT server_id, unnest(body ->> '$.organisationUnits[*].id') AS id
    FROM pages JOIN lists USING (server_id, page)
),
chunks AS (
    SELECT server_id, string_agg(id, ',' ORDER BY id) AS ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY server_id ORDER BY id) - 1) // 100 AS chunk
          FROM listed WHERE id IS NOT NULL)
    GROUP BY server_id, chunk
),
asked AS (
    SELECT server_id, period, ids, body
    FROM (SELECT *, unnest(['202404', '202405', '202406']) AS period FROM chunks)
    LEFT JOIN (SELECT * FROM answers
               WHERE endpoint = 'datavalues' AND request_key = 'F-CDRR' AND page = 1)
    USING (server_id, period, ids)
),
complete AS (
    SELECT *, json_extract(body, '$.dataValues[*]') AS found FROM asked
    WHERE server_id NOT IN (SELECT server_id FROM pages ANTI JOIN lists USING (server_id, page))
    QUALIFY count(*) FILTER (body IS NULL) OVER (PARTITION BY server_id, period) = 0
),
pulled AS (
    SELECT row_number() OVER (ORDER BY server_id, ids, position) AS seq, 'F-CDRR' AS dataset,
           period, entry ->> 'orgUnit' AS org_unit, entry ->> 'dataElement' AS element,
           entry ->> 'categoryOptionCombo' AS combo, entry ->> 'value' AS value
    FROM (SELECT server_id, ids, period, unnest(range(len(found))) AS position,
                 unnest(found) AS entry
          FROM complete)
    WHERE (entry ->> 'period') = period AND org_unit IS NOT NULL AND element IS NOT NULL
),
{sql.load("pulled")},
{sql.reloaded_reports_cte("SELECT * FROM patient_items WHERE false")}
SELECT * EXCLUDE (dataset, first_expiry) FROM reloaded WHERE dataset = 'F-CDRR'
"""


def reassign_reports_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw values, sync the facilities, and return the reports affected by the sync."""
    tables = Tables(spark, data_dir)
    store = tables.copied("facility")
    load_reports(store, tables["data_values"], tables.lookups())
    reassign.sync_and_reassign(store, tables["api_payloads"])

    mfl_codes = store.read(schemas.FACILITY).selectExpr("id AS facility_id", "mflcode")
    changes = store.read(reassign.ALTERED_REPORTS)
    return changes.join(mfl_codes, "facility_id").select(
        "dataset", "mflcode", *changes.columns[2:]
    )


def _loaded_reports_sql(facility: str) -> str:
    return f"""
WITH {sql.load(facility=facility)},
items AS (SELECT * FROM new_stock UNION ALL BY NAME SELECT * EXCLUDE (sites) FROM new_patients),
contents AS (
    SELECT dataset, facility_id, period_begin, list_sort(list(items::VARCHAR)) AS listing,
           count(*) AS n, sum({sql.ITEM_SUM})::DECIMAL(28, 4) AS amount
    FROM items GROUP BY ALL
)
SELECT dataset, mflcode, period_begin, listing, coalesce(n, 0) AS n, amount
FROM headers LEFT JOIN contents USING (dataset, facility_id, period_begin)
JOIN {facility} ON id = facility_id"""


REASSIGN_REPORTS_AFTER_SYNC_SQL = f"""
WITH {sql.RESPONSES}, {sql.UNITS},
{sql.synced_facility_cte("with_central", "facility", "central_changes")},
{sql.synced_facility_cte("synced", "with_central", "standalone_changes")},
earlier AS ({_loaded_reports_sql("facility")}), later AS ({_loaded_reports_sql("synced")})
SELECT dataset, mflcode, period_begin,
       CASE WHEN earlier.n IS NULL THEN 'added' WHEN later.n IS NULL THEN 'removed'
            WHEN earlier.listing IS DISTINCT FROM later.listing THEN 'changed' END AS change,
       coalesce(earlier.n, 0) AS old_items, coalesce(later.n, 0) AS new_items,
       earlier.amount AS old_sum, later.amount AS new_sum
FROM earlier FULL JOIN later USING (dataset, mflcode, period_begin) WHERE change IS NOT NULL
"""


def repair_report_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write repaired report tables to a new store and count each report's rows by outcome."""
    tables = Tables(spark, data_dir)
    store = new_store(spark, "repaired")
    repair.repair_reports(
        store, {name: tables[name] for name in repair.REPAIRABLE_TABLES}
    )
    return repair.repair_summary(store)


REPAIR_REPORT_STORE_SQL = """
WITH stored(source_table, report_id, product, content, quantity) AS (
    SELECT 'reports', report_id, NULL, reports::VARCHAR, NULL FROM reports
    UNION ALL SELECT 'report_logs', report_id, NULL, to_json(logs)::VARCHAR, NULL
    FROM report_logs AS logs
    UNION ALL
    SELECT 'stock_items', report_id, drug_id, stock_items::VARCHAR, dispensed_packs FROM stock_items
    UNION ALL
    SELECT 'patient_items', report_id, regimen_id, patient_items::VARCHAR, total FROM patient_items
),
headers AS (
    SELECT report_id,
           max(report_id) OVER (PARTITION BY dataset, facility_id, period_begin) AS latest
    FROM reports
),
judged AS (
    SELECT *, CASE WHEN latest IS NULL THEN 'orphan' WHEN latest <> report_id THEN 'superseded'
                   WHEN product IS NOT NULL AND count(DISTINCT content) OVER (
                       PARTITION BY source_table, report_id, product) > 1 THEN 'conflict'
                   WHEN row_number() OVER (PARTITION BY source_table, content) > 1 THEN 'repeat'
                   ELSE 'kept' END AS outcome
    FROM stored LEFT JOIN headers USING (report_id)
)
SELECT source_table, report_id, outcome, count(*) AS row_count,
       sum(quantity)::DECIMAL(28, 4) AS quantity
FROM judged GROUP BY ALL
"""

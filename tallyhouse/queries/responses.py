"""Queries that parse raw API responses and plan requests to the source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import payload_fields
from tallyhouse.datasets import SATELLITE
from tallyhouse.functions import coordinates
from tallyhouse.functions.periods import relative_periods
from tallyhouse.operators import facilities, scope
from tallyhouse.plans.extract import extract_source_ids
from tallyhouse.plans.quarantine import Sieve
from tallyhouse.queries.inputs import AS_OF, Tables, new_store
from tallyhouse.queries.shared_sql import RECORDS, RESPONSES, UNITS, json_array_cte
from tallyhouse.sources import payloads
from tallyhouse.sources.tables import scan_table
from tallyhouse.workspace import materialize


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "api_payloads")


def list_catalogs(
    spark: SparkSession,
    data_dir: str,
    catalogs: Sequence[str] = tuple(payloads.CATALOGS),
) -> DataFrame:
    """List the id and name of each source county, subcounty, facility, dataset and supply group."""
    return payloads.list_catalogs(_read_payloads(spark, data_dir), catalogs)


LIST_CATALOGS_SQL = f"""
WITH {RESPONSES}, {UNITS}, {json_array_cte("dataset_entries", "dataSets")}
SELECT endpoint AS catalog, entry ->> 'id' AS source_id,
       last(entry ->> 'name' ORDER BY payload_seq, position) AS name
FROM (
    SELECT * FROM unit_entries WHERE endpoint IN ('county', 'subcounty', 'facility')
    UNION ALL SELECT * FROM dataset_entries WHERE endpoint = 'datasets'
    UNION ALL SELECT * FROM group_entries WHERE endpoint = 'central_grp'
)
WHERE source_id IS NOT NULL GROUP BY ALL
"""


def scan_catalog(
    spark: SparkSession, data_dir: str, catalog: str = "facility"
) -> DataFrame:
    """Return the id and name of each entry in a single catalog."""
    return payloads.scan_catalog(_read_payloads(spark, data_dir), catalog)


SCAN_CATALOG_SQL = (
    f"SELECT source_id, name FROM ({LIST_CATALOGS_SQL}) WHERE catalog = 'facility'"
)


def scan_data_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all data values from the raw responses, with their position in arrival order.

    Responses that cannot be parsed are quarantined.
    """
    return _scan_values(spark, data_dir, Sieve())


def _scan_values(spark: SparkSession, data_dir: str, sieve: Sieve) -> DataFrame:
    values = payloads.scan_data_values(_read_payloads(spark, data_dir), sieve.scan)
    new_store(spark, "responses").apply(sieve.quarantine)
    return values.select(
        "payload_seq", "position", "dataset", *payloads.VALUE_FIELDS.values()
    )


SCAN_DATA_VALUES_SQL = f"WITH {RESPONSES}, {RECORDS} SELECT * FROM records"


def list_catalogs_in_ranges(
    spark: SparkSession, data_dir: str, range_bytes: int = 1 << 12
) -> DataFrame:
    """Run ``list_catalogs``, forcing the byte-range parsing used for very large bodies."""
    return payloads.list_catalogs(
        _read_payloads(spark, data_dir), scan=Sieve(0, range_bytes).scan
    )


LIST_CATALOGS_IN_RANGES_SQL = LIST_CATALOGS_SQL


def scan_values_in_ranges(
    spark: SparkSession, data_dir: str, range_bytes: int = 1 << 14
) -> DataFrame:
    """Run ``scan_data_values``, forcing the byte-range parsing used for very large bodies."""
    return _scan_values(spark, data_dir, Sieve(0, range_bytes))


SCAN_VALUES_IN_RANGES_SQL = SCAN_DATA_VALUES_SQL


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's JSON paths and types, with counts and first and last occurrence."""
    return payload_fields.profile_fields(_read_payloads(spark, data_dir))


def field_profile_in_ranges(
    spark: SparkSession, data_dir: str, range_bytes: int = 1 << 14
) -> DataFrame:
    """Run ``payload_field_profile``, splitting bodies larger than ``range_bytes`` across tasks."""
    return payload_fields.profile_fields(
        _read_payloads(spark, data_dir), range_bytes, range_bytes
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: source fields that no scan reads, type mismatches and missing fields."""
    return payload_fields.detect_schema_drift(
        materialize(payload_field_profile(spark, data_dir))
    )


def filter_coded_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sites that have a facility code, with their source attributes."""
    return facilities.filter_coded_units(
        payloads.scan_org_units(_read_payloads(spark, data_dir))
    )


FILTER_CODED_UNITS_SQL = f"""
WITH {RESPONSES}, {UNITS} SELECT * FROM listed_units WHERE mflcode IS NOT NULL
"""


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed site's raw coordinate string with the parsed longitude and latitude."""
    units = coordinates.split_coordinates(
        payloads.scan_org_units(_read_payloads(spark, data_dir))
    )
    return units.select(
        "payload_seq", "position", "org_unit", "coordinates", "longitude", "latitude"
    )


SPLIT_COORDINATES_SQL = f"""
WITH {RESPONSES}, {UNITS}
SELECT payload_seq, position, org_unit, coordinates, longitude, latitude FROM located_units
"""


def scan_org_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites and group members that have a facility code, with parsed coordinates."""
    return coordinates.split_coordinates(filter_coded_units(spark, data_dir)).drop(
        "coordinates"
    )


SCAN_ORG_UNITS_SQL = f"WITH {RESPONSES}, {UNITS} SELECT * FROM units"


def scan_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of each listed supply group, including those without a facility code."""
    responses = _read_payloads(spark, data_dir)
    groups = materialize(payloads.scan_groups(responses))
    members = payloads.scan_group_members(
        groups, payloads.scan_org_units(responses, [SATELLITE])
    )
    return members.select(
        "group_id", "payload_seq", "position", "org_unit", "mflcode", "name"
    )


SCAN_GROUP_MEMBERS_SQL = f"""
WITH {RESPONSES}, {UNITS}
SELECT group_id, payload_seq, position, org_unit, mflcode, name
FROM listed_units SEMI JOIN listings USING (group_id)
"""


def scan_dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's name, elements and category options from its latest valid response."""
    return payloads.scan_dataset_metadata(_read_payloads(spark, data_dir))


SCAN_DATASET_METADATA_SQL = f"""
WITH {RESPONSES}
SELECT request_key AS dataset_id, doc ->> '$.dataSets[0].name' AS name,
       [id FOR id IN (doc ->> '$.dataElements[*].id') IF id IS NOT NULL] AS element_ids,
       [id FOR id IN (doc ->> '$.categoryOptions[*].id') IF id IS NOT NULL] AS option_ids
FROM responses
WHERE endpoint = 'metadata' AND request_key IS NOT NULL
  AND json_type(doc, '$.dataElements') = 'ARRAY'
QUALIFY payload_seq = max(payload_seq) OVER (PARTITION BY request_key)
"""


def aggregatable_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's summable elements: all except the date-typed ones."""
    responses = _read_payloads(spark, data_dir)
    return scope.aggregatable_elements(
        payloads.scan_dataset_metadata(responses),
        payloads.scan_element_types(responses),
    )


AGGREGATABLE_ELEMENTS_SQL = f"""
WITH {RESPONSES},
typed AS (
    SELECT request_key AS element, arg_max(doc ->> 'valueType', payload_seq) AS value_type
    FROM responses WHERE endpoint = 'element' AND (doc ->> 'valueType') IS NOT NULL GROUP BY ALL
),
listed AS (SELECT dataset_id, unnest(element_ids) AS element FROM ({SCAN_DATASET_METADATA_SQL}))
SELECT DISTINCT dataset_id, element, value_type FROM listed LEFT JOIN typed USING (element)
WHERE value_type IS DISTINCT FROM 'DATE'
"""


def filter_org_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the source's org units to counties, subcounties and facilities."""
    return scope.filter_org_level(scan_table(spark, data_dir, "org_units"))


FILTER_ORG_LEVEL_SQL = """
SELECT org_unit,
       CASE level WHEN 2 THEN 'county' WHEN 3 THEN 'subcounty' ELSE 'facility' END AS kind, name
FROM org_units WHERE level IN (2, 3, 5)
"""


def select_scope(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_3_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Filter landed values to those that an extract for the given window would request."""
    values, org_units = Tables(spark, data_dir).each("data_values", "org_units")
    members = scan_group_members(spark, data_dir)
    periods = relative_periods(window, as_of)
    return scope.select_scope(values.drop("entered_at"), periods, org_units, members)


SELECT_SCOPE_SQL = f"""
SELECT * EXCLUDE (entered_at) FROM data_values
WHERE period IN ('202404', '202405', '202406') AND CASE
    WHEN dataset LIKE 'F-%' THEN org_unit IN (SELECT org_unit FROM org_units WHERE level = 5)
    ELSE org_unit IN (SELECT org_unit FROM ({SCAN_GROUP_MEMBERS_SQL})) END
"""


def plan_data_requests(
    spark: SparkSession,
    data_dir: str,
    window: str = "LAST_3_MONTHS",
    as_of: date = AS_OF,
) -> DataFrame:
    """Batch the listed org units and groups into requests of 100 ids, per dataset and month."""
    source_ids = extract_source_ids(_read_payloads(spark, data_dir))
    return scope.plan_data_requests(source_ids, relative_periods(window, as_of))


PLAN_DATA_REQUESTS_SQL = f"""
WITH wanted AS (
    SELECT source_id, if(catalog = 'facility', 'orgUnit', 'orgUnitGroup') AS parameter,
           unnest(if(catalog = 'facility', ['F-CDRR', 'F-MAPS'], ['D-CDRR', 'D-MAPS'])) AS dataset
    FROM ({LIST_CATALOGS_SQL}) WHERE catalog IN ('facility', 'central_grp')
)
SELECT dataset, unnest(['202404', '202405', '202406']) AS period, source_id, parameter,
       (row_number() OVER (PARTITION BY dataset ORDER BY source_id) - 1) // 100 AS request_no
FROM wanted
"""

"""Queries that run a facility table sync or preview its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.operators import facilities
from tallyhouse.plans import facility_sync, recoding
from tallyhouse.queries.inputs import Tables
from tallyhouse.queries.shared_sql import (
    RESPONSES,
    UNITS,
    synced_facility_cte,
    with_parent_code,
)
from tallyhouse.schemas import FACILITY, STORED_REPORTS


def sync_central_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert central sites and their groups' members, and return the facility table."""
    tables = Tables(spark, data_dir)
    store = tables.copied("facility")
    facility_sync.sync_central_sites(store, tables["api_payloads"])
    return facilities.with_parent_code(store.read(FACILITY))


SYNC_CENTRAL_SITES_SQL = f"""
WITH {RESPONSES}, {UNITS}, {synced_facility_cte("merged", "facility", "central_changes")}
{with_parent_code("merged")}
"""


def sync_standalone_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert standalone sites as their own parents, and return the facility table."""
    tables = Tables(spark, data_dir)
    store = tables.copied("facility")
    facility_sync.sync_standalone_sites(store, tables["api_payloads"])
    return facilities.with_parent_code(store.read(FACILITY))


SYNC_STANDALONE_SITES_SQL = f"""
WITH {RESPONSES}, {UNITS}, {synced_facility_cte("merged", "facility", "standalone_changes")}
{with_parent_code("merged")}
"""


def merge_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync central sites, then standalone sites, and return the stored facility table."""
    tables = Tables(spark, data_dir)
    store = tables.copied("facility")
    facility_sync.sync_central_sites(store, tables["api_payloads"])
    facility_sync.sync_standalone_sites(store, tables["api_payloads"])
    return store.read(FACILITY)


MERGE_FACILITIES_SQL = f"""
WITH {RESPONSES}, {UNITS}, {synced_facility_cte("centralised", "facility", "central_changes")},
{synced_facility_cte("merged", "centralised", "standalone_changes")}
SELECT * FROM merged
"""


def merge_recoded_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all sites, merge recoded ones with their existing records, and return all facilities.

    ``kept_id`` is the id of a facility that existed before the sync, which its reports reference.
    """
    tables = Tables(spark, data_dir)
    store = tables.copied("facility", "reports")
    existing_ids_df = store.read(FACILITY).selectExpr("id", "id AS kept_id")
    recoding.sync_and_merge_recoded(store, tables["api_payloads"])

    grouped_reports = store.read(STORED_REPORTS).groupBy(
        col("facility_id").alias("kept_id")
    )
    return (
        facilities.with_parent_code(store.read(FACILITY))
        .join(existing_ids_df, "id", "left")
        .join(store.read(recoding.FORMER_CODES), "mflcode", "left")
        .join(grouped_reports.agg(count("*").alias("report_count")), "kept_id", "left")
        .fillna(0, "report_count")
        .select(
            *("mflcode", "kept_id", "former_mflcode", "reason", "name"),
            *facilities.SYNCED_FIELDS,
            "report_count",
        )
    )


def elect_group_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supply group's parent site, with its member and central site counts."""
    payloads_df = Tables(spark, data_dir)["api_payloads"]
    return facilities.summarise_group_parents(*facility_sync.supply_groups(payloads_df))


ELECT_GROUP_PARENT_SQL = f"""
WITH {RESPONSES}, {UNITS},
members AS (
    SELECT *, org_unit IN (SELECT org_unit FROM units WHERE category = 'central') AS is_central
    FROM units
)
SELECT group_id, count(DISTINCT org_unit) AS member_count,
       count(DISTINCT org_unit) FILTER (is_central) AS central_count, parent_mfl
FROM listings LEFT JOIN members USING (group_id) LEFT JOIN leaders USING (group_id)
GROUP BY ALL
"""


def assign_site_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's distinct roles and parents in the central lists; a sync applies the last."""
    changes_df = facility_sync.central_changes(Tables(spark, data_dir)["api_payloads"])
    return changes_df.select("mflcode", "org_unit", "category", "parent_mfl").distinct()


ASSIGN_SITE_ROLES_SQL = f"""
WITH {RESPONSES}, {UNITS}
SELECT DISTINCT mflcode, org_unit, category, parent_mfl FROM central_changes
"""


def resolve_parent_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the facility id of each parent in the central lists; null if not yet synced."""
    roles_df = assign_site_roles(spark, data_dir)
    return facilities.resolve_parent_id(roles_df, Tables(spark, data_dir)["facility"])


RESOLVE_PARENT_ID_SQL = f"""
SELECT role.mflcode, role.org_unit, role.category, facility.id AS parent_id
FROM ({ASSIGN_SITE_ROLES_SQL}) AS role LEFT JOIN facility ON facility.mflcode = role.parent_mfl
"""


def facility_sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that a central-site sync would make to the facility table."""
    facility_df, payloads_df = Tables(spark, data_dir).each("facility", "api_payloads")
    return facilities.field_changes(
        facility_df, facility_sync.central_changes(payloads_df)
    )


_BY_FIELD = """
SELECT mflcode,
       unnest(['name', 'category', 'org_unit', 'longitude', 'latitude', 'parent_mfl']) AS field,
       unnest([name, category, org_unit, longitude, latitude, parent_mfl]) AS value"""

FACILITY_SYNC_CHANGES_SQL = f"""
WITH earlier AS ({_BY_FIELD} FROM ({with_parent_code("facility")})),
later AS ({_BY_FIELD} FROM ({SYNC_CENTRAL_SITES_SQL}))
SELECT mflcode, field, if(earlier.mflcode IS NULL, 'insert', 'update') AS action,
       earlier.value AS old_value, later.value AS new_value
FROM later LEFT JOIN earlier USING (mflcode, field)
WHERE earlier.value IS DISTINCT FROM later.value
"""

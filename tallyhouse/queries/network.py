"""Queries over supply chains, supply networks and the source's org unit hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import network
from tallyhouse.datasets import SATELLITE
from tallyhouse.queries.inputs import CLOSED_MONTH, Tables
from tallyhouse.queries.shared_sql import MONTHLY_STOCK_METRICS, RESPONSES, UNITS
from tallyhouse.sources.payloads import scan_org_units


def _ancestor_paths_sql(table: str, key: str, parent: str) -> str:
    """Build the recursive CTE ``walks``: each node with itself and each ancestor, plus the path."""
    return f"""
walks(node, above, next, seen) AS (
    SELECT {key}, {key}, {parent}, [{key}] FROM {table}
    UNION ALL
    SELECT node, {key}, {parent}, list_append(seen, {key})
    FROM walks JOIN {table} ON {key} = next WHERE NOT list_contains(seen, {key})
)"""


def facility_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root site of each facility's supply chain, flagging broken chains and cycles."""
    return network.facility_roots(Tables(spark, data_dir)["facility"])


FACILITY_ROOTS_SQL = f"""
WITH RECURSIVE {_ancestor_paths_sql("facility", "id", "parent_id")}
SELECT node AS facility_id,
       CASE WHEN next = above THEN 'rooted' WHEN list_contains(seen, next) THEN 'cycle'
            ELSE 'broken' END AS outcome,
       CASE WHEN next = above THEN above END AS root_id,
       CASE WHEN next = above THEN len(seen)::INT - 1 END AS depth
FROM walks QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY node)
"""


def subtree_consumption(
    spark: SparkSession, data_dir: str, month: date = CLOSED_MONTH
) -> DataFrame:
    """Sum a month's consumption over each site and all of its supply chain descendants."""
    tables = Tables(spark, data_dir)
    return network.subtree_consumption(
        tables.stock_lines(month, month), tables["facility"]
    )


SUBTREE_CONSUMPTION_SQL = f"""
WITH RECURSIVE {_ancestor_paths_sql("facility", "id", "parent_id")}, {MONTHLY_STOCK_METRICS}
SELECT above AS facility_id, drug_id, max(dispensed_packs) FILTER (node = above) AS own_packs,
       sum(dispensed_packs)::DECIMAL(28, 4) AS total_packs, count(*) AS sites
FROM figures JOIN walks ON node = figures.facility_id
WHERE period_begin = DATE '2024-05-01' AND dispensed_packs IS NOT NULL GROUP BY above, drug_id
"""


def org_unit_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a closure table of (org unit, ancestor) pairs, for roll-ups at any level."""
    return network.org_unit_ancestors(Tables(spark, data_dir)["org_units"])


ORG_UNIT_ANCESTORS_SQL = f"""
WITH RECURSIVE {_ancestor_paths_sql("org_units", "org_unit", "parent_unit")}
SELECT node AS org_unit, above AS ancestor, level AS ancestor_level, len(seen)::INT - 1 AS distance
FROM walks JOIN org_units ON org_units.org_unit = above
"""


def consumption_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly consumption to the subcounty, county and national levels."""
    tables = Tables(spark, data_dir)
    return network.consumption_by_area(
        tables.stock_lines(), *tables.each("facility", "org_units")
    )


CONSUMPTION_BY_AREA_SQL = f"""
WITH RECURSIVE {_ancestor_paths_sql("org_units", "org_unit", "parent_unit")}, {MONTHLY_STOCK_METRICS}
SELECT above AS area, level, org_units.name, drug_id, period_begin,
       sum(dispensed_packs)::DECIMAL(28, 4) AS dispensed_packs, count(*) AS facilities
FROM figures JOIN facility ON id = facility_id JOIN walks ON node = facility.org_unit
JOIN org_units ON org_units.org_unit = above
WHERE level IN (1, 2, 3) AND figures.dispensed_packs IS NOT NULL GROUP BY ALL
"""


def supply_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of sites linked by overlapping supply groups."""
    members = scan_org_units(Tables(spark, data_dir)["api_payloads"], [SATELLITE])
    return network.supply_networks(members)


SUPPLY_NETWORKS_SQL = f"""
WITH RECURSIVE {RESPONSES}, {UNITS},
members AS (SELECT DISTINCT org_unit, group_id FROM listed_units WHERE group_id IS NOT NULL),
neighbours AS (
    SELECT DISTINCT a.group_id, b.group_id AS neighbour
    FROM members AS a JOIN members AS b USING (org_unit)
),
reached(origin, group_id) AS (
    SELECT group_id, group_id FROM members
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (group_id)
),
networks AS (
    SELECT origin, min(org_unit) AS network, count(DISTINCT org_unit) AS unit_count,
           count(DISTINCT group_id) AS group_count
    FROM reached JOIN members USING (group_id) GROUP BY origin
)
SELECT DISTINCT org_unit, network, unit_count, group_count
FROM members JOIN networks ON origin = group_id
"""


def nearest_central_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each non-central site's nearest central site and flag whether that is its parent."""
    return network.nearest_central_site(Tables(spark, data_dir)["facility"])


NEAREST_CENTRAL_SITE_SQL = r"""
WITH located AS (
    SELECT *, try_cast(longitude AS DOUBLE) AS lon, try_cast(latitude AS DOUBLE) AS lat
    FROM facility
    WHERE regexp_full_match(trim(longitude, ' '), '-?[0-9]+(\.[0-9]+)?') AND abs(lon) <= 180
      AND regexp_full_match(trim(latitude, ' '), '-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90
)
SELECT s.id AS facility_id, c.id AS central_id,
       2 * 6371 * asin(sqrt(sin(radians(c.lat - s.lat) / 2) ^ 2
           + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - s.lon) / 2) ^ 2
       )) AS distance_km,
       coalesce(c.id = s.parent_id, false) AS is_parent
FROM located AS s LEFT JOIN located AS c ON c.category = 'central'
WHERE s.category IN ('satellite', 'standalone')
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY distance_km::DECIMAL(18, 9), c.id) = 1
"""

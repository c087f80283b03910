"""Graph analyses of the supply chain and the source system's org unit hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from tallyhouse.analytics.figures import (
    SERIES_KEYS,
    filter_facility_stock_lines,
    aggregate_reported_measure,
)
from tallyhouse.datasets import CENTRAL, ORG_LEVELS, SATELLITE, STANDALONE
from tallyhouse.functions.coordinates import parse_degrees
from tallyhouse.functions.values import sum_decimal
from tallyhouse.operators.graphs import Hierarchy, connected_components
from tallyhouse.operators.nearest import find_nearest_neighbours
from tallyhouse.operators.skew import salted_join
from tallyhouse.workspace import materialize


def _build_facility_hierarchy(facility: DataFrame) -> Hierarchy:
    return Hierarchy.climb(facility.selectExpr("id AS node", "parent_id AS parent"))


def _build_org_unit_hierarchy(org_units: DataFrame) -> Hierarchy:
    return Hierarchy.climb(
        org_units.selectExpr("org_unit AS node", "parent_unit AS parent")
    )


def facility_roots(facility: DataFrame) -> DataFrame:
    """Return each facility's root and depth; ``outcome`` flags broken or cyclic parent chains."""
    root_candidates = facility.selectExpr("id AS top", "parent_id AS above_top")
    is_rooted = col("above_top") == col("top")
    outcome = (
        when(col("endless"), "cycle").when(is_rooted, "rooted").otherwise("broken")
    )
    return salted_join(
        _build_facility_hierarchy(facility).ends(), root_candidates, "top", "node"
    ).select(
        col("node").alias("facility_id"),
        outcome.alias("outcome"),
        when(is_rooted, col("top")).alias("root_id"),
        when(is_rooted, col("hops")).cast("int").alias("depth"),
    )


def subtree_consumption(stock_lines: DataFrame, facility: DataFrame) -> DataFrame:
    """Sum the packs dispensed by each site and all of its descendants, per drug.

    Filter ``stock_lines`` to the desired months first. ``sites`` counts the facilities with a
    non-null value.
    """
    facility_totals = materialize(
        filter_facility_stock_lines(stock_lines)
        .groupBy(*SERIES_KEYS)
        .agg(sum_decimal("dispensed_packs").alias("own_packs"))
        .dropna(subset="own_packs")
    )
    amounts = facility_totals.selectExpr(
        "facility_id AS node", "drug_id", "own_packs AS total_packs", "1L AS sites"
    )
    subtree_totals = _build_facility_hierarchy(facility).subtree_sums(
        amounts, "drug_id"
    )
    return (
        subtree_totals.withColumnRenamed("node", "facility_id")
        .join(facility_totals, list(SERIES_KEYS), "left")
        .select(*SERIES_KEYS, "own_packs", "total_packs", "sites")
    )


def org_unit_ancestors(org_units: DataFrame) -> DataFrame:
    """Build a closure table pairing each org unit with its ancestors and itself (distance 0)."""
    levels = org_units.selectExpr("org_unit AS ancestor", "level AS ancestor_level")
    return salted_join(
        _build_org_unit_hierarchy(org_units).ancestors(), levels, "ancestor", "node"
    ).select(
        col("node").alias("org_unit"),
        "ancestor",
        "ancestor_level",
        col("distance").cast("int"),
    )


def consumption_by_area(
    stock_lines: DataFrame, facility: DataFrame, org_units: DataFrame
) -> DataFrame:
    """Roll up monthly consumption per drug to the subcounty, county and national levels."""
    unit_totals = materialize(
        aggregate_reported_measure(stock_lines, "dispensed_packs")
        .join(
            facility.selectExpr("id AS facility_id", "org_unit AS node"), "facility_id"
        )
        .groupBy("node", "drug_id", "period_begin")
        .agg(
            sum_decimal("dispensed_packs").alias("dispensed_packs"),
            count("*").alias("facilities"),
        )
    )
    subtree_totals = _build_org_unit_hierarchy(org_units).subtree_sums(
        unit_totals, "drug_id", "period_begin"
    )
    areas = org_units.filter(col("level").between(1, ORG_LEVELS["subcounty"]))
    area_lookup = areas.selectExpr("org_unit AS area", "level", "name")
    return area_lookup.join(subtree_totals.withColumnRenamed("node", "area"), "area")


def supply_networks(members: DataFrame) -> DataFrame:
    """Assign each ``org_unit`` to a network of units connected through a shared ``group_id``.

    Connected components runs on groups rather than units: each unit adds edges from its lowest
    group id to its other groups. A group of any size is therefore one node, and units in a single
    group add no edges.
    """
    memberships = materialize(
        members.select("org_unit", "group_id").dropna().distinct()
    )
    primary_groups = materialize(
        memberships.groupBy("org_unit").agg(F.min("group_id").alias("node"))
    )
    edges = memberships.join(primary_groups, "org_unit").selectExpr(
        "node AS a", "group_id AS b"
    )
    components = connected_components(edges)

    groups = memberships.select(col("group_id").alias("node")).distinct()
    units_and_groups = primary_groups.unionByName(groups, allowMissingColumns=True)
    labelled = materialize(
        salted_join(units_and_groups, components, "node", "org_unit", "left").select(
            "org_unit", coalesce("component", "node").alias("component")
        )
    )
    networks = labelled.groupBy("component").agg(
        F.min("org_unit").alias("network"),
        count("org_unit").alias("unit_count"),
        count_if(col("org_unit").isNull()).alias("group_count"),
    )
    return salted_join(labelled.dropna(), networks, "component", "org_unit").drop(
        "component"
    )


def nearest_central_site(facility: DataFrame) -> DataFrame:
    """Find the nearest central site for each satellite or standalone site with coordinates."""
    geocoded_sites = facility.select(
        "id",
        "category",
        "parent_id",
        parse_degrees(col("longitude"), 180).alias("longitude"),
        parse_degrees(col("latitude"), 90).alias("latitude"),
    ).dropna(subset=["longitude", "latitude"])
    non_central_sites = geocoded_sites.filter(
        col("category").isin(SATELLITE, STANDALONE)
    )
    nearest = find_nearest_neighbours(
        non_central_sites, geocoded_sites.filter(col("category") == CENTRAL)
    )
    return non_central_sites.join(nearest, "id", "left").select(
        col("id").alias("facility_id"),
        col("nearest_id").alias("central_id"),
        "distance_km",
        (col("nearest_id") == col("parent_id")).eqNullSafe(True).alias("is_parent"),
    )

"""Build change records from the source's site lists and merge them into the facility table.

A change record has ``mflcode``, ``name``, ``category``, ``org_unit``, ``longitude``,
``latitude`` and ``parent_mfl``. ``first_turn`` and ``last_turn`` are the sort keys of its first and
last occurrence; they differ for the members of a group that is listed twice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.datasets import CENTRAL
from tallyhouse.functions.coordinates import split_coordinates
from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.keys import replace_by_key
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.schemas import ARRIVAL_SEQ
from tallyhouse.workspace import materialize

SYNCED_FIELDS = ("category", "org_unit", "longitude", "latitude", "parent_mfl")


def filter_coded_units(units: DataFrame) -> DataFrame:
    """Drop units without a facility code, which cannot be stored or selected as a parent."""
    return units.filter(col("mflcode").isNotNull())


def central_members(members: DataFrame, central_sites: DataFrame) -> DataFrame:
    return members.join(central_sites.select("org_unit"), "org_unit", "left_semi")


def elect_group_parent(members: DataFrame, central_sites: DataFrame) -> DataFrame:
    """Return the code of each group's last central member as ``parent_mfl``.

    Groups without a central member are omitted.
    """
    return (
        central_members(members, central_sites)
        .groupBy("group_id")
        .agg(max_by("mflcode", struct("payload_seq", "position")).alias("parent_mfl"))
    )


def summarise_group_parents(
    groups: DataFrame, members: DataFrame, central_sites: DataFrame
) -> DataFrame:
    """Return each group's parent and its distinct counts of members and central members."""

    def count_units(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("group_id").agg(count_distinct("org_unit").alias(output_col))

    parent_candidates = central_members(members, central_sites)
    return (
        groups.select("group_id")
        .join(count_units(members, "member_count"), "group_id", "left")
        .join(count_units(parent_candidates, "central_count"), "group_id", "left")
        .join(elect_group_parent(members, central_sites), "group_id", "left")
        .fillna(0, ["member_count", "central_count"])
    )


def assign_site_roles(units: DataFrame) -> DataFrame:
    """Derive the final ``category`` and ``parent_mfl``.

    A site selected as its group's parent is central. A site without a parent becomes its own.
    """
    is_parent = col("mflcode") == col("parent_mfl")
    return units.withColumns(
        {
            "category": when(is_parent, CENTRAL).otherwise(col("category")),
            "parent_mfl": coalesce("parent_mfl", "mflcode"),
        }
    )


def _to_facility_changes(
    units: DataFrame, phase: int, first: Column, last: Column
) -> DataFrame:
    def build_sort_key(listed_seq: Column) -> Column:
        return struct(
            lit(phase).alias("phase"),
            listed_seq.cast(ARRIVAL_SEQ).alias("listed"),
            "payload_seq",
            "position",
        )

    return split_coordinates(assign_site_roles(units)).select(
        "mflcode",
        "name",
        *SYNCED_FIELDS,
        build_sort_key(first).alias("first_turn"),
        build_sort_key(last).alias("last_turn"),
    )


def site_list_changes(sites: DataFrame) -> DataFrame:
    """Build change records for central or standalone sites, each of which is its own parent."""
    without_parent = sites.withColumn("parent_mfl", lit(None).cast("string"))
    return _to_facility_changes(without_parent, 0, lit(0), lit(0))


def supply_group_changes(members: DataFrame, central_sites: DataFrame) -> DataFrame:
    """Build change records for group members, applied group by group after the site list's."""
    parents = materialize(elect_group_parent(members, central_sites))
    with_parent = members.join(parents, "group_id", "left")
    return _to_facility_changes(with_parent, 1, col("first_listed"), col("last_listed"))


def collapse_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by code, keeping the first name (lowercased) and latest other fields."""
    deduplicated = changes.groupBy("mflcode").agg(
        min_by("name", "first_turn").alias("name"),
        max_by(struct(*SYNCED_FIELDS), "last_turn").alias("last"),
    )
    return lowercase_columns(deduplicated.select("mflcode", "name", "last.*"), "name")


def resolve_parent_id(sites: DataFrame, facility: DataFrame) -> DataFrame:
    """Replace ``parent_mfl`` with the matching facility's id as ``parent_id``, or null if none."""
    parents = facility.select(
        col("mflcode").alias("parent_mfl"), col("id").alias("parent_id")
    )
    return sites.join(parents, "parent_mfl", "left").drop("parent_mfl")


def with_parent_code(facility: DataFrame) -> DataFrame:
    """Return the facility table with the readable ``parent_mfl`` in place of ``parent_id``."""
    parents = facility.select(
        col("id").alias("parent_id"), col("mflcode").alias("parent_mfl")
    )
    joined = facility.join(parents, "parent_id", "left")
    return joined.select("mflcode", "id", "name", *SYNCED_FIELDS)


def merge_facilities(
    facility: DataFrame, changes: DataFrame, next_id: Callable[[], int]
) -> DataFrame:
    """Upsert changes by code. Existing sites keep their id and name, and are never deleted.

    New sites get ids in code order starting at ``next_id()``, which is called only if there are any.
    Parent ids are resolved afterwards, so a new site can be a parent in the run that inserts it.
    """
    existing = facility.select("mflcode", "id", col("name").alias("stored_name"))
    joined = materialize(collapse_changes(changes).join(existing, "mflcode", "left"))
    updates = joined.filter(col("id").isNotNull()).withColumn(
        "name", col("stored_name")
    )
    inserts = joined.filter(col("id").isNull())
    if not inserts.isEmpty():
        inserts = add_row_numbers(inserts, ["mflcode"], "id", next_id())
    all_ids = facility.select("mflcode", "id").unionByName(
        inserts.select("mflcode", "id")
    )
    upserts = resolve_parent_id(updates.unionByName(inserts), all_ids)
    return replace_by_key(facility, upserts, ["mflcode"])


def field_changes(facility: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview merging ``changes``, with one row per code and field whose value would change."""
    fields = ("name", *SYNCED_FIELDS)
    existing = with_parent_code(facility).select(
        "mflcode", struct(*fields).alias("old")
    )
    is_new = col("old").isNull()
    compared = (
        collapse_changes(changes)
        .join(existing, "mflcode", "left")
        .withColumn("name", when(is_new, col("name")).otherwise(col("old.name")))
    )
    field_diffs = array(
        *(
            struct(
                lit(field).alias("field"),
                when(is_new, "insert").otherwise("update").alias("action"),
                col("old")[field].alias("old_value"),
                col(field).alias("new_value"),
            )
            for field in fields
        )
    )
    unpivoted = compared.select("mflcode", inline(field_diffs))
    return unpivoted.filter(~col("old_value").eqNullSafe(col("new_value")))

"""Preserve a facility's history when the source assigns it a new code.

The sync identifies facilities only by code, so a recoded site would be inserted as a second
facility while its reports stay with the first. This module matches facilities that are missing from
the source lists to those the sync has inserted, and merges each pair into one facility.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_distinct, expr, lit

from tallyhouse.analytics.quality import facility_duplicates
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.matching import match_greedily
from tallyhouse.plans.facility_sync import apply_central_sites, apply_standalone_sites
from tallyhouse.schemas import FACILITY, Table, text_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Store
from tallyhouse.workspace import materialize

# Code change history: each retired facility code and the code that replaced it.
FORMER_CODES = Table(
    "former_codes",
    {"facility_id": "bigint", **text_columns("former_mflcode", "mflcode", "reason")},
)


def sync_and_merge_recoded(store: Store, payloads: DataFrame) -> None:
    """Run both facility syncs and merge recoded sites in a single transaction.

    A merged facility keeps its original id and name, so no reports need updating. Its other columns
    come from the current source lists. The job is idempotent, as a rerun finds no new facilities.
    """

    def sync_and_merge(change: Change) -> None:
        existing = change.read(FACILITY)
        listed = [
            sync(change, payloads)
            for sync in (apply_central_sites, apply_standalone_sites)
        ]
        synced = change.read(FACILITY)
        unlisted = synced.join(union_all(listed), "mflcode", "left_anti")
        matches = materialize(
            find_successors(unlisted, synced.join(existing, "id", "left_anti"))
        )
        writes = [
            partial(change.replace, FACILITY, merge_successors(synced, matches)),
            partial(change.append, FORMER_CODES, matches),
        ]
        run_concurrently(change.spark, writes)

    store.apply(sync_and_merge)


def find_successors(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Match facilities in ``old_df`` one-to-one with their likely duplicates in ``new_df``.

    Matches on org unit rank ahead of matches on name similarity. Ties are broken by name distance
    (nulls last), then by lowest old id and lowest new code. The result has the ``FORMER_CODES``
    columns plus ``former_name`` and ``successor_id``.
    """
    tagged_dfs = [df.withColumn("is_new", lit(df is new_df)) for df in (old_df, new_df)]
    sites = materialize(union_all(tagged_dfs))
    # Only generate pairs within org units or parents that have both old and new facilities.
    candidate_site_dfs = (
        sites.join(sites.groupBy(key).agg(count_distinct("is_new").alias("sides")), key)
        .filter("sides = 2")
        .select(*sites.columns)
        for key in ("org_unit", "parent_id")
    )
    pairs = facility_duplicates(
        materialize(union_all(list(candidate_site_dfs)).distinct())
    )

    both_directions = expr("stack(2, id_a, id_b, id_b, id_a) AS (left, right)")
    old_sites = sites.filter("NOT is_new").selectExpr(
        "id AS left", "mflcode AS former_mflcode", "name AS former_name"
    )
    rank = expr(
        "struct(reason <> 'same_unit', distance IS NULL, distance, left, mflcode)"
    )
    candidates = (
        pairs.select(both_directions, "reason", "distance")
        .join(old_sites, "left")
        .join(sites.filter("is_new").selectExpr("id AS right", "mflcode"), "right")
        .withColumn("rank", rank)
    )
    matches = match_greedily(candidates).drop("rank", "distance")
    return matches.withColumnsRenamed({"left": "facility_id", "right": "successor_id"})


def merge_successors(facility: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace each predecessor with its successor, keeping the predecessor's id and name."""
    id_map = matches.selectExpr("successor_id AS id", "facility_id", "former_name")
    parent_map = matches.selectExpr(
        "successor_id AS parent_id", "facility_id AS former_parent"
    )
    merged_columns = {
        "id": coalesce("facility_id", "id"),
        "name": expr("IF(facility_id IS NULL, name, former_name)"),
        "parent_id": coalesce("former_parent", "parent_id"),
    }
    return (
        facility.join(matches.selectExpr("facility_id AS id"), "id", "left_anti")
        .join(id_map, "id", "left")
        .join(parent_map, "parent_id", "left")
        .withColumns(merged_columns)
        .select(*facility.columns)
    )

"""Correct loaded reports after the facility table has changed.

A sync can add sites whose cells were quarantined as unknown, and can change the parent that a site
rolls up to. The store keeps the form rows of every load, along with the report each was routed to.
Only reports that lose or gain a form row are rebuilt, and only from those stored rows, so a
correction never restores values that a later load has overwritten.
"""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.values import row_total, sum_decimal
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.reports import Reports, build_reports_from_rows
from tallyhouse.operators.routing import (
    REPORT_KEY,
    SUBMISSION_KEY,
    reporting_sites,
    resolve_facility,
    resolve_parent,
)
from tallyhouse.operators.sifting import sift
from tallyhouse.plans.dashboard_upkeep import noting_deltas
from tallyhouse.plans.facility_sync import apply_central_sites, apply_standalone_sites
from tallyhouse.plans.provenance import form_row_table, read_programme
from tallyhouse.schemas import TOTAL, Table, text_columns
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Partition, Store, collect_partitions
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize

# The reports ``added``, ``removed`` or ``changed`` by the latest correction.
ALTERED_REPORTS = Table(
    "altered_reports",
    {
        "dataset": "string",
        "facility_id": "bigint",
        "period_begin": "date",
        "change": "string",
        "old_items": "bigint",
        "new_items": "bigint",
        "old_sum": TOTAL,
        "new_sum": TOTAL,
    },
)
# The submissions that the latest correction did not move, because the report of their new
# ``facility_id`` was imported or streamed and cannot be rebuilt.
HELD_SUBMISSIONS = Table(
    "held_submissions",
    {**text_columns(*SUBMISSION_KEY), "facility_id": "bigint", "period_begin": "date"},
)

_REPORT_KEY_COLUMNS = list(REPORT_KEY)
# A submission's own rows are all routed to one report, and likewise its summed rows.
_ROUTING_KEY = [*SUBMISSION_KEY, "summed"]
_FORM_ROW_KEY = [*SUBMISSION_KEY, "element"]


def sync_and_reassign(
    store: Store, payloads: DataFrame, run_ts: datetime | None = None
) -> None:
    """Run both facility syncs and correct the loaded reports in one atomic change."""

    def apply(change: Change) -> None:
        apply_central_sites(change, payloads)
        apply_standalone_sites(change, payloads)
        reassign_reports(change, run_ts)

    store.apply(apply)


def reassign_reports(change: Change, run_ts: datetime | None = None) -> None:
    """Rebuild the loaded reports as if they had been loaded with the current facility table.

    Added and changed reports are written as pending, removed ones are deleted with their items and
    log rows, and the quarantine is updated. Reports with unchanged items keep their status and log.
    """
    with small_tasks(change.read(form_row_table(read_programme(change)))):
        _reassign_reports(change, run_ts)


def _reassign_reports(change: Change, run_ts: datetime | None) -> None:
    programme = read_programme(change)
    form_table = form_row_table(programme)
    reassignments = materialize(_find_reassignments(change, change.read(form_table)))
    moves = reassignments.filter("NOT held")
    partitions = collect_partitions(form_table, moves)
    old_and_new_keys = moves.withColumn(
        "facility_id", explode(array("facility_id", "left_facility_id"))
    )
    affected_keys = materialize(
        old_and_new_keys.select(_REPORT_KEY_COLUMNS).dropna().distinct()
    )

    # Most form rows neither move nor belong to an affected report, and are never shuffled.
    candidate_rows, unmoved_rows = sift(
        change.read(form_table, partitions), moves, _ROUTING_KEY
    )
    reassigned_rows = materialize(_apply_reassignments(candidate_rows, moves))
    related_rows, _ = sift(unmoved_rows, affected_keys, _REPORT_KEY_COLUMNS)
    affected_rows = materialize(
        union_all([reassigned_rows, related_rows])
        .join(
            affected_keys.withColumn("_concerned", lit(True)),
            _REPORT_KEY_COLUMNS,
            "left",
        )
        .filter("_moved OR _concerned")
        .select(*form_table.columns)
    )
    reports = build_reports_from_rows(
        affected_rows, programme, programme.datasets(), run_ts
    ).computed()
    altered = materialize(_diff_reports(change, affected_keys, reports, partitions))

    def write_form_rows() -> None:
        change.replace(form_table, reassigned_rows, partitions)
        change.append(form_table, unmoved_rows)

    rebuilt_keys = affected_rows.select(*_FORM_ROW_KEY, "period_begin")
    audit_tables = {
        ALTERED_REPORTS: altered,
        HELD_SUBMISSIONS: reassignments.filter("held"),
    }
    run_concurrently(
        change.spark,
        [
            partial(_rewrite_reports, change, reports, altered),
            partial(
                change.upsert,
                schemas.REJECTED_CELLS,
                reports.rejects,
                _FORM_ROW_KEY,
                replaced=rebuilt_keys,
            ),
            write_form_rows,
            partial(change.replace_all, audit_tables),
        ],
    )


def _find_reassignments(change: Change, form_rows: DataFrame) -> DataFrame:
    """Return the groups of submission rows whose routing is stale, with their correct routing.

    A group is ``outdated`` if a later load routed a newer version of it elsewhere. It is ``held``
    if its new report is stored without form rows.
    """
    assignments = materialize(
        form_rows.select(
            *_ROUTING_KEY, "load_id", "period_begin", "site_id", "facility_id"
        ).distinct()
    )
    old_assignments = assignments.withColumnsRenamed(
        {name: f"left_{name}" for name in ("site_id", "facility_id")}
    )
    sites = materialize(reporting_sites(change.read(schemas.FACILITY)))
    latest_load_id = F.max("load_id").over(Window.partitionBy(*_ROUTING_KEY))
    reports_without_form_rows = (
        change.read(schemas.STORED_REPORTS)
        .select(_REPORT_KEY_COLUMNS)
        .join(assignments, _REPORT_KEY_COLUMNS, "left_anti")
        .distinct()
        .withColumn("sealed", lit(True))
    )
    return (
        resolve_parent(resolve_facility(old_assignments, sites))
        .withColumn("outdated", col("load_id") < latest_load_id)
        .filter(
            "outdated OR NOT (site_id <=> left_site_id AND facility_id <=> left_facility_id)"
        )
        .join(reports_without_form_rows, _REPORT_KEY_COLUMNS, "left")
        .withColumn("held", expr("sealed IS NOT NULL AND NOT outdated"))
    )


def _apply_reassignments(form_rows: DataFrame, moves: DataFrame) -> DataFrame:
    """Update the routing of form rows, flag the ``_moved`` ones, and drop the outdated ones."""
    join_keys = [*_ROUTING_KEY, "load_id"]
    move = col("_move")
    targets = moves.select(
        *join_keys, struct("site_id", "facility_id", "outdated").alias("_move")
    )
    updated_columns = {
        name: when(move.isNull(), col(name)).otherwise(move[name])
        for name in ("site_id", "facility_id")
    }
    return (
        form_rows.join(targets, join_keys, "left")
        .filter("_move.outdated IS NOT TRUE")
        .withColumns({**updated_columns, "_moved": move.isNotNull()})
    )


def _rewrite_reports(change: Change, reports: Reports, altered: DataFrame) -> None:
    """Upsert the rebuilt versions of the ``altered`` reports, and delete those that have none."""
    partitions = collect_partitions(schemas.STORED_REPORTS, altered)
    dfs_by_table = {
        schemas.STORED_REPORTS: reports.headers,
        schemas.STORED_LOGS: reports.logs,
    }
    dfs_by_table |= {
        reports.programme.item_table(family): df for family, df in reports.items.items()
    }

    def upsert_table(table: Table, updates: DataFrame) -> None:
        updates = updates.join(altered, _REPORT_KEY_COLUMNS, "left_semi")
        change.upsert(
            table, updates, _REPORT_KEY_COLUMNS, replaced=altered, partitions=partitions
        )

    with noting_deltas(change, altered, partitions):
        run_concurrently(
            change.spark,
            (partial(upsert_table, *pair) for pair in dfs_by_table.items()),
        )


def _diff_reports(
    change: Change,
    affected_keys: DataFrame,
    reports: Reports,
    partitions: Collection[Partition],
) -> DataFrame:
    """Build ``ALTERED_REPORTS`` rows by comparing the affected reports, stored versus rebuilt."""

    def count_occurrences(
        table: Table, new: DataFrame, *columns: str | Column
    ) -> DataFrame:
        """Count each distinct row in the stored (``old``) and rebuilt (``new``) data."""
        stored = change.read(table, partitions).join(
            affected_keys, _REPORT_KEY_COLUMNS, "left_semi"
        )
        combined = union_all(
            [stored, table.conform(new).withColumn("_rebuilt", lit(True))]
        )
        old = count_if(col("_rebuilt").isNull())
        new = count("_rebuilt")
        return combined.groupBy(*_REPORT_KEY_COLUMNS, *columns).agg(
            old.alias("old"), new.alias("new")
        )

    def count_items(family: str) -> DataFrame:
        table = reports.programme.item_table(family)
        group_columns = struct(*table.columns).alias("item"), row_total(table).alias(
            "total"
        )
        return count_occurrences(table, reports.items[family], *group_columns).drop(
            "item"
        )

    def sum_totals(side: str) -> Column:
        return sum_decimal(when(col(side) > 0, col("total") * col(side))).alias(
            f"{side}_sum"
        )

    item_diffs = (
        union_all(list(map(count_items, reports.items)))
        .groupBy(_REPORT_KEY_COLUMNS)
        .agg(
            bool_or(col("old") != col("new")).alias("differs"),
            *(F.sum(side).alias(f"{side}_items") for side in ("old", "new")),
            *map(sum_totals, ("old", "new")),
        )
    )
    change_type = (
        when(col("old") == 0, "added")
        .when(col("new") == 0, "removed")
        .when(col("differs"), "changed")
    )
    return (
        count_occurrences(schemas.STORED_REPORTS, reports.headers)
        .join(item_diffs, _REPORT_KEY_COLUMNS, "left")
        .withColumn("change", change_type)
        .dropna(subset="change")
        .fillna(0, ["old_items", "new_items"])
    )

"""Maintain dashboards incrementally across all months as stored reports are reloaded.

``enable_incremental_updates`` builds the dashboards once from the full history. After that, any
job that replaces reports also records the deltas to each total in the same transaction.
``update_dashboards`` applies and clears those deltas atomically. Each reload is therefore applied
exactly once, and unchanged reports are never re-aggregated.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse import schemas
from tallyhouse.functions.periods import add_month_labels
from tallyhouse.operators.dashboards import (
    CONSUMPTION,
    DASHBOARD_KEY,
    dashboard_figures,
)
from tallyhouse.operators.procurement import update_monthly_consumption
from tallyhouse.operators.routing import REPORT_KEY
from tallyhouse.operators.running_totals import (
    RUNNING_TOTAL_COLUMNS,
    apply_deltas,
    net_deltas,
    to_signed_deltas,
    totals_from_deltas,
)
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Partition, Snapshot, Store

_TOTAL_KEY = ("facility_id", "target_id", "dashboard", "period_begin")
_DRUG_MONTH = ("target_id", "period_begin")

# The stored dashboards table, extended with bookkeeping columns that readers can ignore.
COUNTED_DASHBOARDS = replace(
    schemas.STORED_DASHBOARDS,
    columns={
        **schemas.STORED_DASHBOARDS.columns,
        "period_begin": "date",
        **RUNNING_TOTAL_COLUMNS,
    },
)
NATIONAL_CONSUMPTION = Table(
    "national_consumption",
    {"target_id": "bigint", "period_begin": "date", **RUNNING_TOTAL_COLUMNS},
)
PENDING_DELTAS = Table(
    "dashboard_deltas",
    {
        name: COUNTED_DASHBOARDS.columns[name]
        for name in (*_TOTAL_KEY, *RUNNING_TOTAL_COLUMNS)
    },
)
# Stored as a table so that a load concurrent with ``enable_incremental_updates`` is retried.
_INCREMENTAL_MARKER = Table("dashboards_follow_reports", {"since_version": "bigint"})


def is_incremental_enabled(snapshot: Snapshot) -> bool:
    return bool(snapshot.folders_of(_INCREMENTAL_MARKER))


def enable_incremental_updates(store: Store) -> None:
    """Rebuild the dashboards from all stored reports and enable incremental updates.

    Totals with no underlying report are deleted, including provisional ones.
    """

    def rebuild(change: Change) -> None:
        history = to_signed_deltas(
            dashboard_figures(*_items(change)), _TOTAL_KEY, "figure", 1
        )
        # One shuffle serves both the aggregation and the write partitioned by month.
        by_month = history.repartitionByRange(
            "period_begin", "facility_id", "target_id"
        )
        totals = add_month_labels(totals_from_deltas(by_month, _TOTAL_KEY))
        change.replace(COUNTED_DASHBOARDS, totals, clustered=True)
        national = totals_from_deltas(
            _read_consumption(change, COUNTED_DASHBOARDS), _DRUG_MONTH
        )
        marker = change.spark.range(1).withColumn("since_version", lit(change.version))
        empty_deltas = PENDING_DELTAS.empty(change.spark)
        change.replace_all(
            {
                NATIONAL_CONSUMPTION: national,
                PENDING_DELTAS: empty_deltas,
                _INCREMENTAL_MARKER: marker,
            }
        )

    store.apply(rebuild)


@contextmanager
def noting_deltas(
    change: Change, reports: DataFrame, partitions: Collection[Partition]
) -> Iterator[None]:
    """Record deltas for the wrapped block, which may replace only ``reports`` in ``partitions``."""
    if not is_incremental_enabled(change):
        yield
        return

    def read_as_deltas(sign: int) -> DataFrame:
        items = _items(change, partitions)
        affected_items = (
            df.join(reports, list(REPORT_KEY), "left_semi") for df in items
        )
        return to_signed_deltas(
            dashboard_figures(*affected_items), _TOTAL_KEY, "figure", sign
        )

    retractions = read_as_deltas(-1)
    yield
    change.append(
        PENDING_DELTAS, net_deltas(retractions.union(read_as_deltas(1)), _TOTAL_KEY)
    )


def apply_pending_deltas(change: Change, months: Collection[date] = ()) -> list[date]:
    """Run ``update_dashboards`` within an existing transaction."""
    if not is_incremental_enabled(change):
        raise ValueError("these dashboards do not follow their reports yet")
    deltas = add_month_labels(change.read(PENDING_DELTAS))
    partition_rows = (
        deltas.select("period_begin", *COUNTED_DASHBOARDS.partition_by)
        .distinct()
        .collect()
    )
    changed_months = sorted(month for month, *_ in partition_rows)

    def update_totals() -> None:
        partitions = {tuple(map(str, values)) for _, *values in partition_rows}
        stored = change.read(COUNTED_DASHBOARDS, partitions)
        updated = apply_deltas(stored, deltas, ["period_begin", *DASHBOARD_KEY])
        change.replace(COUNTED_DASHBOARDS, updated, partitions, clustered=True)

    if changed_months:
        consumption_deltas = net_deltas(
            _read_consumption(change, PENDING_DELTAS), _DRUG_MONTH
        )
        national = apply_deltas(
            change.read(NATIONAL_CONSUMPTION), consumption_deltas, _DRUG_MONTH
        )
        other_tables = {
            NATIONAL_CONSUMPTION: national,
            PENDING_DELTAS: PENDING_DELTAS.empty(change.spark),
        }
        run_concurrently(
            change.spark, [update_totals, partial(change.replace_all, other_tables)]
        )
    if changed_months or months:
        _update_procurement_plan(change, {*changed_months, *months})
    return changed_months


def update_dashboards(store: Store, months: Collection[date] = ()) -> list[date]:
    """Apply the deltas recorded since the last update and return the affected months.

    The procurement plan is updated with national consumption for those months and for ``months``.
    Unlike a refresh, this leaves supplier orders unchanged, so correcting a past month does not
    reset later receipts.
    """
    return store.apply(apply_pending_deltas, months)


def _items(
    snapshot: Snapshot, partitions: Collection[Partition] | None = None
) -> list[DataFrame]:
    tables = schemas.STORED_STOCK_ITEMS, schemas.STORED_PATIENT_ITEMS
    return [
        snapshot.read(table, partitions).dropna(subset=REPORT_KEY) for table in tables
    ]


def _read_consumption(snapshot: Snapshot, table: Table) -> DataFrame:
    return snapshot.read(table).filter(col("dashboard") == CONSUMPTION)


def _update_procurement_plan(change: Change, months: Collection[date]) -> None:
    consumption = (
        change.read(NATIONAL_CONSUMPTION)
        .filter(col("period_begin").isin(*months))
        .selectExpr("target_id AS drug_id", "period_begin", "total AS consumed")
    )
    plan = change.read(schemas.STORED_PROCUREMENT)
    change.replace(
        schemas.STORED_PROCUREMENT, update_monthly_consumption(plan, consumption)
    )

"""Streaming jobs that update reports incrementally as their cells arrive.

Each job appends a batch to a value log, then rebuilds the affected reports from that log using the
same operators as the batch load. An invalid correction therefore retracts the earlier value, and
the result matches the batch load regardless of arrival order. Each batch reads, shuffles and writes
little beyond the affected reports.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.datasets import CENTRAL_PATIENTS
from tallyhouse.operators.accounts import CellReconciliationCheck, UniqueKeyCheck
from tallyhouse.operators.cells import filter_reported_values
from tallyhouse.operators.forms import form_rows, filter_usable_rows, valid_seq
from tallyhouse.operators.keys import fingerprints, replace_by_key
from tallyhouse.operators.reports import Reports, build_reports, report_logs
from tallyhouse.operators.rollups import sum_per_element
from tallyhouse.operators.routing import REPORT_KEY, SUBMISSION_KEY, Lookups
from tallyhouse.operators.scope import select_values
from tallyhouse.operators.tally import pass_over
from tallyhouse.plans.provenance import adopt_programme, read_items, read_programme
from tallyhouse.plans.report_load import replace_reports
from tallyhouse.programme import PATIENTS, STANDARD_PROGRAMME, STOCK, Programme
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Change, Partition, Snapshot, Store
from tallyhouse.streaming.merging import revise, versioned_table, without_markers
from tallyhouse.streaming.runner import write_batches
from tallyhouse.streaming.value_log import read_logged_values, record, value_log_table
from tallyhouse.workspace import materialize

# Static lookups, or a function that builds them from each batch's store snapshot.
LookupSource = Lookups | Callable[[Snapshot], Lookups]

_PARENT_MONTH_KEY = ["facility_id", "period_begin"]
_SITE_MAPPING_KEY = "sites of the central patient totals"

FACILITY_STOCK_LOG = value_log_table("facility_stock_log")
CENTRAL_PATIENT_LOG = value_log_table("central_patient_log")

# The report tables updated by the stock stream, each with the key used to overwrite its rows.
_OVERWRITE_KEYS = {
    schemas.STORED_REPORTS: REPORT_KEY,
    schemas.STORED_STOCK_ITEMS: REPORT_KEY,
    schemas.REJECTED_CELLS: SUBMISSION_KEY,
}


def _build_pending_tables(programme: Programme) -> dict[Table, Table]:
    """Map each report table to the staging table that holds the stream's pending revisions."""
    schema_overrides = {schemas.STORED_STOCK_ITEMS: programme.item_table(STOCK)}
    return {
        table: versioned_table(
            f"unfiled_{table.name}", schema_overrides.get(table, table).columns, keys
        )
        for table, keys in _OVERWRITE_KEYS.items()
    }


def _build_totals_table(programme: Programme) -> Table:
    column_types = programme.item_table(PATIENTS).columns
    column_names = [*_PARENT_MONTH_KEY, "regimen_id", *programme.measures(PATIENTS)]
    columns = {name: column_types[name] for name in column_names} | {"sites": "bigint"}
    return versioned_table("central_patient_totals", columns, _PARENT_MONTH_KEY)


PENDING_TABLES = _build_pending_tables(STANDARD_PROGRAMME)
CENTRAL_PATIENT_TOTALS = _build_totals_table(STANDARD_PROGRAMME)


def make_snapshot_lookups(
    category_map: DataFrame, element_map: DataFrame
) -> LookupSource:
    """Return a factory that builds each batch's lookups from the current facilities and settings."""
    return lambda snapshot: Lookups.prepare(
        category_map,
        snapshot.read(schemas.FACILITY),
        element_map,
        read_programme(snapshot),
    )


def _resolve_lookups(
    lookups: LookupSource, change: Change, datasets: list[str], family: str
) -> Lookups:
    """Resolve a batch's lookups and register their measures in the store so no reader drops one."""
    batch_lookups = lookups(change) if callable(lookups) else lookups
    if mismatched_datasets := [
        name for name in datasets if batch_lookups.programme.family_of(name) != family
    ]:
        raise ValueError(
            f"this stream needs {', '.join(mismatched_datasets)} in the report family {family}"
        )
    adopt_programme(change, batch_lookups.programme, datasets)
    return batch_lookups


def keep_stock_reports(
    values: DataFrame, store: Store, lookups: LookupSource, every: str | None = None
) -> StreamingQuery:
    """Write a new revision of every facility stock report affected by a batch.

    Revisions are immediately visible through ``with_revisions``. They are merged into the report
    tables, rewriting their month, once that month is fragmented or ``file_revisions`` is called.
    A batch with a lost or duplicated cell, or a duplicate key, stops the stream without committing.
    New measures take effect from the next batch; new datasets require a stream restart.
    """
    initial_programme = (
        read_programme(Snapshot(store)) if callable(lookups) else lookups.programme
    )
    datasets = initial_programme.datasets(STOCK, central=False)

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        file_revisions(
            change, change.fragmented(PENDING_TABLES[schemas.REJECTED_CELLS])
        )
        submission_keys_df = record(change, FACILITY_STOCK_LOG, batch_df)
        log_df = read_logged_values(change, FACILITY_STOCK_LOG, submission_keys_df)
        history_df = log_df.join(submission_keys_df, list(SUBMISSION_KEY), "left_semi")
        reports = build_reports(
            history_df, _resolve_lookups(lookups, change, datasets, STOCK), datasets
        )
        cell_check = CellReconciliationCheck(reports.programme)
        key_check = UniqueKeyCheck()
        report_keys_df = reports.headers.select(*REPORT_KEY)
        revisions = [
            (report_keys_df, key_check.headers(reports.headers)),
            (
                report_keys_df,
                cell_check.items(key_check.items(reports.stock_items, STOCK), STOCK),
            ),
            (submission_keys_df, cell_check.rejects(reports.rejects)),
        ]
        table_revisions = zip(
            _build_pending_tables(reports.programme).values(), revisions, strict=True
        )
        writes = (
            partial(revise, change, table, *revision)
            for table, revision in table_revisions
        )
        run_concurrently(
            change.spark,
            [*writes, partial(pass_over, cell_check.form_rows(reports.rows))],
        )
        cell_check.settle()
        key_check.settle()

    stock_values_df = filter_reported_values(select_values(values, datasets))
    return write_batches(stock_values_df, store, "stock_reports", process_batch, every)


def with_revisions(store: Store, table: Table) -> DataFrame:
    """Read the stored headers, stock items or rejects with pending revisions applied."""
    snapshot = Snapshot(store)
    revisions_df = snapshot.read(_build_pending_tables(read_programme(snapshot))[table])
    updates_df = without_markers(revisions_df)
    keys_df = revisions_df.filter("marker")
    is_items_table = table is schemas.STORED_STOCK_ITEMS
    existing_df = (
        read_items(snapshot, STOCK) if is_items_table else snapshot.read(table)
    )
    return replace_by_key(existing_df, updates_df, _OVERWRITE_KEYS[table], keys_df)


def file_revisions(change: Change, months: Collection[Partition] | None = None) -> None:
    """Move pending stock revisions for ``months`` (all by default) into the report tables."""
    if not change.folders_of(PENDING_TABLES[schemas.REJECTED_CELLS], months):
        return
    programme = read_programme(change)
    headers_df, items_df, rejects_df = (
        change.read(table, months)
        for table in _build_pending_tables(programme).values()
    )
    reports = Reports(
        headers=without_markers(headers_df),
        logs=report_logs(without_markers(headers_df)),
        stock_items=without_markers(items_df),
        patient_items=schemas.STORED_PATIENT_ITEMS.empty(change.spark),
        submissions=rejects_df.filter("marker"),
        find_rejects=partial(without_markers, rejects_df),
        programme=programme,
    )
    replace_reports(change, reports)
    for table in PENDING_TABLES.values():
        change.replace(table, table.empty(change.spark), months)


def keep_central_patients(
    values: DataFrame, store: Store, lookups: LookupSource, every: str | None = None
) -> StreamingQuery:
    """Maintain ``central_patient_totals``. A total is deleted when its last cell is retracted.

    Only the parents and months affected by a batch are recomputed. After a sync changes the sites
    or the settings change, the next batch recomputes all totals. This also backfills a new measure
    with values streamed before it was added.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        change.compact(_build_totals_table(read_programme(change)))
        submission_keys_df = record(change, CENTRAL_PATIENT_LOG, batch_df)
        batch_lookups = _resolve_lookups(lookups, change, [CENTRAL_PATIENTS], PATIENTS)
        parents_df = batch_lookups.sites.selectExpr(
            "org_unit", "parent_id AS facility_id"
        )
        keys_df = submission_keys_df.join(parents_df, "org_unit").select(
            _PARENT_MONTH_KEY
        )

        current_fingerprints = (
            fingerprints(sites=batch_lookups.sites)
            | batch_lookups.programme.fingerprints()
        )
        if (
            change.progress.get(_SITE_MAPPING_KEY, current_fingerprints)
            != current_fingerprints
        ):
            log_df = change.read(CENTRAL_PATIENT_LOG)
            existing_keys_df = change.read(CENTRAL_PATIENT_TOTALS).select(
                _PARENT_MONTH_KEY
            )
            keys_df = (
                log_df.join(parents_df, "org_unit")
                .select(_PARENT_MONTH_KEY)
                .union(existing_keys_df)
            )
        change.progress[_SITE_MAPPING_KEY] = current_fingerprints

        keys_df = materialize(keys_df.dropna().distinct())
        units_df = materialize(keys_df.join(parents_df, "facility_id"))
        log_df = read_logged_values(change, CENTRAL_PATIENT_LOG, units_df)
        cells_df = log_df.join(units_df, ["org_unit", "period_begin"], "left_semi")
        totals_df = _aggregate_regimen_totals(
            form_rows(cells_df, batch_lookups, [CENTRAL_PATIENTS]),
            batch_lookups.programme,
        )
        revise(change, _build_totals_table(batch_lookups.programme), keys_df, totals_df)

    patient_values_df = filter_reported_values(
        select_values(values, [CENTRAL_PATIENTS])
    )
    return write_batches(
        patient_values_df, store, CENTRAL_PATIENT_TOTALS.name, process_batch, every
    )


def _aggregate_regimen_totals(df: DataFrame, programme: Programme) -> DataFrame:
    """Sum each measure for a regimen's latest element and count the ``sites`` in its total."""
    element_totals_df = sum_per_element(filter_usable_rows(df), PATIENTS, programme)
    return element_totals_df.groupBy(
        *_PARENT_MONTH_KEY, col("target_id").alias("regimen_id")
    ).agg(
        *(
            max_by(name, valid_seq(name)).alias(name)
            for name in programme.measures(PATIENTS)
        ),
        max_by("total_cells", valid_seq("total")).alias("sites"),
    )


def central_patient_totals(store: Store) -> DataFrame:
    """Read the current totals maintained by ``keep_central_patients``."""
    snapshot = Snapshot(store)
    return without_markers(snapshot.read(_build_totals_table(read_programme(snapshot))))

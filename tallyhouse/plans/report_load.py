"""Load cells into the report store.

A load upserts whole reports: the header, log and items replace everything previously stored for
that dataset, facility and month. Reports that are absent from the input are left unchanged.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse import schemas
from tallyhouse.datasets import CENTRAL_STOCK, DATASETS, validate_names
from tallyhouse.functions.periods import format_period, relative_periods, window_months
from tallyhouse.operators.accounts import CellReconciliationCheck, UniqueKeyCheck
from tallyhouse.operators.keys import fingerprints_by
from tallyhouse.operators.reports import Reports, build_reports
from tallyhouse.operators.routing import REPORT_KEY, SUBMISSION_KEY, Lookups
from tallyhouse.operators.scope import select_values
from tallyhouse.plans.dashboard_upkeep import noting_deltas, update_dashboards
from tallyhouse.plans.provenance import FormRowWriter, adopt_programme, keep_form_rows
from tallyhouse.plans.quarantine import Sieve
from tallyhouse.schemas import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.payloads import (
    DATA_VALUES_ENDPOINT,
    filter_by_endpoints,
    scan_loadable_values,
)
from tallyhouse.sources.store import Change, Partition, Store, collect_partitions
from tallyhouse.workspace import scratch_scope

logger = logging.getLogger(__name__)


def replace_reports(
    change: Change,
    reports: Reports,
    partitions: Collection[Partition] | None = None,
    row_writer: FormRowWriter | None = None,
) -> None:
    """Upsert reports, reading and rewriting only the affected dataset and month partitions.

    A submission's earlier rejects are also replaced, so a corrected cell leaves quarantine.
    Raises ``LoadMismatch`` unless every current cell in the reports' form rows is written
    exactly once and no header or item is duplicated. Form rows already written by ``row_writer``
    are not written again.
    """
    if partitions is None:
        partitions = collect_partitions(schemas.STORED_REPORTS, reports.submissions)
    if not partitions:
        return
    datasets = {dataset for dataset, _ in partitions}
    programme = adopt_programme(change, reports.programme, datasets)
    cell_check = (
        row_writer.balance if row_writer else CellReconciliationCheck(reports.programme)
    )
    key_check = UniqueKeyCheck()

    headers = key_check.headers(reports.headers)
    table_dfs = {schemas.STORED_REPORTS: headers, schemas.STORED_LOGS: reports.logs}
    for family, items in reports.items.items():
        table = programme.item_table(family)
        if family in map(programme.family_of, datasets):
            items = key_check.items(items, family)
            table_dfs[table] = (
                items if reports.rows is None else cell_check.items(items, family)
            )
        elif change.folders_of(table, partitions):
            table_dfs[table] = items
    pending_rows = (
        None
        if row_writer or reports.rows is None
        else cell_check.form_rows(reports.rows)
    )

    upsert = partial(change.upsert, partitions=partitions)
    upsert_by_submission = partial(
        upsert, keys=SUBMISSION_KEY, replaced=reports.submissions
    )

    def upsert_by_report(table: Table, df: DataFrame) -> None:
        # Items built from form rows are already clustered by month.
        is_item_table = table not in (schemas.STORED_REPORTS, schemas.STORED_LOGS)
        clustered = is_item_table and reports.rows is not None
        upsert(table, df, REPORT_KEY, replaced=reports.headers, clustered=clustered)

    writes = [
        lambda: upsert_by_submission(
            schemas.REJECTED_CELLS, cell_check.rejects(reports.rejects)
        ),
        *(partial(upsert_by_report, table, df) for table, df in table_dfs.items()),
        partial(keep_form_rows, change, reports, pending_rows, partitions),
    ]
    with noting_deltas(change, reports.headers, partitions):
        run_concurrently(change.spark, writes)
    if row_writer:
        row_writer.keep()
    if reports.rows is not None:
        logger.info("cells of %s: %s", ", ".join(sorted(datasets)), cell_check.settle())
    key_check.settle()


def load_values(
    change: Change,
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str],
    run_ts: datetime | None = None,
) -> None:
    """Build reports from landed values and upsert them as part of ``change``."""
    row_writer = FormRowWriter(change, lookups.programme)
    reports = build_reports(values, lookups, datasets, run_ts, row_writer.write)
    replace_reports(change, reports, row_writer.partitions, row_writer)


def load_reports(
    store: Store,
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str] = DATASETS,
    periods: Sequence[str] | None = None,
    run_ts: datetime | None = None,
) -> None:
    """Load landed values for ``datasets`` and ``periods`` (default: all months) in one pass."""
    store.apply(
        load_values, select_values(values, datasets, periods), lookups, datasets, run_ts
    )


def backfill_reports(
    store: Store,
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str] = DATASETS,
    window: str = "LAST_12_MONTHS",
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> None:
    """Reload a window of past months to pick up late-arriving and corrected reports."""
    load_reports(
        store, values, lookups, datasets, relative_periods(window, as_of), run_ts
    )


def backfill_dashboards(
    store: Store,
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str] = DATASETS,
    window: str = "LAST_12_MONTHS",
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> list[date]:
    """Run ``backfill_reports`` and propagate the changes to incrementally maintained dashboards.

    The procurement plan is updated with the consumption for every month in the window. Returns the
    months in which a dashboard changed.
    """
    backfill_reports(store, values, lookups, datasets, window, as_of, run_ts)
    return update_dashboards(store, window_months(window, as_of))


def resume_backfill(
    store: Store,
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str] = DATASETS,
    window: str = "LAST_12_MONTHS",
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> list[date]:
    """Reload a window month by month, newest first, and return the months loaded by this call.

    Each month is committed with a checkpoint holding its input fingerprint. A rerun with the same
    datasets and ``as_of`` skips completed months whose values and lookups are unchanged, so it
    retries the interrupted month and reloads any for which corrections have since landed.
    """
    validate_names("dataset", datasets, lookups.programme.datasets())
    as_of = as_of or date.today()
    run_key = f"reload {'+'.join(sorted(datasets))} as of {as_of}"
    months = {format_period(month): month for month in window_months(window, as_of)}
    value_fingerprints = fingerprints_by(
        select_values(values, datasets, list(months)), "period"
    )
    lookup_fingerprints = lookups.fingerprints()
    checkpoints = store.progress(run_key, {})
    fingerprints = {
        period: [value_fingerprints.get(period), lookup_fingerprints]
        for period in months
    }
    months = {
        period: month
        for period, month in months.items()
        if checkpoints.get(period) != fingerprints[period]
    }
    if not months:
        return []

    with scratch_scope(store.spark):
        selected = select_values(values, datasets, list(months))
        reports = build_reports(selected, lookups, datasets, run_ts).computed()
        affected_partitions = collect_partitions(
            schemas.STORED_REPORTS, reports.submissions
        )

        def reload_period(change: Change, period: str) -> None:
            partitions = affected_partitions & {
                (dataset, str(months[period])) for dataset in datasets
            }
            replace_reports(change, reports.of_month(months[period]), partitions)
            change.progress.setdefault(run_key, {})[period] = fingerprints[period]

        for period in months:
            store.apply(reload_period, period)
    return list(months.values())


def load_responses(
    change: Change,
    payloads: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str],
    periods: Sequence[str],
    run_ts: datetime | None = None,
) -> None:
    """Load directly from raw responses as part of ``change``, quarantining malformed ones."""
    validate_names("dataset", datasets, lookups.programme.datasets())
    # Responses with no dataset are never loaded. Include them, or no run would quarantine them.
    in_scope = col("request_key").isin(*datasets) | col("request_key").isNull()
    responses = filter_by_endpoints(payloads, DATA_VALUES_ENDPOINT).filter(in_scope)
    parser = Sieve()
    values = select_values(
        scan_loadable_values(responses, parser.scan), datasets, periods
    )
    load = partial(load_values, change, values, lookups, datasets, run_ts)
    run_concurrently(change.spark, [load, partial(parser.quarantine, change)])


def run_monthly_load(
    store: Store,
    payloads: DataFrame,
    lookups: Lookups,
    dataset: str = CENTRAL_STOCK,
    window: str = "LAST_MONTH",
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> None:
    """Run the routine load of one dataset's recent months from raw responses."""
    periods = relative_periods(window, as_of)
    store.apply(load_responses, payloads, lookups, [dataset], periods, run_ts)

"""A report load that reconciles every landed record and commits only if all checks pass."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json

from tallyhouse import schemas
from tallyhouse.datasets import DATASETS
from tallyhouse.operators.accounts import (
    RECORD_OUTCOMES,
    LOAD_RECONCILIATION,
    LoadMismatch,
    DuplicateKeyError,
    load_account,
)
from tallyhouse.operators.keys import duplicate_keys, union_all
from tallyhouse.operators.reports import build_reports
from tallyhouse.operators.routing import REPORT_KEY, SUBMISSION_KEY, Lookups
from tallyhouse.operators.scope import select_values
from tallyhouse.plans.provenance import FormRowWriter, read_programme
from tallyhouse.plans.report_load import replace_reports
from tallyhouse.programme import PRODUCT_COLUMNS
from tallyhouse.schemas import Table
from tallyhouse.sources.store import Change, Store
from tallyhouse.task_sizes import small_tasks
from tallyhouse.workspace import materialize


def reconcile_load(
    store: Store,
    values: DataFrame,
    lookups: Lookups,
    datasets: Sequence[str] = DATASETS,
    periods: Sequence[str] | None = None,
    run_ts: datetime | None = None,
) -> None:
    """Load like ``load_reports``, and upsert a ``LOAD_RECONCILIATION`` row per dataset and period.

    Reconciliation runs on the written files before they become visible to readers. If the outcome
    counts do not add up to the record count, the sums differ, or a loaded header or item is
    duplicated, this raises ``LoadMismatch`` and leaves the store unchanged.
    """
    selected = select_values(values, datasets, periods)

    def load(change: Change) -> None:
        row_writer = FormRowWriter(change, lookups.programme)
        reports = build_reports(selected, lookups, datasets, run_ts, row_writer.write)
        partitions = row_writer.partitions
        # Duplicate keys are detected again in the written files and reported with other failures.
        with suppress(DuplicateKeyError):
            replace_reports(change, reports, partitions, row_writer)

        def read_back(table: Table, keys: Sequence[str] = REPORT_KEY) -> DataFrame:
            loaded_keys = (
                reports.submissions if keys == SUBMISSION_KEY else reports.headers
            )
            return change.read(table, partitions).join(
                loaded_keys, list(keys), "left_semi"
            )

        programme = read_programme(change)
        product_cols = {
            programme.item_table(family): col for family, col in PRODUCT_COLUMNS.items()
        }
        headers = read_back(schemas.STORED_REPORTS)
        items = {t: read_back(t) for t in product_cols}
        rejects = read_back(schemas.REJECTED_CELLS, SUBMISSION_KEY)
        inputs = selected, lookups, reports.rows
        reconciliation = materialize(load_account(*inputs, headers, items, rejects))

        violations = {
            "the fates do not add up": reconciliation.filter(
                f"records <> {' + '.join(RECORD_OUTCOMES)}"
            ),
            "the sums disagree": reconciliation.filter("NOT cell_sum <=> stored_sum"),
            "a header occurs twice": duplicate_keys(headers, REPORT_KEY),
        }
        for table, product_col in product_cols.items():
            duplicates = duplicate_keys(items[table], [*REPORT_KEY, product_col])
            violations[f"a key of {table.name} occurs twice"] = duplicates
        _raise_on_mismatches(violations)
        change.upsert(LOAD_RECONCILIATION, reconciliation, ["dataset", "period"])

    with small_tasks(values):
        store.apply(load)


def _raise_on_mismatches(violations: Mapping[str, DataFrame]) -> None:
    """Raise ``LoadMismatch`` with a row count and a sample row for each failed check."""
    labelled_dfs = [
        df.select(lit(message).alias("fault"), to_json(struct("*")).alias("case"))
        for message, df in violations.items()
    ]
    failures = (
        union_all(labelled_dfs)
        .groupBy("fault")
        .agg(count("*"), F.min("case"))
        .collect()
    )
    if failures:
        raise LoadMismatch(
            ["{} in {} cases, such as {}".format(*row) for row in sorted(failures)]
        )

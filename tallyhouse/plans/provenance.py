"""Load provenance: the settings used by loads and the source form rows of each report.

The settings tell later jobs which item columns exist, so that rewriting a month never drops a
column. The form rows allow a report to be rebuilt from exactly the cells it was last loaded from.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.accounts import CellReconciliationCheck
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.reports import Reports, filter_reports
from tallyhouse.operators.routing import REPORT_KEY, SUBMISSION_KEY
from tallyhouse.programme import Programme
from tallyhouse.schemas import ARRIVAL_SEQ, STORED_REPORTS, Table, text_columns
from tallyhouse.sources.store import Change, Partition, Snapshot

_PROGRAMME_KEY = "programme"


def read_programme(snapshot: Snapshot) -> Programme:
    """Return all programme settings saved in the store so far."""
    return Programme.from_settings(snapshot.progress.get(_PROGRAMME_KEY, {}))


def read_items(snapshot: Snapshot, family: str) -> DataFrame:
    """Read a family's items with all added measures, which are null in months that predate them."""
    return snapshot.read(read_programme(snapshot).item_table(family))


def adopt_programme(
    change: Change, programme: Programme, loaded: Collection[str] = ()
) -> Programme:
    """Merge settings into the stored ones and return the result. No data files are rewritten.

    A measure's kind and family are immutable, as is a dataset's family once it has reports.
    ``loaded`` lists the datasets that are about to be written using ``programme``.
    """
    stored = read_programme(change)
    changed_datasets = programme.differing_families(
        stored, [*programme.families, *loaded]
    )
    if (
        changed_datasets
        and not filter_reports(
            change.read(STORED_REPORTS), datasets=changed_datasets
        ).isEmpty()
    ):
        raise ValueError(
            f"the store holds {', '.join(changed_datasets)} as another report family"
        )
    families = {
        **programme.families,
        **{name: programme.family_of(name) for name in changed_datasets},
    }
    merged = stored.extended_by(Programme(programme.added, families))
    if merged != stored:
        change.progress[_PROGRAMME_KEY] = merged.settings()
    return merged


def form_row_table(programme: Programme) -> Table:
    """Define the form row table. ``load_id`` is the store version that the load started from."""
    columns = {
        **text_columns(*SUBMISSION_KEY, "element", "misfiled", "text_of", "text"),
        **dict.fromkeys(
            ("load_id", "site_id", "facility_id", "target_id", "arrivals"), "bigint"
        ),
        **dict.fromkeys(("misfiled_seq", "text_seq"), ARRIVAL_SEQ),
        "period_begin": "date",
        "summed": "boolean",
    }
    for name, measure in programme.measures().items():
        columns |= {name: measure.type, f"{name}_seq": ARRIVAL_SEQ}
    return Table("form_rows", columns, STORED_REPORTS.partition_by)


class FormRowWriter:
    """Writes a load's form rows once, directly to the store, where the load reads them back.

    Pass ``write`` to ``build_reports``. The rows are staged until ``keep`` adds them to the change.
    """

    def __init__(self, change: Change, programme: Programme):
        self.balance = CellReconciliationCheck(programme)
        self.partitions: set[Partition] = set()
        self._change = change
        self._table = form_row_table(programme)
        # Never committed: this change only keeps the staged folders separate from the stored ones.
        self._draft = Change(change.store)
        self._draft.folders = {}

    def write(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but also record the rows' ``partitions`` and count their cells."""
        new_rows = self.balance.form_rows(rows).withColumn(
            "load_id", lit(self._change.version)
        )
        # Keep 64-bit arrival sequences, which are much faster; later jobs read them as ARRIVAL_SEQ.
        declared_types = self._table.columns
        columns = {
            name: (
                dtype
                if (dtype, declared_types[name]) == ("bigint", ARRIVAL_SEQ)
                else declared_types[name]
            )
            for name, dtype in new_rows.dtypes
        }
        table = replace(self._table, columns=columns)
        self.partitions = self._draft.append(table, new_rows)
        return self._draft.read(table).drop("load_id")

    def keep(self) -> None:
        """Append the staged rows to those retained by ``keep_form_rows``."""
        folders = self._change.folders
        name = self._table.name
        folders[name] = folders.get(name, []) + self._draft.folders_of(self._table)


def keep_form_rows(
    change: Change,
    reports: Reports,
    rows: DataFrame | None,
    partitions: Collection[Partition],
) -> None:
    """Delete the form rows of ``reports``, including unrouted ones, and append ``rows`` if any."""
    table = form_row_table(read_programme(change))
    if change.folders_of(table, partitions):
        submission_keys = reports.submissions.select(
            *SUBMISSION_KEY, lit(True).alias("_unplaced")
        )
        retained_rows = (
            change.read(table, partitions)
            .withColumn(
                "_unplaced", expr("facility_id IS NULL OR period_begin IS NULL")
            )
            .join(reports.headers, list(REPORT_KEY), "left_anti")
            .join(submission_keys, submission_keys.columns, "left_anti")
        )
        change.replace(table, retained_rows, partitions)
    if rows is not None:
        # A load's rows are already partitioned by month, so write them without repartitioning.
        new_rows = rows.withColumn("load_id", lit(change.version))
        change.append(table, union_all([table.empty(change.spark), new_rows]))

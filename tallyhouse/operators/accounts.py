"""Reconcile a load's output against its input to detect lost or duplicated records.

Each landed record gets the first outcome that applies: ``blank`` if it has no value, ``unlisted`` if
its combo maps to no measure, ``superseded`` by a later version of its cell, ``discarded`` as a
roll-up element's unused measure, ``rejected``, ``summed`` into a parent site, or else ``loaded``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    month,
    when,
    year,
)

from tallyhouse.functions.values import row_total, sum_decimal
from tallyhouse.operators.cells import CELL_KEY, cell_versions, decode_categories
from tallyhouse.operators.forms import current_cell_count
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.rejects import classify_cells
from tallyhouse.operators.routing import Lookups, is_discarded, resolve_element
from tallyhouse.operators.tally import ObservedMetrics
from tallyhouse.programme import ITEM_TABLES, PATIENTS, PRODUCT_COLUMNS, Programme
from tallyhouse.schemas import STORED_REPORTS, TOTAL, Table, text_columns

RECORD_OUTCOMES = (
    "blank",
    "unlisted",
    "superseded",
    "discarded",
    "rejected",
    "summed",
    "loaded",
)

_REPORT_ID_COLUMNS = ("dataset", "facility_id", "period_begin")

LOAD_RECONCILIATION = Table(
    "load_account",
    {
        **text_columns("dataset", "period"),
        **dict.fromkeys(("records", *RECORD_OUTCOMES), "bigint"),
        "cell_sum": TOTAL,
        **dict.fromkeys(("report_count", "item_count"), "bigint"),
        "stored_sum": TOTAL,
    },
)


class LoadMismatch(ValueError):
    """Raised before publishing when a load's output does not reconcile with its input."""

    def __init__(self, errors: list[str]):
        super().__init__(f"nothing was published: {'; '.join(errors)}")
        self.faults = errors


class DuplicateKeyError(LoadMismatch):
    """Raised before publishing when a load's output has duplicate reports or report items."""


class UniqueKeyCheck:
    """Checks that no header or item is written twice, like a unique constraint in a database.

    Write the DataFrames that its methods return, then call ``settle``. Duplicates are detected with
    a row number per key during those writes. A load's items are already partitioned by key, so
    only the headers, one row per report, need an extra shuffle.
    """

    def __init__(self):
        self._tallies: dict[str, ObservedMetrics] = {}

    def headers(self, headers: DataFrame) -> DataFrame:
        return self._watch("a header", headers, _REPORT_ID_COLUMNS)

    def items(self, items: DataFrame, family: str) -> DataFrame:
        keys = [*_REPORT_ID_COLUMNS, PRODUCT_COLUMNS[family]]
        return self._watch(f"a key of {ITEM_TABLES[family].name}", items, keys)

    def _watch(self, label: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Sorting by the table's partition columns first avoids a second sort on write.
        window_keys = dict.fromkeys([*STORED_REPORTS.partition_by, *keys])
        row_number = F.row_number().over(
            Window.partitionBy(*window_keys).orderBy(keys[-1])
        )
        duplicate_key = when(col("_copy") == 2, concat_ws(":", *keys))
        metrics = ObservedMetrics(
            rows.withColumn("_copy", row_number),
            cases=F.count(duplicate_key),
            case=F.min(duplicate_key),
        )
        self._tallies[label] = metrics
        return metrics.rows.drop("_copy")

    def settle(self) -> None:
        """Raise ``DuplicateKeyError`` if any keys are duplicated, with their count and an example."""
        totals_by_label = {
            label: metrics.totals() for label, metrics in sorted(self._tallies.items())
        }
        errors = [
            "{} occurs twice in {cases} cases, such as {case}".format(label, **totals)
            for label, totals in totals_by_label.items()
            if totals.get("cases")
        ]
        if errors:
            raise DuplicateKeyError(errors)


class CellReconciliationCheck:
    """Checks that each current cell of a load is written once: to an item, a sum or the quarantine.

    Write the DataFrames that its methods return, then call ``settle``. Cells are counted during
    those writes, so a load that reconciles needs no extra pass.
    """

    def __init__(self, programme: Programme):
        self._programme = programme
        self._tallies: list[ObservedMetrics] = []

    def form_rows(self, rows: DataFrame) -> DataFrame:
        return self._watch(rows, current=current_cell_count(rows))

    def items(self, items: DataFrame, family: str) -> DataFrame:
        is_directly_reported = ~col("dataset").isin(
            self._programme.datasets(PATIENTS, central=True)
        )
        non_null_count_sql = " + ".join(
            f"int(`{n}` IS NOT NULL)" for n in self._programme.measures(family)
        )
        loaded = when(is_directly_reported, expr(non_null_count_sql))
        return self._watch(items, loaded=loaded, summed=col("summed_cells"))

    def rejects(self, rejects: DataFrame) -> DataFrame:
        return self._watch(rejects, rejected=lit(1))

    def _watch(self, rows: DataFrame, **cell_counts: Column) -> DataFrame:
        # Spark interprets observed metrics row by row, but uses codegen for their input columns.
        counted = rows.withColumns(
            {f"_{outcome}": count for outcome, count in cell_counts.items()}
        )
        metrics = ObservedMetrics(
            counted, **{outcome: F.sum(f"_{outcome}") for outcome in cell_counts}
        )
        self._tallies.append(metrics)
        return metrics.rows.drop(*(f"_{outcome}" for outcome in cell_counts))

    def settle(self) -> dict[str, int]:
        """Return current, loaded, summed and rejected cell counts, or raise ``LoadMismatch``."""
        # A stage retried after executor loss is counted twice, so recount before failing.
        for get_totals in (ObservedMetrics.totals, ObservedMetrics.recount):
            cell_counts = dict.fromkeys(("current", "loaded", "summed", "rejected"), 0)
            for totals in map(get_totals, self._tallies):
                cell_counts |= {
                    outcome: cell_counts[outcome] + (count or 0)
                    for outcome, count in totals.items()
                }
            if 2 * cell_counts["current"] == sum(cell_counts.values()):
                return cell_counts
        summary = "{loaded} loaded, {summed} summed and {rejected} rejected".format(
            **cell_counts
        )
        raise LoadMismatch([f"{summary} of {cell_counts['current']} current cells"])


def load_account(
    values: DataFrame,
    lookups: Lookups,
    rows: DataFrame,
    headers: DataFrame,
    items: Mapping[Table, DataFrame],
    rejects: DataFrame,
) -> DataFrame:
    """Build ``LOAD_RECONCILIATION`` from ``values``, their form ``rows`` and the written output.

    Each outcome is counted independently, never derived as a remainder. ``cell_sum`` totals the
    numeric values in the summed and loaded cells, and ``stored_sum`` those in the items.
    """
    has_value = col("value").isNotNull()
    input_counts = decode_categories(values, lookups.category_map, "left").select(
        "dataset",
        "period",
        lit(1).alias("records"),
        _count_indicator(~has_value, "blank"),
        _count_indicator(has_value & col("category").isNull(), "unlisted"),
    )
    # Discarded cells never reach a form row, and are the only cells this function has to shuffle.
    discards = (
        resolve_element(
            cell_versions(values, lookups.category_map), lookups.element_map
        )
        .filter(is_discarded(lookups.programme))
        .groupBy(*CELL_KEY)
        .agg((F.count("*") - 1).alias("superseded"), lit(1).alias("discarded"))
    )
    corrections = rows.withColumn(
        "superseded", col("arrivals") - current_cell_count(rows)
    )
    accepted = classify_cells(rows, lookups.programme).filter("reason IS NULL")
    accepted = accepted.select(
        "dataset",
        "period",
        _count_indicator(col("summed"), "summed"),
        _count_indicator(~col("summed"), "loaded"),
        col("num_value").alias("cell_sum"),
    )
    period = format_string("%04d%02d", year("period_begin"), month("period_begin"))
    group_keys = "dataset", period.alias("period")
    parts = [
        input_counts,
        discards.select("dataset", "period", "superseded", "discarded"),
        corrections.select("dataset", "period", "superseded"),
        rejects.select("dataset", "period", lit(1).alias("rejected")),
        accepted,
        headers.select(*group_keys, lit(1).alias("report_count")),
        *(
            table_items.select(
                *group_keys,
                lit(1).alias("item_count"),
                row_total(table).alias("stored_sum"),
            )
            for table, table_items in items.items()
        ),
    ]
    # Pre-aggregate each part so the union does not pad its many rows with the others' columns.
    return _sum_per_period(union_all(list(map(_sum_per_period, parts))))


def _sum_per_period(rows: DataFrame) -> DataFrame:
    """Sum the ``LOAD_RECONCILIATION`` metrics present in ``rows`` by dataset and period."""
    totals = (
        (sum_decimal(name) if dtype == TOTAL else coalesce(F.sum(name), lit(0))).alias(
            name
        )
        for name, dtype in LOAD_RECONCILIATION.columns.items()
        if dtype != "string" and name in rows.columns
    )
    return rows.groupBy("dataset", "period").agg(*totals)


def _count_indicator(condition: Column, name: str) -> Column:
    return condition.cast("bigint").alias(name)

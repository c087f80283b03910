"""Append-only and merge-on-read tables for writing batches without rewriting existing data.

Corrections can arrive months late and must still be applied, so no watermark could safely evict an
aggregate. Aggregates are therefore stored in tables rather than in executor state, and each batch
only appends. A table's ``settle`` function merges rows on read, and the merged result is persisted
when a fragmented partition is compacted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, current_date, desc, lit, rank

from tallyhouse.operators.keys import union_all
from tallyhouse.schemas import Table
from tallyhouse.sources.store import Change, Partition

_MONTH_PARTITION_COLUMNS = ("period_begin",)


def append_only_table(name: str, columns: Mapping[str, str]) -> Table:
    """Define an append-only table partitioned by write date."""
    return Table(name, {**columns, "written_on": "date"}, ("written_on",))


def append_to_journal(change: Change, table: Table, rows: DataFrame) -> None:
    """Append rows to an ``append_only_table``. Compaction rewrites at most one day of data."""
    change.compact(table)
    change.append(table, rows.withColumn("written_on", current_date()))


def aggregate_table(
    name: str,
    columns: Mapping[str, str],
    keys: Sequence[str],
    build_aggregates: Callable[[], Mapping[str, Column]],
) -> Table:
    """Define a month-partitioned table that merges each key's rows using ``build_aggregates()``."""

    def aggregate_by_key(rows: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(column) for column, expr in build_aggregates().items())
        return rows.groupBy(*keys, *_MONTH_PARTITION_COLUMNS).agg(*agg_exprs)

    return Table(
        name,
        {**columns, "period_begin": "date"},
        _MONTH_PARTITION_COLUMNS,
        aggregate_by_key,
    )


def upsert_aggregates(change: Change, table: Table, rows: DataFrame) -> None:
    """Upsert rows into a merge-on-read table by appending the batch's partial aggregates."""
    change.compact(table)
    change.append(table, table.settle(rows))


def versioned_table(
    name: str, columns: Mapping[str, str], keys: Sequence[str]
) -> Table:
    """Define a month-partitioned table where a key's latest ``revision`` replaces all its rows.

    Each revision has an extra ``marker`` row, which acts as a tombstone if there are no data rows.
    """

    def get_latest_revision(rows: DataFrame) -> DataFrame:
        revision_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("revision")))
        return rows.withColumn("_age", revision_rank).filter("_age = 1")

    return Table(
        name,
        {**columns, "revision": "bigint", "marker": "boolean"},
        _MONTH_PARTITION_COLUMNS,
        get_latest_revision,
    )


def revise(
    change: Change, table: Table, keys: DataFrame, rows: DataFrame
) -> set[Partition]:
    """Replace the rows for ``keys`` in a ``versioned_table``. ``keys`` must include the month."""
    revision_df = union_all([rows, keys.withColumn("marker", lit(True))])
    return change.append(table, revision_df.withColumn("revision", lit(change.version)))


def without_markers(revisions: DataFrame) -> DataFrame:
    """Drop the marker rows and versioning columns from ``versioned_table`` data."""
    return revisions.filter(col("marker").isNull()).drop("revision", "marker")

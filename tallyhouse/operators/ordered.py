"""Ordered window functions for groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tallyhouse.workspace import materialize

BLOCK_COLUMN = "_block"

# A block holds at most 2**16 rows.
_BLOCK_BITS = 16


@dataclass(frozen=True)
class BlockedWindow:
    """A skew-resistant window partitioned by ``keys`` and sorted ascending by ``order``.

    ``split`` divides the sorted rows into blocks of bounded size, so no task has to process a whole
    large group. The other methods take these blocks, optionally filtered. Each applies a regular
    window within the blocks, then adjusts the result with values carried over from the group's
    other blocks. ``keys`` must not be null, and ``order`` must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``. Range bounds are sampled, so the result is materialized to fix them."""
        sort_cols = [*self.keys, *self.order]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        block_id = shiftright(monotonically_increasing_id(), _BLOCK_BITS)
        return materialize(sorted_df.withColumn(BLOCK_COLUMN, block_id))

    def running_sums(self, blocks: DataFrame, **amounts: Column) -> DataFrame:
        """Add each non-null amount's cumulative sum within the group, including the current row."""
        return self._running(
            blocks, amounts, F.sum, lambda local, carry: local + coalesce(carry, lit(0))
        )

    def running_maxima(self, blocks: DataFrame, **values: Column) -> DataFrame:
        """Add each value's cumulative maximum within the group, including the current row."""
        return self._running(blocks, values, F.max, greatest)

    def previous(self, blocks: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the lag of the non-null ``input_col`` as ``output_col``; null for a group's first row."""
        return self._neighbour(blocks, input_col, output_col, lag, max_by)

    def following(
        self, blocks: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the lead of the non-null ``input_col`` as ``output_col``; null for a group's last row."""
        return self._neighbour(blocks, input_col, output_col, lead, min_by)

    def _running(
        self,
        blocks: DataFrame,
        values: Mapping[str, Column],
        agg_fn: Callable[..., Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_block().rowsBetween(Window.unboundedPreceding, 0)
        summaries = blocks.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *(agg_fn(value).alias(name) for name, value in values.items())
        )
        carry_cols = {
            f"_carried_{name}": agg_fn(name).over(preceding_blocks) for name in values
        }
        results = {
            name: combine_fn(
                agg_fn(value).over(running_window), col(f"_carried_{name}")
            )
            for name, value in values.items()
        }
        return (
            self._carry(blocks, summaries, carry_cols)
            .withColumns(results)
            .drop(*carry_cols)
        )

    def _neighbour(
        self,
        blocks: DataFrame,
        input_col: str,
        output_col: str,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> DataFrame:
        summaries = blocks.groupBy(*self.keys, BLOCK_COLUMN).agg(
            boundary_fn(input_col, struct(*self.order)).alias("_edge")
        )
        carry_cols = {"_carried": offset_fn("_edge").over(self._across_blocks())}
        neighbour = coalesce(
            offset_fn(input_col).over(self._within_block()), "_carried"
        )
        return (
            self._carry(blocks, summaries, carry_cols)
            .withColumn(output_col, neighbour)
            .drop("_carried")
        )

    def _carry(
        self, blocks: DataFrame, summaries: DataFrame, carry_cols: Mapping[str, Column]
    ) -> DataFrame:
        carry_rows = summaries.select(
            *self.keys,
            BLOCK_COLUMN,
            *(value.alias(name) for name, value in carry_cols.items()),
        ).dropna(how="all", subset=list(carry_cols))
        # Only one group can span each block boundary, so there are fewer carry rows than blocks.
        # If they are still too many to broadcast, this join and the window share a shuffle.
        return blocks.join(carry_rows, [*self.keys, BLOCK_COLUMN], "left")

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows from ``start`` by ``order``, without a single-partition sort."""
    window = BlockedWindow(["_all"], order)
    blocks = window.split(df.withColumn("_all", lit(0)))
    numbered = window.running_sums(blocks, _place=lit(1))
    return numbered.withColumn(output_col, col("_place") + (start - 1)).drop(
        "_all", "_place", BLOCK_COLUMN
    )

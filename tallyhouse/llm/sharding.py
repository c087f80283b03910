"""Deterministic shuffle into evenly sized shards, using a Feistel permutation of row numbers.

The mapping from row number to (shard, slot) and its inverse are both computed arithmetically, so
a training job can resume from any position without an index.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.columns import columns_except
from tallyhouse.workspace import materialize

_FEISTEL_ROUNDS = 8

# ``monotonically_increasing_id`` stores the row position in this many low bits, and the partition
# ID in the bits above them.
_POSITION_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """Invertible mapping of ``rows`` row numbers to slots in ``shards`` shards.

    A Feistel network permutes the smallest domain with an even bit width that covers all rows.
    Out-of-range results are permuted again until they are in range (cycle walking), which takes
    under four passes on average (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    rows: int
    shards: int
    seed: int = 0

    def place(self, row_numbers) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shards = np.divmod(self._walk(row_numbers, self._forward), self.shards)
        return shards, slots

    def row_at(self, shards, slots) -> np.ndarray:
        """Return the row number at each shard and slot; the inverse of ``place``."""
        return self._walk(np.asarray(slots) * self.shards + shards, self._backward)

    def _walk(self, indices, permute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        indices = np.array(indices, np.int64, ndmin=1).view(np.uint64)
        if (indices >= self.rows).any():
            raise ValueError(f"there are only {self.rows} rows")
        pending = np.arange(len(indices))
        while len(pending):
            indices[pending] = permute(indices[pending])
            pending = pending[indices[pending] >= self.rows]
        return indices.view(np.int64)

    def _forward(self, indices: np.ndarray) -> np.ndarray:
        left, right = np.divmod(indices, self._half)
        for round_key in self._keys:
            left, right = right, left ^ (mix64(right + round_key) % self._half)
        return left * self._half + right

    def _backward(self, indices: np.ndarray) -> np.ndarray:
        left, right = np.divmod(indices, self._half)
        for round_key in self._keys[::-1]:
            left, right = right ^ (mix64(left + round_key) % self._half), left
        return left * self._half + right

    @property
    def _half(self) -> np.uint64:
        return np.uint64(1 << max(1, ((self.rows - 1).bit_length() + 1) // 2))

    @property
    def _keys(self) -> np.ndarray:
        seeds = mix64(np.full(_FEISTEL_ROUNDS, self.seed % (1 << 64), np.uint64))
        return mix64(seeds + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (zero-based, ordered by ``key``), ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the rows and the seed, not on input order or partitioning. Null keys sort first, ties on the key
    are broken by a hash of all columns, and each duplicate row gets its own slot. Existing columns
    with the three output names are replaced; all others pass through unchanged. Empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    passthrough_cols = columns_except(docs, ["row_number", "shard", "slot"])
    numbered_df, row_count = _add_row_numbers(
        docs.select(col(key).alias("key"), struct(*passthrough_cols).alias("row"))
    )
    permutation = FeistelPermutation(row_count, num_shards, seed)

    @arrow_udf("shard int, slot long")
    def compute_shard_and_slot(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.place(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    assigned_df = numbered_df.withColumn("place", compute_shard_and_slot("row_number"))
    return assigned_df.select("row.*", "row_number", "place.*")


def _add_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Assign global row numbers with one range shuffle; return the result and its row count."""
    hash_input = to_json("row") if "map<" in df.schema.simpleString() else col("row")
    # Identical rows are interchangeable, so the source partition ID can spread them across ranges.
    tiebreakers = {"content": xxhash64(hash_input), "origin": spark_partition_id()}
    partitioned_df = df.withColumns(tiebreakers).repartitionByRange("key", *tiebreakers)
    sorted_df = partitioned_df.sortWithinPartitions("key", *tiebreakers)
    # Range boundaries are sampled. Materialize so that they stay fixed if an executor is lost.
    materialized_df = materialize(
        sorted_df.select("row", monotonically_increasing_id().alias("id"))
    )
    materialized_df = materialized_df.withColumn(
        "range", shiftright("id", _POSITION_BITS)
    )

    # One row per shuffle partition.
    partition_sizes_df = materialized_df.groupBy("range").count()
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = broadcast(partition_sizes_df.select("range", offset.alias("first")))
    row_number = col("first") + col("id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        materialized_df.join(offsets_df, "range").select(
            "row", row_number.alias("row_number")
        ),
        materialized_df.count(),
    )


def write_shards(
    assigned_df: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, sorted by slot.

    Slot ``s`` is row ``s % rows_per_file`` of the file in ``shard=<n>/file=<s // rows_per_file>``,
    which keeps the write parallel even with few shards. An existing ``file`` column is replaced.
    """
    with_file_df = assigned_df.withColumn("file", expr(f"slot div {rows_per_file:d}"))
    sorted_df = with_file_df.repartition("shard", "file").sortWithinPartitions(
        "shard", "file", "slot"
    )
    sorted_df.write.partitionBy("shard", "file").parquet(folder)

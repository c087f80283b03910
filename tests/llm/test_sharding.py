from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import create_map

from tallyhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.building import collect_sorted
from tests.llm.texts import ODD_TEXTS, create_documents_df, with_conflicting_columns


def reference_shard_and_slot(
    row: int, num_rows: int, num_shards: int, seed: int
) -> tuple[int, int]:
    """Compute the shard and slot in pure Python, using eight Feistel rounds and cycle walking."""

    def mix64(value: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * factor
        return value

    radix = next(2**bits for bits in range(1, 33) if 4**bits >= num_rows)
    while True:
        left, right = divmod(row, radix)
        for round_number in range(1, 9):
            left, right = (
                right,
                left ^ mix64(right + mix64(mix64(seed) + round_number)) % radix,
            )
        if (row := left * radix + right) < num_rows:
            return row % num_shards, row // num_shards


@given(st.integers(1, 1100), st.integers(1, 9), st.integers(-5, 5))
def test_permutation_is_bijective_and_round_trips(num_rows, num_shards, seed):
    permutation = FeistelPermutation(num_rows, num_shards, seed)
    shard, slot = permutation.place(np.arange(num_rows))
    assert sorted(slot * num_shards + shard) == list(range(num_rows))
    assert permutation.row_at(shard, slot).tolist() == list(range(num_rows))


def test_permutation_supports_large_tables_and_rejects_out_of_range_rows():
    permutation = FeistelPermutation(10**15, 4096)
    row_numbers = [0, 1, 10**15 - 1]
    assert permutation.row_at(*permutation.place(row_numbers)).tolist() == row_numbers
    for out_of_range in (-1, 10**15):
        with pytest.raises(ValueError):
            permutation.place(out_of_range)


def test_slots_are_uncorrelated_across_rows_and_seeds():
    row_numbers = np.arange(20_000)
    seed0_slots, seed1_slots = (
        FeistelPermutation(len(row_numbers), 1, seed).place(row_numbers)[1]
        for seed in (0, 1)
    )
    for a, b in (
        (row_numbers, seed0_slots),
        (seed0_slots, seed1_slots),
        (seed0_slots[1:], seed0_slots[:-1]),
    ):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_shard_assignment_depends_on_keys_not_partitioning(spark, many_blocks):
    texts = [*ODD_TEXTS, "long " * 300_000, *["repeated"] * 30, *map(str, range(60))]
    ids = [None, None, *range(7), *[7] * 30, *range(100, 40, -1)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "Shard"
    ).withColumn("tags", create_map())
    single_partition_df, multi_partition_df = (
        assign_shards(docs_df.repartition(n), 8, seed=5) for n in (1, 4)
    )
    assert single_partition_df.columns == [
        *docs_df.drop("Shard").columns,
        "row_number",
        "shard",
        "slot",
    ]

    columns = ["row_number", "shard", "slot", "doc_id", "text"]
    actual = collect_sorted(single_partition_df, *columns)
    assert actual == collect_sorted(multi_partition_df, *columns)
    assert Counter(row[3:] for row in actual) == Counter(zip(ids, texts))
    assert [row[3] for row in actual] == [None, None, *sorted(ids[2:])]
    assert [row[:3] for row in actual] == [
        (row, *reference_shard_and_slot(row, 99, 8, 5)) for row in range(99)
    ]


def test_shard_and_slot_determine_output_file_and_row_offset(spark, tmp_path):
    docs_df = create_documents_df(spark, list(map(str, range(50))))
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "shards"), rows_per_file=5)
    for row, (shard, slot) in enumerate(
        zip(*FeistelPermutation(50, 3).place(range(50)))
    ):
        (file,) = (tmp_path / f"shards/shard={shard}/file={slot // 5}").glob(
            "*.parquet"
        )
        assert pq.ParquetFile(file).read()["text"][slot % 5].as_py() == str(row)


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), 8).isEmpty()

"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most ``k`` bits and are split into ``k + r`` blocks, at least ``r``
blocks are equal. Joining on every combination of ``r`` blocks therefore finds every such pair
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    is_long_text,
    single_text_array,
    windows,
)
from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.llm.groups import UnionFind, label_connected_components
from tallyhouse.llm.words import Tokens
from tallyhouse.operators.skew import replicate_into_tiles
from tallyhouse.workspace import materialize

_BITS = 64
_HASH_SEED = 42

# Blocks are sized so that a fingerprint has about this many random collisions per bucket.
_CHANCE_PARTNERS = 64
_PART_ROWS = 2048
_MEMBERS_AT_ONCE = 1 << 15


def fingerprints(
    docs: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise majority vote of the text's shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words of a shorter text, and is hashed with XXH64 and seed 42. Every
    occurrence of a shingle counts. Null texts and texts without words get fingerprint zero, and a
    tied vote gives a zero bit. Very long texts are processed in windows, without truncation. All
    rows are preserved, so empty input produces empty output. An existing ``fingerprint`` column is
    replaced.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return add_computed_columns(docs, to_utf8_bytes(text), compute, "fingerprint long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    token_chunks = (
        _overlapping_windows(texts, shingle_words)
        if is_long_text(texts)
        else [Tokens.of(texts)]
    )
    margins = sum(_bit_vote_margins(tokens, shingle_words) for tokens in token_chunks)
    return [np.packbits(margins > 0, axis=1, bitorder="little").view("<i8").ravel()]


def _overlapping_windows(texts: pa.Array, shingle_words: int) -> Iterator[Tokens]:
    """Yield overlapping windows of a long text so that each shingle is covered exactly once."""
    overlap, too_short = b"", True
    for window in windows(texts, whole_words=True):
        tokens = Tokens.of(single_text_array(overlap + window))
        overlap = tokens.last(shingle_words - 1)
        if tokens.offsets[-1] >= shingle_words:
            too_short = False
            yield tokens
    if too_short:
        yield Tokens.of(single_text_array(overlap))


def _bit_vote_margins(tokens: Tokens, shingle_words: int) -> np.ndarray:
    """Return, per text and bit, the count of shingle hashes with the bit set minus those without."""
    word_counts = np.diff(tokens.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = offsets_to_parent_indices(lengths_to_offsets(shingle_counts))
    shingle_starts = concat_ranges(tokens.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, tokens.offsets[text_indices + 1]
    )
    data = tokens.data.tobytes()
    spans = zip(
        tokens.starts[shingle_starts].tolist(),
        (tokens.starts[shingle_ends] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _HASH_SEED) for start, end in spans], "<u8"
    )

    # A histogram per byte takes an eighth of the steps needed to count each bit separately.
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    votes = [
        np.bincount(
            text_indices * 256 + byte, minlength=len(word_counts) * 256
        ).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - shingle_counts[:, None]


def block_masks(max_distance: int, count: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match on at least one.

    A larger fingerprint ``count`` produces more and wider masks, which keeps random collisions per
    fingerprint constant. It does not affect which pairs are found.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    blocks_per_mask = 1
    while count > _CHANCE_PARTNERS * 2 ** (
        _BITS * blocks_per_mask / (max_distance + blocks_per_mask)
    ):
        blocks_per_mask += 1
    boundaries = [
        _BITS * block // (max_distance + blocks_per_mask)
        for block in range(max_distance + blocks_per_mask + 1)
    ]
    blocks = [
        (1 << high) - (1 << low)
        for low, high in zip(boundaries, boundaries[1:], strict=False)
    ]
    masks = [sum(selected) for selected in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between near-duplicate ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    masks = block_masks(max_distance, distinct_df.count())
    blocking_keys = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    keyed_df = distinct_df.select(
        "fingerprint", posexplode(blocking_keys).alias("mask", "block")
    )
    tiles_df = (
        replicate_into_tiles(keyed_df, ["mask", "block"], "fingerprint", _PART_ROWS)
        .groupBy("mask", "block", "tile_low", "tile_high")
        .agg(
            sort_array(collect_list(struct("part", "fingerprint"))).alias("members"),
            count_if(col("part") < col("tile_high")).alias("low_members"),
        )
        .filter(size("members") > 1)
        .select(col("members.fingerprint").alias("members"), "low_members")
    )
    return tiles_df.mapInArrow(
        partial(_verify_tiles, max_distance=max_distance), "a long, b long"
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["members"], _MEMBERS_AT_ONCE):
            tiles = batch[chunk]
            members = tiles["members"].flatten().to_numpy()
            bits = members.view(np.uint64)
            union_find = UnionFind(members)
            offsets = lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
            for left, right in _iter_tile_pairs(
                offsets, tiles["low_members"].to_numpy()
            ):
                is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
                union_find.link(left[is_match], right[is_match])
            yield pa.record_batch(list(union_find.edges()), names=["a", "b"])


def _iter_tile_pairs(
    offsets: np.ndarray, low_member_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate index pairs for all tiles, advancing each member by one candidate per step."""
    tile_indices = offsets_to_parent_indices(offsets)
    left = np.arange(len(tile_indices))
    end = offsets[tile_indices + 1]
    high_start = offsets[tile_indices] + low_member_counts[tile_indices]
    right = np.where(
        low_member_counts[tile_indices] == 0,
        left + 1,
        np.where(left < high_start, high_start, end),
    )
    while (active := right < end).any():
        left = left[active]
        right = right[active]
        end = end[active]
        yield left, right
        right = right + 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's smallest key).

    Groups are connected components: texts are linked if their fingerprints differ in at most
    ``max_distance`` bits, with no false negatives. Null and empty texts have fingerprint zero and
    are linked like any other. Duplicate rows are preserved. A row with a null key belongs to its
    group but never supplies the ID, so ``component_id`` is null only if all keys in the group are
    null. Very long texts are processed in windows, without truncation. Other columns are ignored,
    and empty input produces empty output.
    """
    texts_df = docs.select(col(key).alias("id"), col(text).alias("text"))
    fingerprints_df = materialize(fingerprints(texts_df, shingle_words).drop("text"))
    edges_df = link_fingerprints(fingerprints_df, max_distance)
    groups_df = label_connected_components(
        fingerprints_df.withColumnRenamed("fingerprint", "node"), edges_df
    )
    return groups_df.select(
        col("id").alias(key), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with all columns of ``docs``.

    The row with the smallest key is kept, with null keys sorting last. Ties on the key are broken
    by a hash of the text, and any remaining ties are broken arbitrarily.
    """
    composite_key = struct(
        col(key).isNull().alias("unnamed"),
        col(key).alias("key"),
        xxhash64(to_utf8_bytes(text)).alias("content"),
    )
    keyed_df = docs.select(
        composite_key.alias("id"), col(text).alias("text"), struct("*").alias("row")
    )
    groups_df = near_duplicate_groups(keyed_df, shingle_words, max_distance, key="id")
    id_counts_df = groups_df.groupBy(
        "id", (col("id") == col("component_id")).alias("first")
    ).count()
    # Most rows are kept as is, so join the texts against only the IDs that need deduplication.
    duplicate_ids_df = materialize(id_counts_df.filter("NOT first OR count > 1"))
    result_df = keyed_df.join(duplicate_ids_df, "id", "left_anti").select("row")
    tied_ids_df = duplicate_ids_df.filter("first")
    if not tied_ids_df.isEmpty():
        deduplicated_df = keyed_df.join(
            materialize(tied_ids_df), "id", "left_semi"
        ).dropDuplicates(["id"])
        result_df = result_df.union(deduplicated_df.select("row"))
    return result_df.select("row.*")

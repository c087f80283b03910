"""Find near-duplicate embeddings with a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order. A vector's
signature is a prefix of that ranking, and the vector is added to the posting lists of its few
nearest pivots. Vectors that share a posting list and enough signature pivots become candidate
pairs, which are verified by exact cosine similarity (Amato and Savino, "Approximate similarity
search in metric spaces using inverted files", 2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.batches import add_computed_columns, iter_chunk_slices
from tallyhouse.llm.groups import UnionFind, label_connected_components
from tallyhouse.llm.pivots import NUM_PROBES, Pivots, fit_pivots, candidate_pivot_counts
from tallyhouse.operators.skew import replicate_into_tiles, salted_join
from tallyhouse.workspace import materialize

_VECTORS_AT_ONCE = 256


@dataclass(frozen=True)
class PivotIndexConfig:
    """Recall target and size limits for the pivot index.

    The index is tuned to reach ``recall`` for pairs exactly at the similarity threshold. Tuning
    uses a sample of at most ``max_pivots`` + 512 vectors, but every vector is indexed. Posting
    lists longer than ``part_rows`` are split into tiles and compared across multiple tasks.
    """

    recall: float = 0.97
    max_pivots: int = 16_384
    part_rows: int = 768


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    index: PivotIndexConfig = PivotIndexConfig(),
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Returns one row per input row with its ``key``, ``n_links`` (the number of other rows linked to
    it) and ``component_id`` (the smallest key in its component).

    Two rows are linked if the index retrieves the pair and their double-precision cosine
    similarity is at least ``threshold``. Exact duplicates are always found. If ``within`` is set,
    only rows with the same non-null value in that column are compared. Vectors of different
    dimensions are never linked, nor are vectors that are null, empty, zero or contain a null or
    non-finite element. Duplicate rows link to each other and are all returned. A row with a null
    key joins its component but never supplies the ``component_id``. Other columns are ignored, and
    empty input returns no rows.
    """
    values = col(vector).cast("array<double>")
    max_abs = greatest(array_max(values), -array_min(values))
    has_no_nulls = size(array_compact(values)) == size(values)
    group = col(within) if within else lit(0)
    is_valid = group.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    blocking_key = struct(group.alias("group"), size(values).alias("size"))
    # Two 64-bit hashes make collisions negligible, even across billions of vectors.
    content_hash = struct(
        *(
            xxhash64(lit(seed), blocking_key, values).alias(f"h{seed}")
            for seed in range(2)
        )
    )
    hashed_df = vectors.select(
        col(key).alias("id"),
        when(is_valid, content_hash).alias("content"),
        blocking_key.alias("block"),
        col(vector).alias("vector"),
    )

    # Map-side aggregation collapses exact duplicates into a single node with a copy count.
    nodes_df = materialize(
        hashed_df.filter(col("content").isNotNull())
        .groupBy("content", "block", "vector")
        .agg(count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    links_df = materialize(_search(nodes_df, threshold, index))
    link_counts_df = nodes_df.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    node_lookup_df = link_counts_df.select("content", "node", n_links.alias("n_links"))

    row_hashes_df = materialize(hashed_df.select("id", "content"))
    members_df = materialize(
        salted_join(row_hashes_df, node_lookup_df, "content", "id").drop("content")
    )
    components_df = label_connected_components(
        members_df, links_df.selectExpr("node AS a", "root AS b")
    ).drop("node")
    invalid_df = row_hashes_df.filter("content IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return components_df.unionByName(invalid_df).withColumnRenamed("id", key)


def _search(
    nodes_df: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return partial ``links`` counts for each linked ``node``, with a ``root`` in its component."""
    pivots = _choose_pivots(nodes_df, threshold, index)
    signature_fn = partial(_compute_signatures, pivots=pivots)
    signatures_df = materialize(
        add_computed_columns(
            nodes_df.drop("content"),
            col("vector"),
            signature_fn,
            "signature array<int>",
        )
    )
    postings_df = signatures_df.withColumn(
        "pivot", explode(F.slice("signature", 1, pivots.posted))
    )
    member = struct("node", "part", "copies", "signature", "vector")
    tiles_df = (
        replicate_into_tiles(postings_df, ["block", "pivot"], "node", index.part_rows)
        .groupBy("block", "pivot", "tile_low", "tile_high")
        .agg(collect_list(member).alias("members"))
        .filter(size("members") > 1)
    )
    compare_fn = partial(_compare_tiles, threshold=threshold, pivots=pivots)
    return tiles_df.drop("block").mapInArrow(
        compare_fn, "node long, links long, root long"
    )


def _choose_pivots(
    nodes_df: DataFrame, threshold: float, index: PivotIndexConfig
) -> Pivots:
    pivot_counts = candidate_pivot_counts(nodes_df.count(), index.max_pivots)
    sample = (
        nodes_df.orderBy("content")
        .limit(pivot_counts[-1] + NUM_PROBES)
        .select("vector")
        .toArrow()
    )
    matrix = _to_normalized_matrix(sample["vector"].combine_chunks())
    return fit_pivots(matrix, pivot_counts, threshold, index.recall)


def _to_normalized_matrix(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as a matrix of L2-normalized, zero-padded rows."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max(initial=1)))
    matrix[
        offsets_to_parent_indices(lengths_to_offsets(dims)), concat_ranges(0, dims)
    ] = vectors.flatten().cast(pa.float64())
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def _compute_signatures(vectors: pa.Array, pivots: Pivots) -> list[pa.Array]:
    """Return one column with the IDs of each vector's nearest pivots, nearest first."""
    matrices = (
        _to_normalized_matrix(vectors[chunk])
        for chunk in iter_chunk_slices(vectors, rows=_VECTORS_AT_ONCE)
    )
    signatures = np.vstack(list(map(pivots.signatures, matrices)))
    return [
        list_array(
            signatures.ravel(), np.arange(len(vectors) + 1) * signatures.shape[1]
        )
    ]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, pivots: Pivots
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node_ids, part_ids, copies, signatures, vectors = (
            batch["members"].flatten().flatten()
        )
        node_ids = node_ids.to_numpy()
        part_ids = part_ids.to_numpy()
        copies = copies.to_numpy()
        signatures = signatures.flatten().to_numpy().reshape(len(node_ids), -1)
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        link_counts = np.zeros(len(node_ids), np.int64)
        union_find = UnionFind(node_ids)

        for tile_idx, tile in enumerate(batch.drop_columns("members").to_pylist()):
            tile_slice = slice(offsets[tile_idx], offsets[tile_idx + 1])
            low_indices = np.flatnonzero(part_ids[tile_slice] == tile["tile_low"])
            high_indices = np.flatnonzero(part_ids[tile_slice] == tile["tile_high"])
            pair_mask = _candidate_pairs(
                signatures[tile_slice], low_indices, high_indices, tile["pivot"], pivots
            )
            if tile["tile_low"] == tile["tile_high"]:
                pair_mask = np.triu(pair_mask, 1)
            if not pair_mask.any():
                continue
            left = pair_mask.any(axis=1)
            right = pair_mask.any(axis=0)
            pair_mask = pair_mask[left][:, right]
            left = tile_slice.start + low_indices[left]
            right = tile_slice.start + high_indices[right]
            pair_mask &= (
                _to_normalized_matrix(vectors.take(left))
                @ _to_normalized_matrix(vectors.take(right)).T
                >= threshold
            )
            link_counts[left] += pair_mask @ copies[right]
            link_counts[right] += copies[left] @ pair_mask
            rows, columns = pair_mask.nonzero()
            union_find.link(left[rows], right[columns])
        result = pa.record_batch(
            {"node": node_ids, "links": link_counts, "root": union_find.roots()}
        )
        yield result.filter(link_counts > 0)


def _candidate_pairs(
    signatures: np.ndarray,
    low_indices: np.ndarray,
    high_indices: np.ndarray,
    pivot: int,
    pivots: Pivots,
) -> np.ndarray:
    """Return a mask of the pairs in one posting list that share enough pivots.

    Pairs that also co-occur in a list with a lower pivot ID are excluded to avoid double counting.
    """
    pivot_ids, columns = np.unique(signatures, return_inverse=True)
    in_signature, in_postings = np.zeros(
        (2, len(signatures), len(pivot_ids)), np.float32
    )
    np.put_along_axis(in_signature, columns, 1, axis=1)
    np.put_along_axis(in_postings, columns[:, : pivots.posted], 1, axis=1)
    in_earlier_postings = in_postings[:, pivot_ids < pivot]
    has_min_overlap = (
        in_signature[low_indices] @ in_signature[high_indices].T >= pivots.shared
    )
    return has_min_overlap & (
        in_earlier_postings[low_indices] @ in_earlier_postings[high_indices].T == 0
    )

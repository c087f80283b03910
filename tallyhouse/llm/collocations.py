"""Find collocations: phrases whose words co-occur far more often than their frequencies predict.

Most phrases in a corpus occur only once, so their text is never shuffled. The first pass shuffles
only hashed keys: each block counts its keys, and each hash partition merges those counts into a
Misra-Gries summary, which is guaranteed to retain every frequent key. Each partition then returns
the candidate keys to their blocks, and the second pass counts only those phrases, grouped by text.
Hash collisions can only add candidates, so the final counts are exact.

Blocks and partitions are bounded in size and grow in number with the corpus. Nothing is
broadcast or collected.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tallyhouse.llm import varints
from tallyhouse.llm.arrays import (
    binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    run_starts,
)
from tallyhouse.llm.batches import iter_chunk_slices
from tallyhouse.llm.misra_gries import Summary, required_capacity
from tallyhouse.llm.phrase_blocks import LINE_FEED, PhraseOccurrences, write_blocks
from tallyhouse.operators.skew import NUM_SALTS, salted_join
from tallyhouse.workspace import materialize

BLOCK_BYTES = 1 << 22
# Target average number of phrase occurrences per hash partition.
OCCURRENCES_PER_PARTITION = 1 << 22

# A key is a partition ID followed by this many bits, giving 16 possible keys per occurrence.
_KEY_BITS = 26
# Number of merge steps per partition. Each step may decrement the counters.
_MERGES = 3

_SUMMARIES_SCHEMA = "partition int, block long, mass long, keys binary, counts binary"
_CANDIDATES_SCHEMA = "block long, keys binary"
_COUNTS_SCHEMA = "partition int, scope string, phrases binary, counts binary"
_TOTALS_SCHEMA = "scope string, phrase binary, count long"


@dataclass(frozen=True)
class FrequentPhrases:
    """The ``count`` per ``scope`` and ``phrase``, and the total number of ``words`` per scope."""

    counts: DataFrame
    sizes: DataFrame


@dataclass(frozen=True)
class _TwoPassCounter:
    """Executor-side logic for both passes. Rows hold packed lists of keys, counts or phrases."""

    max_words: int
    min_count: int
    partitions: int

    def summarise(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the exact key counts of each block, split by hash partition."""
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            summary = Summary.of(
                self._keys(
                    np.concatenate(PhraseOccurrences(block, self.max_words).hashes)
                )
            )
            partitions, offsets = _partition_runs(summary.keys >> _KEY_BITS)
            yield pa.record_batch(
                {
                    "partition": partitions,
                    "block": pa.repeat(block["block"][0], len(partitions)),
                    "mass": np.diff(lengths_to_offsets(summary.counts)[offsets]),
                    "keys": varints.pack_ascending(summary.keys, offsets),
                    "counts": varints.pack(summary.counts, offsets),
                }
            )

    def sift(self, summaries: pa.Table) -> pa.Table:
        """Merge one partition's summaries and return the candidate keys for each block."""
        keys = summaries["keys"].combine_chunks()
        counts = summaries["counts"].combine_chunks()
        chunks = list(iter_chunk_slices(keys, keys.nbytes // _MERGES + 1, len(keys)))
        capacity = required_capacity(pc.sum(summaries["mass"]).as_py(), self.min_count)
        summary = Summary.of(np.zeros(0, np.int64))
        for chunk in chunks:
            unpacked = (
                varints.unpack_ascending(keys[chunk])[0],
                varints.unpack(counts[chunk])[0],
            )
            summary = summary.merge(Summary.of(*unpacked), capacity)

        candidate_keys = summary.survivors(self.min_count)
        packed_keys = []
        for chunk in chunks:
            chunk_keys, offsets = varints.unpack_ascending(keys[chunk])
            matched = _matching_indices(chunk_keys, candidate_keys)
            packed_keys.append(
                varints.pack_ascending(
                    chunk_keys[matched], np.searchsorted(matched, offsets)
                )
            )
        candidates = pa.table(
            {"block": summaries["block"], "keys": pa.chunked_array(packed_keys)}
        )
        return candidates.filter(pc.greater(pc.binary_length(candidates["keys"]), 0))

    def count(self, block: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the text and count of one block's candidate phrases, split by hash partition."""
        candidate_keys, _ = varints.unpack_ascending(
            candidates["keys"].combine_chunks()
        )
        phrases = PhraseOccurrences(block, self.max_words)
        tables = []
        for length, (starts, hashes) in enumerate(
            zip(phrases.firsts, phrases.hashes), start=1
        ):
            keys = self._keys(hashes)
            matched = _matching_indices(keys, candidate_keys)
            texts, positions = phrases.spell(starts[matched], length)
            encoded = texts.dictionary_encode()
            codes = encoded.indices.to_numpy()
            partition_ids = np.zeros(len(encoded.dictionary), np.int64)
            partition_ids[codes] = keys[matched[positions]] >> _KEY_BITS
            columns = {
                "partition": partition_ids,
                "phrase": encoded.dictionary,
                "count": np.bincount(codes),
            }
            tables.append(pa.table(columns))
        phrase_counts = pa.concat_tables(tables).sort_by("partition")

        partitions, offsets = _partition_runs(phrase_counts["partition"].to_numpy())
        data, byte_offsets = to_byte_buffers(phrase_counts["phrase"].combine_chunks())
        data = data.copy()
        data[byte_offsets[1:] - 1] = LINE_FEED
        return pa.table(
            {
                "partition": partitions,
                "scope": pa.repeat(block["scope"][0], len(partitions)),
                "phrases": binary_array(data, byte_offsets[offsets]).cast(pa.binary()),
                "counts": varints.pack(phrase_counts["count"].to_numpy(), offsets),
            }
        )

    def total(self, partial_counts: pa.Table) -> pa.Table:
        """Sum the partial counts for one partition and scope, and return the frequent phrases."""
        data, _ = to_byte_buffers(partial_counts["phrases"].combine_chunks())
        lines = binary_array(data, np.append(0, np.flatnonzero(data == LINE_FEED) + 1))
        encoded = lines.dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        counts, _ = varints.unpack(partial_counts["counts"].combine_chunks())
        np.add.at(totals, encoded.indices.to_numpy(), counts)
        frequent = np.flatnonzero(totals >= self.min_count)
        texts = pc.binary_slice(encoded.dictionary.take(frequent), 0, -1).cast(
            pa.binary()
        )
        scope = pa.repeat(partial_counts["scope"][0], len(frequent))
        return pa.table({"scope": scope, "phrase": texts, "count": totals[frequent]})

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hashes // np.uint64(2**64 // (self.partitions << _KEY_BITS) + 1)
        ).view(np.int64)


def _partition_runs(partitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs in the sorted ``partitions`` array and the offsets of their runs."""
    starts = run_starts(partitions)
    return partitions[starts].astype(np.int32), np.append(starts, len(partitions))


def _matching_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        pc.is_in(keys, pa.array(lookup_keys)).to_numpy(zero_copy_only=False)
    )


def find_frequent_phrases(
    docs_df: DataFrame,
    scope: Column,
    min_count: int,
    max_words: int = 3,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    partition_mass: int = OCCURRENCES_PER_PARTITION,
) -> FrequentPhrases:
    """Find phrases of up to ``max_words`` words with at least ``min_count`` occurrences per scope.

    See ``phrase_blocks`` for the definition of a phrase. Overlapping occurrences and duplicate
    rows are all counted. Null or empty texts and rows with a null ``scope`` are skipped, and empty
    input returns no rows. Very long texts are split across blocks. Other columns are ignored,
    regardless of their names.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("a phrase needs at least one word and one occurrence")
    blocks_df = write_blocks(docs_df, col(text), scope, max_words, block_bytes)
    sizes_df = blocks_df.groupBy("scope").agg(F.sum("words").alias("words"))
    num_words, num_blocks = (
        blocks_df.agg(F.sum("words"), F.count("*")).fillna(0).first()
    )
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_words * max_words / partition_mass),
        min(num_blocks, parallelism),
        1,
    )
    counter = _TwoPassCounter(max_words, min_count, num_partitions)

    # Wrap the methods in lambdas: Spark inspects a grouped function's arity and would count ``self``.
    candidates_df = (
        blocks_df.mapInArrow(counter.summarise, _SUMMARIES_SCHEMA)
        .repartitionById(num_partitions, "partition")
        .groupBy("partition")
        .applyInArrow(lambda summaries: counter.sift(summaries), _CANDIDATES_SCHEMA)
    )
    counts_df = (
        blocks_df.repartition(num_partitions, "block")
        .groupBy("block")
        .cogroup(candidates_df.repartition(num_partitions, "block").groupBy("block"))
        .applyInArrow(
            lambda block, candidates: counter.count(block, candidates), _COUNTS_SCHEMA
        )
        .repartitionById(num_partitions, "partition")
        .groupBy("partition", "scope")
        .applyInArrow(
            lambda partial_counts: counter.total(partial_counts), _TOTALS_SCHEMA
        )
        .withColumn("phrase", col("phrase").cast("string"))
    )
    return FrequentPhrases(materialize(counts_df), sizes_df)


def score_phrases(counts_df: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Compute a ``score`` for each frequent multi-word phrase not subsumed by a longer one.

    Each split of a phrase gives a prefix and a suffix with counts ``left`` and ``right``, and
    scores ``floor(1_000_000 * count ** 2 / (left * right))`` in exact arithmetic. The phrase takes
    its lowest-scoring split, with ties going to the earliest. A phrase is subsumed if any longer
    phrase containing it has at least ``subsumption_percent`` percent of its count.
    """
    phrase = col("whole")
    subphrase = col("part")
    count = _to_decimal(col("count"))
    is_subsumed = count * 100 >= _to_decimal(col("part_count")) * subsumption_percent
    # Each phrase gets a stats record per subphrase, and a null record per phrase that subsumes it.
    subphrase_stats = struct("count", "first", "length", "part_count")
    records = array(
        struct(phrase.alias("about"), subphrase_stats.alias("note")),
        struct(when(is_subsumed, subphrase).alias("about"), lit(None).alias("note")),
    )
    unsubsumed_df = (
        _join_subphrase_counts(_explode_subphrases(counts_df), counts_df)
        .select(inline(records))
        .dropna(subset="about")
        .groupBy("about")
        .agg(
            sort_array(collect_list("note")).alias("notes"),
            F.count("*").alias("all_notes"),
        )
        .filter(size("notes") == col("all_notes"))
        .select("about.*", col("notes")[0]["count"].alias("count"), "notes")
    )

    def score_split(prefix: Column, suffix: Column) -> Column:
        left = prefix["part_count"]
        right = suffix["part_count"]
        score = call_function(
            "div", count * count * 1_000_000, _to_decimal(left) * _to_decimal(right)
        )
        fields = {
            "score": score,
            "after": prefix["length"],
            "left": left,
            "right": right,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    num_words = size(split("phrase", " "))
    prefixes = F.filter("notes", lambda stats: stats["first"] == 1)
    suffixes = F.filter(
        "notes", lambda stats: stats["first"] + stats["length"] > num_words
    )
    min_split = array_min(zip_with(prefixes, suffixes, score_split))
    return unsubsumed_df.select(
        "scope", "phrase", "count", inline(array(min_split))
    ).drop("after")


def _to_decimal(count: Column) -> Column:
    """Cast a count to a decimal whose square times one million fits the maximum precision."""
    return count.cast("decimal(16, 0)")


def _explode_subphrases(counts_df: DataFrame) -> DataFrame:
    """Explode each phrase (``whole``) into one row per shorter subphrase (``part``).

    ``first`` is the subphrase's 1-based word position and ``length`` is its word count.
    """
    num_words = size("words")
    subphrase = array_join(F.slice("words", "first", "length"), " ")
    return (
        counts_df.withColumn("words", split("phrase", " "))
        .filter(num_words > 1)
        .withColumn("length", explode(sequence(lit(1), num_words - 1)))
        .withColumn("first", explode(sequence(lit(1), num_words - col("length") + 1)))
        .select(
            struct("scope", "phrase").alias("whole"),
            struct("scope", subphrase.alias("phrase")).alias("part"),
            "count",
            "first",
            "length",
        )
    )


def _join_subphrase_counts(subphrases_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add ``part_count``. Subphrases of a frequent phrase are frequent, so every row matches."""
    lookup_df = counts_df.select(
        struct("scope", "phrase").alias("part"), col("count").alias("part_count")
    )
    return salted_join(subphrases_df, lookup_df, "part", "whole")


def top_collocations(frequent_phrases: FrequentPhrases, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per scope, as scored by ``score_phrases``.

    Each row includes its ``rank`` and the scope's total ``words``. Ties are broken by descending
    count, then by the phrase's byte order.
    """
    sort_order = desc("score"), desc("count"), "phrase"
    ranked_df = score_phrases(frequent_phrases.counts).withColumn(
        "lane", pmod(F.hash("phrase"), lit(NUM_SALTS))
    )
    # Take the top rows per salt bucket first, so the final ranking of each scope has bounded input.
    for keys in (["scope", "lane"], ["scope"]):
        rank = (
            row_number()
            .over(Window.partitionBy(*keys).orderBy(*sort_order))
            .cast("long")
        )
        ranked_df = ranked_df.withColumn("rank", rank).filter(col("rank") <= limit)
    return ranked_df.drop("lane").join(frequent_phrases.sizes, "scope")

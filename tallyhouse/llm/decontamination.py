"""Detect benchmark contamination in training texts.

Benchmark items are stored in a BM25 index, and every passage of every text is run as a query.
Block-max WAND retrieves all items scoring above a threshold, and each candidate is verified by the
n-gram overlap of its question and answer with the text. The index is shipped to the executors, so
the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
)
from tallyhouse.llm.batches import (
    add_computed_columns,
    is_long_text,
    single_text_array,
    windows,
)
from tallyhouse.llm.columns import columns_except, to_utf8_bytes
from tallyhouse.llm.wand import BlockMaxIndex
from tallyhouse.llm.words import Characters, TokenizedTexts
from tallyhouse.operators.keys import union_all
from tallyhouse.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

# Words more than this many characters apart on average are not treated as a single match.
_MAX_WORD_BYTES = 4096


@dataclass(frozen=True)
class LeakSearchConfig:
    """Parameters for leak detection.

    Each item is indexed as equal-sized pieces of at most ``piece_words`` words. Passages have
    ``passage_words`` words and overlap by ``piece_words``, so a quoted piece always falls entirely
    within one passage. A piece is retrieved if a passage scores at least ``threshold`` times the
    piece's BM25 score against itself.

    The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words that also occur in the text around the passage. An item of any length has
    leaked if both overlaps reach ``min_overlap``. Each index shard holds about ``index_words``
    words of item text.
    """

    piece_words: int = 32
    passage_words: int = 96
    threshold: float = 0.6
    run_words: int = 3
    min_overlap: float = 0.5
    index_words: int = 500_000

    def __post_init__(self):
        if not 0 < self.piece_words < self.passage_words:
            raise ValueError("a passage must be longer than a piece")


class ItemIndex:
    """BM25 index over benchmark items.

    Expects the columns ``item_id``, ``question``, ``answer``, ``length`` and ``postings``.
    """

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._items = items.drop_columns("postings").combine_chunks()
        postings = items["postings"].combine_chunks()
        pieces, terms, impacts = (
            field.to_numpy() for field in postings.flatten().flatten()
        )
        item_indices = postings.value_parent_indices().to_numpy()
        entry_ids, entry_keys = pd.factorize((item_indices << 32) | pieces, sort=True)
        terms, vocabulary = pd.factorize(terms)
        self._item_of = entry_keys >> 32
        self._vocabulary = pd.Index(vocabulary)
        self._postings = BlockMaxIndex(terms, entry_ids, impacts)
        self._reach = config.passage_words + 2 * int(items["length"].to_numpy().max())

    def matches(self, texts: pa.Array) -> list[list[list[dict]]]:
        """Return one column: per text, the best match for each item whose question it contains."""
        if is_long_text(texts):
            return [[list(self._search_windows(texts).values())]]
        return [
            [
                list(best_matches.values())
                for best_matches in self._search_words(
                    TokenizedTexts(Characters.of(texts))
                )
            ]
        ]

    def _search_words(self, words: TokenizedTexts) -> list[dict[int, dict]]:
        hashes = words.hashes().view(np.int64)
        text_indices, starts, queries = self._passages(hashes, words.offsets)
        passage_ids, entry_ids, scores = self._postings.search(
            queries, self._search.threshold
        )

        matches_by_text: list[dict[int, dict]] = [{} for _ in words.offsets[1:]]
        for hit in np.lexsort((passage_ids, -scores)):
            text_idx = text_indices[passage_ids[hit]]
            item_idx = self._item_of[entry_ids[hit]]
            if not matches_by_text[text_idx].get(item_idx, {}).get("leaked"):
                if match := self._verify(
                    item_idx, words, hashes, text_idx, starts[passage_ids[hit]]
                ):
                    _update_best_match(
                        matches_by_text[text_idx],
                        item_idx,
                        match | {"score": round(float(scores[hit]), 6)},
                    )
        return matches_by_text

    def _search_windows(self, texts: pa.Array) -> dict[int, dict]:
        """Search one long text in windows that overlap by the full verification context."""
        best_matches, carryover, base_offset = {}, "", 0
        for window in windows(texts):
            text = carryover + window.decode(errors="replace")
            words = TokenizedTexts(Characters.of(single_text_array(text.encode())))
            for item_idx, match in self._search_words(words)[0].items():
                span = {field: match[field] + base_offset for field in ("start", "end")}
                _update_best_match(best_matches, item_idx, match | span)
            # Start the next window on a passage boundary so that passages stay aligned.
            stride = self._search.passage_words - self._search.piece_words
            num_words = words.offsets[-1]
            first_word = max(num_words - self._reach, 0) // stride * stride
            consumed = (
                words.span(0, first_word, first_word)[0] if num_words else len(text)
            )
            consumed = max(consumed, len(text) - self._reach * _MAX_WORD_BYTES)
            carryover, base_offset = text[consumed:], base_offset + consumed
        return best_matches

    def _passages(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, start word offset and query terms of every passage."""
        width = self._search.passage_words
        no_term = self._postings.no_term
        stride = width - self._search.piece_words
        lengths = np.diff(offsets)
        passage_counts = (lengths > 0) + -(-np.maximum(lengths - width, 0) // stride)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(passage_counts))
        starts = offsets[text_indices] + stride * concat_ranges(0, passage_counts)

        terms = np.append(self._vocabulary.get_indexer(hashes), np.full(width, no_term))
        terms[terms < 0] = no_term
        queries = sliding_window_view(terms, width)[starts]
        queries[np.arange(width) >= (offsets[text_indices + 1] - starts)[:, None]] = (
            no_term
        )
        return text_indices, starts, queries

    def _verify(
        self,
        item_idx: int,
        words: TokenizedTexts,
        hashes: np.ndarray,
        text_idx: int,
        start: int,
    ) -> dict:
        """Match an item around the passage at ``start``; return ``{}`` if its question is absent."""
        config = self._search
        parts = [
            self._items[part][item_idx].values.to_numpy()
            for part in ("question", "answer")
        ]
        item_length = sum(map(len, parts))
        context_start = max(start - item_length, words.offsets[text_idx])
        context = hashes[
            context_start : min(
                start + config.passage_words + item_length, words.offsets[text_idx + 1]
            )
        ]

        overlaps = []
        match_mask = np.zeros(len(context), bool)
        for part in parts:
            part_mask, context_mask = _shared_ngram_masks(
                part, context, config.run_words
            )
            overlaps.append(float(part_mask.mean()) if len(part) else None)
            match_mask |= context_mask
        question_matched, answer_matched = (
            overlap is None or overlap >= config.min_overlap for overlap in overlaps
        )
        if not (
            match_mask.any() and question_matched and (answer_matched or len(parts[0]))
        ):
            return {}
        first_word, last_word = context_start + np.flatnonzero(match_mask)[[0, -1]]
        span_start, span_end = words.span(text_idx, first_word, last_word)
        return {
            "item_id": self._items["item_id"][item_idx].as_py(),
            "question_overlap": overlaps[0],
            "answer_overlap": overlaps[1],
            "start": span_start,
            "end": span_end,
            "leaked": answer_matched,
        }


def _update_best_match(
    best_matches: dict[int, dict], item_idx: int, match: dict
) -> None:
    """Prefer a leak over a question-only match, then the higher score. Ties keep the first."""
    best_matches[item_idx] = max(
        best_matches.get(item_idx, match), match, key=itemgetter("leaked", "score")
    )


def _shared_ngram_masks(
    left: np.ndarray, right: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each side marking the words covered by a shared n-gram.

    If ``left`` has fewer than ``n`` words, it is treated as a single n-gram.
    """
    n = min(n, len(left))
    if not 0 < n <= len(right):
        return np.zeros(len(left), bool), np.zeros(len(right), bool)

    def hash_ngrams(words: np.ndarray) -> np.ndarray:
        hashes = words = words.view(np.uint64)
        for offset in range(1, n):
            hashes = mix64(hashes[:-1]) + words[offset:]
        return hashes

    def coverage_mask(ngrams: np.ndarray, other_ngrams: np.ndarray) -> np.ndarray:
        return np.convolve(np.isin(ngrams, other_ngrams), np.ones(n, bool))

    left = hash_ngrams(left)
    right = hash_ngrams(right)
    return coverage_mask(left, right), coverage_mask(right, left)


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    item_id: str = "item_id",
    question: str = "text",
    answer: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items found in each full text, sorted by ID.

    Each leak has the ``item_id``, the BM25 ``score`` as a fraction of the maximum possible, the
    ``question_overlap`` and ``answer_overlap`` (null if that part has no words), and the zero-based
    character span from ``start`` to ``end`` (exclusive). Matching ignores case and punctuation.
    Without an ``answer`` column, each item is treated as a completion whose last third of words is
    the answer. Items that match on the question alone, such as a shared instruction, are not
    leaks. They are listed in ``questions_only`` with the same schema.

    If passages tie, the first is reported. Null or empty texts have no leaks, and very long texts
    are processed in overlapping windows. Items with no words never match. Duplicate items are
    deduplicated, identical items with different IDs are all reported, and a null ID is reported as
    null. All input rows are preserved, including duplicates, so empty input returns no rows. If
    there are no items, no leaks are reported. Existing ``leaks`` and ``questions_only`` columns
    are replaced.
    """
    matches_type = (
        f"array<struct<item_id: {items_df.select(item_id).dtypes[0][1]}, score: double, "
        "question_overlap: double, answer_overlap: double, start: long, end: long, "
        "leaked: boolean>>"
    )
    rows_df = docs_df.select(
        struct(*columns_except(docs_df, ["leaks", "questions_only"])).alias("row")
    )
    content = to_utf8_bytes(col("row")[text])
    digest = sha2(content, 256).alias("digest")
    empty_matches = array().cast(matches_type)
    result_df = rows_df.withColumn("matches", empty_matches)
    prior_dfs = []
    for shard_id, index in enumerate(
        _build_indexes(_tokenize_items(items_df, item_id, question, answer), config)
    ):
        # Workers hold one index at a time. Every pass but the last materializes only its matches.
        if shard_id:
            matched_df = result_df.where("size(matches) > 0")
            prior_dfs.append(materialize(matched_df.select(digest, "matches")))
        result_df = add_computed_columns(
            rows_df, content, index.matches, f"matches {matches_type}"
        )
    if prior_dfs:
        prior_matches = union_all(prior_dfs).distinct().groupBy("digest")
        prior_matches = materialize(
            prior_matches.agg(flatten(collect_list("matches")).alias("more"))
        )
        result_df = result_df.select("*", digest).join(prior_matches, "digest", "left")
        result_df = result_df.withColumn(
            "matches", concat("matches", coalesce("more", empty_matches))
        )

    def filter_matches(leaked: bool) -> Column:
        filtered = F.filter("matches", lambda match: match["leaked"] == leaked)
        return sort_array(transform(filtered, lambda match: match.dropFields("leaked")))

    output_cols = filter_matches(leaked=True).alias("leaks"), filter_matches(
        leaked=False
    ).alias("questions_only")
    return result_df.select("row.*", *output_cols)


def _tokenize_items(
    items_df: DataFrame, item_id: str, question: str, answer: str | None
) -> DataFrame:
    """Tokenize items into word hashes, deduplicate them and assign the surrogate key ``item``."""

    def hash_words(texts: pa.Array) -> list[pa.Array]:
        words = TokenizedTexts(Characters.of(texts))
        return [list_array(words.hashes().view(np.int64), words.offsets)]

    parts_df = items_df.select(
        col(item_id).alias("item_id"),
        to_utf8_bytes(question).alias("question"),
        to_utf8_bytes(answer or lit("")).alias("answer"),
    )
    parts_df = add_computed_columns(
        parts_df, col("question"), hash_words, "question array<long>"
    )
    if answer:
        parts_df = add_computed_columns(
            parts_df, col("answer"), hash_words, "answer array<long>"
        )
    else:
        question_length = ceil(size("question") * 2 / 3).cast("int")
        parts_df = parts_df.select(
            "item_id",
            F.slice("question", 1, question_length).alias("question"),
            F.slice("question", question_length + 1, size("question")).alias("answer"),
        )
    distinct_df = parts_df.withColumn(
        "length", size("question") + size("answer")
    ).distinct()
    keyed_df = distinct_df.where("length > 0").withColumn(
        "item", monotonically_increasing_id()
    )
    return materialize(keyed_df)


def _build_indexes(
    items_df: DataFrame, config: LeakSearchConfig
) -> Iterator[ItemIndex]:
    """Yield bounded-size index shards that cover all items and share global BM25 statistics."""
    items_df = items_df.withColumn("pieces", ceil(col("length") / config.piece_words))
    num_words, num_pieces = items_df.agg(F.sum("length"), F.sum("pieces")).first()
    if not num_words:
        return
    postings_df = _bm25_postings(items_df, num_pieces, num_words / num_pieces)
    indexed_df = items_df.join(postings_df, "item")
    num_shards = -(-num_words // config.index_words)
    indexed_df = materialize(indexed_df) if num_shards > 1 else indexed_df
    for shard_id in range(num_shards):
        shard_df = indexed_df.where(pmod(xxhash64("item"), lit(num_shards)) == shard_id)
        # Pieces of similar length have similar impacts, so sorting keeps block-max bounds tight.
        shard = (
            shard_df.withColumn("size", col("length") / col("pieces"))
            .toArrow()
            .sort_by("size")
        )
        if shard.num_rows:
            yield ItemIndex(shard.drop_columns(["item", "pieces", "size"]), config)


def _bm25_postings(
    items_df: DataFrame, num_pieces: int, mean_length: float
) -> DataFrame:
    """Build ``postings`` per ``item``, with BM25 term weights normalized to sum to 1 per piece."""
    term_counts_df = (
        items_df.select(
            "*", posexplode(concat("question", "answer")).alias("position", "term")
        )
        .groupBy("item", expr("position * pieces div length").alias("piece"), "term")
        .count()
    )
    doc_freq = count("*")
    idf_df = term_counts_df.groupBy("term").agg(
        log1p((num_pieces - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    piece_window = Window.partitionBy("item", "piece")
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * F.sum("count").over(piece_window) / mean_length
    )
    weight = col("idf") * col("count") * (_BM25_K1 + 1) / (col("count") + length_norm)
    return (
        term_counts_df.join(idf_df, "term")
        .withColumn("weight", weight)
        .withColumn("impact", col("weight") / F.sum("weight").over(piece_window))
        .groupBy("item")
        .agg(collect_list(struct("piece", "term", "impact")).alias("postings"))
    )

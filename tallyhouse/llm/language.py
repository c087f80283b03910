"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended spectrum presence kernel: the number of distinct character n-grams, up to
a maximum length, that two texts share, divided by the geometric mean of their distinct n-gram counts
(Ionescu, Popescu and Cahill, "String kernels for native language identification", 2016). The
Nystrom method restricts the regression to the kernel columns of a few landmarks, so training needs
only sums over the examples, and the model stores only the landmarks' n-grams.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, posexplode

from tallyhouse.llm.arrays import offsets_to_parent_indices, mix64, sorted_distinct
from tallyhouse.llm.batches import (
    add_computed_columns,
    iter_chunk_slices,
    is_long_text,
    single_text_array,
    windows,
)
from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.llm.fitting import sample_per_class
from tallyhouse.llm.misra_gries import Summary
from tallyhouse.llm.words import LETTER, MARK, SPACE, Characters
from tallyhouse.workspace import materialize, scratch_scope

UNDETERMINED = "und"

_GRAM_BITS = 48
_TEXTS_AT_ONCE = 64
_GRAMS_AT_ONCE = 4096

# Constant regression output assigned to an implicit "unknown language" class when scoring.
_DOUBT = 0.05


class NgramPresenceMatrix:
    """N-gram presence for a small batch: one row per text and one column per hash in ``grams``.

    Matching is case-insensitive, and each run of non-letters collapses to a single space. The
    longest n-grams occupy the first columns, and their counts are also stored in sparse coordinate
    format as ``rows``, ``columns`` and ``repeats``.
    """

    def __init__(self, texts: pa.Array, longest_gram: int):
        extract_ngrams = (
            _extract_windowed_ngrams if is_long_text(texts) else _extract_chunk_ngrams
        )
        self.has_letter, shorter, longest = extract_ngrams(texts, longest_gram)
        keys = np.concatenate([longest.keys, shorter])
        rows = (keys >> np.uint64(_GRAM_BITS)).view(np.int64)
        columns, self.grams = pd.factorize(keys & np.uint64((1 << _GRAM_BITS) - 1))
        self.presence = np.zeros((len(texts), len(self.grams)), bool)
        self.presence[rows, columns] = True
        self.norms = np.sqrt(np.maximum(np.bincount(rows, minlength=len(texts)), 1))
        self.repeats = longest.counts
        self.rows, self.columns = (
            rows[: len(self.repeats)],
            columns[: len(self.repeats)],
        )


def _extract_chunk_ngrams(
    texts: pa.Array, longest_gram: int
) -> tuple[np.ndarray, np.ndarray, Summary]:
    characters = Characters.of(texts)
    is_word_char = characters.kinds >= MARK
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[characters.offsets[:-1]] = True
    code_points = np.where(is_word_char, characters.points, np.uint64(SPACE))[keep_mask]
    row_bits = offsets_to_parent_indices(characters.offsets)[keep_mask].astype(
        np.uint64
    ) << np.uint64(_GRAM_BITS)
    has_letter = (
        np.maximum.reduceat(characters.kinds, characters.offsets[:-1]) >= LETTER
    )
    return has_letter, *_extract_ngrams(code_points, row_bits, longest_gram)


def _extract_windowed_ngrams(
    texts: pa.Array, longest_gram: int
) -> tuple[np.ndarray, np.ndarray, Summary]:
    """Extract n-grams from one long text, overlapping windows to keep n-grams at the boundaries."""
    code_points = np.array([SPACE], np.uint64)
    has_letter = np.array([False])
    shorter = code_points[:0]
    longest = Summary.of(code_points[:0])
    for window in chain(windows(texts), [b" "]):
        characters = Characters.of(single_text_array(window))
        has_letter |= characters.kinds.max() >= LETTER
        window_points = np.where(
            characters.kinds >= MARK, characters.points, np.uint64(SPACE)
        )[1:-1]
        code_points = np.append(
            code_points[max(len(code_points) - longest_gram + 1, 0) :], window_points
        )
        code_points = code_points[
            np.append(True, (code_points[1:] != SPACE) | (code_points[:-1] != SPACE))
        ]
        window_shorter, window_longest = _extract_ngrams(
            code_points, np.zeros_like(code_points), longest_gram
        )
        shorter = sorted_distinct(np.append(shorter, window_shorter))
        longest = longest.merge(window_longest, capacity=sys.maxsize)
    return has_letter, shorter, longest


def _extract_ngrams(
    code_points: np.ndarray, row_bits: np.ndarray, longest_gram: int
) -> tuple[np.ndarray, Summary]:
    """Return the distinct shorter n-grams and counts of the longest, keyed by row bits and hash."""
    keys_by_length = [code_points[:0]]
    hashes = mix64(code_points)
    for length in range(1, longest_gram + 1):
        # Skip the space unigram: every text contains it, so it would make all texts look similar.
        valid = (
            code_points != SPACE
            if length == 1
            else row_bits[length - 1 :] == row_bits[: len(hashes)]
        )
        keys_by_length.append(
            (row_bits[length - 1 :] | (hashes >> np.uint64(64 - _GRAM_BITS)))[valid]
        )
        hashes = mix64(hashes[:-1] + code_points[length:])
    return np.concatenate(list(map(sorted_distinct, keys_by_length[:-1]))), Summary.of(
        keys_by_length[-1]
    )


@dataclass(frozen=True)
class Landmarks:
    """Nystrom landmarks: their n-gram vocabulary, bit-packed presence matrix and norms."""

    longest_gram: int
    grams: pd.Index
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_sets: Sequence[np.ndarray], longest_gram: int) -> "Landmarks":
        """Build the landmarks from one set of n-gram hashes per landmark."""
        vocabulary = pd.Index(sorted_distinct(np.concatenate(ngram_sets)))
        bits = np.zeros((len(vocabulary), -(-len(ngram_sets) // 8)), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            bits[vocabulary.get_indexer(ngrams), i // 8] |= 0x80 >> i % 8
        return cls(
            longest_gram,
            vocabulary,
            bits,
            np.sqrt([max(len(ngrams), 1) for ngrams in ngram_sets]),
        )

    def presence(self, indices: np.ndarray | slice) -> np.ndarray:
        """Unpack the presence matrix, with one row per selected n-gram and one column per landmark."""
        return np.unpackbits(self.bits[indices], axis=1, count=len(self.norms)).astype(
            np.float32
        )

    def tiles(self) -> Iterator[np.ndarray]:
        """Yield the full presence matrix, divided by the norms, in tiles of bounded size."""
        for start in range(0, len(self.grams), _GRAMS_AT_ONCE):
            yield self.presence(slice(start, start + _GRAMS_AT_ONCE)) / self.norms

    def shared_with(
        self, features: NgramPresenceMatrix
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield tiles of the texts' in-vocabulary columns, each with its indices into ``grams``."""
        vocab_indices = self.grams.get_indexer(features.grams)
        known_columns = np.flatnonzero(vocab_indices >= 0)
        for columns in np.array_split(
            known_columns, len(known_columns) // _GRAMS_AT_ONCE + 1
        ):
            yield features.presence.take(columns, axis=1), vocab_indices[columns]

    def kernel(self, features: NgramPresenceMatrix) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        shared_counts = sum(
            tile @ self.presence(indices)
            for tile, indices in self.shared_with(features)
        )
        return shared_counts / np.outer(features.norms, self.norms)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model.

    ``weights`` is the landmark presence matrix times the regression coefficients. Precomputing it
    gives the same outputs as evaluating each text's kernel row, with one column per language instead
    of one per landmark. ``usual_coverage`` holds each language's median ``coverage`` for
    non-landmark texts. If ``languages`` is empty, the other fields are ``None``.
    """

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None
    usual_coverage: np.ndarray | None = None

    def outputs(self, features: NgramPresenceMatrix) -> np.ndarray:
        """Return regression outputs per text and language: near 1 for a match, near 0 otherwise."""
        tiles = self.landmarks.shared_with(features)
        return (
            sum(tile @ self.weights[indices] for tile, indices in tiles)
            / features.norms[:, None]
        )

    def coverage(self, features: NgramPresenceMatrix) -> np.ndarray:
        """Return the fraction of each text's longest n-gram occurrences found in any landmark."""
        in_vocabulary = (self.landmarks.grams.get_indexer(features.grams) >= 0)[
            features.columns
        ]
        matched, total = (
            np.bincount(features.rows, features.repeats * mask, len(features.norms))
            for mask in (in_vocabulary, True)
        )
        return np.where(total > 0, matched / np.maximum(total, 1), 1)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, score and familiarity of each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores, familiarity = np.zeros((2, len(texts)))
        for chunk in (
            iter_chunk_slices(texts, rows=_TEXTS_AT_ONCE) if self.languages else ()
        ):
            features = NgramPresenceMatrix(texts[chunk], self.landmarks.longest_gram)
            outputs = self.outputs(features)[features.has_letter]
            positive_outputs = np.maximum(outputs, 0)
            scored_rows = chunk.start + np.flatnonzero(features.has_letter)
            best = outputs.argmax(axis=1)
            predictions[scored_rows] = np.array(self.languages, object)[best]
            scores[scored_rows] = positive_outputs.max(axis=1) / (
                positive_outputs.sum(axis=1) + _DOUBT
            )
            coverage = self.coverage(features)[features.has_letter]
            baseline = self.usual_coverage[best]
            familiarity[scored_rows] = np.divide(
                coverage, baseline, np.ones(len(best)), where=coverage < baseline
            )
        return predictions, scores.round(9), familiarity


def train_identifier(
    labelled: DataFrame,
    examples_per_language: int = 2000,
    landmarks: int = 384,
    longest_gram: int = 4,
    ridge: float = 0.01,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageIdentifier:
    """Fit a one-vs-rest regression for each language.

    Trains on up to ``examples_per_language`` full texts per language, sampled by a hash of ``key``.
    Rows with no language or no letters are dropped, and texts are deduplicated per language. The
    ``landmarks`` are full examples, split evenly across languages with at least one each. With no
    usable training data, the model predicts ``UNDETERMINED`` for every text.
    """
    examples_df = labelled.select(
        col(key).alias("key"),
        col(text).cast("string").alias("text"),
        col(language).cast("string").alias("language"),
    ).where(col("text").rlike(r"\p{L}"))
    sample_key = coalesce(col("key").cast("string"), "text")
    with scratch_scope(labelled.sparkSession):
        raw_sample_df = sample_per_class(
            examples_df, "language", sample_key, examples_per_language
        )
        sample_df = materialize(
            raw_sample_df.groupBy("language", "text").agg(F.min("draw").alias("draw"))
        )
        languages = sorted(
            row.language for row in sample_df.select("language").distinct().collect()
        )
        if not languages:
            return LanguageIdentifier()

        landmarks_df = sample_df.where(
            col("draw") <= max(1, landmarks // len(languages))
        )
        basis, median_coverage = _collect_landmarks(landmarks_df, longest_gram)
        products = _normal_equations(sample_df, basis, languages)
    if basis.grams.empty:
        return LanguageIdentifier()

    num_landmarks = len(basis.norms)
    penalty = ridge * sum(tile.T @ tile for tile in basis.tiles())
    coefficients = np.linalg.lstsq(
        products[:, :num_landmarks] + penalty, products[:, num_landmarks:], rcond=1e-11
    )[0]
    weights = np.vstack([tile @ coefficients for tile in basis.tiles()])
    return LanguageIdentifier(
        tuple(languages), basis, weights, median_coverage[languages].to_numpy()
    )


def _collect_landmarks(
    landmarks_df: DataFrame, longest_gram: int
) -> tuple[Landmarks, pd.Series]:
    """Return the landmarks and their median leave-one-out coverage per language.

    N-grams are extracted on the executors, so the texts are never collected to the driver.
    """

    def extract_features(texts: pa.Array) -> list[list[np.ndarray]]:
        matrices = [
            NgramPresenceMatrix(texts[row : row + 1], longest_gram)
            for row in range(len(texts))
        ]
        return [
            [matrix.grams.view(np.int64) for matrix in matrices],
            [matrix.repeats for matrix in matrices],
        ]

    ngrams_df = add_computed_columns(
        landmarks_df,
        to_utf8_bytes("text"),
        extract_features,
        "grams array<long>, repeats array<long>",
    )
    ngrams_df = (
        ngrams_df.drop("text").toArrow().to_pandas().sort_values(["language", "draw"])
    )
    ngram_sets = [ngrams.view(np.uint64) for ngrams in ngrams_df["grams"]]
    basis = Landmarks.of(ngram_sets, longest_gram)
    is_shared = np.bitwise_count(basis.bits).sum(axis=1) > 1
    ngrams_df["covered"] = [
        counts
        @ is_shared[basis.grams.get_indexer(ngrams[: len(counts)])]
        / max(counts.sum(), 1)
        for ngrams, counts in zip(ngram_sets, ngrams_df["repeats"], strict=True)
    ]
    return basis, ngrams_df.groupby("language")["covered"].median()


def _normal_equations(
    sample: DataFrame, basis: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` for the examples' kernel rows ``K`` and one-hot labels ``Y``."""
    examples_df = sample.select(to_utf8_bytes("text").alias("text"), "language")
    sum_partition = partial(_kernel_products, basis=basis, languages=languages)
    totals = (
        examples_df.mapInArrow(sum_partition, "products array<double>")
        .select(posexplode("products"))
        .groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    return totals.sort_by("pos")["total"].to_numpy().reshape(len(basis.norms), -1)


def _kernel_products(
    batches: Iterator[pa.RecordBatch], basis: Landmarks, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(basis.norms), len(basis.norms) + len(languages)))
    for batch in batches:
        labels = batch["language"].to_numpy(zero_copy_only=False)
        for chunk in iter_chunk_slices(batch["text"], rows=_TEXTS_AT_ONCE):
            kernel = basis.kernel(
                NgramPresenceMatrix(batch["text"][chunk], basis.longest_gram)
            )
            one_hot = labels[chunk, None] == np.array(languages, object)
            total += kernel.T @ np.hstack([kernel, one_hot])
    yield pa.record_batch({"products": [total.ravel()]})


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity``, computed only from each row's full text.

    The score, from 0 to 1, is the top language's output divided by the sum of the positive outputs
    plus an "unknown language" constant, so it is low for mixed-language texts and unknown scripts.
    Ties go to the language that sorts first. The model only ranks the languages it was trained on,
    so noise or an unseen language in a known script can still score high. Such texts have low
    familiarity: the fraction of their longest n-grams in the model's vocabulary, divided by the
    median for the predicted language and capped at 1.

    Null texts and texts with no letters get ``und``, with score and familiarity 0. Very long texts
    are processed in windows. All rows are preserved, including duplicates, and empty input produces
    empty output. Existing columns with the three output names are overwritten.
    """
    schema = "lang_pred string, score double, familiarity double"
    return add_computed_columns(docs, to_utf8_bytes(text), model.predict, schema)

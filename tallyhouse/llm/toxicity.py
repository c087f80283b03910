"""Multi-label toxicity classification with a chain of logistic regressions.

Each classifier in the chain predicts one category from the text's words and the probabilities from
the preceding classifiers (Read, Pfahringer, Holmes and Frank, "Classifier chains for multi-label
classification", 2011). Training uses out-of-fold probabilities, so each classifier weights its
predecessors according to how well they generalise to unseen texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    size,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    mix64,
)
from tallyhouse.llm.batches import (
    add_computed_columns,
    is_long_text,
    single_text_array,
    windows,
)
from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.llm.fitting import minimise_lbfgs, sample_per_class, sigmoid
from tallyhouse.llm.words import OTHER, SPACE, Characters, TokenizedTexts
from tallyhouse.workspace import materialize, scratch_scope

_FEATURE_BITS = 22

# Word prefixes of these lengths are features alongside the full word, to match inflected forms.
_STEMS = (4, 6)

# A feature is selected as a cue for a category if it is at least this many times more likely in
# positive examples than in negative ones.
_CUE_ODDS = 4.0
_CUE_EXAMPLES = 2

# BM25-style term frequency saturation and document length normalisation.
_SATURATION = 3.0
_SIZE_EFFECT = 0.75
_USUAL_FEATURES = 300

# Texts longer than this many bytes are also scored passage by passage.
_PASSAGE_BYTES = 2048
_PASSAGES_AT_ONCE = 128

# Term frequency cap. Feature values saturate well below this count.
_MOST_REPEATS = 2**15 - 1

# Scale preceding categories' probabilities to match a strong text feature, so that the ridge
# penalty treats both alike.
_CHAIN_SCALE = 10.0


@dataclass(frozen=True)
class Bags:
    """Sparse bag-of-words vectors for a batch of texts, in CSR layout.

    ``features`` holds each text's distinct hashed features and ``repeats`` their term frequencies.
    Features are words, word prefixes, and bigrams of a symbol followed by a symbol or space.
    """

    features: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        if not is_long_text(texts):
            return cls._of_chunk(texts)
        term_freqs = np.zeros(1 << _FEATURE_BITS, np.int32)
        for window in windows(texts):
            window_bag = cls._of_chunk(single_text_array(window))
            term_freqs[window_bag.features] = (
                term_freqs[window_bag.features] + window_bag.repeats
            ).clip(max=_MOST_REPEATS)
        features = np.flatnonzero(term_freqs).astype(np.int32)
        return cls(
            features,
            term_freqs[features].astype(np.int16),
            lengths_to_offsets([len(features)]),
        )

    @classmethod
    def _of_chunk(cls, texts: pa.Array) -> "Bags":
        def pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            buckets = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            return (text_indices << _FEATURE_BITS) | buckets

        characters = Characters.of(texts)
        words = TokenizedTexts(characters)
        code_points = characters.points
        text_indices = offsets_to_parent_indices(words.offsets)
        key_arrays = [
            pack_keys(text_indices, words.hashes(prefix_length))
            for prefix_length in (None, *_STEMS)
        ]

        is_non_word = characters.kinds == OTHER
        symbol_positions = np.flatnonzero(
            is_non_word & np.roll(is_non_word, -1) & (code_points > SPACE)
        )
        text_indices = np.searchsorted(characters.offsets, symbol_positions) - 1
        key_arrays.append(
            pack_keys(
                text_indices,
                mix64(
                    mix64(code_points[symbol_positions])
                    + code_points[symbol_positions + 1]
                ),
            )
        )

        sorted_keys = np.sort(np.concatenate(key_arrays))
        first_indices = run_starts(sorted_keys)
        distinct_keys = sorted_keys[first_indices]
        term_freqs = (
            np.diff(first_indices, append=len(sorted_keys))
            .clip(max=_MOST_REPEATS)
            .astype(np.int16)
        )
        offsets = np.searchsorted(
            distinct_keys, np.arange(len(texts) + 1) << _FEATURE_BITS
        )
        return cls(
            (distinct_keys & ((1 << _FEATURE_BITS) - 1)).astype(np.int32),
            term_freqs,
            offsets,
        )

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the texts selected by ``text_mask``."""
        doc_freqs = np.zeros(1 << _FEATURE_BITS, np.int32)
        np.add.at(
            doc_freqs,
            self.features[np.repeat(text_mask, np.diff(self.offsets))],
            np.int32(1),
        )
        return doc_freqs

    def occurrences(
        self, selected_features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, feature index and value of each match in ``selected_features``.

        ``selected_features`` must be sorted. The value is a BM25-style score that increases with
        term frequency and decreases with text length. It is at least 1, however long the text is.
        """
        positions = np.flatnonzero(
            np.isin(self.features, selected_features, kind="table")
        )
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        term_freqs = self.repeats[positions]
        relative_lengths = np.diff(self.offsets)[text_indices] / _USUAL_FEATURES
        length_norm = _SATURATION * (1 - _SIZE_EFFECT + _SIZE_EFFECT * relative_lengths)
        tf_scores = np.maximum(
            term_freqs * (_SATURATION + 1) / (term_freqs + length_norm), 1
        )
        return (
            text_indices,
            np.searchsorted(selected_features, self.features[positions]),
            tf_scores,
        )

    def context(self, previous_probs: np.ndarray) -> np.ndarray:
        """Return a classifier's dense features: intercept, text length and ``previous_probs``.

        The length lets the classifier discount features that occur in a long text by chance.
        """
        lengths = np.diff(self.offsets)
        return np.column_stack(
            [
                np.ones(len(lengths)),
                lengths / 1000,
                _CHAIN_SCALE * (previous_probs - 0.5),
            ]
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression on the selected sparse features (``cues``) and ``Bags.context``."""

    cues: np.ndarray
    cue_weights: np.ndarray
    context_weights: np.ndarray

    def probabilities(self, bags: Bags, previous_probs: np.ndarray) -> np.ndarray:
        text_indices, feature_indices, tf_scores = bags.occurrences(self.cues)
        sparse_logits = np.bincount(
            text_indices,
            self.cue_weights[feature_indices] * tf_scores,
            len(previous_probs),
        )
        return sigmoid(
            sparse_logits + bags.context(previous_probs) @ self.context_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        """Return, per category, the maximum probability over each full text and its passages."""
        max_probs = self._run(texts)
        indexed_texts = enumerate(texts.to_pylist())
        indexed_passages = (
            (row, passage)
            for row, text in indexed_texts
            for passage in split_passages(text or b"")
        )
        while batch := list(islice(indexed_passages, _PASSAGES_AT_ONCE)):
            text_indices, passages = zip(*batch, strict=True)
            np.maximum.at(
                max_probs,
                list(text_indices),
                self._run(pa.array(passages, pa.large_binary())),
            )
        return list(max_probs.T)

    def _run(self, texts: pa.Array) -> np.ndarray:
        bags = Bags.of(texts)
        probs = np.zeros((len(texts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.probabilities(bags, probs)])
        return probs * (np.diff(bags.offsets) > 0)[:, None]


def split_passages(text: bytes) -> Iterator[bytes]:
    """Split a long text into roughly equal passages, preferably at spaces; yield none if it is short."""
    num_passages = -(-len(text) // _PASSAGE_BYTES)
    start = 0
    for i in range(1, num_passages):
        target_end = len(text) * i // num_passages
        space_pos = text.rfind(b" ", target_end - _PASSAGE_BYTES // 4, target_end)
        end = space_pos if space_pos > start else target_end
        yield text[start:end]
        start = end
    if start:
        yield text[start:]


@dataclass(frozen=True)
class TrainingExamples:
    """Featurised training data. ``labels`` has one column per category: 1, 0, or -1 if unknown."""

    bags: Bags
    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    examples_per_class: int = 4000,
    sample_features: int = 12_000_000,
    num_folds: int = 4,
    ridge: float = 1.0,
    key: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``, in that order.

    Trains on a stratified sample of the labelled documents: at most ``examples_per_class`` per
    label combination, and at most ``sample_features`` features in total. Examples are full texts,
    reweighted to the original class proportions. Identical texts with identical labels are
    deduplicated, so they never span folds. A null label excludes the example from that category's
    classifier only. Labels without a text, null keys and other columns are ignored. A category with
    no positive examples gets a probability near 0, as do all categories if the input is empty.
    """
    if num_folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    label_cols = [
        coalesce(col(name).cast("boolean").cast("int"), lit(-1)) for name in categories
    ]
    labels_df = labels.select(col(key).alias("key"), array(*label_cols).alias("labels"))
    texts_df = docs.select(col(key).alias("key"), to_utf8_bytes(text).alias("text"))
    with scratch_scope(docs.sparkSession):
        sample = _sample_examples(
            texts_df, labels_df, examples_per_class, sample_features
        )
    features, term_freqs = (
        sample[name].combine_chunks() for name in ("features", "repeats")
    )
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    examples = TrainingExamples(
        Bags(features.flatten().to_numpy(), term_freqs.flatten().to_numpy(), offsets),
        np.array(sample["labels"].to_pylist(), int).reshape(-1, len(categories)),
        sample["weight"].to_numpy(),
        sample["content"].to_numpy() % num_folds,
    )
    return ClassifierChain(tuple(categories), fit_links(examples, ridge))


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, max_per_class: int, max_features: int
) -> pa.Table:
    def featurise(chunk: pa.Array) -> list[pa.Array]:
        bags = Bags.of(chunk)
        return [
            list_array(values, bags.offsets) for values in (bags.features, bags.repeats)
        ]

    labelled_keys_df = materialize(
        texts_df.select("key").join(labels_df.distinct(), "key").distinct()
    )
    sampled_keys_df = sample_per_class(
        labelled_keys_df, "labels", col("key"), max_per_class
    )
    # The sample size is bounded, so broadcast its keys to filter the corpus without a shuffle.
    distinct_df = (
        texts_df.filter(col("text").isNotNull())
        .join(broadcast(sampled_keys_df), "key")
        .groupBy("text", "labels", "class_rows")
        .agg(F.min("draw").alias("draw"))
        .withColumn("content", xxhash64("text"))
    )
    schema = "features array<int>, repeats array<short>"
    features_df = add_computed_columns(distinct_df, col("text"), featurise, schema)
    features_df = materialize(
        features_df.drop("text").withColumn("size", size("features"))
    )
    cumulative_size = F.sum("size").over(Window.orderBy("draw", "content", "labels"))
    weight = col("class_rows") / count("*").over(Window.partitionBy("labels"))
    within_budget_df = (
        features_df.withColumn("so_far", cumulative_size)
        .filter(col("so_far") <= max_features)
        .select("content", "labels", weight.alias("weight"))
    )
    sample_df = features_df.join(broadcast(within_budget_df), ["content", "labels"])
    return sample_df.orderBy("content", "labels").toArrow().combine_chunks()


def fit_links(
    examples: TrainingExamples, ridge: float
) -> tuple[CategoryClassifier, ...]:
    """Fit one classifier per category, using preceding categories' out-of-fold probabilities."""
    classifiers = []
    previous_probs = np.zeros((len(examples.labels), 0))
    for labels in examples.labels.T:
        classifiers.append(
            _fit_category_classifier(examples, labels, previous_probs, ridge)
        )
        if len(classifiers) < examples.labels.shape[1]:
            previous_probs = np.column_stack(
                [
                    previous_probs,
                    predict_out_of_fold(examples, labels, previous_probs, ridge),
                ]
            )
    return tuple(classifiers)


def predict_out_of_fold(
    examples: TrainingExamples,
    labels: np.ndarray,
    previous_probs: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Predict each example's probability with a classifier fitted without its fold's labels."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(examples.folds):
        is_held_out = examples.folds == fold
        classifier = _fit_category_classifier(
            examples, np.where(is_held_out, -1, labels), previous_probs, ridge
        )
        probabilities[is_held_out] = classifier.probabilities(
            examples.bags, previous_probs
        )[is_held_out]
    return probabilities


def _fit_category_classifier(
    examples: TrainingExamples,
    labels: np.ndarray,
    previous_probs: np.ndarray,
    ridge: float,
) -> CategoryClassifier:
    is_positive = labels == 1
    is_labelled = labels >= 0
    selected_features, scales = _select_features(
        examples.bags, is_positive, labels == 0
    )
    text_indices, feature_indices, tf_scores = examples.bags.occurrences(
        selected_features
    )
    values = tf_scores * scales[feature_indices]
    dense_features = examples.bags.context(previous_probs)
    weights = examples.weights * is_labelled
    weights = weights * is_labelled.sum() / max(weights.sum(), 1)
    # The intercept is initialised at, and regularised towards, the category's prior log odds.
    prior = np.zeros(dense_features.shape[1])
    prior[0] = np.log(
        (weights[is_positive].sum() + 0.01) / (weights[~is_positive].sum() + 1)
    )

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        sparse_coefs, dense_coefs = np.split(coefs, [len(selected_features)])
        logits = dense_features @ (prior + dense_coefs)
        logits += np.bincount(
            text_indices, sparse_coefs[feature_indices] * values, len(labels)
        )
        errors = weights * (sigmoid(logits) - is_positive)
        loss = weights @ (np.logaddexp(0, logits) - is_positive * logits)
        gradients = [
            np.bincount(
                feature_indices, errors[text_indices] * values, len(selected_features)
            ),
            errors @ dense_features,
        ]
        return (
            loss + ridge / 2 * (coefs @ coefs),
            np.concatenate(gradients) + ridge * coefs,
        )

    fitted_coefs = minimise_lbfgs(
        objective, len(selected_features) + len(prior), steps=200, tolerance=1e-6
    )
    return CategoryClassifier(
        selected_features,
        fitted_coefs[: len(selected_features)] * scales,
        prior + fitted_coefs[len(selected_features) :],
    )


def _select_features(
    bags: Bags, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the features that indicate a category, each with a scale that grows with its log odds.

    The scaling lets discriminative words take large weights while the rest stay near zero (Wang and
    Manning, "Baselines and bigrams", 2012). Negatively associated words are excluded, so padding a
    toxic text with benign words does not evade detection.
    """
    positive_counts = bags.counts(is_positive)
    candidates = np.flatnonzero(positive_counts >= _CUE_EXAMPLES)
    expected_counts = (
        bags.counts(is_negative)[candidates]
        * is_positive.sum()
        / max(is_negative.sum(), 1)
    )
    odds = (positive_counts[candidates] + 0.5) / (expected_counts + 0.5)
    is_selected = odds >= _CUE_ODDS
    return candidates[is_selected].astype(np.int32), np.log(odds[is_selected]) ** 2


def classify(docs: DataFrame, chain: ClassifierChain, text: str = "text") -> DataFrame:
    """Add a ``p_<category>`` probability column for each category in the chain.

    A long text gets the maximum probability over the full text and its passages, so benign content
    cannot mask a toxic passage. Null texts and texts with no words or symbols score 0. Very long
    texts are processed in windows, without truncation. All rows are preserved, including
    duplicates, so empty input produces empty output. Existing columns with these names are replaced.
    """
    schema = ", ".join(f"`p_{category}` double" for category in chain.categories)
    return add_computed_columns(docs, to_utf8_bytes(text), chain.probabilities, schema)

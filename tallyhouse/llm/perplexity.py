"""Score texts with a trained Pitman-Yor language model.

The model grows with its corpus, so the texts' (context, word) pairs are shuffled to the model's
partitions. Each scoring partition requests statistics for its words from the word partitions
(``hubs``), computes the pair probabilities, and emits partial sums per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, nullif

from tallyhouse.llm.arrays import lengths_to_offsets, run_starts, mix64
from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.llm.parcels import (
    INTEGER,
    PARCELS,
    RISING,
    WORD,
    MessageType,
    batch_messages,
)
from tallyhouse.llm.pitman_yor import (
    HEAVY_PER_TASK,
    LIGHT_PER_TASK,
    PAIR_TABLES,
    PAIRS,
    SINGLE_PAIRS,
    WORD_TABLES,
    WORDS,
    LanguageModel,
    Priors,
    apply_by_address,
    group_by_address,
    count_bytes,
    lookup_word_indices,
)
from tallyhouse.llm.word_grid import (
    Grid,
    to_dictionary_array,
    dictionary_indices,
    partition_ngram_counts,
    shorten_contexts,
)

_PAIR_OCCURRENCES = MessageType(
    "uses", doc=RISING, context=WORD, word=WORD, count=INTEGER
)
_WORD_REQUESTS = MessageType("questions", word=WORD, desk=INTEGER)
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_SCORES = MessageType("scores", doc=RISING, **dict.fromkeys(_SUM_COLUMNS, INTEGER))
_SEATING_COLUMNS = ("hosted", "served", "tables", "merged")

# Log probabilities are quantized to integer multiples of this, so their sums are order-independent.
_SCORE_QUANTUM = -(2.0**-32)
_NULL_KEY = -(1 << 63)

# Keys that differ only in this many low bits are aggregated together, which keeps their deltas small.
_KEY_RUN_BITS = 8
_MAX_BUFFERED_DOCS = 1 << 19
# Number of shuffle addresses per grid row for aggregating the document sums.
_SUMS_PER_SIDE = 4


@dataclass(frozen=True)
class _ScoringPartitions:
    """Maps pairs to scoring partitions: cell ``c`` owns the range ``[firsts[c], firsts[c + 1])``.

    To handle skew, a cell with frequent pairs gets several partitions, each with a replica of the
    cell's counts and a subset of the texts.
    """

    grid: Grid
    firsts: np.ndarray

    def of(self, occurrences: SimpleNamespace) -> np.ndarray:
        cells = self.grid.cells(occurrences)
        start = self.firsts[cells]
        stop = self.firsts[cells + 1]
        return start + _hash_doc_keys(occurrences.doc) % (stop - start)


@dataclass(frozen=True)
class _ScoringParams:
    """Model parameters that tasks need besides the messages. Root totals have one row per sample."""

    priors: Priors
    grid: Grid
    root_customers: np.ndarray
    root_tables: np.ndarray

    @property
    def seating_columns(self) -> list[str]:
        return [
            f"{name}{sample}"
            for name in _SEATING_COLUMNS
            for sample in range(len(self.root_tables))
        ]

    @property
    def answers(self) -> MessageType:
        seating = dict.fromkeys(self.seating_columns, INTEGER)
        return MessageType("answers", word=WORD, count=INTEGER, **seating)


def score_texts(
    docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score texts, tokenized as in training, and return one row per integer ``key``.

    ``score`` is the log10 probability of the whole text, with each token's probability averaged
    over the sampled seatings, and ``perplexity`` is ``10 ** (-score / n_tokens)``. ``n_known``
    counts the tokens seen in training. ``base_score`` is a unigram baseline: the log10 probability
    with add-0.5 smoothing over the vocabulary plus one unknown word.

    A null text is treated as empty and has only its end token. Rows with the same key, including
    null, are summed as one document. Other columns are ignored, and empty input yields no rows.
    """
    doc = coalesce(col(key).cast("long"), lit(_NULL_KEY))
    texts = docs.select(doc.alias("doc"), to_utf8_bytes(text).alias("text"))
    scorer = _ScoringParams(
        model.priors,
        model.grid,
        model.root_customers[:, None],
        model.root_tables[:, None],
    )
    partitions, counts = _plan_scoring_partitions(
        model, count_bytes(texts) * (model.priors.order - 1)
    )

    num_tasks = partitions.firsts[-1] / HEAVY_PER_TASK
    order = model.priors.order
    occurrences = partition_ngram_counts(
        texts, order, _PAIR_OCCURRENCES, partitions.of, partitions.firsts[-1]
    )
    requests = apply_by_address(
        occurrences,
        partial(_request_word_stats, grid=model.grid, order=order),
        num_tasks,
    )
    lookup_input = model.hubs.union(requests)
    num_lookup_tasks = model.grid.size / LIGHT_PER_TASK
    word_stats = apply_by_address(
        lookup_input, partial(_lookup_word_stats, scorer=scorer), num_lookup_tasks
    )
    # Both consumers of ``occurrences`` group it by address, so Spark shuffles it only once.
    scores = (
        group_by_address(occurrences, num_tasks)
        .cogroup(group_by_address(counts.union(word_stats), num_tasks))
        .applyInArrow(
            lambda left, right: _score_partition(left, right, scorer), PARCELS
        )
    )
    schema = ", ".join(f"{name} long" for name in ("doc", *_SUM_COLUMNS))
    repartitioned = scores.repartition(_SUMS_PER_SIDE * model.grid.side, "address")
    sums = repartitioned.mapInArrow(_merge_partial_scores, schema).groupBy("doc")
    return sums.agg(
        *(F.sum(col(name).cast("decimal(20)")).alias(name) for name in _SUM_COLUMNS)
    ).select(
        nullif("doc", lit(_NULL_KEY)).alias(key),
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        (col("base_score") * _SCORE_QUANTUM + 0).alias("base_score"),
        (col("score") * _SCORE_QUANTUM + 0).alias("score"),
        F.pow(10, col("score") * -_SCORE_QUANTUM / col("n_tokens")).alias("perplexity"),
    )


def _plan_scoring_partitions(
    model: LanguageModel, text_bytes: int
) -> tuple[_ScoringPartitions, DataFrame]:
    """Return scoring partitions sized for ``text_bytes`` and the cell messages addressed to them.

    Assumes the input is distributed across cells like the training text.
    """
    replicas_needed = (
        col("tokens")
        / max(model.priors.tokens, 1)
        * (text_bytes / model.bytes_per_cell / 2)
    )
    # Safe to collect: at most one value per cell, so the size is proportional to the task count.
    hot_cells = (
        model.cell_tokens.select("address", ceil(replicas_needed).alias("n"))
        .where("n > 1")
        .toArrow()
    )
    replicas = np.ones(model.grid.size, np.int64)
    replicas[hot_cells["address"].to_numpy()] = hot_cells["n"].to_numpy()
    offsets = lengths_to_offsets(replicas)

    def replicate_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, cell in enumerate(batch["address"].to_pylist()):
                for partition_id in range(offsets[cell], offsets[cell + 1]):
                    yield batch.slice(row, 1).set_column(
                        0, "address", pa.array([partition_id])
                    )

    messages = (
        model.cells.mapInArrow(replicate_cells, PARCELS)
        if hot_cells.num_rows
        else model.cells
    )
    return _ScoringPartitions(model.grid, offsets), messages


def _hash_doc_keys(doc_keys: np.ndarray) -> np.ndarray:
    return (mix64((doc_keys >> _KEY_RUN_BITS).view(np.uint64)) >> np.uint64(1)).view(
        np.int64
    )


def _request_word_stats(
    desk: int, parcels: Iterator[pa.Table], grid: Grid, order: int
) -> Iterator[pa.Table]:
    words = pa.chunked_array(list(map(_PAIR_OCCURRENCES.words, parcels)))
    for _ in range(order - 2):
        words = pa.chunked_array([longer := words.unique(), shorten_contexts(longer)])
    # Sorted words compress better.
    distinct = words.unique().sort()
    yield _WORD_REQUESTS.pack(
        grid.hubs(distinct),
        word=to_dictionary_array(distinct),
        desk=np.full(len(distinct), desk),
    )


def _lookup_word_stats(
    _hub: int, parcels: Iterator[pa.Table], scorer: _ScoringParams
) -> Iterator[pa.Table]:
    """Yield the count and sampled seatings of each requested word that was seen in training."""
    messages = pa.concat_tables(parcels)
    words = WORDS.unpack(messages)
    requests = _WORD_REQUESTS.unpack(messages)
    rows = lookup_word_indices(requests.word, words.word.dictionary_decode())
    is_known = rows >= 0
    samples = WORD_TABLES.unpack(messages)
    seating = np.vstack(
        [_to_sample_matrix(samples, name, scorer) for name in _SEATING_COLUMNS]
    )
    yield scorer.answers.pack(
        requests.desk[is_known],
        word=requests.word.filter(is_known),
        count=words.count[rows[is_known]],
        **dict(zip(scorer.seating_columns, seating[:, rows[is_known]], strict=True)),
    )


def _to_sample_matrix(
    samples: SimpleNamespace, column: str, scorer: _ScoringParams
) -> np.ndarray:
    """Reshape a column of sampled seatings into a matrix with one row per sample."""
    values = getattr(samples, column)[np.argsort(samples.sweep, kind="stable")]
    return values.reshape(
        len(scorer.root_tables), len(values) // len(scorer.root_tables)
    )


class _ModelShard:
    """The model shard for one scoring partition. The last entry of each array is for unseen items.

    In each sample, a prediction is the probability of ``joining`` one of a pair's tables, plus the
    probability of ``opening`` a new table in its context times the parent's prediction.
    """

    def __init__(self, parcels: pa.Table, scorer: _ScoringParams):
        priors = scorer.priors
        word_stats = scorer.answers.unpack(parcels)
        self._order = priors.order
        self._words = word_stats.word.dictionary_decode()
        counts = np.append(word_stats.count, 0)
        unigram_probs = (counts + 0.5) / (priors.tokens + 0.5 * (priors.words + 1))
        self._base_scores = np.rint(np.log10(unigram_probs) / _SCORE_QUANTUM).astype(
            np.int64
        )
        seating = np.array(
            [np.append(vars(word_stats)[name], 0) for name in scorer.seating_columns]
        )
        context_tables, word_customers, tables, merged = np.split(
            seating, len(_SEATING_COLUMNS)
        )
        self._in_root = priors.root.predict(
            word_customers,
            tables,
            scorer.root_customers,
            scorer.root_tables,
            priors.uniform,
        )
        context_customers = counts - merged
        self._opening = priors.contexts.opening(context_customers, context_tables)

        repeated = PAIRS.unpack(parcels)
        singletons = SINGLE_PAIRS.unpack(parcels)
        context, word = np.hstack([self._places(repeated), self._places(singletons)])
        needed = np.flatnonzero((context >= 0) & (word >= 0))
        context = context.take(needed)
        rows = needed[needed < len(repeated.count)]
        self._pairs = pd.Index(context << 32 | word.take(needed))
        # A singleton pair has one customer at one table. Repeated pairs come first and are set below.
        self._joining = priors.contexts.joining(1, 1, context_customers).take(
            np.append(context, 0), axis=1
        )
        samples = PAIR_TABLES.unpack(parcels)
        tables, merged = (
            _to_sample_matrix(samples, n, scorer)[:, rows] for n in ("tables", "merged")
        )
        self._joining[:, : len(rows)] = priors.contexts.joining(
            repeated.count[rows] - merged,
            tables,
            context_customers[:, context[: len(rows)]],
        )
        self._joining[:, -1] = 0

    def _places(self, pairs: SimpleNamespace) -> np.ndarray:
        indices = lookup_word_indices(
            to_dictionary_array(pairs.word.dictionary), self._words
        )
        return indices.take(np.stack([pairs.context.indices, pairs.word.indices]))

    def score(self, occurrences: SimpleNamespace) -> dict[str, np.ndarray]:
        """Return the contribution of one occurrence of each pair to its document's sums."""
        contexts = occurrences.word.dictionary
        indices_by_level = [
            lookup_word_indices(to_dictionary_array(contexts), self._words)
        ]
        for _ in range(self._order - 2):
            contexts = shorten_contexts(contexts)
            indices_by_level.append(
                lookup_word_indices(to_dictionary_array(contexts), self._words)
            )
        word = indices_by_level[0].take(dictionary_indices(occurrences.word))
        predictions = [root.take(word) for root in self._in_root]
        for context in (
            level.take(dictionary_indices(occurrences.context))
            for level in reversed(indices_by_level)
        ):
            pair = self._pairs.get_indexer(context << 32 | word)
            for sample, prediction in enumerate(predictions):
                prediction *= self._opening[sample].take(context)
                prediction += self._joining[sample].take(pair)
        mean = sum(predictions) / len(predictions)
        return {
            "n_tokens": 1,
            "n_known": word >= 0,
            "base_score": self._base_scores.take(word),
            "score": np.rint(np.log10(mean) / _SCORE_QUANTUM).astype(np.int64),
        }


def _score_partition(
    pair_messages: pa.Table, model_messages: pa.Table, scorer: _ScoringParams
) -> pa.Table:
    shard = _ModelShard(model_messages, scorer)
    results = []
    for batch in batch_messages(pair_messages.to_batches()):
        occurrences = _PAIR_OCCURRENCES.unpack(batch)
        metrics = {
            name: values * occurrences.count
            for name, values in shard.score(occurrences).items()
        }
        sums = _sum_by_doc(doc=occurrences.doc, **metrics)
        addresses = _hash_doc_keys(sums["doc"]) % (_SUMS_PER_SIDE * scorer.grid.side)
        results.append(_SCORES.pack(addresses, **sums))
    return pa.concat_tables(results) if results else pair_messages.drop_columns("task")


def _sum_by_doc(doc: np.ndarray, **metrics: np.ndarray) -> dict[str, np.ndarray]:
    # A document's rows are mostly contiguous, and contiguous runs are cheap to pre-aggregate.
    starts = run_starts(doc)
    rows, doc_keys = pd.factorize(doc.take(starts), sort=True)
    sums = {name: np.zeros(len(doc_keys), np.int64) for name in metrics}
    for name, values in metrics.items():
        np.add.at(sums[name], rows, np.add.reduceat(values, starts))
    return {"doc": doc_keys, **sums}


def _merge_partial_scores(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Unpack partial sums into plain rows, merging them per document in a bounded buffer."""
    buffered = None
    for batch in batch_messages(batches):
        columns = vars(_SCORES.unpack(batch))
        if buffered:
            columns = {
                name: np.append(buffered[name], values)
                for name, values in columns.items()
            }
        buffered = _sum_by_doc(**columns)
        if len(buffered["doc"]) > _MAX_BUFFERED_DOCS:
            yield pa.record_batch(buffered)
            buffered = None
    if buffered:
        yield pa.record_batch(buffered)

"""Training a hierarchical Pitman-Yor language model on a whole corpus.

Every context has a restaurant for the words that follow it. Its parent is the restaurant of the
context without its first word, which gets a customer for each of its tables. The contexts of one
word share the root restaurant, whose own parent is uniform over the vocabulary and one unknown word
(Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", 2006).

A Gibbs sweep has two halves. The cells of a ``Grid`` reseat their pairs of context and word,
longest first, and tell the hubs how many tables each word and context has. The hubs reseat the root
restaurant and answer with a new openness and mass for each. Only three sums are collected from each
sweep. A pair that occurs once always has one table, so it is counted at the start and takes no part
in the sweeps.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit

from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.llm.misra_gries import Summary
from tallyhouse.llm.parcels import (
    INTEGER,
    PARCELS,
    REAL,
    WORD,
    MessageType,
    batch_messages,
    note,
)
from tallyhouse.llm.seating import Restaurants
from tallyhouse.llm.word_grid import (
    Grid,
    to_dictionary_array,
    dictionary_indices,
    partition_ngram_counts,
    context_lengths,
    shorten_contexts,
)
from tallyhouse.session import session_setting
from tallyhouse.workspace import IterationCheckpointer, materialize

_PAIR_COUNTS = MessageType("counted", context=WORD, word=WORD, count=INTEGER)
# For a multi-word context, ``parent`` is the 1-based row index of the pair's backoff pair.
PAIRS = MessageType("pairs", context=WORD, word=WORD, count=INTEGER, parent=INTEGER)
SINGLE_PAIRS = MessageType("single_pairs", context=WORD, word=WORD)

# Here ``word`` may also be a multi-word context. ``hosted`` counts the tables in its own
# restaurant, and ``served`` counts its tables in single-word contexts, which are its customers in
# the root. In ``WORDS`` both cover singleton pairs only. A restaurant's customer count is its
# context's ``count`` minus the ``merged`` occurrences, which share a table in a longer context's
# restaurant.
WORDS = MessageType("words", word=WORD, count=INTEGER, hosted=INTEGER, served=INTEGER)
# For parent restaurants, ``repeated`` counts the occurrences in a cell's non-singleton pairs.
_SEATING_STATS = MessageType(
    "seated",
    word=WORD,
    **dict.fromkeys(("cell", "hosted", "served", "merged", "repeated"), INTEGER),
)
# For parent restaurants, ``share`` is the fraction of the total mass on this cell's dishes, and
# ``vacancy`` is the fraction on unoccupied tables.
_WORD_RATES = MessageType(
    "rates", word=WORD, openness=REAL, mass=REAL, share=REAL, vacancy=REAL
)

# Sampler state after a sweep, row-aligned with the ``PAIRS`` or ``WORDS`` at the same address.
PAIR_TABLES = MessageType("pair_tables", sweep=INTEGER, tables=INTEGER, merged=INTEGER)
WORD_TABLES = MessageType(
    "word_tables",
    sweep=INTEGER,
    hosted=INTEGER,
    served=INTEGER,
    tables=INTEGER,
    merged=INTEGER,
)

# Addresses per task. Heavy stages read all of an address's pairs; light stages read only a subset
# of them, or only its words.
HEAVY_PER_TASK, LIGHT_PER_TASK = 3, 12

_TOTALS_KIND = "totals"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Priors:
    """The n-gram ``order``, Pitman-Yor priors, and counts of ``tokens`` and distinct ``words``."""

    order: int
    contexts: Restaurants
    root: Restaurants
    tokens: int
    words: int

    @property
    def uniform(self) -> float:
        return 1 / (self.words + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Counts and sampled table counts, stored as messages for a grid's ``cells`` and ``hubs``.

    ``root_customers`` and ``root_tables`` hold the root's totals for each sample. ``cell_tokens``
    holds the number of training ``tokens`` per cell ``address``.
    """

    priors: Priors
    grid: Grid
    cells: DataFrame
    hubs: DataFrame
    root_customers: np.ndarray
    root_tables: np.ndarray
    cell_tokens: DataFrame
    bytes_per_cell: int


@dataclass(frozen=True)
class _SweepParams:
    """Task parameters for one sweep. The last three fields come from the root's previous state."""

    number: int
    seed: int
    kept: bool
    priors: Priors
    grid: Grid
    root_openness: float
    vacant_mass: float
    total_mass: float

    def random(self, phase: int, address: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so that task retries are idempotent."""
        return np.random.default_rng([self.seed, self.number, phase, address])


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    burn_in: int = 4,
    samples: int = 3,
    discounts: tuple[float, float] = (0.8, 0.7),
    strengths: tuple[float, float] = (10.0, 10.0),
    seed: int = 0,
    bytes_per_cell: int = 6 << 20,
    text: str = "text",
) -> LanguageModel:
    """Train on the full corpus, retaining the state of the last ``samples`` Gibbs sweeps.

    Contexts have at most ``order - 1`` words. The chain is initialised with one table per dish and
    first runs ``burn_in`` sweeps. ``discounts`` and ``strengths`` each give the value for the
    context restaurants, then for the root. The grid scales with the corpus so that a cell holds the
    pairs from about ``bytes_per_cell`` of text, or less at higher orders.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null
    text is treated as empty and yields only the end token. Duplicate rows are all counted, and
    other columns are ignored. A model trained on empty input gives every token probability 1. The
    result depends on the texts and the seed, not on row order or partitioning.
    """
    if order < 2 or burn_in < 0 or samples < 1:
        raise ValueError(
            "the model needs contexts of at least one word, and at least one sample"
        )
    context_prior, root_prior = map(Restaurants, discounts, strengths)
    texts = docs.select(to_utf8_bytes(text).alias("text"))
    grid = Grid.for_text(count_bytes(texts) * (order - 1), bytes_per_cell)

    with session_setting(
        docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"
    ), IterationCheckpointer() as checkpointer:
        partial_counts = partition_ngram_counts(
            texts, order, _PAIR_COUNTS, grid.cells, grid.size
        )
        merged_counts = apply_by_address(
            partial_counts,
            partial(_merge_pair_counts, grid=grid),
            grid.size / HEAVY_PER_TASK,
        )
        counts = materialize(merged_counts, ["kind"])
        num_tasks = grid.size / LIGHT_PER_TASK
        word_counts = apply_by_address(
            filter_by_message_type(counts, WORDS), _merge_word_counts, num_tasks
        )
        vocabulary = materialize(word_counts, ["kind"])
        priors = Priors(
            order,
            context_prior,
            root_prior,
            *map(int, _totals(vocabulary, "tokens", "words")),
        )

        rng = np.random.default_rng(seed)
        state_types = [_WORD_RATES, PAIR_TABLES] if order > 2 else [_WORD_RATES]
        state, root_tables, mass, retained_samples = counts, priors.words, 0.0, []
        for iteration in range(1 + burn_in + samples):
            vacant_mass = root_prior.draw_vacant_mass(root_tables, rng)
            openness = root_prior.draw_openness(root_tables, rng)
            sweep = _SweepParams(
                iteration,
                seed,
                iteration > burn_in,
                priors,
                grid,
                openness,
                vacant_mass,
                vacant_mass + mass,
            )
            cell_inputs = filter_by_message_type(counts, PAIRS).union(
                filter_by_message_type(state, *state_types)
            )
            cell_outputs = apply_by_address(
                cell_inputs, partial(_sample_pair_tables, sweep=sweep), num_tasks
            )
            hub_inputs = filter_by_message_type(vocabulary, WORDS).union(cell_outputs)
            materialize_fn = materialize if sweep.kept else checkpointer.materialize
            state = materialize_fn(
                apply_by_address(
                    hub_inputs, partial(_sample_word_tables, sweep=sweep), num_tasks
                ),
                ["kind"],
            )
            root_customers, root_tables, mass = _totals(
                state, "customers", "tables", "mass"
            )
            if sweep.kept:
                retained_samples.append((state, root_customers, root_tables))

    states, customers, tables = zip(*retained_samples, strict=True)
    sampled_states = reduce(DataFrame.union, states)
    return LanguageModel(
        priors,
        grid,
        filter_by_message_type(counts, PAIRS, SINGLE_PAIRS).union(
            filter_by_message_type(sampled_states, PAIR_TABLES)
        ),
        filter_by_message_type(vocabulary, WORDS).union(
            filter_by_message_type(sampled_states, WORD_TABLES)
        ),
        np.array(customers),
        np.array(tables),
        _parse_totals(counts, "tokens"),
        bytes_per_cell,
    )


def count_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column, plus one terminator byte per row."""
    return texts.agg(F.sum(coalesce(F.length("text"), lit(0)) + 1)).first()[0] or 0


def filter_by_message_type(
    parcels: DataFrame, *message_types: MessageType
) -> DataFrame:
    return parcels.filter(
        col("kind").isin([message_type.name for message_type in message_types])
    )


def group_by_address(parcels: DataFrame, num_tasks: float) -> GroupedData:
    """Group messages by address, evenly over ``num_tasks`` partitions (at least one per core)."""
    num_partitions = max(
        math.ceil(num_tasks), parcels.sparkSession.sparkContext.defaultParallelism
    )
    routed = parcels.withColumn("task", (col("address") % num_partitions).cast("int"))
    return routed.repartitionById(num_partitions, "task").groupBy("address", "task")


def apply_by_address(
    parcels: DataFrame, func: Callable[..., Iterator[pa.Table]], num_tasks: float
) -> DataFrame:
    """Call ``func`` with each address and its message batches, and return the messages it emits."""

    def process_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for output in func(key[0].as_py(), batch_messages(batches)):
            yield from output.to_batches()

    return group_by_address(parcels, num_tasks).applyInArrow(process_group, PARCELS)


def sum_by_word(words: pa.DictionaryArray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` for each word in the dictionary."""
    return np.bincount(dictionary_indices(words), values, len(words.dictionary)).astype(
        np.int64
    )


def lookup_word_indices(words: pa.DictionaryArray, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    indices = pc.index_in(words.dictionary, value_set=vocabulary).fill_null(-1)
    return indices.to_numpy().astype(np.int64)[dictionary_indices(words)]


def _pack_totals(address: int, **totals) -> pa.Table:
    return note(
        address,
        _TOTALS_KIND,
        json.dumps({name: float(x) for name, x in totals.items()}),
    )


def _parse_totals(parcels: DataFrame, *names: str) -> DataFrame:
    totals = from_json(col("body").cast("string"), "map<string, double>")
    totals_df = parcels.filter(col("kind") == _TOTALS_KIND)
    return totals_df.select("address", *(totals[name].alias(name) for name in names))


def _totals(parcels: DataFrame, *names: str) -> list[float]:
    # Sum as decimals so that the result does not depend on the aggregation order.
    sums = (F.sum(col(name).cast("decimal(28, 6)")) for name in names)
    return [
        float(total or 0) for total in _parse_totals(parcels, *names).agg(*sums).first()
    ]


def _sort_dictionary(dictionary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Sort the words to make their order deterministic, and also return each one's new index."""
    order = pc.sort_indices(dictionary).to_numpy()
    new_indices = np.empty(len(order), np.int64)
    new_indices[order] = np.arange(len(order))
    return dictionary.take(order), new_indices


def _merge_pair_counts(
    cell: int, parcels: Iterator[pa.Table], grid: Grid
) -> Iterator[pa.Table]:
    """Aggregate a cell's counts, keeping only the distinct pairs and one batch in memory."""
    pairs = _aggregate_pairs(
        reduce(_accumulate_pairs, map(_PAIR_COUNTS.unpack, parcels)), alphabetical=True
    )
    context, word, count, parent = _with_backoff_pairs(pairs)
    is_singleton, is_bigram = count == 1, parent < 0
    yield SINGLE_PAIRS.pack(
        cell, context=context.filter(is_singleton), word=word.filter(is_singleton)
    )
    yield PAIRS.pack(
        cell,
        context=context.filter(~is_singleton),
        word=word.filter(~is_singleton),
        count=count[~is_singleton],
        parent=np.where(is_bigram, 0, np.cumsum(~is_singleton)[parent])[~is_singleton],
    )
    yield WORDS.pack(
        grid.hubs(word.dictionary),
        word=to_dictionary_array(word.dictionary),
        count=sum_by_word(word, count * is_bigram)
        + sum_by_word(context, count * ~is_bigram),
        hosted=sum_by_word(context, is_singleton),
        served=sum_by_word(word, is_singleton & is_bigram),
    )
    yield _pack_totals(cell, tokens=pairs.count.sum())


def _with_backoff_pairs(pairs: SimpleNamespace) -> tuple:
    """Append all backoff pairs, returning context, word, count and parent row (-1 if none)."""
    dictionary = pairs.word.dictionary
    levels = [
        (dictionary_indices(pairs.context), dictionary_indices(pairs.word), pairs.count)
    ]
    parents = []
    for _ in range(context_lengths(dictionary).max() - 1):
        combined = pa.concat_arrays(
            [dictionary, shorten_contexts(dictionary)]
        ).dictionary_encode()
        backoff_indices = dictionary_indices(combined)[len(dictionary) :]
        dictionary = combined.dictionary
        context, word, count = levels[-1]
        keys, rows = np.unique(
            backoff_indices[context] * len(dictionary) + word, return_inverse=True
        )
        parents.append(rows + len(rows) + sum(map(len, parents)))
        count = np.bincount(rows, count).astype(np.int64)
        levels.append((*np.divmod(keys, len(dictionary)), count))
    context, word, count = map(np.concatenate, zip(*levels, strict=True))
    parent = np.concatenate([*parents, np.full(len(levels[-1][0]), -1)])
    return (
        to_dictionary_array(dictionary, context),
        to_dictionary_array(dictionary, word),
        count,
        parent,
    )


def _accumulate_pairs(held: SimpleNamespace, more: SimpleNamespace) -> SimpleNamespace:
    """Aggregate the pairs in ``held`` and append ``more``, re-encoded with a shared dictionary."""
    held = _aggregate_pairs(held)
    combined = pa.concat_arrays(
        [held.word.dictionary, more.word.dictionary]
    ).dictionary_encode()
    context, word = (
        combined.take(
            np.append(
                dictionary_indices(left),
                dictionary_indices(right) + len(left.dictionary),
            )
        )
        for left, right in ((held.context, more.context), (held.word, more.word))
    )
    return SimpleNamespace(
        context=context, word=word, count=np.append(held.count, more.count)
    )


def _aggregate_pairs(
    pairs: SimpleNamespace, alphabetical: bool = False
) -> SimpleNamespace:
    dictionary, context, word = (
        pairs.word.dictionary,
        dictionary_indices(pairs.context),
        dictionary_indices(pairs.word),
    )
    if alphabetical:
        dictionary, new_indices = _sort_dictionary(dictionary)
        context = new_indices.take(context)
        word = new_indices.take(word)
    summary = Summary.of(context << 32 | word, pairs.count)
    context, word = (
        to_dictionary_array(dictionary, indices)
        for indices in np.divmod(summary.keys, 1 << 32)
    )
    return SimpleNamespace(context=context, word=word, count=summary.counts)


def _merge_word_counts(hub: int, parcels: Iterator[pa.Table]) -> Iterator[pa.Table]:
    partial_counts = WORDS.unpack(pa.concat_tables(parcels))
    dictionary, new_indices = _sort_dictionary(partial_counts.word.dictionary)
    word = to_dictionary_array(
        dictionary, new_indices[dictionary_indices(partial_counts.word)]
    )
    sums = {
        name: sum_by_word(word, getattr(partial_counts, name))
        for name in ("count", "hosted", "served")
    }
    yield WORDS.pack(hub, word=to_dictionary_array(dictionary), **sums)
    is_unigram = context_lengths(dictionary) == 1
    yield _pack_totals(
        hub, tokens=sums["count"][is_unigram].sum(), words=is_unigram.sum()
    )


def _sample_pair_tables(
    cell: int, parcels: Iterator[pa.Table], sweep: _SweepParams
) -> Iterator[pa.Table]:
    """Sample table counts for a cell's pairs, given the auxiliary variables and parent masses."""
    messages = pa.concat_tables(parcels)
    rng = sweep.random(1, cell)
    pairs = PAIRS.unpack(messages)
    rates = _WORD_RATES.unpack(messages)
    words = to_dictionary_array(pairs.word.dictionary)
    tables = np.ones_like(pairs.count)
    if sweep.number:
        rate_rows = lookup_word_indices(words, rates.word.dictionary_decode())
        context_rows = rate_rows[dictionary_indices(pairs.context)]
        word_rows = rate_rows[dictionary_indices(pairs.word)]
        context_length = context_lengths(words.dictionary)[
            dictionary_indices(pairs.context)
        ]
        levels = [
            np.flatnonzero(context_length == length)
            for length in range(1, sweep.priors.order)
        ]
        # Approximate the unoccupied tables by their mean, which is the parent distribution.
        root_masses = (
            rates.mass[word_rows].astype(float)
            + sweep.vacant_mass * sweep.priors.uniform
        )
        parent_probs = root_masses / sweep.total_mass
        if levels[1:]:
            previous = PAIR_TABLES.unpack(messages)
            pair_masses = sweep.priors.contexts.draw_masses(
                pairs.count - previous.merged, previous.tables, rng
            )
            pair_masses *= rates.share[context_rows] / np.bincount(
                context_rows, pair_masses
            )[context_rows].clip(1e-300)
        for level in levels[1:]:
            parent_rows = pairs.parent[level] - 1
            parent_probs[level] = (
                pair_masses[parent_rows]
                + rates.vacancy[context_rows[parent_rows]] * parent_probs[parent_rows]
            )
        for level in reversed(levels):
            customers = (pairs.count - _count_merged_occurrences(pairs, tables))[level]
            rate = rates.openness[context_rows[level]] * parent_probs[level]
            tables[level] = sweep.priors.contexts.draw_tables(customers, rate, rng)

    merged = _count_merged_occurrences(pairs, tables)
    yield _SEATING_STATS.pack(
        sweep.grid.hubs(words.dictionary),
        word=words,
        cell=np.full(len(words), cell),
        hosted=sum_by_word(pairs.context, tables),
        served=sum_by_word(pairs.word, tables * (pairs.parent == 0)),
        merged=sum_by_word(pairs.context, merged),
        repeated=sum_by_word(pairs.context, pairs.count * (sweep.priors.order > 2)),
    )
    if sweep.kept or sweep.priors.order > 2:
        sweep_numbers = np.full(len(tables), sweep.number)
        yield PAIR_TABLES.pack(cell, sweep=sweep_numbers, tables=tables, merged=merged)


def _count_merged_occurrences(pairs: SimpleNamespace, tables: np.ndarray) -> np.ndarray:
    """Count each pair's occurrences that joined an existing table in a longer context."""
    return np.bincount(pairs.parent, pairs.count - tables, len(tables) + 1)[1:].astype(
        np.int64
    )


def _sample_word_tables(
    hub: int, parcels: Iterator[pa.Table], sweep: _SweepParams
) -> Iterator[pa.Table]:
    """Sample root table counts for a hub's words, then their masses and auxiliary variables."""
    messages = pa.concat_tables(parcels)
    rng = sweep.random(2, hub)
    words = WORDS.unpack(messages)
    stats = _SEATING_STATS.unpack(messages)
    priors = sweep.priors
    vocabulary = words.word.dictionary_decode()
    word_rows = lookup_word_indices(stats.word, vocabulary)
    context_tables = words.hosted + sum_by_word(
        to_dictionary_array(vocabulary, word_rows), stats.hosted
    )
    root_customers = words.served + sum_by_word(
        to_dictionary_array(vocabulary, word_rows), stats.served
    )

    rate = np.full(len(root_customers), sweep.root_openness * priors.uniform)
    root_tables = priors.root.draw_tables(root_customers, rate, rng)
    mass = priors.root.draw_masses(root_customers, root_tables, rng)
    openness = priors.contexts.draw_openness(context_tables, rng)
    rates = {"openness": openness[word_rows], "mass": mass[word_rows]}
    rates |= _sample_dirichlet_masses(
        words, stats, word_rows, context_tables, priors, rng
    )
    yield _WORD_RATES.pack(stats.cell, word=stats.word, **rates)
    yield _pack_totals(
        hub, customers=root_customers.sum(), tables=root_tables.sum(), mass=mass.sum()
    )
    yield PAIR_TABLES.among(messages)
    if sweep.kept:
        yield WORD_TABLES.pack(
            hub,
            sweep=np.full(len(root_tables), sweep.number),
            hosted=context_tables,
            served=root_customers,
            tables=root_tables,
            merged=sum_by_word(
                to_dictionary_array(vocabulary, word_rows), stats.merged
            ),
        )


def _sample_dirichlet_masses(
    words: SimpleNamespace,
    stats: SimpleNamespace,
    word_rows: np.ndarray,
    context_tables: np.ndarray,
    priors: Priors,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Sample each restaurant's Dirichlet weights over its cells, singletons and unoccupied tables.

    Each cell then subdivides its own share, which is equivalent to a single draw over all dishes.
    """
    share, vacancy = np.zeros((2, len(word_rows)))
    if priors.order > 2:
        prior = priors.contexts
        sort_order = np.lexsort((stats.cell, word_rows))
        customers = stats.repeated - stats.merged
        share[sort_order] = prior.draw_masses(
            customers[sort_order], stats.hosted[sort_order], rng
        )
        vacant_mass = prior.draw_vacant_mass(context_tables, rng)
        total_mass = vacant_mass + prior.draw_masses(words.hosted, words.hosted, rng)
        total_mass += np.bincount(
            word_rows[sort_order], share[sort_order], len(total_mass)
        )
        share = share / total_mass[word_rows]
        vacancy = (vacant_mass / total_mass)[word_rows]
    return {"share": share, "vacancy": vacancy}

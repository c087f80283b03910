import json
import math
from collections import Counter
from functools import cache
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm import parcels, pitman_yor, word_grid
from tallyhouse.llm.perplexity import score_texts
from tallyhouse.llm.pitman_yor import train_language_model
from tallyhouse.llm.seating import Restaurants, log_stirling
from tests.building import collect_sorted
from tests.llm.texts import (
    ODD_TEXTS,
    ascii_words,
    create_documents_df,
    with_conflicting_columns,
)


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text from a Markov chain in which each word has two likely successors."""
    rng, word_ids = Random(seed), [seed % 40]
    for _ in range(n_words - 1):
        word_ids.append(
            rng.choice(
                [word_ids[-1] * 7 + 1, word_ids[-1] + 3] * 4 + [rng.randrange(40)]
            )
            % 40
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


TRAINING = [
    *ODD_TEXTS,
    *(generate_markov_text(seed, 60) for seed in [*range(30), 0, 0]),
]
UNSEEN = [
    *(generate_markov_text(seed, 60) for seed in range(100, 110)),
    "never w1 seen",
    generate_markov_text(7, 30_000),
]
SETTINGS = {"burn_in": 1, "samples": 2, "bytes_per_cell": 1000}


def extract_context_word_pairs(text: str | None, order: int) -> list[tuple[str, str]]:
    words = [""] * (order - 1) + [*ascii_words(text), ""]
    starts = range(len(words) - order + 1)
    return [("\t".join(words[i : i + order - 1]), words[i + order - 1]) for i in starts]


def parent_context(context: str) -> str | None:
    """Return the context without its first word; ``None`` represents the root."""
    return context.partition("\t")[2] if "\t" in context else None


@pytest.fixture(scope="module", params=[2, 4], ids="order {}".format)
def model(spark, request):
    docs_df = with_conflicting_columns(create_documents_df(spark, TRAINING), "address")
    return train_language_model(docs_df, request.param, **SETTINGS)


def decode_words(words: pa.Array) -> list[str]:
    return [word.decode()[:-1] for word in words.to_pylist()]


def get_table_counts(model) -> list[tuple[Counter, dict]]:
    """Return each sample's table counts per (context, word) pair and root table counts per word."""

    def group_by_address(df):
        messages = df.toArrow()
        return (
            messages.filter(pc.field("address") == address)
            for address in messages["address"].unique()
        )

    samples = [(Counter(), {}) for _ in model.root_tables]
    for group in group_by_address(model.cells):
        repeated = pitman_yor.PAIRS.unpack(group)
        singletons = pitman_yor.SINGLE_PAIRS.unpack(group)
        sampled = pitman_yor.PAIR_TABLES.unpack(group)
        for sweep, (tables, _) in enumerate(samples, start=2):
            tables.update(
                zip(decode_words(singletons.context), decode_words(singletons.word))
            )
            pairs = zip(decode_words(repeated.context), decode_words(repeated.word))
            tables.update(
                dict(zip(pairs, sampled.tables[sampled.sweep == sweep], strict=True))
            )
    for group in group_by_address(model.hubs):
        words = pitman_yor.WORDS.unpack(group)
        sampled = pitman_yor.WORD_TABLES.unpack(group)
        for sweep, (_, root_tables) in enumerate(samples, start=2):
            root_tables.update(
                zip(
                    decode_words(words.word),
                    sampled.tables[sampled.sweep == sweep],
                    strict=True,
                )
            )
    return samples


def sums_by(key_index: int, counts: Counter) -> Counter:
    sums = Counter()
    for pair, count in counts.items():
        sums[pair[key_index]] += count
    return sums


def test_scores_match_mean_predictions_over_gibbs_samples(spark, model):
    order = model.priors.order
    pair_counts = Counter(
        pair for text in TRAINING for pair in extract_context_word_pairs(text, order)
    )
    word_counts = sums_by(1, pair_counts)
    assert (model.priors.tokens, model.priors.words) == (
        word_counts.total(),
        len(word_counts),
    )
    assert model.grid.side >= 3

    def make_predictor(tables: Counter, root_tables: dict):
        customers = Counter(pair_counts)
        for (context, word), count in tables.items():
            customers[parent_context(context), word] += count
        tables = tables + Counter(
            {(None, word): count for word, count in root_tables.items()}
        )
        context_customers = sums_by(0, customers)
        context_tables = sums_by(0, tables)
        assert tables.keys() == customers.keys() and tables <= customers
        assert len(customers) < tables.total() < customers.total()

        @cache
        def predict(context: str | None, word: str) -> float:
            discount = 0.7
            parent_prob = 1 / (len(word_counts) + 1)
            if context is not None:
                discount = 0.8
                parent_prob = predict(parent_context(context), word)
            discounted_count = (
                customers[context, word] - discount * tables[context, word]
            )
            return (
                discounted_count
                + (10 + discount * context_tables[context]) * parent_prob
            ) / (10 + context_customers[context])

        ((top_context, _), _), *_ = pair_counts.most_common()
        assert sum(
            predict(top_context, word) for word in [*word_counts, "unknown"]
        ) == pytest.approx(1)
        return predict

    predict_first, predict_second = (
        make_predictor(*sample) for sample in get_table_counts(model)
    )
    texts = TRAINING + UNSEEN
    rows = collect_sorted(
        score_texts(
            with_conflicting_columns(create_documents_df(spark, texts), "doc", "score"),
            model,
        )
    )
    for doc_id, (text, row) in enumerate(zip(texts, rows, strict=True)):
        pairs, total = extract_context_word_pairs(
            text, order
        ), word_counts.total() + 0.5 * (len(word_counts) + 1)
        base_score = sum(
            math.log10((word_counts[word] + 0.5) / total) for _, word in pairs
        )
        score = sum(
            math.log10((predict_first(*pair) + predict_second(*pair)) / 2)
            for pair in pairs
        )
        n_known = sum(word in word_counts for _, word in pairs)
        expected = (
            doc_id,
            len(pairs),
            n_known,
            base_score,
            score,
            10 ** (-score / len(pairs)),
        )
        assert row == pytest.approx(expected, rel=1e-8)
    assert all(
        score > 0.6 * base_score
        for *_, base_score, score, _ in rows[len(TRAINING) :][:10]
    )


def test_model_is_independent_of_partitioning_and_message_routing(
    spark, model, monkeypatch
):
    monkeypatch.setattr(word_grid, "_FAN_OUT", 2 * model.priors.order - 2)
    monkeypatch.setattr(word_grid, "_CHUNK_BYTES", 900)
    monkeypatch.setattr(parcels, "_BYTES_AT_ONCE", 500)
    docs_df = create_documents_df(spark, TRAINING[::-1]).repartition(3)
    assert get_table_counts(
        train_language_model(docs_df, model.priors.order, **SETTINGS)
    ) == get_table_counts(model)
    assert get_table_counts(model)[0] != get_table_counts(model)[1]


def exact_mean_tables(
    pair_counts: Counter, level: Restaurants, uniform_prob: float
) -> Counter:
    """Compute each pair's expected table count by enumerating all seatings at every level."""
    stirling = np.exp(log_stirling(level.discount, pair_counts.total()))
    discount = level.discount

    def enumerate_seatings(customers: Counter):
        for table_counts in product(
            *(range(1, count + 1) for count in customers.values())
        ):
            tables = Counter(dict(zip(customers, table_counts)))
            weight = math.prod(
                stirling[tables[pair], count] for pair, count in customers.items()
            )
            for context, n_customers in sums_by(0, customers).items():
                new_table_weights = level.strength + discount * np.arange(
                    sums_by(0, tables)[context]
                )
                weight *= (
                    new_table_weights.prod()
                    / (level.strength + np.arange(n_customers)).prod()
                )
            if context is None:
                yield tables, weight * uniform_prob ** tables.total()
                continue
            parent_customers = Counter(
                (parent_context(context), word) for context, word in tables.elements()
            )
            yield from (
                (tables + parent_tables, weight * parent_weight)
                for parent_tables, parent_weight in enumerate_seatings(parent_customers)
            )

    seatings = list(enumerate_seatings(pair_counts))
    means = Counter()
    total = sum(weight for _, weight in seatings)
    for tables, weight in seatings:
        means.update({pair: count * weight / total for pair, count in tables.items()})
    return means


def test_three_level_gibbs_sweeps_converge_to_exact_mean_table_counts():
    texts = ["a a a a a a", "b a a a", "b a"]
    level = Restaurants(0.3, 4.0)
    pair_counts = Counter(
        pair for text in texts for pair in extract_context_word_pairs(text, 3)
    )
    grid = word_grid.Grid(1)
    priors = pitman_yor.Priors(3, level, level, pair_counts.total(), 3)
    (pairs,) = word_grid.count_ngrams(pa.array(texts, pa.binary()), 3)
    packed_pairs = pitman_yor._PAIR_COUNTS.pack(0, **vars(pairs))
    merged_pairs = pa.concat_tables(
        pitman_yor._merge_pair_counts(0, [packed_pairs], grid)
    )
    merged_words = pa.concat_tables(pitman_yor._merge_word_counts(0, [merged_pairs]))

    rng = np.random.default_rng(0)
    state = merged_words[:0]
    totals = {"tables": 3, "mass": 0}
    samples = []
    for iteration in range(1500):
        unassigned_mass = level.draw_vacant_mass(totals["tables"], rng)
        root_params = (
            level.draw_openness(totals["tables"], rng),
            unassigned_mass,
            unassigned_mass + totals["mass"],
        )
        sweep = pitman_yor._SweepParams(iteration, 0, True, priors, grid, *root_params)
        pair_tables = pitman_yor._sample_pair_tables(0, [merged_pairs, state], sweep)
        state = pa.concat_tables(
            pitman_yor._sample_word_tables(0, [merged_words, *pair_tables], sweep)
        )
        totals = json.loads(
            state.filter(pc.field("kind") == "totals")["body"][0].as_py()
        )
        samples.append([*pitman_yor.PAIR_TABLES.unpack(state).tables, totals["tables"]])

    exact_means = exact_mean_tables(pair_counts, level, priors.uniform)
    repeated = pitman_yor.PAIRS.unpack(merged_pairs)
    expected = [
        exact_means[pair]
        for pair in zip(decode_words(repeated.context), decode_words(repeated.word))
    ]
    assert np.mean(samples, axis=0) == pytest.approx(
        [*expected, sums_by(0, exact_means)[None]], rel=0.03
    )


def test_rows_with_duplicate_keys_are_aggregated(spark, model):
    docs_df = create_documents_df(
        spark, ["w1 w8", "w1 w8", "w1 w8", None, ""], [-5, 2**62, 2**62, None, None]
    )
    null_key_row, single_row, merged_row = collect_sorted(score_texts(docs_df, model))
    assert null_key_row[:3] == (None, 2, 2) and single_row[:3] == (-5, 3, 3)
    assert merged_row[1:] == pytest.approx(
        (6, 6, 2 * single_row[3], 2 * single_row[4], single_row[5])
    )


def test_handles_empty_input(spark):
    empty_model = train_language_model(
        create_documents_df(spark, []), burn_in=0, samples=1
    )
    assert collect_sorted(
        score_texts(create_documents_df(spark, ["a b"]), empty_model)
    ) == [(0, 3, 0, 0, 0, 1)]
    assert score_texts(create_documents_df(spark, []), empty_model).isEmpty()


def test_gibbs_steps_converge_to_chinese_restaurant_process_distribution():
    discount = 0.6
    strength = 1.5
    parent_probs = [0.7, 0.1]
    words = [0, 1, 0, 0, 1, 0]
    exact_weights = Counter()

    def enumerate_seatings(tables: list[tuple[int, int]], weight: float) -> None:
        n_customers = sum(size for _, size in tables)
        if n_customers == len(words):
            exact_weights[tuple(np.bincount([word for word, _ in tables]))] += weight
            return
        next_word = words[n_customers]
        enumerate_seatings(
            [*tables, (next_word, 1)],
            weight * (strength + discount * len(tables)) * parent_probs[next_word],
        )
        for i, (word, size) in enumerate(tables):
            if word == next_word:
                enumerate_seatings(
                    [*tables[:i], (word, size + 1), *tables[i + 1 :]],
                    weight * (size - discount),
                )

    enumerate_seatings([], 1.0)
    level = Restaurants(discount, strength)
    rng = np.random.default_rng(0)
    n_chains = 40_000
    tables = np.ones((n_chains, 2), int)
    for _ in range(8):
        rates = np.outer(level.draw_openness(tables.sum(axis=1), rng), parent_probs)
        tables = level.draw_tables(
            np.tile([4, 2], n_chains), rates.ravel(), rng
        ).reshape(-1, 2)
    outcome_counts = Counter(map(tuple, tables))
    for outcome, weight in exact_weights.items():
        assert outcome_counts[outcome] / n_chains == pytest.approx(
            weight / exact_weights.total(), abs=0.01
        )


@pytest.mark.parametrize("discount", [0.3, 0.8])
def test_table_sampling_matches_stirling_weights_for_large_customer_counts(discount):
    stirling = log_stirling(discount, 1500)
    level = Restaurants(discount, 1.0)
    for n_customers, rate in product([257, 1500], [1e-6, 0.5, 10, 300, 1e5]):
        tables = np.arange(n_customers + 1)
        log_weights = stirling[tables, n_customers] + tables * math.log(rate)
        cumulative_weights = np.exp(log_weights - log_weights.max()).cumsum()
        samples = level.draw_tables(
            np.full(20_000, n_customers),
            np.full(20_000, rate),
            np.random.default_rng(1),
        )
        empirical_cdf = np.bincount(samples, minlength=n_customers + 1).cumsum() / len(
            samples
        )
        assert (
            np.abs(empirical_cdf - cumulative_weights / cumulative_weights[-1]).max()
            < 0.04
        ), (n_customers, rate)


def test_message_pack_unpack_round_trip():
    message_type = parcels.MessageType(
        "k", a=parcels.WORD, b=parcels.RISING, c=parcels.REAL, d=parcels.INTEGER
    )
    words = pa.array([b"x ", b" ", b"\xff\x00 ", b"x "]).dictionary_encode()
    numbers = np.array([2**63 - 1, 5, -(2**63), -1])
    packed = message_type.pack(
        np.array([70_000, 3, 70_000, 3]),
        a=words,
        b=numbers,
        c=np.arange(4) / 4,
        d=numbers,
    )
    assert packed["address"].to_pylist() == [3, 70_000]
    unpacked = message_type.unpack(packed)
    order = [1, 3, 0, 2]
    assert unpacked.a.to_pylist() == words.take(order).to_pylist()
    assert unpacked.b.tolist() == unpacked.d.tolist() == numbers[order].tolist()
    assert (unpacked.c * 4).tolist() == order

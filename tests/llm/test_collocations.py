import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import collocations, varints
from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.misra_gries import Summary, required_capacity
from tests.building import collect_sorted
from tests.llm.texts import (
    ODD_TEXTS,
    ascii_words,
    generate_text,
    with_conflicting_columns,
)

COUNTS_SCHEMA = "scope string, phrase string, count long"


def count_all_phrases(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for text, scope in rows:
        for segment in (
            re.split(r"[.,;:!?\x0a-\x0d]", text or "") if scope is not None else []
        ):
            words = ascii_words(segment)
            for size in range(1, max_words + 1):
                starts = range(len(words) - size + 1)
                counts.update((scope, " ".join(words[i : i + size])) for i in starts)
    return counts


def top_phrases(counts: dict, limit: int) -> list[tuple]:
    scored = []
    for (scope, phrase), count in counts.items():
        words = phrase.split(" ")
        splits = (
            (k, counts[scope, " ".join(words[:k])], counts[scope, " ".join(words[k:])])
            for k in range(1, len(words))
        )
        scores = [
            (10**6 * count**2 // (left * right), k, left, right)
            for k, left, right in splits
        ]
        is_subsumed = any(
            other_scope == scope
            and other_phrase != phrase
            and f" {phrase} " in f" {other_phrase} "
            for (other_scope, other_phrase), n in counts.items()
            if 2 * n >= count
        )
        if scores and not is_subsumed:
            score, _, left, right = min(scores)
            scored.append((scope, -score, -count, phrase.encode(), left, right))
    ranks, ranked = Counter(), []
    for scope, score, count, phrase, left, right in sorted(scored):
        ranks[scope] += 1
        ranked.append(
            (scope, ranks[scope], phrase.decode(), -count, left, right, -score)
        )
    return [row for row in ranked if row[1] <= limit]


def corpus() -> list[tuple]:
    rng = Random(1)
    phrases = ["Salt and Pepper", "ha ha ha ha", "été \U0001f48a ￿", "a b c", "x y z w"]
    separators = [" "] * 20 + [
        "\t",
        "  ",
        ". ",
        " ,",
        "\r\n",
        "\v",
        "\f",
        "?!",
        ";",
        ":",
    ]
    words = [
        *phrases,
        *generate_text(1, 40, "ka lo mi").split(),
        *generate_text(2, 300).split(),
    ]
    weights = [1 / rank for rank in range(5, len(words) + 5)]
    texts = [
        "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, weights, k=size)
        )
        for size in rng.choices([1, 2, 30, 200], k=150)
    ]
    unpunctuated = " ".join(rng.choices(words, weights, k=3000))
    rows = [
        (text, rng.choice(["en", "en", "", None])) for text in [*texts, *ODD_TEXTS * 5]
    ]
    return [
        *rows,
        *rows[:10],
        (unpunctuated, "en"),
        (" " * 9000 + "." * 9000, "en"),
        ("one", "rare"),
    ]


@pytest.mark.parametrize(
    "max_words, sizes", [(3, {}), (4, {"block_bytes": 700, "partition_mass": 5000})]
)
def test_phrase_counts_and_ranks_match_reference(spark, max_words, sizes):
    rows = corpus()
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string"), "scope", "block"
    )
    frequent = collocations.find_frequent_phrases(
        docs, col("lang"), 4, max_words, **sizes
    )
    counts = {key: n for key, n in count_all_phrases(rows, max_words).items() if n >= 4}
    assert collect_sorted(frequent.counts) == sorted(
        (*key, n) for key, n in counts.items()
    )
    word_counts = Counter(scope for scope, _ in count_all_phrases(rows, 1).elements())
    assert dict(frequent.sizes.collect()) == word_counts

    top_df = collocations.top_collocations(frequent, 60)
    columns = "scope", "rank", "phrase", "count", "left", "right", "score"
    assert collect_sorted(top_df, *columns) == top_phrases(counts, 60)


@pytest.mark.parametrize(
    "rows", [[], [(None, "en"), (" . ", "en")], [("too rare", "en")]]
)
def test_corpus_without_frequent_phrases_returns_no_rows(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    frequent = collocations.find_frequent_phrases(docs, col("lang"), 2)
    assert collocations.top_collocations(frequent, 10).collect() == []


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    big = 10**15
    counts = {"a": 3 * big + 1, "b": 3 * big, "a b": 3 * big - 1}
    counts |= {
        "x": 4 * big,
        "y": big,
        "z": 2 * big,
        "x y": 200,
        "y z": 100,
        "x y z": 10,
    }
    counts |= {"p": 40, "q": 40, "r": 40, "p q": 20, "q r": 21, "p q r": 10}
    df = spark.createDataFrame(
        [("en", *pair) for pair in counts.items()], COUNTS_SCHEMA
    )
    assert collect_sorted(
        collocations.score_phrases(df), "phrase", "score", "left", "right"
    ) == [
        ("a b", 999_999, 3 * big + 1, 3 * big),
        ("p q r", 119_047, 40, 21),
        ("q r", 275_625, 40, 40),
        ("x y", 0, 4 * big, big),
        ("x y z", 0, 4 * big, 100),
        ("y z", 0, big, 2 * big),
    ]


@given(
    st.lists(st.lists(st.integers(0, 30)), min_size=1), st.integers(1, 8), st.randoms()
)
def test_frequent_keys_are_retained_in_any_merge_order(streams, threshold, rng):
    counts = Counter(key for stream in streams for key in stream)
    capacity = required_capacity(counts.total(), threshold)
    summaries = [Summary.of(np.array(stream, np.int64)) for stream in [[], *streams]]
    while len(summaries) > 1:
        rng.shuffle(summaries)
        summaries.append(summaries.pop().merge(summaries.pop(), capacity))
    (summary,) = summaries
    estimates = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(estimates) <= capacity and summary.error <= counts.total() / (
        capacity + 1
    )
    assert all(
        0 <= n - estimates.get(key, 0) <= summary.error for key, n in counts.items()
    )
    assert {key for key, n in counts.items() if n >= threshold} <= set(
        summary.survivors(threshold)
    )


@given(
    st.lists(st.lists(st.integers(0, 2**55) | st.sampled_from([0, 127, 128, 2**14])))
)
def test_varint_packing_round_trips(lists):
    offsets = lengths_to_offsets(list(map(len, lists)))
    for pack, unpack, order_fn in [
        (varints.pack, varints.unpack, list),
        (varints.pack_ascending, varints.unpack_ascending, sorted),
    ]:
        values = np.array(
            [value for sublist in lists for value in order_fn(sublist)], np.int64
        )
        unpacked = unpack(pack(values, offsets))
        assert [array.tolist() for array in unpacked] == [
            values.tolist(),
            offsets.tolist(),
        ]

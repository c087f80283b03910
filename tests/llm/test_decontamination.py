import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.decontamination import LeakSearchConfig, find_leaks
from tallyhouse.llm.wand import BlockMaxIndex
from tests.building import collect_sorted
from tests.llm.texts import (
    ODD_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

QUESTIONS = [
    generate_text(seed, n_words) for seed, n_words in enumerate([12, 20, 45, 150])
]
ANSWERS = ["Paris", generate_text(50, 6), generate_text(51, 20), None]


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


def collect_leaks(df) -> list[list]:
    return [row.leaks for row in df.orderBy("doc_id").select("leaks").collect()]


@pytest.mark.parametrize(
    ("entries", "threshold"), [(1, 0.1), (37, 0.5), (900, 0.3), (900, 1.2)]
)
def test_wand_matches_exhaustive_scoring(entries, threshold):
    rng = np.random.default_rng(entries)
    present = rng.random((60, entries)) < 0.9 / np.arange(1, 61)[:, None]
    present[-1, -1] = True
    impacts = present * rng.integers(1, 64, present.shape) / 128
    index = BlockMaxIndex(*impacts.nonzero(), impacts[present])
    queries = rng.integers(0, 61, (300, 14))
    queries[0] = index.no_term

    scores = np.array(
        [impacts[list(set(terms) - {60})].sum(axis=0) for terms in queries]
    )
    expected = [(*idx, scores[tuple(idx)]) for idx in np.argwhere(scores >= threshold)]
    assert expected and sorted(zip(*index.search(queries, threshold))) == expected


def test_block_max_bounds_prune_more_than_posting_list_bounds(monkeypatch):
    entry_ids = np.tile(np.arange(4000), 2)
    index = BlockMaxIndex(
        np.repeat([0, 1], 4000), entry_ids, np.where(entry_ids == 3000, 0.5, 0.125)
    )
    calls, original = [], index._pass_pivots
    monkeypatch.setattr(
        index, "_pass_pivots", lambda *args: calls.append(1) or original(*args)
    )
    assert [column.tolist() for column in index.search(np.array([[0, 1]]), 0.9)] == [
        [0],
        [3000],
        [1],
    ]
    assert len(calls) < 1100


@pytest.mark.parametrize("index_words", [10**6, 130], ids=["one index", "two indexes"])
def test_finds_leaks_at_any_offset_without_flagging_clean_texts(spark, index_words):
    texts, expected = [], []
    for offset in range(0, 130, 3):
        item_id = offset % len(QUESTIONS)
        texts += [
            f"{generate_text(900 + offset, offset)} {QUESTIONS[item_id]} {generate_text(800, offset % 7)}"
        ]
        texts += [generate_text(500 + offset, 200)]
        expected += [[item_id], []]
    benchmark_df = create_benchmark_df(spark, list(zip(range(4), QUESTIONS, ANSWERS)))
    actual = collect_leaks(
        find_leaks(
            create_documents_df(spark, texts),
            benchmark_df,
            LeakSearchConfig(index_words=index_words),
        )
    )
    assert [[leak.item_id for leak in leaks] for leaks in actual] == expected
    assert {leak[1:4] for leaks in actual for leak in leaks} == {(1, 1, 1)}


def test_questions_and_answers_are_verified_separately(spark):
    shuffled = Random(1).sample(QUESTIONS[1].split() + ANSWERS[1].split(), 26)
    quoted = f"{QUESTIONS[0].upper().replace(' ', ', ')}?\nAnswer: paris"
    texts = [
        f"Ünï: {quoted}.",
        f"{QUESTIONS[0]} is short and lacks its answer",
        f"{QUESTIONS[2]} is long and lacks it too",
        " ".join(shuffled),
        QUESTIONS[3],
    ]
    benchmark_df = create_benchmark_df(spark, list(zip(range(4), QUESTIONS, ANSWERS)))
    rows = (
        find_leaks(create_documents_df(spark, texts), benchmark_df, answer="answer")
        .orderBy("doc_id")
        .collect()
    )
    leaks, questions_only = (
        [[(match.item_id, *match[2:4]) for match in row[column]] for row in rows]
        for column in ("leaks", "questions_only")
    )
    assert leaks == [[(0, 1, 1)], [], [], [], [(3, 1, None)]]
    assert questions_only == [[], [(0, 1, 0)], [(2, 1, 0)], [], []]
    assert texts[0][rows[0].leaks[0].start : rows[0].leaks[0].end] == quoted


def find_leaks_brute_force(
    texts: list[list[str]], items: list[list[str]]
) -> list[list[int]]:
    """Score every passage against every benchmark item chunk, then verify by trigram overlap."""
    chunks = [
        (
            item_id,
            [
                word
                for i, word in enumerate(item)
                if i * n_chunks // len(item) == chunk_idx
            ],
        )
        for item_id, item in enumerate(items)
        for n_chunks in [math.ceil(len(item) / 32)]
        for chunk_idx in range(n_chunks)
    ]
    doc_freq = Counter(word for _, chunk in chunks for word in set(chunk))
    mean_length = np.mean([len(chunk) for _, chunk in chunks])

    def bm25(chunk: list[str], query: list[str]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(chunk) / mean_length)
        return sum(
            math.log((len(chunks) + 1) / (doc_freq[word] + 0.5))
            * count
            / (count + length_norm)
            for word, count in Counter(chunk).items()
            if word in query
        )

    def trigram_overlap(words: list[str], window: list[str]) -> float:
        trigrams = [window[i : i + 3] for i in range(len(window))]
        starts = [i for i in range(len(words) - 2) if words[i : i + 3] in trigrams]
        return len({i + offset for i in starts for offset in range(3)}) / len(words)

    def is_verified(item: list[str], text: list[str], start: int) -> bool:
        window = text[max(start - len(item), 0) : start + 96 + len(item)]
        question_len = math.ceil(len(item) * 2 / 3)
        return (
            min(
                trigram_overlap(item[:question_len], window),
                trigram_overlap(item[question_len:], window),
            )
            >= 0.5
        )

    return [
        sorted(
            {
                item_id
                for start in range(0, max(len(text) - 32, 1), 64)
                for item_id, chunk in chunks
                if bm25(chunk, text[start : start + 96]) >= 0.6 * bm25(chunk, chunk)
                and is_verified(items[item_id], text, start)
            }
        )
        for text in texts
    ]


def test_edited_quote_detection_matches_brute_force(spark):
    rng = Random(2)
    instruction = generate_text(7, 16).split()
    items = [
        instruction * (n % 2) + generate_text(100 + n, 10 + 5 * n).split()
        for n in range(16)
    ]
    texts = []
    for doc_id in range(160):
        edit_rate, item = rng.choice([0, 0.1, 0.2, 0.3, 0.4]), rng.choice(items)
        quote = [word if rng.random() >= edit_rate else "edited" for word in item]
        quote = quote[: rng.choice([len(quote), len(quote), 16, len(quote) * 3 // 4])]
        prefix = generate_text(doc_id + 1000, doc_id)
        suffix = generate_text(-1, doc_id % 50)
        texts.append([*prefix.split(), *quote, *suffix.split()])
    rows = [(item_id, " ".join(item), None) for item_id, item in enumerate(items)]
    result_df = find_leaks(
        create_documents_df(spark, list(map(" ".join, texts))),
        create_benchmark_df(spark, rows),
    )
    expected = find_leaks_brute_force(texts, items)
    assert [
        [leak.item_id for leak in leaks] for leaks in collect_leaks(result_df)
    ] == expected
    assert 30 < sum(map(bool, expected)) < 130


def test_score_is_bm25_normalized_by_item_self_score(spark):
    items = [generate_text(seed, 20 + seed, "ka lo mi").split() for seed in range(8)]
    quoted = items[3][:8] + ["other"] + items[3][11:]
    mean_length = np.mean(list(map(len, items)))
    weights = {}
    for word, count in Counter(items[3]).items():
        doc_freq = sum(word in item for item in items)
        idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        weights[word] = (
            idf * count / (count + 1.2 * (0.25 + 0.75 * len(items[3]) / mean_length))
        )
    expected = sum(weights[word] for word in weights if word in quoted) / sum(
        weights.values()
    )

    rows = [(item_id, " ".join(words), None) for item_id, words in enumerate(items)]
    [[leak]] = collect_leaks(
        find_leaks(
            create_documents_df(spark, [" ".join(quoted)]),
            create_benchmark_df(spark, rows),
        )
    )
    assert expected < 1 and (leak.item_id, leak.score) == (
        3,
        pytest.approx(expected, abs=1e-6),
    )


def test_handles_edge_case_texts_and_items(spark):
    long_text = f"{generate_text(77, 100_000)} {QUESTIONS[1]}"
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*ODD_TEXTS, long_text, long_text]), "leaks", "more"
    )
    rows = [(item_id, QUESTIONS[1], None) for item_id in (5, 5, 2, None)] + [
        (7, None, None),
        (8, "?", None),
    ]
    result_df = find_leaks(
        docs_df,
        with_conflicting_columns(create_benchmark_df(spark, rows), "question", "item"),
    )
    assert result_df.columns == [
        *docs_df.drop("leaks").columns,
        "leaks",
        "questions_only",
    ]
    item_ids = [row[1] for row in collect_sorted(result_df, "doc_id", "leaks.item_id")]
    assert item_ids == [[]] * len(ODD_TEXTS) + [[None, 2, 5]] * 2


def test_handles_empty_documents_or_benchmark_table(spark):
    assert collect_leaks(
        find_leaks(create_documents_df(spark, ["kalo"]), create_benchmark_df(spark, []))
    ) == [[]]
    assert find_leaks(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "kalo", None)])
    ).isEmpty()

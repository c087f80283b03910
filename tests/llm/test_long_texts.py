"""Test that very long texts are processed in windows with bounded memory and unchanged results."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import (
    batches,
    decontamination,
    language,
    pieces,
    simhash,
    toxicity,
    word_grid,
)
from tallyhouse.llm.settings import load_tokenizer
from tests.llm.texts import ODD_TEXTS, generate_text

ITEM = generate_text(1234, 40)
MIXED_TEXT = f"{' '.join(ODD_TEXTS[1:])} {generate_text(1, 900)} ¿{ITEM}? {' ' * 300}{generate_text(2, 500)}!"


@pytest.fixture(scope="module")
def steps(spark):
    """Map each operator name to a function that returns comparable output for a batch of texts."""
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    tokenized_items = decontamination._tokenize_items(
        benchmark_df, "item_id", "text", None
    )
    (index,) = decontamination._build_indexes(
        tokenized_items, decontamination.LeakSearchConfig()
    )
    tokenizer = load_tokenizer()

    def extract_ngram_features(texts):
        matrix = language.NgramPresenceMatrix(texts, 4)
        return (
            sorted(matrix.grams),
            dict(zip(matrix.grams, matrix.repeats)),
            list(matrix.has_letter),
        )

    def count_trigrams(texts):
        counts = Counter()
        for pairs in word_grid.count_ngrams(texts, 3):
            key_columns = (
                words.dictionary_decode().to_pylist()
                for words in (pairs.context, pairs.word)
            )
            counts.update(dict(zip(zip(*key_columns), pairs.count)))
        return counts

    def round_trip(texts):
        ids, scores, _ = tokenizer.encode(texts)
        return (
            ids,
            np.round(scores, 3).tolist(),
            texts[0].as_buffer() == tokenizer.spell(ids)[0],
        )

    return {
        "toxicity": lambda texts: list(
            map(list, vars(toxicity.Bags.of(texts)).values())
        ),
        "language": extract_ngram_features,
        "simhash": lambda texts: simhash._compute_fingerprints(texts, 4)[0].tolist(),
        "leaks": index.matches,
        "pieces": round_trip,
        "language model": count_trigrams,
    }


@pytest.mark.parametrize(
    "text", [MIXED_TEXT, f"two{' ' * 500}words", " " * 500], ids=len
)
def test_windowing_does_not_change_results(steps, monkeypatch, text):
    texts = pa.array([text], pa.binary())
    expected = {name: step(texts) for name, step in steps.items()}
    monkeypatch.setattr(batches, "WINDOW_BYTES", 37)
    monkeypatch.setattr(pieces, "_CHUNK_BYTES", 37)
    assert (
        batches.is_long_text(texts)
        and b"".join(batches.windows(texts)).decode() == text
    )
    assert {name: step(texts) for name, step in steps.items()} == expected


def test_text_without_spaces_is_split_on_character_boundaries(steps, monkeypatch):
    texts = pa.array(["表意文字とかな\U0001f48aé" * 40], pa.binary())
    expected = steps["language"](texts)
    monkeypatch.setattr(batches, "WINDOW_BYTES", 37)
    assert max(len(window.decode()) for window in batches.windows(texts)) < 30
    assert steps["language"](texts) == expected


@pytest.mark.parametrize(
    "name", ["toxicity", "language", "leaks", "pieces", "language model"]
)
def test_windowing_bounds_peak_memory(steps, monkeypatch, name):
    monkeypatch.setattr(batches, "WINDOW_BYTES", 1 << 16)
    monkeypatch.setattr(pieces, "_CHUNK_BYTES", 1 << 16)
    texts = pa.array([f"{generate_text(1, 1000)}\n" * 550 + ITEM], pa.binary())
    tracemalloc.start()
    steps[name](texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 50 * batches.WINDOW_BYTES and peak_bytes < 8 * texts.nbytes

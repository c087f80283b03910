import os
import tracemalloc
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import settings, token_counts
from tests.building import collect_sorted
from tests.llm.texts import (
    ODD_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    *ODD_TEXTS,
    " ",
    "▁",
    "  a   b ▁ ▁c" + " " * 40,
    "<s> </s> <unk> <0x41> <|endoftext|> <|EndOfText|>",
    "if (x) {\r\n\treturn 1;\r\n});\r\r\r",
    "=" * 5000 + "a" * 5000,
    "The international community's 1,234 responsibilities weren't met.",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=settings.tokenizer_path())


@pytest.fixture(scope="module")
def counter():
    return token_counts.load_counter(settings.tokenizer_path())


def random_piece_concatenations(processor, count: int) -> list[str]:
    """Concatenate random vocabulary pieces to exercise competing merges at piece boundaries."""
    rng = Random(1)
    id_sequences = (
        rng.choices(range(259, len(processor)), k=rng.randint(1, 30))
        for _ in range(count)
    )
    return [
        "".join(processor.id_to_piece(ids)).replace("▁", " ") for ids in id_sequences
    ]


@pytest.mark.parametrize("window_bytes", [97, token_counts.WINDOW_BYTES])
def test_counts_match_sentencepiece_regardless_of_window_size(
    spark, library, window_bytes
):
    counter = token_counts.SentencePieceCounter(settings.tokenizer_path(), window_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        *random_piece_concatenations(library, 1000),
        generate_text(1, 5000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "n_tokens", "N_WHOLE_TOKENS"
    )
    counts_df = token_counts.count_tokens(docs_df, counter)
    expected = [len(library.encode(text or "")) for text in texts]
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))
    assert counts_df.columns == [*docs_df.columns[:-2], "n_tokens", "n_whole_tokens"]


def test_whole_tokens_are_pieces_that_encode_to_one_token(counter, library):
    whole_tokens = {token.decode() for token in counter.whole_tokens.to_pylist()}
    pieces = [
        piece.replace("▁", " ") for piece in library.id_to_piece([*range(259, 32000)])
    ]
    # A newline never merges, so it and the implicit leading space always account for two tokens.
    assert whole_tokens == {
        piece for piece in pieces if len(library.encode(f"\n{piece}")) == 3
    }


def test_merge_skips_whole_tokens_and_duplicate_segments(counter, monkeypatch):
    merge_inputs, original_merge = [], counter._merge
    monkeypatch.setattr(
        counter,
        "_merge",
        lambda segments: merge_inputs.extend(segments) or original_merge(segments),
    )
    n_tokens, n_whole_tokens = counter.count(
        pa.array([b" the kalomine of the kalomine."])
    )
    assert merge_inputs == [b" kalomine"] and n_whole_tokens[0] == 4 < n_tokens[0]


def test_long_text_uses_bounded_memory(counter, library):
    line = f"{generate_text(2, 1000)}\n"
    text = pa.array([f" {line * 8000}".encode()])
    tracemalloc.start()
    n_tokens, _ = counter.count(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    one_line_tokens, two_line_tokens = (
        len(library.encode(line * repeats)) for repeats in (1, 2)
    )
    assert n_tokens[0] == one_line_tokens + 7999 * (two_line_tokens - one_line_tokens)
    assert text.nbytes > 45e6 and peak_bytes < 100e6


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_hugging_face(spark, library, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*EDGE_CASE_TEXTS, *random_piece_concatenations(library, 300)]
    counts_df = token_counts.count_tokens(
        create_documents_df(spark, texts), token_counts.load_counter(path)
    )
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    actual = collect_sorted(counts_df, "doc_id", "n_tokens", "n_whole_tokens")
    assert [row[1] for row in actual] == list(map(len, encodings))
    assert actual[len(EDGE_CASE_TEXTS) - 1][2] >= 10


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_hugging_face_with_small_windows(library, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    windowed_counter = token_counts.HuggingFaceCounter(path, 40)
    reference = Tokenizer.from_file(path)
    parts = [
        text[:6000]
        for text in (*EDGE_CASE_TEXTS, *random_piece_concatenations(library, 200))
        if text
    ]
    texts = [*parts, " ".join(parts), "\n".join(parts), generate_text(3, 2000)]
    expected = [len(reference.encode(text, add_special_tokens=False)) for text in texts]
    assert windowed_counter.count(pa.array(texts))[0].tolist() == expected
    assert max(map(len, windowed_counter._windows(texts[-1]))) < 100


def test_invalid_bytes_count_as_replacement_characters(spark, counter, library):
    # Synthetic text containing an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert token_counts.count_tokens(docs_df, counter).first().n_tokens == len(
        library.encode("a�b")
    )
    assert (
        token_counts.count_tokens(create_documents_df(spark, []), counter).collect()
        == []
    )


def test_rejects_model_that_normalises_whitespace(library, tmp_path):
    # This protobuf field makes the model collapse runs of spaces.
    (tmp_path / "other.model").write_bytes(
        library.serialized_model_proto() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="rewrites"):
        token_counts.load_counter(str(tmp_path / "other.model"))

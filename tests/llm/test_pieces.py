import os
import struct
import tracemalloc
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import pieces
from tallyhouse.llm.settings import TOKENIZER_FILE, load_tokenizer
from tests.building import collect_sorted
from tests.llm.texts import (
    ODD_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def best_segmentation_score(text: str, scores: dict[str, float]) -> float:
    normalised = pieces.MARKER + text.replace(" ", pieces.MARKER)
    fallback_score = min(scores.values()) - 10
    best_scores = [0.0]
    for end in range(1, len(normalised) + 1):
        candidates = [
            best_scores[i] + scores[normalised[i:end]]
            for i in range(end)
            if normalised[i:end] in scores
        ]
        best_scores.append(max([*candidates, best_scores[-1] + fallback_score]))
    return best_scores[-1] if text else 0.0


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.binary(max_size=6))
def test_trie_matches_all_keys_at_all_offsets(keys, suffix):
    ids = {key: key_id for key_id, key in enumerate(keys)}
    data = b"".join(keys) + suffix
    starts = np.arange(len(data))
    actual = pieces.DoubleArrayTrie(ids).matches(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    expected = [
        [start, start + len(key), ids[key]]
        for start in starts
        for key in keys
        if data[start:].startswith(key)
    ]
    assert sorted(actual.T.tolist()) == sorted(expected)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé\u2581", min_size=1, max_size=4), st.floats(-20, -1), min_size=1
    ),
    st.lists(st.text("abé 語", max_size=14), min_size=1, max_size=5),
)
def test_encoding_maximises_score_and_round_trips(scores, texts):
    vocab_entries = {
        piece: (256 + n, score) for n, (piece, score) in enumerate(scores.items())
    }
    small_tokenizer = pieces.Tokenizer(pieces.Vocabulary(vocab_entries, range(256)))
    ids, totals, _ = small_tokenizer.encode(pa.array(texts, pa.binary()))
    assert totals.tolist() == pytest.approx(
        [best_segmentation_score(text, scores) for text in texts]
    )
    assert small_tokenizer.decode(ids) == [texts]

    lead_byte_scores = dict.fromkeys(
        [*range(0x80), *range(0xC0, 0x100)], min(scores.values()) - 10
    )
    score_by_id = lead_byte_scores | dict(vocab_entries.values())
    assert [
        sum(score_by_id.get(i, 0) for i in row) for row in ids.to_pylist()
    ] == pytest.approx(totals)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé\u2581", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    # The lone UTF-8 continuation byte is synthetic test data.
    st.lists(
        st.lists(st.sampled_from([*map(str.encode, "abé 語"), b"\xa9"])).map(b"".join)
    ),
    st.integers(1, 5),
)
def test_chunked_search_matches_unchunked_including_ties(scores, texts, run_bytes):
    vocab_entries = {
        piece: (256 + n, score) for n, (piece, score) in enumerate(scores.items())
    }
    small_tokenizer = pieces.Tokenizer(pieces.Vocabulary(vocab_entries, range(256)))
    concatenated = "".join(scores).replace(pieces.MARKER, " ").encode()
    texts = pa.array([*texts, None, concatenated * 2, b""], pa.binary())
    expected = small_tokenizer.encode(texts)
    with patch.object(pieces, "_RUN_BYTES", run_bytes):
        assert [array.tolist() for array in small_tokenizer.encode(texts)] == [
            array.tolist() for array in expected
        ]


def test_long_unbroken_run_uses_bounded_memory(tokenizer):
    text = b"=" * 150_000
    tracemalloc.start()
    ids, _, _ = tokenizer.encode(pa.array([text]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokenizer.spell(ids) == [text] and peak_bytes < 40e6


def unigram_model_file(vocabulary: pieces.Vocabulary) -> bytes:
    """Serialise the vocabulary to protobuf as a SentencePiece unigram model with byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal, unknown, control, byte = 1, 2, 3, 6
    entries = [
        encode_piece("<unk>", 0, unknown),
        encode_piece("<s>", 0, control),
        encode_piece("</s>", 0, control),
    ]
    entries += [encode_piece(f"<0x{value:02X}>", 0, byte) for value in range(256)]
    entries += [
        encode_piece(text, score, normal)
        for text, (_, score) in vocabulary.pieces.items()
    ]
    byte_fallback = b"\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return b"".join(
        [*entries, encode_field(2, byte_fallback), encode_field(3, preserve_whitespace)]
    )


def test_token_ids_match_sentencepiece_for_unigram_model(tmp_path, tokenizer):
    vocabulary = pieces.read_vocabulary(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(unigram_model_file(vocabulary))
    texts = [
        "The quick brown fox,   naïvely,\njumps. ",
        " Straße\U0001f9a9 und 42 Käse",
        generate_text(1, 200),
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    for tokenizer_under_test in (tokenizer, load_tokenizer(str(path))):
        assert (
            tokenizer_under_test.encode(pa.array(texts, pa.binary()))[0].to_pylist()
            == expected
        )


def test_edge_case_and_long_texts_round_trip(spark, tokenizer):
    texts = [
        *ODD_TEXTS,
        "  two spaces  ",
        "<s> <0x41>",
        "a" * 50_000,
        generate_text(1, 250_000),
        "one",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "ids", "decoded"
    )
    actual = (
        pieces.decode(pieces.encode(docs_df, tokenizer), tokenizer)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in actual] == texts
    assert [(row.ids, row.log_score) for row in actual[:2]] == [(None, 0), ([], 0)]
    assert actual[3].ids == actual[-1].ids and len(actual[3].ids) == 1
    assert [row.n_byte_ids for row in actual] == [
        sum(3 <= i < 259 for i in row.ids or []) for row in actual
    ]


def test_round_trip_verification_fails_only_for_invalid_utf8(spark, tokenizer):
    rows = list(enumerate([None, b"", " é\u2581".encode(), b"\xa9a\xff"]))
    result_df = pieces.encode_and_verify(
        spark.createDataFrame(rows, "n int, text binary"), tokenizer
    )
    assert collect_sorted(result_df, "n", "round_trip") == list(
        enumerate([True, True, True, False])
    )


def test_decode_handles_special_and_invalid_ids(spark, tokenizer):
    letter_id = 3 + ord("A")
    invalid_byte_id = 3 + 0xFF
    rows = [
        (0, [1, letter_id, 2]),
        (1, [letter_id, 0, None, -1, 10**6]),
        (2, [invalid_byte_id]),
    ]
    decoded_df = pieces.decode(
        spark.createDataFrame(rows, "n int, ids array<int>"), tokenizer
    )
    assert collect_sorted(decoded_df, "n", "decoded") == [
        (0, "A"),
        (1, "A" + pieces.UNKNOWN_TEXT * 4),
        (2, "\ufffd"),
    ]


def test_encode_and_decode_handle_empty_input(spark, tokenizer):
    assert pieces.decode(
        pieces.encode(create_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()

"""Exact token counts that match the tokenizer's own library but skip merging for most of the text.

Text is split into pre-tokens, and merges never cross their boundaries. When a tokenizer is loaded,
each vocabulary entry is encoded on its own, which confirms that most encode to a single token. A
pre-token that matches one of these whole tokens counts as one. Only the remaining pre-tokens are
merged, and each distinct one only once per window of text.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    replace,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import binary_array, to_byte_buffers, lengths_to_offsets
from tallyhouse.llm.batches import add_computed_columns
from tallyhouse.llm.pieces import MARKER, SplitPoints

# Pre-tokens repeat, so a larger window has fewer distinct ones to merge per byte.
WINDOW_BYTES = 1 << 22

# The ``tokenizers`` library uses on the order of a hundred bytes of memory per input character.
_WINDOW_CHARACTERS = 1 << 17
_WORD_SEPARATOR_PATTERN = re.compile(r"(?<=\S)[ \n](?=\S)")
# Characters of context on each side used to validate a candidate split point.
_SPLIT_CONTEXT_CHARS = 256

# Appending this protobuf field to a serialised SentencePiece model disables its dummy prefix.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


class TokenCounter(Protocol):
    def prepare(self, text: Column) -> Column:
        """Convert a valid, non-null text column to the input format that ``count`` expects."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return two rows of per-text counts: total tokens, and tokens that needed no merging."""


class SentencePieceCounter:
    """Token counter for SentencePiece models with byte fallback and no character normalisation.

    These models have no pre-tokenizer. Text is instead split between any two bytes that are never
    adjacent in a vocabulary piece, since no merge can cross such a boundary.
    """

    def __init__(self, path: str, window_bytes: int = WINDOW_BYTES):
        model = SentencePieceProcessor(model_file=path)
        self._prefix = _detect_dummy_prefix(model, path)
        self._window_bytes = window_bytes
        self._merger = SentencePieceProcessor(
            model_proto=model.serialized_model_proto() + _NO_LEADING_SPACE
        )
        special_token_checks = (model.is_byte, model.is_control, model.is_unknown)
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        ]
        vocab = [
            piece.replace(MARKER, " ").encode() for piece in model.id_to_piece(ids)
        ]
        self.whole_tokens = pa.array(vocab, pa.large_binary()).filter(
            self._merge(vocab) == 1
        )
        self._breaks = SplitPoints(vocab)

    def prepare(self, text: Column) -> Column:
        normalised = concat(lit(self._prefix), replace(text, lit(MARKER), lit(" ")))
        return when(text != "", normalised).cast("binary")

    def count(self, texts: pa.Array) -> np.ndarray:
        data, text_offsets = to_byte_buffers(texts)
        totals = np.zeros((2, len(texts)), np.int64)
        for split_offsets in self._breaks.windows(
            data, text_offsets, self._window_bytes
        ):
            pre_tokens = binary_array(data, split_offsets).dictionary_encode()
            is_whole = pc.is_in(pre_tokens.dictionary, self.whole_tokens).to_numpy(
                False
            )
            token_counts = np.ones(len(is_whole), np.int64)
            token_counts[~is_whole] = self._merge(
                pre_tokens.dictionary.filter(~is_whole).to_pylist()
            )
            dict_indices, text_starts = pre_tokens.indices.to_numpy(), np.searchsorted(
                split_offsets[:-1], text_offsets
            )
            totals += [
                np.diff(lengths_to_offsets(counts.take(dict_indices))[text_starts])
                for counts in (token_counts, is_whole)
            ]
        return totals

    def _merge(self, pre_tokens: list[bytes]) -> np.ndarray:
        encoded = self._merger.encode(pre_tokens, num_threads=1) if pre_tokens else []
        return np.fromiter(map(len, encoded), np.int64, len(encoded))


def _detect_dummy_prefix(model: SentencePieceProcessor, path: str) -> str:
    """Return the prefix that the model prepends to a text, verifying that it changes nothing else."""
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{path} has no byte fallback")
    code_points = (
        code_point
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    probe = "".join(map(chr, code_points)).replace(MARKER, "  ")
    normalised = model.normalize(probe).replace(MARKER, " ")
    if not normalised.endswith(probe):
        raise ValueError(f"{path} rewrites characters or spaces before it merges them")
    return normalised.removesuffix(probe)


class HuggingFaceCounter:
    """Token counter for a Hugging Face ``tokenizers`` file, using the file's own pre-tokenizer.

    Long texts are split into windows at word boundaries where the library confirms that splitting
    does not change the tokens. A window containing an added token falls back to full encoding.
    """

    def __init__(self, path: str, window_characters: int = _WINDOW_CHARACTERS):
        self._window_characters = window_characters
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = {
            form for token in added_tokens for form in self._forms(token.content)
        }
        tokenize = self._tokenizer.model.tokenize
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocab = (entry.removesuffix(suffix) for entry in vocab)
        self.whole_tokens = frozenset(
            entry for entry in vocab if len(tokenize(entry)) == 1
        )

    def prepare(self, text: Column) -> Column:
        return text

    def count(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros((2, len(texts)), np.int64)
        count_cache = {}
        for row, text in enumerate(texts.to_pylist()):
            for window in self._windows(text):
                totals[:, row] += self._count_window(window, count_cache)
                if len(count_cache) > self._window_characters:
                    count_cache.clear()
        return totals

    def _count_window(self, text: str, count_cache: dict[str, int]) -> tuple[int, int]:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokenize = self._tokenizer.model.tokenize
        forms = self._forms(text)
        if pre_tokenizer is None or any(
            added_token in form for added_token in self._added for form in forms
        ):
            return len(self._ids(text)), 0
        pre_token_counts = Counter(
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(forms[-1])
        )
        to_merge = pre_token_counts.keys() - self.whole_tokens.intersection(
            pre_token_counts
        )
        count_cache.update(
            {
                pre_token: len(tokenize(pre_token))
                for pre_token in to_merge
                if pre_token not in count_cache
            }
        )
        whole_count = pre_token_counts.total() - sum(
            pre_token_counts[pre_token] for pre_token in to_merge
        )
        return (
            whole_count
            + sum(
                pre_token_counts[pre_token] * count_cache[pre_token]
                for pre_token in to_merge
            ),
            whole_count,
        )

    def _windows(self, text: str) -> Iterator[str]:
        start, target_end = 0, self._window_characters
        while separator := _WORD_SEPARATOR_PATTERN.search(text, target_end):
            split = separator.start()
            left = text[max(start, split - _SPLIT_CONTEXT_CHARS) : split]
            right = text[split : split + _SPLIT_CONTEXT_CHARS]
            if self._ids(left) + self._ids(right) == self._ids(left + right):
                yield text[start:split]
                start = split
            target_end = split + self._window_characters
        yield text[start:]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forms(self, text: str) -> list[str]:
        normaliser = self._tokenizer.normalizer
        return [text] if normaliser is None else [text, normaliser.normalize_str(text)]


def load_counter(path: str) -> TokenCounter:
    """Load a Hugging Face counter for a ``.json`` file, or a SentencePiece counter otherwise."""
    return (
        HuggingFaceCounter(path)
        if path.endswith(".json")
        else SentencePieceCounter(path)
    )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``n_whole_tokens`` (the tokens that needed no merging) for each text.

    No BOS or EOS token is added, and nothing is truncated. Null and empty texts have zero tokens,
    and invalid UTF-8 bytes count as U+FFFD. Very long texts are processed in windows that never
    split a pre-token. Ties between merges are resolved as in the tokenizer's library. All rows are
    preserved, including duplicates, so empty input produces empty output. Existing columns with
    the two output names are replaced.
    """
    valid_text = make_valid_utf8(coalesce(col(text).cast("string"), lit("")))
    schema = "n_tokens long, n_whole_tokens long"
    return add_computed_columns(
        docs, counter.prepare(valid_text), counter.count, schema, WINDOW_BYTES
    )

"""Split a corpus into size-bounded blocks of words and extract the phrases in each block.

Texts are split into segments at line breaks and the punctuation ``.,;:!?``, and segments into words
at spaces and tabs. A phrase never crosses a segment boundary. In a block, A to Z are lowercased and
each word is followed by one separator byte: a line feed if it ends its segment, otherwise a space.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import binary_array, mix64
from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.llm.words import SPACE
from tallyhouse.workspace import materialize

LINE_FEED = ord("\n")

_SEGMENT_DELIMITERS = ".,;:!?\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_SEGMENT_DELIMITERS),
)
_SEPARATOR_PATTERN = re.compile(rb"[ \n]+")
_BLOCK_SCHEMA = "scope string, data binary, lead int, words long"


def write_blocks(
    docs: DataFrame, text: Column, scope: Column, max_words: int, block_bytes: int
) -> DataFrame:
    """Materialize the texts of each ``scope`` as numbered blocks of up to about ``block_bytes``.

    Each block starts with ``lead`` words that overlap the previous block, so a text of any length
    can be split without losing a phrase. ``words`` is the block's word count excluding the overlap.
    """
    rows = docs.select(
        to_utf8_bytes(scope).alias("scope"), to_utf8_bytes(text).alias("text")
    ).dropna()
    blocks = rows.mapInArrow(
        partial(_build_blocks, max_words - 1, block_bytes), _BLOCK_SCHEMA
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _build_blocks(
    overlap: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for scope, buffer in _concat_texts_by_scope(batches, size):
        overlap_words: list[bytes] = []
        for window in _windows(buffer, size):
            body, num_words = _collapse_separators(window)
            if num_words:
                data = b"".join([*overlap_words, body])
                columns = {
                    "scope": pa.array([scope]).view(pa.string()),
                    "data": [data],
                    "lead": pa.array([len(overlap_words)], pa.int32()),
                    "words": [num_words],
                }
                yield pa.record_batch(columns)
                overlap_words = _last_words(data, overlap)


def _concat_texts_by_scope(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[bytes, bytearray]]:
    """Concatenate normalized texts by scope, flushing whenever about ``size`` bytes are buffered."""
    buffers: dict[bytes, bytearray] = defaultdict(bytearray)
    for batch in batches:
        for scope, text in zip(batch["scope"].to_pylist(), batch["text"], strict=True):
            buffers[scope] += text.as_py().translate(_NORMALIZATION_TABLE)
            buffers[scope].append(LINE_FEED)
        if sum(map(len, buffers.values())) >= size:
            while buffers:
                yield buffers.popitem()
    yield from buffers.items()


def _windows(buffer: bytearray, size: int) -> Iterator[bytearray]:
    """Split a buffer into roughly equal windows, with each split just before a word."""
    step = len(buffer) // (len(buffer) // size + 1)
    start = 0
    while start < len(buffer):
        stop = _SEPARATOR_PATTERN.search(
            buffer, min(start + step, len(buffer) - 1)
        ).end()
        yield buffer[start:stop]
        start = stop


def _collapse_separators(window: bytearray) -> tuple[bytes, int]:
    """Return the window's words with one separator byte after each, and the word count."""
    data = np.frombuffer(window, np.uint8)
    is_separator = (data == SPACE) | (data == LINE_FEED)
    word_ends = np.flatnonzero(is_separator[1:] & ~is_separator[:-1]) + 1
    segment_last_words = (
        np.searchsorted(word_ends, np.flatnonzero(data == LINE_FEED), "right") - 1
    )
    data[word_ends[segment_last_words[segment_last_words >= 0]]] = LINE_FEED
    is_separator[word_ends] = False
    return data[~is_separator].tobytes(), len(word_ends)


def _last_words(data: bytes, count: int) -> list[bytes]:
    """Return up to ``count`` trailing words of the unterminated segment at the end of ``data``."""
    words = data[data.rfind(b"\n") + 1 :].rsplit(b" ", count + 1)[-count - 1 : -1]
    return [word + b" " for word in words]


class PhraseOccurrences:
    """The phrase occurrences in a block, excluding those that end within the leading overlap.

    For phrases of ``n`` words, ``firsts[n - 1]`` holds the index of each phrase's first word and
    ``hashes[n - 1]`` a hash of its text and scope.
    """

    def __init__(self, block: pa.RecordBatch | pa.Table, max_words: int):
        self._data = np.frombuffer(block["data"][0].as_buffer(), np.uint8).copy()
        is_line_feed = self._data == LINE_FEED
        self._data[is_line_feed] = SPACE
        self._edges = np.append(0, np.flatnonzero(self._data == SPACE) + 1)
        segment_continues = ~is_line_feed.take(self._edges[1:] - 1)

        words = binary_array(self._data, self._edges).dictionary_encode()
        scope_hash = np.uint64(xxh3_64_intdigest(block["scope"][0].as_buffer()))
        dictionary_hashes = np.fromiter(
            map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
        )
        word_hashes = mix64(dictionary_hashes + scope_hash).take(
            words.indices.to_numpy()
        )

        self.firsts, self.hashes = [], []
        hashes = word_hashes
        within_segment = np.ones(len(word_hashes), bool)
        overlap = block["lead"][0].as_py()
        for offset in range(max_words):
            if offset:
                hashes = mix64(hashes[:-1]) + word_hashes[offset:]
                within_segment = (
                    within_segment[:-1] & segment_continues[offset - 1 : -1]
                )
            skipped = max(overlap - offset, 0)
            self.firsts.append(
                (np.flatnonzero(within_segment[skipped:]) + skipped).astype(np.int32)
            )
            self.hashes.append(hashes.take(self.firsts[-1]))

    def spell(self, starts: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """Return the phrase texts, each with a trailing space, and their indices in ``starts``.

        Phrases that start a multiple of ``length`` words apart tile the block, so they can be read
        as rows of one zero-copy Arrow array over its bytes.
        """
        rows, shifts = np.divmod(starts, length)
        indices_by_shift = [np.flatnonzero(shifts == shift) for shift in range(length)]
        texts = [
            binary_array(self._data, self._edges[shift::length]).take(
                rows.take(indices)
            )
            for shift, indices in enumerate(indices_by_shift)
            if len(indices)
        ]
        return pa.chunked_array(
            texts, pa.large_binary()
        ).combine_chunks(), np.concatenate(indices_by_shift)

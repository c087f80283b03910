"""Partition the n-grams of a corpus over a square grid of cells.

A bigram's row is a hash of its first word (the context) and its column is a hash of its second.
This limits skew: the bigrams of even the most frequent word are spread over a whole row and a whole
column. Per-word statistics are stored in the word's hub partition, which only exchanges messages
with the cells of that row and column.

In a higher-order model, a context is several words joined by tabs. It has a hub like any word, but
its row is that of its last word. An n-gram is therefore co-located with all the lower-order n-grams
that it backs off to.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm.arrays import (
    binary_array,
    to_byte_buffers,
    concat_ranges,
    run_starts,
    mix64,
)
from tallyhouse.llm.batches import (
    iter_chunk_slices,
    is_long_text,
    single_text_array,
    windows,
)
from tallyhouse.llm.parcels import PARCELS, MessageType, batch_messages
from tallyhouse.llm.words import SPACE, Tokens

# Each message stores its own word strings, so larger chunks serialise and hash fewer per byte of text.
_CHUNK_BYTES = 10 << 20

# A chunk is split into at most this many messages, so that they stay large enough to compress.
_FAN_OUT = 512


@dataclass(frozen=True)
class Grid:
    """A 2D hash partitioner with ``side`` by ``side`` cells and the same number of hubs."""

    side: int

    @classmethod
    def for_text(cls, text_bytes: int, bytes_per_cell: int) -> "Grid":
        return cls(max(1, math.ceil(math.sqrt(text_bytes / bytes_per_cell))))

    @property
    def size(self) -> int:
        return self.side**2

    def hubs(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffers(words)
        indexed_bytes = (concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)
        hashes = np.add.reduceat(mix64(indexed_bytes), offsets[:-1])
        return (hashes % np.uint64(self.size)).view(np.int64)

    def cells(self, ngrams: SimpleNamespace) -> np.ndarray:
        last_words = ngrams.word.dictionary
        while context_lengths(last_words).max(initial=1) > 1:
            last_words = shorten_contexts(last_words)
        coords = self.hubs(last_words) % self.side
        return (
            coords[dictionary_indices(ngrams.context)] * self.side
            + coords[dictionary_indices(ngrams.word)]
        )


def context_lengths(contexts: pa.Array) -> np.ndarray:
    """Return the number of words in each context."""
    data, offsets = to_byte_buffers(contexts)
    return np.diff(np.searchsorted(np.flatnonzero(data == ord("\t")), offsets)) + 1


def shorten_contexts(contexts: pa.Array) -> pa.Array:
    """Drop the first word of each context, leaving single-word contexts unchanged."""
    parts = pc.split_pattern(contexts, "\t", max_splits=1)
    return parts.values.take(parts.offsets.to_numpy()[1:] - 1)


def dictionary_indices(words: pa.DictionaryArray) -> np.ndarray:
    """Return each word's dictionary index."""
    return words.indices.to_numpy().astype(np.int64)


def to_dictionary_array(
    dictionary: pa.Array, indices: np.ndarray | None = None
) -> pa.DictionaryArray:
    """Build a dictionary array from ``indices``, which default to each dictionary entry once."""
    indices = np.arange(len(dictionary)) if indices is None else indices
    return pa.DictionaryArray.from_arrays(
        indices.astype(np.int32), dictionary, safe=False
    )


def count_ngrams(
    texts: pa.Array, order: int, doc_ids: np.ndarray | None = None
) -> Iterator[SimpleNamespace]:
    """Yield the ``count`` of each ``context`` and ``word`` pair, per ``doc`` if ``doc_ids`` is given.

    The empty word marks the end of each text and pads the contexts of its first words. A long text
    is counted in windows, each prefixed with the context carried over from the previous one.
    """
    if not is_long_text(texts):
        yield _count_chunk_ngrams(Tokens.of(texts), order, doc_ids, slice(None))
        return
    overlap = b""
    for window in windows(texts, whole_words=True):
        tokens = Tokens.of(single_text_array(overlap + window))
        yield _count_chunk_ngrams(
            tokens, order, doc_ids, slice(overlap.count(b" "), -1)
        )
        overlap = tokens.last(order - 1)
    yield _count_chunk_ngrams(
        Tokens.of(single_text_array(overlap)), order, doc_ids, slice(-1, None)
    )


def _count_chunk_ngrams(
    tokens: Tokens, order: int, doc_ids: np.ndarray | None, count_slice: slice
) -> SimpleNamespace:
    data = np.append(tokens.data, np.uint8(SPACE))
    encoded = binary_array(
        data, np.append(tokens.starts, len(data))
    ).dictionary_encode()
    indices, dictionary = dictionary_indices(encoded), encoded.dictionary
    word_ids = np.insert(indices[:-1], tokens.offsets[1:], indices[-1])
    context_ids = lagged_ids = np.roll(word_ids, 1)
    for _ in range(order - 2):
        lagged_ids = np.where(
            lagged_ids == indices[-1], lagged_ids, np.roll(lagged_ids, 1)
        )
        context_ids, unique_pairs = pd.factorize(
            lagged_ids * len(dictionary) + context_ids
        )
        first_words, suffixes = (
            dictionary.take(part) for part in np.divmod(unique_pairs, len(dictionary))
        )
        tab = pa.scalar(b"\t", dictionary.type)
        new_contexts = pc.binary_join_element_wise(
            pc.binary_slice(first_words, 0, -1), suffixes, tab
        )
        context_ids, dictionary = context_ids + len(dictionary), pa.concat_arrays(
            [dictionary, new_contexts]
        )

    bits = len(dictionary).bit_length()
    keys = context_ids << bits | word_ids
    if doc_ids is not None:
        keys |= np.repeat(
            np.arange(len(doc_ids)) << 2 * bits, np.diff(tokens.offsets) + 1
        )
    keys = keys[count_slice]
    keys.sort()
    starts = run_starts(keys)
    keys, mask = keys.take(starts), (1 << bits) - 1
    return SimpleNamespace(
        context=to_dictionary_array(dictionary, keys >> bits & mask),
        word=to_dictionary_array(dictionary, keys & mask),
        count=np.diff(starts, append=len(word_ids[count_slice])),
        **({} if doc_ids is None else {"doc": doc_ids.take(keys >> 2 * bits)}),
    )


def partition_ngram_counts(
    texts_df: DataFrame,
    order: int,
    kind: MessageType,
    address: Callable[[SimpleNamespace], np.ndarray],
    num_addresses: int,
) -> DataFrame:
    """Count the n-grams of ``text``, per ``doc`` if that column exists, and pack them into messages.

    If ``num_addresses`` exceeds the fan-out of one chunk, the shuffle is multi-stage: messages are
    first routed to an address range, then merged with those of other chunks and split further.
    """
    strides = [1]
    while strides[-1] * _FAN_OUT < num_addresses:
        strides.append(strides[-1] * _FAN_OUT)

    def pack_ngrams(ngrams: SimpleNamespace, stride: int) -> list[pa.RecordBatch]:
        return kind.pack(address(ngrams) // stride, **vars(ngrams)).to_batches()

    def count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch["text"], _CHUNK_BYTES // (order - 1), rows=1 << 16
            ):
                doc_ids = (
                    batch["doc"][chunk].to_numpy()
                    if "doc" in batch.schema.names
                    else None
                )
                for ngrams in count_ngrams(batch["text"][chunk], order, doc_ids):
                    yield from pack_ngrams(ngrams, strides[-1])

    def repack(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        for messages in batch_messages(batches):
            yield from pack_ngrams(kind.unpack(messages), stride)

    messages_df = texts_df.mapInArrow(count_and_pack, PARCELS)
    for stride in reversed(strides[1:]):
        # A retried task may split its messages differently, so routing must not depend on their contents.
        shuffled_df = messages_df.repartition("address", spark_partition_id() % stride)
        repack_partition = partial(repack, stride=stride // _FAN_OUT)
        messages_df = shuffled_df.sortWithinPartitions("address").mapInArrow(
            repack_partition, PARCELS
        )
    return messages_df

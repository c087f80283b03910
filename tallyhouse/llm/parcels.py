"""Pack many small rows into a few compressed columnar messages to reduce shuffle size.

A Spark row costs about 40 bytes in a shuffle, several times the size of the word it would hold. A
message is a single Spark row containing all of a task's rows for one destination ``address``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallyhouse.llm.arrays import binary_array, to_byte_buffers, run_starts
from tallyhouse.llm.batches import iter_chunk_slices
from tallyhouse.llm.words import SPACE

PARCELS = "address long, body binary, kind string"
_SCHEMA = pa.schema({"address": pa.int64(), "body": pa.binary(), "kind": pa.string()})

# Column types: dictionary-encoded words, each with one trailing space and no others (WORD); 64-bit
# integers, either plain (INTEGER) or delta-encoded (RISING); and 32-bit floats (REAL).
WORD = "word"
INTEGER = "integer"
RISING = "rising"
REAL = "real"
_STORED_AS = {WORD: "<i4", INTEGER: "<i8", RISING: "<i8", REAL: "<f4"}

_BYTES_AT_ONCE = 3 << 20


class MessageType:
    """A message schema, defined by its ``name`` and column types."""

    def __init__(self, name: str, **types: str):
        self.name, self._types = name, types

    def pack(self, address: int | np.ndarray, **columns) -> pa.Table:
        """Serialize rows into one message per address, given a scalar or per-row ``address``."""
        addresses = np.broadcast_to(address, len(next(iter(columns.values()))))
        sort_keys = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        starts = run_starts(sort_keys[order])
        # Skip all-zero numeric columns: they take no bytes and need no per-message work.
        sorted_columns = {
            name: (
                values.indices.to_numpy() if self._types[name] == WORD else values
            ).take(order)
            for name, values in columns.items()
            if self._types[name] == WORD or values.any()
        }
        compressor = zstandard.ZstdCompressor(level=3)
        bodies = [
            self._body(columns, sorted_columns, slice(*bounds), compressor)
            for bounds in pairwise([*starts.tolist(), len(order)])
        ]
        return pa.table(
            [addresses[order[starts]], bodies, [self.name] * len(bodies)], _SCHEMA
        )

    def _body(
        self,
        columns: dict,
        sorted_columns: dict,
        rows: slice,
        compressor: zstandard.ZstdCompressor,
    ) -> bytes:
        # The header stores each column's row count, bytes per row and dictionary size in bytes.
        header = []
        blocks = []
        num_rows = rows.stop - rows.start
        for name, column_type in self._types.items():
            if name not in sorted_columns:
                header.append((num_rows, 0, 0))
                continue
            values = sorted_columns[name][rows]
            dictionary_bytes = ()
            if column_type == WORD:
                indices, uniques = pd.factorize(values)
                values = _encode_word_indices(indices)
                dictionary_bytes, _ = to_byte_buffers(
                    columns[name].dictionary.take(uniques)
                )
            elif column_type == RISING:
                values = np.concatenate([values[:1], values[1:] - values[:-1]])
            planes = _to_byte_planes(values.astype(_STORED_AS[column_type], copy=False))
            header.append((num_rows, len(planes), len(dictionary_bytes)))
            blocks += filter(len, [*planes, dictionary_bytes])
        # Flush after each block so it is entropy-coded with its own statistics.
        stream, body = compressor.compressobj(), []
        for block in (np.array(header, "<i8"), *blocks):
            body.append(stream.compress(block.tobytes()))
            body.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*body, stream.flush()])

    def among(self, messages: pa.Table) -> pa.Table:
        """Return only the messages of this type."""
        return messages.filter(pc.equal(messages["kind"], self.name))

    def unpack(self, messages: pa.Table) -> SimpleNamespace:
        """Deserialize all messages of this type into columns. Word columns share one dictionary."""
        word_cols = [
            name for name, column_type in self._types.items() if column_type == WORD
        ]
        chunks = {
            name: [np.zeros(0, _STORED_AS[column_type])]
            for name, column_type in self._types.items()
        }
        dictionaries, dictionary_offset = [], 0
        for name, planes, dictionary_bytes in self._columns(messages):
            column_type = self._types[name]
            values = np.zeros(planes.shape[1], _STORED_AS[column_type])
            for byte_index, plane in enumerate(planes):
                values.view(np.uint8)[byte_index :: values.itemsize] = plane
            if column_type == WORD:
                values = _decode_word_indices(values) + np.int32(dictionary_offset)
                dictionaries.append(dictionary_bytes.copy())
                dictionary_offset += np.count_nonzero(dictionary_bytes == SPACE)
            chunks[name].append(values.cumsum() if column_type == RISING else values)

        columns = {name: np.concatenate(chunks.pop(name)) for name in self._types}
        merged_words = _split_words(dictionaries).dictionary_encode()
        return SimpleNamespace(
            **columns | {name: merged_words.take(columns[name]) for name in word_cols}
        )

    def words(self, messages: pa.Table) -> pa.Array:
        """Return the words in all messages of this type without decoding rows. Words may repeat."""
        return _split_words(
            [
                dictionary_bytes.copy()
                for *_, dictionary_bytes in self._columns(messages)
            ]
        )

    def _columns(
        self, messages: pa.Table
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield the name, byte planes and dictionary bytes of each column in each message."""
        decompressor = zstandard.ZstdDecompressor()
        for body in self.among(messages)["body"].to_pylist():
            data = np.frombuffer(
                decompressor.decompressobj().decompress(body), np.uint8
            )
            offset = 3 * 8 * len(self._types)
            header = data[:offset].view("<i8").reshape(-1, 3).tolist()
            for name, (num_rows, width, dictionary_size) in zip(
                self._types, header, strict=True
            ):
                planes = data[offset : (offset := offset + num_rows * width)].reshape(
                    width, num_rows
                )
                yield name, planes, data[offset : (offset := offset + dictionary_size)]


def _split_words(buffers: list[np.ndarray]) -> pa.Array:
    data = np.concatenate([np.zeros(0, np.uint8), *buffers])
    return binary_array(data, np.append(0, np.flatnonzero(data == SPACE) + 1))


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split values into byte planes, least significant first, dropping all-zero high planes."""
    bit_width = int(values.view(f"<u{values.itemsize}").max()).bit_length()
    return values.view(np.uint8).reshape(len(values), -1).T[: -(-bit_width // 8)]


def _encode_word_indices(indices: np.ndarray) -> np.ndarray:
    """Encode first-appearance indices as 0 (new word), 1 (same as previous) or the index plus 2."""
    codes = indices.astype(np.int32) + 2
    codes[1:][codes[1:] == codes[:-1]] = 1
    codes[1:] *= codes[1:] <= np.maximum.accumulate(codes[:-1])
    codes[0] = 0
    return codes


def _decode_word_indices(codes: np.ndarray) -> np.ndarray:
    """Invert ``_encode_word_indices``."""
    indices = codes - 2
    first_occurrences = np.flatnonzero(codes == 0)
    indices[first_occurrences] = np.arange(len(first_occurrences))
    return indices.take(np.maximum.accumulate(np.arange(len(codes)) * (codes != 1)))


def note(address: int, kind: str, text: str) -> pa.Table:
    """Create a message with a plain-text body that Spark's built-in functions can read."""
    return pa.table([[address], [text.encode()], [kind]], _SCHEMA)


def batch_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield messages in batches small enough to unpack at once."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["body"], _BYTES_AT_ONCE):
            yield pa.table(batch[chunk].select(_SCHEMA.names)).cast(_SCHEMA)

"""Vectorised varint encoding (seven bits per byte) for many short lists of non-negative integers."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import binary_array, to_byte_buffers, lengths_to_offsets

# Set on every byte of a varint except the last.
_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of ``values`` delimited by ``offsets`` as one binary value."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def unpack(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into values and offsets."""
    data, list_offsets = to_byte_buffers(lists)
    byte_offsets = np.append(0, np.flatnonzero(data < _CONTINUATION_BIT) + 1)
    values = (data.take(byte_offsets[:-1]) % _CONTINUATION_BIT).astype(np.int64)
    widths = np.diff(byte_offsets)
    for i in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > i)
        values[pending] |= (
            data.take(byte_offsets[pending] + i) % _CONTINUATION_BIT
        ).astype(np.int64) << 7 * i
    return values, np.searchsorted(byte_offsets, list_offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode lists sorted in ascending order, then ``pack`` them."""
    deltas = np.diff(values, prepend=0)
    list_starts = offsets[offsets < len(values)]
    deltas[list_starts] = values[list_starts]
    return pack(deltas, offsets)


def unpack_ascending(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_ascending`` into values and offsets."""
    deltas, offsets = unpack(lists)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )

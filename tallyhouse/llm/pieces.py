"""SentencePiece unigram encoding and lossless decoding.

The encoding of a text is the sequence of pieces with the highest sum of log scores (Kudo, "Subword
regularization", 2018). A double-array trie finds the pieces that start at each byte and the Viterbi
algorithm selects the best path, vectorized over all distinct words in a chunk.
"""

import math
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    binary_array,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_starts,
)
from tallyhouse.llm.batches import add_computed_columns
from tallyhouse.llm.columns import to_utf8_bytes
from tallyhouse.llm.words import SPACE

# Placeholders for a space in a piece and for an unknown id in decoded text.
MARKER = "\u2581"
UNKNOWN_TEXT = " \u2047 "

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0

# Words are deduplicated per chunk, so larger chunks need less search per byte.
_CHUNK_BYTES = 1 << 20

# A word longer than this many bytes is searched separately, in segments of about this length.
_RUN_BYTES = 1 << 14
_CHARACTER_START = re.compile(rb"[^\x80-\xbf]|\Z")

_ENCODED = "ids array<int>, log_score double, n_byte_ids long"


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` maps each piece to its id and log score, and ``byte_ids`` each byte value to its id.

    ``control_ids`` are special tokens, such as beginning-of-sequence, that decode to no text.
    """

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: Sequence[int]
    control_ids: Sequence[int] = ()


def read_vocabulary(path: str) -> Vocabulary:
    """Read the vocabulary from a SentencePiece model file, which must have byte fallback.

    A unigram model's log scores are used as is. A BPE model stores ranks instead, which is detected
    by all scores being integers; each rank is then converted to a log probability using Zipf's
    law. The file's normalization rules are not applied.
    """
    model = SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = dict(
        zip(model.id_to_piece(ids), zip(ids, scores.tolist(), strict=True), strict=True)
    )
    return Vocabulary(
        pieces, byte_ids, list(filter(model.is_control, range(len(model))))
    )


class DoubleArrayTrie:
    """Maps byte strings to ids (Aoe, "An efficient digital search algorithm", 1989).

    The child of ``node`` for ``byte`` is ``base[node] + byte``, provided ``check[child] == node``.
    """

    def __init__(self, ids: Mapping[bytes, int]):
        bases, parents, terminal_ids = {}, {}, {}
        occupied = 1
        stack = [(0, 0, sorted(key for key in ids if key))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                terminal_ids[node], keys = ids[keys[0]], keys[1:]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            # ``occupied`` is a bitmask of used slots. Choose the lowest base with no collisions.
            collisions = 0
            for byte in branches:
                collisions |= occupied >> byte
            bases[node] = base = (~collisions & (collisions + 1)).bit_length() - 1
            for byte, child_keys in branches.items():
                occupied |= 1 << (base + byte)
                parents[base + byte] = node
                stack.append((base + byte, depth + 1, child_keys))

        self.base, self.check, self.ids = np.full((3, occupied.bit_length() + 256), -1)
        for target, values in (
            (self.base, bases),
            (self.check, parents),
            (self.ids, terminal_ids),
        ):
            target[list(values)] = list(values.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return start, end and id rows for all keys in ``data`` from each start up to its limit."""
        results = [np.zeros((3, 0), np.int64)]
        nodes, ends = np.zeros(len(starts), np.int64), starts
        while len(starts):
            children = self.base.take(nodes) + data.take(ends)
            has_child = self.check.take(children) == nodes
            ids, ends = self.ids.take(children), ends + 1
            matched = np.flatnonzero(has_child & (ids >= 0))
            results.append(
                np.stack([starts.take(matched), ends.take(matched), ids.take(matched)])
            )
            active = np.flatnonzero(has_child & (ends < limits))
            starts, ends, limits, nodes = (
                x.take(active) for x in (starts, ends, limits, children)
            )
        return np.hstack(results)


class SplitPoints:
    """Finds safe split points: character boundaries whose adjacent byte pair occurs in no piece."""

    def __init__(self, pieces: Iterable[bytes]):
        self._between = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        for piece in pieces:
            self._between[list(piece[:-1]), list(piece[1:])] = False

    def windows(
        self, data: np.ndarray, text_offsets: np.ndarray, size: int
    ) -> Iterator[np.ndarray]:
        """Yield the offsets of the words that end in each ``size``-byte window of the texts."""
        last_offset = 0
        for low in range(0, len(data), size):
            high = min(low + size, len(data))
            window = data[low : high + 1]
            is_word_end = np.ones(high - low, bool)
            pairs = (window[:-1].astype(np.uint16) << 8) | window[1:]
            is_word_end[: len(pairs)] = self._between.take(pairs)
            is_word_end[
                text_offsets[(text_offsets > low) & (text_offsets <= high)] - low - 1
            ] = True
            if is_word_end.any():
                word_offsets = np.append(
                    last_offset, np.flatnonzero(is_word_end) + low + 1
                )
                last_offset = word_offsets[-1]
                yield word_offsets


class Tokenizer:
    """Encodes and decodes chunks of texts.

    The trie stores pieces with their markers replaced by spaces. A literal marker in the input
    therefore matches no piece, is encoded with byte fallback and round-trips unchanged.
    """

    def __init__(self, vocabulary: Vocabulary):
        ids = {
            piece.replace(MARKER, " ").encode(): i
            for piece, (i, _) in vocabulary.pieces.items()
        }
        self._trie = DoubleArrayTrie(ids)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        texts = {i: piece for piece, i in ids.items()} | dict.fromkeys(
            vocabulary.control_ids, b""
        )
        texts |= {i: bytes([value]) for value, i in enumerate(vocabulary.byte_ids)}

        # The id after the last one is a sentinel for out-of-vocabulary characters and ids.
        self._unknown = max(texts) + 1
        token_bytes = [
            texts.get(i, UNKNOWN_TEXT.encode()) for i in range(self._unknown + 1)
        ]
        self._texts = pa.array(token_bytes, pa.large_binary())
        scores = dict(vocabulary.pieces.values())
        fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        self._scores = np.array(
            [scores.get(i, fallback_score) for i in range(self._unknown + 1)]
        )
        self._breaks = SplitPoints(ids)
        self._lengths = list(map(len, token_bytes))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's ids, log score and number of byte-fallback ids."""
        data, bounds = to_byte_buffers(texts)
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], SPACE)
        bounds = bounds + lengths_to_offsets(non_empty)
        ids = [np.zeros(0, np.int32)]
        totals = np.zeros((3, len(texts)))
        for splits in _isolate_long_words(
            self._breaks.windows(data, bounds, 2 * _CHUNK_BYTES)
        ):
            if splits[1] - splits[0] > _RUN_BYTES:
                best_ids, score, fallbacks = self._viterbi_of_run(
                    data[splits[0] : splits[1]]
                )
                ids.append(best_ids)
                totals[:, np.searchsorted(bounds, splits[1]) - 1] += (
                    len(best_ids),
                    score,
                    fallbacks,
                )
                continue
            words = binary_array(data, splits).dictionary_encode()
            best_ids, offsets, scores, fallbacks = self._viterbi(
                *to_byte_buffers(words.dictionary)
            )
            codes, text_indices = words.indices.to_numpy(), offsets_to_parent_indices(
                np.searchsorted(splits[:-1], bounds)
            )
            lengths = np.diff(offsets)
            ids.append(best_ids.take(concat_ranges(offsets[codes], lengths[codes])))
            word_stats = lengths, scores, fallbacks
            totals += [
                np.bincount(text_indices, stat[codes], len(texts))
                for stat in word_stats
            ]
        lengths, _, fallbacks = totals.astype(np.int64)
        id_lists = list_array(
            np.concatenate(ids), lengths_to_offsets(lengths), texts.is_null()
        )
        return id_lists, totals[1], fallbacks

    def _viterbi(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the best ids for concatenated words, and per-word offsets, scores and fallback counts."""
        word = offsets_to_parent_indices(bounds)
        starts, ends, ids = self._lattice(data, bounds, word)
        # Relax edges in order of their start position within the word, for all words at once.
        positions = starts - bounds.take(word.take(starts))
        order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max(initial=0))),
            kind="stable",
        )
        starts = starts.take(order)
        ends = ends.take(order)
        ids = ids.take(order)
        steps = [*run_starts(positions.take(order)).tolist(), len(order)]
        scores = self._scores.take(ids)
        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int64)
        for low, high in zip(steps, steps[1:], strict=False):
            candidates = scores[low:high] + (
                best_scores.take(starts[low:high]) if low else 0
            )
            improved = (candidates > best_scores.take(ends[low:high])).nonzero()[0]
            improved_ends = ends[low:high].take(improved)
            best_scores[improved_ends], backpointers[improved_ends] = (
                candidates.take(improved),
                low + improved,
            )

        path = [bounds[:0]]
        cursors = bounds[1:]
        word_starts = bounds[:-1]
        while len(cursors):
            path.append(backpointers.take(cursors))
            cursors = starts.take(path[-1])
            cursors, word_starts = (
                cursors[cursors > word_starts],
                word_starts[cursors > word_starts],
            )
        edges = np.concatenate(path)

        ids_by_byte = np.full(len(data), -1, np.int32)
        ids_by_byte[starts[edges]] = ids[edges]
        unknown = edges[ids[edges] == self._unknown]
        fallback_positions = concat_ranges(
            starts[unknown], ends[unknown] - starts[unknown]
        )
        ids_by_byte[fallback_positions] = self._byte_ids[data[fallback_positions]]
        token_starts = np.flatnonzero(ids_by_byte >= 0)
        fallbacks = np.bincount(word[fallback_positions], minlength=len(bounds) - 1)
        return (
            ids_by_byte[token_starts],
            np.searchsorted(token_starts, bounds),
            best_scores[bounds[1:]],
            fallbacks,
        )

    def _viterbi_of_run(self, data: np.ndarray) -> tuple[np.ndarray, float, int]:
        """Return the best ids for one long word, their score and the number of byte-fallback ids.

        Only one segment's lattice is in memory at a time. The retained state is the id of the last
        piece on the best path to each byte, and the scores of paths that extend into the next segment.
        """
        max_piece_bytes = max(self._lengths)
        backpointers = array("H" if self._unknown < 1 << 16 else "I")
        low, best_scores, last_ids = 0, [0.0], [0]
        while low < len(data):
            target_end = min(low + _RUN_BYTES, len(data))
            size = _CHARACTER_START.search(data.data, target_end).start() - low
            segment = data[low : low + size + max_piece_bytes]
            edges = self._lattice(
                segment, np.array([0, len(segment)]), np.zeros(len(segment), np.int64)
            )
            edges = edges[:, np.argsort(edges[0])[: np.count_nonzero(edges[0] < size)]]
            best_scores += [-math.inf] * (len(segment) + 1 - len(best_scores))
            last_ids += [0] * (len(segment) + 1 - len(last_ids))
            scores = self._scores.take(edges[2]).tolist()
            for start, end, piece_id, score in zip(
                *edges.tolist(), scores, strict=True
            ):
                if (candidate := best_scores[start] + score) > best_scores[end]:
                    best_scores[end], last_ids[end] = candidate, piece_id
            backpointers.extend(last_ids[:size])
            low = low + size
            best_scores = best_scores[size:]
            last_ids = last_ids[size:]
        backpointers.append(last_ids[0])

        reversed_ids = array("i")
        end = len(data)
        fallbacks = 0
        while end:
            if backpointers[end] != self._unknown:
                reversed_ids.append(backpointers[end])
                end -= self._lengths[backpointers[end]]
                continue
            start = end - 1
            while start and not _is_utf8_start_byte(data[start]):
                start -= 1
            reversed_ids.extend(self._byte_ids[data[start:end]][::-1])
            end, fallbacks = start, fallbacks + end - start
        return np.frombuffer(reversed_ids, np.int32)[::-1], best_scores[0], fallbacks

    def _lattice(
        self, data: np.ndarray, bounds: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        """Return an edge per matching piece, plus an unknown edge per out-of-vocabulary character."""
        start_mask = _is_utf8_start_byte(data)
        start_mask[bounds[:-1]] = True
        starts = np.flatnonzero(start_mask)
        pieces = self._trie.matches(data, starts, bounds.take(word.take(starts) + 1))
        next_start = np.zeros(len(data), np.int64)
        next_start[starts] = np.append(starts, len(data))[1:]
        start_mask[pieces[0][pieces[1] == next_start.take(pieces[0])]] = False
        unmatched = np.flatnonzero(start_mask)
        return np.hstack(
            [
                pieces,
                [
                    unmatched,
                    next_start[unmatched],
                    np.full(len(unmatched), self._unknown),
                ],
            ]
        )

    def decode(self, id_lists: pa.Array) -> list[list[str | None]]:
        """Decode each list of ids to text and return the results as a single column."""
        texts = [raw.decode(errors="replace") for raw in self.spell(id_lists)]
        nulls = id_lists.is_null().to_pylist()
        return [
            [None if null else text for text, null in zip(texts, nulls, strict=True)]
        ]

    def spell(self, id_lists: pa.Array) -> list[bytes]:
        """Decode each list of ids to raw bytes."""
        ids = id_lists.flatten()
        id_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        data = bytearray()
        byte_offsets = np.zeros(len(id_offsets), np.int64)
        for start in range(0, len(ids), _CHUNK_BYTES):
            chunk = ids[start : start + _CHUNK_BYTES].fill_null(-1).to_numpy()
            lookup_ids = np.where(
                (chunk >= 0) & (chunk < self._unknown), chunk, self._unknown
            )
            chunk_data, chunk_offsets = to_byte_buffers(self._texts.take(lookup_ids))
            data += chunk_data.data
            byte_offsets += chunk_offsets[(id_offsets - start).clip(0, len(chunk))]
        spans = zip(byte_offsets[:-1], byte_offsets[1:], strict=True)
        view = memoryview(data)
        return [
            bytes(view[low + (view[low:high][:1] == b" ") : high])
            for low, high in spans
        ]


def _isolate_long_words(windows: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Split windows of word offsets so that each word over ``_RUN_BYTES`` gets its own window."""
    for offsets in windows:
        long_words = np.flatnonzero(np.diff(offsets) > _RUN_BYTES)
        splits = np.unique([0, *long_words, *(long_words + 1), len(offsets) - 1])
        yield from (
            offsets[low : high + 1]
            for low, high in zip(splits, splits[1:], strict=False)
        )


def _is_utf8_start_byte(values: np.ndarray) -> np.ndarray:
    return (values & 0xC0) != 0x80


def _is_valid_utf8(raw: bytes) -> bool:
    try:
        binary_array(raw, lengths_to_offsets([len(raw)])).cast(pa.large_string())
    except pa.ArrowInvalid:
        return False
    return True


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Tokenize each full text and add the columns ``ids``, ``log_score`` and ``n_byte_ids``.

    A space is prepended to the text; no other normalization is applied. Characters that no piece
    covers use byte fallback. Ties are broken in favor of the longest last piece. An empty text has
    no ids and a null text has null ids, both with score 0. Very long texts are searched in windows
    that end at safe split points, and long runs without one in segments that carry open paths
    forward; neither changes the result. All rows are preserved, including duplicates, and empty
    input yields no rows. Existing columns with the output names are overwritten.
    """
    return add_computed_columns(
        docs, to_utf8_bytes(text), tokenizer.encode, _ENCODED, _CHUNK_BYTES
    )


def encode_and_verify(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Like ``encode``, but also add ``round_trip``: whether the ids decode to the original text.

    Both steps run in one worker, which avoids serializing the ids and decoded text to Python a
    second time. ``round_trip`` is false only for text that is not valid UTF-8.
    """

    def encode_and_decode(texts: pa.Array) -> tuple:
        encoded = tokenizer.encode(texts)
        pairs = zip(tokenizer.spell(encoded[0]), texts.fill_null(b""), strict=True)
        return *encoded, [
            text.as_buffer() == decoded and _is_valid_utf8(decoded)
            for decoded, text in pairs
        ]

    schema = f"{_ENCODED}, round_trip boolean"
    return add_computed_columns(
        docs, to_utf8_bytes(text), encode_and_decode, schema, _CHUNK_BYTES
    )


def decode(rows: DataFrame, tokenizer: Tokenizer, ids: str = "ids") -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Ids from ``encode`` yield the original text.

    Markers become spaces, and one leading space is dropped. Control ids produce no text, null and
    unknown ids produce ``UNKNOWN_TEXT``, and byte ids that are not valid UTF-8 produce U+FFFD. A
    null list decodes to null. Very long lists are decoded in chunks. All rows are preserved, empty
    input yields no rows, and an existing ``decoded`` column is overwritten.
    """
    return add_computed_columns(rows, col(ids), tokenizer.decode, "decoded string")

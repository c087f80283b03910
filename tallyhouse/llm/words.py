"""Vectorised tokenisation of a chunk of texts, with no per-word Python loop."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import to_byte_buffers, lengths_to_offsets, mix64

SPACE = ord(" ")

# Character classes. An ideograph is a letter that is treated as a word on its own.
OTHER, DIGIT, MARK, LETTER, IDEOGRAPH = range(5)

# Unicode name prefixes of letters from scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")

# Base of the polynomial word hash; odd, so that it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Tokens:
    """Byte tokens split on ASCII whitespace, with ASCII letters lowercased.

    In ``data`` each token is followed by one space. Token ``i`` begins at ``starts[i]``, and text
    ``j`` has the tokens from ``offsets[j]`` up to ``offsets[j + 1]``. A null text has no tokens.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, byte_offsets = to_byte_buffers(texts)
        data = np.insert(data, byte_offsets[1:], SPACE)
        is_space = (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))
        data[is_space] = SPACE
        data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
        is_token_end = is_space & ~np.roll(is_space, 1)
        offsets = np.searchsorted(
            np.flatnonzero(is_token_end), byte_offsets + np.arange(len(byte_offsets))
        )
        data = data[is_token_end | ~is_space]
        return cls(data, np.append(0, np.flatnonzero(data == SPACE) + 1), offsets)

    def last(self, count: int) -> bytes:
        """Return up to ``count`` tokens from the end, each with its trailing space."""
        return self.data[self.starts[-count - 1 :][0] :].tobytes()


@dataclass(frozen=True)
class Characters:
    """The lowercased code ``points`` of texts and their character classes (``kinds``).

    Text ``j`` spans ``offsets[j]`` up to ``offsets[j + 1]``, padded with a space at both ends.
    """

    points: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        padded = [
            f" {(text or b'').decode(errors='replace')} " for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        counts = np.bincount(code_points)
        lowercase = np.zeros(len(counts), np.uint64)
        classes = np.zeros(len(counts), np.uint8)
        for code in np.flatnonzero(counts).tolist():
            lowercase[code], classes[code] = ord(chr(code).lower()[0]), _classify_char(
                chr(code)
            )
        return cls(
            lowercase[code_points],
            classes[code_points],
            lengths_to_offsets([len(text) for text in padded]),
        )


def _classify_char(character: str) -> int:
    if character.isalpha():
        is_unspaced = unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        return IDEOGRAPH if is_unspaced else LETTER
    return {"N": DIGIT, "M": MARK}.get(unicodedata.category(character)[0], OTHER)


class TokenizedTexts:
    """Texts split into runs of letters, marks and digits in any script, ignoring case and punctuation.

    Text ``j`` has the words from ``offsets[j]`` up to ``offsets[j + 1]``. A null text has no words.
    """

    def __init__(self, characters: Characters):
        is_word_char = characters.kinds != OTHER
        is_joinable = is_word_char & (characters.kinds != IDEOGRAPH)
        is_continuation = is_joinable & np.roll(is_joinable, 1)
        self._starts = np.flatnonzero(is_word_char & ~is_continuation)
        self._ends = np.flatnonzero(is_word_char & ~np.roll(is_continuation, -1)) + 1
        self._origins = characters.offsets + 1
        self.offsets = np.searchsorted(self._starts, characters.offsets)

        # A word's polynomial hash is a difference of prefix sums, rescaled to be position-independent.
        num_chars = len(is_word_char)
        powers = np.cumprod(np.full(num_chars, _HASH_BASE, np.uint64))
        self._sums = np.cumsum(characters.points * powers)
        self._shifts = powers[num_chars - 1 - self._starts] * np.uint64(
            pow(_HASH_BASE, -num_chars, 1 << 64)
        )

    def hashes(self, stem: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem`` characters."""
        ends = (
            self._ends if stem is None else np.minimum(self._ends, self._starts + stem)
        )
        return mix64(
            (self._sums[ends - 1] - self._sums[self._starts - 1]) * self._shifts
        )

    def span(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return a text's character range from the start of word ``first`` to the end of word ``last``."""
        text_start = self._origins[text_index]
        return int(self._starts[first] - text_start), int(self._ends[last] - text_start)

"""Vectorized word tokenization and hashing for batches of texts, using NumPy."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
_SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )


def group_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return each item's group id, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lookup_vocab_ids(vocabulary: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's 1-based index in a sorted vocabulary, or 0 if it is out-of-vocabulary."""
    if not len(vocabulary):
        return np.zeros(values.shape, np.int64)
    positions = np.searchsorted(vocabulary, values, "right")
    return np.where(vocabulary[positions - 1] == values, positions, 0)


class SpanHasher:
    """Polynomial rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers, self._inverses = _base_powers(max(20, len(symbols).bit_length()))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers[: len(symbols)] * symbols, out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a well-mixed hash of each span ``symbols[start:end]``."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash every sliding window of ``length`` symbols. Only the high bits are well mixed."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes


class TokenizedWords:
    """Case-insensitive word tokens (runs of letters, digits and combining marks) for a batch of texts.

    Words are indexed across the whole batch; text ``i`` covers ``bounds[i]:bounds[i + 1]``. ``starts`` and
    ``ends`` are offsets into the input of ``hasher``, which has a space before and after every word.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        normalized = _case_folding_table().take(code_points(" ".join(["", *texts, ""])))
        is_word_char = normalized != _SPACE
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.hasher = SpanHasher(normalized)
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.hashes = self.hasher.spans(self.starts, self.ends)
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.counts = np.diff(self.bounds)

    def of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of the text at ``text_idx``."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Build sliding windows that cover every word; return each window's text index and row of word indices.

        The last window is aligned to the end of its text. A text shorter than ``size``, including an empty one,
        gets a single window padded with -1.
        """
        max_starts = np.maximum(self.counts - size, 0)
        n_windows = 1 + -(-max_starts // stride)
        text_ids = group_ids_from_lengths(n_windows)
        offsets = np.minimum(
            concat_ranges(0, n_windows) * stride, max_starts[text_ids]
        )[:, None] + np.arange(size)
        return text_ids, np.where(
            offsets < self.counts[text_ids, None],
            self.bounds[text_ids, None] + offsets,
            -1,
        )


@lru_cache(maxsize=2)
def _base_powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the base (from exponent 2, so the first symbol is also mixed) and of its modular inverse."""
    powers = np.full(2**log_size, _BASE, np.uint64).cumprod() * _BASE
    return powers, np.full(2**log_size, _INVERSE_BASE, np.uint64).cumprod()


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps word characters to lower case and all others to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = codes.view("U1")
    is_word_char = np.strings.isalnum(characters)
    is_word_char[
        [
            code
            for code in range(2**16)
            if unicodedata.category(chr(code)).startswith("M")
        ]
    ] = True
    table = np.where(is_word_char, codes, _SPACE).astype(np.uint32)
    for code in np.flatnonzero(np.strings.istitle(characters) & is_word_char):
        table[code] = ord(chr(code).lower()[0])
    return table

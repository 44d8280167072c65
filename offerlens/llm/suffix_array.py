"""Enhanced suffix arrays and bottom-up traversal of the LCP interval tree (Abouelhoda et al. 2004)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offerlens.llm.words import group_ids_from_lengths, concat_ranges

# Sentinel for the byte before the start of a string, and for a left-diverse set of suffixes (preceding bytes differ).
DIVERSE = -1

_SUFFIXES_AT_ONCE = 2**16


def maximal_intervals(
    entries: Iterable[tuple[int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``length, first, end`` for each maximal repeat; the sorted suffixes ``first:end`` all start with it.

    Each entry holds a suffix's longest common prefix (LCP) length with the next suffix (0 for the last) and its
    preceding byte. The stack holds the open intervals from the root down. Every interval is right-maximal by
    construction, and left-maximal if its suffixes' preceding bytes differ, which propagates from child to parent.
    """
    stack = [[0, 0, DIVERSE]]
    for rank, (lcp, prev_byte) in enumerate(entries):
        first = rank
        while lcp < stack[-1][0]:
            length, first, interval_prev_byte = stack.pop()
            if prev_byte != interval_prev_byte:
                prev_byte = DIVERSE
            if prev_byte == DIVERSE:
                yield length, first, rank + 1
        if lcp > stack[-1][0]:
            stack.append([lcp, first, prev_byte])
        elif prev_byte != stack[-1][2]:
            stack[-1][2] = DIVERSE


def longest_maximal_repeats(
    strings: Sequence[bytes], n_suffixes: np.ndarray, min_length: int
) -> np.ndarray:
    """Find the longest maximal repeat starting at each position, ignoring those shorter than ``min_length``.

    The strings must be short, and only the first ``n_suffixes`` suffixes of each are considered. The result has
    three rows (string index, start and end) and is sorted by string index and start.
    """
    sizes = np.array([len(string) for string in strings])
    content = np.frombuffer(b"".join([*strings, bytes(int(sizes.max()) + 4)]), np.uint8)
    string_ids = group_ids_from_lengths(n_suffixes)
    starts = concat_ranges(0, n_suffixes)
    offsets = (sizes.cumsum() - sizes)[string_ids] + starts
    lengths = sizes[string_ids] - starts
    prev_bytes = np.where(starts > 0, content[offsets - 1].astype(np.int16), DIVERSE)
    max_lengths = np.zeros(len(offsets), np.int64)

    # Suffixes that differ within min_length bytes share no interval, so large arrays are built in hash partitions.
    partition_ids = (
        content[offsets] * np.int64(257) + content[offsets + min_length - 1]
    ) % -(-len(offsets) // _SUFFIXES_AT_ONCE)
    for indices in (
        np.flatnonzero(partition_ids == partition_id)
        for partition_id in np.unique(partition_ids)
    ):
        order, lcp = _sort_suffixes(content, offsets[indices], lengths[indices])
        lcp[lcp < min_length] = 0
        candidate_ranks = _left_diverse_ranks(lcp, prev_bytes[indices[order]])
        suffixes = indices[order[candidate_ranks]]
        repeat_lengths = np.zeros(len(candidate_ranks), np.int64)
        intervals = maximal_intervals(
            zip(lcp[candidate_ranks].tolist(), prev_bytes[suffixes].tolist())
        )
        for length, first, end in reversed(list(intervals)):
            repeat_lengths[first:end] = length
        max_lengths[suffixes] = repeat_lengths
    return np.stack([string_ids, starts, starts + max_lengths])[:, max_lengths > 0]


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(first), len(second))
    return int(
        np.append(
            np.frombuffer(first, np.uint8, size)
            != np.frombuffer(second, np.uint8, size),
            True,
        ).argmax()
    )


def _sort_suffixes(
    content: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the next. Sort keys are zero-padded and end in the length."""
    width = int(lengths.max()) + 4
    keys = sliding_window_view(content, width)[offsets]
    keys &= sliding_window_view(np.repeat(np.uint8([255, 0]), width), width)[
        width - lengths
    ]
    keys[:, -4:] = lengths.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"V{width}").ravel(), kind="stable")
    keys, lengths = keys[order], lengths[order]
    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    return order, np.append(
        np.minimum(mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])), 0
    )


def _left_diverse_ranks(lcp: np.ndarray, prev_bytes: np.ndarray) -> np.ndarray:
    """Return the suffix ranks under the root's left-diverse children; no other subtree contains a maximal repeat."""
    subtree_ids = np.append(0, np.cumsum(lcp[:-1] == 0))
    pairs_differ = (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == DIVERSE)
    is_diverse = np.zeros(subtree_ids[-1] + 1, bool)
    is_diverse[subtree_ids[:-1][pairs_differ & (lcp[:-1] > 0)]] = True
    return np.flatnonzero(is_diverse[subtree_ids])

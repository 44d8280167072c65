"""Weighted shingling, ProbMinHash signatures (Ertl 2020) and probability Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from offerlens.llm.words import (
    SpanHasher,
    TokenizedWords,
    mix64,
    group_ids_from_lengths,
    concat_ranges,
)

REGISTER_TYPE = np.dtype("<u2")

_RNG_INCREMENT = 0x9E3779B97F4A7C15
_ROUNDING_TOLERANCE = 1e-9
# A pair goes to exact verification unless its estimate is this many standard deviations below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles of a batch of texts in flat arrays. Per text, hashes are sorted and weights sum to 1."""

    hashes: np.ndarray
    shares: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str], n_words: int) -> Shingles:
        """Build word shingles, weighted by 1 + ln(count) so that a frequently repeated line does not dominate.

        A text of fewer than ``n_words`` words yields a single shingle. A text with no words is hashed as a raw
        string, so it matches only identical texts.
        """
        words = TokenizedWords(strings)
        sizes = np.maximum(words.counts - n_words + 1, 1)
        text_ids = group_ids_from_lengths(sizes)
        starts = concat_ranges(words.bounds[:-1], sizes)
        hashes = SpanHasher(words.hashes).spans(
            starts, np.minimum(starts + n_words, words.bounds[text_ids + 1])
        )
        for text_hashes, string, count in zip(
            np.split(hashes, sizes.cumsum()), strings, words.counts
        ):
            if count:
                text_hashes.sort()
            else:
                text_hashes[0] = xxhash.xxh3_64_intdigest(string.encode())
        run_starts = np.flatnonzero(
            np.append(
                True, (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
            )
        )
        weights = 1 + np.log(np.diff(run_starts, append=len(hashes)))
        text_ids = text_ids[run_starts]
        return cls(
            hashes[run_starts],
            weights / np.bincount(text_ids, weights)[text_ids],
            np.bincount(text_ids),
        )

    @classmethod
    def joined(cls, batches: Sequence[Shingles]) -> Shingles:
        """Concatenate batches of shingles in order."""
        return cls(
            *map(
                np.concatenate,
                zip(*((batch.hashes, batch.shares, batch.sizes) for batch in batches)),
            )
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """Start offset of each text's shingles."""
        return self.sizes.cumsum() - self.sizes

    def span(self, text_id: int) -> slice:
        """Return the slice that selects one text's shingles."""
        return slice(self.starts[text_id], self.starts[text_id] + self.sizes[text_id])


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute one signature per text. Two texts match in a register with probability :func:`similarity`.

    Each shingle generates a Poisson process with a rate equal to its weight, using the same random draws in
    every text. Each arrival is assigned to a random register, which keeps the earliest one. Sampling stops for
    a shingle once its arrival time reaches the maximum over its text's registers, which for long texts takes
    one arrival.
    """
    min_times = np.full(len(shingles.sizes) * n_registers, np.inf)
    selected_draws = np.zeros(len(min_times), np.uint64)
    seeds = shingles.hashes
    rates = shingles.shares
    text_ids = group_ids_from_lengths(shingles.sizes)
    elapsed, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        counters = (
            np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)[:, None] + 1
        )
        draws = mix64(seeds + counters * _RNG_INCREMENT)
        times = (
            elapsed + np.cumsum(-np.log(((draws >> 24) + 0.5) / 2**40), axis=0) / rates
        )
        registers = text_ids * n_registers + (
            (draws & 0xFFFFFF) * n_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_earliest = times == min_times[registers]
        selected_draws[registers[is_earliest]] = draws[is_earliest]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_ids]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_ids = text_ids[active]
        elapsed = times[-1, active]
        n_drawn += len(counters)
    return mix64(selected_draws).astype(REGISTER_TYPE).reshape(-1, n_registers)


def similarity(shingles: Shingles, left_id: int, right_id: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts (Moulton and Jiang 2018).

    This is the sum of 1 / sum_j max(x_j / x_i, y_j / y_i) over the shared shingles i, and equals plain Jaccard
    if no shingle repeats. After sorting by x / y, the inner sum reduces to cumulative sums of y up to i and of
    x after it.
    """
    left_span = shingles.span(left_id)
    right_span = shingles.span(right_id)
    _, left_idx, right_idx = np.intersect1d(
        shingles.hashes[left_span], shingles.hashes[right_span], True, True
    )
    x = shingles.shares[left_span][left_idx]
    y = shingles.shares[right_span][right_idx]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def cluster_by_similarity(
    shingles: Shingles, signatures: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each text with the lowest index in its connected component.

    Edges are pairs with a verified similarity of at least ``threshold``. Assigned texts are excluded from later
    candidate sets, so a cluster of near-duplicates costs one verification per member rather than one per pair.
    """
    n_registers = signatures.shape[1]
    min_matches = n_registers * threshold - _MARGIN * math.sqrt(
        n_registers * threshold * (1 - threshold)
    )
    bounds = _UpperBounds(shingles)
    roots = np.full(len(signatures), -1)
    for seed in range(len(roots)):
        if roots[seed] >= 0:
            continue
        roots[seed], frontier = seed, [seed]
        while frontier and len(unassigned := np.flatnonzero(roots < 0)):
            text_id = frontier.pop()
            candidates = unassigned[
                (signatures[unassigned] == signatures[text_id]).sum(
                    axis=1, dtype=np.uint16
                )
                >= min_matches
            ]
            for other_id in (
                candidates[
                    bounds.between(text_id, candidates)
                    >= threshold - _ROUNDING_TOLERANCE
                ]
                if len(candidates)
                else ()
            ):
                if (
                    similarity(shingles, text_id, other_id)
                    >= threshold - _ROUNDING_TOLERANCE
                ):
                    roots[other_id] = seed
                    frontier.append(other_id)
    return roots


class _UpperBounds:
    """Similarity upper bound pq / (p + q - pq), where p and q are each text's total weight on shared shingles."""

    def __init__(self, shingles: Shingles) -> None:
        encoded = pa.array(shingles.hashes).dictionary_encode()
        self._shingles = shingles
        self._numbers = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary))

    def between(self, text_id: int, candidates: np.ndarray) -> np.ndarray:
        shingles = self._shingles
        text_span = self._shingles.span(text_id)
        sizes = shingles.sizes[candidates]
        indices = concat_ranges(shingles.starts[candidates], sizes)
        starts = sizes.cumsum() - sizes
        self._marks[self._numbers[text_span]] = shingles.shares[text_span]
        weights = self._marks.take(self._numbers.take(indices))
        self._marks[self._numbers[text_span]] = 0
        p = np.add.reduceat(weights, starts)
        q = np.add.reduceat(shingles.shares.take(indices) * (weights > 0), starts)
        return p * q / np.maximum(p + q - p * q, _ROUNDING_TOLERANCE)

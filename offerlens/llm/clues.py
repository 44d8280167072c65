"""Exact retrieval of candidate passages by counting nearby occurrences of given words or n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from offerlens.llm.latent import Passages
from offerlens.llm.words import (
    SpanHasher,
    lookup_vocab_ids,
    group_ids_from_lengths,
    concat_ranges,
)

_FILTER_BITS = 20
_HITS_AT_ONCE = 2**18


class CandidateFilter(NamedTuple):
    """An item's prefilter: ``needed`` occurrences of ``hashes`` must start in a passage or within ``reach`` words."""

    item: int
    hashes: np.ndarray
    needed: int
    reach: int


def hash_word_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` words."""
    return SpanHasher(word_hashes).windows(ngram_size)


class CandidateFilterIndex:
    """An index of candidate filters over hashes of single words or n-grams of ``ngram_size`` words."""

    def __init__(self, filters: Sequence[CandidateFilter], ngram_size: int) -> None:
        hashes = np.concatenate([np.zeros(0, np.uint64), *(f.hashes for f in filters)])
        self._vocabulary, self._entries = np.unique(hashes, return_inverse=True)
        self._clue_of_entry = group_ids_from_lengths(
            np.array([len(f.hashes) for f in filters], np.int64)
        )
        filter_params = np.array(
            [(f.item, f.needed, f.reach) for f in filters], np.int64
        )
        self._item, self._needed, self._reach = filter_params.reshape(-1, 3).T
        self._run_words = ngram_size
        # Single-hash Bloom filter that avoids the binary search for nearly all words.
        self._may_be_known = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_known[hashes >> (64 - _FILTER_BITS)] = True

    def search(self, passages: Passages) -> Iterator[tuple[int, int]]:
        """Yield ``(passage_idx, item_idx)`` for each passage and each filter it satisfies."""
        words = passages.words
        passage_size = passages.terms.shape[1]
        starts = words.bounds[passages.text] + passages.first_word
        word_to_text = group_ids_from_lengths(words.counts)
        offsets = np.searchsorted(passages.text, np.arange(len(words.bounds)))
        for filter_ids, positions in self._hits(words.hashes):
            # Pair each hit with the later hit that reaches the filter's required count.
            last = np.arange(len(filter_ids)) + self._needed[filter_ids] - 1
            first = np.flatnonzero(
                np.append(filter_ids, -1).take(last, mode="clip") == filter_ids
            )
            filter_ids, first, last = (
                filter_ids[first],
                positions[first],
                positions[last[first]],
            )
            text_ids, margin = word_to_text[first], self._reach[filter_ids]
            in_window = (text_ids == word_to_text[last]) & (
                last - first < passage_size + 2 * margin
            )
            filter_ids, first, last, text_ids, margin = (
                arr[in_window] for arr in (filter_ids, first, last, text_ids, margin)
            )
            low = np.maximum(
                np.searchsorted(starts, last - passage_size - margin, "right"),
                offsets[text_ids],
            )
            high = np.minimum(
                np.searchsorted(starts, first + margin, "right"), offsets[text_ids + 1]
            )
            # Passage ranges are sorted within a filter, so clipping each to the previous end removes overlaps.
            low[1:] = np.maximum(
                low[1:], high[:-1] * (filter_ids[1:] == filter_ids[:-1])
            )
            counts = np.maximum(high - low, 0)
            yield from zip(
                concat_ranges(low, counts).tolist(),
                np.repeat(self._item[filter_ids], counts).tolist(),
            )

    def _hits(self, word_hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted ``(filter_ids, positions)`` for all hits, in batches that never split a filter."""
        hashes = np.concatenate(
            [word_hashes, hash_word_ngrams(word_hashes, self._run_words)]
        )
        positions = np.flatnonzero(self._may_be_known[hashes >> (64 - _FILTER_BITS)])
        vocab_ids = lookup_vocab_ids(self._vocabulary, hashes[positions])
        if not vocab_ids.any():
            return
        positions = positions[np.argsort(vocab_ids)] % len(word_hashes)
        offsets = np.bincount(vocab_ids, minlength=len(self._vocabulary) + 1).cumsum()
        starts = offsets[self._entries]
        counts = np.diff(offsets)[self._entries]
        batch_ids = (
            np.bincount(self._clue_of_entry, counts).cumsum() // _HITS_AT_ONCE
        )[self._clue_of_entry]
        for batch in np.split(
            np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            filter_ids = np.repeat(self._clue_of_entry[batch], counts[batch])
            yield np.divmod(
                np.sort(
                    filter_ids * len(word_hashes)
                    + positions[concat_ranges(starts[batch], counts[batch])]
                ),
                len(word_hashes),
            )

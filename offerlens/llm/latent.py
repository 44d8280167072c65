"""Latent semantic retrieval using TF-IDF passage vectors, a distributed randomised SVD and cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from offerlens.llm.tasks import sum_over_texts
from offerlens.llm.words import TokenizedWords

TERM_BITS = 20
_PADDING_TERM = 2**TERM_BITS
_PASSAGES_PER_BATCH = 256
# The basis rows for this many passages fit in the CPU cache, which halves projection time.
_PASSAGES_PER_CACHE_BLOCK = 16
# A dense block has one column per distinct term in its passages, so small blocks keep the cost per passage low.
_PASSAGES_PER_PRODUCT = 32


@dataclass(frozen=True)
class Passages:
    """Sliding word windows over texts, each with its text index, first word offset and sorted term hashes."""

    words: TokenizedWords
    text: np.ndarray
    first_word: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], size: int, stride: int) -> Passages:
        """Split full texts into passages."""
        words = TokenizedWords(texts)
        text_indices, word_indices = words.windows(size, stride)
        terms = np.append(
            (words.hashes >> (64 - TERM_BITS)).astype(np.int32), np.int32(_PADDING_TERM)
        )[word_indices]
        return cls(
            words,
            text_indices,
            np.maximum(word_indices[:, 0] - words.bounds[text_indices], 0),
            np.sort(terms, axis=1),
        )

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return per-word weights that, summed by term, give each passage's L2-normalised TF-IDF vector."""
        weights = idf.take(self.terms)
        prior_occurrences = np.zeros(self.terms.shape, np.float32)
        for position in range(1, self.terms.shape[1]):
            prior_occurrences[:, position] = (
                prior_occurrences[:, position - 1] + 1
            ) * (self.terms[:, position] == self.terms[:, position - 1])
        # The first n odd numbers sum to n**2, which gives the squared term frequency.
        norms = np.sqrt(
            (weights**2 * (2 * prior_occurrences + 1)).sum(axis=1, keepdims=True)
        )
        return weights / np.maximum(norms, np.finfo(np.float32).tiny)


@dataclass(frozen=True)
class TermSpace:
    """The IDF of every term and a column index for each query term. All other terms map to column 0.

    Those terms cannot contribute to a dot product with a query, so they affect only a passage's norm.
    """

    idf: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, idf: np.ndarray, queries: Passages) -> TermSpace:
        """Assign a column index to each query term."""
        is_used = np.zeros(_PADDING_TERM + 1, bool)
        is_used[queries.terms], is_used[_PADDING_TERM] = True, False
        return cls(idf, is_used.cumsum(dtype=np.int32) * is_used)

    def blocks(
        self, passages: Passages, block_size: int = _PASSAGES_PER_BATCH
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the column index and weight of each word, ``block_size`` passages at a time."""
        columns = self.columns.take(passages.terms)
        weights = passages.weights(self.idf)
        weights *= columns > 0
        for start in range(0, len(columns), block_size):
            yield columns[start : start + block_size], weights[
                start : start + block_size
            ]

    def project(self, passages: Passages, basis: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocks of TF-IDF vectors projected onto ``basis``, which has one row per term column."""
        for columns, weights in self.blocks(passages):
            chunks = (
                slice(start, start + _PASSAGES_PER_CACHE_BLOCK)
                for start in range(0, len(columns), _PASSAGES_PER_CACHE_BLOCK)
            )
            yield np.concatenate(
                [
                    weights[chunk, None] @ basis.take(columns[chunk], axis=0)
                    for chunk in chunks
                ]
            )[:, 0]


@dataclass(frozen=True)
class LatentIndex:
    """An index of query passages, stored as unit vectors and norms in a latent space."""

    space: TermSpace
    basis: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, space: TermSpace, basis: np.ndarray, queries: Passages) -> LatentIndex:
        """Build the index by projecting the queries into the latent space."""
        vectors = np.concatenate(list(space.project(queries, basis)))
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-6)
        return cls(space, basis, vectors / norms[:, None], norms)

    def search(
        self, passages: Passages, min_cosine: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage index, query index, cosine)`` for each pair with similarity of at least ``min_cosine``.

        A passage that lies mostly outside the latent space has a small projection with an unreliable direction,
        so its norm is clamped to at least the query's norm.
        """
        offset = 0
        for vectors in self.space.project(passages, self.basis):
            dot_products = vectors @ self.directions.T
            passage_indices, query_indices = np.divmod(
                np.flatnonzero(dot_products >= min_cosine * self.lengths),
                len(self.lengths),
            )
            cosines = dot_products[passage_indices, query_indices] / np.maximum(
                np.linalg.norm(vectors[passage_indices], axis=1),
                self.lengths[query_indices],
            )
            is_match = cosines >= min_cosine
            yield from zip(
                (passage_indices[is_match] + offset).tolist(),
                query_indices[is_match].tolist(),
                cosines[is_match].tolist(),
            )
            offset += len(vectors)

    def best_cosines(
        self, passages: Passages, indices: list[int], query_slices: Sequence[slice]
    ) -> Iterator[float]:
        """Yield each selected passage's highest cosine similarity, as in :meth:`search`, within its query slice."""
        selected = Passages(
            passages.words,
            passages.text[indices],
            passages.first_word[indices],
            passages.terms[indices],
        )
        for vector, query_slice in zip(
            chain.from_iterable(self.space.project(selected, self.basis)), query_slices
        ):
            yield float(
                (
                    self.directions[query_slice]
                    @ vector
                    / np.maximum(np.linalg.norm(vector), self.lengths[query_slice])
                ).max()
            )


def compute_idf(corpus_df: DataFrame, size: int, stride: int) -> tuple[np.ndarray, int]:
    """Return the IDF of each hashed term across all passages in the ``text`` column, and the passage count."""

    def count_passage_frequencies(batches: Iterator[list[str]]) -> np.ndarray:
        counts = np.zeros(_PADDING_TERM + 1, np.int64)
        n_passages = 0
        for texts in batches:
            terms = Passages.of(texts, size, stride).terms
            np.add.at(counts, terms[np.diff(terms, prepend=np.int32(-1)) > 0], 1)
            n_passages += len(terms)
        counts[_PADDING_TERM] = n_passages
        return counts

    counts = sum_over_texts(corpus_df, count_passage_frequencies)
    idf = np.log((counts[_PADDING_TERM] + 2) / (counts + 1)).astype(np.float32)
    idf[_PADDING_TERM] = 0
    return idf, int(counts[_PADDING_TERM])


@dataclass(frozen=True)
class TfidfRows:
    """TF-IDF matrix rows, one per passage of a ``text`` column. ``weight`` scales their Gram matrix contribution."""

    texts: DataFrame
    size: int
    stride: int
    weight: float = 1.0


def randomized_svd(
    row_blocks: Sequence[TfidfRows],
    space: TermSpace,
    rank: int,
    oversampling: int,
    power_iterations: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of the stacked row blocks (Halko et al. 2011).

    The matrix A is never materialised. In each pass, tasks compute A'A times a tall-and-skinny matrix for their own
    rows. Only that small matrix, whose size is independent of the row count, is factorised on the driver.
    """
    rng = np.random.default_rng(seed)
    sketch = rng.standard_normal(
        (space.columns.max() + 1, rank + oversampling), np.float32
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = sum(
            rows.weight * _gram_product(rows, space, basis) for rows in row_blocks
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(np.maximum(eigenvalues[top_indices], 0)),
        basis @ eigenvectors[:, top_indices],
    )


def _gram_product(rows: TfidfRows, space: TermSpace, basis: np.ndarray) -> np.ndarray:
    broadcast = rows.texts.sparkSession.sparkContext.broadcast((space, basis))
    size = rows.size
    stride = rows.stride

    def multiply_partition(batches: Iterator[list[str]]) -> np.ndarray:
        local_space, local_basis = broadcast.value
        total = np.zeros(local_basis.shape)
        column_positions = np.zeros(len(local_basis), np.intp)
        for texts in batches:
            # Single precision is enough for one batch, but would round away later passages in a large partition.
            subtotal = np.zeros_like(local_basis)
            for columns, weights in local_space.blocks(
                Passages.of(texts, size, stride), _PASSAGES_PER_PRODUCT
            ):
                is_used = np.zeros(len(local_basis), bool)
                is_used.put(columns, True)
                used_columns = np.flatnonzero(is_used)
                column_positions[used_columns] = np.arange(len(used_columns))
                block = np.zeros((len(columns), len(used_columns)), local_basis.dtype)
                flat_indices = (
                    column_positions.take(columns)
                    + np.arange(0, block.size, len(used_columns))[:, None]
                )
                np.add.at(block.ravel(), flat_indices.ravel(), weights.ravel())
                subtotal[used_columns] += block.T @ (
                    block @ local_basis.take(used_columns, axis=0)
                )
            total += subtotal
        return total.astype(local_basis.dtype)

    try:
        return sum_over_texts(rows.texts, multiply_partition)
    finally:
        broadcast.unpersist()

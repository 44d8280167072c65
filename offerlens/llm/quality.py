"""A quality classifier based on supervised subword embeddings (Joulin et al. 2017; Bojanowski et al. 2017).

Words, word bigrams and character n-grams are hashed to learned embeddings, which are mean-pooled per document and
passed to a softmax layer. Case and punctuation are preserved because they help identify low-quality text. Mean
pooling cannot detect repetition, so a repeated word n-gram also adds an embedding for the distance to its
previous occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from offerlens.llm.corpus import texts
from offerlens.llm.labelled import LabelledSample, fit_on_sample
from offerlens.llm.tasks import map_slices
from offerlens.llm.words import SpanHasher, code_points, mix64, group_ids_from_lengths

_TEXT_START, _TEXT_END = "\x02", "\x03"


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. Training uses at most ``max_documents`` labelled texts and ``max_bytes`` in total."""

    hash_bits: int = 20
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 5)
    word_ngrams: tuple[int, ...] = (1, 2)
    steps: int = 10_000
    learning_rate: float = 0.1
    max_documents: int = 4000
    max_bytes: int = 12 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Being linear, it stores only each embedding's contribution to the log-odds of label 1."""

    settings: QualitySettings
    log_odds: np.ndarray | None
    base_rate: float

    def score(self, strings: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        if self.log_odds is None:
            return np.full(len(strings), self.base_rate)
        logits = [
            self.log_odds.take(ids).mean(dtype=np.float64)
            for ids in subword_ids(strings, self.settings)
        ]
        return _softmax(np.column_stack([np.zeros(len(logits)), logits]))[:, 1]


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the classifier on a bounded sample of the documents listed in ``labels`` (``doc_id, label``)."""
    train_fn = partial(train, settings=settings)
    return fit_on_sample(
        docs,
        labels,
        train_fn,
        settings.max_documents,
        settings.max_bytes,
        settings.seed,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each full text from 0 to 1 without a shuffle, returning one ``doc_id, score`` row per input row.

    A null or empty text is scored on its start and end markers alone. A model trained without both classes gives
    every text the base rate of label 1, which is 0 if the training sample was empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_slices(
        texts(docs),
        lambda batch: [
            batch["doc_id"],
            broadcast_model.value.score(batch["text"].to_pylist()),
        ],
        "doc_id long, score double",
    )


def train(sample: LabelledSample, settings: QualitySettings) -> QualityModel:
    """Minimise cross-entropy with SGD, using one document per step and linear learning rate decay."""
    if not sample.has_both_labels:
        return QualityModel(settings, None, sample.base_rate)
    bags = [
        _bag_of_ngrams(ids)
        for text in sample.texts
        for ids in subword_ids([text], settings)
    ]
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**settings.hash_bits, settings.dimensions), np.float32)
    weights = rng.normal(size=(2, settings.dimensions)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    shift = np.array([0, sample.log_odds_shift], np.float32)

    epochs = [
        rng.permutation(len(bags)) for _ in range(-(-settings.steps // len(bags)))
    ]
    for step, doc_idx in enumerate(np.concatenate(epochs)[: settings.steps]):
        learning_rate, (ids, freqs) = (
            settings.learning_rate * (1 - step / settings.steps),
            bags[doc_idx],
        )
        ngram_embeddings = embeddings.take(ids, axis=0)
        pooled = freqs @ ngram_embeddings
        error = _softmax(weights @ pooled + bias + shift)
        error[sample.labels[doc_idx]] -= 1
        # Scale the update so that the pooled embedding changes by the same amount regardless of text length.
        embeddings[ids] = ngram_embeddings - np.outer(
            freqs / (freqs @ freqs), learning_rate * (error @ weights)
        )
        weights -= learning_rate * np.outer(error, pooled)
        bias -= learning_rate * error
    return QualityModel(
        settings,
        embeddings @ (weights[1] - weights[0]) + (bias[1] - bias[0]),
        sample.base_rate,
    )


def subword_ids(
    strings: Sequence[str], settings: QualitySettings
) -> Iterator[np.ndarray]:
    """Yield the embedding indices of each text's n-gram features, plus index 0 once as an end-of-text token."""
    codes = code_points("".join(f"{_TEXT_START}{text}{_TEXT_END}" for text in strings))
    hasher = SpanHasher(codes)
    in_word = codes > ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    char_bounds = np.cumsum([0, *(len(text) + 2 for text in strings)])
    word_bounds = np.searchsorted(starts, char_bounds)

    def split_ids_by_text(
        hashes: np.ndarray, bounds: np.ndarray, n: int
    ) -> list[np.ndarray]:
        ids = (hashes >> (64 - settings.hash_bits)).view(np.int64)
        return [
            ids[start : max(end - n + 1, start)]
            for start, end in pairwise(bounds.tolist())
        ]

    feature_groups = [
        split_ids_by_text(hasher.windows(n), char_bounds, n)
        for n in settings.char_ngrams
    ]
    for n in settings.word_ngrams:
        ngrams = hasher.spans(starts[: len(ends[n - 1 :])], ends[n - 1 :])
        recurrences = mix64(
            _recurrence_buckets(ngrams, group_ids_from_lengths(np.diff(word_bounds)))
            << 8
            | n
        )
        feature_groups += [
            split_ids_by_text(ngrams, word_bounds, n),
            split_ids_by_text(recurrences, word_bounds, n),
        ]
    return (np.concatenate([[0], *parts]) for parts in zip(*feature_groups))


def _recurrence_buckets(ngrams: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the bit length of each n-gram's distance to its previous occurrence in the same text, or 0 if none."""
    order = np.argsort(ngrams, kind="stable")
    earlier, later = order[:-1], order[1:]
    is_repeat = (ngrams[earlier] == ngrams[later]) & (
        text_ids[earlier] == text_ids[later]
    )
    buckets = np.zeros(len(ngrams), np.uint64)
    buckets[later[is_repeat]] = np.frexp((later - earlier)[is_repeat])[1]
    return buckets


def _bag_of_ngrams(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, counts = np.unique(ids.astype(np.int32), return_counts=True)
    return unique_ids, (counts / len(ids)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

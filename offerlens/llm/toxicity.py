"""Toxicity scoring with a bidirectional RNN over overlapping sliding windows of text.

Each word is represented by a learned word embedding and the mean of its character n-gram embeddings, so unseen
spellings of known insults are still detected. The network scores every window, and the document score pools the
top-k windows. Labels are document-level, so training alternates between selecting the top-k windows of each
labelled document and running gradient descent on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from offerlens.llm import recurrent
from offerlens.llm.corpus import texts, sanitized_text
from offerlens.llm.labelled import LabelledSample, fit_on_sample
from offerlens.llm.tasks import (
    map_slices,
    prepare_workers,
    release_memory,
    slice_batches,
)
from offerlens.llm.words import TokenizedWords, lookup_vocab_ids, concat_ranges

_UNLABELLED = 2
# Cap the length penalty at this many windows, so that no amount of clean text can mask a toxic passage.
_SHORT_TEXT_WINDOWS = 8
_WINDOWS_PER_BATCH = 256
_TEXTS_PER_BATCH = 128


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. ``max_documents`` and ``max_bytes`` cap the total training sample."""

    window_words: int = 20
    window_stride: int = 16
    pooled_windows: int = 4
    ngram_chars: int = 5
    embedding_size: int = 6
    hidden_size: int = 12
    attention_size: int = 6
    min_documents: int = 3
    rounds: int = 3
    steps_per_round: int = 80
    batch_documents: int = 32
    learning_rate: float = 0.03
    embedding_rate: float = 0.01
    word_dropout: float = 0.25
    max_documents: int = 3000
    max_bytes: int = 8 * 2**20
    seed: int = 0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents listed in ``labels`` (``doc_id, label``)."""
    fit_fn = partial(train, settings=settings)
    return fit_on_sample(
        docs, labels, fit_fn, settings.max_documents, settings.max_bytes, settings.seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full text from 0 to 1, returning one ``doc_id, score`` row per input row without a shuffle.

    A null, empty or wordless text is scored as a single window of padding. A model trained without both labels
    gives every text the base rate of label 1, which is 0 if there were no positive examples.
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


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": array}) for array in text_arrays
        ):
            yield pa.array(broadcast_model.value.score(batch["text"].to_pylist()))
        release_memory()

    return docs.filter(score(sanitized_text()) < threshold)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length values per word, stored in a flat array. Word ``i`` has ``sizes[i]`` values, at least one."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate ragged arrays in order."""
        return cls(
            np.concatenate([arr.values for arr in arrays]),
            np.concatenate([arr.sizes for arr in arrays]),
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each word in ``values``."""
        return self.sizes.cumsum() - self.sizes

    def take(self, word_ids: np.ndarray) -> RaggedArray:
        """Return a copy of the values for the given words."""
        sizes = self.sizes[word_ids]
        return RaggedArray(
            self.values[concat_ranges(self.starts[word_ids], sizes)], sizes
        )

    def mean(self, matrix: np.ndarray) -> np.ndarray:
        """Return the per-word mean of ``matrix``, which has one row per value."""
        return np.add.reduceat(matrix, self.starts) / self.sizes[:, None].astype(
            matrix.dtype
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as windows of word ids, with one id per distinct word and -1 for padding.

    ``words`` and ``ngrams`` hold the hashes of the distinct words and of their character n-grams. The windows of
    text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """

    words: RaggedArray
    ngrams: RaggedArray
    windows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[str], settings: ToxicitySettings) -> TokenizedTexts:
        """Tokenize texts without truncation. A word's n-grams include its leading and trailing space."""
        tokens = TokenizedWords(strings)
        encoded = pa.array(tokens.hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        token_idx = np.zeros(len(encoded.dictionary), np.int64)
        token_idx[word_ids] = np.arange(len(word_ids))
        starts = tokens.starts[token_idx] - 1
        ends = tokens.ends[token_idx] + 1
        sizes = np.maximum(ends - starts - settings.ngram_chars, 0) + 1
        starts = concat_ranges(starts, sizes)
        ends = np.repeat(ends, sizes)
        ngrams = RaggedArray(
            tokens.hasher.spans(
                starts, np.minimum(starts + settings.ngram_chars, ends)
            ),
            sizes,
        )
        text_ids, positions = tokens.windows(
            settings.window_words, settings.window_stride
        )
        bounds = np.searchsorted(text_ids, np.arange(len(strings) + 1))
        return cls(
            RaggedArray(tokens.hashes[token_idx], np.ones_like(sizes)),
            ngrams,
            np.append(word_ids, -1)[positions],
            bounds,
        )

    def words_by_text(self) -> Iterator[np.ndarray]:
        """Yield the distinct word ids of each text."""
        for start, end in pairwise(self.bounds):
            word_ids = np.sort(self.windows[start:end], axis=None)
            yield word_ids[np.diff(word_ids, prepend=-1) > 0]


class Embedding:
    """Embedding table for words or n-grams that meet the minimum document frequency. Row 0 is out-of-vocabulary.

    Each entry also has an evidence score: the smoothed log-ratio of its frequencies in toxic and clean documents.
    This helps the network find the informative words from a small training set. There is one leave-one-out
    evidence column per label, which excludes the current training document, and one column for unlabelled text.
    """

    _SMOOTHING = 2
    # Evidence below this level is mostly noise, and its small differences between columns would leak the label.
    _NOISE_LEVEL = 0.3

    def __init__(
        self,
        hashes: Sequence[RaggedArray],
        chunks: Sequence[tuple[int, TokenizedTexts]],
        settings: ToxicitySettings,
        rng: np.random.Generator,
    ) -> None:
        encoded = (
            pa.chunked_array([pa.array(arr.values) for arr in hashes])
            .combine_chunks()
            .dictionary_encode()
        )
        ids_by_chunk = np.split(
            encoded.indices.to_numpy(), np.cumsum([len(arr.values) for arr in hashes])
        )
        doc_freq, term_freq = np.zeros((2, 2, len(encoded.dictionary)), np.float32)
        for (label, tokenized), chunk_hashes, chunk_term_ids in zip(
            chunks, hashes, ids_by_chunk
        ):
            terms_by_word = RaggedArray(chunk_term_ids, chunk_hashes.sizes)
            for word_ids in tokenized.words_by_text():
                term_ids = terms_by_word.take(word_ids).values
                doc_freq[label][term_ids] += 1
                np.add.at(term_freq[label], term_ids, np.float32(1))

        frequent_ids = np.flatnonzero(doc_freq.sum(axis=0) >= settings.min_documents)
        frequent_ids = frequent_ids[
            np.argsort(encoded.dictionary.to_numpy()[frequent_ids])
        ]
        loo_doc_freq = np.maximum(
            doc_freq[:, frequent_ids, None] - np.eye(2, 3)[:, None], 0
        )
        clean_freq, toxic_freq = (
            loo_doc_freq
            * (term_freq[:, frequent_ids] / np.maximum(doc_freq[:, frequent_ids], 1))[
                ..., None
            ]
        )
        expected_freq = clean_freq * term_freq[1].sum() / max(term_freq[0].sum(), 1)
        ratios = (toxic_freq + self._SMOOTHING) / (expected_freq + self._SMOOTHING)
        evidence = np.maximum(np.log(ratios) - self._NOISE_LEVEL, 0) * (
            loo_doc_freq.sum(axis=0) >= settings.min_documents
        )
        self.vocabulary = encoded.dictionary.to_numpy()[frequent_ids]
        self.evidence = np.vstack([np.zeros(3), evidence]).astype(np.float32)
        self.vectors = rng.normal(
            0, 0.01, (len(frequent_ids) + 1, settings.embedding_size)
        ).astype(np.float32)

    def look_up(self, hashes: RaggedArray) -> RaggedArray:
        """Map each word's hashes to vocabulary ids (rows of the embedding table)."""
        encoded = pa.array(hashes.values).dictionary_encode()
        vocab_ids = lookup_vocab_ids(self.vocabulary, encoded.dictionary.to_numpy())
        return RaggedArray(vocab_ids[encoded.indices.to_numpy()], hashes.sizes)

    def features(self, vocab_ids: RaggedArray, label: np.ndarray | int) -> np.ndarray:
        """Return each word's mean embedding, mean evidence and maximum evidence."""
        evidence = self.evidence[
            vocab_ids.values,
            np.repeat(label, vocab_ids.sizes) if np.ndim(label) else label,
        ]
        means = vocab_ids.mean(
            np.column_stack([self.vectors.take(vocab_ids.values, axis=0), evidence])
        )
        return np.column_stack([means, np.maximum.reduceat(evidence, vocab_ids.starts)])

    def descend(
        self, vocab_ids: RaggedArray, d_features: np.ndarray, learning_rate: float
    ) -> None:
        """Apply a gradient descent update to the vectors used by :meth:`features`."""
        updates = (-learning_rate * d_features / vocab_ids.sizes[:, None]).astype(
            np.float32
        )
        for component, update in zip(self.vectors.T, updates.T):
            np.add.at(component, vocab_ids.values, np.repeat(update, vocab_ids.sizes))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Its size is bounded by the size of the training sample."""

    settings: ToxicitySettings
    base_rate: float
    embeddings: tuple[Embedding, ...] = ()
    weights: recurrent.Weights | None = None

    def score(self, strings: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.weights is None:
            return np.full(len(strings), self.base_rate)
        tokenized = TokenizedTexts.of(strings, self.settings)
        logits = self.window_logits(
            tokenized.windows, self.features(self.look_up(tokenized), _UNLABELLED)
        )
        top_k = _top_k_windows(logits, tokenized.bounds, self.settings.pooled_windows)
        return recurrent.sigmoid(
            self.pool(logits[top_k], top_k >= 0, np.diff(tokenized.bounds)).astype(
                np.float64
            )
        )

    def look_up(self, tokenized: TokenizedTexts) -> list[RaggedArray]:
        """Return each distinct word's vocabulary ids in the word and n-gram embedding tables."""
        return [
            table.look_up(hashes)
            for table, hashes in zip(
                self.embeddings, (tokenized.words, tokenized.ngrams)
            )
        ]

    def features(
        self, vocab_ids: Sequence[RaggedArray], label: np.ndarray | int
    ) -> np.ndarray:
        """Build the network's input features for each word."""
        return np.hstack(
            [
                table.features(ids, label)
                for table, ids in zip(self.embeddings, vocab_ids)
            ]
        )

    def window_logits(self, windows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Run the network in batches and return one logit per window."""
        padded = np.vstack([features, np.zeros(features.shape[1], features.dtype)])
        batches = np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH))
        return np.concatenate(
            [
                recurrent.run(self.weights, padded.take(batch.T, axis=0).mT)[0]
                for batch in batches
            ]
        )

    def pool(
        self, logits: np.ndarray, window_mask: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        """Pool window logits per document. Windows only raise the logit; a learned term boosts hits in short texts."""
        evidence = (np.logaddexp(0, logits) * window_mask).sum(axis=1)
        return evidence + self.weights["document"] @ _document_features(n_windows)


def train(sample: LabelledSample, settings: ToxicitySettings) -> ToxicityModel:
    """Minimise the cross-entropy of the document scores by back-propagation through time."""
    if not sample.has_both_labels:
        return ToxicityModel(settings, sample.base_rate)
    rng = np.random.default_rng(settings.seed)
    chunks = [
        (label, TokenizedTexts.of(strings, settings))
        for label in (0, 1)
        for strings in batched(
            (text for text, y in zip(sample.texts, sample.labels) if y == label),
            _TEXTS_PER_BATCH,
        )
    ]
    embeddings = (
        Embedding([tokenized.words for _, tokenized in chunks], chunks, settings, rng),
        Embedding([tokenized.ngrams for _, tokenized in chunks], chunks, settings, rng),
    )
    n_inputs = len(embeddings) * (settings.embedding_size + 2)
    weights = recurrent.init_weights(
        n_inputs, settings.hidden_size, settings.attention_size, rng
    )
    model = ToxicityModel(
        settings,
        sample.base_rate,
        embeddings,
        weights | {"document": np.float32([-4, -1])},
    )

    vocab_ids_by_chunk = [model.look_up(tokenized) for _, tokenized in chunks]
    all_vocab_ids = [RaggedArray.joined(ids) for ids in zip(*vocab_ids_by_chunk)]
    word_offsets = np.cumsum(
        [0, *(len(tokenized.words.sizes) for _, tokenized in chunks)]
    )
    optimiser = recurrent.Adam(model.weights)
    n_steps = settings.rounds * settings.steps_per_round
    for step in range(n_steps):
        if step % settings.steps_per_round == 0:
            score_fn = model.window_logits if step else _score_windows_by_evidence
            chunk_examples = (
                _build_examples(model, *chunk, vocab_ids, word_offset, score_fn)
                for chunk, vocab_ids, word_offset in zip(
                    chunks, vocab_ids_by_chunk, word_offsets
                )
            )
            examples = _Examples(*map(np.concatenate, zip(*chunk_examples)))
        batch_idx = rng.integers(len(sample.texts), size=settings.batch_documents)
        batch = _Examples(*(column[batch_idx] for column in examples))
        word_mask = batch.words >= 0
        doc_idx = np.nonzero(word_mask)[0]
        word_vocab_ids, ngram_vocab_ids = (
            ids.take(batch.words[word_mask]) for ids in all_vocab_ids
        )
        # Word dropout: mask all word ids in some documents, so the model learns to predict from n-grams alone.
        word_vocab_ids.values[
            rng.random(len(batch_idx))[doc_idx] < settings.word_dropout
        ] = 0
        # Make one document fully out-of-vocabulary and label it clean, so unseen languages are not flagged as toxic.
        word_vocab_ids.values[doc_idx == 0] = ngram_vocab_ids.values[
            np.repeat(doc_idx == 0, ngram_vocab_ids.sizes)
        ] = 0
        batch.labels[0] = 0
        _gradient_step(
            model,
            optimiser,
            batch,
            (word_vocab_ids, ngram_vocab_ids),
            1 - step / n_steps,
            sample.log_odds_shift,
        )
    return model


class _Examples(NamedTuple):
    """Labelled documents reduced to their top-k windows. The axes are (document, window, word); -1 is padding."""

    labels: np.ndarray
    n_windows: np.ndarray
    is_window: np.ndarray
    words: np.ndarray


def _build_examples(
    model: ToxicityModel,
    label: int,
    tokenized: TokenizedTexts,
    vocab_ids: Sequence[RaggedArray],
    word_offset: int,
    score_fn: Callable,
) -> _Examples:
    scores = score_fn(tokenized.windows, model.features(vocab_ids, label))
    top_k = _top_k_windows(scores, tokenized.bounds, model.settings.pooled_windows)
    word_ids = tokenized.windows[top_k]
    word_ids = np.where(word_ids >= 0, word_offset + word_ids, -1)
    return _Examples(
        np.full(len(top_k), label), np.diff(tokenized.bounds), top_k >= 0, word_ids
    )


def _gradient_step(
    model: ToxicityModel,
    optimiser: recurrent.Adam,
    batch: _Examples,
    vocab_ids: Sequence[RaggedArray],
    lr_scale: float,
    log_odds_shift: float,
) -> None:
    """Run one gradient step with learning rates scaled by ``lr_scale``. ``vocab_ids`` covers the batch's words."""
    settings = model.settings
    word_mask = batch.words >= 0
    features = model.features(
        vocab_ids, np.repeat(batch.labels, word_mask.sum(axis=(1, 2)))
    )
    word_mask = word_mask.reshape(-1, settings.window_words)
    inputs = np.zeros((*word_mask.shape, features.shape[1]), np.float32)
    inputs[word_mask] = features
    logits, backward = recurrent.run(model.weights, inputs.transpose(1, 2, 0))
    logits = logits.reshape(batch.is_window.shape)

    scores = recurrent.sigmoid(
        model.pool(logits, batch.is_window, batch.n_windows) + log_odds_shift
    )
    errors = (scores - batch.labels) / len(scores)
    d_logits = errors[:, None] * recurrent.sigmoid(logits) * batch.is_window
    gradients, d_inputs = backward(d_logits.astype(np.float32).ravel())
    optimiser.step(
        gradients | {"document": _document_features(batch.n_windows) @ errors},
        lr_scale * settings.learning_rate,
    )
    d_features = np.hsplit(d_inputs.transpose(2, 0, 1)[word_mask], len(vocab_ids))
    for table, ids, gradient in zip(model.embeddings, vocab_ids, d_features):
        table.descend(ids, gradient, lr_scale * settings.embedding_rate)


def _score_windows_by_evidence(windows: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Score windows by maximum evidence, for use while the network is untrained and embeddings are near zero."""
    return np.append(features.max(axis=1), 0)[windows].max(axis=1)


def _top_k_windows(scores: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each text's ``k`` highest-scoring windows, padded with -1."""
    sizes = np.diff(bounds)
    order = np.lexsort((-scores, np.repeat(bounds[:-1], sizes)))
    top_k = np.full((len(sizes), k), -1)
    top_k[np.arange(k) < sizes[:, None]] = order[
        concat_ranges(bounds[:-1], np.minimum(sizes, k))
    ]
    return top_k


def _document_features(n_windows: np.ndarray) -> np.ndarray:
    return np.vstack(
        [np.ones(len(n_windows)), np.log(np.minimum(n_windows, _SHORT_TEXT_WINDOWS))]
    )

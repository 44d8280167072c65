"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents are split into overlapping TF-IDF passages and projected into a latent space fitted by randomised SVD
on benchmark and corpus passages. Passages with high cosine similarity to an item become candidates. The text
around each candidate is then verified by longest common subsequence (LCS) and checked for the item's answer.

A short excerpt or heavy paraphrase can match at any similarity, so other passages are also verified if they pass
one of the item's candidate filters. The filters are derived from the match rules, so no matching passage is missed.

The search runs map-side; only the matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl, pmod, struct, xxhash64

from offerlens.functions import named
from offerlens.llm.clues import CandidateFilter, CandidateFilterIndex, hash_word_ngrams
from offerlens.llm.corpus import content_key, texts, sanitized_text
from offerlens.llm.latent import (
    TERM_BITS,
    LatentIndex,
    TfidfRows,
    Passages,
    TermSpace,
    compute_idf,
    randomized_svd,
)
from offerlens.llm.scratch import Store, scratch, stored
from offerlens.llm.tasks import map_slices, release_memory
from offerlens.llm.words import TokenizedWords
from offerlens.operators.ordering import with_running_totals
from offerlens.sources.tables import create_local_table

_MATCH_SCHEMA = {
    "key": "binary",
    "item_id": "bigint",
    "cosine": "double",
    "lcs_share": "double",
}
_SAMPLE_HASH_RANGE = 2**40
# Requiring several of an item's rare words instead of one reduces false candidates. The value does not affect recall.
_FILTER_NGRAM_SIZE = 4


@dataclass(frozen=True)
class DecontaminationSettings:
    """Candidate retrieval settings and match thresholds.

    A candidate matches if ``copy_share`` of the item's words occur in order, or ``copy_run`` occur consecutively.
    It also matches as a paraphrase if ``paraphrase_share`` occur in order and the answer appears within
    ``answer_reach`` words. Items without an answer require half of the rarest third of their words instead.
    ``min_cosine`` only applies to the latent search; matches below it are found by the candidate filters.

    By default, term frequencies and the latent space are computed from all passages. Setting ``fit_passages`` fits
    the space on a hash-based document sample of about that many passages; all passages are still searched. The
    benchmark is processed in shards of at most ``shard_bytes`` plus one item to bound the broadcast size.
    """

    passage_words: int = 32
    stride: int = 16
    rank: int = 192
    oversampling: int = 16
    power_iterations: int = 1
    min_cosine: float = 0.35
    copy_share: float = 0.8
    copy_run: int = 13
    paraphrase_share: float = 0.5
    answer_reach: int = 16
    fit_passages: int | None = None
    shard_bytes: int = 2**19
    seed: int = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, cosine, lcs_share`` for each input row.

    ``benchmark`` has ``item_id, text`` and an optional ``answer`` column. ``item_ids`` lists the non-null ids of
    matched items. Each score is the maximum over all matches, or 0 if there are none. Case and punctuation are
    ignored. Documents and items that are null, empty or have no words never match, and duplicate items count once.
    """
    matches = _find_matches(docs, benchmark, settings).groupBy("key")
    matches = matches.agg(
        *named(
            ids="sort_array(collect_set(item_id))",
            cosine="max(cosine)",
            lcs="max(lcs_share)",
        )
    )
    doc_keys = texts(docs).select("doc_id", content_key("text").alias("key"))
    return doc_keys.join(stored(matches), "key", "left").select(
        "doc_id",
        *named(
            contaminated="ids IS NOT NULL",
            item_ids="nvl(ids, array())",
            cosine="nvl(cosine, 0D)",
            lcs_share="nvl(lcs, 0D)",
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_keys = (
        _find_matches(docs, benchmark, settings).select("key").hint("shuffle_hash")
    )
    keyed_docs = docs.select(
        content_key(sanitized_text()).alias("key"), struct("*").alias("row")
    )
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP that packs each row into one integer."""
    position_masks, row = {}, (full_mask := 2 ** len(first) - 1)
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    for word in second:
        if match_bits := row & position_masks.get(word, 0):
            row = (row + match_bits | row - match_bits) & full_mask
    return len(first) - row.bit_count()


@dataclass(frozen=True)
class BenchmarkItem:
    """A benchmark item represented as word hashes."""

    item_id: int | None
    words: list[int]
    answer: list[int]
    rarest: frozenset[int]

    def match(
        self,
        doc_words: np.ndarray,
        passage_start: int,
        settings: DecontaminationSettings,
    ) -> float | None:
        """Return the fraction of the item's words found in order around the passage, or None if it does not match."""
        start = max(passage_start - len(self.words), 0)
        end = passage_start + settings.passage_words + len(self.words)
        window = doc_words[start:end].tolist()
        lcs_len = lcs_length(self.words, window)
        lcs_share = lcs_len / len(self.words)
        ngram_size = settings.copy_run
        if lcs_share >= settings.copy_share or (
            lcs_len >= ngram_size
            and _ngram_set(self.words, ngram_size) & _ngram_set(window, ngram_size)
        ):
            return lcs_share
        if lcs_share < settings.paraphrase_share:
            return None
        answer_window = doc_words[
            max(start - settings.answer_reach, 0) : end + settings.answer_reach
        ].tolist()
        return lcs_share if self._is_answered(answer_window) else None

    def clues(
        self, item_idx: int, idf: np.ndarray, settings: DecontaminationSettings
    ) -> Iterator[CandidateFilter]:
        """Yield one candidate filter per :meth:`match` rule, each a necessary condition for that rule."""
        if not self.words:
            return
        words = np.array(self.words, np.uint64)
        margin = len(self.words)
        yield CandidateFilter(
            item_idx, hash_word_ngrams(words, settings.copy_run), 1, margin
        )
        yield CandidateFilter(
            item_idx, *_select_rare_words(words, idf, settings.copy_share), margin
        )
        if self.answer:
            yield CandidateFilter(
                item_idx,
                *_select_rare_words(words, idf, settings.paraphrase_share),
                margin,
            )
        else:
            rare_words = np.fromiter(self.rarest, np.uint64)
            yield CandidateFilter(
                item_idx,
                rare_words,
                math.ceil(len(rare_words) / 2),
                margin + settings.answer_reach,
            )

    def _is_answered(self, words: list[int]) -> bool:
        if self.answer:
            return tuple(self.answer) in _ngram_set(words, len(self.answer))
        return 2 * len(self.rarest.intersection(words)) >= len(self.rarest)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index for one benchmark shard."""

    settings: DecontaminationSettings
    items: list[BenchmarkItem]
    item_of_query: np.ndarray
    latent: LatentIndex
    clues: CandidateFilterIndex

    @classmethod
    def fit(
        cls,
        shard: DataFrame,
        corpus_rows: TfidfRows,
        idf: np.ndarray,
        settings: DecontaminationSettings,
    ) -> BenchmarkIndex:
        """Build the index, fitting the latent space with equal total weight on shard and corpus passages."""
        item_ids, item_texts, answers = zip(
            *shard.select("item_id", "text", "answer").collect()
        )
        size = settings.passage_words
        queries = Passages.of(item_texts, size, size)
        answer_words = TokenizedWords(answers)
        space = TermSpace.of(idf, queries)
        row_blocks = [TfidfRows(shard, size, size, 1 / len(queries.text)), corpus_rows]
        _, basis = randomized_svd(
            row_blocks,
            space,
            settings.rank,
            settings.oversampling,
            settings.power_iterations,
            settings.seed,
        )
        items = []
        for item_idx, item_id in enumerate(item_ids):
            words = queries.words.of(item_idx)
            unique_words = np.unique(words)
            rare_words = unique_words[
                np.argsort(-idf[unique_words >> (64 - TERM_BITS)])[
                    : math.ceil(len(unique_words) / 3)
                ]
            ]
            items.append(
                BenchmarkItem(
                    item_id,
                    words.tolist(),
                    answer_words.of(item_idx).tolist(),
                    frozenset(rare_words.tolist()),
                )
            )
        filters = [
            f
            for item_idx, item in enumerate(items)
            for f in item.clues(item_idx, idf, settings)
        ]
        latent_index = LatentIndex.of(space, basis, queries)
        return cls(
            settings,
            items,
            queries.text,
            latent_index,
            CandidateFilterIndex(filters, settings.copy_run),
        )

    def search(
        self, doc_texts: Sequence[str]
    ) -> Iterator[tuple[int, int | None, float, float]]:
        """Return ``(text_idx, item_id, cosine, lcs_share)`` with the best scores for each matching text and item."""
        passages = Passages.of(
            doc_texts, self.settings.passage_words, self.settings.stride
        )
        best_scores = {}
        for passage_idx, item_idx, cosine, lcs_share in self._matching_passages(
            passages
        ):
            pair = int(passages.text[passage_idx]), self.items[item_idx].item_id
            best_scores[pair] = np.maximum(
                best_scores.get(pair, 0), (min(cosine, 1), lcs_share)
            )
        return ((*pair, *scores) for pair, scores in best_scores.items())

    def _matching_passages(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, float, float]]:
        """Yield ``(passage_idx, item_idx, cosine, lcs_share)`` per match, those at or above ``min_cosine`` first."""

        def verify_candidate(passage_idx: int, item_idx: int) -> float | None:
            doc_words = passages.words.of(passages.text[passage_idx])
            return self.items[item_idx].match(
                doc_words, passages.first_word[passage_idx], self.settings
            )

        latent_matches, filter_matches = set(), {}
        for passage_idx, query_idx, cosine in self.latent.search(
            passages, self.settings.min_cosine
        ):
            pair = passage_idx, int(self.item_of_query[query_idx])
            if lcs_share := verify_candidate(*pair):
                latent_matches.add(pair)
                yield *pair, cosine, lcs_share
        for pair in self.clues.search(passages):
            if (
                pair not in latent_matches
                and pair not in filter_matches
                and (lcs_share := verify_candidate(*pair))
            ):
                filter_matches[pair] = lcs_share
        query_slices = [
            slice(*np.searchsorted(self.item_of_query, [item_idx, item_idx + 1]))
            for _, item_idx in filter_matches
        ]
        cosines = self.latent.best_cosines(
            passages, [passage_idx for passage_idx, _ in filter_matches], query_slices
        )
        for (pair, lcs_share), cosine in zip(
            filter_matches.items(), cosines, strict=True
        ):
            yield *pair, cosine, lcs_share


def build_benchmark_indexes(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
    store: Store,
) -> Iterator[BenchmarkIndex]:
    """Lazily build one index per benchmark shard."""
    size = settings.passage_words
    stride = settings.stride
    idf, n_passages = compute_idf(texts(docs), size, stride)
    n_fit_passages = max(min(settings.fit_passages or n_passages, n_passages), 1)
    fit_docs = texts(docs).select("text")
    if n_fit_passages < n_passages:
        sample_hash = pmod(
            xxhash64("text", lit(settings.seed)), lit(_SAMPLE_HASH_RANGE)
        )
        fit_docs = store(
            fit_docs.filter(
                sample_hash < _SAMPLE_HASH_RANGE * n_fit_passages // n_passages
            ).distinct()
        )

    items = store(_shard_benchmark(benchmark, settings.shard_bytes))
    for row in items.select("shard").distinct().collect():
        shard = items.filter(col("shard") == row.shard).coalesce(1)
        yield BenchmarkIndex.fit(
            shard, TfidfRows(fit_docs, size, stride, 1 / n_fit_passages), idf, settings
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return ``_MATCH_SCHEMA`` rows for each distinct text and the benchmark items it contains."""
    spark = docs.sparkSession
    keyed_docs = texts(docs).select("text", content_key("text").alias("key"))
    with scratch(spark) as store:
        shard_matches = [
            _search_shard(keyed_docs, index, store)
            for index in build_benchmark_indexes(docs, benchmark, settings, store)
        ]
        release_memory()
        return stored(
            reduce(
                DataFrame.union,
                shard_matches,
                create_local_table(spark, [], _MATCH_SCHEMA),
            ).distinct()
        )


def _search_shard(
    keyed_docs: DataFrame, index: BenchmarkIndex, store: Store
) -> DataFrame:
    broadcast_index = keyed_docs.sparkSession.sparkContext.broadcast(index)

    def search_batch(batch: pa.RecordBatch) -> list:
        keys = batch["key"].to_pylist()
        matches = broadcast_index.value.search(batch["text"].to_pylist())
        return list(
            zip(
                *(
                    (keys[text_idx], item_id, round(cosine, 4), lcs_share)
                    for text_idx, item_id, cosine, lcs_share in matches
                )
            )
        )

    try:
        return store(
            map_slices(
                keyed_docs,
                search_batch,
                ", ".join(map(" ".join, _MATCH_SCHEMA.items())),
            )
        )
    finally:
        broadcast_index.unpersist()


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> DataFrame:
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitized_text().alias("text"),
        nvl(answer, lit("")),
    )
    items = items.toDF("item_id", "text", "answer").distinct()
    sized_items = items.select(
        "*",
        *named(
            place="xxhash64(item_id, text, answer)",
            size="octet_length(text || answer) + 8",
        ),
    )
    running_totals = with_running_totals(sized_items, ["place"], ["size"])
    return running_totals.selectExpr(
        "item_id", "text", "answer", f"cum_size DIV {shard_bytes} AS shard"
    )


def _select_rare_words(
    words: np.ndarray, idf: np.ndarray, min_share: float
) -> tuple[np.ndarray, int]:
    """Return the rarest words and their minimum hit count in any text containing ``min_share`` of ``words``.

    The selected words cover more positions than such a text can omit, so the difference is a lower bound on its hits.
    """
    max_missing = sum(count / len(words) >= min_share for count in range(1, len(words)))
    unique_words, counts = np.unique(words, return_counts=True)
    order = np.argsort(-idf[unique_words >> (64 - TERM_BITS)])
    cum_counts = counts[order].cumsum()
    cutoff = np.searchsorted(
        cum_counts, min(max_missing + _FILTER_NGRAM_SIZE, len(words))
    )
    return unique_words[order[: cutoff + 1]], int(cum_counts[cutoff]) - max_missing


def _ngram_set(words: list[int], ngram_size: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[start:] for start in range(ngram_size))))

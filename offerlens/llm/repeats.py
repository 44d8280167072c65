"""Exact substring deduplication: find and remove long repeated byte strings with enhanced suffix arrays.

A single suffix array would be many times the size of the corpus, so it is built in buckets. Every window of
``min_bytes`` has an anchor (its minimizer: the fixed-length substring with the lowest hash), and identical windows
have the same anchor. Consecutive windows that share an anchor form a context. Contexts whose anchor occurs more
than once are partitioned by anchor, and a stack scan of their suffix array finds the maximal repeats and all
their occurrences.

Hashes only determine bucketing; every repeat is verified on the bytes. Identical texts and contexts are
deduplicated into pieces (distinct strings with a copy count), so only one copy is processed. The contexts of a
hot anchor are processed recursively with longer anchors. At the last level the anchor is the whole window, so no
bucket remains oversized.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id

from offerlens.functions import named
from offerlens.llm.corpus import content_key, texts
from offerlens.llm.scratch import Store, scratch, stored
from offerlens.llm.suffix_array import (
    DIVERSE,
    common_prefix_length,
    longest_maximal_repeats,
    maximal_intervals,
)
from offerlens.llm.tasks import (
    map_partitions,
    map_slices,
    slice_batches,
    rebatch_by_key,
)
from offerlens.llm.words import SpanHasher, mix64

_PLACE_BITS = 2**32 - 1
_SPANS = "sort_array(collect_list(struct(start, end)))"
_SUFFIX = ("piece", "tag", "n_copies", "content")


@dataclass(frozen=True)
class RepeatSettings:
    """``min_bytes`` is the minimum repeat length. ``bucket_contexts`` caps bucket size without affecting results."""

    min_bytes: int = 200
    bucket_contexts: int = 4096

    @property
    def anchor_lengths(self) -> list[int]:
        """Anchor lengths in ascending order. Short anchors are fewer and cheaper; long ones are more selective."""
        return sorted(
            {
                max(1, self.min_bytes // 4),
                max(1, self.min_bytes * 7 // 8),
                self.min_bytes,
            }
        )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id, n_bytes, spans, kept``. ``spans`` holds the merged removed ranges as
    ``start, end`` byte offsets into the UTF-8 text. ``kept`` holds the remaining bytes and may contain partial
    characters. All occurrences are removed, including overlapping ones within a text, so no copy of a duplicate
    row is retained. Null, empty and short texts have nothing removed.
    """

    def remove_spans(batch: pa.RecordBatch) -> list:
        contents = batch["content"].to_pylist()
        removed_spans = []
        cleaned_contents = []
        for content, spans in zip(contents, _spans_to_arrays(batch["spans"])):
            merged_spans = _merge_spans(*spans).T.tolist() if spans.size else []
            removed_spans.append(list(map(tuple, merged_spans)))
            bounds = [0, *chain.from_iterable(merged_spans), len(content)]
            cleaned_contents.append(
                b"".join(
                    [
                        content[start:end]
                        for start, end in zip(bounds[0::2], bounds[1::2])
                    ]
                )
            )
        return [
            batch["doc_id"],
            list(map(len, contents)),
            removed_spans,
            cleaned_contents,
        ]

    keyed = _with_content_key(docs)
    with scratch(docs.sparkSession) as store:
        repeats = _find_repeat_spans(
            store(_distinct_long_texts(keyed, settings)),
            settings,
            settings.anchor_lengths,
            True,
            store,
        )
        spans = stored(repeats.groupBy("key").agg(*named(spans=_SPANS)))
    docs_with_spans = keyed.join(spans.hint("shuffle_hash"), "key", "left").drop("key")
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return map_slices(docs_with_spans, remove_spans, schema, by="content")


def repeat_groups(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least ``min_bytes``.

    The columns are ``repeat_id, length, n_occurrences, doc_id, start``, with lengths and offsets in bytes. A
    maximal repeat occurs at least twice and cannot be extended in either direction without losing an occurrence.
    Repeats nest, so a large cluster of near-duplicates has far more repeats than documents;
    :func:`remove_repeats` does not enumerate them. Null, empty, short and duplicate rows are handled as in that
    function.

    The bucket scan finds candidate start offsets. The suffixes at those offsets, up to the end of the repeated
    run, are sorted by Spark and streamed through the same stack scan. The interval tree of a string with many
    distinct continuations is first split into subtrees, so that no scan covers more than one bucket of suffixes.
    """
    keyed = _with_content_key(docs)
    with scratch(docs.sparkSession) as store:
        pieces = store(_distinct_long_texts(keyed, settings))
        repeats = _find_repeat_spans(
            pieces, settings, settings.anchor_lengths, False, store
        )
        starts = store(
            _describe_repeat_starts(
                pieces.join(repeats.groupBy("key").agg(*named(spans=_SPANS)), "key"),
                settings,
            )
        )
        preceding_bytes = starts.groupBy("anchor").agg(
            *named(least="min(tag)", most="max(tag)")
        )
        left_diverse = store(
            preceding_bytes.filter(f"least < most OR least = {DIVERSE}").select(
                "anchor"
            )
        )

        substrings = _extract_substrings(pieces, starts.join(left_diverse, "anchor"))
        substrings = store(
            substrings.withColumn(
                "key", concat("key", col("tag").cast("string").cast("binary"))
            )
        )
        suffixes = store(_deduplicate_by_key(substrings, "anchor", "tag"))
        groups = reduce(
            DataFrame.unionByName, _find_repeat_members(suffixes, settings, store)
        )
        matches = (
            store(groups)
            .join(suffixes.select("piece", "key"), "piece")
            .join(substrings, "key")
        )
        matches = stored(
            matches.selectExpr(
                "parent AS key",
                "repeat_id",
                "length",
                "n_occurrences",
                "offset AS start",
            )
        )
    return matches.join(keyed, "key").select(
        "repeat_id", "length", "n_occurrences", "doc_id", "start"
    )


def _with_content_key(docs: DataFrame) -> DataFrame:
    return texts(docs).select(
        "doc_id",
        col("text").cast("binary").alias("content"),
        content_key("text").alias("key"),
    )


def _distinct_long_texts(keyed: DataFrame, settings: RepeatSettings) -> DataFrame:
    return _deduplicate_by_key(
        keyed.filter(F.length("content") >= settings.min_bytes).withColumn(
            "n_copies", lit(1)
        )
    )


def _deduplicate_by_key(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per key with a unique ``piece`` ID, ``content``, total ``n_copies`` and ``extra_cols``."""
    pieces = df.groupBy("key", "content", *extra_cols).agg(
        *named(n_copies="sum(n_copies)")
    )
    return pieces.withColumn("piece", monotonically_increasing_id())


def _find_repeat_spans(
    pieces: DataFrame,
    settings: RepeatSettings,
    anchor_lengths: list[int],
    merge: bool,
    store: Store,
) -> DataFrame:
    """Return ``key, start, end`` for the repeats in materialised ``pieces``, clipped to their contexts.

    If ``merge`` is set, overlapping or adjacent spans are merged within each context.
    """
    anchor_length, *remaining_lengths = anchor_lengths

    def compute_anchors(batch: pa.RecordBatch) -> list:
        row_idx, *contexts = _extract_contexts(
            batch["content"].to_pylist(), settings.min_bytes, anchor_length
        )
        return [
            batch["piece"].take(row_idx),
            batch["n_copies"].take(row_idx),
            *contexts,
        ]

    with scratch(pieces.sparkSession) as temp_store:
        schema = "piece long, n_copies long, anchor long, start int, end int"
        anchors = temp_store(
            map_slices(
                pieces.select("piece", "n_copies", "content"),
                compute_anchors,
                schema,
                by="content",
            )
        )
        is_oversized = (
            f"int(count(*) > {settings.bucket_contexts})" if remaining_lengths else "0"
        )
        counts = anchors.groupBy("anchor").agg(
            *named(n_places="sum(n_copies)", tag=is_oversized)
        )
        repeated_anchors = temp_store(counts.filter("n_places > 1").drop("n_places"))
        has_oversized = not repeated_anchors.filter("tag = 1").isEmpty()
        substrings = store(
            _extract_substrings(
                pieces, anchors.join(repeated_anchors.hint("shuffle_hash"), "anchor")
            )
        )

    contexts = _deduplicate_by_key(substrings.filter("tag = 0"), "anchor").drop("piece")
    repeats = map_partitions(
        contexts.repartition("anchor").sortWithinPartitions("anchor"),
        lambda batches: (
            _scan_buckets(rows, settings.min_bytes, merge)
            for rows in rebatch_by_key(batches, "anchor")
        ),
        "key binary, start int, end int",
    )
    if has_oversized:
        repeats = repeats.union(
            _find_repeat_spans(
                store(_deduplicate_by_key(substrings.filter("tag = 1"))),
                settings,
                remaining_lengths,
                merge,
                store,
            )
        )
    return substrings.join(store(repeats), "key").selectExpr(
        "parent AS key", "offset + start AS start", "offset + end AS end"
    )


def _extract_contexts(
    contents: list[bytes], window_size: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each context's row index, anchor hash, start and end. Ties in a window resolve to the leftmost anchor."""
    sizes = np.array([len(content) for content in contents])
    offsets = sizes.cumsum() - sizes
    hashes = SpanHasher(np.frombuffer(b"".join(contents), np.uint8)).windows(
        anchor_length
    )
    minimizers = hashes & ~np.uint64(_PLACE_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_size - anchor_length + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[offsets] = is_boundary[offsets + sizes - window_size + 1] = True
    bounds = np.flatnonzero(is_boundary)
    row_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    starts = bounds[:-1] - offsets[row_idx]
    ends = bounds[1:] - offsets[row_idx] + window_size - 1
    anchors = mix64(hashes[minimizers[bounds[:-1]] & _PLACE_BITS]).view(np.int64)
    within_row = ends <= sizes[row_idx]
    return (
        row_idx[within_row],
        anchors[within_row],
        starts[within_row],
        ends[within_row],
    )


def _extract_substrings(pieces: DataFrame, wanted: DataFrame) -> DataFrame:
    """Extract the ``piece, start, end`` ranges listed in ``wanted``, passing through ``anchor`` and ``tag``."""

    def extract_batch(batch: pa.RecordBatch) -> list:
        contents = batch["content"].to_pylist()
        row_idx = batch["wanted"].value_parent_indices()
        starts, ends, anchors, tags = batch["wanted"].flatten().flatten()
        spans = zip(*(column.to_numpy().tolist() for column in (row_idx, starts, ends)))
        substrings = [contents[i][start:end] for i, start, end in spans]
        return [
            batch["key"].take(row_idx),
            batch["n_copies"].take(row_idx),
            starts,
            anchors,
            tags,
            substrings,
        ]

    piece_spans = wanted.groupBy("piece").agg(
        *named(wanted="sort_array(collect_list(struct(start, end, anchor, tag)))")
    )
    rows = pieces.select("piece", "key", "content", "n_copies").join(
        piece_spans.hint("shuffle_hash"), "piece"
    )
    schema = (
        "parent binary, n_copies long, offset int, anchor long, tag int, content binary"
    )
    return map_slices(rows, extract_batch, schema, by="content").withColumn(
        "key", content_key("content")
    )


def _scan_buckets(rows: pa.Table, min_bytes: int, merge: bool) -> list:
    """Find repeats among the distinct contexts in ``rows``, which must hold complete buckets."""
    contents = rows["content"].to_pylist()
    bucket_sizes = np.unique(rows["anchor"].to_numpy(), return_counts=True)[1]
    # Windows within a context are all distinct, so the only context in a bucket can repeat only as a whole.
    n_suffixes = np.where(
        np.repeat(bucket_sizes, bucket_sizes) > 1,
        [len(content) - min_bytes + 1 for content in contents],
        1,
    )
    duplicate_idx = np.flatnonzero(rows["n_copies"].to_numpy() > 1)
    strings = contents + [contents[i] for i in duplicate_idx]
    repeats = longest_maximal_repeats(
        strings, np.append(n_suffixes, np.ones_like(duplicate_idx)), min_bytes
    )
    row_idx, starts, ends = repeats[:, repeats[0] < len(contents)]
    if merge and len(row_idx):
        (row_idx, _), (starts, ends) = np.divmod(
            _merge_spans(*(row_idx * 2 * min_bytes + [starts, ends])), 2 * min_bytes
        )
    return [rows["key"].take(row_idx).combine_chunks(), starts, ends]


def _describe_repeat_starts(pieces: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each repeat start with the end of its run, its first window's hash and the preceding byte (``tag``)."""

    def describe_batch(batch: pa.RecordBatch) -> list:
        records = []
        columns = (
            batch["piece"].to_pylist(),
            batch["content"].to_pylist(),
            _spans_to_arrays(batch["spans"]),
        )
        for piece, content, spans in zip(*columns):
            run_starts, run_ends = _merge_spans(*spans)
            for start, end in zip(
                spans[0].tolist(),
                run_ends[run_starts.searchsorted(spans[0], "right") - 1].tolist(),
            ):
                anchor = (
                    xxhash.xxh3_64_intdigest(
                        content[start : start + settings.min_bytes]
                    )
                    >> 1
                )
                records.append(
                    (
                        piece,
                        start,
                        end,
                        anchor,
                        content[start - 1] if start else DIVERSE,
                    )
                )
        return list(zip(*records))

    return map_slices(
        pieces,
        describe_batch,
        "piece long, start int, end int, anchor long, tag int",
        by="content",
    )


def _find_repeat_members(
    suffixes: DataFrame, settings: RepeatSettings, store: Store
) -> Iterator[DataFrame]:
    """Yield ``piece, repeat_id, length, n_occurrences`` DataFrames whose union lists each maximal repeat's suffixes.

    An oversized subtree is split along the path to a pivot suffix. Intervals on that path are derived from counts,
    and all others lie in the subtrees that branch off it. Because the pivot is chosen by hash, those subtrees are
    on average at most half as large, regardless of the tree's depth or skew.
    """
    schema = "piece long, repeat_id string, length int, n_occurrences long"
    suffixes = suffixes.selectExpr("string(anchor) AS subtree", *_SUFFIX)
    while True:
        aggs = named(
            n_suffixes="count(*)", pivot="min_by(content, xxhash64(piece, subtree))"
        )
        pivots = store(
            suffixes.groupBy("subtree")
            .agg(*aggs)
            .filter(col("n_suffixes") > settings.bucket_contexts)
        )
        has_oversized = not pivots.isEmpty()
        small_subtrees = (
            store(suffixes.join(pivots, "subtree", "left_anti"))
            if has_oversized
            else suffixes
        )
        sorted_suffixes = small_subtrees.repartition("subtree").sortWithinPartitions(
            "subtree", "content"
        )
        yield map_partitions(
            sorted_suffixes,
            lambda batches: _scan_suffixes(batches, settings.min_bytes),
            schema,
        )
        if not has_oversized:
            return
        partitioned = store(_partition_by_pivot(suffixes.join(pivots, "subtree")))
        yield _find_pivot_path_members(partitioned, settings.min_bytes, store)
        suffixes = partitioned.filter("common < length(content)").selectExpr(
            "branch AS subtree", *_SUFFIX
        )


def _partition_by_pivot(suffixes: DataFrame) -> DataFrame:
    """Assign each suffix to a ``branch`` based on where it diverges from its pivot.

    Also adds the length (``common``) and hash (``repeat_id``) of their longest common prefix (LCP).
    """

    def assign_branches(batch: pa.RecordBatch) -> list:
        assignments = []
        for content, pivot in zip(
            batch["content"].to_pylist(), batch["pivot"].to_pylist()
        ):
            lcp = common_prefix_length(content, pivot)
            assignments.append(
                (
                    lcp,
                    *(
                        xxhash.xxh3_128_hexdigest(content[:end])
                        for end in (lcp, lcp + 1)
                    ),
                )
            )
        return [*batch.drop_columns("pivot").columns, *zip(*assignments)]

    rows = suffixes.selectExpr(
        "subtree", *_SUFFIX, "substring(pivot, 1, length(content)) AS pivot"
    )
    base_schema = "subtree string, piece long, tag int, n_copies long, content binary"
    return map_slices(
        rows,
        assign_branches,
        f"{base_schema}, common int, repeat_id string, branch string",
        by="content",
    )


def _find_pivot_path_members(
    partitioned: DataFrame, min_bytes: int, store: Store
) -> DataFrame:
    """Return the members of the maximal repeats that are prefixes of a pivot.

    The path to a pivot has at most one branching node per byte.
    """
    node_aggs = named(n_copies="sum(n_copies)", least="min(tag)", most="max(tag)")
    nodes = (
        partitioned.filter(col("common") >= min_bytes)
        .groupBy("subtree", "common", "repeat_id")
        .agg(*node_aggs)
    )
    window = "OVER (PARTITION BY subtree ORDER BY common DESC)"
    totals = named(
        n_occurrences=f"sum(n_copies) {window}",
        least=f"min(least) {window}",
        most=f"max(most) {window}",
    )
    intervals = nodes.select(
        "subtree", "repeat_id", col("common").alias("length"), *totals
    )
    maximal = store(
        intervals.filter(f"n_occurrences > 1 AND (least < most OR least = {DIVERSE})")
    )
    members = (
        partitioned.select("subtree", "piece", "common")
        .join(maximal, "subtree")
        .filter("common >= length")
    )
    return members.select("piece", "repeat_id", "length", "n_occurrences")


def _scan_suffixes(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[list]:
    """Yield the members of each maximal repeat, buffering only an ID and a count per suffix in the current bucket."""
    rows = (
        row for batch in slice_batches(batches, "content") for row in batch.to_pylist()
    )
    for _, bucket in groupby(rows, itemgetter("subtree")):
        piece_ids, totals, current_row = array("q"), array("q", [0]), {}

        def iter_lcp_entries() -> Iterator[tuple[int, int]]:
            for row, next_row in pairwise(chain(bucket, [{"content": b""}])):
                current_row.update(row)
                lcp = common_prefix_length(row["content"], next_row["content"])
                # Emit a duplicated suffix twice so that it forms its own interval.
                for length, n_copies in (
                    (len(row["content"]), row["n_copies"] - 1),
                    (lcp, 1),
                ):
                    if n_copies:
                        piece_ids.append(row["piece"])
                        totals.append(totals[-1] + n_copies)
                        yield length if length >= min_bytes else 0, row["tag"]

        for length, start, end in maximal_intervals(iter_lcp_entries()):
            members = np.unique(piece_ids[start:end])
            metadata = (
                xxhash.xxh3_128_hexdigest(current_row["content"][:length]),
                length,
                totals[end] - totals[start],
            )
            yield [members, *([value] * len(members) for value in metadata)]


def _spans_to_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """Convert each row's spans to a (2, n) array of starts and ends."""
    spans = np.stack([field.to_numpy() for field in column.flatten().flatten()])
    return np.split(
        spans, column.value_lengths().fill_null(0).to_numpy().cumsum()[:-1], axis=1
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into maximal runs. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_gap = starts[1:] > max_ends[:-1]
    return np.stack(
        [starts[np.append(True, is_gap)], max_ends[np.append(is_gap, True)]]
    )

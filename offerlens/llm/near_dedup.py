"""Near-duplicate clustering using ProbMinHash signatures, LSH banding and exact verification.

1. Deduplicate identical texts into one node with a signature. Nodes that match on a full band share a bucket.
2. Merge buckets with identical members into one candidate group to avoid verifying a pair once per band.
3. Verify each group in one tile, a size-limited set of texts. Larger groups are split into blocks, with the
   group's smallest node replicated to each as a pivot. This connects any number of true near duplicates in
   linear time.
4. Resolve the unmatched nodes of each large group exactly. Prune those with too much unique content to reach the
   similarity threshold, and compare the rest against every block of their group.
5. Merge the edges, at most one per text and tile, into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length, struct

from offerlens.functions import array, named
from offerlens.llm import probminhash
from offerlens.llm.components import connected_components
from offerlens.llm.corpus import content_key, id_sort_key, select_docs_by_key, texts
from offerlens.llm.probminhash import REGISTER_TYPE, Shingles
from offerlens.llm.scratch import Store, scratch, stored
from offerlens.llm.tasks import (
    map_partitions,
    map_slices,
    slice_batches,
    rebatch_by_key,
)


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity and partitioning settings for near-duplicate detection.

    Texts are linked if the probability Jaccard similarity of their weighted word shingles is at least
    ``threshold``. A text is a candidate if it shares at least ``min_shared_bands`` bands with any other texts, which
    filters out most texts that share only boilerplate. With the defaults, the false negative rate for a pair exactly
    at the threshold is 3 in a million. The block sizes limit task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_registers: int = 4
    min_shared_bands: int = 4
    block_texts: int = 1024
    block_bytes: int = 4 * 2**20


def near_duplicate_clusters(
    docs_df: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, class_id, class_size, kept`` for each input row.

    A cluster is a connected component of similar or identical texts. ``class_id`` is its smallest ``doc_id`` (null
    if it has none), and ``kept`` flags that document. If several texts share that id, only one is flagged, along with
    any duplicates of its row. Word comparison ignores case and punctuation. A text shorter than one shingle matches
    only texts with the same words. A text that is null, empty or has no words matches only its exact duplicates.
    """
    keyed_df = texts(docs_df).select("doc_id", content_key("text").alias("key"))
    return keyed_df.join(_cluster_texts(docs_df, settings), "key").selectExpr(
        "doc_id", "class_id", "class_size", "is_first AND doc_id <=> class_id AS kept"
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return exactly one ``kept`` row per cluster from :func:`near_duplicate_clusters`, with all input columns."""
    return select_docs_by_key(
        docs_df, _cluster_texts(docs_df, settings).filter("is_first")
    )


def _cluster_texts(docs_df: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return ``key, class_id, class_size, is_first`` for each distinct text."""
    keyed_df = texts(docs_df).withColumn("key", content_key("text"))
    with scratch(docs_df.sparkSession) as store:
        nodes_df = store(_build_nodes(keyed_df, settings))
        candidates_df = nodes_df.join(
            _find_candidate_groups(nodes_df, settings, store), "node"
        ).hint("shuffle_hash")
        candidates_df = keyed_df.join(candidates_df, "key").filter(
            "doc_id <=> first_id"
        )
        candidates_df = store(
            candidates_df.select(
                "node", "groups", "n_bytes", "signature", "text"
            ).dropDuplicates(["node"])
        )

        roots_df = connected_components(
            _build_verified_edges(candidates_df, settings, store), store
        )
        members_df = nodes_df.join(roots_df, "node", "left").selectExpr(
            "key", "first_id", "n_rows", "nvl(root, node) AS root"
        )
        representative = F.min(struct(id_sort_key("first_id").alias("order"), "key"))
        clusters_df = store(
            members_df.groupBy("root").agg(
                representative.alias("first"), F.sum("n_rows").alias("class_size")
            )
        )
        columns = (
            "key",
            "first.order.id AS class_id",
            "class_size",
            "key = first.key AS is_first",
        )
        return stored(members_df.join(clusters_df, "root").selectExpr(*columns))


def _build_nodes(keyed_df: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> list:
        shingles = Shingles.of(batch["text"].to_pylist(), settings.shingle_words)
        registers = probminhash.compute_signatures(
            shingles, settings.n_bands * settings.band_registers
        )
        return [
            batch["key"],
            batch["doc_id"],
            batch["n_bytes"],
            [row.tobytes() for row in registers],
        ]

    sized_df = keyed_df.withColumn("n_bytes", octet_length("text"))
    signatures_df = map_slices(
        sized_df,
        compute_batch_signatures,
        "key binary, doc_id long, n_bytes int, signature binary",
    )
    distinct_df = signatures_df.groupBy("key", "n_bytes", "signature").agg(
        *named(first_id="min(doc_id)", n_rows="count(*)")
    )
    return distinct_df.withColumn("node", monotonically_increasing_id())


def _find_candidate_groups(
    nodes_df: DataFrame, settings: NearDedupSettings, store: Store
) -> DataFrame:
    """Return ``node, groups`` for nodes that share enough bands. Each group id is a hash of its member set."""
    band_bytes = settings.band_registers * REGISTER_TYPE.itemsize
    bands_expr = array(
        f"xxhash64({i}, substr(signature, {i * band_bytes + 1}, {band_bytes}))"
        for i in range(settings.n_bands)
    )
    node_buckets_df = nodes_df.selectExpr("node", f"explode({bands_expr}) AS bucket")
    buckets_df = node_buckets_df.groupBy("bucket").agg(
        *named(n_nodes="count(*)", group="bit_xor(xxhash64(node))")
    )
    shared_buckets_df = store(buckets_df.filter("n_nodes > 1").drop("n_nodes")).hint(
        "shuffle_hash"
    )
    memberships_df = node_buckets_df.join(shared_buckets_df, "bucket")
    node_groups_df = memberships_df.groupBy("node").agg(
        *named(n_bands="count(*)", groups="collect_set(group)")
    )
    return node_groups_df.filter(col("n_bands") >= settings.min_shared_bands).drop(
        "n_bands"
    )


def _build_verified_edges(
    candidates_df: DataFrame, settings: NearDedupSettings, store: Store
) -> DataFrame:
    """Return verified edges ``a, b`` with the same connectivity as all near-duplicate pairs within each group."""
    n_blocks_expr = f"ceil(greatest(count(*) / {settings.block_texts}, sum(n_bytes) / {settings.block_bytes}))"
    n_blocks_expr = f"least(count(*), {n_blocks_expr})"
    members_df = candidates_df.selectExpr("node", "n_bytes", "explode(groups) AS group")
    group_stats_df = members_df.groupBy("group").agg(
        *named(n_nodes="count(*)", n_blocks=n_blocks_expr, pivot="min(node)")
    )
    members_df = members_df.join(store(group_stats_df.filter("n_nodes > 1")), "group")

    blocks_expr = f"IF(node = pivot, {_all_blocks_expr('n_blocks')}, array({_hash_block_expr('n_blocks')}))"
    assignments_df = members_df.selectExpr(
        "node", "group", "0 AS side", f"explode({blocks_expr}) AS block"
    )
    edges_df = store(_link_tiles(assignments_df, candidates_df, settings))
    large_groups_df = members_df.filter("n_blocks > 1")
    if large_groups_df.isEmpty():
        return edges_df

    pivot_edges_df = edges_df.selectExpr("group", "a AS node", "b AS pivot")
    isolated_df = _find_isolated_nodes(
        candidates_df.join(large_groups_df, "node", "left_semi"), settings
    )
    unmatched_df = large_groups_df.filter("node != pivot").join(
        pivot_edges_df, ["group", "node", "pivot"], "left_anti"
    )
    unmatched_df = store(unmatched_df.join(isolated_df, "node", "left_anti"))
    side_counts_df = store(
        unmatched_df.groupBy("group").agg(*named(n_sides=n_blocks_expr))
    )
    unmatched_assignments_df = unmatched_df.join(side_counts_df, "group").selectExpr(
        "node",
        "group",
        f"{_hash_block_expr('n_sides')} AS side",
        f"explode({_all_blocks_expr('n_blocks')}) AS block",
    )
    member_assignments_df = large_groups_df.join(side_counts_df, "group").selectExpr(
        "node",
        "group",
        f"explode({_all_blocks_expr('n_sides')}) AS side",
        f"{_hash_block_expr('n_blocks')} AS block",
    )
    return edges_df.union(
        _link_tiles(
            unmatched_assignments_df.union(member_assignments_df),
            candidates_df,
            settings,
        )
    )


def _link_tiles(
    assignments_df: DataFrame, candidates_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Within each tile ``group, side, block``, link every node ``a`` to the smallest node ``b`` in its cluster."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for rows in rebatch_by_key(batches, "tile"):
            bounds = pairwise(_run_bounds(rows["tile"].to_numpy()))
            yield np.concatenate(
                [_link_tile(rows[start:end], settings) for start, end in bounds], axis=1
            )

    assignment_expr = (
        "named_struct('tile', xxhash64(group, side, block), 'group', group)"
    )
    node_tiles_df = assignments_df.groupBy("node").agg(
        *named(seats=f"collect_set({assignment_expr})")
    )
    tile_members_df = candidates_df.join(node_tiles_df, "node").selectExpr(
        "inline(seats)", "node", "signature", "text"
    )
    tiles_df = tile_members_df.repartition("tile").sortWithinPartitions("tile", "node")
    return map_partitions(tiles_df, link_partition, "group long, a long, b long")


def _link_tile(tile: pa.Table, settings: NearDedupSettings) -> np.ndarray:
    shingle_batches = [
        Shingles.of(batch["text"].to_pylist(), settings.shingle_words)
        for batch in slice_batches(tile.to_batches())
    ]
    registers = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), REGISTER_TYPE
    ).reshape(len(tile), -1)
    nodes = tile["node"].to_numpy()
    roots = nodes[
        probminhash.cluster_by_similarity(
            Shingles.joined(shingle_batches), registers, settings.threshold
        )
    ]
    return np.stack([tile["group"].to_numpy(), nodes, roots])[:, nodes != roots]


def _find_isolated_nodes(
    candidates_df: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the nodes whose unique shingles carry too much weight for any similarity to reach the threshold."""

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingles = Shingles.of(batch["text"].to_pylist(), settings.shingle_words)
        return [
            np.repeat(batch["node"].to_numpy(), shingles.sizes),
            shingles.hashes.view(np.int64),
            shingles.shares,
        ]

    shingles_df = map_slices(
        candidates_df.select("node", "text"),
        explode_shingles,
        "node long, shingle long, share double",
    )
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        *named(n_nodes="count(*)", node="min(node)", share="min(share)")
    )
    unique_weights_df = (
        shingle_stats_df.filter("n_nodes = 1")
        .groupBy("node")
        .agg(*named(share="round(sum(share), 6)"))
    )
    return unique_weights_df.filter(
        col("share") > round(1 - settings.threshold, 6)
    ).select("node")


def _run_bounds(values: np.ndarray) -> list[int]:
    return [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]


def _hash_block_expr(count_col: str) -> str:
    return f"pmod(xxhash64(node, group), {count_col})"


def _all_blocks_expr(count_col: str) -> str:
    return f"sequence(0, {count_col} - 1)"

"""Binned, bit-packed training data, cached on the executors for the hundreds of passes that boosting makes.

Each pass is one shuffle-free Spark job in which every task builds histograms of the loss terms per leaf, feature
and bin. Two things keep it fast. First, the bin indices of several features are packed into one code, and the
leaves of several trees into one slot index, so a single ``bincount`` by slot and code covers them all. Second,
each task holds enough rows to amortise its scheduling overhead.
Each block holds a single class, so one sum per histogram cell can encode both a term and the row count.

Rows are sampled by key and the sums are exact, so the trees do not depend on partitioning.
"""

from __future__ import annotations

import gc
import math
import operator
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from offerlens.models.examples import INPUTS, KEY, get_or_compute
from offerlens.models.trees import Tree, to_feature_matrix
from offerlens.sources.files import FileStore
from offerlens.sources.shipping import ship_library
from offerlens.sources.workspace import get_shared_folder

# One bincount has a cell per slot and code value, and should fit in the CPU cache.
_CODE_BITS = 10
_MAX_SLOTS = 64

# Rows are distributed to tasks in small chunks, which are then coalesced into blocks.
_PIECE_ROWS = 2_500
_BLOCK_ROWS = 200_000
_MAX_TASK_ROWS = 2_000_000
# Above this many tasks, partial sums are reduced on the executors before reaching the driver.
_MAX_COLLECTED = 128
# Larger than a task's working arrays, so the allocator reuses their memory (see _settle_worker).
_REUSED_BYTES = 30 * 2**20

# Finished trees are sent with each pass until this many accumulate and are merged into the cached margins.
_TREES_PER_FOLD = 8
_TREES_PER_CHECKPOINT = 10 * _TREES_PER_FOLD


class Booster(Protocol):
    """The trainer interface required to build histograms."""

    positive_weight: float
    row_share: float
    rows_per_task: int
    seed: int

    def terms(
        self, label: int, scores: np.ndarray, weight: float
    ) -> Sequence[np.ndarray]:
        """Return one or two per-row terms to sum, each bounded in magnitude by the row weight.

        With a single term, the histograms also hold the row counts of classes 1 and 0, in that order.
        """


class Block(NamedTuple):
    """A batch of rows from a single class. Rows lie along the last axis of each array."""

    label: int
    keys: np.ndarray
    codes: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class BinLayout:
    """Bit-packing layout: ``(code index, bit offset, bit width)`` per feature, and the bits used in each code."""

    fields: list[tuple[int, int, int]]
    code_bits: list[int]

    @classmethod
    def of(cls, edges: Sequence[np.ndarray]) -> BinLayout:
        """Assign each feature, widest first, to the first code with enough free bits (first-fit decreasing)."""
        widths = [len(feature_edges).bit_length() for feature_edges in edges]
        fields = {}
        used_bits = []
        for feature, width in sorted(enumerate(widths), key=lambda pair: -pair[1]):
            code = next(
                (
                    code
                    for code, bits in enumerate(used_bits)
                    if bits + width <= _CODE_BITS
                ),
                len(used_bits),
            )
            if code == len(used_bits):
                used_bits.append(0)
            fields[feature] = code, used_bits[code], width
            used_bits[code] += width
        return cls([fields[feature] for feature in range(len(edges))], used_bits)

    def pack(self, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Pack per-feature bin indices into codes."""
        codes = np.zeros((len(self.code_bits), len(bins[0])), np.uint16)
        for feature_bins, (code, shift, _) in zip(bins, self.fields, strict=True):
            codes[code] |= feature_bins.astype(np.uint16) << shift
        return codes

    def exceeds(self, codes: np.ndarray, feature: int, cut: float) -> np.ndarray:
        """Return a mask of the rows whose bin index for ``feature`` is greater than ``cut``."""
        code, shift, width = self.fields[feature]
        if shift + width == self.code_bits[code]:
            return codes[code] >= ((int(cut) + 1) << shift)
        return (codes[code] & ((2**width - 1) << shift)) > (int(cut) << shift)

    def by_feature(self, code_histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Convert per-code histograms to per-feature histograms, concatenated along the last axis."""
        remaining, histograms = list(code_histograms), {}
        for feature, (code, shift, width) in sorted(
            enumerate(self.fields), key=lambda pair: pair[1], reverse=True
        ):
            sums = remaining[code].reshape(
                *remaining[code].shape[:-1], 2**width, 2**shift
            )
            histograms[feature], remaining[code] = sums.sum(axis=-1), sums.sum(axis=-2)
        return np.concatenate(
            [histograms[feature] for feature in range(len(histograms))], axis=-1
        )


class BinnedRows:
    """Cached training rows for one fit, with their margins from the trees added so far. Close it to release the cache.

    ``edges`` holds each feature's ascending upper bin edges, excluding the last bin. Trees split on bin indices.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        edges: Sequence[np.ndarray],
        booster: Booster,
    ) -> None:
        self._spark = rows.sparkSession
        self._booster = booster
        self._packing = BinLayout.of(edges)
        ship_library(self._spark)
        get_shared_folder(self._spark)
        # Adding then subtracting this rounds a term to the precision of the largest sum, which makes all sums exact.
        self._rounder = 3.0 * 2 ** math.ceil(
            math.log2(n_rows * max(booster.positive_weight, 1))
        )
        parallelism = min(
            math.ceil(n_rows / booster.rows_per_task),
            self._spark.sparkContext.defaultParallelism,
        )
        self._n_tasks = max(parallelism, math.ceil(n_rows / _MAX_TASK_ROWS))
        cache_key = "pieces", self._n_tasks, *map(tuple, edges)
        pieces = get_or_compute(
            rows, cache_key, partial(_pieces, rows, edges, self._packing, self._n_tasks)
        )
        self._blocks = pieces.mapPartitions(_coalesce_blocks).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._recent = []
        self._n_trees = 0
        self._checkpoint = None
        self._outdated = []

    def histograms(
        self, trees: Mapping[int, Tree], leaves: Sequence[int] = ()
    ) -> dict[int, np.ndarray]:
        """Return ``(term, leaf, feature, bin)`` histograms of each tree's sampled rows, keyed by tree number.

        For a single tree, ``leaves`` restricts the result to those leaves. Rows in other leaves then add little cost.
        """
        accumulate = partial(
            _accumulate_histograms,
            self._booster,
            self._packing,
            self._rounder,
            self._recent,
            trees,
            leaves,
        )
        partials = self._blocks.mapPartitionsWithIndex(accumulate)
        sums = (
            sum(partials.collect())
            if self._n_tasks <= _MAX_COLLECTED
            else partials.treeReduce(operator.add)
        )
        self._drop_outdated()
        n_bins = np.array([2**width for *_, width in self._packing.fields])
        histograms = np.zeros((*sums.shape[:2], len(n_bins), n_bins.max()))
        histograms[:, :, np.arange(n_bins.max()) < n_bins[:, None]] = sums
        end_offsets = np.cumsum([len(tree.leaves()) for tree in trees.values()])
        return dict(
            zip(trees, np.split(histograms, end_offsets[:-1], axis=1), strict=True)
        )

    def add(self, tree: Tree) -> None:
        """Add a finished tree to the margins. Margins are cached lazily; only a checkpoint triggers a job here."""
        self._recent.append(tree)
        self._n_trees += 1
        if self._n_trees % _TREES_PER_FOLD:
            return
        self._outdated.append(self._blocks)
        updated_blocks = self._blocks.map(
            partial(_update_margins, self._packing, self._recent)
        )
        self._blocks, self._recent = (
            updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER),
            [],
        )
        if self._n_trees % _TREES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
            self._blocks.count()
            self._drop_outdated()
            self._replace_checkpoint(self._blocks.getCheckpointFile())

    def close(self) -> None:
        """Unpersist the cached rows and delete this fit's checkpoint."""
        self._blocks.unpersist()
        self._drop_outdated()
        self._replace_checkpoint(None)

    def _drop_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()

    def _replace_checkpoint(self, new_path: str | None) -> None:
        if self._checkpoint:
            FileStore(self._spark, self._checkpoint).remove(".")
        self._checkpoint = new_path


def tree_random(seed: int, tree_no: int, purpose: int) -> np.random.Generator:
    """Return a reproducible random number generator for the given tree and purpose."""
    return np.random.default_rng([seed % 2**64, tree_no, purpose])


def row_sample_mask(
    booster: Booster, tree_no: int, key_hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows sampled for a tree, deterministic given the seed, tree number and key hash."""
    return (
        key_hashes * _sampling_multiplier(booster.seed, tree_no)
        < math.ceil(booster.row_share * 2**32) * 2**32
    )


def bundled(trees: Mapping[int, Tree]) -> list[dict[int, Tree]]:
    """Group consecutive trees into bundles that can share one ``bincount``.

    Each tree needs one slot per leaf, plus one for unsampled rows.
    """
    bundles, n_slots = [], math.inf
    for tree_no, tree in trees.items():
        n_tree_slots = len(tree.leaves()) + 1
        if n_slots * n_tree_slots > _MAX_SLOTS:
            bundles.append({})
            n_slots = 1
        bundles[-1][tree_no], n_slots = tree, n_slots * n_tree_slots
    return bundles


@lru_cache
def _sampling_multiplier(seed: int, tree_no: int) -> np.uint64:
    return tree_random(seed, tree_no, 0).integers(2**64, dtype=np.uint64) | np.uint64(1)


def _pieces(
    rows: DataFrame, edges: Sequence[np.ndarray], packing: BinLayout, n_tasks: int
) -> RDD:
    hashed_df = rows.selectExpr(f"xxhash64({KEY})", "label", INPUTS)
    packed_df = hashed_df.mapInArrow(
        partial(_pack_batches, edges, packing), "label long, keys binary, codes binary"
    )
    return packed_df.repartition(n_tasks).rdd


def _pack_batches(
    edges: Sequence[np.ndarray], packing: BinLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, labels, inputs in (batch.columns for batch in batches if len(batch)):
        codes = packing.pack(
            [
                np.searchsorted(col_edges, col)
                for col_edges, col in zip(edges, to_feature_matrix(inputs))
            ]
        )
        for label in (0, 1):
            class_indices = np.flatnonzero(labels.to_numpy() == label)
            for start in range(0, len(class_indices), _PIECE_ROWS):
                indices = class_indices[start : start + _PIECE_ROWS]
                columns = {
                    "keys": keys.to_numpy()[indices],
                    "codes": codes.take(indices, axis=1),
                }
                yield pa.record_batch(
                    {"label": [label]}
                    | {name: [col.tobytes()] for name, col in columns.items()}
                )


def _coalesce_blocks(pieces: Iterable[Row]) -> Iterator[Block]:
    buffers, n_rows = defaultdict(list), Counter()
    for label, keys, codes in pieces:
        keys = np.frombuffer(keys, np.uint64)
        buffers[label].append(
            (keys, np.frombuffer(codes, np.uint16).reshape(-1, len(keys)))
        )
        n_rows[label] += len(keys)
        if n_rows[label] >= _BLOCK_ROWS:
            yield Block(
                label,
                *map(np.hstack, zip(*buffers.pop(label))),
                np.zeros(n_rows.pop(label)),
            )
    for label, remaining in buffers.items():
        yield Block(label, *map(np.hstack, zip(*remaining)), np.zeros(n_rows[label]))


def _update_margins(packing: BinLayout, trees: Sequence[Tree], block: Block) -> Block:
    margins = block.margins.copy()
    for tree in trees:
        tree.add_outputs(margins, partial(packing.exceeds, block.codes))
    return block._replace(margins=margins)


def _accumulate_histograms(
    booster: Booster,
    packing: BinLayout,
    rounder: float,
    recent: Sequence[Tree],
    trees: Mapping[int, Tree],
    wanted: Sequence[int],
    _partition: int,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield one partition's histograms, indexed by term, leaf (across all trees) and feature bin."""
    _settle_worker()
    bundles, totals = bundled(trees), []
    leaf_matrices = (
        [np.eye(len(wanted))]
        if wanted
        else [_leaf_slot_matrix(bundle) for bundle in bundles]
    )
    end_offsets = np.cumsum([len(leaf_matrix) for leaf_matrix in leaf_matrices])
    for block in blocks:
        if wanted:
            block, slots_by_bundle = _filter_to_leaves(
                booster, packing, trees, wanted, block
            )
        else:
            slots_by_bundle = [
                _assign_slots(booster, packing, bundle, block) for bundle in bundles
            ]
        weight = booster.positive_weight if block.label else 1.0
        terms = booster.terms(block.label, _scores(packing, recent, block), weight)
        for term in terms:
            term += rounder
            term -= rounder
        channels = (0, 1) if len(terms) == 2 else (0, 2 - block.label)
        totals = totals or [
            np.zeros((4 - len(terms), end_offsets[-1], 2**bits))
            for bits in packing.code_bits
        ]
        for slots, leaf_matrix, end in zip(slots_by_bundle, leaf_matrices, end_offsets):
            aggregate = (
                partial(_aggregate_terms, terms)
                if len(terms) == 2
                else _CountedTerm(*terms, weight, rounder).sums_by
            )
            dtype = np.min_scalar_type(
                (leaf_matrix.shape[1] << max(packing.code_bits)) - 1
            )
            slot_offsets = {
                bits: slots.astype(dtype) << bits for bits in set(packing.code_bits)
            }
            for total, codes, bits in zip(totals, block.codes, packing.code_bits):
                cells = (slot_offsets[bits] + codes).astype(np.intp)
                for channel, sums in zip(
                    channels, aggregate(partial(_leaf_sums, leaf_matrix, bits, cells))
                ):
                    total[channel, end - len(leaf_matrix) : end] += sums
    if totals:
        yield packing.by_feature(totals)


def _scores(packing: BinLayout, recent: Sequence[Tree], block: Block) -> np.ndarray:
    """Compute positive-class probabilities, applying the sigmoid in place to avoid temporary arrays."""
    values = _update_margins(packing, recent, block).margins
    np.exp(np.negative(values, out=values), out=values)
    values += 1
    return np.divide(1, values, out=values)


def _leaf_sums(
    marks: np.ndarray, bits: int, cells: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` by leaf and code value. ``marks`` is the leaf-by-slot indicator matrix."""
    return marks @ np.bincount(cells, values, marks.shape[1] << bits).reshape(
        -1, 2**bits
    )


def _aggregate_terms(
    terms: Sequence[np.ndarray], add_up: Callable[[np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    return [add_up(term) for term in terms]


class _CountedTerm:
    """A term with a large offset added to each row, so one sum also encodes the row count in multiples of it."""

    def __init__(self, term: np.ndarray, weight: float, rounder: float) -> None:
        # Sums are exact up to 4/3 of the rounder. A sum of max_rows rows stays below that,
        # and their terms total less than half the offset.
        bound = math.ceil(weight)
        max_rows = max(math.isqrt(int(rounder / 3 * 2) // bound) - 1, 0)
        self._term = term
        self._unit = 2.0 * bound * (max_rows + 1)
        self._by_leaf = None
        self._raised, self._limit = term + self._unit, max_rows * (self._unit - bound)

    def sums_by(
        self, add_up: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exact term sums and row counts per leaf and cell. All calls must use the same leaves.

        A cell with too many rows overflows the encoding. If the leaf totals are known and no leaf has more than one
        such cell, its sum is the leaf total minus the other cells. Otherwise the term is aggregated again.
        """
        encoded_sums = add_up(self._raised)
        counts = np.rint(encoded_sums / self._unit)
        overflow_mask = encoded_sums > self._limit
        sums = encoded_sums - counts * self._unit
        if overflow_mask.any():
            if self._by_leaf is None or overflow_mask.sum(axis=1).max() > 1:
                sums = add_up(self._term)
            else:
                sums[overflow_mask] = 0
                sums[overflow_mask] = (self._by_leaf - sums.sum(axis=1))[
                    overflow_mask.any(axis=1)
                ]
            counts = np.rint((encoded_sums - sums) / self._unit)
        if self._by_leaf is None:
            self._by_leaf = sums.sum(axis=1)
        return sums, counts


@cache
def _settle_worker() -> None:
    """Tune the Python worker once to avoid two overheads that can each cost as much as a short task.

    Freezing the garbage collector excludes loaded modules from the collection after each task. Allocating and
    freeing a large array makes the C allocator reuse memory for smaller ones instead of requesting new OS pages.
    """
    gc.collect()
    gc.freeze()
    np.empty(_REUSED_BYTES, np.uint8)


def _assign_slots(
    booster: Booster, packing: BinLayout, bundle: Mapping[int, Tree], block: Block
) -> np.ndarray:
    """Return each row's slot, a mixed-radix index with one digit per tree: 0 if unsampled, else its route + 1."""
    n_slots = math.prod(len(tree.leaves()) + 1 for tree in bundle.values())
    slots = np.zeros(len(block.keys), np.int8 if n_slots < 128 else np.int32)
    for tree_no, tree in bundle.items():
        is_sampled = row_sample_mask(booster, tree_no, block.keys).view(np.int8)
        slots *= len(tree.leaves()) + 1
        slots += is_sampled * tree.route(partial(packing.exceeds, block.codes))
        slots += is_sampled
    return slots


def _filter_to_leaves(
    booster: Booster,
    packing: BinLayout,
    trees: Mapping[int, Tree],
    leaves: Sequence[int],
    block: Block,
) -> tuple[Block, list[np.ndarray]]:
    """Return the sampled rows in the given leaves of a single tree, and their slots (indices into ``leaves``)."""
    [(tree_no, tree)] = trees.items()
    leaf_rows = tree.rows_in(
        leaves,
        partial(packing.exceeds, block.codes),
        row_sample_mask(booster, tree_no, block.keys),
    )
    indices = np.concatenate(leaf_rows)
    slots = np.repeat(np.arange(len(leaves)), [len(rows) for rows in leaf_rows])
    return Block(
        block.label,
        *(values.take(indices, axis=-1, mode="clip") for values in block[1:]),
    ), [slots]


def _leaf_slot_matrix(bundle: Mapping[int, Tree]) -> np.ndarray:
    """Build an indicator matrix that maps each leaf of each tree to the slots of its sampled rows."""
    radices = [len(tree.leaves()) + 1 for tree in bundle.values()]
    slot_digits = np.unravel_index(np.arange(math.prod(radices)), radices)
    leaf_digits = [np.argsort(tree.leaves_from_left()) + 1 for tree in bundle.values()]
    return np.vstack(
        [
            by_slot == by_leaf[:, None]
            for by_slot, by_leaf in zip(slot_digits, leaf_digits)
        ],
        dtype=float,
    )

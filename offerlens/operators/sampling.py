"""Deterministic splits, folds and samples of exact size.

``randomSplit`` and ``sampleBy`` give only approximate sizes and select different rows after a repartition.
This module orders each class deterministically and divides it into blocks. Two narrow scans find the first
key of every block; rows are then assigned by comparison with those keys, so the table is never shuffled.
The ``key`` column must be unique and non-null.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions import array, case, flag, is_in, literal, named, quote
from offerlens.functions.draws import KeyedRandom
from offerlens.operators.labels import filter_labelled
from offerlens.operators.ordering import (
    compute_range_slice_expr,
    get_slice_count,
    sort_key_expr,
)

SEED = 42

# Maps the row count of each class to the sizes of the consecutive blocks it is divided into.
BlockPlan = Callable[[dict[int, int]], dict[int, list[int]]]


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    holdout_fractions: Mapping[str, float] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with a ``split`` column that preserves class proportions.

    Each entry of ``holdout_fractions`` (default ``{"test": 0.2}``) takes its fraction, rounded up, of the
    rows not assigned by earlier entries. The remaining rows are assigned to ``train``.
    """
    holdout_fractions = holdout_fractions or {"test": 0.2}

    def plan_blocks(sizes: dict[int, int]) -> dict[int, list[int]]:
        block_sizes: dict[int, list[int]] = {stratum: [] for stratum in sizes}
        for fraction in holdout_fractions.values():
            remaining = {
                stratum: size - sum(block_sizes[stratum])
                for stratum, size in sizes.items()
            }
            for stratum, quota in allocate_quota(
                math.ceil(_to_fraction(fraction) * sum(remaining.values())), remaining
            ).items():
                block_sizes[stratum].append(quota)
        return {
            stratum: [*allocated, sizes[stratum] - sum(allocated)]
            for stratum, allocated in block_sizes.items()
        }

    labelled_df = filter_labelled(df, label)
    block_expr = _block_number_expr(
        labelled_df,
        quote(label),
        plan_blocks,
        *_random_order_exprs(
            labelled_df, key, f"split {' '.join(holdout_fractions)}", seed
        ),
    )
    return labelled_df.withColumn(
        "split",
        F.expr(f"{array(map(literal, [*holdout_fractions, 'train']))}[{block_expr}]"),
    )


def stratified_folds(
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int = 5,
    shuffle: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with a 0-based ``fold`` column. Within a class, fold sizes differ by at most one.

    Without ``shuffle``, folds are contiguous key ranges. Remainder rows go to the earlier folds.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {n_folds}")

    def plan_blocks(sizes: dict[int, int]) -> dict[int, list[int]]:
        return {
            stratum: [len(range(fold, size, n_folds)) for fold in range(n_folds)]
            for stratum, size in sizes.items()
        }

    labelled_df = filter_labelled(df, label)
    if shuffle:
        order_by, slice_expr = _random_order_exprs(labelled_df, key, "folds", seed)
    else:
        order_by = [quote(key)]
        slice_expr = compute_range_slice_expr(labelled_df, [quote(key)])
    return labelled_df.withColumn(
        "fold",
        F.expr(
            _block_number_expr(
                labelled_df, quote(label), plan_blocks, order_by, slice_expr
            )
        ),
    )


def sample_exact_fraction(
    df: DataFrame, key: str, fraction: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Return a uniform random sample of exactly ``fraction`` of the rows, rounded down."""

    def plan_blocks(sizes: dict[int, int]) -> dict[int, list[int]]:
        sample_sizes = {
            stratum: math.floor(_to_fraction(fraction) * size)
            for stratum, size in sizes.items()
        }
        return {
            stratum: [sample_sizes[stratum], size - sample_sizes[stratum]]
            for stratum, size in sizes.items()
        }

    return df.filter(
        f"{_block_number_expr(df, '0', plan_blocks, *_random_order_exprs(df, key, 'sample', seed))} = 0"
    )


def allocate_quota(quota: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Allocate a quota in proportion to class sizes using the largest remainder method. Ties go to the lower class."""
    total = sum(sizes.values()) or 1
    allocations = {stratum: quota * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(quota * sizes[stratum] % total), stratum)
    )
    for stratum in by_remainder[: quota - sum(allocations.values())]:
        allocations[stratum] += 1
    return allocations


def _to_fraction(value: float) -> Fraction:
    """Convert a value in [0, 1] to a ``Fraction`` without floating-point error, so 7% of 100 rows is exactly 7."""
    if not 0 <= value <= 1:
        raise ValueError(f"a share lies from 0 to 1, got {value}")
    return Fraction(str(value))


def _random_order_exprs(
    df: DataFrame, key: str, salt: str, seed: int
) -> tuple[list[str], str]:
    """Return pseudo-random sort expressions and a slice expression. The leading hash bits already give balanced slices."""
    hash_expr = KeyedRandom(quote(key), seed).bits(salt)
    return (
        [hash_expr, quote(key)],
        f"shiftright({hash_expr}, {64 - get_slice_count(df.sparkSession).bit_length()})",
    )


def _block_number_expr(
    df: DataFrame,
    stratum_expr: str,
    plan_blocks: BlockPlan,
    order_by: Sequence[str],
    slice_expr: str,
) -> str:
    """Return an expression for each row's block number within its class, using the sizes from ``plan_blocks``."""
    sort_exprs = {f"k{i}": expr for i, expr in enumerate(order_by)}
    keys_df = df.select(*named(stratum=stratum_expr, slice_no=slice_expr, **sort_exprs))
    starts = _find_block_starts(
        keys_df.groupBy("stratum", "slice_no").count().collect(), plan_blocks
    )
    if not starts:
        return "0"

    position_expr = f"row_number() OVER (PARTITION BY stratum, slice_no ORDER BY {', '.join(sort_exprs)}) - 1"
    is_block_start = " OR ".join(
        f"(stratum = {s} AND slice_no = {n} AND position = {p})" for s, n, p in starts
    )
    boundaries_df = (
        keys_df.filter(is_in("slice_no", {slice_no for _, slice_no, _ in starts}))
        .select("stratum", "slice_no", *named(position=position_expr), *sort_exprs)
        .filter(is_block_start)
    )
    first_keys = {tuple(row[:3]): row[3:] for row in boundaries_df.collect()}

    key_types = [dtype for _, dtype in boundaries_df.dtypes[3:]]
    boundary_flags = defaultdict(list)
    for start in starts:
        first_key = sort_key_expr(
            [
                f"CAST({literal(value)} AS {dtype})"
                for value, dtype in zip(first_keys[start], key_types)
            ]
        )
        boundary_flags[start[0]].append(
            flag(f"{sort_key_expr(order_by)} >= {first_key}")
        )
    return case(
        [
            (f"{stratum_expr} = {stratum}", " + ".join(flags))
            for stratum, flags in boundary_flags.items()
        ],
        "0",
    )


def _find_block_starts(
    slice_sizes: Sequence[tuple[int, int, int]], plan_blocks: BlockPlan
) -> list[tuple[int, int, int]]:
    """Locate the starting row of every block after the first, as ``(class, slice, position in the slice)``."""
    slice_numbers = defaultdict(list)
    offsets = defaultdict(lambda: [0])
    for stratum, slice_no, size in sorted(slice_sizes):
        slice_numbers[stratum].append(slice_no)
        offsets[stratum].append(offsets[stratum][-1] + size)
    starts = []
    for stratum, block_sizes in plan_blocks(
        {stratum: ends[-1] for stratum, ends in offsets.items()}
    ).items():
        for rank in accumulate(block_sizes):
            if rank < offsets[stratum][-1]:
                i = bisect_right(offsets[stratum], rank) - 1
                starts.append(
                    (stratum, slice_numbers[stratum][i], rank - offsets[stratum][i])
                )
    return starts

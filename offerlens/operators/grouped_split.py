"""A stratified train/test split that keeps all rows of a group, such as a customer, in the same split."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from offerlens.functions import named, quote
from offerlens.functions.draws import KeyedRandom
from offerlens.operators.joins import salted_lookup_join, adaptive_broadcast_join
from offerlens.operators.labels import filter_labelled
from offerlens.operators.ordering import with_row_number
from offerlens.operators.sampling import SEED
from offerlens.sources.tables import create_local_table
from offerlens.sources.workspace import materialize

_STRATUM_COLUMNS = ["n_negative", "n_positive"]


def grouped_split(
    df: DataFrame,
    group_key: str,
    label: str,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with a ``split`` assigned per group, targeting ``test_fraction`` of each class for test.

    Groups with the same negative and positive row counts form a stratum, and each stratum assigns a quota of its
    groups to test, in hash order. Only the strata are collected to the driver; n rows yield at most about n^(2/3).
    """
    labelled = filter_labelled(df, label)
    label_expr = quote(label)
    count_exprs = named(
        n_negative=f"count_if({label_expr} = 0)",
        n_positive=f"count_if({label_expr} = 1)",
    )
    groups = materialize(labelled.groupBy(quote(group_key)).agg(*count_exprs))
    strata = np.array(
        sorted(groups.groupBy(*_STRATUM_COLUMNS).count().collect()), np.int64
    ).reshape(-1, 3)
    strata[:, 2] = allocate_balanced_quotas(
        strata[:, :2], strata[:, 2], test_fraction, seed
    )
    quotas = create_local_table(
        df.sparkSession,
        strata.tolist(),
        dict.fromkeys([*_STRATUM_COLUMNS, "quota"], "bigint"),
    )

    ranked = with_row_number(
        groups,
        [KeyedRandom(quote(group_key), seed).bits("grouped split"), quote(group_key)],
        _STRATUM_COLUMNS,
    )
    split_expr = named(split="IF(place <= quota, 'test', 'train')")
    assignments = adaptive_broadcast_join(ranked, quotas, _STRATUM_COLUMNS).select(
        quote(group_key), *split_expr
    )
    return salted_lookup_join(labelled, assignments, [group_key]).select(
        *map(quote, df.columns), "split"
    )


def allocate_balanced_quotas(
    sizes: np.ndarray, counts: np.ndarray, fraction: float, seed: int = SEED
) -> np.ndarray:
    """Return how many groups to sample from each stratum to select ``fraction`` of both classes.

    For each stratum, ``sizes`` holds a group's row count per class and ``counts`` holds the number of groups.

    Fractional quotas are rounded at random along directions that preserve both class totals, until at most two remain
    (the cube method of Deville and Tillé 2004). Single-row groups then make the totals exact if there are enough of
    them; otherwise a total is off by at most the size of one group.
    """
    rng = np.random.default_rng(seed)
    is_singleton = sizes.sum(axis=1) == 1
    target_totals = fraction * counts @ sizes
    quotas, fractional = np.round(fraction * counts * ~is_singleton, 9), []
    for stratum in np.argsort(-sizes.sum(axis=1), kind="stable"):
        fractional = [i for i in [*fractional, stratum] if quotas[i] % 1]
        if len(fractional) == 3:
            direction, remainders = (
                np.linalg.svd(sizes[fractional].T).Vh[-1],
                quotas[fractional] % 1,
            )
            magnitudes = np.maximum(np.abs(direction), 1e-15)
            forward, backward = (
                np.min(np.where(d > 0, 1 - remainders, remainders) / magnitudes)
                for d in (direction, -direction)
            )
            step = (
                forward if rng.random() * (forward + backward) < backward else -backward
            )
            quotas[fractional] = np.round(quotas[fractional] + step * direction, 9)

    has_enough_singletons = (
        counts[is_singleton] @ sizes[is_singleton] >= target_totals - 1e-9
    ).all()
    quotas = np.floor(quotas) if has_enough_singletons else np.rint(quotas)
    quotas[is_singleton] = np.clip(
        np.rint(sizes[is_singleton] @ (target_totals - quotas @ sizes)),
        0,
        counts[is_singleton],
    )
    return quotas.astype(np.int64)

"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from offerlens.functions import case, is_in, named, quote
from offerlens.operators.ordering import get_slice_count

MAX_BROADCAST_BYTES = 16 * 2**20
_PROBE_SHARE = 0.01
_HOT_PROBE_HITS = 10
_SALTS_PER_SLICE = 4


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: str = "spark_partition_id()",
) -> DataFrame:
    """Inner or left join ``fact_df`` to a lookup table of any size with one row per key, salting hot keys.

    Fact rows with a hot key are salted by hashing the SQL expression ``spread``. The number of salts scales
    with the key's frequency, and its lookup row is replicated for each salt. The default expression also
    distributes exact duplicate rows. Adaptive query execution alone is not enough: it does not split a
    skewed join whose other side was just aggregated.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, got {how!r}")
    key_hash = f"xxhash64({', '.join(map(quote, keys))})"
    hot_keys = _find_hot_keys(fact_df, key_hash)
    if not hot_keys:
        return fact_df.join(lookup_df, list(keys), how)
    n_salts = case(
        [(is_in(key_hash, hashes), str(count)) for count, hashes in hot_keys.items()],
        "1",
    )
    salted_df = fact_df.select("*", *named(_salt=f"pmod(hash({spread}), {n_salts})"))
    replicated_df = lookup_df.select(
        "*", *named(_salt=f"explode(sequence(0, {n_salts} - 1))")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def adaptive_broadcast_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``fact_df`` to a materialized lookup table that has one row per key and is usually small.

    Broadcast ``lookup_df`` if its estimated size is at most ``MAX_BROADCAST_BYTES``, which avoids
    shuffling ``fact_df``. Otherwise, fall back to :func:`salted_lookup_join`.
    """
    size_bytes = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= MAX_BROADCAST_BYTES:
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    return salted_lookup_join(fact_df, lookup_df, keys, how)


def semi_join_batch(table: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in a cached batch. A small batch is broadcast to avoid shuffling the table."""
    return adaptive_broadcast_join(
        table, batch_df.select(quote(key)).distinct(), [key]
    ).select(*map(quote, table.columns))


def _find_hot_keys(df: DataFrame, value: str) -> dict[int, list[int]]:
    """Return the hot values of the SQL expression ``value``, grouped by the number of salts they need.

    A key is hot if sampling estimates that it fills at least one partition, so there cannot be more hot
    keys than partitions. Salt counts are rounded up to a power of two and capped at the partition count.
    An undetected hot key leaves the join skewed but does not affect its result.
    """
    n_partitions = get_slice_count(df.sparkSession)
    counts_df = (
        df.select(*named(value=value))
        .sample(_PROBE_SHARE, seed=0)
        .rollup("value")
        .count()
    )
    top_counts = dict(
        counts_df.filter(f"count >= {_HOT_PROBE_HITS}")
        .orderBy(desc("count"), "value")
        .take(n_partitions + 1)
    )
    n_sampled = top_counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key, count in top_counts.items():
        if (partitions_filled := count * n_partitions / n_sampled) >= 1:
            hot_keys[
                min(
                    2 ** math.ceil(math.log2(_SALTS_PER_SLICE * partitions_filled)),
                    n_partitions,
                )
            ].append(key)
    return hot_keys

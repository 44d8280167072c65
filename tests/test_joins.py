import pytest

from offerlens.operators import joins
from offerlens.operators.joins import salted_lookup_join, adaptive_broadcast_join
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def shuffling(spark):
    """Return a session that simulates large-table joins, with no auto-broadcast or AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def make_skewed_tables(spark, n_rows=9000):
    fact_df = spark.range(0, n_rows, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 1000, 1)) AS k"
    )
    return fact_df, spark.range(900).selectExpr("id AS k", "id * 10 AS v")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(shuffling, how):
    fact_df, lookup_df = make_skewed_tables(shuffling)
    salted_df = salted_lookup_join(fact_df, lookup_df, ["k"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("spread", ["id", "spark_partition_id()"])
def test_hot_key_is_distributed_across_partitions(shuffling, spread):
    joined_df = salted_lookup_join(*make_skewed_tables(shuffling), ["k"], spread=spread)
    partition_counts = (
        joined_df.selectExpr("k", "spark_partition_id() AS task")
        .filter("k = 0")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(n for _, n in partition_counts) > 3000
    assert max(n for _, n in partition_counts) < 1000


def test_salt_count_scales_with_key_frequency(shuffling):
    fact_df = shuffling.range(400_000).selectExpr(
        "IF(id % 3 = 0, 0, IF(id % 21 = 1, 1, 2 + id % 100)) AS k"
    )
    assert joins._find_hot_keys(fact_df, "k") == {32: [0], 8: [1]}


def test_semi_join_broadcasts_small_batch(shuffling):
    fact_df, _ = make_skewed_tables(shuffling)
    matched_df = joins.semi_join_batch(
        fact_df, shuffling.range(6).selectExpr("id % 3 AS id"), "id"
    )
    assert collect_sorted_rows(matched_df) == [(0, 0), (1, None), (2, 2)]
    assert "BroadcastHashJoin" in get_physical_plan(matched_df)


def test_salting_is_skipped_without_skew(shuffling):
    assert "_salt" not in get_physical_plan(
        salted_lookup_join(shuffling.range(5000), shuffling.range(5000), ["id"])
    )


def test_salted_full_outer_join_is_rejected_to_avoid_duplicates(spark):
    with pytest.raises(ValueError, match="inner or left"):
        salted_lookup_join(*make_skewed_tables(spark), ["k"], "full")


def test_adaptive_join_broadcasts_only_within_size_limit(shuffling, monkeypatch):
    fact_df, summary_df = make_skewed_tables(shuffling)
    broadcast_join_df = adaptive_broadcast_join(fact_df, summary_df, ["k"], "left")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    shuffle_join_df = adaptive_broadcast_join(fact_df, summary_df, ["k"], "left")
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_sorted_rows(broadcast_join_df) == collect_sorted_rows(
        shuffle_join_df
    )

import os
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path

import pytest

from offerlens.operators.incremental import (
    merge_rollup,
    refresh_date_partitions,
    upsert_usage,
)
from offerlens.plans import billing, billing_sql
from offerlens.plans.shared_sql import CLEAN_USAGE
from offerlens.sources.stages import Stage
from offerlens.sources.tables import read_table
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    fail_on_read,
    create_df,
    collect_sorted_rows,
    run_sql,
)

APRIL, MAY, JUNE, JULY = (date(2024, month, 1) for month in (4, 5, 6, 7))


@pytest.fixture
def deliveries(spark, awkward_dir):
    usage_df = read_table(spark, awkward_dir, "monthly_usage")
    return usage_df.filter("day(loaded_at) IN (31, 2)"), usage_df.filter(
        "day(loaded_at) NOT IN (31, 2)"
    )


def get_file_mtimes(stage, partition_date):
    (partition_dir,) = [
        location
        for location in stage.locations()
        if location.endswith(str(partition_date))
    ]
    return {
        path: path.stat().st_mtime_ns
        for path in Path(partition_dir.removeprefix("file:")).iterdir()
    }


def test_refresh_overwrites_and_drops_partitions_only_within_window(spark, store):
    stage = store.stage("t")
    refresh_date_partitions(
        stage,
        create_df(
            spark, "v int, day date", [(1, APRIL), (1, MAY), (1, JUNE), (1, JULY)]
        ),
        column="day",
    )
    original_mtimes = get_file_mtimes(stage, APRIL), get_file_mtimes(stage, JULY)
    source_df = create_df(
        spark, "v int, day date", [(2, APRIL), (2, MAY), (2, MAY), (2, JULY)]
    )
    for _ in range(2):
        assert collect_sorted_rows(
            refresh_date_partitions(stage, source_df, MAY, JULY, "day")
        ) == [(1, APRIL), (1, JULY), (2, MAY), (2, MAY)]
    assert (
        get_file_mtimes(stage, APRIL),
        get_file_mtimes(stage, JULY),
    ) == original_mtimes


def test_merge_rollup_is_atomic_and_idempotent(store, deliveries):
    first_batch, second_batch = deliveries
    stage = store.stage("rollup")
    rows_before = collect_sorted_rows(merge_rollup(stage, first_batch, "first"))
    with pytest.raises(Exception, match="lost"):
        merge_rollup(stage, fail_on_read(second_batch), "second")
    assert collect_sorted_rows(stage.read()) == rows_before

    rows_after = collect_sorted_rows(merge_rollup(stage, second_batch, "second"))
    assert (
        sum(row[1] for row in rows_after) == first_batch.count() + second_batch.count()
    )
    assert (
        collect_sorted_rows(merge_rollup(stage, second_batch, "second")) == rows_after
    )
    assert collect_sorted_rows(merge_rollup(stage, first_batch, "first")) == rows_after


def test_upsert_is_order_independent_and_recovers_from_failure(
    store, deliveries, awkward_dir
):
    first_batch, second_batch = deliveries
    target = store.stage("usage")
    quarantine = store.stage("quarantine")
    rows_before = collect_sorted_rows(
        upsert_usage(target, quarantine, second_batch, "delivery 2/2")
    )
    with pytest.raises(Exception, match="lost"):
        upsert_usage(target, quarantine, fail_on_read(first_batch), "delivery 1/2")
    assert collect_sorted_rows(target.read()) == rows_before

    upsert_usage(target, quarantine, first_batch, "delivery 1/2")
    result_df = upsert_usage(target, quarantine, second_batch, "delivery 2/2")
    expected = run_sql(billing_sql.UPSERT_MONTHLY_USAGE, awkward_dir)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
    assert (
        quarantine.read().count()
        == run_sql(
            f"FROM {CLEAN_USAGE} WHERE billing_date IS NULL", awkward_dir
        ).num_rows
    )


def test_upsert_rewrites_only_affected_partitions(store, deliveries):
    target = store.stage("usage")
    quarantine = store.stage("quarantine")
    upsert_usage(target, quarantine, deliveries[0], "all months")
    april_mtimes = get_file_mtimes(target, APRIL)
    may_mtimes = get_file_mtimes(target, MAY)
    upsert_usage(
        target,
        quarantine,
        deliveries[1].filter("billed_period_month_d = '2024-05-01'"),
        "May",
    )
    assert get_file_mtimes(target, APRIL) == april_mtimes
    assert get_file_mtimes(target, MAY) != may_mtimes


def make_usage_row(account, load_month, used_gb):
    return account, "2024-05-01", 0, used_gb, datetime(2024, load_month, 2)


def test_rollup_job_reads_only_new_files_and_rebuilds_on_file_change(
    spark, tmp_path, store
):
    def run_rollup():
        return collect_sorted_rows(
            billing.merge_usage_rollup(spark, str(tmp_path), store.root)
        )

    first_file = add_parquet_file(
        tmp_path,
        "monthly_usage",
        [make_usage_row(1, 6, 1.0), make_usage_row(2, 8, 2.0)],
    )
    assert run_rollup() == [(1, 1, 1, 1.0, "unchanged"), (2, 1, 1, 2.0, "inserted")]

    # Corrupt the already merged file, preserving its size and mtime, so that any re-read fails.
    file_stat = first_file.stat()
    first_file.write_bytes(bytes(file_stat.st_size))
    os.utime(first_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    add_parquet_file(
        tmp_path,
        "monthly_usage",
        [make_usage_row(1, 9, 3.0), make_usage_row(3, 6, 4.0)],
    )
    assert (
        run_rollup()
        == run_rollup()
        == [
            (1, 2, 2, 2.0, "updated"),
            (2, 1, 1, 2.0, "unchanged"),
            (3, 1, 1, 4.0, "inserted"),
        ]
    )
    assert store.stage("running_usage_rollup").head().number == 3

    first_file.unlink()
    assert run_rollup() == [(1, 1, 1, 3.0, "inserted"), (3, 1, 1, 4.0, "unchanged")]
    assert store.stage("running_usage_rollup").head().number == 4


def test_failure_before_commit_preserves_last_complete_rollup(
    spark, tmp_path, store, monkeypatch
):
    def run_with_write_limit(max_writes):
        original_write = Stage.write
        allowed_writes = iter(range(max_writes))
        with monkeypatch.context() as patch, suppress(StopIteration):
            patch.setattr(
                Stage,
                "write",
                lambda *args: (next(allowed_writes), original_write(*args))[1],
            )
            billing.merge_usage_rollup(spark, str(tmp_path), store.root)
        return [
            row[:2] for row in collect_sorted_rows(store.read("running_usage_rollup"))
        ]

    first_file = add_parquet_file(
        tmp_path,
        "monthly_usage",
        [make_usage_row(1, 6, 1.0), make_usage_row(2, 8, 2.0)],
    )
    assert run_with_write_limit(1) == [(1, 1)]
    add_parquet_file(tmp_path, "monthly_usage", [make_usage_row(3, 6, 4.0)])
    assert run_with_write_limit(1) == [(1, 1), (2, 1), (3, 1)]
    add_parquet_file(tmp_path, "monthly_usage", [make_usage_row(4, 9, 4.0)])
    assert run_with_write_limit(0) == [(1, 1), (2, 1), (3, 1)]
    os.utime(first_file, (0, 0))
    assert run_with_write_limit(0) == [(1, 1), (2, 1), (3, 1)]
    assert run_with_write_limit(1) == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_refresh_writes_one_file_per_small_partition_regardless_of_parallelism(
    spark, store
):
    stage = store.stage("t")
    df = spark.range(0, 2400, numPartitions=24).selectExpr(
        "id", "date_from_unix_date(int(id % 3)) AS day_dt"
    )
    refresh_date_partitions(stage, df)
    assert len(list(Path(stage.path).rglob("*.parquet"))) == 3


@pytest.mark.parametrize(
    "job",
    [
        billing.refresh_usage_window,
        billing.merge_usage_rollup,
        billing.upsert_monthly_usage,
    ],
)
def test_incremental_jobs_are_idempotent(spark, awkward_dir, store, job):
    assert_same_rows(
        job(spark, awkward_dir, store.root).toArrow(),
        job(spark, awkward_dir, store.root).toArrow(),
    )

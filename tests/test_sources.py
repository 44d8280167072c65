from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerlens.plans import billing, billing_sql, features, features_sql
from offerlens.sources import stages
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import (
    SchemaError,
    read_stream,
    read_table,
    compute_table_fingerprint,
)
from offerlens.sources.workspace import get_shared_folder
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    fail_on_read,
    create_df,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_schema_error_reports_missing_and_mistyped_columns(spark, tmp_path, read):
    pq.write_table(
        pa.table({"customer_id": [1.1], "type_subtype": ["x"], "n": [1]}),
        tmp_path / "interactions.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="customer_id is double, expected string; column days_since_last is missing",
    ):
        read(spark, str(tmp_path), "interactions")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    add_parquet_file(tmp_path, "interactions", [])
    initial_fingerprint = compute_table_fingerprint(
        spark, str(tmp_path), "interactions"
    )
    assert (
        compute_table_fingerprint(spark, str(tmp_path), "interactions")
        == initial_fingerprint
    )
    add_parquet_file(tmp_path, "interactions", [])
    assert (
        compute_table_fingerprint(spark, str(tmp_path), "interactions")
        != initial_fingerprint
    )


def test_store_root_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_root = StageStore(spark).root
    second_root = StageStore(spark).root
    assert first_root != second_root
    assert first_root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_load_source_tables_is_idempotent(spark, awkward_dir, store):
    first_result = collect_sorted_rows(
        billing.load_source_tables(spark, awkward_dir, store.root)
    )
    assert (
        collect_sorted_rows(billing.load_source_tables(spark, awkward_dir, store.root))
        == first_result
    )
    assert ("billed_period_month_d", "date") in store.read("monthly_usage").dtypes
    assert collect_sorted_rows(store.read("interactions")) == collect_sorted_rows(
        read_table(spark, awkward_dir, "interactions")
    )


def test_downstream_jobs_can_read_loaded_stages(spark, awkward_dir, store):
    billing.load_source_tables(spark, awkward_dir, store.root)
    assert_same_rows(
        features.model_input(spark, store.root).toArrow(),
        run_sql(features_sql.MODEL_INPUT, awkward_dir),
    )
    grid_df = billing.usage_month_grid(spark, store.root)
    assert_same_rows(
        grid_df.toArrow(), run_sql(billing_sql.USAGE_MONTH_GRID, awkward_dir)
    )


def test_store_returns_none_for_unknown_stage_and_rejects_path_traversal(store):
    assert store.read("unknown") is None
    assert store.read("../elsewhere") is None
    with pytest.raises(ValueError, match="stage name"):
        store.stage("../elsewhere")


def test_failed_write_preserves_existing_data(spark, store):
    with pytest.raises(Exception, match="lost"):
        store.write("t", fail_on_read(spark.range(5)))
    assert store.read("t") is None
    store.write("t", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        store.write("t", fail_on_read(spark.range(5)))
    assert collect_sorted_rows(store.read("t")) == [(0,), (1,)]


def test_stage_is_rebuilt_only_when_input_changes(spark, store):
    builds = []

    def run_pipeline(source_version, setting):
        upstream = store.stage("up", source_version).ensure(
            lambda: builds.append("up") or spark.range(1)
        )
        store.stage("down", upstream, setting).ensure(
            lambda: builds.append("down") or upstream.read()
        )

    for source_version, setting in [("v1", 1), ("v1", 1), ("v1", 2), ("v2", 2)]:
        run_pipeline(source_version, setting)
    assert builds == ["up", "down", "down", "up", "down"]


def test_upsert_keeps_one_row_per_key_across_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(stages, "MAX_FOLDERS", 2)
    stage, expected = store.stage("t"), {}
    for batch in [{"a": 1, None: 1}, {"a": 2, "b": 2}, {None: 3}, {}, {"b": 5}]:
        stage.upsert(create_df(spark, "k string, v int", batch.items()), ["k"])
        expected |= batch
        assert sorted(collect_sorted_rows(stage.read()), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(stage.locations()) <= 2


@pytest.mark.parametrize("keys", [["id"], []])
def test_compaction_merges_small_batches_without_rewriting_large_base(
    spark, store, monkeypatch, keys
):
    monkeypatch.setattr(stages, "MAX_FOLDERS", 3)
    stage = store.stage("t")
    stage.upsert(spark.range(100_000), keys)
    [base_location] = stage.locations()
    for i in range(5):
        stage.upsert(spark.range(i, i + 1, numPartitions=1), keys)
        assert stage.locations()[0] == base_location and len(stage.locations()) <= 3
    assert stage.read().count() == (100_000 if keys else 100_005)


def test_retention_deletes_only_files_from_current_run(spark, store, monkeypatch):
    monkeypatch.setattr(stages, "KEPT_COMMITS", 2)
    store.write("t", spark.range(1))
    stage = store.stage("t")
    previous_run_paths = set(Path(stage.path).rglob("*"))
    for row_count in range(2, 6):
        stage.write(spark.range(row_count))
    assert stage.read().count() == 5
    assert previous_run_paths <= set(Path(stage.path).rglob("*"))
    assert len(list(Path(stage.path).glob("_batch=*"))) == 3


def test_replace_partitions_rejects_mismatched_partitioning(spark, store):
    df = create_df(spark, "k string, v int", [("a", 1)])
    store.write("t", df)
    with pytest.raises(ValueError, match="not partitioned by k"):
        store.stage("t").replace_partitions(df, "k")

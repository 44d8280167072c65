import os
import uuid

import pytest

from offerlens.plans import campaigns, campaigns_sql
from offerlens.sources.publishing import is_view, publish_version
from offerlens.sources.stages import StageStore
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def name():
    return f"targets_{uuid.uuid4().hex}"


def test_published_targets_match_reference_sql_on_each_run(
    spark, sample_dir, awkward_dir, empty_dir, store
):
    for data_dir in (sample_dir, awkward_dir, awkward_dir, empty_dir):
        published_df = campaigns.publish_versioned_targets(spark, data_dir, store.root)
        assert_same_rows(
            published_df.toArrow(),
            run_sql(campaigns_sql.PUBLISH_VERSIONED_TARGETS, data_dir),
        )


def test_only_latest_version_updates_view(spark, store, name):
    publish_version(store, spark.range(1), name, version=1, latest=2)
    assert not spark.catalog.tableExists(name)
    publish_version(store, spark.range(2), name, version=2, latest=2)
    publish_version(store, spark.range(3), name, version=3, latest=2)
    assert spark.table(name).count() == 2


@pytest.mark.parametrize("managed", [False, True])
def test_replacing_existing_table_requires_flag_and_preserves_data(
    spark, store, name, tmp_path, managed
):
    path = None if managed else str(tmp_path / "plain")
    spark.range(9).write.saveAsTable(name, **({} if managed else {"path": path}))
    with pytest.raises(ValueError, match="replace_table"):
        publish_version(store, spark.range(1), name, version=1, latest=1)
    assert spark.table(name).count() == 9

    publish_version(
        store, spark.range(1), name, version=1, latest=1, replace_table=True
    )
    assert is_view(spark, name)
    assert spark.table(name).count() == 1
    backup_dfs = [
        spark.table(table.name)
        for table in spark.catalog.listTables(pattern=f"{name}_replaced_*")
    ]
    (original_df,) = backup_dfs if managed else [spark.read.parquet(path), *backup_dfs]
    assert original_df.count() == 9


def test_relative_output_path_is_not_resolved_against_warehouse_dir(
    spark, tmp_path, name
):
    store = StageStore(spark, os.path.relpath(tmp_path / "with space"))
    for row_count in (3, 4):
        publish_version(store, spark.range(row_count), name, version=1, latest=1)
        assert spark.table(name).count() == row_count


def test_republishing_version_rejects_schema_change(spark, store, name):
    publish_version(store, spark.range(1), name, version=1, latest=1)
    with pytest.raises(ValueError, match="new version"):
        publish_version(store, spark.range(1).toDF("other"), name, version=1, latest=1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_export_writes_table_and_audit_row_per_registered_model(
    spark, request, store, folder
):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2):
        audit_df = campaigns.audited_score_export(spark, data_dir, store.root)
        assert_same_rows(
            audit_df.drop("definition_text").toArrow(),
            run_sql(campaigns_sql.EXPORTED_ROW_COUNTS, data_dir),
        )
    for entry in store.read("score_export_audit").collect():
        assert entry.model in entry.definition_text
        assert (
            collect_sorted_rows(spark.read.parquet(entry.location).select("model"))
            == [(entry.model,)] * entry.rows_written
        )


def test_campaign_targeting_writes_plan_and_top_targets(spark, sample_dir, store):
    plan_df = campaigns.campaign_targeting(spark, sample_dir, store.root)
    assert collect_sorted_rows(store.read("targeting_plan")) == collect_sorted_rows(
        plan_df
    )
    assert collect_sorted_rows(store.read("top_targets")) == collect_sorted_rows(
        campaigns.top_targets(spark, sample_dir)
    )


def test_export_exceeding_max_tables_fails_without_committing(spark, tiny_dir, store):
    with pytest.raises(ValueError, match="max_tables"):
        campaigns.audited_score_export(spark, tiny_dir, store.root, max_tables=2)
    assert store.stage("score_exports").head() is None

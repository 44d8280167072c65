"""Streams give the batch results whatever the batch sizes, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from offerlens.models.saved import UpsellModel
from offerlens.plans.study import Study
from offerlens.sources import stages
from offerlens.sources.stages import Stage
from offerlens.streaming import jobs, jobs_sql
from offerlens.streaming.sinks import Pace
from tests.awkward import make_edge_case_tables
from tests.support import add_parquet_file, assert_same_rows, run_sql, write_tables

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_incrementally(spark, job, source, tmp_path, store, monkeypatch, write=None):
    """Deliver a source in three parts, the last dated 30 days back as a restored file would be.

    With ``write``, the job dies just after that method stored the second.
    """
    tables = make_edge_case_tables()
    first, second, third = (tables[source][i::3] for i in range(3))
    data_dir = write_tables(tmp_path / "in", tables | {source: first})
    job(spark, data_dir, store.root)
    add_parquet_file(tmp_path / "in", source, second)
    if write is not None:

        def write_and_die(stage, *args, **details):
            write(stage, *args, **details)
            raise OSError("lost")

        with monkeypatch.context() as broken, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            broken.setattr(Stage, write.__name__, write_and_die)
            job(spark, data_dir, store.root)
    add_parquet_file(tmp_path / "in", source, third, age_days=30)
    return job(spark, data_dir, store.root, ONE_FILE_PER_BATCH).toArrow(), data_dir


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (jobs.stream_usage_features, "monthly_usage"),
        (jobs.stream_interaction_features, "interactions"),
        (jobs.stream_segment_rates, "contracts"),
        (jobs.stream_score_monitor, "model_scores"),
    ],
)
def test_a_replayed_batch_is_not_counted_twice(
    spark, tmp_path, store, monkeypatch, job, source
):
    result, data_dir = run_incrementally(
        spark, job, source, tmp_path, store, monkeypatch, Stage.upsert
    )
    assert_same_rows(result, run_sql(getattr(jobs_sql, job.__name__.upper()), data_dir))


def test_a_long_stream_merges_and_frees_its_folders(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(stages, "MAX_FOLDERS", 2)
    monkeypatch.setattr(stages, "KEPT_COMMITS", 2)
    data_dir = write_tables(tmp_path / "in", make_edge_case_tables(), n_files=6)
    result = jobs.stream_usage_features(spark, data_dir, store.root, ONE_FILE_PER_BATCH)
    assert_same_rows(
        result.toArrow(), run_sql(jobs_sql.STREAM_USAGE_FEATURES, data_dir)
    )
    assert len(list(Path(store.root, "live_usage_features").glob("_batch=*"))) == 2


def test_state_is_kept_in_rocksdb_unless_the_session_names_a_store(
    spark, awkward_dir, tmp_path
):
    setting = "spark.sql.streaming.stateStore.providerClass"
    on_heap = spark.newSession()
    on_heap.conf.set(
        setting,
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    for session, kind in [(spark, "changelog"), (on_heap, "delta")]:
        jobs.stream_segment_rates(session, awkward_dir, str(tmp_path / kind))
        assert list((tmp_path / kind).rglob(f"1.{kind}"))
    assert spark.conf.get(setting, None) is None


def test_landing_puts_every_row_in_the_target_or_in_quarantine(
    spark, tmp_path, store, monkeypatch
):
    result, data_dir = run_incrementally(
        spark, jobs.stream_usage_landing, "monthly_usage", tmp_path, store, monkeypatch
    )
    assert_same_rows(result, run_sql(jobs_sql.STREAM_USAGE_LANDING, data_dir))
    set_aside = spark.read.parquet(f"{store.root}/landing_quarantine").count()
    assert (
        0
        < set_aside
        == len(make_edge_case_tables()["monthly_usage"])
        - sum(result["n_rows"].to_pylist())
    )


def test_streamed_scores_equal_batch_scores_of_the_same_model(
    spark, tmp_path, store, monkeypatch
):
    job = jobs.stream_score_contracts
    result, data_dir = run_incrementally(
        spark, job, "contracts", tmp_path, store, monkeypatch, Stage.append
    )
    study = Study(spark, data_dir, store.root)
    saved = store.stage("scoring_model")
    in_batch = UpsellModel.load(saved).predict(
        study.table("contracts"), study.usage.read(), study.contacts.read()
    )
    assert saved.head().number == 1
    assert_same_rows(result, in_batch.drop("customer_id").toArrow())


@pytest.mark.parametrize("job", [jobs.stream_usage_features, jobs.stream_usage_landing])
def test_a_stream_can_start_before_its_first_file(spark, tmp_path, store, job):
    add_parquet_file(tmp_path, "contracts", make_edge_case_tables()["contracts"])
    (tmp_path / "monthly_usage.parquet").mkdir()
    assert job(spark, str(tmp_path), store.root).count() == 0
    add_parquet_file(
        tmp_path, "monthly_usage", make_edge_case_tables()["monthly_usage"]
    )
    assert job(spark, str(tmp_path), store.root).count() > 0


def test_one_failing_query_stops_its_companions(spark, tmp_path):
    def writer(name, action):
        ticks = spark.readStream.format("rate").load()
        return ticks.writeStream.foreachBatch(action).option(
            "checkpointLocation", str(tmp_path / name)
        )

    with pytest.raises(StreamingQueryException):
        Pace(every="1 second").run(
            spark,
            writer("healthy", lambda *_: None),
            writer("failing", lambda *_: 1 / 0),
        )
    assert not spark.streams.active

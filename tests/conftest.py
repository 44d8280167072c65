"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from offerlens.operators import ordering
from offerlens.session import start_session
from offerlens.sources.stages import StageStore
from tests.awkward import make_edge_case_tables
from tests.support import get_physical_plan, sample_data_dir, write_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the minimum slice size so that small inputs are split into many slices, like a large table."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 3)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every written or checkpointed DataFrame, since a job's final plan omits them."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    return plans


@pytest.fixture
def store(spark, tmp_path):
    return StageStore(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), n_files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})

"""Shared fixtures: a SparkSession and directories containing the standard tables."""

import os

import pytest

from foldwise.learning import factors, recommendations
from foldwise.learning.classifiers import boosted_trees
from foldwise.operators import joins, ordering
from foldwise.plans.health.training import Experiment
from foldwise.session import build_session
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def experiment(spark, awkward_dir):
    return Experiment.from_table(spark, awkward_dir)


@pytest.fixture(scope="session")
def classifier_dir(spark, experiment, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("classifier") / "model")
    experiment.fit(boosted_trees(max_depth=3, rounds=3)).save(spark, model_dir)
    return model_dir


@pytest.fixture
def large_data_paths(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", (2, 60))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "SAMPLED_ROWS_PER_SALT", 10)
    monkeypatch.setattr(factors, "RATINGS_PER_BLOCK", (400, 400))
    monkeypatch.setattr(recommendations, "USERS_PER_BLOCK", (20, 20))
    monkeypatch.setattr(recommendations, "MOVIES_PER_BLOCK", (6, 12))

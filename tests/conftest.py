"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from matinee.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session that rejects cross joins and runs far from UTC to expose time zone bugs."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large inputs."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def tiny_limits(monkeypatch, no_broadcast):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    limits = {
        "operators.joins.HOT_KEY_ROWS": 10,
        "operators.joins.PROBE_FRACTION": 1.0,
        "operators.partitioning.MAX_COPIES_IN_PLACE": 2,
        "operators.partitioning.MAX_COPIES_PER_ROW": 3,
        "operators.partitioning.ROWS_PER_TASK": 150,
        "operators.vector_search.QUERY_BLOCK": 7,
        "operators.vector_search.ITEM_BLOCK": 6,
        "operators.overlap.ITEM_BLOCK": 12,
        "operators.overlap.SHARD_ROWS": 8,
        "operators.overlap.FAN_IN": 2,
        "operators.components.EDGES_PER_TASK": 12,
        "operators.propagation.MAX_BROADCAST_MOVIES": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(f"matinee.{name}", value)

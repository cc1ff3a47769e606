from __future__ import annotations

import os
from contextlib import ExitStack
from unittest.mock import patch

import pytest
from pyspark import SparkContext

from tallylake.session import build_session, changed_settings
from tests import costs, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to check that it never affects results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of jobs too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Simulate large inputs: disable auto-broadcast and coalescing, and lower skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("tallylake.operators.skew.ROWS_PER_SHARE", 200)
    monkeypatch.setattr("tallylake.operators.skew.ROWS_PER_TASK", 2_000)


@pytest.fixture
def as_earlier_run():
    """Provide a context in which newly opened tables write under a different application ID."""
    return lambda: patch.object(SparkContext, "applicationId", "earlier-run")


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def busy_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("busy")
    costs.generate_payments(spark).write.parquet(f"{data_dir}/raw_transactions.parquet")
    costs.generate_users(spark).write.parquet(f"{data_dir}/raw_users.parquet")
    costs.generate_deltas(spark).write.parquet(f"{data_dir}/transaction_deltas.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "store")

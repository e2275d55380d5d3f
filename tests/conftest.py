"""Shared SparkSession and dataset fixtures."""

import os
import threading
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from auditlake import session
from auditlake.sources.store import Store
from tests.awkward import write_edge_case_tables
from tests.support import broadcast_columns, physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC, since results must not depend on the zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    spark = session.build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark):
    """Lower size thresholds so a few hundred rows exercise the large-scale code paths."""
    overrides = {
        session.SLICE_ROWS.key: 7,
        session.SALT_BUCKET_ROWS.key: 3,
        session.BROADCAST_IDS.key: 0,
        session.SMALL_TABLE_BYTES.key: 0,
        session.REPLAY_BATCHES.key: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session.overridden(spark, overrides):
        yield


@pytest.fixture
def every_key_crowded(spark):
    with session.overridden(spark, {session.SALT_BUCKET_ROWS.key: 1}):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Provide sample data with default settings, then edge-case data with lowered thresholds."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def broadcasts(monkeypatch):
    """Capture the column names of each broadcast planned for a DataFrame write."""
    captured_columns = []
    original_write = DataFrame.write.fget
    plan_lock = threading.Lock()

    def write_spy(df):
        with plan_lock:
            captured_columns.extend(broadcast_columns(df))
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return captured_columns


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame that is written or checkpointed."""
    plans = []

    def with_plan_capture(method):
        return lambda df: plans.append(physical_plan(df)) or method(df)

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint)
    )
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    return plans

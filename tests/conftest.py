"""Shared pytest fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import write_tables
from tripmart.jobs.lakehouse import Lakehouse
from tripmart.operators.sizes import SMALL_TABLE_SETTING
from tripmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium-sized generated dataset (scale factor 0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, NaNs and malformed text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    """Return an empty lakehouse."""
    return Lakehouse.in_scratch(spark)


@pytest.fixture
def unmounted_checkpoints(spark: SparkSession, tmp_path: Path) -> Iterator[None]:
    """Simulate an object store by setting the checkpoint directory to a ViewFS URI that only Spark can resolve."""
    mount_table = uuid.uuid4().hex
    original_dir = spark.conf.get("spark.checkpoint.dir")
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    sql_conf = spark._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", f"viewfs://{mount_table}/shared")
    yield
    sql_conf.setConfString("spark.checkpoint.dir", original_dir)


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and AQE partition coalescing so every table is treated as large."""
    threshold_keys = (SMALL_TABLE_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in threshold_keys:
        spark.conf.set(key, "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for key in (*threshold_keys, "spark.sql.adaptive.coalescePartitions.enabled"):
        spark.conf.unset(key)

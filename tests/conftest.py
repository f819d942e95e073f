"""Shared fixtures for the Spark session and sample tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from stockplan import build_session
from tests.crowded_tables import write_edge_case_tables
from tests.rough_tables import write_empty_copy, write_dirty_copy


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # The tests run the same plans on several inputs, so enlarge the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Disable the JVM's optimizing JIT compiler; its overhead outweighs the speedup on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_blocks(configure) -> None:
    """Split small inputs across multiple partitions and Arrow batches to simulate a large input."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    return write_dirty_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))

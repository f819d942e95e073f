"""Spark session defaults and shared storage for intermediate data that must survive executor loss."""

from __future__ import annotations

import logging
import re
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from stockplan.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SQL_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Cap Arrow batches: long strings or file contents are held off-heap in both the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}

APPLICATION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("stockplan").config(
        map={**APPLICATION_DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_sql_defaults(spark, logging.INFO)
    return spark


def apply_sql_defaults(spark: SparkSession, level: int = logging.WARNING) -> None:
    """Apply and log each ``SQL_DEFAULTS`` entry that is not already set on the session.

    The settings must remain in place because plans are evaluated lazily, after a job has returned.
    """
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            logging.getLogger(__name__).log(
                level, "Setting %s to %s for this session", key, value
            )
            spark.conf.set(key, value)


@contextmanager
def sql_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` not already set on the session, and unset them on exit."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="stockplan-")
        Folder(spark, f"file://{folder}").remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder, retained until the application exits.

    Downstream steps benefit from column pruning and accurate size statistics for join planning. Staging
    truncates the lineage, so shuffle file cleanup is enabled to free disk space immediately.
    """
    spark = rows.sparkSession
    path = make_temp_path(spark, "stage")
    with sql_options(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    Folder(spark, path).remove_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def repartition_small_scan(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a plain scan up to the default parallelism. Scans with enough partitions are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

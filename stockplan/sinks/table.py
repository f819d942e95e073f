"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stockplan.filesystem import Folder
from stockplan.operators.keyed import last_row_per_key, lookup_join

Partitions = Collection[date | int]


class _TableVersion(NamedTuple):
    """Manifest for one table version: the last micro-batch ID, the schema and the active data folders."""

    number: int = 0
    batch_id: int = -1
    schema: dict | None = None
    folders: Sequence[str] = ()


class Table:
    """A Parquet table whose active data folders are tracked in a manifest.

    Overwriting Parquet in place deletes the old data before the new data is committed. Instead, each write
    goes to a new subfolder and becomes visible once a new manifest references it, so a failed run leaves the
    table unchanged and readers never see a partial write. Files are never deleted. Assumes a single writer.

    Args:
        schema: Schema as a DDL string. If set, a table that has never been written reads as empty.
        partition_by: Partition columns. Partition-level reads and overwrites use the first column and
            require it to contain non-null dates or integers.
        rebalance: Whether to shuffle rows by partition before writing to avoid many small files.
            Unnecessary if the rows span few partitions or are already clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if schema else None
        self.partition_by = list(partition_by)
        self.rebalance = rebalance
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._current().number

    def write_count(self) -> int:
        """Return the number of writes referenced by the current version."""
        return len({folder.partition("/")[0] for folder in self._current().folders})

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        current = self._current()
        if self.schema is None and current.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = self.schema or StructType.fromJson(current.schema)
        folders = (
            current.folders
            if partitions is None
            else self._holding(current.folders, partitions)
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(
            StructType([*schema, StructField("write_id", StringType())])
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return reader.option("basePath", self.path).parquet(*paths).select(schema.names)

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct values of the first partition column (day, month or bucket) in ``rows``."""
        return [
            row[0] for row in rows.select(self.partition_by[0]).distinct().collect()
        ]

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return its new contents."""
        self._commit(rows, keep=lambda folders: [])
        return self.read()

    def replace_partitions(self, rows: DataFrame, partitions: Partitions) -> None:
        """Overwrite the given partitions with ``rows``, leaving all other partitions unchanged."""
        self._commit(
            rows,
            keep=lambda folders: sorted(
                set(folders) - set(self._holding(folders, partitions))
            ),
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Passing ``batch_id`` makes the write idempotent when a micro-batch is replayed."""
        last_batch_id = self._current().batch_id
        if batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of the stream, whose progress must have been reset"
            )
        if batch_id != last_batch_id:
            self._commit(rows, keep=list, batch_id=batch_id)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        if not self.partition_by:
            self.replace(merge_fn(self.read(), changes))
        elif not self.exists():
            self.append(merge_fn(self.read(), changes))
        elif partitions := self.partitions_of(changes):
            self.replace_partitions(
                merge_fn(self.read(partitions), changes), partitions
            )

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert ``changes`` idempotently, keeping the latest existing or new row per key by ``order_by``."""
        self.merge(
            changes,
            lambda existing, new: last_row_per_key(
                existing.unionByName(new), keys, order_by
            ),
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of ``keys``, which must include the first partition column, if any."""
        existing = self.read(
            self.partitions_of(keys) if self.partition_by and self.exists() else None
        )
        return lookup_join(existing, keys.distinct(), keys.columns, "left_semi")

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not yet in the table, scanning only the partitions present in ``rows``."""
        if not self.exists():
            return rows
        existing = self.read(self.partitions_of(rows) if self.partition_by else None)
        return lookup_join(rows, existing.select(*keys), keys, "left_anti")

    def superseded(self) -> list[str]:
        """List subfolders the current version does not reference. They can be deleted while no job uses the table."""
        active = set(self._current().folders)
        partitions = self._folder.matches("write_id=*/*=*")
        unpartitioned = set(self._folder.matches("write_id=*")) - {
            name.partition("/")[0] for name in partitions
        }
        return sorted(
            f"{self.path}/{name}" for name in {*partitions, *unpartitioned} - active
        )

    def _holding(self, folders: Sequence[str], partitions: Partitions) -> list[str]:
        if not all(isinstance(value, date | int) for value in partitions):
            raise ValueError(
                f"{self.partition_by[0]} must hold dates or integers and no nulls"
            )
        partition_names = {f"{self.partition_by[0]}={value}" for value in partitions}
        return [
            folder for folder in folders if folder.rpartition("/")[2] in partition_names
        ]

    def _current(self) -> _TableVersion:
        if latest_manifest := self._folder.last_match("versions/*.json"):
            return _TableVersion(**json.loads(self._folder.read(latest_manifest)))
        return _TableVersion()

    def _commit(
        self,
        rows: DataFrame,
        keep: Callable[[Sequence[str]], list[str]],
        batch_id: int | None = None,
    ) -> None:
        current = self._current()
        if self.schema:
            casts = [
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
            rows = rows.selectExpr(*casts).toDF(*self.schema.names)
        next_version = _TableVersion(
            number=current.number + 1,
            batch_id=current.batch_id if batch_id is None else batch_id,
            schema=rows.schema.jsonValue(),
            folders=keep(current.folders) + self._write(rows),
        )
        self._folder.publish(
            f"versions/{next_version.number:012}.json",
            json.dumps(next_version._asdict()).encode(),
        )

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"write_id=w{uuid.uuid4().hex}"
        if not self.partition_by:
            rows.write.parquet(f"{self.path}/{folder}")
            return [folder]
        if self.rebalance:
            # Unlike repartition(), the rebalance hint splits skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=self.partition_by)
        return self._folder.matches(f"{folder}/*=*")

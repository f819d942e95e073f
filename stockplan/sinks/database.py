"""JDBC sink that overwrites a SQL table atomically through a staging table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stockplan.sources.database import Database, read_sql


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the same ``read`` and ``replace`` interface as a Parquet ``Table``.

    Attributes:
        types: Overrides for the database's default column types, applied when the table is created.
        split_by: Numeric or date column used to partition parallel reads.
        writers: Maximum number of concurrent JDBC connections used for writing.
    """

    spark: SparkSession
    database: Database
    name: str
    types: Mapping[str, str] = field(default_factory=dict)
    split_by: str | None = None
    writers: int = 8

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return read_sql(
            self.spark,
            self.database,
            f"SELECT * FROM {self.name}",
            split_by=self.split_by,
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return its new contents.

        The executors load a staging table in parallel, then a single transaction copies it to the target.
        If the load fails or a task retry inserts duplicates, the existing rows are left unchanged.
        """
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        types_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())
        self._write(
            rows.limit(0),
            self.name,
            "ignore",
            **({"createTableColumnTypes": types_ddl} if types_ddl else {}),
        )
        self._write(rows.limit(0), staging_table, "error")
        try:
            self._write(rows, staging_table, "append")
            (loaded,) = read_sql(
                self.spark,
                self.database,
                f"SELECT COUNT(*) AS loaded FROM {staging_table}",
            ).first()
            if loaded != (expected := rows.count()):
                raise RuntimeError(
                    f"Loaded {loaded} rows for {self.name} instead of {expected}"
                )
            with self._transaction() as statement:
                statement.executeUpdate(f"DELETE FROM {self.name}")
                columns = ", ".join(
                    self.database.quote(self.spark, name) for name in rows.columns
                )
                statement.executeUpdate(
                    f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                )
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
        return self.read()

    def _write(self, rows: DataFrame, table: str, mode: str, **options: str) -> None:
        writer = rows.write.mode(mode).options(
            numPartitions=self.writers, batchsize=10_000, **options
        )
        writer.jdbc(self.database.url, table, properties=dict(self.database.properties))

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.database.properties)
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

"""Test helpers for comparing results, running DuckDB SQL and writing small input tables."""

from __future__ import annotations

import importlib.util
import math
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sources.tables import SCHEMAS, forecast_schema


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL from its companion ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def add_rows(
    data_dir: Path | str,
    name: str,
    rows: Iterable[dict],
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Append rows to an input table as a new Parquet file. Missing columns are filled with null."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(name) or forecast_schema(name, settings))
    )
    add_file(data_dir, name, pa.Table.from_pylist(list(rows), schema))


def add_file(data_dir: Path | str, name: str, table: pa.Table) -> None:
    """Append an Arrow table to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan as text, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(0,) if value is None else (1, value) for value in rounded]


def _is_close(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected

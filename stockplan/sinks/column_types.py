"""Map Spark types to narrower database column types and validate values against their limits."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockplan.operators.validation import format_failed_checks

# Maps Spark types to narrower database types. Unlisted types are unchanged.
NARROW_TYPES = {
    "string": "varchar(255)",
    "timestamp": "date",
    "timestamp_ntz": "date",
    "bigint": "int",
}


def resolve_column_types(
    schema: StructType, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each column's target type, preferring an override such as ``decimal(12, 3)`` to ``NARROW_TYPES``."""
    overrides = overrides or {}
    if unknown_columns := set(overrides) - set(schema.names):
        raise ValueError(
            f"Overrides for unknown columns: {', '.join(sorted(unknown_columns))}"
        )
    source_types = {field.name: field.dataType.simpleString() for field in schema}
    return {
        name: overrides.get(name, NARROW_TYPES.get(dtype, dtype))
        for name, dtype in source_types.items()
    }


def check_type_limits(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Add an ``errors`` column listing the columns whose values exceed their target type's length or range."""
    violations = {}
    for name, dtype in target_types.items():
        if max_length := _parse_max_length(dtype):
            violations[name] = F.char_length(F.col(name).cast("string")) > max_length
        else:
            violations[name] = F.isnotnull(name) & F.col(name).try_cast(dtype).isNull()
    return df.withColumn("errors", format_failed_checks(violations))


def cast_for_sink(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their target types. Rows must already have passed ``check_type_limits``."""
    return df.select(
        *(
            F.col(name).cast("string" if _parse_max_length(dtype) else dtype)
            for name, dtype in target_types.items()
        )
    )


def _parse_max_length(dtype: str) -> int | None:
    match = re.fullmatch(r"varchar\((\d+)\)", dtype, re.IGNORECASE)
    return int(match[1]) if match else None

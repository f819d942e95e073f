"""Numeric column expressions for null handling, truncation and string parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, digits and an optional fractional part. No exponents, separators or units.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def total(quantity: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(quantity))


def whole_units(quantity: Column | str) -> Column:
    """Truncate a quantity toward zero, treating null as 0."""
    return F.zeroifnull(quantity).try_cast("bigint")


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal string. Return null for any other format."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def parse_whole_part(text: Column) -> Column:
    """Parse the exact integer part of a plain decimal string. Return null for other formats or 64-bit overflow."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )

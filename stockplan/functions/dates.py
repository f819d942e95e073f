"""Column expressions for dates. A month is represented by the date of its first day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's parsers accept more formats than these, so validate strings with a regex before parsing.
YEAR_PATTERN = r"(?!0000)[0-9]{4}"
DATE_PATTERN = YEAR_PATTERN + r"-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``. Return null if invalid."""
    return F.when(
        text.rlike(rf"\A{DATE_PATTERN}([ T]{TIME_PATTERN})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_month(header: Column) -> Column:
    """Parse the month from a header formatted as ``202105``, ``202105.0`` or ``2021-05-01 00:00:00``."""
    year_month = F.regexp_extract(header, rf"\A({YEAR_PATTERN}[0-9]{{2}})(\.0)?\z", 1)
    timestamp = F.when(
        header.rlike(rf"\A{DATE_PATTERN} {TIME_PATTERN}\z"),
        header.try_cast("timestamp_ntz"),
    )
    return F.coalesce(F.try_to_date(year_month, "yyyyMM"), month_of(timestamp))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def snapshot_date(file_name: Column | str) -> Column:
    """Parse the date from a file named exactly ``YYYYMMDD.zip``. Return null for any other name."""
    return F.try_to_date(
        F.regexp_extract(file_name, rf"\A({YEAR_PATTERN}[0-9]{{4}})\.zip\z", 1),
        "yyyyMMdd",
    )


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Return year, month, day of month and English month abbreviation expressions for ``withColumns``."""
    return {
        "sale_year": F.year(date_col),
        "sale_month": F.month(date_col),
        "sale_day": F.dayofmonth(date_col),
        "month_name": F.monthname(date_col),
    }


def is_in_dates(col_name: str, dates: Collection[date]) -> Column:
    """Check whether the column is in ``dates``. Much faster to build than ``isin`` for hundreds of dates."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"`{col_name}` IN ({literals})" if dates else "false")


def is_settled(date_col: Column, as_of: date, lag_days: int) -> Column:
    """Check whether the date is strictly more than ``lag_days`` before ``as_of``."""
    return date_col < F.date_sub(F.lit(as_of), lag_days)


def is_within_months(date_col: Column, as_of: date, months: int) -> Column:
    """Check whether the date is strictly after ``as_of`` minus ``months`` calendar months."""
    return date_col > F.add_months(F.lit(as_of), -months)


def settled_day_count(as_of: date, months: int, lag_days: int) -> Column:
    """Count the days that satisfy both ``is_settled`` and ``is_within_months``."""
    return F.datediff(F.lit(as_of), F.add_months(F.lit(as_of), -months)) - (
        lag_days + 1
    )

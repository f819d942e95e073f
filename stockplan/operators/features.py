"""Train/test splits and feature vectors with a declared layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.operators.sequence import number_rows
from stockplan.operators.validation import fail_on_errors


def split_by_row_number(
    df: DataFrame, order_by: Sequence[str], train_fraction: float = 0.7
) -> DataFrame:
    """Add ``row_no`` in the given order and a ``data_split`` label: train for the first rows, test for the rest."""
    train_size = _train_size(df.count(), train_fraction)
    return number_rows(df, order_by, "row_no").withColumn(
        "data_split", _split_label(F.col("row_no") <= train_size)
    )


def split_chronologically(
    df: DataFrame, date_col: str, id_col: str, train_fraction: float = 0.7
) -> DataFrame:
    """Add the same ``data_split`` as ``split_by_row_number`` ordered by date and unique ID, without a global sort.

    Daily counts determine the cutoff date, and only that date's IDs are ranked. The split is then
    a simple comparison, so downstream filters can still be pushed down to the scan.
    """
    daily_counts = sorted(df.groupBy(date_col).count().collect())
    remaining = _train_size(sum(count for _, count in daily_counts), train_fraction)
    if remaining == 0:
        return df.withColumn("data_split", F.lit("test"))
    for cutoff_date, count in daily_counts:
        if remaining <= count:
            break
        remaining -= count
    ranked = number_rows(
        df.filter(F.col(date_col) == cutoff_date).select(id_col), [id_col], "row_no"
    )
    cutoff_id = ranked.filter(F.col("row_no") == remaining).first()[id_col]
    is_train = (F.col(date_col) < cutoff_date) | (
        (F.col(date_col) == cutoff_date) & (F.col(id_col) <= cutoff_id)
    )
    return df.withColumn("data_split", _split_label(is_train))


def one_hot(
    column: str, categories: Sequence[str | int], separator: str = "_"
) -> dict[str, Column]:
    """Return a 0/1 column per declared category for ``withColumns``. Any other value raises at execution time."""
    value = F.col(column)
    error_message = F.concat(
        F.lit(f"Undeclared {column}: "), F.coalesce(value.cast("string"), F.lit("null"))
    )
    validated = F.when(value.isin(*categories), value).otherwise(
        F.raise_error(error_message)
    )
    return {
        f"{column}{separator}{category}": (validated == category).cast("int")
        for category in categories
    }


def assemble_feature_vectors(
    df: DataFrame,
    categories: Mapping[str, Sequence[str | int]],
    numeric_cols: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Add a ``features`` array of the one-hot encoded ``categories`` columns followed by ``numeric_cols``.

    A row with an undeclared category or a null numeric feature gets an ``error`` instead, or fails
    the job if ``strict`` is set.
    """
    undeclared_checks = [
        F.isnull(name) | ~F.col(name).isin(*allowed)
        for name, allowed in categories.items()
    ]
    has_unknown_category = reduce(or_, undeclared_checks, F.lit(False))
    has_missing_feature = reduce(or_, map(F.isnull, numeric_cols), F.lit(False))
    error = F.when(has_unknown_category, "unknown_category").when(
        has_missing_feature, "missing_feature"
    )
    indicators = [
        flag
        for name, allowed in categories.items()
        for flag in one_hot(name, allowed).values()
    ]
    vector = F.array(*indicators, *numeric_cols).cast("array<double>")
    encoded = df.select(
        "*", F.when(error.isNull(), vector).alias("features"), error.alias("error")
    )
    return fail_on_errors(encoded, "error") if strict else encoded


def _train_size(row_count: int, train_fraction: float) -> int:
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training fraction must be between 0 and 1, not {train_fraction}"
        )
    return int(row_count * train_fraction)


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")

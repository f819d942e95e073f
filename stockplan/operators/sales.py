"""Sales aggregations over ``country``, ``sku``, ``sale_date`` and ``sales``. A day may have multiple rows.

Days with many rows are pre-aggregated before any window function runs, so task size scales with the date
range rather than with a product's sales volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.dates import is_settled, is_within_months, month_of
from stockplan.functions.numbers import total
from stockplan.operators.keyed import (
    drop_missing,
    is_in_skewed_partition,
    last_row_per_key,
)
from stockplan.operators.sequence import number_rows
from stockplan.operators.statistics import pearson

# Deduplication key for order lines across repeated exports and yearly tables.
ORDER_LINE_COLUMNS = ("item_id", "sku", "purchase_date", "quantity")

# Identifies one product's time series in one country. The high-cardinality key goes first for faster sorts.
SERIES_KEYS = ("sku", "country")

CORRELATION_TOLERANCE = 1e-6


def filter_settled_sales(sales: DataFrame, as_of: date, lag_days: int = 2) -> DataFrame:
    """Keep sales for settled dates, whose figures are no longer being revised."""
    return sales.filter(is_settled(F.col("sale_date"), as_of, lag_days))


def daily_sales(
    sales: DataFrame, by: Sequence[str] = ("sku",), position: Column | None = None
) -> DataFrame:
    """Sum units by day and the ``by`` columns. Rows with a null key are dropped.

    ``position`` must be ``sale_date`` or a number that strictly increases with it. If given, it is added as a
    column, and a downstream window partitioned by ``by`` and ordered by it needs no extra shuffle or sort.
    """
    valid_sales = drop_missing(sales, *by)
    if position is not None:
        return _sorted_daily_sales(
            valid_sales.select(*by, "sale_date", "sales"), by, position
        )
    return valid_sales.groupBy(*by, "sale_date").agg(total("sales").alias("sales"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sum units by country, SKU and month."""
    month = month_of("sale_date").alias("month")
    return (
        drop_missing(sales, "sku")
        .groupBy("country", "sku", month)
        .agg(total("sales").alias("sales"))
    )


def trailing_sales(
    sales: DataFrame, as_of: date, months: int = 1, lag_days: int = 2
) -> DataFrame:
    """Sum settled units by country and SKU over the ``months`` calendar months up to ``as_of``."""
    recent = filter_settled_sales(sales, as_of, lag_days).filter(
        is_within_months(F.col("sale_date"), as_of, months)
    )
    return (
        drop_missing(recent, "sku")
        .groupBy("country", "sku")
        .agg(total("sales").alias("sales"))
    )


def rolling_month_sales(sales: DataFrame, months: int = 1) -> DataFrame:
    """Return daily units by country and SKU, with ``month_sales`` as a rolling sum over calendar months."""
    # Treat every month as 31 days so that a calendar month is a fixed-width range frame.
    day_number = F.expr(
        "(year(sale_date) * 12 + month(sale_date)) * 31 + day(sale_date)"
    )
    rolling_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("position")
        .rangeBetween(1 - 31 * months, 0)
    )
    daily = daily_sales(sales, SERIES_KEYS, position=day_number)
    return daily.select(
        "country",
        "sku",
        "sale_date",
        "sales",
        F.sum("sales").over(rolling_window).alias("month_sales"),
    )


def recent_mean_baseline(sales: DataFrame, days: int = 7) -> DataFrame:
    """Predict each day's ``label``, ln(1 + units), as its moving average over the previous ``days`` reported days."""
    lookback_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("position").rowsBetween(-days, -1)
    )
    return (
        daily_sales(sales, SERIES_KEYS, position=F.col("sale_date"))
        .withColumn("label", F.expr("log1p(greatest(sales, 0))"))
        .select(
            "country",
            "sku",
            "sale_date",
            "sales",
            "label",
            F.avg("label").over(lookback_window).alias("predicted"),
        )
        .transform(drop_missing, "predicted")
    )


def top_days(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` daily SKU totals by units sold, with their rank as ``place``."""
    sort_cols = [F.desc("sales"), "sku", "sale_date"]
    top_rows = daily_sales(sales).orderBy(*sort_cols).limit(top_n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def rank_categories(sales: DataFrame) -> DataFrame:
    """Return each category's highest-sales row (the earliest on ties), with its rank by sales as ``place``."""
    top_rows = last_row_per_key(
        drop_missing(sales, "category", "sales"),
        ["category"],
        ["sales", F.bitwise_not("stat_id")],
    )
    ranked = number_rows(top_rows, [F.desc("sales"), "category"], "place")
    return ranked.withColumn("place", F.col("place").cast("int"))


def profile_categories(sales: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Compute each category's row count, sales volume, maximum row sales and feature correlations with sales.

    ``place`` ranks categories by maximum row sales. ``daily_totals`` holds positive sales per category and day.
    """

    def correlate_with_sales(feature: Column) -> Column:
        is_valid = F.isnotnull("sales") & (F.abs(feature) < math.inf)
        r = pearson(
            F.when(is_valid, F.col("sales").cast("double")),
            F.when(is_valid, feature.cast("double")),
        )
        return F.when(F.abs(r) < CORRELATION_TOLERANCE, 0.0).otherwise(r)

    date_features = {
        "year": F.year("sale_date"),
        "month": F.month("sale_date"),
        "day": F.day("sale_date"),
    }
    features = {
        "price": F.col("price"),
        "market_cap": F.col("market_cap"),
        **date_features,
    }
    correlations = {
        f"{name}_corr": correlate_with_sales(feature)
        for name, feature in features.items()
    }
    agg_exprs = {
        "row_count": F.count("*"),
        "best_row_sales": F.max("sales"),
        **correlations,
    }
    category_stats = sales.groupBy("category").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    volume_aggs = F.sum("sales").alias("positive_sales"), F.count("*").alias(
        "selling_days"
    )
    profiles = category_stats.join(
        daily_totals.groupBy("category").agg(*volume_aggs), "category", "left"
    )
    ranked = number_rows(
        profiles, [F.desc_nulls_last("best_row_sales"), "category"], "place"
    )
    count_cols = (
        F.zeroifnull(name).alias(name)
        for name in ("row_count", "positive_sales", "selling_days")
    )
    return ranked.select(
        "category",
        F.col("place").cast("int"),
        *count_cols,
        "best_row_sales",
        *correlations,
    )


def distinct_order_lines(order_items: DataFrame) -> DataFrame:
    """Deduplicate order lines, dropping those without a SKU or purchase date."""
    return (
        drop_missing(order_items, "sku", "purchase_date")
        .select(*ORDER_LINE_COLUMNS)
        .distinct()
    )


def reconcile_with_orders(sales: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return monthly SKU totals where reported and ordered units differ. A source with no rows has a null total."""
    reported = drop_missing(sales, "sku", "sale_date").select(
        "sku",
        month_of("sale_date").alias("month"),
        F.zeroifnull("sales").alias("reported_units"),
    )
    ordered = distinct_order_lines(order_items).select(
        "sku",
        month_of("purchase_date").alias("month"),
        F.zeroifnull("quantity").alias("ordered_units"),
    )
    return (
        reported.unionByName(ordered, allowMissingColumns=True)
        .groupBy("sku", "month")
        .agg(
            F.sum("reported_units").alias("reported_units"),
            F.sum("ordered_units").alias("ordered_units"),
        )
        .withColumn(
            "difference", F.zeroifnull("reported_units") - F.zeroifnull("ordered_units")
        )
        .filter("difference != 0")
    )


def _sorted_daily_sales(
    sales: DataFrame, by: Sequence[str], position: Column
) -> DataFrame:
    # Pre-aggregate only skewed partitions: the extra shuffle keeps a hot key's rows from landing in one task.
    is_skewed = is_in_skewed_partition(sales, by, [*by, "sale_date"])
    pre_aggregated = sales.filter(~is_skewed).unionByName(
        daily_sales(sales.filter(is_skewed), by)
    )
    # Summing with a window reuses the sort; a groupBy would also hold two hash tables in the same task.
    series_window = Window.partitionBy(*by).orderBy("position")
    day_window = series_window.rangeBetween(Window.currentRow, Window.currentRow)
    day_total = F.zeroifnull(F.sum("sales").over(day_window))
    is_first_of_day = F.row_number().over(series_window) == F.rank().over(series_window)
    return (
        pre_aggregated.repartition(*by)
        .withColumn("position", position)
        .withColumns({"sales": day_total, "opens_day": is_first_of_day})
        .filter("opens_day")
        .drop("opens_day")
    )

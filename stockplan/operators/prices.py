"""Selling prices derived from order lines.

Order lines are aggregated to one row per day before any window function is applied, so high-volume SKUs
do not skew the window partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.operators.keyed import drop_missing, lookup_join


def price_history(order_lines: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return price records deduplicated within each yearly table. A record found in two tables appears twice."""
    prices = order_lines.filter(F.col("table_year").isin(*years)).selectExpr(
        "table_year",
        "sku",
        "asin",
        "purchase_date AS sold_at",
        "item_unit_price AS price",
    )
    return prices.distinct().drop("table_year")


def filter_priced_lines(order_lines: DataFrame) -> DataFrame:
    """Return order lines with a non-null SKU and a positive price."""
    return order_lines.filter("sku IS NOT NULL AND item_unit_price > 0")


def price_periods(order_lines: DataFrame) -> DataFrame:
    """Group each listing's consecutive selling days into periods with the same list price (the daily maximum)."""
    date_window = Window.partitionBy("sku", "asin").orderBy("valid_from")
    list_prices = (
        drop_missing(filter_priced_lines(order_lines), "asin", "purchase_date")
        .groupBy("sku", "asin", F.to_date("purchase_date").alias("valid_from"))
        .agg(F.max("item_unit_price").alias("price"))
    )
    changes = list_prices.select(
        "*",
        F.lag("price").over(date_window).alias("previous_price"),
        F.row_number().over(date_window).alias("day_no"),
        F.count("*").over(Window.partitionBy("sku", "asin")).alias("day_count"),
    ).filter("price IS DISTINCT FROM previous_price")
    next_change = F.coalesce(F.lead("day_no").over(date_window), F.col("day_count") + 1)
    return changes.select(
        "sku",
        "asin",
        "valid_from",
        F.lead("valid_from").over(date_window).alias("valid_to"),
        "price",
        (next_change - F.col("day_no")).alias("selling_days"),
    )


def with_last_order_price(sales: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add the SKU's latest order price as of the end of ``sale_date``, and that order's purchase time."""
    join_keys = ["sku", "sale_date"]
    orders = drop_missing(filter_priced_lines(order_lines), "purchase_date").select(
        "sku",
        F.to_date("purchase_date").alias("sale_date"),
        F.struct("purchase_date", "item_id", "item_unit_price").alias("order"),
    )
    forward_fill_window = (
        Window.partitionBy("sku")
        .orderBy("sale_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_prices = (
        orders.unionByName(
            drop_missing(sales, *join_keys).select(*join_keys), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(
            F.max("order").alias("order"),
            F.bool_or(F.isnull("order")).alias("is_wanted"),
        )
        .withColumn(
            "order", F.last("order", ignorenulls=True).over(forward_fill_window)
        )
        .filter("is_wanted")
        .selectExpr(
            *join_keys,
            "order.item_unit_price AS repaired_price",
            "order.purchase_date AS priced_at",
        )
    )
    return lookup_join(sales, last_prices, join_keys)

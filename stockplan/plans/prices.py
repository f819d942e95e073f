"""Jobs that analyze order item prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import prices
from stockplan.operators.statistics import approx_quantiles
from stockplan.plans.inputs import read_sales_report
from stockplan.sources.tables import read_table


def price_history(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = (2020, 2021)
) -> DataFrame:
    """Build the history of selling prices from the yearly order tables."""
    return prices.price_history(read_table(spark, data_dir, "order_items"), years)


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the price history into periods of constant list price per SKU and ASIN."""
    return prices.price_periods(read_table(spark, data_dir, "order_items"))


def repair_zero_prices(
    spark: SparkSession, data_dir: str, *, country: str = "us"
) -> DataFrame:
    """Propose replacements for zero or missing sales report prices, using the latest order price as of each date."""
    unpriced_df = read_sales_report(spark, data_dir).filter(
        (F.col("country") == country) & (F.zeroifnull("price") == 0)
    )
    order_items_df = read_table(spark, data_dir, "order_items")
    return prices.with_last_order_price(
        unpriced_df.select("stat_id", "sku", "sale_date"), order_items_df
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's 5th, 50th and 95th percentile selling price as a reference for price audits."""
    priced_df = prices.filter_priced_lines(read_table(spark, data_dir, "order_items"))
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return approx_quantiles(
        priced_df, ["sku"], "item_unit_price", quantiles
    ).withColumnRenamed("count", "price_count")

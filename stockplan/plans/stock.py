"""Jobs that query and audit the stock history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import stock
from stockplan.plans.inputs import read_stock_history, read_stock_snapshot
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sources.tables import read_forecast, read_table

STOCK_LINE_COLUMNS = ("row_ord", "snapshot_date", "ssku", "p_sku", "sto_name")


def sku_stock_lookup(
    spark: SparkSession, data_dir: str, *, code: str | int = "19000100-WW"
) -> DataFrame:
    """Return the stock rows whose SKU exactly matches ``code``, across all snapshots."""
    stock_df = read_stock_history(spark, data_dir).filter(F.col("ssku") == str(code))
    return stock_df.select(
        *STOCK_LINE_COLUMNS, *stock.SHIPPABLE_COLUMNS, *stock.DOMESTIC_COLUMNS
    )


def stock_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shippable and total quantities for each stock row."""
    return stock.add_stock_measures(read_stock_history(spark, data_dir)).select(
        *STOCK_LINE_COLUMNS, "storage_to_send", "storage_sum"
    )


def base_sku_set(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the distinct SKUs in the stock history after stripping channel markers."""
    return stock.get_distinct_skus(
        read_stock_history(spark, data_dir), "ssku", settings.sku_rules
    )


def site_label_codes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map warehouse and forecast labels to site codes, to identify labels that match zero or multiple rules."""
    warehouse_sites_df = stock.map_labels_to_sites(
        read_stock_history(spark, data_dir), "sto_name", settings.site_rules
    )
    forecast_df = read_forecast(spark, data_dir, "site_forecasts", settings)
    forecast_sites_df = stock.map_labels_to_sites(
        forecast_df, "site_label", settings.site_rules
    )
    return warehouse_sites_df.selectExpr("'stock' AS origin", "*").union(
        forecast_sites_df.selectExpr("'forecast' AS origin", "*")
    )


def pooled_stock(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each stocked product with the shippable stock pooled by parent SKU and site."""
    return stock.compute_pooled_stock(
        read_stock_snapshot(spark, data_dir, settings), settings
    )


def domestic_stock(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's parent SKU and its stock in the domestic warehouse, on order and in inspection."""
    return stock.compute_domestic_stock(
        read_stock_snapshot(spark, data_dir, settings), settings.sku_rules
    ).drop("first_line")


def domestic_counted_once(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add domestic stock totals to each stock row, zeroing duplicates to avoid double counting."""
    stock_df = stock.add_deduplicated_domestic_totals(
        read_stock_snapshot(spark, data_dir, settings), settings.sku_rules
    )
    return stock_df.select(
        "row_ord", "ssku", "domestic_sum", "once_per_sku", "once_per_value"
    )


def stock_position(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each product's pooled site stock with its domestic stock."""
    return stock.compute_stock_position(
        read_stock_snapshot(spark, data_dir, settings), settings
    )


def subtotal_audit(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.001
) -> DataFrame:
    """Find subtotal rows that differ from the sum of their detail rows by more than ``tolerance``."""
    return stock.find_subtotal_mismatches(
        read_table(spark, data_dir, "stock_rows"), tolerance
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive snapshots to find added, removed or changed stock in each warehouse."""
    return stock.compute_stock_movements(read_table(spark, data_dir, "stock_rows"))


def missed_snapshots(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the dates on which a team's stock snapshot is missing, which drops its products from the projection."""
    return stock.find_missing_snapshots(
        read_table(spark, data_dir, "stock_rows"), settings.as_of
    )

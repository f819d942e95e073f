"""Readers for preprocessed inputs shared by multiple jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators.forecast import (
    forecast_books,
    aggregate_forecast,
    parse_sheet_demand,
)
from stockplan.operators.stock import drop_subtotals
from stockplan.session import repartition_small_scan
from stockplan.settings import Settings
from stockplan.sources.tables import read_forecast, read_table


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files, repartitioned across all cores because decoding costs far more than reading."""
    return repartition_small_scan(
        read_table(spark, data_dir, "deliveries"), "delivery_id"
    )


def read_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stock rows from all snapshots, excluding subtotals."""
    return drop_subtotals(read_table(spark, data_dir, "stock_rows"))


def read_stock_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read stock rows for the as-of date, excluding subtotals."""
    return read_stock_history(spark, data_dir).filter(
        F.col("snapshot_date") == settings.as_of
    )


def read_planned_demand(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the planners' current forecast as one time series per product and site."""
    return aggregate_forecast(
        read_forecast(spark, data_dir, "site_forecasts", settings), settings
    )


def read_forecast_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read monthly demand from all historical forecast versions."""
    rows_df = read_table(spark, data_dir, "sheet_rows")
    return parse_sheet_demand(
        rows_df,
        forecast_books(rows_df, settings.horizon),
        settings.horizon,
        settings.site_rules,
    )


def read_sales_report(
    spark: SparkSession, data_dir: str, where: str | None = None
) -> DataFrame:
    """Read the daily product report, renaming its date and units columns to ``sale_date`` and ``sales``."""
    report_df = read_table(spark, data_dir, "product_stats", where)
    return report_df.withColumnsRenamed(
        {"purchase_date": "sale_date", "units_ordered": "sales"}
    )

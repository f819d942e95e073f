"""Jobs that derive replenishment recommendations from stock positions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.dates import is_within_months
from stockplan.operators import replenishment
from stockplan.operators.audits import get_latest_loads
from stockplan.operators.keyed import first_non_null
from stockplan.operators.sales import filter_settled_sales
from stockplan.operators.shortage import compute_closing_balances
from stockplan.operators.stock import assign_pool_keys, compute_pooled_stock
from stockplan.plans.inputs import (
    read_planned_demand,
    read_sales_report,
    read_stock_snapshot,
)
from stockplan.settings import DEFAULT_SETTINGS, Settings


def stock_transfers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Propose transfers that cover end-of-horizon shortages with surplus stock from other sites."""
    pooled_df = compute_pooled_stock(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    return replenishment.plan_transfers(
        compute_closing_balances(
            pooled_df, read_planned_demand(spark, data_dir, settings)
        )
    )


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = 90,
    service_level: float = 0.95,
    default_lead_days: int = 45,
) -> DataFrame:
    """Compute each stock pool's reorder point from its restock cycle and recent daily sales."""
    start_date = settings.as_of - timedelta(settings.lag_days + days)
    recent_sales_df = _read_settled_sales(spark, data_dir, settings).filter(
        F.col("sale_date") >= start_date
    )
    stock_df = assign_pool_keys(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    reorder_points_df = replenishment.compute_reorder_points(
        stock_df, recent_sales_df, days, service_level, default_lead_days
    )
    return replenishment.flag_sales_feed(
        reorder_points_df, read_sales_report(spark, data_dir)
    )


def slow_moving_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    min_idle_days: int = 30,
) -> DataFrame:
    """List pools that hold stock but have never sold or have had no sales for at least ``min_idle_days``."""
    stock_df = assign_pool_keys(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    sales_df = read_sales_report(spark, data_dir)
    idle_pools_df = replenishment.find_idle_pools(
        stock_df, get_latest_loads(sales_df), settings.as_of, min_idle_days
    )
    return replenishment.flag_sales_feed(idle_pools_df, sales_df)


def abc_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 12,
    a_share: float = 0.8,
    b_share: float = 0.95,
) -> DataFrame:
    """Classify products as A, B or C by their share of recent sales, and join the grade from their stock sheet."""
    recent_sales_df = _read_settled_sales(spark, data_dir, settings).filter(
        is_within_months(F.col("sale_date"), settings.as_of, months)
    )
    stock_by_sku = read_stock_snapshot(spark, data_dir, settings).groupBy(
        F.col("ssku").alias("sku")
    )
    grades_df = stock_by_sku.agg(first_non_null("grade", "row_ord").alias("grade"))
    return replenishment.classify_abc(
        recent_sales_df, grades_df, a_share, b_share
    ).join(grades_df, "sku", "left")


def _read_settled_sales(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read settled sales, deduplicated to the latest load per product listing and day."""
    return get_latest_loads(
        filter_settled_sales(
            read_sales_report(spark, data_dir), settings.as_of, settings.lag_days
        )
    )

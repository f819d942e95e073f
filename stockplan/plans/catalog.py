"""Jobs that resolve and validate SKU mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.operators import catalog, code_checks
from stockplan.operators.forecast import explode_demand_series
from stockplan.plans.inputs import (
    read_planned_demand,
    read_stock_history,
    read_stock_snapshot,
)
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sources.tables import read_forecast, read_table


def sku_root_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve nested packs to the root SKU they ship from, multiplying pack ratios and flagging cycles."""
    return catalog.resolve_root_parents(read_table(spark, data_dir, "sku_map"))


def sku_families(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group SKUs into families: the connected components of the links in the SKU mapping and stock sheets."""
    mapping_edges = read_table(spark, data_dir, "sku_map").select("sku", "p_sku")
    stock_edges = read_table(spark, data_dir, "stock_rows").select("ssku", "p_sku")
    return catalog.group_sku_families(
        mapping_edges.union(stock_edges), settings.sku_rules
    )


def root_demand(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert pack demand to root SKU units by applying the pack ratios."""
    demand_df = explode_demand_series(read_planned_demand(spark, data_dir, settings))
    return catalog.demand_in_root_units(
        demand_df, sku_root_parents(spark, data_dir), settings.sku_rules
    )


def sku_map_conflicts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find SKUs with multiple ratios or parents, which cause row fan-out in the plans."""
    mapping_df = read_table(spark, data_dir, "sku_map")
    stock_df = read_stock_snapshot(spark, data_dir, settings)
    return code_checks.find_mapping_conflicts(mapping_df, stock_df, settings.sku_rules)


def misspelt_skus(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sales and forecast SKUs that differ from a stocked SKU only by case, padding or a channel marker."""
    sales_skus = read_table(spark, data_dir, "product_stats").selectExpr(
        "'sales' AS origin", "sku"
    )
    forecast_skus = read_forecast(
        spark, data_dir, "site_forecasts", settings
    ).selectExpr("'forecast' AS origin", "sku")
    return code_checks.find_near_matches(
        sales_skus.union(forecast_skus),
        read_stock_history(spark, data_dir),
        settings.sku_rules,
    )

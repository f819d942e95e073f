"""Net stock positions and their allocation across sites.

Sign convention: a positive ``shortage`` means demand exceeds site stock, and a positive ``total_ordering``
means domestic stock exceeds the shortage.
"""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.numbers import total
from stockplan.operators.forecast import month_column, explode_demand_series
from stockplan.operators.keyed import attach_group_totals, drop_missing, lookup_join
from stockplan.session import stage

ShareBasis = Literal["cumulative", "period"]


def clean_sku_map(sku_map: DataFrame) -> DataFrame:
    """Drop mapping rows with a null parent SKU."""
    return drop_missing(sku_map, "p_sku")


def attach_ratio(forecast: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Add the pack multiplier for reference only. A SKU with several ratios gets one row per ratio."""
    ratios = (
        drop_missing(clean_sku_map(sku_map), "sku").select("sku", "ratio").distinct()
    )
    return lookup_join(forecast, ratios, ["sku"])


def period_demand(wide_df: DataFrame, period: date) -> DataFrame:
    """Select one month's ``demand`` and ``cum_demand`` from a wide forecast with running totals."""
    demand_col = month_column("qty", period)
    cum_demand_col = month_column("predsum", period)
    if cum_demand_col not in wide_df.columns:
        raise ValueError(f"The forecast has no running total for {period:%Y-%m}")
    return wide_df.selectExpr(
        "sku", "site", f"{demand_col} AS demand", f"{cum_demand_col} AS cum_demand"
    )


def with_site_share(demand: DataFrame) -> DataFrame:
    """Add the SKU's total demand as ``sku_demand`` and each row's share of it as ``country_ratio``."""
    with_totals = attach_group_totals(
        demand, ["sku"], total("demand").alias("sku_demand")
    )
    return with_totals.withColumn("country_ratio", F.try_divide("demand", "sku_demand"))


def ordering_plan(
    demand: DataFrame,
    position: DataFrame,
    sku_map: DataFrame,
    share: ShareBasis = "cumulative",
) -> DataFrame:
    """Compute each SKU's net position for one month and allocate it across its forecast rows.

    Only stock at forecast sites counts, and a site without stock lines gets null orders. A row's
    ``pred_ratio`` is its demand divided by the SKU's *cumulative* demand, so ratios can sum to less than 1;
    ``share="period"`` divides by the month's demand instead.
    """
    if share not in ("cumulative", "period"):
        raise ValueError(f"share must be 'cumulative' or 'period', not {share!r}")
    stock = position.withColumnRenamed("ssku", "sku")
    demand_with_stock = stage(
        lookup_join(attach_ratio(demand, sku_map), stock, ["sku", "site"])
    )
    totals = [
        total("cum_demand").alias("predsum"),
        total("demand").alias("sku_demand"),
        (total("demand") - total("storage_to_send")).alias("shortage"),
    ]
    ratio = F.try_divide("demand", "predsum" if share == "cumulative" else "sku_demand")
    net_position = F.col("domestic_sum") - F.col("shortage")
    return attach_group_totals(demand_with_stock, ["sku"], *totals).select(
        *(
            "sku",
            "site",
            "ratio",
            "p_sku",
            "demand",
            "cum_demand",
            "storage_to_send",
            "domestic_sum",
            "predsum",
        ),
        ratio.alias("pred_ratio"),
        "shortage",
        net_position.alias("total_ordering"),
        (net_position * ratio).alias("site_ordering"),
    )


def net_demand(demand: DataFrame, position: DataFrame) -> DataFrame:
    """Compute each SKU's net position for every month, netting each month independently against the full stock."""
    stock_aggs = [
        total("storage_to_send").alias("storage_to_send"),
        F.max("domestic_sum").alias("domestic_sum"),
    ]
    site_stock = position.groupBy(F.col("ssku").alias("sku"), "site").agg(*stock_aggs)
    return (
        explode_demand_series(demand.join(site_stock, ["sku", "site"], "left"))
        .groupBy("sku", "month")
        .agg(
            F.sum("demand").alias("demand"),
            F.sum("cum_demand").alias("predsum"),
            *stock_aggs,
        )
        .withColumn("shortage", F.col("demand") - F.col("storage_to_send"))
        .withColumn("total_ordering", F.col("domestic_sum") - F.col("shortage"))
    )


def allocate_whole_units(demand: DataFrame, domestic_stock: DataFrame) -> DataFrame:
    """Allocate each SKU's domestic stock across its sites using the largest-remainder method.

    ``demand`` has one row per SKU and site, which bounds the window partition size. Shares are computed as
    decimals, so remainders compare exactly and the allocations sum to the available stock.
    """
    supply = domestic_stock.filter("domestic_sum >= 1").selectExpr(
        "ssku AS sku", "floor(domestic_sum) AS available"
    )
    sku_window = Window.partitionBy("sku")
    remainder_window = sku_window.orderBy(F.desc("remainder"), "site")
    gets_extra_unit = F.row_number().over(remainder_window) <= F.col(
        "available"
    ) - F.sum("quota").over(sku_window)
    return (
        demand.filter("demand > 0")
        .join(supply, "sku")
        .withColumn("claim", F.expr("CAST(available AS decimal(19, 0)) * demand"))
        .withColumn("sku_demand", F.sum("demand").over(sku_window))
        .selectExpr(
            "*", "claim DIV sku_demand AS quota", "claim % sku_demand AS remainder"
        )
        .select(
            "sku",
            "site",
            "demand",
            "available",
            (F.col("quota") + gets_extra_unit.cast("int")).alias("allocated"),
        )
    )


def upsert_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the most recently updated record per SKU and site, preserving the earliest ``created_at``."""
    records = existing.unionByName(incoming)
    preserved_cols = ["sku", "site", "created_at"]
    update_fields = F.struct(
        *(name for name in records.columns if name not in preserved_cols)
    )
    latest = F.max_by(update_fields, F.struct("updated_at", "received_at", "draft_id"))
    merged = records.groupBy("sku", "site").agg(
        latest.alias("winner"), F.min("created_at").alias("created_at")
    )
    return merged.select(
        *(
            name if name in preserved_cols else f"winner.{name}"
            for name in records.columns
        )
    )

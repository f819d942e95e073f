"""Replenishment planning: stock transfers, reorder points, idle stock and ABC classification."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.numbers import total
from stockplan.operators.keyed import drop_missing, lookup_join
from stockplan.operators.sales import daily_sales
from stockplan.operators.sequence import running_total
from stockplan.operators.stock import shippable_quantity
from stockplan.session import stage

POOL_KEYS = ["p_sku", "site"]

# A restock cycle is a number of days, optionally followed by the Chinese character for "days".
CYCLE_DAYS_PATTERN = r"\A *([0-9]{1,4}) *天? *\z"


def plan_transfers(balances: DataFrame) -> DataFrame:
    """Plan whole-unit transfers from surplus sites to deficit sites for each parent SKU, largest first.

    ``balances`` has one row per pool. Surpluses and deficits are accumulated separately per parent SKU. Each
    interval between consecutive cumulative totals maps to one source and one destination site, which avoids
    a cross join of sites.
    """
    cumulative_window = Window.partitionBy("p_sku", "gives").orderBy(
        F.desc("amount"), "site"
    )
    boundaries = (
        balances.selectExpr(
            *POOL_KEYS, "balance > 0 AS gives", "abs(floor(balance)) AS amount"
        )
        .filter("amount > 0")
        .withColumn("reach", F.sum("amount").over(cumulative_window))
        .groupBy("p_sku", "reach")
        .agg(
            F.expr("max(site) FILTER (WHERE gives) AS giver"),
            F.expr("max(site) FILTER (WHERE NOT gives) AS taker"),
        )
    )
    descending_window = Window.partitionBy("p_sku").orderBy(F.desc("reach"))
    transfers = boundaries.select(
        "p_sku",
        F.last("giver", ignorenulls=True).over(descending_window).alias("from_site"),
        F.last("taker", ignorenulls=True).over(descending_window).alias("to_site"),
        (F.col("reach") - F.lead("reach", default=0).over(descending_window)).alias(
            "units"
        ),
    )
    return drop_missing(transfers, "from_site", "to_site")


def compute_reorder_points(
    site_stock: DataFrame,
    recent_sales: DataFrame,
    days: int,
    service_level: float,
    default_lead_days: int,
) -> DataFrame:
    """Compute each pool's reorder point from sales over the last ``days`` days.

    The reorder point is expected lead-time demand plus safety stock that covers daily demand variability with
    probability ``service_level``. Lead time is the pool's longest restock cycle. Missing days count as zero sales.
    """
    cycle_days = F.regexp_extract("restock_cycle", CYCLE_DAYS_PATTERN, 1).try_cast(
        "int"
    )
    pools = site_stock.groupBy(*POOL_KEYS).agg(
        total(shippable_quantity()).alias("storage_to_send"),
        F.coalesce(F.max(cycle_days), F.lit(default_lead_days)).alias("lead_days"),
    )
    demand_stats = (
        _join_to_pools(daily_sales(recent_sales, ["country", "sku"]), site_stock)
        .groupBy(*POOL_KEYS, "sale_date")
        .agg(F.expr("greatest(sum(sales), 0D) AS units"))
        .groupBy(*POOL_KEYS)
        .agg(
            (F.sum("units") / days).alias("mean"),
            (F.sum(F.pow("units", 2)) / days).alias("mean_square"),
        )
    )
    demand_stddev = F.expr("sqrt(greatest(mean_square - mean * mean, 0) * lead_days)")
    return (
        pools.join(demand_stats, POOL_KEYS, "left")
        .withColumn("daily_units", F.zeroifnull("mean"))
        .withColumn("safety_stock", NormalDist().inv_cdf(service_level) * demand_stddev)
        .withColumn("reorder_point", F.expr("daily_units * lead_days + safety_stock"))
        .selectExpr(
            "* EXCEPT (mean, mean_square)",
            "storage_to_send < reorder_point AS must_reorder",
        )
    )


def find_idle_pools(
    site_stock: DataFrame, sales: DataFrame, as_of: date, min_idle_days: int
) -> DataFrame:
    """Return in-stock pools with no sales at their site for at least ``min_idle_days``, or no sales at all."""
    pools = (
        site_stock.groupBy(*POOL_KEYS)
        .agg(total(shippable_quantity()).alias("storage_to_send"))
        .filter("storage_to_send > 0")
    )
    last_sold_on = F.max("last_sold_on").alias("last_sold_on")
    positive_sales = sales.filter((F.col("sales") > 0) & (F.col("sale_date") <= as_of))
    last_sales = (
        positive_sales.withColumnRenamed("sale_date", "last_sold_on")
        .groupBy("country", "sku")
        .agg(last_sold_on)
    )
    return (
        pools.join(
            _join_to_pools(last_sales, site_stock)
            .groupBy(*POOL_KEYS)
            .agg(last_sold_on),
            POOL_KEYS,
            "left",
        )
        .withColumn("idle_days", F.datediff(F.lit(as_of), "last_sold_on"))
        .filter(F.isnull("idle_days") | (F.col("idle_days") >= min_idle_days))
    )


def classify_abc(
    sales: DataFrame, stocked_skus: DataFrame, a_share: float, b_share: float
) -> DataFrame:
    """Assign ABC classes by cumulative share of units sold, best sellers first.

    Products are class A until the share reaches ``a_share``, B until it reaches ``b_share``, and C after that.
    Products in ``stocked_skus`` with no sales are class C.
    """
    units = (
        sales.filter("sales > 0")
        .select("sku", "sales")
        .union(stocked_skus.select("sku", F.lit(0)))
    )
    product_totals = stage(
        drop_missing(units, "sku").groupBy("sku").agg(F.sum("sales").alias("units"))
    )
    (total_units,) = product_totals.agg(F.sum("units")).first()
    preceding_share = F.try_divide(
        F.col("running") - F.col("units"), F.lit(total_units or 0)
    )
    return running_total(
        product_totals, [F.desc("units"), "sku"], "units", "running"
    ).select(
        "sku",
        "units",
        F.try_divide("running", F.lit(total_units or 0)).alias("running_share"),
        F.when(preceding_share < a_share, "A")
        .when(preceding_share < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def flag_sales_feed(pools: DataFrame, sales: DataFrame) -> DataFrame:
    """Add a ``has_sales_feed`` flag for each pool's site. Sales at sites without a feed go unrecorded."""
    sites_with_feed = sales.selectExpr(
        "country AS site", "true AS has_sales_feed"
    ).distinct()
    return lookup_join(pools, sites_with_feed, ["site"]).fillna(
        {"has_sales_feed": False}
    )


def _join_to_pools(product_sales: DataFrame, site_stock: DataFrame) -> DataFrame:
    """Join rows keyed by country and SKU to every pool that stocks the SKU in that country."""
    pool_members = (
        drop_missing(site_stock, "ssku").select("ssku", *POOL_KEYS).distinct()
    )
    site_sales = product_sales.withColumnsRenamed({"sku": "ssku", "country": "site"})
    return lookup_join(site_sales, pool_members, ["ssku", "site"], "inner")

"""Compare pooled stock with demand. A negative balance indicates a shortage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.functions.codes import normalize_sku_code
from stockplan.functions.dates import settled_day_count
from stockplan.functions.numbers import total
from stockplan.operators.forecast import (
    month_column,
    pivot_demand_series,
    explode_demand_series,
)
from stockplan.operators.keyed import drop_missing, lookup_join
from stockplan.settings import Settings, SkuRules

# Name of the worksheet where planners paste the SKU codes to look up.
LOOKUP_SHEET = "查询"

POSITION_KEYS = ("ssku", "p_sku", "site")


def join_stock_with_demand(pooled_stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Return pooled stock for SKUs forecast at any site, with the demand ``series`` for each row's site, if any.

    Stock must be pooled first, or the stock of sibling SKUs without a forecast would be dropped. Both sides are
    already aggregated by site, so each SKU contributes few rows to the join regardless of its source row count.
    """
    # With a plain join key or a map lookup, Spark would infer a not-null filter and push it down into one branch
    # of ``pooled_stock``, preventing the two branches from sharing a scan.
    join_key = F.struct(F.col("sku").alias("ssku")).alias("_product")
    sku_forecasts = demand.groupBy(join_key).agg(
        F.collect_list(F.struct("site", "series")).alias("_sites")
    )
    site_forecast = F.get(
        F.filter("_sites", lambda forecast: forecast["site"] == F.col("site")), 0
    )
    joined = pooled_stock.join(sku_forecasts, F.struct("ssku") == F.col("_product"))
    return joined.select(*pooled_stock.columns, site_forecast["series"].alias("series"))


def compute_monthly_balances(stock_with_demand: DataFrame) -> DataFrame:
    """Return one row per stock position and month, with the month-end ``balance``."""
    balance = F.col("storage_to_send") - F.col("cum_demand")
    return (
        explode_demand_series(stock_with_demand)
        .drop("demand")
        .withColumn("balance", balance)
    )


def build_balance_report(
    stock_with_demand: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Pivot to one row per stock position, with cumulative demand (``predsum_YYYYMM``) and balances (``sho_YYYYMM``)."""
    balance_exprs = [
        f"storage_to_send - {month_column('predsum', m)} AS {month_column('sho', m)}"
        for m in months
    ]
    return pivot_demand_series(
        stock_with_demand, months, {"predsum": "cum_demand"}
    ).selectExpr("*", *balance_exprs)


def find_shortages(stock_with_demand: DataFrame) -> DataFrame:
    """Return shortages with their first month, its balance, the number of months affected and the maximum shortfall."""
    return (
        stock_with_demand.filter("array_max(series.cum_demand) > storage_to_send")
        .selectExpr(
            "* EXCEPT (series)",
            "filter(series, point -> point.cum_demand > storage_to_send) AS short",
        )
        .selectExpr(
            "* EXCEPT (short)",
            "get(short, 0).month AS first_short_month",
            "storage_to_send - get(short, 0).cum_demand AS balance",
            "size(short) AS short_months",
            "array_max(short.cum_demand) - storage_to_send AS max_shortfall",
        )
    )


def extract_lookup_codes(sheet_rows: DataFrame) -> DataFrame:
    """Extract a ``code`` column from all lookup sheets. A first row containing "sku" is skipped as a header."""
    cells = sheet_rows.filter(F.col("sheet") == LOOKUP_SHEET).select(
        "row_no", F.get("cells", 0).alias("code")
    )
    return cells.filter(
        "code IS NOT NULL AND NOT (row_no = 1 AND code ILIKE '%sku%')"
    ).select("code")


def filter_by_parent_skus(
    df: DataFrame, codes: DataFrame, rules: SkuRules
) -> DataFrame:
    """Keep rows whose parent SKU matches a normalized code from the first column of ``codes``."""
    parent_skus = codes.select(
        normalize_sku_code(codes[0].cast("string"), rules).alias("p_sku")
    ).distinct()
    return lookup_join(df, parent_skus, ["p_sku"], "left_semi")


def detect_shortage_changes(
    shortages: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return stock positions whose ``first_short_month`` changed between consecutive ``snapshot_dates``."""
    sorted_dates = F.array(*map(F.lit, sorted(snapshot_dates))).cast("array<date>")
    next_date = F.get(
        sorted_dates, F.array_position(sorted_dates, F.col("snapshot_date")).cast("int")
    )
    # Emit each shortage twice: as the current value for its snapshot and the previous value for the next one.
    stack_expr = """stack(2, snapshot_date, NULL, first_short_month, next_day, first_short_month, NULL)
               AS (snapshot_date, previous_month, first_short_month)"""
    change_kind_expr = """CASE WHEN previous_month IS NULL THEN 'new'
                   WHEN first_short_month IS NULL THEN 'cleared'
                   WHEN first_short_month < previous_month THEN 'earlier'
                   ELSE 'later' END"""
    return (
        shortages.withColumn("next_day", next_date)
        .selectExpr(*POSITION_KEYS, stack_expr)
        .filter(F.col("snapshot_date") > F.get(sorted_dates, 0))
        .groupBy("snapshot_date", *POSITION_KEYS)
        .agg(
            F.max("previous_month").alias("previous_month"),
            F.max("first_short_month").alias("first_short_month"),
        )
        .filter("previous_month IS DISTINCT FROM first_short_month")
        .withColumn("change_kind", F.expr(change_kind_expr))
    )


def compute_pool_balances(balances: DataFrame) -> DataFrame:
    """Compute each pool's monthly balance against the combined demand of its SKUs.

    ``is_hidden`` flags pools that have a shortage even though no individual SKU does.
    """
    return (
        drop_missing(balances, "month")
        .groupBy("p_sku", "site", "month")
        .agg(
            F.count("*").alias("sku_count"),
            F.max("storage_to_send").alias("storage_to_send"),
            F.sum("cum_demand").alias("cum_demand"),
            F.min("balance").alias("lowest"),
        )
        .withColumn("balance", F.col("storage_to_send") - F.col("cum_demand"))
        .selectExpr("* EXCEPT (lowest)", "balance < 0 AND lowest >= 0 AS is_hidden")
    )


def compute_closing_balances(pooled_stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute each pool's ``balance`` after all its SKUs' demand over the forecast horizon. Missing demand counts as 0."""
    total_demand = demand.selectExpr(
        "sku AS ssku", "site", "element_at(series, -1).cum_demand AS cum_demand"
    )
    pools = lookup_join(pooled_stock, total_demand, ["ssku", "site"]).groupBy(
        "p_sku", "site"
    )
    return pools.agg((F.max("storage_to_send") - total("cum_demand")).alias("balance"))


def cover_days(
    pooled_stock: DataFrame,
    recent_sales: DataFrame,
    settings: Settings,
    months: int = 1,
) -> DataFrame:
    """Compute each pool's days of cover from ``recent_sales``, the settled sales of the last ``months`` months."""
    sales = recent_sales.withColumnsRenamed({"sku": "ssku", "country": "site"})
    days = settled_day_count(settings.as_of, months, settings.lag_days)
    return (
        lookup_join(pooled_stock, sales, ["ssku", "site"])
        .groupBy("p_sku", "site")
        .agg(
            F.max("storage_to_send").alias("storage_to_send"),
            total("sales").alias("sales"),
        )
        .withColumn(
            "cover_days",
            F.when(
                F.col("sales") > 0, F.col("storage_to_send") * days / F.col("sales")
            ),
        )
    )


def find_coverage_gaps(stock: DataFrame, demand: DataFrame) -> DataFrame:
    """Return SKU-site pairs found only in the forecast (``no_stock``) or only in stock (``no_forecast``)."""
    forecast = demand.selectExpr(
        "sku",
        "site",
        "false AS is_stock",
        "element_at(series, -1).cum_demand AS cum_demand",
    )
    stocked = drop_missing(stock, "ssku").selectExpr(
        "ssku AS sku", "site", "true AS is_stock"
    )
    unioned = forecast.unionByName(stocked, allowMissingColumns=True)
    in_both_sources = F.bool_or("is_stock") & ~F.bool_and("is_stock")
    site_coverage = unioned.groupBy("sku", "site").agg(
        in_both_sources.alias("covered"),
        F.bool_or("is_stock").alias("is_stock"),
        F.max("cum_demand").alias("cum_demand"),
    )
    sku_coverage = unioned.groupBy("sku").agg(in_both_sources.alias("known_elsewhere"))
    gap = F.when(F.col("is_stock"), "no_forecast").otherwise("no_stock").alias("gap")
    return lookup_join(
        site_coverage.filter("NOT covered"), sku_coverage, ["sku"]
    ).select("sku", "site", gap, "known_elsewhere", "cum_demand")

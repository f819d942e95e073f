"""Data quality checks for missing values, zero prices and duplicates in the daily product report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.dates import month_of
from stockplan.functions.numbers import total
from stockplan.operators.keyed import (
    drop_missing,
    first_row_per_key,
    last_row_per_key,
    lookup_join,
)

# A listing is reported once a day; any additional row with this key is a duplicate.
REPORT_KEY = ("country", "sku", "asin", "sale_date")
LOAD_ORDER = ("loaded_at", "stat_id")

ROW_AUDITS = {
    "zero_price": "price = 0",
    "missing_price": "price IS NULL",
    "missing_cap": "market_cap IS NULL",
}


def find_missing_attribute(sales: DataFrame, column: str) -> DataFrame:
    """Return each SKU that has a null in ``column``, with the ASIN of the first such row."""
    null_rows = sales.filter(F.isnull(column)).select("sku", "asin", "stat_id")
    return first_row_per_key(null_rows, ["sku"], ["stat_id"]).drop("stat_id")


def average_price(sales: DataFrame) -> DataFrame:
    """Return the unweighted mean price per listing and country, or null if any of its prices is null."""
    mean = F.when(F.count("price") == F.count("*"), F.avg("price"))
    listings = drop_missing(sales, "sku", "asin").groupBy("sku", "asin", "country")
    return listings.agg(mean.alias("avg_price"), F.count("*").alias("row_count"))


def find_audit_violations(sales: DataFrame) -> DataFrame:
    """Return each invalid row once per ``audit`` that it fails."""
    checks = ", ".join(
        f"if({condition}, '{audit}', NULL)" for audit, condition in ROW_AUDITS.items()
    )
    flagged = sales.filter(" OR ".join(ROW_AUDITS.values())).selectExpr(
        "*", f"explode(array({checks})) AS audit"
    )
    load_stats = sales.groupBy(*REPORT_KEY).agg(
        F.min("stat_id").alias("first_id"), F.count("*").alias("loads")
    )
    duplicates = lookup_join(
        sales, load_stats.filter("loads > 1"), REPORT_KEY, "inner"
    ).filter("stat_id > first_id")
    return drop_missing(flagged, "audit").union(
        duplicates.selectExpr(*sales.columns, "'repeated' AS audit")
    )


def audit_summary(sales: DataFrame, violations: DataFrame) -> DataFrame:
    """Count rows and ``find_audit_violations`` results per country and month."""
    columns = ["country", "sale_date", "sales"]
    combined = sales.select(*columns).unionByName(
        violations.select(*columns, "audit"), allowMissingColumns=True
    )
    counts = {
        audit: F.count_if(F.col("audit") == audit).alias(f"{audit}_rows")
        for audit in (*ROW_AUDITS, "repeated")
    }
    return combined.groupBy("country", month_of("sale_date").alias("month")).agg(
        F.count_if(F.isnull("audit")).alias("row_count"),
        counts.pop("zero_price"),
        total(F.when(F.col("audit") == "zero_price", F.col("sales"))).alias(
            "zero_price_units"
        ),
        *counts.values(),
    )


def get_latest_loads(sales: DataFrame) -> DataFrame:
    """Return one row per report key, with the ``sales`` value from its latest load."""
    loads = sales.select(*REPORT_KEY, *LOAD_ORDER, "sales")
    return last_row_per_key(loads, REPORT_KEY, LOAD_ORDER).drop(*LOAD_ORDER)


def settlement_lag_distribution(sales: DataFrame) -> DataFrame:
    """Count listing-days per country and ``lag_days``, the number of days from sale to settlement.

    A listing-day settles at the first load after which its units no longer change. ``restated_days`` counts those
    whose units were revised, and ``settled_share`` is the cumulative fraction of listing-days settled by that lag.
    """
    version = F.struct(*LOAD_ORDER)
    loads = lookup_join(
        sales,
        get_latest_loads(sales).withColumnRenamed("sales", "final_sales"),
        REPORT_KEY,
    )
    outdated = (
        loads.filter("sales IS DISTINCT FROM final_sales")
        .groupBy(*REPORT_KEY)
        .agg(F.max(version).alias("outdated"))
    )
    final_loads = lookup_join(sales, outdated, REPORT_KEY).filter(
        F.isnull("outdated") | (version > F.col("outdated"))
    )
    listing_days = final_loads.groupBy(*REPORT_KEY).agg(
        F.datediff(F.min("loaded_at"), "sale_date").alias("lag_days"),
        (F.count("outdated") > 0).alias("is_restated"),
    )
    lag_counts = listing_days.groupBy("country", "lag_days").agg(
        F.count("*").alias("page_days"),
        F.count_if("is_restated").alias("restated_days"),
    )
    country_window = Window.partitionBy("country")
    settled_count = F.sum("page_days").over(country_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "settled_share", settled_count / F.sum("page_days").over(country_window)
    )


def find_price_outliers(sales: DataFrame, factor: float) -> DataFrame:
    """Return rows whose price is more than ``factor`` times above or below their listing's ``median_price``.

    The exact lower median is computed from counts per distinct price to avoid collecting or sorting a listing's rows.
    """
    listing_keys = ["country", "sku", "asin"]
    priced_sales = drop_missing(sales, "sku", "asin").filter("price > 0")
    listing_window = Window.partitionBy(*listing_keys)
    reaches_median = 2 * F.sum("count").over(listing_window.orderBy("price")) >= F.sum(
        "count"
    ).over(listing_window)
    medians = (
        priced_sales.groupBy(*listing_keys, "price")
        .count()
        .withColumn("is_past_half", reaches_median)
        .filter("is_past_half")
        .groupBy(*listing_keys)
        .agg(F.min("price").alias("median_price"))
    )
    is_outlier = F.greatest("price", "median_price") > factor * F.least(
        "price", "median_price"
    )
    return lookup_join(priced_sales, medians, listing_keys, "inner").filter(is_outlier)

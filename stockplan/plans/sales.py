"""Reports on the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.dates import month_of
from stockplan.operators import sales, statistics
from stockplan.operators.features import split_chronologically
from stockplan.operators.keyed import drop_missing
from stockplan.plans.inputs import read_sales_report
from stockplan.session import make_temp_path
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sinks.table import Table
from stockplan.sources.tables import read_table


def preview_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = "us",
    year: int = 2020,
    count: int = 1000,
) -> DataFrame:
    """Return the first ``count`` rows of one country's yearly sales table."""
    sales_df = read_sales_report(spark, data_dir).filter(
        (F.col("country") == country) & (F.col("table_year") == year)
    )
    return (
        sales_df.select("stat_id", "country", "sku", "sale_date", "sales")
        .orderBy("stat_id")
        .limit(count)
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units sold per product and day."""
    return sales.daily_sales(read_sales_report(spark, data_dir))


def trailing_month_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    months: int = 1,
) -> DataFrame:
    """Sum settled sales per product and country over the trailing ``months`` calendar months."""
    return sales.trailing_sales(
        read_sales_report(spark, data_dir), settings.as_of, months, settings.lag_days
    )


def rolling_month_sales(
    spark: SparkSession, data_dir: str, *, months: int = 1
) -> DataFrame:
    """Compute each product's rolling sales total over ``months`` calendar months for every reported date."""
    return sales.rolling_month_sales(read_sales_report(spark, data_dir), months)


def category_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    train_fraction: float | None = None,
    category: str | None = None,
) -> DataFrame:
    """Sum daily sales per category, excluding returns."""
    return sales.daily_sales(
        _read_exploration_data(spark, data_dir, train_fraction, category).filter(
            "sales > 0"
        ),
        by=["category"],
    )


def top_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    train_fraction: float | None = None,
) -> DataFrame:
    """Rank categories by their highest single-row sales, optionally keeping only the top ``count``."""
    columns = ["category", "stat_id", "country", "sku", "sale_date", "sales"]
    ranked_df = sales.rank_categories(
        _read_exploration_data(spark, data_dir, train_fraction).select(columns)
    ).select("place", *columns)
    return ranked_df if count is None else ranked_df.filter(F.col("place") <= count)


def sales_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    train_fraction: float | None = None,
    category: str | None = None,
) -> DataFrame:
    """Compute pairwise correlations of the numeric features and rank the features by correlation with sales."""
    date_part_exprs = [
        f"{part}(sale_date) AS {part}" for part in ("year", "month", "day")
    ]
    sales_df = _read_exploration_data(spark, data_dir, train_fraction, category)
    features_df = sales_df.selectExpr(
        "sales", "price", "market_cap", "ads_cpc", "acos", *date_part_exprs
    )
    return statistics.compute_correlations(
        features_df, features_df.columns, target="sales"
    ).withColumnRenamed("place", "sales_place")


def explore_training_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    train_fraction: float = 0.7,
    category: str | None = None,
) -> DataFrame:
    """Profile each category on the training split only, and write its daily time series of positive sales."""
    out_dir = out_dir or make_temp_path(spark, "exploration")
    train_df = drop_missing(
        _read_exploration_data(spark, data_dir, train_fraction, category), "category"
    )
    daily_sales_df = Table(spark, f"{out_dir}/category_days").replace(
        sales.daily_sales(train_df.filter("sales > 0"), ["category"])
    )
    return sales.profile_categories(train_df, daily_sales_df).withColumnRenamed(
        "row_count", "train_rows"
    )


def approx_selling_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of SKUs sold per country and month. A null dimension marks a rollup over it."""
    positive_sales_df = (
        read_sales_report(spark, data_dir)
        .filter("sales > 0")
        .withColumn("month", month_of("sale_date"))
    )
    cube_df = statistics.approx_distinct_cube(
        positive_sales_df, ["country", "month"], item="sku", measure="sales"
    )
    return cube_df.withColumnsRenamed({"estimate": "sku_estimate", "sales": "units"})


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the products that make up at least ``share`` of all order lines, with estimated counts."""
    frequent_items_df = statistics.find_frequent_items(
        read_table(spark, data_dir, "order_items"), "sku", share
    )
    return frequent_items_df.withColumnsRenamed(
        {"estimate": "line_estimate", "total": "total_lines"}
    )


def _read_exploration_data(
    spark: SparkSession,
    data_dir: str,
    train_fraction: float | None,
    category: str | None = None,
) -> DataFrame:
    """Read the sales report, optionally filtered to the training split, one category or both."""
    sales_df = read_sales_report(spark, data_dir)
    if train_fraction is not None:
        sales_df = split_chronologically(
            sales_df, "sale_date", "stat_id", train_fraction
        ).filter("data_split = 'train'")
    return (
        sales_df if category is None else sales_df.filter(F.col("category") == category)
    )

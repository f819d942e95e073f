"""Data quality audits of the daily sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import audits
from stockplan.operators.sales import reconcile_with_orders, top_days
from stockplan.operators.sequence import number_rows
from stockplan.plans.inputs import read_sales_report
from stockplan.session import make_temp_path
from stockplan.sinks.reports import write_report
from stockplan.sinks.table import Table
from stockplan.sources.tables import read_table


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average daily price per product listing and country."""
    return audits.average_price(read_sales_report(spark, data_dir))


def zero_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all zero-price sales rows, numbered from newest to oldest."""
    zero_price_df = read_sales_report(spark, data_dir, where="price = 0")
    selected_df = zero_price_df.selectExpr(
        "stat_id", "sku", "sale_date", "sales AS units_ordered"
    )
    sort_order = [F.desc("sale_date"), F.asc_nulls_last("sku"), "stat_id"]
    return number_rows(selected_df, sort_order, "list_no").select(
        "list_no", *selected_df.columns
    )


def top_zero_price_days(
    spark: SparkSession, data_dir: str, *, count: int = 50
) -> DataFrame:
    """Find the SKU and date pairs with the most units sold at a price of zero."""
    return top_days(
        read_sales_report(spark, data_dir, where="price = 0"), count
    ).withColumnRenamed("sales", "units")


def missing_market_cap(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export SKUs with a missing market size to CSV, with one product listing each."""
    out_dir = out_dir or make_temp_path(spark, "audit")
    missing_df = audits.find_missing_attribute(
        read_sales_report(spark, data_dir), "market_cap"
    )
    return write_report(missing_df, f"{out_dir}/missing_market_cap")


def unpriced_skus(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export product listings with an average price of zero to CSV."""
    out_dir = out_dir or make_temp_path(spark, "audit")
    zero_price_df = (
        average_price(spark, data_dir).filter("avg_price = 0").drop("avg_price")
    )
    return write_report(zero_price_df, f"{out_dir}/unpriced_skus")


def sales_audit_summary(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run all row-level audits, write the violations partitioned by audit and count them per country and month."""
    out_dir = out_dir or make_temp_path(spark, "audit")
    sales_df = read_sales_report(spark, data_dir).select(
        "stat_id", *audits.REPORT_KEY, "sales", "price", "market_cap"
    )
    findings_table = Table(
        spark, f"{out_dir}/findings", partition_by=["audit"], rebalance=False
    )
    return audits.audit_summary(
        sales_df, findings_table.replace(audits.find_audit_violations(sales_df))
    )


def sales_feed_reconciliation(
    spark: SparkSession, data_dir: str, *, country: str = "us"
) -> DataFrame:
    """Reconcile the daily sales report with order items and return the mismatches by SKU and month."""
    sales_df = read_sales_report(spark, data_dir).filter(F.col("country") == country)
    return reconcile_with_orders(sales_df, read_table(spark, data_dir, "order_items"))


def sales_settling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days reported sales take to become final, to validate the assumed settlement lag."""
    return audits.settlement_lag_distribution(read_sales_report(spark, data_dir))


def price_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 3.0
) -> DataFrame:
    """Find prices far from their listing's median, which would skew its average price."""
    prices_df = read_sales_report(spark, data_dir).select(
        "stat_id", *audits.REPORT_KEY, "price"
    )
    return audits.find_price_outliers(prices_df, factor)

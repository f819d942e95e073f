"""Jobs that compare stock with demand to project shortages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockplan.operators import shortage
from stockplan.operators.sales import trailing_sales
from stockplan.operators.stock import (
    drop_subtotals,
    assign_pool_keys,
    aggregate_pools,
    compute_pooled_stock,
)
from stockplan.plans.inputs import (
    read_planned_demand,
    read_sales_report,
    read_stock_snapshot,
)
from stockplan.session import make_temp_path
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sinks.reports import write_report
from stockplan.sinks.table import Table
from stockplan.sources.tables import read_table

Codes = str | int | Sequence[str | int] | DataFrame


def shortage_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Project and write the month-end pooled stock balance per product and site.

    Products without any forecast are excluded. A site where a product has stock but no forecast
    produces one row with a null month and balance.
    """
    out_dir = out_dir or make_temp_path(spark, "shortage")
    balances_df = shortage.compute_monthly_balances(
        _build_stock_outlook(spark, data_dir, settings)
    )
    return Table(spark, f"{out_dir}/shortage_projection").replace(balances_df)


def shortage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Codes | None = None,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the projection, pivoted by month, as TSV for pasting into a spreadsheet.

    ``codes`` filters by parent SKU and accepts a single code, a sequence or a single-column DataFrame.
    """
    out_dir = out_dir or make_temp_path(spark, "shortage-report")
    stock_df = assign_pool_keys(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    if codes is not None:
        stock_df = shortage.filter_by_parent_skus(
            stock_df, _codes_to_dataframe(spark, codes), settings.sku_rules
        )
    outlook_df = shortage.join_stock_with_demand(
        aggregate_pools(stock_df), read_planned_demand(spark, data_dir, settings)
    )
    report_df = shortage.build_balance_report(
        outlook_df.selectExpr("p_sku", "* EXCEPT (p_sku)"), settings.months
    )
    return write_report(report_df, f"{out_dir}/shortage_report", "tsv")


def shortage_lookup_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the shortage report for the parent SKUs listed in the planners' lookup sheets."""
    codes_df = shortage.extract_lookup_codes(read_table(spark, data_dir, "sheet_rows"))
    return shortage_report(
        spark, data_dir, codes=codes_df, out_dir=out_dir, settings=settings
    )


def first_shortage_month(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List projected shortages by product and site, with the first shortage month and the maximum shortfall."""
    return shortage.find_shortages(
        _build_stock_outlook(spark, data_dir, settings)
    ).drop("balance")


def shortage_changes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project every snapshot in one pass and report each day's new, cleared and shifted shortages."""
    stock_df = read_table(spark, data_dir, "stock_rows")
    snapshot_dates = [
        row.snapshot_date
        for row in stock_df.select("snapshot_date").distinct().collect()
    ]
    pooled_df = compute_pooled_stock(
        drop_subtotals(stock_df), settings, by=["snapshot_date"]
    )
    outlook_df = shortage.join_stock_with_demand(
        pooled_df, read_planned_demand(spark, data_dir, settings)
    )
    return shortage.detect_shortage_changes(
        shortage.find_shortages(outlook_df), snapshot_dates
    )


def parent_shortage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each pool with its products' combined demand to find shortages not visible at product level."""
    return shortage.compute_pool_balances(
        shortage.compute_monthly_balances(
            _build_stock_outlook(spark, data_dir, settings)
        )
    )


def stock_cover_days(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each pool's days of cover at the trailing month's actual sales rate."""
    pooled_df = compute_pooled_stock(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    recent_sales_df = trailing_sales(
        read_sales_report(spark, data_dir), settings.as_of, lag_days=settings.lag_days
    )
    return shortage.cover_days(pooled_df, recent_sales_df, settings)


def plan_coverage_gaps(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the projection's coverage gaps: forecasts without stock rows, and stock without forecasts."""
    stock_df = assign_pool_keys(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    return shortage.find_coverage_gaps(
        stock_df, read_planned_demand(spark, data_dir, settings)
    )


def _build_stock_outlook(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    pooled_df = compute_pooled_stock(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    return shortage.join_stock_with_demand(
        pooled_df, read_planned_demand(spark, data_dir, settings)
    )


def _codes_to_dataframe(spark: SparkSession, codes: Codes) -> DataFrame:
    if isinstance(codes, DataFrame):
        return codes
    code_list = [codes] if isinstance(codes, str | int) else codes
    return spark.createDataFrame([(str(code),) for code in code_list], "code string")

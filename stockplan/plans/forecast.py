"""Jobs that load, reshape and evaluate the planners' forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.metrics import mae, rmse, rmspe
from stockplan.operators import forecast
from stockplan.operators.keyed import drop_missing, lookup_join
from stockplan.operators.sales import monthly_sales
from stockplan.plans.inputs import (
    read_forecast_history,
    read_planned_demand,
    read_sales_report,
)
from stockplan.session import make_temp_path, stage
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sinks.reports import write_report
from stockplan.sinks.table import Table
from stockplan.sources.tables import read_forecast, read_table


def forecast_long(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Unpivot the wide forecast to one row per input row and month in the horizon."""
    return forecast.unpivot_forecast(
        read_forecast(spark, data_dir, "site_forecasts", settings), settings.months
    )


def cumulative_demand(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the forecast by SKU, site and month, with monthly and cumulative demand."""
    return forecast.explode_demand_series(
        read_planned_demand(spark, data_dir, settings)
    )


def forecast_wide_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the aggregated forecast to CSV in the planners' wide format, partitioned by site."""
    out_dir = out_dir or make_temp_path(spark, "forecast-report")
    demand_df = read_planned_demand(spark, data_dir, settings)
    report_df = forecast.pivot_demand_series(
        demand_df, settings.months, {"qty": "demand", "predsum": "cum_demand"}
    )
    return write_report(report_df, f"{out_dir}/forecast_report", partition_by=["site"])


def combine_forecasts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the manual forecast to the primary forecast and deduplicate identical series."""
    primary_df = read_forecast(spark, data_dir, "primary_forecasts", settings)
    return forecast.combine_forecasts(
        primary_df,
        read_forecast(spark, data_dir, "manual_forecasts", settings),
        settings,
    )


def load_forecast_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load raw forecast sheets into a demand table, quarantining workbooks whose months cannot be parsed."""
    out_dir = out_dir or make_temp_path(spark, "forecast-books")
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    workbooks_df = stage(forecast.forecast_books(sheet_rows, settings.horizon))
    Table(spark, f"{out_dir}/quarantined_books").replace(
        drop_missing(workbooks_df, "problem").drop("months")
    )
    demand_df = forecast.parse_sheet_demand(
        sheet_rows, workbooks_df, settings.horizon, settings.site_rules
    )
    return Table(spark, f"{out_dir}/book_demand").replace(demand_df.drop("issued_on"))


def forecast_revisions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track changes between consecutive forecast versions for each SKU, site and month."""
    return forecast.forecast_revisions(read_forecast_history(spark, data_dir, settings))


def forecast_rmspe(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate past forecasts against actual sales for completed months, by site and months ahead."""
    current_month = settings.months[0]
    predictions = read_forecast_history(spark, data_dir, settings).filter(
        F.col("month") < current_month
    )
    completed_month_sales = read_sales_report(spark, data_dir).filter(
        F.col("sale_date") < current_month
    )
    actuals = monthly_sales(completed_month_sales).withColumnRenamed("country", "site")
    actual = F.zeroifnull("sales")
    predicted = F.col("demand")
    return (
        lookup_join(predictions, actuals, ["sku", "site", "month"])
        .groupBy("site", "month_no")
        .agg(
            F.count("*").alias("predictions"),
            rmspe(actual, predicted).alias("rmspe"),
            mae(actual, predicted).alias("mae"),
            rmse(actual, predicted).alias("rmse"),
        )
    )

"""Streaming jobs that incrementally update sales, stock and shortage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.dates import is_in_dates, month_of
from stockplan.functions.numbers import total
from stockplan.operators.keyed import drop_missing, last_row_per_key
from stockplan.operators.messages import MAIN_QUEUE, MESSAGE_ORDER, parse_stock_reports
from stockplan.operators.sales import ORDER_LINE_COLUMNS
from stockplan.operators.shortage import find_shortages
from stockplan.plans.current_stock import CurrentStock
from stockplan.plans.inputs import read_planned_demand
from stockplan.session import make_temp_path, stage
from stockplan.settings import DEFAULT_SETTINGS, Settings
from stockplan.sinks.changes import ChangeLog
from stockplan.sinks.table import Table
from stockplan.sources.drop_folders import empty_deliveries, stream_drop_folders
from stockplan.sources.tables import stream_table
from stockplan.streaming.runner import (
    for_each_batch,
    for_each_update,
    read_message_stream,
)

ORDER_LINE_SCHEMA = """
    item_id bigint, sku string, purchase_date timestamp_ntz, quantity bigint, sale_date date, month date"""
DAILY_UNITS_SCHEMA = (
    "sku string, sale_date date, line_count bigint, units bigint, month date"
)
REPORT_SCHEMA = "sku string, site string, seq bigint, storage_to_send double"
STOCK_LEVEL_SCHEMA = f"{REPORT_SCHEMA}, forecast_hash bigint"
ALERT_SCHEMA = f"{REPORT_SCHEMA}, first_short_month date, balance double"


def stream_daily_units(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily units per product, handling late-arriving and duplicate order lines.

    Each micro-batch is appended to a log, then the affected product-days are recomputed from deduplicated lines.
    """
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/daily_units"
    order_lines = Table(
        spark, f"{job_dir}/lines", ORDER_LINE_SCHEMA, ["month"], rebalance=False
    )
    daily_units = ChangeLog(
        spark,
        f"{job_dir}/days",
        DAILY_UNITS_SCHEMA,
        ["sku", "sale_date", "month"],
        ["month"],
    )

    def upsert_daily_units(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys_df = batch_df.select(daily_units.keys)
        sale_dates = [
            row.sale_date
            for row in affected_keys_df.select("sale_date").distinct().collect()
        ]
        # Filter on explicit dates so the scan can skip the rest of each month partition.
        existing_df = order_lines.matching(affected_keys_df).filter(
            is_in_dates("sale_date", sale_dates)
        )
        order_lines.append(batch_df, batch_id)
        grouped_lines = (
            existing_df.unionByName(batch_df)
            .distinct()
            .groupBy(affected_keys_df.columns)
        )
        totals_df = grouped_lines.agg(
            F.count("*").alias("line_count"), total("quantity").alias("units")
        )
        daily_units.update(totals_df)

    incoming_df = drop_missing(
        stream_table(spark, data_dir, "order_items"), "sku", "purchase_date"
    ).select(
        *ORDER_LINE_COLUMNS,
        F.to_date("purchase_date").alias("sale_date"),
        month_of("purchase_date").alias("month"),
    )
    for_each_batch(incoming_df, upsert_daily_units, job_dir)
    return daily_units.read().drop("month")


def stream_delivery_ingest(
    spark: SparkSession, drop_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest new files from the drop folders into each team's current stock, quarantining invalid files."""
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/ingest"
    stock = CurrentStock(spark, job_dir)
    for_each_batch(
        stream_drop_folders(spark, drop_dir),
        lambda files_df, _: stock.ingest(files_df),
        job_dir,
    )
    stock.receipts.turn_away(empty_deliveries(spark, drop_dir), "empty file")
    return (
        drop_missing(stock.lines.read(), "ssku")
        .groupBy("team_id", "ssku", "snapshot_date")
        .agg(
            F.count("*").alias("line_count"),
            total("storage_to_send").alias("storage_to_send"),
        )
    )


def stream_shortage_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain alerts for products and sites whose latest reported stock does not cover the forecast.

    Streaming state holds the latest report per key, so an out-of-order report cannot reopen an alert.
    Reports whose forecast has changed since their last evaluation are re-evaluated at the end of a run.
    """
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/alerts"
    keys = ["sku", "site"]
    alerts = ChangeLog(spark, f"{job_dir}/open", ALERT_SCHEMA, keys)
    stock_levels = ChangeLog(spark, f"{job_dir}/levels", STOCK_LEVEL_SCHEMA, keys)
    demand_df = stage(read_planned_demand(spark, data_dir, settings))
    has_run_before = stock_levels.exists()

    def evaluate_reports(reports_df: DataFrame) -> None:
        alerts.update(find_shortages(reports_df), touched=reports_df)
        stock_levels.update(
            reports_df.withColumn("forecast_hash", F.xxhash64("series"))
        )

    reports_df = parse_stock_reports(
        read_message_stream(spark, data_dir).filter(F.col("queue_name") == MAIN_QUEUE)
    )
    latest_df = last_row_per_key(reports_df, keys, MESSAGE_ORDER)
    for_each_update(
        latest_df,
        lambda updates_df: evaluate_reports(
            stage(updates_df.join(demand_df, keys, "left"))
        ),
        job_dir,
    )
    if has_run_before:
        stale_df = stage(
            stock_levels.read()
            .join(demand_df, keys, "left")
            .filter("forecast_hash != xxhash64(series)")
        )
        if not stale_df.isEmpty():
            evaluate_reports(stale_df)
    return alerts.read()

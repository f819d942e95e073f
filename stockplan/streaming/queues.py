"""Streaming jobs that publish to, consume from and monitor message queues.

Messages can be redelivered at any time, so no watermark can safely expire an ID and streaming state
would grow unbounded. Instead, each micro-batch is deduplicated against the stored output, reading only
the partitions for its messages' send dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockplan.operators import messages
from stockplan.operators.keyed import drop_missing, last_row_per_key, lookup_join
from stockplan.operators.messages import MAIN_QUEUE, MESSAGE_ORDER, TOPICS
from stockplan.operators.stock import drop_subtotals, add_stock_measures
from stockplan.session import make_temp_path
from stockplan.sinks.changes import ChangeLog
from stockplan.sinks.reports import safe_partition_value
from stockplan.sinks.table import Table
from stockplan.sources.tables import read_table, stream_table
from stockplan.streaming.runner import (
    run_available_now,
    for_each_batch,
    for_each_update,
    read_message_stream,
)

CONSUMED_SCHEMA = """
    seq bigint, sent_at timestamp_ntz, publisher string, topic string, outcome string, body_kind string,
    country string, body string, sent_on date, tray string"""
ROUTED_SCHEMA = """
    seq bigint, subscriber string, publisher string, topic string, sent_at timestamp_ntz, sent_on date, inbox string"""
LATEST_SCHEMA = (
    "publisher string, seq bigint, sent_at timestamp_ntz, topic string, body string"
)
TRAFFIC_KEY_SCHEMA = (
    "sent_on date, hour_start timestamp_ntz, queue_name string, topic string"
)
ARRIVAL_SCHEMA = f"{TRAFFIC_KEY_SCHEMA}, seq bigint, count bigint, batch_id bigint"
TRAFFIC_SCHEMA = f"{TRAFFIC_KEY_SCHEMA}, message_count bigint, redelivery_count bigint"
STOCK_BODY_SCHEMA = "row_ord bigint, snapshot_date date, ssku string, sto_name string, storage_to_send double"
SNAPSHOT_SCHEMA = "publisher string, sent_at timestamp_ntz, sent_on date"
REPLICA_SCHEMA = f"seq bigint, {SNAPSHOT_SCHEMA}, ssku string, sto_name string, storage_to_send double"


def publish_events(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    queue: str = MAIN_QUEUE,
    topic: str = "data_update",
) -> DataFrame:
    """Publish each stock line as a JSON message to a file-based queue and return the decoded messages.

    Jobs that read ``queue_messages`` can use ``<out_dir>/published`` as their input directory.
    """
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/published"
    fields = StructType.fromDDL(STOCK_BODY_SCHEMA).names
    outgoing = messages.to_messages(
        add_stock_measures(drop_subtotals(stream_table(spark, data_dir, "stock_rows"))),
        F.struct(*fields),
        topic,
        queue,
        seq=F.col("row_ord"),
        sent_at=F.col("snapshot_date"),
        publisher=F.concat(F.lit("storage-"), F.col("team_id").cast("string")),
    )
    run_available_now(
        outgoing.writeStream.format("parquet").option(
            "path", f"{job_dir}/queue_messages.parquet"
        ),
        job_dir,
    )
    published = spark.read.schema(outgoing.schema).parquet(
        f"{job_dir}/queue_messages.parquet"
    )
    decoded = published.withColumn("line", F.from_json("body", STOCK_BODY_SCHEMA))
    return decoded.select(
        "line.row_ord",
        "queue_name",
        "topic",
        "body",
        *(f"line.{name}" for name in fields[1:]),
    )


def stock_queue_replica(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the stock lines, then replicate each team's current stock using only that queue."""
    out_dir = out_dir or make_temp_path(spark, "stream")
    publish_events(spark, data_dir, out_dir=out_dir)
    return replicate_stock(spark, f"{out_dir}/published", out_dir=out_dir)


def replicate_stock(
    spark: SparkSession, queue_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Replicate each publisher's current stock lines from a queue written by ``publish_events``.

    Lines are stored by snapshot, and a separate table tracks each publisher's latest snapshot. A newer snapshot
    therefore supersedes all older lines without rewriting them, and a late-arriving older snapshot is skipped.
    """
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/replica"
    latest_snapshots = ChangeLog(
        spark, f"{job_dir}/snapshots", SNAPSHOT_SCHEMA, ["publisher"]
    )
    stock_lines = Table(spark, f"{job_dir}/lines", REPLICA_SCHEMA, ["sent_on"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_snapshots.upsert(
            batch_df.select(latest_snapshots.columns).distinct(), ["sent_at"]
        )
        current_lines = lookup_join(
            batch_df, latest_snapshots.read(), latest_snapshots.columns, "left_semi"
        )
        stock_lines.append(
            stock_lines.unseen(current_lines.distinct(), ["seq"]), batch_id
        )

    input_stream = read_message_stream(spark, queue_dir).filter(
        F.col("queue_name") == MAIN_QUEUE
    )
    valid_updates = messages.classify_messages(input_stream, ["data_update"]).filter(
        "outcome = 'handled'"
    )
    decoded = valid_updates.withColumn(
        "line", F.from_json("body", STOCK_BODY_SCHEMA)
    ).select("*", "line.*")
    for_each_batch(decoded.select(stock_lines.schema.names), process_batch, job_dir)
    return stock_lines.matching(latest_snapshots.read()).drop("sent_on")


def consume_events(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    queue: str = MAIN_QUEUE,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Deduplicate and decode a queue's messages, writing each to a topic, ignored or quarantine partition."""
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/consumed"
    consumed = Table(spark, f"{job_dir}/messages", CONSUMED_SCHEMA, ["sent_on", "tray"])
    target_partition = F.expr(
        "CASE outcome WHEN 'handled' THEN topic WHEN 'rejected' THEN 'quarantine' ELSE outcome END"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_messages = consumed.unseen(batch_df.distinct(), ["seq"])
        consumed.append(
            messages.classify_messages(new_messages, topics).withColumn(
                "tray", target_partition
            ),
            batch_id,
        )

    input_stream = read_message_stream(spark, data_dir).filter(
        F.col("queue_name") == queue
    )
    for_each_batch(
        input_stream.select(*MESSAGE_ORDER, "publisher", "topic", "body", "sent_on"),
        process_batch,
        job_dir,
    )
    return consumed.read().drop("body", "sent_on", "tray")


def route_events(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topics: Sequence[str] = TOPICS,
) -> DataFrame:
    """Deliver each message exactly once to the inbox of every subscriber to its publisher and topic at send time."""
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/routed"
    routed = Table(spark, f"{job_dir}/deliveries", ROUTED_SCHEMA, ["sent_on", "inbox"])
    subscriptions = messages.subscription_periods(
        read_table(spark, data_dir, "subscription_log"), topics
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_messages = routed.unseen(batch_df.distinct(), ["seq"])
        routed.append(
            messages.route_messages(new_messages, subscriptions).withColumn(
                "inbox", safe_partition_value("subscriber")
            ),
            batch_id,
        )

    input_stream = drop_missing(
        read_message_stream(spark, data_dir), "publisher"
    ).filter(F.col("topic").isin(*topics))
    for_each_batch(
        input_stream.select(*MESSAGE_ORDER, "publisher", "topic", "sent_on"),
        process_batch,
        job_dir,
    )
    return routed.read().drop("sent_on", "inbox")


def latest_event(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest message per publisher across all topics."""
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/latest"
    latest = ChangeLog(spark, f"{job_dir}/messages", LATEST_SCHEMA, ["publisher"])
    input_stream = drop_missing(
        read_message_stream(spark, data_dir), "publisher", "topic"
    ).select(latest.columns)
    changes = last_row_per_key(input_stream, ["publisher"], MESSAGE_ORDER)
    for_each_update(changes, latest.update, job_dir)
    return latest.read()


def stream_queue_traffic(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count messages and redeliveries per hour, queue and topic. Late rows count toward their event-time hour."""
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/traffic"
    arrivals = Table(spark, f"{job_dir}/arrivals", ARRIVAL_SCHEMA, ["sent_on"])
    keys = ["sent_on", "hour_start", "queue_name", "topic"]
    traffic = ChangeLog(spark, f"{job_dir}/hours", TRAFFIC_SCHEMA, keys, ["sent_on"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = batch_df.select(keys)
        prior_arrivals = arrivals.matching(affected_keys).filter(
            F.col("batch_id") < batch_id
        )
        new_arrivals = (
            batch_df.groupBy(*keys, "seq")
            .count()
            .withColumn("batch_id", F.lit(batch_id))
        )
        arrivals.append(new_arrivals, batch_id)
        distinct_count = F.count_distinct("seq")
        grouped = prior_arrivals.unionByName(new_arrivals).groupBy(keys)
        totals = grouped.agg(
            distinct_count.alias("message_count"),
            (F.sum("count") - distinct_count).alias("redelivery_count"),
        )
        traffic.update(totals)

    hour_start = F.timestamp_add(
        "HOUR", F.hour("sent_at"), F.col("sent_on").cast("timestamp_ntz")
    )
    input_stream = read_message_stream(spark, data_dir).withColumn(
        "hour_start", hour_start
    )
    for_each_batch(input_stream.select(*keys, "seq"), process_batch, job_dir)
    return traffic.read().drop("sent_on")

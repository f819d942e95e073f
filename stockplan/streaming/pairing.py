"""Streaming jobs that join each message to a related earlier or later message.

Either side of the join may arrive late and invalidate a match. Both sides are therefore stored partitioned
by send date, and each micro-batch recomputes the matches it can affect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.operators import messages
from stockplan.operators.keyed import drop_missing, lookup_join
from stockplan.operators.messages import MAIN_QUEUE, MESSAGE_ORDER, REQUEST_QUEUE
from stockplan.session import make_temp_path, stage
from stockplan.sinks.changes import ChangeLog
from stockplan.sinks.table import Table
from stockplan.streaming.runner import for_each_batch, read_message_stream

SECONDS_PER_DAY = 86_400

SENT_SCHEMA = "seq bigint, sent_at timestamp_ntz, sent_on date"
REPLY_SCHEMA = f"{SENT_SCHEMA}, correlation_id string, queue_name string, body string"
CALL_SCHEMA = f"""
    {SENT_SCHEMA}, correlation_id string, reply_to string, deadline timestamp_ntz, reply_seq bigint,
    reply_body string, wait_seconds double"""
ANNOUNCEMENT_SCHEMA = (
    f"{SENT_SCHEMA}, publisher string, country string, row_limit bigint"
)
UPDATE_SCHEMA = f"""
    {SENT_SCHEMA}, publisher string, parameter_seq bigint, announced_at timestamp_ntz, country string,
    row_limit bigint"""


def match_replies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    timeout_seconds: int = 60,
) -> DataFrame:
    """Match each request to the first reply sent to its ``reply_to`` queue within the timeout.

    Requests still unmatched at the end of the input are marked as timed out. A later run corrects them
    if it receives a reply that was sent within the timeout.
    """
    if not 0 <= timeout_seconds <= SECONDS_PER_DAY:
        raise ValueError("The timeout must be between 0 seconds and one day")
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/calls"
    replies = Table(spark, f"{job_dir}/replies", REPLY_SCHEMA, ["sent_on"])
    calls = ChangeLog(
        spark, f"{job_dir}/requests", CALL_SCHEMA, ["sent_on", "seq"], ["sent_on"]
    )
    request_cols = [*MESSAGE_ORDER, "sent_on", "correlation_id", "reply_to"]
    # The timeout window can cross midnight, so look up requests from the previous day and replies from the next.
    request_days = F.array(
        "sent_on",
        F.to_date(F.timestamp_add("SECOND", F.lit(-timeout_seconds), "sent_at")),
    )
    reply_days = F.array("sent_on", F.date_add("sent_on", 1))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = batch_df.filter("is_request").select(request_cols)
        new_replies = (
            batch_df.filter("NOT is_request").select(replies.schema.names).distinct()
        )
        affected_keys = stage(
            batch_df.select(
                "correlation_id", F.explode(request_days).alias("sent_on")
            ).distinct()
        )
        affected_requests = (
            calls.matching(affected_keys)
            .select(request_cols)
            .union(new_requests)
            .distinct()
        )
        candidate_replies = replies.matching(
            affected_keys.withColumn("sent_on", F.explode(reply_days))
        ).union(new_replies)
        replies.append(new_replies, batch_id)
        calls.update(
            messages.with_first_reply(
                affected_requests, candidate_replies, timeout_seconds
            )
        )

    is_request = F.col("queue_name") == REQUEST_QUEUE
    request_stream = (
        read_message_stream(spark, data_dir)
        .filter(is_request)
        .select(*request_cols, "queue_name")
    )
    reply_stream = drop_missing(
        read_message_stream(spark, data_dir).filter(~is_request), "correlation_id"
    )
    input_stream = request_stream.unionByName(
        reply_stream.select(replies.schema.names), allowMissingColumns=True
    )
    for_each_batch(
        input_stream.withColumn("is_request", is_request), process_batch, job_dir
    )
    return calls.read().selectExpr(
        "seq AS request_seq",
        "correlation_id",
        "reply_seq",
        "reply_body",
        "wait_seconds",
        "reply_seq IS NULL AS timed_out",
    )


def carry_query_parameters(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    default_country: str = "us",
) -> DataFrame:
    """Enrich each data update with the query parameters its publisher last announced (an as-of join).

    Each publisher's last announcement per day is stored separately, so a batch avoids a full scan of earlier days.
    A late announcement rewrites only that publisher's updates up to the next announcement.
    """
    job_dir = f"{out_dir or make_temp_path(spark, 'stream')}/parameters"
    announcements = Table(
        spark, f"{job_dir}/announcements", ANNOUNCEMENT_SCHEMA, ["sent_on"]
    )
    daily_latest = ChangeLog(
        spark,
        f"{job_dir}/closing_announcements",
        ANNOUNCEMENT_SCHEMA,
        ["publisher", "sent_on"],
    )
    updates = ChangeLog(
        spark, f"{job_dir}/updates", UPDATE_SCHEMA, ["sent_on", "seq"], ["sent_on"]
    )
    update_cols = [*MESSAGE_ORDER, "sent_on", "publisher"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_params = stage(
            messages.parse_query_updates(batch_df.distinct()).select(
                announcements.schema.names
            )
        )
        announcements.append(new_params, batch_id)
        daily_latest.upsert(new_params, MESSAGE_ORDER)

        affected = batch_df.filter("topic = 'data_update'").selectExpr(
            *update_cols, "true AS is_new", "NULL AS stored_seq"
        )
        if updates.exists():
            to_rematch = _find_updates_to_rematch(
                updates.read(), new_params, daily_latest.read()
            )
            affected = affected.union(
                to_rematch.selectExpr(*update_cols, "false", "parameter_seq")
            )
        affected = stage(
            affected.groupBy(update_cols).agg(
                *(F.max(name).alias(name) for name in ("is_new", "stored_seq"))
            )
        )
        candidate_params = announcements.read(
            announcements.partitions_of(affected)
        ).union(daily_latest.read())
        enriched = messages.with_parameters(affected, candidate_params, default_country)
        updates.update(
            enriched.filter("is_new OR parameter_seq IS DISTINCT FROM stored_seq")
        )

    input_stream = drop_missing(
        read_message_stream(spark, data_dir), "publisher"
    ).filter(
        (F.col("queue_name") == MAIN_QUEUE)
        & F.col("topic").isin("sql_update", "data_update")
    )
    for_each_batch(
        input_stream.selectExpr(
            *update_cols, "topic", "if(topic = 'sql_update', body, NULL) AS body"
        ),
        process_batch,
        job_dir,
    )
    return updates.read().drop("sent_at", "sent_on", "announced_at")


def _find_updates_to_rematch(
    updates: DataFrame, new_params: DataFrame, daily_latest: DataFrame
) -> DataFrame:
    """Return stored updates whose match a new announcement may supersede, scanning only the affected date range."""
    bounds = new_params.groupBy("publisher").agg(
        F.min("sent_at").alias("oldest"), F.max("sent_at").alias("newest")
    )
    end_day = F.min(
        F.when(F.col("sent_at") > F.col("newest"), F.col("sent_on")).otherwise(date.max)
    )
    date_ranges = (
        daily_latest.join(bounds, "publisher")
        .groupBy("publisher", "oldest")
        .agg(end_day.alias("until"))
    )
    min_day, max_day = date_ranges.agg(
        F.to_date(F.min("oldest")), F.max("until")
    ).first()
    candidates = lookup_join(
        updates.filter(F.col("sent_on").between(min_day, max_day)),
        bounds,
        ["publisher"],
        "inner",
    )
    return candidates.filter(
        "sent_at >= oldest AND (announced_at IS NULL OR announced_at <= newest)"
    )

"""Queue message encoding, classification, routing and request/reply matching.

A message is identified by ``seq`` and ordered by ``sent_at``, then ``seq``. Delivery is at-least-once;
these functions expect deduplicated messages unless noted otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.payloads import (
    decode_json,
    encode_json,
    json_field,
    json_integer,
    json_type,
    json_number,
    json_string,
)
from stockplan.operators.keyed import drop_missing, lookup_join
from stockplan.operators.sequence import asof_join

MAIN_QUEUE = "main"
REQUEST_QUEUE = "rpc_queue"

# A loader publishes its startup, the query it runs, and the data it has loaded.
TOPICS = ("instantiate", "sql_update", "data_update")

MESSAGE_ORDER = ("sent_at", "seq")


def to_messages(
    df: DataFrame,
    payload: Column,
    topic: str,
    queue: str,
    *,
    seq: Column,
    sent_at: Column,
    publisher: Column,
) -> DataFrame:
    """Build one message per row, with ``payload`` as its JSON body.

    Derive ``seq`` and ``sent_at`` from the row, so that a row published twice is recognized as a redelivery.
    """
    return df.select(
        seq.cast("bigint").alias("seq"),
        sent_at.cast("timestamp_ntz").alias("sent_at"),
        publisher.alias("publisher"),
        F.lit(queue).alias("queue_name"),
        F.lit(topic).alias("topic"),
        encode_json(payload).alias("body"),
    )


def classify_messages(messages: DataFrame, topics: Sequence[str] = TOPICS) -> DataFrame:
    """Add each message's ``outcome``, ``body_kind`` and, for query updates, ``country``.

    A message is ``rejected`` if its body is not valid JSON, ``handled`` if its topic is known, otherwise ``ignored``.
    """
    is_known_topic = F.col("topic").isin(*topics)
    country = json_string(json_field(F.col("_body"), "country"))
    return messages.withColumn("_body", decode_json(F.col("body"))).select(
        *messages.columns,
        F.when(F.isnull("_body"), "rejected")
        .when(is_known_topic, "handled")
        .otherwise("ignored")
        .alias("outcome"),
        json_type(F.col("_body")).alias("body_kind"),
        F.when(is_known_topic & (F.col("topic") == "sql_update"), country).alias(
            "country"
        ),
    )


def subscription_periods(
    change_log: DataFrame, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Return the ``[since, until)`` subscription intervals per publisher, topic and subscriber.

    A change with a null topic applies to all topics. Consecutive duplicate changes are ignored.
    """
    change_window = Window.partitionBy("publisher", "topic", "subscriber").orderBy(
        "changed_at", "change_id"
    )
    affected_topics = F.when(F.isnull("topic"), F.lit(list(topics))).otherwise(
        F.array("topic")
    )
    return (
        change_log.withColumn("topic", F.explode(affected_topics))
        .filter(F.col("topic").isin(*topics))
        .withColumn("previous_kind", F.lag("change_kind").over(change_window))
        .filter("change_kind IS DISTINCT FROM previous_kind")
        .withColumn("until", F.lead("changed_at").over(change_window))
        .filter("change_kind = 'register'")
        .selectExpr("publisher", "topic", "subscriber", "changed_at AS since", "until")
    )


def route_messages(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per message and ``subscriber`` whose subscription was active when it was sent."""
    candidates = lookup_join(messages, subscriptions, ["publisher", "topic"], "inner")
    return candidates.filter(
        "sent_at >= since AND (until IS NULL OR sent_at < until)"
    ).drop("since", "until")


def with_first_reply(
    requests: DataFrame, replies: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Add each request's ``deadline`` and the first reply sent by then, matched on correlation ID and reply queue."""
    keyed_replies = replies.selectExpr(
        "queue_name AS reply_to",
        "correlation_id",
        "sent_at",
        "struct(seq, sent_at, body) AS reply",
    )
    join_keys = ["correlation_id", "reply_to"]
    joined = asof_join(
        requests,
        keyed_replies,
        join_keys,
        ["sent_at"],
        forward=True,
        tie_breakers=["reply.seq"],
    )
    return (
        joined.withColumn(
            "deadline", F.timestamp_add("SECOND", F.lit(timeout_seconds), "sent_at")
        )
        .withColumn("reply", F.expr("if(reply.sent_at <= deadline, reply, NULL)"))
        .selectExpr(
            "* EXCEPT (reply)",
            "reply.seq AS reply_seq",
            "reply.body AS reply_body",
            "timestampdiff(MICROSECOND, sent_at, reply.sent_at) / 1e6 AS wait_seconds",
        )
    )


def parse_query_updates(messages: DataFrame) -> DataFrame:
    """Parse ``country`` and ``row_limit`` from query updates, keeping only those whose body is a JSON object."""
    body = F.col("_body")
    return (
        messages.filter("topic = 'sql_update'")
        .withColumn("_body", decode_json(F.col("body")))
        .filter(json_type(body) == "object")
        .select(
            *(name for name in messages.columns if name != "body"),
            json_string(json_field(body, "country")).alias("country"),
            json_integer(json_field(body, "limit")).alias("row_limit"),
        )
    )


def with_parameters(
    updates: DataFrame, query_updates: DataFrame, default_country: str
) -> DataFrame:
    """As-of join each update to the ``parameter_seq``, time and parameters of its publisher's latest query update."""
    source_exprs = "seq AS parameter_seq", "sent_at AS announced_at"
    parameters = query_updates.selectExpr(
        "publisher", *MESSAGE_ORDER, *source_exprs, "country", "row_limit"
    )
    return asof_join(updates, parameters, ["publisher"], MESSAGE_ORDER).fillna(
        {"country": default_country}
    )


def parse_stock_reports(messages: DataFrame) -> DataFrame:
    """Parse the data updates that report a SKU's shippable stock at a site."""
    body = F.col("_body")
    return (
        messages.filter("topic = 'data_update'")
        # Explode so each body is parsed once; a projection would be inlined into the filter for every field.
        .select(
            *MESSAGE_ORDER,
            F.explode(F.array(decode_json(F.col("body")))).alias("_body"),
        )
        .select(
            json_string(json_field(body, "sku")).alias("sku"),
            json_string(json_field(body, "site")).alias("site"),
            *MESSAGE_ORDER,
            json_number(json_field(body, "storage_to_send")).alias("storage_to_send"),
        )
        .transform(drop_missing, "sku", "site", "storage_to_send")
    )

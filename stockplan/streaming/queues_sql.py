"""DuckDB reference SQL for the final results of the queue jobs."""

from stockplan.plans.inputs_sql import SHIPPABLE_QUANTITY, STOCK_LINES

MESSAGES = "SELECT DISTINCT *, if(json_valid(body), body, NULL) AS document FROM queue_messages"
KNOWN_TOPIC = "topic IN ('instantiate', 'sql_update', 'data_update')"


def string_field(name: str) -> str:
    """Return SQL that extracts a top-level string field from a message's JSON document."""
    return f"if(json_type(document, '$.{name}') = 'VARCHAR', json_extract_string(document, '$.{name}'), NULL)"


CONSUME_EVENTS = f"""
SELECT seq, sent_at, publisher, topic,
       CASE WHEN document IS NULL THEN 'rejected' WHEN {KNOWN_TOPIC} THEN 'handled' ELSE 'ignored' END AS outcome,
       CASE WHEN json_type(document) = 'VARCHAR' THEN 'string'
            WHEN json_type(document) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(document)) END AS body_kind,
       if(topic = 'sql_update', {string_field("country")}, NULL) AS country
FROM ({MESSAGES}) WHERE queue_name = 'main'
"""

ROUTE_EVENTS = f"""
SELECT seq, subscriber, publisher, sent.topic, sent_at
FROM (SELECT * FROM ({MESSAGES}) WHERE {KNOWN_TOPIC}) sent JOIN subscription_log changes USING (publisher)
WHERE coalesce(changes.topic, sent.topic) = sent.topic AND changed_at <= sent_at
QUALIFY row_number() OVER (PARTITION BY seq, subscriber ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_kind = 'register'
"""

LATEST_EVENT = """
SELECT publisher, seq, sent_at, topic, body FROM queue_messages WHERE publisher IS NOT NULL AND topic IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY publisher ORDER BY sent_at DESC, seq DESC) = 1
"""

STREAM_QUEUE_TRAFFIC = """
SELECT date_trunc('hour', sent_at) AS hour_start, queue_name, topic, count(DISTINCT seq) AS message_count,
       count(*) - count(DISTINCT seq) AS redelivery_count
FROM queue_messages GROUP BY ALL
"""

STOCK_QUEUE_REPLICA = f"""
SELECT row_ord AS seq, 'storage-' || team_id AS publisher, snapshot_date::TIMESTAMP AS sent_at, ssku, sto_name,
       {SHIPPABLE_QUANTITY} AS storage_to_send
FROM ({STOCK_LINES}) QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY team_id)
"""

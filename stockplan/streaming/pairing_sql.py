"""DuckDB reference queries for the final output of the message pairing jobs."""

from stockplan.streaming.queues_sql import MESSAGES, string_field

MATCH_REPLIES = """
SELECT request.seq AS request_seq, request.correlation_id, reply.seq AS reply_seq, reply.body AS reply_body,
       date_diff('microsecond', request.sent_at, reply.sent_at) / 1e6 AS wait_seconds, reply.seq IS NULL AS timed_out
FROM queue_messages request
LEFT JOIN (SELECT * FROM queue_messages WHERE queue_name <> 'rpc_queue') reply
       ON reply.queue_name = request.reply_to AND reply.correlation_id = request.correlation_id
      AND reply.sent_at BETWEEN request.sent_at AND request.sent_at + INTERVAL 60 SECOND
WHERE request.queue_name = 'rpc_queue'
QUALIFY row_number() OVER (PARTITION BY request.seq ORDER BY reply.sent_at, reply.seq) = 1
"""

CARRY_QUERY_PARAMETERS = f"""
WITH main AS (SELECT * FROM ({MESSAGES}) WHERE queue_name = 'main' AND publisher IS NOT NULL),
updates AS (
    SELECT seq, publisher, last_value(if(topic = 'sql_update' AND json_type(document) = 'OBJECT', seq, NULL)
                                      IGNORE NULLS) OVER (PARTITION BY publisher ORDER BY sent_at, seq) AS parameter_seq
    FROM main QUALIFY topic = 'data_update')
SELECT updates.*, coalesce({string_field("country")}, 'us') AS country,
       if(json_type(document, '$.limit') IN ('BIGINT', 'UBIGINT'),
          try_cast(json_extract_string(document, '$.limit') AS BIGINT), NULL) AS row_limit
FROM updates LEFT JOIN main ON parameter_seq = main.seq
"""

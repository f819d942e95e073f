"""DuckDB reference SQL for the final results of the streaming sales and shortage jobs."""

from stockplan.plans.forecast_sql import CUMULATIVE_DEMAND
from stockplan.streaming.queues_sql import MESSAGES, string_field

STREAM_DAILY_UNITS = """
SELECT sku, purchase_date::DATE AS sale_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT DISTINCT item_id, sku, purchase_date, quantity FROM order_items)
WHERE sku IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL
"""

STREAM_SHORTAGE_ALERTS = f"""
WITH levels AS (
    SELECT {string_field("sku")} AS sku, {string_field("site")} AS site, seq,
           try_cast(json_extract_string(document, '$.storage_to_send') AS DOUBLE) AS storage_to_send
    FROM ({MESSAGES})
    WHERE queue_name = 'main' AND topic = 'data_update'
      AND json_type(document, '$.storage_to_send') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY row_number() OVER (PARTITION BY sku, site ORDER BY sent_at DESC, seq DESC) = 1)
SELECT levels.*, month AS first_short_month, storage_to_send - cum_demand AS balance
FROM levels JOIN ({CUMULATIVE_DEMAND}) USING (sku, site) WHERE storage_to_send < cum_demand
QUALIFY row_number() OVER (PARTITION BY sku, site ORDER BY month) = 1
"""

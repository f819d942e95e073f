"""DuckDB reference queries for the stock jobs."""

from stockplan.plans.inputs_sql import (
    SHIPPABLE_QUANTITY,
    STOCK_SNAPSHOT,
    STOCK_LINES,
    normalized,
    number,
    site_code_sql,
)

SKU_STOCK_LOOKUP = f"""
SELECT row_ord, snapshot_date, ssku, p_sku, sto_name, {number("stockup")} AS stockup,
       {number("oversea_storage")} AS oversea_storage, {number("sz_storage")} AS sz_storage,
       {number("in_factory")} AS in_factory, {number("qc")} AS qc
FROM ({STOCK_LINES}) WHERE ssku = '19000100-WW'
"""

STOCK_MEASURES = f"""
SELECT row_ord, snapshot_date, ssku, p_sku, sto_name, {SHIPPABLE_QUANTITY} AS storage_to_send,
       {number("stockup + oversea_storage + sz_storage + in_factory + qc")} AS storage_sum
FROM ({STOCK_LINES})
"""

BASE_SKU_SET = f"""
SELECT {normalized("ssku")} AS base_sku, count(DISTINCT ssku) AS spellings
FROM ({STOCK_LINES}) WHERE ssku IS NOT NULL GROUP BY ALL
"""

SITE_LABEL_CODES = f"""
SELECT origin, label, {site_code_sql("label")} AS site,
       len([name FOR name IN ['美国', '英国', '德国', '日本', '加拿大'] IF contains(label, name)])::INT AS rules_matched,
       count(*) AS row_count
FROM (SELECT 'stock' AS origin, sto_name AS label FROM ({STOCK_LINES})
      UNION ALL SELECT 'forecast', site_label FROM site_forecasts)
WHERE label IS NOT NULL GROUP BY origin, label
"""

POOLED_STOCK_BY_DAY = f"""
SELECT DISTINCT snapshot_date, ssku, p_sku, site,
       coalesce(sum(shippable) OVER (PARTITION BY snapshot_date, p_sku, site), 0) AS storage_to_send
FROM (SELECT snapshot_date, ssku, {normalized("p_sku")} AS p_sku, {site_code_sql("sto_name")} AS site,
             {SHIPPABLE_QUANTITY} AS shippable
      FROM stock_rows WHERE p_sku IS NOT NULL AND sto_name <> '汇总')
QUALIFY ssku IS NOT NULL
"""

POOLED_STOCK = f"SELECT * EXCLUDE snapshot_date FROM ({POOLED_STOCK_BY_DAY}) WHERE snapshot_date = DATE '2021-05-20'"

DOMESTIC_STOCK = f"""
SELECT ssku, {normalized("p_sku")} AS p_sku, sz_storage, in_factory, qc,
       coalesce(sz_storage, 0) + coalesce(in_factory, 0) + coalesce(qc, 0) AS domestic_sum
FROM (SELECT ssku, any_value(p_sku ORDER BY row_ord) AS p_sku,
             any_value({number("sz_storage")} ORDER BY row_ord) AS sz_storage,
             any_value({number("in_factory")} ORDER BY row_ord) AS in_factory,
             any_value({number("qc")} ORDER BY row_ord) AS qc
      FROM ({STOCK_SNAPSHOT}) WHERE ssku IS NOT NULL GROUP BY ssku)
"""

DOMESTIC_COUNTED_ONCE = f"""
SELECT row_ord, ssku, domestic_sum,
       if(row_number() OVER (PARTITION BY ssku ORDER BY row_ord) = 1, domestic_sum, 0) AS once_per_sku,
       if(row_number() OVER (PARTITION BY domestic_sum ORDER BY row_ord) = 1, domestic_sum, 0) AS once_per_value
FROM ({STOCK_SNAPSHOT}) JOIN ({DOMESTIC_STOCK}) USING (ssku)
"""

STOCK_POSITION = f"""
SELECT pooled.*, domestic_sum FROM ({POOLED_STOCK}) pooled LEFT JOIN ({DOMESTIC_STOCK}) USING (ssku, p_sku)
"""

LEGACY_STOCK_POSITION = f"""
SELECT ssku, p_sku, site, storage_to_send, if(domestic_sum IS NULL, NULL, counted) AS domestic_sum
FROM ({STOCK_POSITION})
JOIN (SELECT ssku, arg_min(once_per_value, row_ord) AS counted FROM ({DOMESTIC_COUNTED_ONCE}) GROUP BY ssku)
USING (ssku)
"""

SUBTOTAL_AUDIT = f"""
WITH measured AS (
    SELECT *, 'stockup' AS measure, coalesce({number("stockup")}, 0) AS amount FROM stock_rows
    UNION ALL SELECT *, 'oversea_storage', coalesce({number("oversea_storage")}, 0) FROM stock_rows)
SELECT row_ord, team_id, snapshot_date, ssku, measure, amount AS stated,
       sum(if(sto_name = '汇总', 0, amount)) OVER (PARTITION BY team_id, snapshot_date, ssku, measure) AS computed
FROM measured WHERE ssku IS NOT NULL
QUALIFY sto_name = '汇总' AND abs(stated - computed) > 0.001
"""

STOCK_MOVEMENTS = f"""
WITH levels AS (
    SELECT team_id, snapshot_date AS taken_on, ssku, sto_name, coalesce(sum({SHIPPABLE_QUANTITY}), 0) AS amount
    FROM stock_rows WHERE ssku IS NOT NULL AND sto_name <> '汇总' GROUP BY ALL),
steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY team_id ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT team_id, snapshot_date FROM stock_rows) QUALIFY previous_date IS NOT NULL),
earlier AS (SELECT * FROM steps JOIN levels USING (team_id) WHERE taken_on = previous_date),
later AS (SELECT * FROM steps JOIN levels USING (team_id) WHERE taken_on = snapshot_date)
SELECT team_id, snapshot_date, previous_date, ssku, sto_name, earlier.amount AS previous_stock, later.amount AS stock,
       CASE WHEN earlier.amount IS NULL THEN 'appeared' WHEN later.amount IS NULL THEN 'vanished' ELSE 'changed' END
           AS change_kind
FROM earlier FULL JOIN later USING (team_id, snapshot_date, previous_date, ssku, sto_name)
WHERE earlier.amount IS DISTINCT FROM later.amount
"""

MISSED_SNAPSHOTS = """
WITH sent AS (SELECT team_id, snapshot_date AS last_sent_on, count(*) AS last_line_count FROM stock_rows GROUP BY ALL),
due AS (
    SELECT team_id, unnest(generate_series(min(last_sent_on), DATE '2021-05-20', INTERVAL 1 DAY))::DATE AS missed_on
    FROM sent GROUP BY team_id)
SELECT due.*, last_sent_on, last_line_count
FROM due ASOF JOIN sent ON due.team_id = sent.team_id AND missed_on >= last_sent_on WHERE missed_on <> last_sent_on
"""

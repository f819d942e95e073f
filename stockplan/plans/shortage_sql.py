"""DuckDB reference queries for the shortage jobs."""

from stockplan.plans.forecast_sql import CUMULATIVE_DEMAND, pivot_month_columns
from stockplan.plans.inputs_sql import normalized
from stockplan.plans.sales_sql import TRAILING_MONTH_SALES
from stockplan.plans.stock_sql import POOLED_STOCK, POOLED_STOCK_BY_DAY

PROJECTION_BY_DAY = f"""
WITH demand AS ({CUMULATIVE_DEMAND})
SELECT pooled.*, month, cum_demand, storage_to_send - cum_demand AS balance
FROM ({POOLED_STOCK_BY_DAY}) pooled LEFT JOIN demand ON ssku = sku AND pooled.site = demand.site
WHERE ssku IN (SELECT sku FROM demand)
"""

SHORTAGE_PROJECTION = f"""
SELECT * EXCLUDE snapshot_date FROM ({PROJECTION_BY_DAY}) WHERE snapshot_date = DATE '2021-05-20'
"""

SHORTAGE_REPORT = f"""
SELECT p_sku, ssku, site, storage_to_send, {pivot_month_columns("predsum", "cum_demand")}, {pivot_month_columns("sho", "balance")}
FROM ({SHORTAGE_PROJECTION}) GROUP BY p_sku, ssku, site, storage_to_send
"""

SHORTAGE_LOOKUP_REPORT = f"""
SELECT * FROM ({SHORTAGE_REPORT})
WHERE p_sku IN (SELECT {normalized("cells[1]")} FROM sheet_rows
                WHERE sheet = '查询' AND NOT (row_no = 1 AND contains(lower(cells[1]), 'sku')))
"""

FIRST_SHORTAGE_MONTH = f"""
SELECT ssku, p_sku, site, storage_to_send, min(month) AS first_short_month, count(*)::INT AS short_months,
       -min(balance) AS max_shortfall
FROM ({SHORTAGE_PROJECTION}) WHERE balance < 0 GROUP BY ALL
"""

SHORTAGE_CHANGES = f"""
WITH short AS (
    SELECT snapshot_date AS taken_on, ssku, p_sku, site, min(month) AS month
    FROM ({PROJECTION_BY_DAY}) WHERE balance < 0 GROUP BY ALL),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM stock_rows) QUALIFY previous_date IS NOT NULL),
earlier AS (SELECT * FROM steps JOIN short ON taken_on = previous_date),
later AS (SELECT * FROM steps JOIN short ON taken_on = snapshot_date)
SELECT snapshot_date, ssku, p_sku, site, earlier.month AS previous_month, later.month AS first_short_month,
       CASE WHEN earlier.month IS NULL THEN 'new' WHEN later.month IS NULL THEN 'cleared'
            WHEN later.month < earlier.month THEN 'earlier' ELSE 'later' END AS change_kind
FROM earlier FULL JOIN later USING (snapshot_date, ssku, p_sku, site)
WHERE earlier.month IS DISTINCT FROM later.month
"""

PARENT_SHORTAGE = f"""
SELECT p_sku, site, month, count(DISTINCT ssku) AS sku_count, storage_to_send,
       sum(single.cum_demand)::BIGINT AS cum_demand, storage_to_send - sum(single.cum_demand) AS balance,
       storage_to_send < sum(single.cum_demand) AND NOT bool_or(single.balance < 0) AS is_hidden
FROM ({SHORTAGE_PROJECTION}) single WHERE month IS NOT NULL GROUP BY p_sku, site, month, storage_to_send
"""

STOCK_COVER_DAYS = f"""
SELECT *, if(sales > 0, storage_to_send * 27 / sales, NULL) AS cover_days
FROM (SELECT p_sku, site, storage_to_send, coalesce(sum(sales), 0)::BIGINT AS sales
      FROM ({POOLED_STOCK}) LEFT JOIN ({TRAILING_MONTH_SALES}) ON sku = ssku AND country = site GROUP BY ALL)
"""

PLAN_COVERAGE_GAPS = f"""
WITH forecast AS (SELECT sku, site, cum_demand FROM ({CUMULATIVE_DEMAND}) WHERE month = DATE '2021-10-01'),
stocked AS (SELECT DISTINCT ssku AS sku, site FROM ({POOLED_STOCK}))
SELECT sku, site, 'no_stock' AS gap, sku IN (SELECT sku FROM stocked) AS known_elsewhere, cum_demand
FROM forecast ANTI JOIN stocked USING (sku, site)
UNION ALL
SELECT sku, site, 'no_forecast', sku IN (SELECT sku FROM forecast), NULL
FROM stocked ANTI JOIN forecast USING (sku, site)
"""

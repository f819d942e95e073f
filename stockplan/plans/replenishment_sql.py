"""DuckDB reference queries for the replenishment jobs."""

from stockplan.plans.forecast_sql import CUMULATIVE_DEMAND
from stockplan.plans.inputs_sql import (
    SHIPPABLE_QUANTITY,
    STOCK_SNAPSHOT,
    normalized,
    site_code_sql,
)
from stockplan.plans.stock_sql import POOLED_STOCK

LATEST_PRODUCT_STATS = """
SELECT * FROM product_stats
QUALIFY row_number() OVER (PARTITION BY country, sku, asin, purchase_date ORDER BY loaded_at DESC, stat_id DESC) = 1
"""
HAS_SALES_FEED = "site IN (SELECT country FROM product_stats) AS has_sales_feed"

STOCK_TRANSFERS = f"""
WITH needs AS (SELECT sku AS ssku, site, cum_demand FROM ({CUMULATIVE_DEMAND}) WHERE month = DATE '2021-10-01'),
balances AS (
    SELECT p_sku, site, storage_to_send - coalesce(sum(cum_demand), 0) AS balance
    FROM ({POOLED_STOCK}) LEFT JOIN needs USING (ssku, site) GROUP BY p_sku, site, storage_to_send),
spans AS (
    SELECT p_sku, site, balance > 0 AS gives, abs(floor(balance)) AS amount,
           sum(amount) OVER (PARTITION BY p_sku, gives ORDER BY amount DESC, site) AS high, high - amount AS low
    FROM balances)
SELECT p_sku, giver.site AS from_site, taker.site AS to_site,
       (least(giver.high, taker.high) - greatest(giver.low, taker.low))::BIGINT AS units
FROM spans giver JOIN spans taker USING (p_sku) WHERE giver.gives AND NOT taker.gives AND units > 0
"""

POOLS_AND_SALES = f"""
WITH placed AS (
    SELECT ssku, {normalized("p_sku")} AS p_sku, {site_code_sql("sto_name")} AS site, {SHIPPABLE_QUANTITY} AS shippable, restock_cycle
    FROM ({STOCK_SNAPSHOT}) WHERE p_sku IS NOT NULL AND site IS NOT NULL),
pools AS (
    SELECT p_sku, site, coalesce(sum(shippable), 0) AS storage_to_send,
           coalesce(max(try_cast(regexp_extract(restock_cycle, '^ *([0-9]{{1,4}}) *天? *$', 1) AS INT)), 45) AS lead_days
    FROM placed GROUP BY ALL),
sold AS (
    SELECT p_sku, site, purchase_date, units_ordered
    FROM (SELECT DISTINCT ssku, p_sku, site FROM placed) JOIN ({LATEST_PRODUCT_STATS}) ON sku = ssku AND country = site)
"""

REORDER_POINTS = f"""{POOLS_AND_SALES},
calendar AS (
    SELECT *, unnest(generate_series(DATE '2021-02-17', DATE '2021-05-17', INTERVAL 1 DAY))::DATE AS purchase_date
    FROM pools),
daily AS (
    SELECT calendar.*, greatest(sum(units_ordered), 0) AS units
    FROM calendar LEFT JOIN sold USING (p_sku, site, purchase_date) GROUP BY ALL)
SELECT *, daily_units * lead_days + safety_stock AS reorder_point, storage_to_send < reorder_point AS must_reorder,
       {HAS_SALES_FEED}
FROM (SELECT p_sku, site, storage_to_send, lead_days, avg(units) AS daily_units,
             1.6448536269514715 * stddev_pop(units) * sqrt(lead_days) AS safety_stock
      FROM daily GROUP BY p_sku, site, storage_to_send, lead_days)
"""

SLOW_MOVING_STOCK = f"""{POOLS_AND_SALES}
SELECT *, (DATE '2021-05-20' - last_sold_on)::INT AS idle_days, {HAS_SALES_FEED}
FROM (SELECT p_sku, site, storage_to_send,
             max(purchase_date) FILTER (units_ordered > 0 AND purchase_date <= DATE '2021-05-20') AS last_sold_on
      FROM pools LEFT JOIN sold USING (p_sku, site) GROUP BY ALL)
WHERE storage_to_send > 0 AND coalesce(idle_days >= 30, true)
"""

ABC_CLASSES = f"""
WITH ranked AS (
    SELECT *, sum(units) OVER (ORDER BY units DESC, sku) AS running, sum(units) OVER () AS whole
    FROM (SELECT sku, sum(units_ordered)::BIGINT AS units
          FROM (SELECT sku, units_ordered FROM ({LATEST_PRODUCT_STATS})
                WHERE units_ordered > 0 AND purchase_date BETWEEN '2020-05-21' AND '2021-05-17'
                UNION ALL SELECT ssku, 0 FROM ({STOCK_SNAPSHOT}))
          WHERE sku IS NOT NULL GROUP BY sku))
SELECT sku, units, running / whole AS running_share,
       CASE WHEN (running - units) / whole < 0.8 THEN 'A' WHEN (running - units) / whole < 0.95 THEN 'B' ELSE 'C' END
           AS abc_class,
       grade
FROM ranked
LEFT JOIN (SELECT ssku AS sku, any_value(grade ORDER BY row_ord) AS grade FROM ({STOCK_SNAPSHOT}) GROUP BY ssku) USING (sku)
"""

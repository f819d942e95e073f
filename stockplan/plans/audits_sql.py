"""DuckDB reference queries for the sales audits."""

from stockplan.plans.inputs_sql import number

AVERAGE_PRICE = f"""
SELECT sku, asin, country, if(bool_or({number("price")} IS NULL), NULL, avg(price)) AS avg_price, count(*) AS row_count
FROM product_stats WHERE sku IS NOT NULL AND asin IS NOT NULL GROUP BY ALL
"""

UNPRICED_SKUS = f"SELECT * EXCLUDE avg_price FROM ({AVERAGE_PRICE}) WHERE avg_price = 0"

ZERO_PRICE_ROWS = """
SELECT row_number() OVER (ORDER BY purchase_date DESC, sku NULLS LAST, stat_id) AS list_no,
       stat_id, sku, purchase_date AS sale_date, units_ordered
FROM product_stats WHERE price = 0
"""

TOP_ZERO_PRICE_DAYS = """
SELECT row_number() OVER (ORDER BY units DESC, sku, sale_date)::INT AS place, *
FROM (SELECT sku, purchase_date AS sale_date, coalesce(sum(units_ordered), 0)::BIGINT AS units
      FROM product_stats WHERE price = 0 AND sku IS NOT NULL GROUP BY ALL)
QUALIFY place <= 50
"""

MISSING_MARKET_CAP = f"""
SELECT sku, asin FROM product_stats WHERE {number("market_cap")} IS NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY stat_id) = 1
"""

SALES_AUDIT_SUMMARY = f"""
SELECT country, date_trunc('month', purchase_date)::DATE AS month, count(*) AS row_count,
       count(*) FILTER (price = 0) AS zero_price_rows,
       coalesce(sum(units_ordered) FILTER (price = 0), 0)::BIGINT AS zero_price_units,
       count(*) - count({number("price")}) AS missing_price_rows,
       count(*) - count({number("market_cap")}) AS missing_cap_rows,
       count(*) - count(DISTINCT (sku, asin, purchase_date)) AS repeated_rows
FROM product_stats GROUP BY ALL
"""

SALES_FEED_RECONCILIATION = """
WITH reported AS (
    SELECT sku, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(units_ordered), 0)::BIGINT AS reported_units
    FROM product_stats WHERE country = 'us' GROUP BY ALL),
ordered AS (
    SELECT sku, date_trunc('month', purchase_date)::DATE AS month, coalesce(sum(quantity), 0)::BIGINT AS ordered_units
    FROM (SELECT DISTINCT item_id, sku, purchase_date, quantity FROM order_items) GROUP BY ALL)
SELECT *, coalesce(reported_units, 0) - coalesce(ordered_units, 0) AS difference
FROM reported FULL JOIN ordered USING (sku, month)
WHERE sku IS NOT NULL AND month IS NOT NULL AND difference <> 0
"""

SALES_SETTLING_PROFILE = """
WITH changes AS (
    SELECT * FROM product_stats
    WINDOW loads AS (PARTITION BY country, sku, asin, purchase_date ORDER BY loaded_at, stat_id)
    QUALIFY row_number() OVER loads = 1 OR units_ordered IS DISTINCT FROM lag(units_ordered) OVER loads)
SELECT country, lag_days, count(*) AS page_days, count(*) FILTER (versions > 1) AS restated_days,
       sum(count(*)) OVER (PARTITION BY country ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY country)
           AS settled_share
FROM (SELECT country, max(loaded_at::DATE - purchase_date)::INT AS lag_days, count(*) AS versions
      FROM changes GROUP BY country, sku, asin, purchase_date)
GROUP BY country, lag_days
"""

PRICE_OUTLIERS = f"""
SELECT stat_id, country, sku, asin, purchase_date AS sale_date, price,
       quantile_disc(price, 0.5) OVER (PARTITION BY country, sku, asin) AS median_price
FROM product_stats WHERE sku IS NOT NULL AND asin IS NOT NULL AND {number("price")} > 0
QUALIFY price > 3 * median_price OR median_price > 3 * price
"""

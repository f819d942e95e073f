"""DuckDB reference queries for the price jobs."""

from stockplan.plans.inputs_sql import number

PRICED_LINES = f"SELECT * FROM order_items WHERE sku IS NOT NULL AND {number('item_unit_price')} > 0"

PRICE_HISTORY = " UNION ALL ".join(
    f"""SELECT DISTINCT sku, asin, purchase_date AS sold_at, {number("item_unit_price")} AS price
        FROM order_items WHERE table_year = {year}"""
    for year in (2020, 2021)
)

PRICE_PERIODS = f"""
WITH daily AS (
    SELECT sku, asin, purchase_date::DATE AS sold_on, max(item_unit_price) AS price
    FROM ({PRICED_LINES}) WHERE asin IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY sku, asin ORDER BY sold_on)
              - row_number() OVER (PARTITION BY sku, asin, price ORDER BY sold_on) AS run
    FROM daily)
SELECT sku, asin, min(sold_on) AS valid_from,
       lead(min(sold_on)) OVER (PARTITION BY sku, asin ORDER BY min(sold_on)) AS valid_to,
       price, count(*) AS selling_days
FROM runs GROUP BY sku, asin, price, run
"""

REPAIR_ZERO_PRICES = f"""
WITH moments AS (
    SELECT * FROM ({PRICED_LINES}) WHERE purchase_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, purchase_date ORDER BY item_id DESC, item_unit_price DESC) = 1),
unpriced AS (
    SELECT stat_id, sku, purchase_date AS sale_date, purchase_date + INTERVAL 1 DAY AS day_end
    FROM product_stats WHERE country = 'us' AND coalesce({number("price")}, 0) = 0)
SELECT stat_id, unpriced.sku, sale_date, item_unit_price AS repaired_price, purchase_date AS priced_at
FROM unpriced ASOF LEFT JOIN moments ON unpriced.sku = moments.sku AND day_end > purchase_date
"""

# Exact sorted prices per SKU, used to validate the approximate quantiles.
SORTED_PRICES = f"SELECT sku, list(item_unit_price ORDER BY item_unit_price) FROM ({PRICED_LINES}) GROUP BY sku"

"""DuckDB reference queries for the sales load jobs."""

from stockplan.plans.inputs_sql import number

TYPED_TABLE_EXPORT = f"""
SELECT item_id, table_year, sku, asin, purchase_date::DATE AS purchase_date, quantity::INT AS quantity,
       {number("item_unit_price")} AS item_unit_price
FROM order_items
WHERE (length(sku) > 255 OR length(asin) > 255 OR quantity NOT BETWEEN -2147483648 AND 2147483647) IS NOT TRUE
"""

UPSERT_RESTATED_SALES = f"""
SELECT country, sku, asin, purchase_date, stat_id, units_ordered, {number("price")} AS price, loaded_at
FROM product_stats WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, sku, asin, purchase_date ORDER BY loaded_at DESC, stat_id DESC) = 1
"""

"""DuckDB reference queries for the sales reports."""

from stockplan.plans.features_sql import ORDERED_SPLIT
from stockplan.plans.inputs_sql import number

PREVIEW_SALES = """
SELECT stat_id, country, sku, purchase_date AS sale_date, units_ordered AS sales
FROM product_stats WHERE country = 'us' AND table_year = 2020 ORDER BY stat_id LIMIT 1000
"""

DAILY_SALES = """
SELECT sku, purchase_date AS sale_date, coalesce(sum(units_ordered), 0)::BIGINT AS sales
FROM product_stats WHERE sku IS NOT NULL GROUP BY ALL
"""

TRAILING_MONTH_SALES = """
SELECT country, sku, coalesce(sum(units_ordered), 0)::BIGINT AS sales
FROM product_stats WHERE sku IS NOT NULL AND purchase_date BETWEEN '2021-04-21' AND '2021-05-17' GROUP BY ALL
"""

ROLLING_MONTH_SALES = """
WITH daily AS (
    SELECT country, sku, purchase_date AS sale_date, coalesce(sum(units_ordered), 0)::BIGINT AS sales
    FROM product_stats WHERE sku IS NOT NULL GROUP BY ALL)
SELECT daily.*, sum(earlier.sales)::BIGINT AS month_sales
FROM daily JOIN daily earlier USING (country, sku)
WHERE earlier.sale_date > daily.sale_date - INTERVAL 1 MONTH AND earlier.sale_date <= daily.sale_date
GROUP BY ALL
"""

CATEGORY_DAILY_SALES = """
SELECT category, purchase_date AS sale_date, sum(units_ordered)::BIGINT AS sales
FROM product_stats WHERE units_ordered > 0 AND category IS NOT NULL GROUP BY ALL
"""

TOP_CATEGORIES = """
SELECT row_number() OVER (ORDER BY sales DESC, category)::INT AS place, *
FROM (SELECT category, stat_id, country, sku, purchase_date AS sale_date, units_ordered AS sales
      FROM product_stats WHERE category IS NOT NULL AND units_ordered IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY category ORDER BY units_ordered DESC, stat_id) = 1)
"""

SALES_CORRELATIONS = """
WITH readings AS (
    SELECT stat_id, unnest(['sales', 'price', 'market_cap', 'ads_cpc', 'acos', 'year', 'month', 'day']) AS feature,
           nullif(unnest([units_ordered, price, market_cap, ads_cpc, acos,
                          year(purchase_date), month(purchase_date), day(purchase_date)]), 'NaN'::DOUBLE) AS x
    FROM product_stats),
matrix AS (
    SELECT one.feature, other.feature AS other_feature, count(one.x + other.x) AS pair_count,
           nullif(corr(one.x, other.x), 'NaN'::DOUBLE) AS correlation
    FROM readings one JOIN readings other USING (stat_id) GROUP BY ALL),
places AS (
    SELECT feature, row_number() OVER (ORDER BY feature <> 'sales', correlation DESC NULLS LAST, feature) AS place
    FROM matrix WHERE other_feature = 'sales')
SELECT matrix.*, place::INT AS sales_place FROM matrix JOIN places USING (feature)
"""

# Exact counts used to validate the approximate results.
EXACT_SELLING_SKUS = """
SELECT country, date_trunc('month', purchase_date)::DATE AS month, count(DISTINCT sku), sum(units_ordered)
FROM product_stats WHERE units_ordered > 0 AND sku IS NOT NULL GROUP BY CUBE (country, month) HAVING count(*) > 0
"""

EXACT_LINE_COUNTS = (
    "SELECT sku, count(*) FROM order_items WHERE sku IS NOT NULL GROUP BY sku"
)


def _sales_correlation_sql(name: str, feature_expr: str) -> str:
    valid_pair_filter = (
        f"FILTER (units_ordered IS NOT NULL AND isfinite({feature_expr}))"
    )
    corr_expr = (
        f"corr(units_ordered, if(isfinite({feature_expr}), {feature_expr}, NULL))"
    )
    return f"""CASE WHEN count(DISTINCT units_ordered) {valid_pair_filter} > 1 AND count(DISTINCT {feature_expr}) {valid_pair_filter} > 1
                    THEN if(abs({corr_expr}) < 1e-6, 0, {corr_expr}) END AS {name}_corr"""


EXPLORE_TRAINING_SALES = f"""
SELECT category, (row_number() OVER (ORDER BY max(units_ordered) DESC NULLS LAST, category))::INT AS place,
       count(*) AS train_rows, coalesce(sum(units_ordered) FILTER (units_ordered > 0), 0)::BIGINT AS positive_sales,
       count(DISTINCT purchase_date) FILTER (units_ordered > 0) AS selling_days, max(units_ordered) AS best_row_sales,
       {", ".join(_sales_correlation_sql(name, number(name)) for name in ("price", "market_cap"))},
       {", ".join(_sales_correlation_sql(part, f"{part}(purchase_date)::DOUBLE") for part in ("year", "month", "day"))}
FROM product_stats JOIN ({ORDERED_SPLIT}) USING (stat_id, purchase_date)
WHERE data_split = 'train' AND category IS NOT NULL GROUP BY category
"""

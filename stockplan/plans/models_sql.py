"""DuckDB reference queries for the model jobs whose results can be computed exactly."""

from stockplan.plans.features_sql import ORDERED_SPLIT
from stockplan.plans.forecast_sql import ISSUED_DEMAND
from stockplan.plans.inputs_sql import number

LOG_BASELINE_RMSPE = """
WITH scored AS (
    SELECT country, y, exp(avg(ln(1 + y)) OVER (PARTITION BY country, sku ORDER BY purchase_date
                                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) - 1 AS predicted
    FROM (SELECT country, sku, purchase_date, greatest(coalesce(sum(units_ordered), 0), 0)::DOUBLE AS y
          FROM product_stats WHERE sku IS NOT NULL GROUP BY ALL))
SELECT country, count(*) AS predictions, sqrt(avg(if(y = 0, 0, pow((y - predicted) / y, 2)))) AS rmspe
FROM scored WHERE predicted IS NOT NULL GROUP BY country
"""

CATEGORY_SALES_MODELS = f"""
WITH logs AS (
    SELECT category, ln(1 + units_ordered) AS y, ln(price) AS p, ln(market_cap) AS m
    FROM product_stats
    WHERE category IS NOT NULL AND units_ordered >= 0
      AND isfinite(price) AND {number("price")} > 0 AND isfinite(market_cap) AND {number("market_cap")} > 0),
fits AS (
    SELECT category, regr_sxx(y, p) + 1 AS pp, regr_sxx(y, m) + 1 AS mm, regr_sxy(p, m) AS pm,
           (mm * regr_sxy(y, p) - pm * regr_sxy(y, m)) / (pp * mm - pm * pm) AS by_price,
           (pp * regr_sxy(y, m) - pm * regr_sxy(y, p)) / (pp * mm - pm * pm) AS by_market,
           avg(y) - by_price * avg(p) - by_market * avg(m) AS base
    FROM logs GROUP BY category),
scored AS (
    SELECT category, count(*) AS row_count, base, by_price, by_market,
           sqrt(avg(pow(y - base - by_price * p - by_market * m, 2))) AS error
    FROM logs JOIN fits USING (category) GROUP BY ALL)
SELECT category, row_count, if(abs(base) < 1e-6, 0, base) AS intercept,
       if(abs(by_price) < 1e-6, 0, by_price) AS price_effect, if(abs(by_market) < 1e-6, 0, by_market) AS market_effect,
       if(error < 1e-6, 0, error) AS rmse
FROM scored
"""

# Naive baseline that the monthly model must outperform.
NAIVE_FORECAST = """
SELECT country, sku, greatest(sum(units_ordered) FILTER (strftime(purchase_date, '%Y%m') = '202104'), 0) AS actual,
       greatest(sum(units_ordered) FILTER (strftime(purchase_date, '%Y%m') = '202103'), 0) AS predicted
FROM product_stats WHERE sku IS NOT NULL GROUP BY ALL HAVING min(purchase_date) < '2021-04-01'
"""

# Naive baseline that the backtested models must outperform.
NAIVE_FORECAST_BACKTEST = f"""
WITH sold AS (
    SELECT sku, country AS site, date_trunc('month', purchase_date)::DATE AS month, sum(units_ordered) AS units
    FROM product_stats GROUP BY ALL)
SELECT book_id, sku, site, month_no, origin, month, demand AS planned, greatest(units, 0) AS actual,
       greatest(repeated, 0) AS predicted
FROM (SELECT *, min(month) OVER (PARTITION BY book_id) AS origin FROM ({ISSUED_DEMAND}))
LEFT JOIN sold USING (sku, site, month)
LEFT JOIN (SELECT sku, site, (month + INTERVAL 1 MONTH)::DATE AS origin, units AS repeated FROM sold)
    USING (sku, site, origin)
WHERE month < DATE '2021-05-01'
"""

# Scorecard computed from a table of the boosted model's predictions.
PREDICTION_SCORECARD = f"""
WITH baseline AS (
    SELECT avg(units_ordered) AS mean FROM product_stats JOIN ({ORDERED_SPLIT}) USING (stat_id)
    WHERE data_split = 'train' AND units_ordered >= 0)
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(*) AS test_rows,
       avg(abs(sales - predicted)) AS mae, sqrt(avg(pow(sales - predicted, 2))) AS rmse,
       1 - rmse * rmse / nullif(var_pop(sales), 0) AS r2,
       sqrt(avg(if(sales = 0, 0, pow(1 - predicted / sales, 2)))) AS rmspe,
       avg(abs(sales - mean)) AS baseline_mae, sqrt(avg(pow(sales - mean, 2))) AS baseline_rmse
FROM predictions JOIN product_stats USING (stat_id), baseline GROUP BY ROLLUP (category)
"""

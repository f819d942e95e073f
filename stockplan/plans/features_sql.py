"""DuckDB reference queries for the feature jobs."""

from stockplan.plans.inputs_sql import number

ORDERED_SPLIT = """
SELECT stat_id, purchase_date, row_number() OVER (ORDER BY purchase_date, stat_id) AS row_no,
       if(row_no <= floor(count(*) OVER () * 0.7::DOUBLE), 'train', 'test') AS data_split
FROM product_stats
"""

PREPARE_TRAINING_FRAME = f"""
SELECT stat_id, data_split, country, sku, asin, units_ordered AS sales, {number("price")} AS price,
       {number("market_cap")} AS market_cap, year(purchase_date)::INT AS sale_year,
       month(purchase_date)::INT AS sale_month, day(purchase_date)::INT AS sale_day,
       strftime(purchase_date, '%b') AS month_name
FROM product_stats JOIN ({ORDERED_SPLIT}) USING (stat_id, purchase_date) WHERE category = 'led strip lights'
"""

FEATURE_RANGE_CHECK = f"""
SELECT stat_id, failed = '' AS is_valid, nullif(failed, '') AS errors
FROM (SELECT stat_id, concat_ws(',', if({number("acos")} NOT BETWEEN 0 AND 1, 'acos', NULL),
                                     if({number("ads_cpc")} NOT BETWEEN 0 AND 20, 'ads_cpc', NULL),
                                     if({number("price")} NOT BETWEEN 0.01 AND 1000, 'price', NULL),
                                     if(units_ordered NOT BETWEEN 0 AND 100000, 'units_ordered', NULL)) AS failed
      FROM product_stats)
"""

FEATURE_VECTORS = f"""
SELECT stat_id,
       if(error IS NULL, [(country = code)::DOUBLE FOR code IN ['us', 'gb', 'de', 'jp', 'ca']]
                         || [price, market_cap, month(purchase_date), day(purchase_date)], NULL) AS features,
       error
FROM (SELECT *, CASE WHEN country NOT IN ('us', 'gb', 'de', 'jp', 'ca') THEN 'unknown_category'
                     WHEN {number("price")} IS NULL OR {number("market_cap")} IS NULL THEN 'missing_feature'
                END AS error
      FROM product_stats)
"""

"""DuckDB reference queries for the catalog jobs."""

from stockplan.plans.forecast_sql import CUMULATIVE_DEMAND
from stockplan.plans.inputs_sql import STOCK_SNAPSHOT, STOCK_LINES, normalized, number

SKU_ROOT_PARENTS = f"""
WITH RECURSIVE links AS (
    SELECT sku, p_sku, coalesce({number("ratio")}, 1) AS units FROM sku_map WHERE sku <> p_sku
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY p_sku, units) = 1),
rooted AS (
    SELECT sku, p_sku AS root_sku, 1 AS depth, units AS root_units FROM links WHERE p_sku NOT IN (SELECT sku FROM links)
    UNION ALL
    SELECT links.sku, root_sku, depth + 1, units * root_units FROM links JOIN rooted ON p_sku = rooted.sku)
SELECT sku, root_sku, depth, root_units, depth IS NULL AS in_loop FROM links LEFT JOIN rooted USING (sku)
"""

SKU_FAMILIES = f"""
WITH RECURSIVE links AS (
    SELECT {normalized("sku")} AS one, {normalized("p_sku")} AS other
    FROM (SELECT sku, p_sku FROM sku_map UNION SELECT ssku, p_sku FROM stock_rows)
    WHERE sku IS NOT NULL AND p_sku IS NOT NULL),
edges AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reached AS (
    SELECT one AS code, one AS origin FROM edges GROUP BY one HAVING one <= min(other)
    UNION
    SELECT other, origin FROM reached JOIN edges ON code = one WHERE origin < other)
SELECT code, min(origin) AS family_code, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY code
"""

ROOT_DEMAND = f"""
SELECT {normalized("if(NOT in_loop, roots.root_sku, sku)")} AS root_sku, site, month, count(DISTINCT sku) AS sku_count,
       sum(if(NOT in_loop, demand * root_units, demand)) AS units
FROM ({CUMULATIVE_DEMAND}) LEFT JOIN ({SKU_ROOT_PARENTS}) roots USING (sku) GROUP BY ALL
"""

SKU_MAP_CONFLICTS = f"""
WITH mapped AS (
    SELECT sku, list(DISTINCT {normalized("p_sku")}) AS parents, len(list(DISTINCT {number("ratio")})) AS ratios
    FROM sku_map WHERE p_sku IS NOT NULL GROUP BY sku),
stocked AS (
    SELECT ssku AS sku, list(DISTINCT {normalized("p_sku")}) AS parents
    FROM ({STOCK_SNAPSHOT}) WHERE p_sku IS NOT NULL GROUP BY ssku)
SELECT sku, coalesce(ratios, 0) AS ratio_count, coalesce(len(mapped.parents), 0) AS mapped_parents,
       coalesce(len(stocked.parents), 0) AS stocked_parents,
       list_unique(list_concat(mapped.parents, stocked.parents))::BIGINT AS all_parents
FROM mapped FULL JOIN stocked USING (sku) WHERE sku IS NOT NULL AND (ratio_count > 1 OR all_parents > 1)
"""

MISSPELT_SKUS = f"""
WITH stocked AS (SELECT DISTINCT ssku FROM ({STOCK_LINES}) WHERE ssku IS NOT NULL),
used AS (
    SELECT origin, sku, count(*) AS row_count
    FROM (SELECT 'sales' AS origin, sku FROM product_stats UNION ALL SELECT 'forecast', sku FROM site_forecasts)
    WHERE sku NOT IN (SELECT ssku FROM stocked) GROUP BY ALL)
SELECT origin, sku, row_count, first(ssku ORDER BY length(ssku), ssku) AS stocked_as, count(*) AS candidates
FROM used JOIN stocked ON {normalized("upper(sku)")} = {normalized("upper(ssku)")} GROUP BY ALL
"""

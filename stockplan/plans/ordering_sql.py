"""DuckDB reference queries for the ordering jobs."""

from stockplan.plans.forecast_sql import COMBINE_FORECASTS, CUMULATIVE_DEMAND
from stockplan.plans.inputs_sql import number
from stockplan.plans.stock_sql import (
    DOMESTIC_STOCK,
    LEGACY_STOCK_POSITION,
    STOCK_POSITION,
)

CLEAN_SKU_MAP = f"SELECT sku, p_sku, {number('ratio')} AS ratio FROM sku_map WHERE p_sku IS NOT NULL"
PACK_RATIOS = f"SELECT DISTINCT sku, ratio FROM ({CLEAN_SKU_MAP})"


def _build_ordering_plan_sql(position_sql: str, divisor_col: str) -> str:
    return f"""
    SELECT *, if(sku IS NULL, NULL, coalesce(sum(cum_demand) OVER product, 0))::BIGINT AS predsum,
           if(sku IS NULL, NULL, demand / nullif(sum({divisor_col}) OVER product, 0)) AS pred_ratio,
           if(sku IS NULL, NULL, coalesce(sum(demand) OVER product, 0) - coalesce(sum(storage_to_send) OVER product, 0))
               AS shortage,
           domestic_sum - shortage AS total_ordering, total_ordering * pred_ratio AS site_ordering
    FROM (SELECT sku, site, ratio, p_sku, qty_202109 AS demand, predsum_202109 AS cum_demand,
                 storage_to_send, domestic_sum
          FROM ({COMBINE_FORECASTS}) LEFT JOIN ({PACK_RATIOS}) USING (sku)
          LEFT JOIN (SELECT * RENAME ssku AS sku FROM ({position_sql})) USING (sku, site))
    WINDOW product AS (PARTITION BY sku)
    """


ORDERING_PLAN = _build_ordering_plan_sql(STOCK_POSITION, "cum_demand")
ORDERING_PLAN_PERIOD_SHARE = _build_ordering_plan_sql(STOCK_POSITION, "demand")
ORDERING_PLAN_LEGACY = _build_ordering_plan_sql(LEGACY_STOCK_POSITION, "cum_demand")

SITE_SHARE_EXPORT = f"""
SELECT sku, site, ratio, qty_202109 AS demand,
       if(sku IS NULL, NULL, coalesce(sum(qty_202109) OVER (PARTITION BY sku), 0))::BIGINT AS sku_demand,
       demand / nullif(sku_demand, 0) AS country_ratio
FROM primary_forecasts LEFT JOIN ({PACK_RATIOS}) USING (sku)
"""

SKU_NET_DEMAND = f"""
WITH monthly AS ({CUMULATIVE_DEMAND}),
held AS (
    SELECT ssku AS sku, sum(storage_to_send) AS at_sites, max(domestic_sum) AS domestic_sum
    FROM ({STOCK_POSITION}) stock SEMI JOIN monthly ON ssku = monthly.sku AND stock.site = monthly.site GROUP BY ssku)
SELECT sku, month, demand, predsum, coalesce(at_sites, 0) AS storage_to_send, domestic_sum,
       demand - storage_to_send AS shortage, domestic_sum - shortage AS total_ordering
FROM (SELECT sku, month, sum(demand)::BIGINT AS demand, sum(cum_demand)::BIGINT AS predsum FROM monthly GROUP BY ALL)
LEFT JOIN held USING (sku)
"""

WHOLE_UNIT_ALLOCATION = f"""
WITH claims AS (
    SELECT sku, site, demand, floor(domestic_sum)::BIGINT AS available, available::HUGEINT * demand AS claim,
           sum(demand) OVER (PARTITION BY sku) AS whole
    FROM ({CUMULATIVE_DEMAND}) JOIN ({DOMESTIC_STOCK}) ON sku = ssku
    WHERE month = DATE '2021-09-01' AND demand > 0 AND domestic_sum >= 1)
SELECT sku, site, demand, available,
       (claim // whole + if(row_number() OVER (PARTITION BY sku ORDER BY claim % whole DESC, site)
                            <= available - sum(claim // whole) OVER (PARTITION BY sku), 1, 0))::BIGINT AS allocated
FROM claims
"""

ORDERING_PLAN_RECORDS = f"""
SELECT coalesce(sku, 'empty_sku') AS sku, coalesce(site, 'us') AS site,
       trunc(coalesce(storage_to_send, 0))::BIGINT AS storage_to_send,
       trunc(coalesce(domestic_sum, 0))::BIGINT AS domestic_sum, coalesce(predsum, 0) AS predsum,
       coalesce(pred_ratio, 0) AS pred_ratio, trunc(coalesce(shortage, 0))::BIGINT AS shortage,
       trunc(coalesce(total_ordering, 0))::BIGINT AS total_ordering,
       trunc(coalesce(site_ordering, 0))::BIGINT AS site_ordering,
       TIMESTAMP '2021-05-20' AS created_at, TIMESTAMP '2021-05-20' AS updated_at
FROM ({ORDERING_PLAN})
"""

IS_NUMBER = r"""({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR {kind} = 'VARCHAR' AND regexp_full_match({text}, '-?\d+(\.\d+)?'))"""
PARSE_CODE = (
    r"if({kind} = 'VARCHAR' OR regexp_full_match({text}, '-?\d+'), {text}, NULL)"
)
PARSE_RATIO = f"if({IS_NUMBER}, try_cast({{text}} AS DOUBLE), NULL)"
PARSE_QUANTITY = f"""if({IS_NUMBER}, if({{text}} ILIKE '%e%', try_cast(trunc(try_cast({{text}} AS DOUBLE)) AS BIGINT),
                                       try_cast(split_part({{text}}, '.', 1) AS BIGINT)), NULL)"""
PARSE_TIMESTAMP = r"""if(regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d)?'),
                   try_cast({text} AS TIMESTAMP), NULL)"""

# SQL parsing template and default value for each order record field.
ORDER_FIELDS = {
    "sku": (PARSE_CODE, "'empty_sku'"),
    "site": (PARSE_CODE, "'us'"),
    "storage_to_send": (PARSE_QUANTITY, "0"),
    "domestic_sum": (PARSE_QUANTITY, "0"),
    "predsum": (PARSE_QUANTITY, "0"),
    "pred_ratio": (PARSE_RATIO, "0"),
    "shortage": (PARSE_QUANTITY, "0"),
    "total_ordering": (PARSE_QUANTITY, "0"),
    "site_ordering": (PARSE_QUANTITY, "0"),
    "created_at": (PARSE_TIMESTAMP, "TIMESTAMP '2021-05-20'"),
    "updated_at": (PARSE_TIMESTAMP, "TIMESTAMP '2021-05-20'"),
}


def _build_field_sql(name: str) -> str:
    parse_template, default = ORDER_FIELDS[name]
    type_expr = f"json_type(document, '$.{name}')"
    text_expr = f"json_extract_string(document, '$.{name}')"
    return f"if({text_expr} IS NULL, {default}, {parse_template.format(kind=type_expr, text=text_expr)}) AS {name}"


VALIDATED_DRAFTS = f"""
WITH documents AS (SELECT DISTINCT draft_id, received_at, if(json_valid(payload), payload, NULL) AS document
                   FROM order_drafts),
fields AS (SELECT *, {", ".join(map(_build_field_sql, ORDER_FIELDS))} FROM documents),
checked AS (
    SELECT *, if(json_type(document) = 'OBJECT',
                 nullif(concat_ws(',', {", ".join(f"if({n} IS NULL, '{n}', NULL)" for n in sorted(ORDER_FIELDS))}), ''),
                 'payload') AS errors
    FROM fields)
SELECT draft_id, received_at, {", ".join(f"if(errors IS NULL, {n}, NULL) AS {n}" for n in ORDER_FIELDS)}, errors
FROM checked
"""

VALIDATE_ORDER_RECORDS = f"SELECT * EXCLUDE received_at FROM ({VALIDATED_DRAFTS})"

ORDER_RULE_VIOLATIONS = f"""
WITH valid AS (
    SELECT * FROM ({VALIDATED_DRAFTS}) JOIN (SELECT DISTINCT draft_id, payload FROM order_drafts) USING (draft_id)
    WHERE errors IS NULL),
formulas AS (
    SELECT draft_id, 'total_ordering' AS rule_name, sku, site, total_ordering AS stated,
           domestic_sum::DOUBLE - shortage AS expected
    FROM valid
    UNION ALL
    SELECT draft_id, 'site_ordering', sku, site, site_ordering, total_ordering * pred_ratio FROM valid)
SELECT * FROM formulas WHERE abs(stated - expected) > 1
UNION ALL
SELECT draft_id, 'demand_missing', sku, site, NULL, NULL FROM valid
WHERE NOT list_has_any(json_keys(if(json_valid(payload), payload, NULL)), ['predsum', 'shortage'])
"""

UPSERT_ORDER_RECORDS = f"""
SELECT * EXCLUDE (draft_id, received_at, errors) REPLACE (min(created_at) OVER (PARTITION BY sku, site) AS created_at),
       draft_id
FROM ({VALIDATED_DRAFTS}) WHERE errors IS NULL
QUALIFY row_number() OVER (PARTITION BY sku, site ORDER BY updated_at DESC, received_at DESC, draft_id DESC) = 1
"""

"""DuckDB reference queries for the forecast jobs."""

from stockplan.plans.inputs_sql import HORIZON, number, site_code_sql

FORECAST_LONG = " UNION ALL ".join(
    f"""SELECT sku, site_label, strptime('{month}', '%Y%m')::DATE AS month, {number(f"qty_{month}")} AS qty
        FROM site_forecasts"""
    for month in HORIZON
)

CUMULATIVE_DEMAND = f"""
SELECT sku, site, month, trunc(qty)::BIGINT AS demand,
       trunc(sum(qty) OVER (PARTITION BY sku, site ORDER BY month))::BIGINT AS cum_demand
FROM (SELECT sku, {site_code_sql("site_label")} AS site, month, coalesce(sum(qty), 0) AS qty
      FROM ({FORECAST_LONG}) WHERE sku IS NOT NULL AND site_label IS NOT NULL GROUP BY ALL)
"""


def pivot_month_columns(prefix: str, measure: str) -> str:
    """Build aggregate expressions that pivot a measure into one column per month."""
    return ", ".join(
        f"max({measure}) FILTER (strftime(month, '%Y%m') = '{m}') AS {prefix}_{m}"
        for m in HORIZON
    )


FORECAST_WIDE_REPORT = f"""
SELECT sku, site, {pivot_month_columns("qty", "demand")}, {pivot_month_columns("predsum", "cum_demand")}
FROM ({CUMULATIVE_DEMAND}) GROUP BY sku, site
"""

MANUAL_MONTHLY_QUANTITIES = [
    f"coalesce({number(f'qty_{month}')}, 0)" for month in (*HORIZON, "202111", "202112")
]
MANUAL_RUNNING_TOTALS = [
    " + ".join(MANUAL_MONTHLY_QUANTITIES[: index + 1]) for index in range(len(HORIZON))
]

COMBINE_FORECASTS = f"""
SELECT * REPLACE (if(site = 'US', '官网', site) AS site) FROM primary_forecasts
UNION
SELECT sku, site, {", ".join(f"trunc({value})::BIGINT" for value in MANUAL_MONTHLY_QUANTITIES + MANUAL_RUNNING_TOTALS)}
FROM manual_forecasts
"""

ISSUED_DEMAND = rf"""
WITH cells AS (
    SELECT *, cells[month_no + 3] AS cell
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS month_no FROM sheet_rows WHERE sheet = '分站点预估')),
headings AS (
    SELECT book_id, saved_on AS issued_on, month_no, date_trunc('month', CASE
               WHEN regexp_full_match(cell, '\d{{6}}(\.0)?') THEN try_strptime(cell[:6], '%Y%m')
               WHEN length(cell) = 19 THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S') END)::DATE AS month
    FROM cells WHERE row_no = 2 QUALIFY count(month) OVER (PARTITION BY book_id) = 6),
sums AS (
    SELECT book_id, regexp_replace(cells[1], '^(\d+)\.0$', '\1') AS sku, {site_code_sql("cells[2]")} AS site, month_no,
           sum(if(regexp_full_match(cell, ' *-?\d+(\.\d+)? *'), try_cast(cell AS DECIMAL(38, 12)), 0)) AS qty
    FROM cells WHERE row_no > 2 AND cells[1] IS NOT NULL AND cells[2] IS NOT NULL GROUP BY ALL)
SELECT book_id, issued_on, sku, site, month_no, month, trunc(qty)::BIGINT AS demand,
       trunc(sum(qty) OVER (PARTITION BY book_id, sku, site ORDER BY month_no))::BIGINT AS cum_demand
FROM sums JOIN headings USING (book_id, month_no)
"""

LOAD_FORECAST_WORKBOOKS = f"SELECT * EXCLUDE issued_on FROM ({ISSUED_DEMAND})"

FORECAST_REVISIONS = f"""
SELECT sku, site, month, issued_on, lag(issued_on) OVER issues AS previous_issued_on, demand,
       lag(demand) OVER issues AS previous_demand, demand - previous_demand AS revision
FROM (SELECT sku, site, month, issued_on, sum(demand)::BIGINT AS demand FROM ({ISSUED_DEMAND}) GROUP BY ALL)
WINDOW issues AS (PARTITION BY sku, site, month ORDER BY issued_on)
QUALIFY previous_issued_on IS NOT NULL
"""

FORECAST_RMSPE = f"""
WITH actuals AS (
    SELECT sku, country AS site, date_trunc('month', purchase_date)::DATE AS month, sum(units_ordered) AS units
    FROM product_stats GROUP BY ALL),
errors AS (
    SELECT site, month_no, coalesce(units, 0)::DOUBLE AS y, y - demand AS e
    FROM ({ISSUED_DEMAND}) LEFT JOIN actuals USING (sku, site, month) WHERE month < DATE '2021-05-01')
SELECT site, month_no, count(*) AS predictions, sqrt(avg(if(y = 0, 0, e * e / (y * y)))) AS rmspe,
       avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors GROUP BY ALL
"""

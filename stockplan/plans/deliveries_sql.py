"""DuckDB reference queries for the delivery jobs.

SQL cannot open a workbook, so the ``*_FROM_CELLS`` queries read from a ``cells`` table containing the
columns of ``workbook_cells`` and each workbook's ``sheet_count``.
"""

from stockplan.operators.deliveries import STOCK_LAYOUT
from stockplan.operators.stock import DOMESTIC_COLUMNS, SHIPPABLE_COLUMNS
from stockplan.plans import inputs_sql

LATEST_SNAPSHOT = r"""
SELECT delivery_id, team_id, file_name, modified_at, try_strptime(file_name, '%Y%m%d.zip')::DATE AS snapshot_date
FROM deliveries WHERE regexp_full_match(file_name, '\d{8}\.zip') AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY modified_at DESC, file_name DESC, delivery_id DESC) = 1
"""

DATED_DELIVERIES = r"""SELECT delivery_id, team_id, try_strptime(file_name, '%Y%m%d.zip')::DATE AS snapshot_date
            FROM deliveries WHERE regexp_full_match(file_name, '\d{8}\.zip')"""
CELL_AS_TEXT = "coalesce(text_value, number_value::BIGINT::VARCHAR)"
CELL_AS_QUANTITY = r"coalesce(number_value, try_cast(regexp_extract(text_value, '^ *-?\d+(\.\d+)? *$') AS DOUBLE))"
STOCK_COLUMNS = ", ".join(
    f"max({CELL_AS_QUANTITY if name in SHIPPABLE_COLUMNS + DOMESTIC_COLUMNS else CELL_AS_TEXT}) FILTER (header = '{header}') AS {name}"
    for name, header in STOCK_LAYOUT.columns.items()
)

STOCK_FROM_CELLS = f"""
WITH inner_cells AS (SELECT * FROM cells WHERE member_name = '每日库存.xlsx' AND sheet_no BETWEEN 2 AND sheet_count - 1),
headers AS (
    SELECT delivery_id, sheet_no, col_no, replace(text_value, chr(10), '') AS header FROM inner_cells
    WHERE row_no = 2 AND header IN {list(STOCK_LAYOUT.columns.values())}
    QUALIFY count(*) OVER (PARTITION BY delivery_id) = 11 * (sheet_count - 2)),
lines AS (
    SELECT delivery_id, team_id, snapshot_date, sheet_no, row_no, {STOCK_COLUMNS}
    FROM inner_cells JOIN headers USING (delivery_id, sheet_no, col_no) JOIN ({DATED_DELIVERIES}) USING (delivery_id)
    WHERE row_no > 2 GROUP BY ALL)
SELECT *, stockup + oversea_storage AS storage_to_send, storage_to_send + sz_storage + in_factory + qc AS storage_sum
FROM lines WHERE sto_name IS DISTINCT FROM '汇总'
"""

HISTORY_FROM_CELLS = f"""
WITH delivered AS ({STOCK_FROM_CELLS})
SELECT team_id, snapshot_date, origin, count(*) AS line_count, count(DISTINCT ssku) AS sku_count,
       coalesce(sum({inputs_sql.SHIPPABLE_QUANTITY}), 0) AS storage_to_send
FROM (SELECT *, 'delivery' AS origin FROM delivered
      UNION ALL BY NAME
      SELECT *, 'history' AS origin FROM ({inputs_sql.STOCK_LINES}) ANTI JOIN delivered USING (team_id, snapshot_date))
GROUP BY ALL
"""

MAPPING_FROM_CELLS = f"""
WITH mapping AS (
    SELECT *, max(text_value) FILTER (row_no = 1) OVER (PARTITION BY delivery_id, col_no) AS header
    FROM cells JOIN ({DATED_DELIVERIES}) USING (delivery_id) WHERE member_name = 'SKU对照.xlsx' AND sheet = '备货SKU对应出库SKU'
    QUALIFY count(*) FILTER (row_no = 1 AND text_value IN ('SKU', 'P_SKU', '倍数')) OVER (PARTITION BY delivery_id) = 3)
SELECT team_id, snapshot_date, max({CELL_AS_TEXT}) FILTER (header = 'SKU') AS sku,
       max({CELL_AS_TEXT}) FILTER (header = 'P_SKU') AS p_sku, max(number_value) FILTER (header = '倍数') AS ratio
FROM (SELECT * FROM mapping QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY team_id))
WHERE row_no > 1 GROUP BY team_id, snapshot_date, row_no HAVING p_sku IS NOT NULL
"""

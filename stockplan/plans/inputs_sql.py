"""DuckDB SQL fragments shared by the reference queries. All queries assume the default settings."""


def number(column: str) -> str:
    """Build SQL that converts NaN to null in a double column.

    ``isnan`` is unreliable here because DuckDB evaluates it from column statistics that omit NaN.
    """
    return f"if(contains(({column})::VARCHAR, 'nan'), NULL, {column})"


def normalized(column: str) -> str:
    """Build SQL that strips surrounding whitespace and channel markers from a SKU."""
    whitespace = r"[\pZ\t\n\v\f\r\x{85}]"
    stripped = f"regexp_replace({column}, '^{whitespace}+|{whitespace}+$', '', 'g')"
    return f"replace(regexp_replace(regexp_replace({stripped}, '^FBA-', ''), '(-EU)?(-US)?$', ''), '-NEW', '')"


def site_code_sql(column: str) -> str:
    """Build SQL that maps a site label to its site code."""
    return f"""CASE WHEN contains({column}, '美国') THEN 'us' WHEN contains({column}, '英国') THEN 'gb'
                    WHEN contains({column}, '德国') THEN 'de' WHEN contains({column}, '日本') THEN 'jp'
                    WHEN contains({column}, '加拿大') THEN 'ca' ELSE {column} END"""


HORIZON = ("202105", "202106", "202107", "202108", "202109", "202110")
SHIPPABLE_QUANTITY = f"{number('stockup')} + {number('oversea_storage')}"
STOCK_LINES = "SELECT * FROM stock_rows WHERE sto_name IS DISTINCT FROM '汇总'"
STOCK_SNAPSHOT = f"{STOCK_LINES} AND snapshot_date = DATE '2021-05-20'"

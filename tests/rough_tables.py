"""Dirty and empty copies of the sample tables. All data quality issues are synthetic and injected for testing."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (non-nullable columns, key columns).
TABLE_CONSTRAINTS = {
    "order_items": (["item_id", "table_year"], ["item_id"]),
    "product_stats": (
        ["stat_id", "country", "table_year", "purchase_date", "loaded_at"],
        ["stat_id"],
    ),
    "stock_rows": (["row_ord", "team_id", "snapshot_date"], ["row_ord"]),
    "site_forecasts": ([], []),
    "primary_forecasts": ([], []),
    "manual_forecasts": ([], []),
    "sku_map": ([], []),
    "sheet_rows": (
        ["book_id", "saved_on", "sheet", "row_no", "cells"],
        ["book_id", "sheet", "row_no"],
    ),
    "deliveries": (
        ["delivery_id", "team_id", "file_name", "modified_at", "content"],
        ["delivery_id"],
    ),
    "order_drafts": (["draft_id", "received_at"], ["draft_id"]),
    "queue_messages": (["seq", "sent_at", "queue_name"], ["seq"]),
    "subscription_log": (
        ["change_id", "changed_at", "publisher", "subscriber", "change_kind"],
        ["change_id"],
    ),
    "events": (["event_id"], []),
}
TABLES_WITHOUT_DUPLICATES = {
    "product_stats",
    "stock_rows",
    "sheet_rows",
    "deliveries",
    "subscription_log",
}
HOT_PRODUCT = "19000100-WW"
SKEWED_COLUMNS = {
    "sku",
    "ssku",
    "p_sku",
    "asin",
    "publisher",
    "correlation_id",
    "user_id",
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting nulls, NaNs and duplicates where allowed, and hot keys in about a third of the rows."""
    for name in TABLE_CONSTRAINTS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(_make_dirty_rows(name, table), table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in TABLE_CONSTRAINTS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _make_dirty_rows(name: str, table: pa.Table) -> list[dict]:
    required_columns, key_columns = TABLE_CONSTRAINTS[name]
    hot_keys = {
        column: (
            HOT_PRODUCT
            if column in ("sku", "ssku")
            else _most_common_value(table[column])
        )
        for column in SKEWED_COLUMNS & set(table.column_names)
    }
    rows = []
    for row_index, row in enumerate(table.to_pylist()):
        # Seed by row key so that duplicate rows get the same mutations and remain identical.
        rng = random.Random(
            str([name, [row[column] for column in key_columns] or row_index])
        )
        for field in table.schema:
            draw = rng.random()
            if field.name in required_columns:
                continue
            if draw < 0.05:
                row[field.name] = None
            elif draw < 0.1 and field.type == pa.float64():
                row[field.name] = math.nan
            elif draw > 2 / 3 and field.name in hot_keys:
                row[field.name] = hot_keys[field.name]
        rows += [row] * (
            3 if name not in TABLES_WITHOUT_DUPLICATES and rng.random() < 0.1 else 1
        )
    random.Random(name).shuffle(rows)
    return rows


def _most_common_value(values: pa.ChunkedArray):
    return Counter(values.drop_null().to_pylist()).most_common(1)[0][0]

"""Small, low-cardinality tables with frequent ties, duplicates and boundary values.

All values, including the malformed JSON, are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from stockplan.operators.messages import TOPICS
from tests.support import add_rows

CODES = ["A", "a", " A", "FBA-A", "A-EU-US", "A-US-EU", "-NEW", "19000100-WW"]
CODES += ["", "B", "\u3000B\n", "\uffee", "🙂", None]
LABELS = [
    "美国仓",
    "英国转美国仓",
    "英国站",
    "德国",
    "法国仓",
    "汇总",
    "汇总 ",
    "us",
    "",
    None,
]
SITES = ["us", "US", "官网", "gb", "de", "", None]
AMOUNTS = [0.0, -0.0, 0.25, 1.0, 2.5, -3.75, 10.0, 20.0, 1000.0, math.nan, None]
UNITS = [0, 1, 1, 2, 7, -1, 100_001, None]
MONTHS = [f"2021{month:02}" for month in range(5, 13)]
DAYS = [
    date(2020, 2, 29),
    date(2020, 3, 29),
    date(2020, 3, 30),
    date(2020, 12, 31),
    date(2021, 1, 31),
]
DAYS += [
    date(2021, month, day)
    for month, day in [(2, 28), (3, 1), (3, 31), (4, 20), (4, 21), (5, 17), (5, 18)]
]
TIMESTAMPS = [
    datetime(2021, 5, 18) + timedelta(seconds=s)
    for s in (-86_400, -60, -1e-6, 0, 1, 60, 60.000001, 90_000)
]


def write_edge_case_tables(out_dir: Path, seed: int = 0) -> str:
    """Generate all input tables in ``out_dir`` and return its path."""
    rng = random.Random(seed)

    def generate_rows(
        count: int,
        id_col: str | None = None,
        add_duplicates: bool = False,
        **choices: list,
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        if id_col:
            rows = [
                row | {id_col: row_id}
                for row, row_id in zip(rows, rng.sample(range(-count, count), count))
            ]
        return rows + rng.choices(rows, k=count // 3) if add_duplicates else rows

    def generate_json_objects(count: int, **choices: list) -> list[str]:
        return [
            json.dumps(dict(rng.sample(list(row.items()), len(row) - 1)))
            for row in generate_rows(count, **choices)
        ]

    quantity_choices = dict.fromkeys((f"qty_{month}" for month in MONTHS), AMOUNTS)
    total_choices = dict.fromkeys(
        [*quantity_choices, *(f"predsum_{month}" for month in MONTHS[:6])], UNITS
    )
    stock_choices = dict.fromkeys(
        ["stockup", "oversea_storage", "sz_storage", "in_factory", "qc"], AMOUNTS
    )
    listing_choices = {
        "table_year": [2019, 2020, 2021],
        "sku": CODES,
        "asin": ["x", "X", None],
    }
    timestamps = [datetime(day.year, day.month, day.day) for day in DAYS] + TIMESTAMPS
    invalid_payloads = [
        None,
        "",
        "{x",
        "{'a': 1}",
        "1 2",
        "null",
        "[]",
        "7",
        '"text"',
        "true",
    ]
    bodies = generate_json_objects(
        40,
        sku=CODES,
        site=SITES,
        storage_to_send=[0, 2.5, 9999, "1"],
        country=["de", 1],
        limit=[5, 5.5],
    )
    dates = [
        "2021-05-01",
        "2021-05-01T10:00:00",
        "2021-05-02 00:00:00",
        "2021-02-30",
        None,
    ]
    numbers = [1, 2, -2.9, "3.9", 1e18, 1e19, None, True]
    drafts = generate_json_objects(
        90,
        sku=["A", 7, None],
        site=["us", "de"],
        predsum=numbers,
        created_at=dates,
        updated_at=dates,
    )

    tables = {
        "site_forecasts": generate_rows(
            60,
            add_duplicates=True,
            sku=CODES[2:],
            site_label=LABELS,
            **quantity_choices,
        ),
        "manual_forecasts": generate_rows(
            30, add_duplicates=True, sku=CODES, site=SITES, **quantity_choices
        ),
        "primary_forecasts": generate_rows(
            30, add_duplicates=True, sku=CODES, site=SITES, **total_choices
        ),
        "sku_map": generate_rows(
            14, add_duplicates=True, sku=CODES, p_sku=CODES, ratio=AMOUNTS
        ),
        "order_drafts": generate_rows(
            150,
            "draft_id",
            True,
            received_at=TIMESTAMPS,
            payload=drafts + invalid_payloads,
        ),
        "sheet_rows": _generate_sheet_rows(rng),
    }
    tables["stock_rows"] = generate_rows(
        500,
        "row_ord",
        team_id=[1] * 40 + [2] * 40 + [3, 4, 5, 6],
        snapshot_date=[date(2021, 5, day) for day in (16, 19, 20, 20, 21)],
        ssku=CODES[1:],
        p_sku=CODES,
        sto_name=LABELS,
        restock_cycle=["30天", " 60 ", "季节性", None],
        grade=["A", "c", None],
        **stock_choices,
    )
    tables["product_stats"] = generate_rows(
        400,
        "stat_id",
        country=["us", "us", "de", "mx", "US"],
        category=["led strip lights", "LED strip lights", "\uffee", "🙂", "", None],
        purchase_date=DAYS,
        units_ordered=UNITS,
        loaded_at=timestamps,
        **listing_choices,
        **dict.fromkeys(["price", "market_cap", "ads_cpc", "acos"], AMOUNTS),
    )
    tables["order_items"] = generate_rows(
        400,
        "item_id",
        True,
        purchase_date=[*timestamps, None],
        quantity=[*UNITS, 2**31],
        item_unit_price=AMOUNTS,
        **listing_choices,
    )
    tables["queue_messages"] = generate_rows(
        600,
        "seq",
        True,
        sent_at=TIMESTAMPS,
        publisher=["p", "P", "", None],
        queue_name=["main", "main", "main", "rpc_queue", "back", ""],
        topic=[*TOPICS, "data_update", "SQL_UPDATE", "", None],
        body=bodies + invalid_payloads,
        correlation_id=["1", "2", "", None],
        reply_to=["back", "main", "rpc_queue", "", None],
    )
    tables["subscription_log"] = generate_rows(
        60,
        "change_id",
        changed_at=TIMESTAMPS,
        publisher=["p", ""],
        topic=[*TOPICS, "other", None],
        subscriber=["s", "a/b", ""],
        change_kind=["register", "register", "unregister", "REGISTER"],
    )
    tables["events"] = generate_rows(
        300,
        add_duplicates=True,
        event_id=[1, 2, 3],
        ts=[*TIMESTAMPS, None],
        user_id=[0, -1, 2**40, None],
        event_type=[
            "signup",
            "click",
            "click",
            "purchase",
            "purchase",
            "error",
            "view",
            "other",
            None,
        ],
        value=AMOUNTS,
    )
    file_names = ["20210520.zip", "20210521.zip", "20210532.zip", "index.tmp"]
    tables["deliveries"] = generate_rows(
        30,
        "delivery_id",
        team_id=[1, 2],
        file_name=file_names,
        modified_at=TIMESTAMPS,
        content=[b""],
    )
    for name, rows in tables.items():
        add_rows(out_dir, name, rows)
    return str(out_dir)


def _generate_sheet_rows(rng: random.Random) -> list[dict]:
    headers = [
        "202012",
        "202101.0",
        "2021-02-28 00:00:00",
        "202103",
        "202104",
        "202105",
    ] * 6 + ["202113", None]
    cells = ["1", "0.75", " 2.5 ", "-3.25", "\t4", "1e2", "", "n/a", None]
    rows = []
    for book_id in range(12):
        for sheet in ("分站点预估", "查询"):
            for row_no in rng.sample(range(1, 13), 11):
                row = [
                    rng.choice([*CODES, "7", "7.0", "my SKUs"]),
                    rng.choice(LABELS),
                    "9",
                ]
                row += rng.choices(headers if row_no == 2 else cells, k=7)
                row = (
                    row
                    if row_no == 2 or rng.random() < 0.8
                    else row[: rng.randrange(9)]
                )
                saved_on = rng.choice(DAYS[:3])
                rows.append(
                    {
                        "book_id": book_id,
                        "saved_on": saved_on,
                        "sheet": sheet,
                        "row_no": row_no,
                        "cells": row,
                    }
                )
    return rows

"""Tests for shortage and order planning on a dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from stockplan.operators.forecast import explode_demand_series
from stockplan.operators.ordering import allocate_whole_units, ordering_plan
from stockplan.operators.replenishment import plan_transfers
from stockplan.operators.stock import compute_stock_position
from stockplan.plans import forecast, shortage, stock
from stockplan.plans.inputs import read_planned_demand, read_stock_snapshot
from stockplan.settings import Settings, SiteRules, SkuRules
from stockplan.sources.tables import SCHEMAS
from tests.support import add_rows, sorted_rows

MAY, JUNE = date(2021, 5, 1), date(2021, 6, 1)
SETTINGS = Settings(horizon=2, forecast_months=3, period=JUNE)

STOCK_COLUMNS = (
    "ssku",
    "p_sku",
    "sto_name",
    "stockup",
    "oversea_storage",
    "sz_storage",
    "in_factory",
    "qc",
)
STOCK_ROWS = [
    ("X1", "FBA-X", "美国东仓", 10, 20, 5, 10, None),
    ("X1", "FBA-X", "英国仓", 0, 8, 5, 10, 5),
    ("X2", "X-US", "美国西仓", 5, 15, 0, 0, 0),
    ("X1", "FBA-X", "汇总", 10, 28, 5, 10, 5),
    ("Y1", "7", "美国东仓", 7, None, 10, 10, 0),
    ("Y1", "7", "德国仓", 1, 2, 10, 10, 0),
    ("31", "Z", "日本仓", 4, 4, 1, 0, 0),
]
FORECAST_COLUMNS = ("sku", "site_label", "qty_202105", "qty_202106")
FORECAST_ROWS = [
    ("X1", "美国站", 20.5, 30.5),
    ("X1", "美国官网", 10, None),
    ("X1", "英国站", 4, 10),
    ("Y1", "美国站", 3, 3),
    ("K1", "美国站", 0, 0),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("example")
    snapshot_fields = {"team_id": 1, "snapshot_date": SETTINGS.as_of}
    add_rows(
        data_dir,
        "stock_rows",
        (
            dict(zip(STOCK_COLUMNS, row), row_ord=n, **snapshot_fields)
            for n, row in enumerate(STOCK_ROWS)
        ),
    )
    add_rows(
        data_dir,
        "site_forecasts",
        (dict(zip(FORECAST_COLUMNS, row)) for row in FORECAST_ROWS),
        SETTINGS,
    )
    return str(data_dir)


def build_ordering_plan(spark, data_dir, repeat_scope="sku", share="cumulative"):
    demand_df = explode_demand_series(
        read_planned_demand(spark, data_dir, SETTINGS)
    ).filter(F.col("month") == JUNE)
    stock_position = compute_stock_position(
        read_stock_snapshot(spark, data_dir, SETTINGS), SETTINGS, repeat_scope
    )
    return ordering_plan(
        demand_df, stock_position, spark.createDataFrame([], SCHEMAS["sku_map"]), share
    )


def test_projection_pools_stock_from_sibling_skus_without_forecast(spark, example):
    assert sorted_rows(
        shortage.shortage_projection(spark, example, settings=SETTINGS)
    ) == [
        ("X1", "X", "gb", 8, MAY, 4, 4),
        ("X1", "X", "gb", 8, JUNE, 14, -6),
        ("X1", "X", "us", 50, MAY, 30, 20),
        ("X1", "X", "us", 50, JUNE, 61, -11),
        ("Y1", "7", "de", 3, None, None, None),
        ("Y1", "7", "us", 0, MAY, 3, -3),
        ("Y1", "7", "us", 0, JUNE, 6, -6),
    ]


def test_pooled_stock_uses_custom_sku_and_site_rules(spark, example):
    eu_site_rules = SiteRules(codes=(("英国", "eu"), ("德国", "eu"), ("美国", "us")))
    settings = replace(
        SETTINGS, sku_rules=SkuRules(suffixes=()), site_rules=eu_site_rules
    )
    assert sorted_rows(
        stock.pooled_stock(spark, example, settings=settings).filter("ssku LIKE 'X%'")
    ) == [
        ("X1", "X", "eu", 8),
        ("X1", "X", "us", 30),
        ("X2", "X-US", "us", 20),
    ]


def test_projection_raises_on_missing_forecast_month(spark, example):
    with pytest.raises(ValueError, match="qty_202107"):
        shortage.shortage_projection(
            spark, example, settings=replace(SETTINGS, horizon=3)
        )


@pytest.mark.parametrize(
    ("codes", "parents"),
    [
        (" FBA-X-EU", {"X"}),
        (7, {"7"}),
        (["X", "X", 7, "unknown"], {"X", "7"}),
        ("X1", set()),
        ([], set()),
    ],
)
def test_shortage_report_filters_by_parent_sku(spark, example, codes, parents):
    report = sorted_rows(
        shortage.shortage_report(spark, example, codes=codes, settings=SETTINGS),
        "p_sku",
    )
    assert report == sorted((parent,) for parent in parents for _ in range(2))


def test_stock_lookup_accepts_numeric_sku(spark, example):
    assert sorted_rows(stock.sku_stock_lookup(spark, example, code=31), "sto_name") == [
        ("日本仓",)
    ]


def test_ordering_plan(spark, example):
    columns = [
        "sku",
        "site",
        "demand",
        "storage_to_send",
        "domestic_sum",
        "predsum",
        "shortage",
        "total_ordering",
    ]
    assert sorted_rows(
        build_ordering_plan(spark, example), *columns, "pred_ratio", "site_ordering"
    ) == [
        ("K1", "us", 0, None, None, 0, 0, None, None, None),
        ("X1", "gb", 10, 8, 20, 75, -18, 38, 10 / 75, 38 * (10 / 75)),
        ("X1", "us", 30, 50, 20, 75, -18, 38, 0.4, 38 * 0.4),
        ("Y1", "us", 3, 0, 20, 6, 3, 17, 0.5, 8.5),
    ]


def test_global_repeat_scope_deduplicates_equal_totals_across_skus(spark, example):
    sku_plan_df = build_ordering_plan(spark, example, repeat_scope="global").filter(
        "sku = 'Y1'"
    )
    assert sorted_rows(
        sku_plan_df, "domestic_sum", "total_ordering", "site_ordering"
    ) == [(0, -3, -1.5)]


def test_period_shares_sum_to_one(spark, example):
    sku_plan_df = build_ordering_plan(spark, example, share="period").filter(
        "sku = 'X1'"
    )
    assert sorted_rows(sku_plan_df, "pred_ratio", "site_ordering") == [
        (0.25, 9.5),
        (0.75, 28.5),
    ]


def test_combine_forecasts_deduplicates_only_identical_series(spark, tmp_path):
    series = {
        "sku": "A",
        "site": "US",
        "qty_202105": 1,
        "qty_202106": 2,
        "qty_202107": 0,
    }
    add_rows(
        tmp_path,
        "primary_forecasts",
        [series | {"predsum_202105": 1, "predsum_202106": 3}] * 2,
        SETTINGS,
    )
    webstore_series = series | {"site": "官网"}
    manual_rows = [
        webstore_series,
        webstore_series | {"qty_202107": 9},
        series | {"qty_202105": 1.5, "qty_202106": 2.5, "qty_202107": None},
    ]
    add_rows(tmp_path, "manual_forecasts", manual_rows, SETTINGS)
    assert sorted_rows(
        forecast.combine_forecasts(spark, str(tmp_path), settings=SETTINGS)
    ) == [
        ("A", "US", 1, 2, 0, 1, 4),
        ("A", "官网", 1, 2, 0, 1, 3),
        ("A", "官网", 1, 2, 9, 1, 3),
    ]


def test_allocation_is_exact_beyond_double_precision(spark):
    large_demand = 10**17
    demand_rows = [
        ("A", "us", 1),
        ("A", "de", 1),
        ("A", "gb", 1),
        ("A", "jp", 0),
        ("B", "de", large_demand),
        ("B", "us", large_demand + 1),
    ]
    domestic_df = spark.createDataFrame(
        [("A", 5.9), ("B", 1001.0)], "ssku string, domestic_sum double"
    )
    allocated_df = allocate_whole_units(
        spark.createDataFrame(demand_rows, "sku string, site string, demand long"),
        domestic_df,
    )
    expected = [
        ("A", "de", 2),
        ("A", "gb", 2),
        ("A", "us", 1),
        ("B", "de", 500),
        ("B", "us", 501),
    ]
    assert sorted_rows(allocated_df, "sku", "site", "allocated") == expected


def test_missing_snapshots_are_reported_through_as_of_date(spark, tmp_path):
    snapshots = [(1, 15), (1, 15), (1, 18), (1, 20), (2, 19), (2, 21), (3, 20)]
    add_rows(
        tmp_path,
        "stock_rows",
        (
            {"team_id": team, "snapshot_date": date(2021, 5, day)}
            for team, day in snapshots
        ),
    )
    assert sorted_rows(stock.missed_snapshots(spark, str(tmp_path))) == [
        (1, date(2021, 5, 16), date(2021, 5, 15), 2),
        (1, date(2021, 5, 17), date(2021, 5, 15), 2),
        (1, date(2021, 5, 19), date(2021, 5, 18), 1),
        (2, date(2021, 5, 20), date(2021, 5, 19), 1),
    ]


def test_transfers_fill_largest_shortage_from_largest_surplus(spark):
    balances = [
        ("P", "us", 10.9),
        ("P", "gb", 4.0),
        ("P", "de", -11.5),
        ("P", "jp", -5.0),
        ("Q", "us", -1.0),
    ]
    transfers_df = plan_transfers(
        spark.createDataFrame(balances, "p_sku string, site string, balance double")
    )
    assert sorted_rows(transfers_df) == [
        ("P", "gb", "de", 2),
        ("P", "gb", "jp", 2),
        ("P", "us", "de", 10),
    ]

"""Run jobs on small synthetic datasets and compare their output with hand-calculated results."""

import json
import math
from datetime import date, datetime

import pytest

from stockplan.operators.forecast import FORECAST_SHEET, forecast_revisions
from stockplan.operators.sales import recent_mean_baseline, rolling_month_sales
from stockplan.plans import (
    audits,
    catalog,
    forecast,
    ordering,
    prices,
    replenishment,
    sales,
    shortage,
    stock,
)
from stockplan.settings import Settings
from stockplan.sinks.table import Table
from tests.support import add_rows, sorted_rows

MAY, JUNE = date(2021, 5, 1), date(2021, 6, 1)
SETTINGS = Settings(horizon=2, forecast_months=2, period=JUNE)
AUSTRALIA_WAREHOUSE = "澳洲仓"


def may_date(day: int) -> date:
    return date(2021, 5, day)


def may_noon(day: int) -> datetime:
    return datetime(2021, 5, day, 12)


def write(
    data_dir,
    table: str,
    columns: str,
    rows: list[tuple],
    index_col: str | None = None,
    **defaults,
) -> str:
    """Write ``rows`` to ``table`` using the given column names, storing each row's index in ``index_col``."""
    records = [
        defaults | {index_col: index} | dict(zip(columns.split(), row))
        for index, row in enumerate(rows)
    ]
    add_rows(data_dir, table, records, SETTINGS)
    return str(data_dir)


def write_product_stats(data_dir, columns: str, rows: list[tuple]) -> str:
    defaults = {
        "country": "us",
        "sku": "A",
        "asin": "a",
        "purchase_date": may_date(1),
        "loaded_at": may_noon(19),
    }
    return write(data_dir, "product_stats", columns, rows, "stat_id", **defaults)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """SKUs A and B share parent P's stock pools: 10 units in the US, 2 in the UK, 3 in Germany and 4 in Australia."""
    data_dir = tmp_path_factory.mktemp("shop")
    stock_rows = [
        (may_date(20), "A", "P", "美国仓", 6, 7, "10天", "top"),
        (may_date(20), "B", "FBA-P", "美国仓", 4, 1, "20", None),
        (may_date(20), "A", "P", "英国仓", 2, 7, None, None),
        (may_date(20), "A", "P", "德国仓", 3, 7, None, None),
        (may_date(20), "B", "P", AUSTRALIA_WAREHOUSE, 4, 1, None, None),
        (may_date(20), "A", "P", "汇总", 12, 7, None, None),
        (may_date(20), "C", "Q", "美国仓", 5, 0, None, "new"),
        (may_date(18), "A", "P", "美国仓", 7, 7, None, None),
        (may_date(18), "A", "P", "英国仓", 5, 7, None, None),
        (may_date(18), "A", "P", "德国仓", 3, 7, None, None),
        (may_date(18), "A", "P", "日本仓", 1, 7, None, None),
    ]
    columns = "snapshot_date ssku p_sku sto_name stockup sz_storage restock_cycle grade"
    write(
        data_dir,
        "stock_rows",
        columns,
        stock_rows,
        "row_ord",
        team_id=1,
        oversea_storage=0,
    )
    forecast_rows = [
        ("A", "美国站", 4, 4),
        ("B", "美国站", 1, 3),
        ("A", "英国站", 3, 3),
        ("B", "日本站", 1, 0),
        ("a ", "美国站", 2, 0),
    ]
    write(
        data_dir,
        "site_forecasts",
        "sku site_label qty_202105 qty_202106",
        forecast_rows,
    )
    write(
        data_dir,
        "sku_map",
        "sku p_sku ratio",
        [("A", "FBA-P", 2), ("B", "P", 3), ("B", "P", 5), ("C", "R", 1)],
    )
    sales_rows = [
        ("us", "A", may_date(17), 50, may_noon(17)),
        ("us", "A", may_date(17), 3, may_noon(18)),
        ("us", "B", may_date(17), 1, may_noon(18)),
        ("us", "A", may_date(18), 99, may_noon(19)),
        ("gb", "A", date(2021, 4, 10), 6, may_noon(1)),
    ]
    return write_product_stats(
        data_dir, "country sku purchase_date units_ordered loaded_at", sales_rows
    )


EXPECTED_SHOP_RESULTS = {
    shortage.first_shortage_month: [("A", "P", "gb", 2, MAY, 2, 4)],
    shortage.parent_shortage: [
        ("P", "gb", MAY, 1, 2, 3, -1, False),
        ("P", "gb", JUNE, 1, 2, 6, -4, False),
        ("P", "us", MAY, 2, 10, 5, 5, False),
        ("P", "us", JUNE, 2, 10, 12, -2, True),
    ],
    shortage.shortage_changes: [
        (may_date(20), "A", "P", "gb", JUNE, MAY, "earlier"),
        (may_date(20), "A", "P", "us", JUNE, None, "cleared"),
    ],
    shortage.stock_cover_days: [
        ("P", "de", 3, 0, None),
        ("P", "gb", 2, 0, None),
        ("P", "us", 10, 54, 5),
        ("P", AUSTRALIA_WAREHOUSE, 4, 0, None),
        ("Q", "us", 5, 0, None),
    ],
    shortage.plan_coverage_gaps: [
        ("A", "de", "no_forecast", True, None),
        ("B", "jp", "no_stock", True, 1),
        ("B", AUSTRALIA_WAREHOUSE, "no_forecast", True, None),
        ("C", "us", "no_forecast", False, None),
        ("a ", "us", "no_stock", False, 2),
    ],
    ordering.sku_net_demand: [
        ("A", MAY, 7, 7, 12, 7, -5, 12),
        ("A", JUNE, 7, 14, 12, 7, -5, 12),
        ("B", MAY, 2, 2, 10, 1, -8, 9),
        ("B", JUNE, 3, 5, 10, 1, -7, 8),
        ("a ", MAY, 2, 2, 0, None, 2, None),
        ("a ", JUNE, 0, 2, 0, None, 0, None),
    ],
    # Neither Australia nor Germany has a forecast, so all their stock is available for transfer.
    replenishment.stock_transfers: [
        ("P", "de", "us", 2),
        ("P", AUSTRALIA_WAREHOUSE, "gb", 4),
    ],
    replenishment.slow_moving_stock: [
        ("P", "de", 3, None, None, False),
        ("P", "gb", 2, date(2021, 4, 10), 40, True),
        ("P", AUSTRALIA_WAREHOUSE, 4, None, None, False),
        ("Q", "us", 5, None, None, True),
    ],
    replenishment.abc_classes: [
        ("A", 9, 0.9, "A", "top"),
        ("B", 1, 1, "B", None),
        ("C", 0, 1, "C", "new"),
    ],
    catalog.root_demand: [
        ("P", "gb", MAY, 1, 6),
        ("P", "gb", JUNE, 1, 6),
        ("P", "jp", MAY, 1, 3),
        ("P", "jp", JUNE, 1, 0),
        ("P", "us", MAY, 2, 11),
        ("P", "us", JUNE, 2, 17),
        ("a", "us", MAY, 1, 2),
        ("a", "us", JUNE, 1, 0),
    ],
    catalog.sku_map_conflicts: [("B", 2, 1, 1, 1), ("C", 1, 1, 1, 2)],
    catalog.misspelt_skus: [("forecast", "a ", 1, "A", 1)],
}


@pytest.mark.parametrize("job", EXPECTED_SHOP_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_expected_shop_results(spark, shop, job):
    assert (
        sorted_rows(job(spark, shop, settings=SETTINGS)) == EXPECTED_SHOP_RESULTS[job]
    )


def test_reorder_points_cover_all_pools_and_deduplicate_reloaded_days(spark, shop):
    reorder_points_df = replenishment.reorder_points(
        spark, shop, settings=SETTINGS, days=2, service_level=0.975
    )
    # The US pool sold 0 and 3 + 1 units on the two days: a mean of 2 and a standard deviation of 2.
    safety_stock = 1.959964 * 2 * math.sqrt(20)
    assert sorted_rows(reorder_points_df) == [
        ("P", "de", 3, 45, 0, 0, 0, False, False),
        ("P", "gb", 2, 45, 0, 0, 0, False, True),
        (
            "P",
            "us",
            10,
            20,
            2,
            pytest.approx(safety_stock),
            pytest.approx(40 + safety_stock),
            True,
            True,
        ),
        ("P", AUSTRALIA_WAREHOUSE, 4, 45, 0, 0, 0, False, False),
        ("Q", "us", 5, 45, 0, 0, 0, False, True),
    ]


def test_stock_audits(spark, shop):
    assert sorted_rows(stock.subtotal_audit(spark, shop)) == [
        (5, 1, may_date(20), "A", "stockup", 12, 11)
    ]
    assert sorted_rows(stock.missed_snapshots(spark, shop)) == [
        (1, may_date(19), may_date(18), 4)
    ]
    assert sorted_rows(stock.stock_movements(spark, shop)) == [
        (1, may_date(20), may_date(18), *movement)
        for movement in [
            ("A", "日本仓", 1, None, "vanished"),
            ("A", "美国仓", 7, 6, "changed"),
            ("A", "英国仓", 5, 2, "changed"),
            ("B", AUSTRALIA_WAREHOUSE, None, 4, "appeared"),
            ("B", "美国仓", None, 4, "appeared"),
            ("C", "美国仓", None, 5, "appeared"),
        ]
    ]


def test_settling_profile_uses_last_load_that_changed_sales(spark, tmp_path):
    loads_by_sku = {
        "same": [5, 5],
        "changed": [5, 6, 6],
        "changed back": [5, 6, 5],
        "filled in": [None, 2],
    }
    rows = [
        (sku, units, may_noon(2 + 3 * i))
        for sku, loads in loads_by_sku.items()
        for i, units in enumerate(loads)
    ]
    profile_df = audits.sales_settling_profile(
        spark, write_product_stats(tmp_path, "sku units_ordered loaded_at", rows)
    )
    assert sorted_rows(profile_df) == [
        ("us", 1, 1, 0, 0.25),
        ("us", 4, 2, 2, 0.75),
        ("us", 7, 1, 1, 1),
    ]


def test_price_audits(spark, tmp_path):
    rows = [
        ("A", "a", may_date(1), 2, 0, 1),
        ("A", "a", may_date(1), 3, 0, 1),
        ("A", "b", may_date(2), 4, 0, None),
        ("A", "b", may_date(3), 1, math.nan, None),
        *(
            ("B", "c", may_date(day), 1, price, 1)
            for day, price in enumerate([10, 12, 11, 47], start=1)
        ),
    ]
    data_dir = write_product_stats(
        tmp_path, "sku asin purchase_date units_ordered price market_cap", rows
    )
    expected = {
        audits.average_price: [
            ("A", "a", "us", 0, 2),
            ("A", "b", "us", None, 2),
            ("B", "c", "us", 20, 4),
        ],
        audits.unpriced_skus: [("A", "a", "us", 2)],
        audits.missing_market_cap: [("A", "b")],
        audits.zero_price_rows: [
            (1, 2, "A", may_date(2), 4),
            (2, 0, "A", may_date(1), 2),
            (3, 1, "A", may_date(1), 3),
        ],
        audits.top_zero_price_days: [
            (1, "A", may_date(1), 5),
            (2, "A", may_date(2), 4),
        ],
        audits.sales_audit_summary: [("us", MAY, 8, 3, 9, 1, 2, 1)],
        audits.price_outliers: [(7, "us", "B", "c", may_date(4), 47, 11)],
    }
    assert {job: sorted_rows(job(spark, data_dir)) for job in expected} == expected


def test_price_periods_and_repairs(spark, tmp_path):
    items = [
        (may_noon(2), 9),
        (may_noon(2), 10),
        (may_noon(4), 10),
        (may_noon(5), 0),
        (may_noon(6), 8),
        (may_noon(9), 10),
    ]
    write(
        tmp_path,
        "order_items",
        "purchase_date item_unit_price",
        items,
        "item_id",
        sku="A",
        asin="a",
    )
    data_dir = write_product_stats(
        tmp_path,
        "purchase_date price",
        [(may_date(1), 0), (may_date(5), None), (may_date(6), 0), (may_date(7), 3)],
    )
    assert sorted_rows(prices.price_periods(spark, data_dir).drop("sku", "asin")) == [
        (may_date(2), may_date(6), 10, 2),
        (may_date(6), may_date(9), 8, 1),
        (may_date(9), None, 10, 1),
    ]
    repairs_df = prices.repair_zero_prices(spark, data_dir).drop("sku", "sale_date")
    assert sorted_rows(repairs_df) == [
        (0, None, None),
        (1, 10, may_noon(4)),
        (2, 8, may_noon(6)),
    ]


def test_rolling_month_window_is_clamped_to_end_of_february(spark, tmp_path):
    daily_sales = [
        (date(2021, 2, 28), 1),
        (date(2021, 3, 1), 10),
        (date(2021, 3, 27), 100),
        (date(2021, 3, 31), None),
    ]
    rolling_df = sales.rolling_month_sales(
        spark, write_product_stats(tmp_path, "purchase_date units_ordered", daily_sales)
    )
    assert [row[3:] for row in sorted_rows(rolling_df)] == [
        (1, 1),
        (10, 11),
        (100, 111),
        (0, 110),
    ]


@pytest.fixture(params=[0, math.inf], ids=["crowded", "uncrowded"])
def odd_sales(spark, monkeypatch, request):
    """Build sales with duplicate dates, returns and nulls in every column, once per daily aggregation strategy."""
    monkeypatch.setattr(
        "stockplan.operators.keyed.CROWDED_ROWS_PER_GROUP", request.param
    )
    daily_sales = [
        (None, 1),
        (None, 2),
        (may_date(1), 4),
        (may_date(1), 4),
        (may_date(1), None),
        (may_date(2), None),
        (JUNE, 2),
        (JUNE, -5),
    ]
    rows = [("us", "A", *sale) for sale in daily_sales]
    rows += [
        ("de", "A", may_date(2), 7),
        ("us", "", None, 6),
        ("us", None, may_date(1), 9),
        (None, "A", may_date(1), 9),
    ]
    return spark.createDataFrame(
        rows, "country string, sku string, sale_date date, sales bigint"
    )


def test_rolling_sales_aggregate_duplicate_dates_and_group_null_dates_separately(
    odd_sales,
):
    assert sorted_rows(rolling_month_sales(odd_sales)) == [
        ("de", "A", may_date(2), 7, 7),
        ("us", "", None, 6, 6),
        ("us", "A", None, 3, 3),
        ("us", "A", may_date(1), 8, 8),
        ("us", "A", may_date(2), 0, 8),
        ("us", "A", JUNE, -3, -3),
    ]
    assert sorted_rows(rolling_month_sales(odd_sales.limit(0))) == []


def test_baseline_aggregates_duplicate_dates_and_sorts_null_dates_first(odd_sales):
    baseline_df = recent_mean_baseline(odd_sales, days=2)
    assert baseline_df.columns == [
        "country",
        "sku",
        "sale_date",
        "sales",
        "label",
        "predicted",
    ]
    assert sorted_rows(baseline_df) == [
        (
            "us",
            "A",
            may_date(1),
            8,
            pytest.approx(math.log(9)),
            pytest.approx(math.log(4)),
        ),
        ("us", "A", may_date(2), 0, 0, pytest.approx(math.log(6))),
        ("us", "A", JUNE, -3, 0, pytest.approx(math.log(3))),
    ]
    assert sorted_rows(recent_mean_baseline(odd_sales.limit(0))) == []


def test_exploratory_analysis_uses_only_training_rows(spark, tmp_path):
    rows = [
        ("x", may_date(1), 6, 1),
        ("x", may_date(2), 3, 2),
        ("x", may_date(3), 0, math.inf),
        ("y", may_date(3), None, 1),
    ]
    rows += [("y", may_date(9), 50, 1)] * 2
    data_dir = write_product_stats(
        tmp_path, "category purchase_date units_ordered price", rows
    )
    assert sorted_rows(sales.explore_training_sales(spark, data_dir)) == [
        ("x", 1, 3, 9, 2, 6, pytest.approx(-1), None, None, None, pytest.approx(-1)),
        ("y", 2, 1, 0, 0, *[None] * 6),
    ]
    assert sorted_rows(
        sales.top_categories(spark, data_dir, train_fraction=0.7), "category"
    ) == [("x",)]
    assert sorted_rows(sales.category_daily_sales(spark, data_dir, category="y")) == [
        ("y", may_date(9), 100)
    ]
    correlations_df = sales.sales_correlations(
        spark, data_dir, train_fraction=0.7, category="x"
    )
    assert max(sorted_rows(correlations_df, "pair_count")) == (3,)


def test_forecast_revisions_use_exact_workbook_totals(spark, tmp_path):
    rows = [
        (1, may_date(1), 2, [None, None, None, "202105", "202106"]),
        *(
            (1, may_date(1), 3 + i, ["A", "美国站", None, "2", units])
            for i, units in enumerate(["0.7", "0.2", "0.1"])
        ),
        (2, may_date(9), 2, [None, None, None, "202106", "202107"]),
        (2, may_date(9), 3, ["A", "美国站", None, "4.9", "1"]),
    ]
    data_dir = write(
        tmp_path,
        "sheet_rows",
        "book_id saved_on row_no cells",
        rows,
        sheet=FORECAST_SHEET,
    )
    revisions_df = forecast.forecast_revisions(spark, data_dir, settings=SETTINGS)
    assert sorted_rows(revisions_df) == [
        ("A", "us", JUNE, may_date(9), may_date(1), 4, 1, 3)
    ]


def test_forecast_revisions_aggregate_by_issue_date_and_handle_nulls(spark):
    forecasts_by_sku = {
        "repeated": [
            (may_date(1), 2),
            (may_date(1), 2),
            (may_date(2), 1),
            (may_date(2), None),
            (may_date(2), 3),
            (may_date(5), 9),
        ],
        "unreadable": [
            (may_date(1), 1),
            (may_date(2), None),
            (may_date(2), None),
            (may_date(3), 5),
        ],
        "undated": [(None, 7), (None, 7), (may_date(1), 1), (may_date(2), 2)],
        "issued once": [(may_date(1), 1), (may_date(1), 2)],
        None: [(may_date(1), 8), (may_date(2), 6)],
    }
    rows = [
        (sku, "us", JUNE, *entry)
        for sku, entries in forecasts_by_sku.items()
        for entry in entries
    ]
    forecasts_df = spark.createDataFrame(
        rows, "sku string, site string, month date, issued_on date, demand bigint"
    )
    assert sorted_rows(forecast_revisions(forecasts_df).drop("site", "month")) == [
        (None, may_date(2), may_date(1), 6, 8, -2),
        ("repeated", may_date(2), may_date(1), 4, 4, 0),
        ("repeated", may_date(5), may_date(2), 9, 4, 5),
        ("undated", may_date(2), may_date(1), 2, 1, 1),
        ("unreadable", may_date(2), may_date(1), None, 1, None),
        ("unreadable", may_date(3), may_date(2), 5, None, None),
    ]
    assert sorted_rows(forecast_revisions(forecasts_df.limit(0))) == []


def test_cross_field_validation_rules(spark, tmp_path):
    valid_draft = {
        "domestic_sum": 9,
        "shortage": 4,
        "total_ordering": 6,
        "pred_ratio": 0.5,
        "site_ordering": 2,
    }
    drafts = [
        valid_draft,
        {"predsum": None},
        {"Shortage": 1},
        valid_draft | {"total_ordering": 7},
        {"site_ordering": "x"},
    ]
    payloads = [(json.dumps({"sku": "N"} | draft),) for draft in drafts]
    data_dir = write(
        tmp_path,
        "order_drafts",
        "payload",
        payloads,
        "draft_id",
        received_at=may_noon(1),
    )
    assert sorted_rows(
        ordering.order_rule_violations(spark, data_dir, out_dir=data_dir).drop(
            "sku", "site"
        )
    ) == [
        (2, "demand_missing", None, None),
        (3, "site_ordering", 2, 3.5),
        (3, "total_ordering", 7, 5),
    ]
    quarantined_df = Table(spark, f"{data_dir}/inconsistent_drafts").read()
    assert sorted_rows(quarantined_df, "draft_id", "errors") == [
        (2, "demand_missing"),
        (3, "site_ordering,total_ordering"),
    ]
    with pytest.raises(ValueError, match="for N breaks"):
        ordering.order_rule_violations(spark, data_dir, strict=True)

"""Tests that check approximate aggregates against exact results and correlations against pandas."""

import math
import random

import pandas as pd
import pytest

from stockplan.operators.statistics import compute_correlations, find_frequent_items
from stockplan.plans.prices import approx_price_quantiles
from stockplan.plans.prices_sql import SORTED_PRICES
from stockplan.plans.sales import approx_best_sellers, approx_selling_skus
from stockplan.plans.sales_sql import EXACT_LINE_COUNTS, EXACT_SELLING_SKUS
from tests.support import sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "rough_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_items(frequent_items, exact_counts, min_support):
    total = sum(exact_counts.values())
    assert {
        item for item, count in exact_counts.items() if count >= min_support * total
    } <= {item for item, *_ in frequent_items}
    for item, estimate, reported_total in frequent_items:
        assert reported_total == total
        assert exact_counts[item] >= min_support / 2 * total
        assert abs(estimate - exact_counts[item]) <= min_support / 4 * total


def test_approx_selling_sku_counts_are_within_five_percent(spark, data_dir):
    approx_rows = sorted_rows(approx_selling_skus(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, sorted_rows(run_sql(data_dir, EXACT_SELLING_SKUS)), strict=True
    ):
        assert approx_row == (
            *exact_row[:2],
            pytest.approx(exact_row[2], rel=0.05, abs=2),
            exact_row[3],
        )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_by_sku = dict(sorted_rows(run_sql(data_dir, SORTED_PRICES)))
    approx_rows = sorted_rows(approx_price_quantiles(spark, data_dir))
    assert [(sku, count) for sku, count, *_ in approx_rows] == [
        (sku, len(prices)) for sku, prices in prices_by_sku.items()
    ]
    for sku, count, *estimates in approx_rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert estimate in prices_by_sku[sku][max(min_rank, 1) - 1 : max_rank]


def test_best_sellers(spark, data_dir):
    exact_counts = dict(sorted_rows(run_sql(data_dir, EXACT_LINE_COUNTS)))
    assert_frequent_items(
        sorted_rows(approx_best_sellers(spark, data_dir)), exact_counts, 0.001
    )


def test_frequent_items_stay_within_error_bounds_on_sketch_overflow(spark):
    item_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 < 60 THEN -1 - int(sqrt(id % 300)) ELSE id END"
    df = spark.range(0, 150_000, numPartitions=12).selectExpr(
        f"string({item_expr}) AS item"
    )
    assert_frequent_items(
        sorted_rows(find_frequent_items(df, "item", 0.02)),
        dict(sorted_rows(df.groupBy("item").count())),
        0.02,
    )


def test_correlations_use_pairwise_complete_observations(spark):
    rng = random.Random(5)
    pdf = pd.DataFrame(
        {"y": [rng.random() for _ in range(301)], "flat": 0.1, "absent": math.nan}
    )
    pdf["up"] = [
        math.nan if rng.random() < 0.3 else 1e6 + y + rng.random() for y in pdf.y
    ]
    pdf["down"] = [math.nan if rng.random() < 0.3 else rng.random() - y for y in pdf.y]
    rows = pdf.astype(object).where(pdf.notna(), None).to_numpy().tolist()
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in pdf))
    matrix = sorted_rows(compute_correlations(df, list(pdf), "y"))
    assert len(matrix) == 25
    for left_col, right_col, count, correlation, rank in matrix:
        assert count == (pdf[left_col] + pdf[right_col]).count()
        assert rank == ["y", "up", "down", "absent", "flat"].index(left_col) + 1
        degenerate_cols = {left_col, right_col} & {"flat", "absent"}
        assert correlation == (
            None
            if degenerate_cols
            else pytest.approx(pdf[left_col].corr(pdf[right_col]), abs=1e-8)
        )

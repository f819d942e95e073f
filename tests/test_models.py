"""Tests for the sales and demand models, evaluated by their error on held-out data."""

import math
import os
import subprocess
import sys
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stockplan.models import daily
from stockplan.models.daily import FEATURES, Boosting, SalesModel
from stockplan.models.elasticity import fit_price_elasticity
from stockplan.models.monthly import (
    forecast_expected_demand,
    monthly_history,
    build_training_examples,
    predict_typical_sales,
)
from stockplan.operators.forecast import explode_demand_series
from stockplan.plans import models
from stockplan.plans.features_sql import ORDERED_SPLIT
from stockplan.plans.models_sql import (
    NAIVE_FORECAST,
    NAIVE_FORECAST_BACKTEST,
    PREDICTION_SCORECARD,
)
from stockplan.settings import month_range
from stockplan.sinks.table import Table
from tests.support import add_file, assert_same_rows, sorted_rows, run_sql

SALES_SCHEMA = "country string, sku string, sale_date date, sales long"
SMALL_BOOSTING_CONFIG = Boosting(max_depth=3, trees=3)


def rmsle(pairs):
    return math.sqrt(
        np.mean(
            [
                (math.log1p(actual) - math.log1p(predicted)) ** 2
                for actual, predicted in pairs
            ]
        )
    )


def get_units_for_split(data_dir, split):
    sql = f"""SELECT stat_id, units_ordered FROM product_stats JOIN ({ORDERED_SPLIT}) USING (stat_id)
              WHERE units_ordered >= 0 AND data_split = '{split}'"""
    return sorted_rows(run_sql(data_dir, sql))


def mean_baseline_rmsle(data_dir):
    mean = math.expm1(
        np.mean(
            [math.log1p(units) for _, units in get_units_for_split(data_dir, "train")]
        )
    )
    return rmsle((units, mean) for _, units in get_units_for_split(data_dir, "test"))


def write_inflated_sales_copy(source_dir, target_dir, start_date):
    """Copy the sales report, inflating the units ordered on or after `start_date`."""
    report = pq.read_table(f"{source_dir}/product_stats.parquet")
    units = report["units_ordered"]
    inflated = pc.if_else(
        pc.greater_equal(report["purchase_date"], start_date),
        pc.multiply(units, 50),
        units,
    )
    add_file(
        target_dir,
        "product_stats",
        report.drop_columns("units_ordered").append_column("units_ordered", inflated),
    )
    return str(target_dir)


def test_boosted_model_beats_mean_baseline_on_test_split(spark, sample_dir, tmp_path):
    predictions = sorted_rows(
        models.boosted_sales_model(spark, sample_dir, out_dir=str(tmp_path))
    )
    assert [row[:2] for row in predictions] == get_units_for_split(sample_dir, "test")
    assert rmsle(row[1:] for row in predictions) < 0.9 * mean_baseline_rmsle(sample_dir)
    squared_pct_errors = [
        (1 - predicted / actual) ** 2 if actual else 0
        for _, actual, predicted in predictions
    ]
    assert Table(spark, f"{tmp_path}/scores").read().first().rmspe == pytest.approx(
        math.sqrt(np.mean(squared_pct_errors))
    )


def test_boosted_model_scores_all_dirty_rows_without_target_leakage(
    spark, rough_dir, tmp_path
):
    predictions_df = models.boosted_sales_model(
        spark, rough_dir, boosting=SMALL_BOOSTING_CONFIG
    )
    assert sorted_rows(predictions_df, "stat_id", "sales") == get_units_for_split(
        rough_dir, "test"
    )
    assert all(
        0 <= predicted < math.inf
        for (predicted,) in sorted_rows(predictions_df, "predicted")
    )
    inflated_dir = write_inflated_sales_copy(rough_dir, tmp_path, date(2021, 4, 1))
    rerun_df = models.boosted_sales_model(
        spark, inflated_dir, boosting=SMALL_BOOSTING_CONFIG
    )
    assert_same_rows(rerun_df.drop("sales"), predictions_df.drop("sales"))


def expected_features(row, history_rows):
    """Compute the first six features of a row by brute force from the history available to it."""
    keys = ("country", "sku", "asin"), ("sku",), ("country", "category")
    groups = [
        [
            other
            for other in history_rows
            if all(other[key] == row[key] for key in level)
        ]
        for level in keys
    ]
    means = [
        np.mean([math.log1p(other.sales) for other in group]) if group else None
        for group in groups
    ]
    target_encodings = [
        next((mean for mean in means[start:] if mean is not None), -1)
        for start in range(3)
    ]
    prices = [other.price for other in groups[0] if other.price] or [
        other.price for other in groups[1] if other.price
    ]
    price_ratio = (
        row.price / math.exp(np.mean(np.log(prices)))
        if prices and row.price is not None
        else -1
    )
    return [
        *target_encodings,
        len(groups[0]),
        -1 if row.price is None else row.price,
        price_ratio,
    ]


def test_features_are_out_of_fold_and_fall_back_to_coarser_groups(spark, monkeypatch):
    cardinalities = {"country": 3, "category": 4, "sku": 60, "asin": 2}
    sales_df = spark.range(300).selectExpr(
        "id AS stat_id",
        *(
            f"string(nullif(pmod(hash(id, '{key}'), {size}), 0)) AS {key}"
            for key, size in cardinalities.items()
        ),
        "DATE '2021-01-01' AS sale_date",
        "double(nullif(id % 7, 3)) AS price",
        "1D AS market_cap",
        "id AS sales",
        "pmod(hash(id), 5) AS own_fold",
    )
    examples = []
    monkeypatch.setattr(daily, "boost", lambda df, *_: [examples.extend(df.collect())])
    [model] = daily.fit(sales_df.where("stat_id < 200"), [SMALL_BOOSTING_CONFIG])
    rows = sales_df.collect()
    assert sorted(example.stat_id for example in examples) == list(range(200))
    for example in examples:
        row = rows[example.stat_id]
        expected = expected_features(
            row, [other for other in rows[:200] if other.own_fold != row.own_fold]
        )
        expected[3] *= 5 / 4
        assert example.features[:6] == pytest.approx(expected)
    holdout_rows = daily.with_features(
        sales_df.where("stat_id >= 200"), model.history
    ).collect()
    assert sorted(row.stat_id for row in holdout_rows) == list(range(200, 300))
    for row in holdout_rows:
        assert list(row.features)[:6] == pytest.approx(
            expected_features(row, rows[:200])
        )


def test_boosted_model_is_deterministic_across_core_counts(spark, tmp_path):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    two_core_script = f"""
from stockplan import build_session
from stockplan.models.daily import Boosting
from stockplan.plans.models import boosted_sales_model
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "3"}})
boosted_sales_model(spark, {data_dir!r}, out_dir={str(tmp_path)!r}, boosting={SMALL_BOOSTING_CONFIG!r})
"""
    with subprocess.Popen(
        [sys.executable, "-c", two_core_script], cwd=Path(__file__).parent.parent
    ):
        predictions_df = models.boosted_sales_model(
            spark, data_dir, boosting=SMALL_BOOSTING_CONFIG
        )
    assert_same_rows(predictions_df, Table(spark, f"{tmp_path}/predictions").read())


def test_scorecard_aggregates_model_predictions(spark, rough_dir, tmp_path):
    add_file(
        tmp_path,
        "predictions",
        models.boosted_sales_model(
            spark, rough_dir, boosting=SMALL_BOOSTING_CONFIG
        ).toArrow(),
    )
    add_file(
        tmp_path, "product_stats", pq.read_table(f"{rough_dir}/product_stats.parquet")
    )
    scorecard = models.sales_model_scorecard(
        spark, rough_dir, boosting=SMALL_BOOSTING_CONFIG
    ).toArrow()
    assert_same_rows(scorecard, run_sql(str(tmp_path), PREDICTION_SCORECARD))
    [overall] = scorecard.filter(pc.field("scope") == "all").to_pylist()
    assert overall["mae"] < 0.9 * overall["baseline_mae"]


def test_grid_search_saves_model_with_lowest_error(spark, sample_dir, tmp_path):
    grid_df = models.sales_model_grid_search(spark, sample_dir, out_dir=str(tmp_path))
    rows = grid_df.collect()
    (best,) = [row for row in rows if row.is_best]
    assert [row[:2] for row in rows] == [(3, 0.1), (3, 0.3), (5, 0.1), (5, 0.3)]
    assert best.rmspe == min(row.rmspe for row in rows)
    assert (best.train_rows, best.test_rows) == tuple(
        len(get_units_for_split(sample_dir, split)) for split in ("train", "test")
    )
    assert best.log_rmse < 0.9 * mean_baseline_rmsle(sample_dir)
    assert (
        SalesModel.load(spark, f"{tmp_path}/model").trees.getMaxDepth()
        == best.max_depth
    )


def test_feature_importance_ranks_predictive_feature_first(spark, small_dir, tmp_path):
    weekend_signal_sql = "SELECT * REPLACE (if(isodow(purchase_date) > 5, 40, 2)::BIGINT AS units_ordered) FROM product_stats"
    add_file(tmp_path, "product_stats", run_sql(small_dir, weekend_signal_sql))
    ranks, features, importances = zip(
        *sorted_rows(
            models.sales_feature_importance(
                spark, str(tmp_path), boosting=SMALL_BOOSTING_CONFIG
            )
        )
    )
    assert features[0] == "weekday" and importances[0] > 0.9
    assert ranks == tuple(range(1, len(FEATURES) + 1)) and set(features) == set(
        FEATURES
    )
    assert list(importances) == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_price_elasticity_matches_ridge_regression(spark):
    rng = np.random.default_rng(2)
    prices = rng.uniform(5, 50, 60)
    market_caps = rng.uniform(100, 9000, 60)
    units = rng.poisson(market_caps**0.5 / prices * 9)
    rows = [
        ("a", *row)
        for row in zip(units.tolist(), prices.tolist(), market_caps.tolist())
    ]
    rows += [
        ("a", 5, math.inf, 1.0),
        ("a", -1, 1.0, 1.0),
        ("a", 5, 0.0, 1.0),
        ("single", 3, 2.0, 2.0),
    ]
    sales_df = spark.createDataFrame(
        rows, "kind string, sales long, price double, market_cap double"
    )
    design_matrix = np.column_stack([np.ones(60), np.log(prices), np.log(market_caps)])
    target = np.log1p(units)
    coefficients = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(3)[1:]]), np.r_[target, 0, 0]
    )[0]
    multi_row_fit, single_row_fit = sorted_rows(fit_price_elasticity(sales_df, "kind"))
    assert multi_row_fit[1:] == pytest.approx(
        (
            60,
            *coefficients,
            np.sqrt(np.mean((design_matrix @ coefficients - target) ** 2)),
        )
    )
    assert single_row_fit[1:] == pytest.approx((1, math.log(4), 0, 0, 0))


def test_monthly_model_beats_naive_forecast(spark, sample_dir):
    naive_rows = sorted_rows(run_sql(sample_dir, NAIVE_FORECAST))
    model_rows = sorted_rows(models.monthly_demand_model(spark, sample_dir))
    assert [row[:3] for row in model_rows] == [row[:3] for row in naive_rows]
    assert rmsle(row[2:] for row in model_rows) < 0.9 * rmsle(
        row[2:] for row in naive_rows
    )


def test_monthly_model_does_not_leak_future_data(spark, rough_dir, tmp_path):
    month = date(2021, 2, 1)
    inflated_run_df = models.monthly_demand_model(
        spark, write_inflated_sales_copy(rough_dir, tmp_path, month), month=month
    )
    assert_same_rows(
        inflated_run_df.drop("actual"),
        models.monthly_demand_model(spark, rough_dir, month=month).drop("actual"),
    )


def test_training_examples_cover_every_month_except_first(spark):
    months = month_range(date(2018, 1, 1), 40)
    sales_df = spark.createDataFrame(
        [("us", "A", month, n) for n, month in enumerate(months) if n != 7],
        SALES_SCHEMA,
    )
    examples = build_training_examples(monthly_history(sales_df, months[-1])).collect()
    assert sorted(row.label for row in examples) == [0, *range(1, 7), *range(8, 39)]
    assert {row.label: row.means for row in examples}[9] == pytest.approx(
        [8, 14 / 3, 29 / 9]
    )


def test_backtest_beats_naive_forecast(spark, sample_dir, tmp_path):
    naive_rows = sorted_rows(run_sql(sample_dir, NAIVE_FORECAST_BACKTEST))
    model_rows = sorted_rows(
        models.demand_model_backtest(spark, sample_dir, out_dir=str(tmp_path))
    )
    assert [row[:-1] for row in model_rows] == [row[:-1] for row in naive_rows]
    assert rmsle(row[-2:] for row in model_rows) < rmsle(row[-2:] for row in naive_rows)
    scores_df = (
        Table(spark, f"{tmp_path}/backtest_scores")
        .read()
        .where("month_no = 1 AND forecaster = 'planners'")
    )
    assert scores_df.first().mae == pytest.approx(
        np.mean([abs(row[6] - row[7]) for row in model_rows if row[3] == 1])
    )


def test_backtest_does_not_leak_data_past_forecast_origin(spark, small_dir, tmp_path):
    origin = date(2021, 1, 1)
    add_file(tmp_path, "sheet_rows", pq.read_table(f"{small_dir}/sheet_rows.parquet"))
    data_dirs = small_dir, write_inflated_sales_copy(small_dir, tmp_path, origin)
    backtest_dfs = (
        models.demand_model_backtest(spark, data_dir) for data_dir in data_dirs
    )
    assert_same_rows(
        *(df.where(df.origin <= origin).drop("actual") for df in backtest_dfs)
    )


def test_single_month_of_history_falls_back_to_naive_forecast(spark):
    sales_df = spark.createDataFrame(
        [("us", "A", date(2021, 3, 5), 8), ("us", "B", date(2021, 3, 5), -2)],
        SALES_SCHEMA,
    )
    assert sorted_rows(predict_typical_sales(sales_df, date(2021, 4, 1))) == [
        ("us", "A", pytest.approx(8)),
        ("us", "B", 0),
    ]


def test_expected_demand_recovers_level_and_seasonality(spark):
    rng = np.random.default_rng(4)
    rows = [
        (
            "us",
            f"p{level}",
            month,
            int(rng.poisson(level * (2 if month.month == 7 else 1))),
        )
        for level in range(1, 1501)
        for month in month_range(date(2020, 1, 1), 16)
    ]
    demand_df = forecast_expected_demand(
        spark.createDataFrame(rows, SALES_SCHEMA), month_range(date(2021, 5, 1), 3)
    )
    sku_forecast = sorted_rows(
        explode_demand_series(demand_df).where("sku = 'p1000'"), "month", "demand"
    )
    assert [units for _, units in sku_forecast] == pytest.approx(
        [1000, 1000, 2000], rel=0.08
    )


def test_learned_outlook_subtracts_cumulative_demand_from_pooled_stock(
    spark, rough_dir
):
    outlook_pdf = (
        models.learned_shortage_outlook(spark, rough_dir)
        .where("month IS NOT NULL")
        .toPandas()
    )
    assert (
        outlook_pdf.balance == outlook_pdf.storage_to_send - outlook_pdf.cum_demand
    ).all() and outlook_pdf.cum_demand.max() > 0
    for _, position_pdf in outlook_pdf.sort_values("month").groupby(
        ["ssku", "p_sku", "site"]
    ):
        assert len(position_pdf) == 6 and position_pdf.balance.is_monotonic_decreasing

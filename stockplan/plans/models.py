"""Jobs that train and evaluate sales and demand models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.metrics import mae, rmse, rmspe_log, regression_metrics
from stockplan.models import daily, elasticity, monthly
from stockplan.operators.keyed import attach_group_totals, lookup_join
from stockplan.operators.sales import monthly_sales, recent_mean_baseline
from stockplan.operators.shortage import (
    compute_monthly_balances,
    join_stock_with_demand,
)
from stockplan.operators.stock import compute_pooled_stock
from stockplan.plans.inputs import (
    read_forecast_history,
    read_sales_report,
    read_stock_snapshot,
)
from stockplan.session import make_temp_path, stage
from stockplan.settings import DEFAULT_SETTINGS, Settings, shift_month
from stockplan.sinks.table import Table

GRID_SEARCH_SCHEMA = """
    max_depth int, learning_rate double, train_rows bigint, test_rows bigint, log_rmse double, rmspe double,
    is_best boolean"""


def log_baseline_rmspe(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute the per-country RMSPE of a moving-average baseline over the preceding reported days."""
    predictions_df = recent_mean_baseline(read_sales_report(spark, data_dir), days)
    rmspe_col = rmspe_log(F.col("label"), F.col("predicted"))
    return predictions_df.groupBy("country").agg(
        F.count("*").alias("predictions"), rmspe_col.alias("rmspe")
    )


def boosted_sales_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    boosting: daily.Boosting = daily.Boosting(),
) -> DataFrame:
    """Train gradient-boosted trees on a chronological split and predict the test set with the saved model.

    The ``predictions`` and ``scores`` tables are written alongside the model.
    """
    out_dir = out_dir or make_temp_path(spark, "sales-model")
    train_df, test_df = daily.train_test_split(read_sales_report(spark, data_dir))
    daily.fit(train_df, [boosting])[0].save(f"{out_dir}/model")
    scored_df = daily.SalesModel.load(spark, f"{out_dir}/model").predict(test_df)
    predictions_df = Table(spark, f"{out_dir}/predictions").replace(
        scored_df.select("stat_id", "sales", "predicted")
    )
    Table(spark, f"{out_dir}/scores").replace(
        predictions_df.agg(*_build_metric_columns("predicted"))
    )
    return predictions_df


def sales_model_scorecard(
    spark: SparkSession, data_dir: str, *, boosting: daily.Boosting = daily.Boosting()
) -> DataFrame:
    """Evaluate the boosted model per category and overall against a baseline that predicts the training mean."""
    train_df, test_df = daily.train_test_split(read_sales_report(spark, data_dir))
    [train_mean] = train_df.agg(F.avg("sales")).first()
    if test_df.isEmpty():
        scored_df = test_df.withColumn("predicted", F.lit(0.0))
    else:
        scored_df = daily.fit(train_df, [boosting])[0].predict(test_df)
    actual = F.col("sales")
    baseline = F.lit(train_mean).cast("double")
    metrics_df = scored_df.rollup("category").agg(
        F.when(F.grouping("category") == 1, "all").otherwise("category").alias("scope"),
        F.count("*").alias("test_rows"),
        *regression_metrics(actual, F.col("predicted")),
        mae(actual, baseline).alias("baseline_mae"),
        rmse(actual, baseline).alias("baseline_rmse"),
    )
    # Cap MAE at RMSE: when all errors are equal, floating-point rounding could push it higher.
    return metrics_df.withColumn("mae", F.least("mae", "rmse")).selectExpr(
        "scope", "* EXCEPT (scope)"
    )


def sales_model_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.1, 0.3),
) -> DataFrame:
    """Evaluate every combination of tree depth and learning rate on the test set, and save the best model."""
    out_dir = out_dir or make_temp_path(spark, "sales-model")
    train_df, test_df = daily.train_test_split(read_sales_report(spark, data_dir))
    param_grid = sorted(product(depths, map(float, learning_rates)))
    models = daily.fit(train_df, [daily.Boosting(*params) for params in param_grid])

    scored_df = daily.with_features(test_df, models[0].history)
    for i, model in enumerate(models):
        scored_df = daily.predict_units(model.trees, scored_df, f"predicted_{i}")
    scores = scored_df.agg(
        *(
            F.struct(*_build_metric_columns(f"predicted_{i}"))
            for i in range(len(param_grid))
        )
    ).first()
    if not scores[0].test_rows:
        raise ValueError("There are no sales rows to test on")

    best_index = min(range(len(param_grid)), key=lambda i: scores[i].rmspe)
    models[best_index].save(f"{out_dir}/model")
    train_count = train_df.count()
    rows = [
        (
            *params,
            train_count,
            score.test_rows,
            score.log_rmse,
            score.rmspe,
            i == best_index,
        )
        for i, (params, score) in enumerate(zip(param_grid, scores))
    ]
    return spark.createDataFrame(rows, GRID_SEARCH_SCHEMA)


def sales_feature_importance(
    spark: SparkSession, data_dir: str, *, boosting: daily.Boosting = daily.Boosting()
) -> DataFrame:
    """Rank the boosted model's features by normalized impurity-based importance."""
    train_df, _ = daily.train_test_split(read_sales_report(spark, data_dir))
    importances = (
        daily.fit(train_df, [boosting])[0].trees.featureImportances.toArray().tolist()
    )
    ranked_features = sorted(
        zip(daily.FEATURES, importances), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [(rank, *entry) for rank, entry in enumerate(ranked_features, start=1)]
    return spark.createDataFrame(rows, "place int, feature string, importance double")


def category_sales_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per category to estimate sales elasticity with respect to price and market size."""
    return elasticity.fit_price_elasticity(
        read_sales_report(spark, data_dir), "category"
    )


def monthly_demand_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    month: date | None = None,
) -> DataFrame:
    """Forecast a month's sales from prior months, write the forecast and return it joined with actual sales.

    ``month`` defaults to the last complete month, which makes the run a backtest.
    """
    out_dir = out_dir or make_temp_path(spark, "demand-model")
    month = shift_month(month, 0) if month else shift_month(settings.as_of, -1)
    sales_df = read_sales_report(spark, data_dir)
    predictions_df = monthly.predict_typical_sales(sales_df, month).withColumn(
        "month", F.lit(month)
    )
    forecast_df = Table(spark, f"{out_dir}/learned_forecast").replace(predictions_df)
    actuals_df = monthly_sales(
        sales_df.filter(
            (F.col("sale_date") >= month) & (F.col("sale_date") < shift_month(month, 1))
        )
    )
    return forecast_df.join(actuals_df, ["country", "sku", "month"], "left").selectExpr(
        "country", "sku", "greatest(sales, 0) AS actual", "predicted"
    )


def demand_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest the model against the planners' historical forecasts and write metrics for both per horizon month.

    Each model is trained only on sales before the forecast origin.
    """
    out_dir = out_dir or make_temp_path(spark, "backtest")
    history_df = stage(read_forecast_history(spark, data_dir, settings))
    with_origin_df = attach_group_totals(
        history_df, ["book_id"], F.min("month").alias("origin")
    )
    sales_df = read_sales_report(spark, data_dir).filter(
        F.col("sale_date") < settings.months[0]
    )
    predictions_df = monthly.backtest_forecasts(
        sales_df, with_origin_df.filter(F.col("month") < settings.months[0])
    )
    actuals_df = monthly_sales(sales_df).withColumnRenamed("country", "site")
    joined_df = lookup_join(predictions_df, actuals_df, ["sku", "site", "month"])
    key_cols = "book_id", "sku", "site", "month_no", "origin", "month"
    backtest_df = joined_df.selectExpr(
        *key_cols, "demand AS planned", "greatest(sales, 0) AS actual", "predicted"
    )
    backtest_df = Table(spark, f"{out_dir}/backtest").replace(backtest_df)

    unpivot_expr = "stack(2, 'model', predicted, 'planners', double(planned)) AS (forecaster, units)"
    grouped = backtest_df.selectExpr("month_no", "actual", unpivot_expr).groupBy(
        "month_no", "forecaster"
    )
    Table(spark, f"{out_dir}/backtest_scores").replace(
        grouped.agg(*regression_metrics(F.col("actual"), F.col("units")))
    )
    return backtest_df


def learned_shortage_outlook(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project shortages using a demand model trained on sales history, to cross-check the planners' forecast."""
    demand_df = monthly.forecast_expected_demand(
        read_sales_report(spark, data_dir), settings.months
    )
    pooled_stock_df = compute_pooled_stock(
        read_stock_snapshot(spark, data_dir, settings), settings
    )
    return compute_monthly_balances(join_stock_with_demand(pooled_stock_df, demand_df))


def _build_metric_columns(prediction_col: str) -> list[Column]:
    return [
        F.count("*").alias("test_rows"),
        rmse(F.log1p("sales"), F.log1p(prediction_col)).alias("log_rmse"),
        *regression_metrics(F.col("sales"), F.col(prediction_col)),
    ]

"""Autoregressive forecasts of monthly demand per country and product.

One linear model is shared by all products. Its features are a product's mean sales over several lookback windows
before the target month, so it learns how to weight recent months against older ones. Every month of a product's
history except the first is a training example; if there are no examples, the forecast repeats the last month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.operators.forecast import demand_series
from stockplan.operators.keyed import lookup_join
from stockplan.operators.sales import monthly_sales
from stockplan.session import stage
from stockplan.settings import shift_month

# Moving-average window sizes, in months.
LOOKBACK_MONTHS = (1, 3, 12)

# Prior weight, in average rows, that shrinks the seasonal factor toward 1 for calendar months with little data.
SEASON_PRIOR_ROWS = 100


def predict_typical_sales(sales: DataFrame, month: date) -> DataFrame:
    """Return ``predicted`` units in ``month`` for each country and SKU seen before it, using only earlier rows.

    The model is fitted on ln(1 + units), so it estimates a typical month rather than the mean.
    """
    return _predict_typical_month(monthly_history(sales, month))


def predict_deseasonalized_rates(
    sales: DataFrame, origin: date, typical: bool = False
) -> tuple[DataFrame, dict[int, float]]:
    """Return deseasonalized ``predicted`` monthly units per country and SKU, and each calendar month's factor.

    Cumulative totals need unbiased monthly forecasts, so the model is fitted on raw units unless ``typical`` is set.
    Only rows before ``origin`` are used.
    """
    factors = seasonal_factors(sales.filter(F.col("sale_date") < origin))
    factors_by_lag = F.lit(
        [factors[shift_month(origin, -lag).month] for lag in range(1, 13)]
    )
    deseasonalized = F.transform(
        "past", lambda units, i: units / factors_by_lag[i % 12]
    )
    history = monthly_history(sales, origin).withColumn("past", deseasonalized)
    return (
        _predict_typical_month(history)
        if typical
        else _predict_next_month(stage(history), weighted=True)
    ), factors


def forecast_expected_demand(sales: DataFrame, months: Sequence[date]) -> DataFrame:
    """Forecast a demand series per product and site for ``months``, using sales before the first month."""
    rates, factors = predict_deseasonalized_rates(sales, months[0])
    series = demand_series(
        [*map(F.lit, months)],
        [F.col("predicted") * factors[month.month] for month in months],
    )
    return rates.select("sku", F.col("country").alias("site"), series)


def backtest_forecasts(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted`` units, as of the forecast origin, to each ``(sku, site, origin, month)`` row.

    One model is fitted per origin. Months are evaluated individually rather than summed, so it estimates a typical
    month. A SKU and site with no sales rows before the origin gets a prediction of 0.
    """

    def forecast_as_of(origin: date) -> DataFrame:
        rates, factors = predict_deseasonalized_rates(sales, origin, typical=True)
        by_month = F.array(
            *(F.col("predicted") * factors[month] for month in range(1, 13))
        ).alias("by_month")
        return rates.select(
            "sku",
            F.col("country").alias("site"),
            F.lit(origin).alias("origin"),
            by_month,
        )

    origins = [row.origin for row in targets.select("origin").distinct().collect()]
    if not origins:
        return targets.withColumn("predicted", F.lit(0.0))
    forecasts = reduce(lambda acc, df: acc.union(df), map(forecast_as_of, origins))
    predicted = F.coalesce(F.get("by_month", F.month("month") - 1), F.lit(0.0))
    joined = lookup_join(targets, forecasts, ["sku", "site", "origin"])
    return joined.select(*targets.columns, predicted.alias("predicted"))


def seasonal_factors(sales: DataFrame) -> dict[int, float]:
    """Return each calendar month's mean units per reported row, relative to the overall mean.

    Using per-row means instead of monthly totals avoids mistaking catalog growth for seasonality.
    """
    month_stats = (
        sales.filter("sales >= 0")
        .groupBy(F.month("sale_date"))
        .agg(F.sum("sales"), F.count("*"))
        .collect()
    )
    factors = dict.fromkeys(range(1, 13), 1.0)
    if total_units := sum(units for _, units, _ in month_stats):
        mean = total_units / sum(row_count for *_, row_count in month_stats)
        for month, units, row_count in month_stats:
            factors[month] = (units / mean + SEASON_PRIOR_ROWS) / (
                row_count + SEASON_PRIOR_ROWS
            )
    return factors


def build_training_examples(history: DataFrame) -> DataFrame:
    """Explode ``past`` into examples, each with a month's units as ``label`` and the ``means`` of earlier months."""

    def to_example(lag: Column) -> Column:
        return F.struct(
            _lookback_means(lag).alias("means"),
            F.element_at("past", lag).alias("label"),
        )

    return history.filter("size(past) > 1").select(
        F.inline(F.transform(F.expr("sequence(1, size(past) - 1)"), to_example))
    )


def monthly_history(sales: DataFrame, month: date) -> DataFrame:
    """Collect each country and SKU's monthly units since its first row into a ``past`` array, most recent first."""
    totals = monthly_sales(sales.filter(F.col("sale_date") < month))
    entry = F.struct(
        F.months_between(F.lit(month), "month").cast("int"),
        F.expr("greatest(sales, 0D)"),
    )
    sales_by_lag = totals.groupBy("country", "sku").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_age")
    )
    past_expr = "transform(sequence(1, array_max(map_keys(by_age))), age -> coalesce(by_age[age], 0D)) AS past"
    return sales_by_lag.selectExpr("country", "sku", past_expr)


def _lookback_means(lag: Column) -> Column:
    """Return mean sales over each lookback window as of ``lag`` months ago, excluding months before launch."""
    units = [
        F.coalesce(F.get("past", lag + offset), F.lit(0.0))
        for offset in range(max(LOOKBACK_MONTHS))
    ]
    return F.array(
        *(
            sum(units[:window]) / F.least(F.lit(window), F.size("past") - lag)
            for window in LOOKBACK_MONTHS
        )
    )


def _predict_typical_month(history: DataFrame) -> DataFrame:
    log_history = history.withColumn(
        "past", F.transform("past", lambda units: F.log1p(units))
    )
    return _predict_next_month(stage(log_history), weighted=False).withColumn(
        "predicted", F.expm1("predicted")
    )


def _predict_next_month(history: DataFrame, weighted: bool) -> DataFrame:
    examples = build_training_examples(history)
    if examples.isEmpty():
        return history.selectExpr("country", "sku", "past[0] AS predicted")
    # The variance of a count grows with its mean, so best sellers would dominate an unweighted fit.
    weight = 1 / (1 + F.element_at("means", -1)) if weighted else F.lit(1.0)
    estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
    model = estimator.fit(
        examples.withColumns(
            {"features": array_to_vector(F.col("means")), "weight": weight}
        )
    )
    scored = model.transform(
        history.withColumn("features", array_to_vector(_lookback_means(F.lit(0))))
    )
    return scored.selectExpr("country", "sku", "greatest(prediction, 0) AS predicted")

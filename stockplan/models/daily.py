"""Gradient-boosted trees that predict daily unit sales per product page.

Product codes have too high a cardinality for tree splits. They are target-encoded as the mean training label
of the page, product and market segment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.models.boosting import Boosting, boost
from stockplan.operators.features import split_chronologically
from stockplan.operators.keyed import hashed_lookup_join
from stockplan.session import checkpoint, stage
from stockplan.sinks.table import Table

# Ordered from coarsest to finest. A level with no history falls back to the previous one.
LEVELS = {
    "segment": ("country", "category"),
    "product": ("sku",),
    "page": ("country", "sku", "asin"),
}
HISTORY_KEYS = ("country", "category", "sku", "asin", "fold")

LEVEL_COLUMNS = {
    "_page_level": "coalesce(page.level, product.level, segment.level)",
    "_product_level": "coalesce(product.level, segment.level)",
    "_segment_level": "segment.level",
    "_page_rows": "zeroifnull(page.rows)",
    "_usual_price": "coalesce(page.usual_price, product.usual_price)",
}

FEATURES = {
    "page_level": "_page_level",
    "product_level": "_product_level",
    "segment_level": "_segment_level",
    "page_rows": "_page_rows",
    "price": "price",
    "price_to_usual": "try_divide(price, _usual_price)",
    "market_cap": "market_cap",
    "weekday": "weekday(sale_date)",
    "day_of_month": "day(sale_date)",
    "month": "month(sale_date)",
}

# Valid feature values are never negative, so a tree split can isolate this sentinel.
MISSING = -1.0
FOLDS = 5
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class SalesModel:
    """A fitted tree ensemble and the training aggregates used to look up its features."""

    history: DataFrame
    trees: GBTRegressionModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``predicted`` units column. Missing features and unseen products are supported."""
        return predict_units(
            self.trees, with_features(rows, self.history), "predicted"
        ).drop("features")

    def save(self, path: str) -> None:
        """Save the model and its parameters, overwriting any existing model."""
        Table(self.history.sparkSession, f"{path}/history").replace(self.history)
        self.trees.write().overwrite().save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SalesModel:
        """Load a model written by ``save``."""
        return cls(
            Table(spark, f"{path}/history").read(),
            GBTRegressionModel.load(f"{path}/trees"),
        )


def train_test_split(
    sales: DataFrame, train_fraction: float = 0.7
) -> tuple[DataFrame, DataFrame]:
    """Split chronologically into train and test sets, dropping rows with null or negative units."""
    split_df = split_chronologically(
        sales, "sale_date", "stat_id", train_fraction
    ).filter("sales >= 0")
    return split_df.filter("data_split = 'train'"), split_df.filter(
        "data_split = 'test'"
    )


def fit(
    train: DataFrame, configs: Sequence[Boosting], rows_per_task: int = ROWS_PER_TASK
) -> list[SalesModel]:
    """Fit one model of ln(1 + units) per config on all rows. Features are computed once for all models.

    The same data and arguments produce the same trees on any cluster.
    """
    history = stage(_aggregate_history(train))
    (row_count,) = history.agg(F.sum("rows")).first()
    if not row_count:
        raise ValueError("There are no sales rows to train on")
    examples = _repartition_deterministically(
        _build_training_examples(train, history), math.ceil(row_count / rows_per_task)
    )
    return [SalesModel(history, trees) for trees in boost(examples, row_count, configs)]


def with_features(
    rows: DataFrame, history: DataFrame, out_of_fold: bool = False
) -> DataFrame:
    """Add a ``features`` vector column built from ``FEATURES``.

    Set ``out_of_fold`` for training rows to prevent target leakage: each row is then encoded from the other folds.
    """
    joined = _with_target_encodings(rows, history, _fold_id() if out_of_fold else None)
    return joined.select(
        *rows.columns, array_to_vector(_feature_array()).alias("features")
    )


def predict_units(
    trees: GBTRegressionModel, rows: DataFrame, output_col: str
) -> DataFrame:
    """Score rows that have ``features`` and convert the predictions from log scale back to units."""
    scored = trees.transform(rows, {trees.predictionCol: output_col})
    return scored.withColumn(output_col, F.greatest(F.expm1(output_col), F.lit(0.0)))


def _build_training_examples(train: DataFrame, history: DataFrame) -> DataFrame:
    """Build features and labels. Rows with the same ``HISTORY_KEYS`` share encodings, so they need only one join."""
    encodings = _with_target_encodings(
        history.select(*HISTORY_KEYS), history, F.col("fold")
    )
    joined = hashed_lookup_join(
        train.withColumn("fold", _fold_id()), encodings, HISTORY_KEYS
    )
    return joined.select(
        "stat_id", _feature_array().alias("features"), F.log1p("sales").alias("label")
    )


def _with_target_encodings(
    rows: DataFrame, history: DataFrame, excluded_fold: Column | None
) -> DataFrame:
    """Add the ``LEVEL_COLUMNS``, computed from all history folds except each row's ``excluded_fold``."""
    fold_ids, encoding_idx = (
        ([FOLDS], 0) if excluded_fold is None else (range(FOLDS), excluded_fold)
    )
    joined = rows
    # Join segments last: by then Spark knows their size and broadcasts them, avoiding another shuffle of the rows.
    for name, keys in reversed(LEVELS.items()):
        encodings = history.groupBy(*keys).agg(
            F.array(*map(_target_encoding_agg, fold_ids)).alias(name)
        )
        joined = hashed_lookup_join(joined, encodings, keys).withColumn(
            name, F.col(name)[encoding_idx]
        )
    if excluded_fold is not None:
        joined = joined.withColumn(
            "page",
            F.col("page").withField("rows", F.col("page.rows") * FOLDS / (FOLDS - 1)),
        )
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in LEVEL_COLUMNS.items()}
    ).drop(*LEVELS)


def _target_encoding_agg(excluded_fold: int) -> Column:
    """Aggregate a history group's sales statistics over all other folds. The fields are null if there are none."""
    fold_filter = f"FILTER (WHERE fold != {excluded_fold})"
    return F.expr(
        f"""struct(sum(label_sum) {fold_filter} / sum(rows) {fold_filter} AS level, sum(rows) {fold_filter} AS rows,
                   exp(try_divide(sum(log_price_sum) {fold_filter}, sum(priced_rows) {fold_filter})) AS usual_price)"""
    )


def _feature_array() -> Column:
    # Cast to single precision to drop the low-order digits, which depend on the merge order of partial sums.
    exprs = [
        f"if(abs(float({expr})) < float('Infinity'), float({expr}), {MISSING}F)"
        for expr in FEATURES.values()
    ]
    return F.array(*map(F.expr, exprs))


def _repartition_deterministically(
    examples: DataFrame, num_partitions: int
) -> DataFrame:
    """Fix the partitioning and row order for reproducible training, since split points are sampled per partition."""
    return checkpoint(
        examples.repartition(num_partitions, "stat_id").sortWithinPartitions("stat_id")
    )


def _fold_id() -> Column:
    return F.pmod(F.hash("stat_id"), F.lit(FOLDS))


def _aggregate_history(train: DataFrame) -> DataFrame:
    with_fold = train.withColumn("fold", _fold_id())
    log_price = F.ln("price")
    return with_fold.groupBy(*HISTORY_KEYS).agg(
        F.count("*").alias("rows"),
        F.sum(F.log1p("sales")).alias("label_sum"),
        F.count(log_price).alias("priced_rows"),
        F.sum(log_price).alias("log_price_sum"),
    )

"""Single-pass statistics built on fixed-size aggregates that can be merged across tasks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.operators.keyed import drop_missing

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# Number of groups used to pre-aggregate frequent-item sketches before the final merge.
MERGE_GROUPS = 256


def pearson(x: Column, y: Column) -> Column:
    """Return an aggregate for Pearson's r, or null if either column is constant. Both must be null in the same rows."""
    # Floating-point error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    )


def compute_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, using rows where both values are present.

    The correlation is null if either column is constant. ``place`` ranks the first column of each pair by
    its correlation with ``target``.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, double(`{x}`), double(`{y}`)"
        for pair_id, (x, y) in enumerate(pairs)
    )
    pair_stats = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .transform(drop_missing, "x", "y")
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            pearson(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
    cells = sorted(
        {
            (pair_id, *ordered_pair)
            for pair_id, pair in enumerate(pairs)
            for ordered_pair in (pair, pair[::-1])
        }
    )
    matrix = df.sparkSession.sql(
        f"VALUES {', '.join(map(repr, cells))} AS cells(pair, feature, other_feature)"
    )

    target_corr = F.max(F.when(F.col("other_feature") == target, F.col("correlation")))
    rank_window = Window.orderBy(
        F.col("feature") != target, F.desc_nulls_last("to_target"), "feature"
    )
    return (
        matrix.join(pair_stats, "pair", "left")
        .withColumn("to_target", target_corr.over(Window.partitionBy("feature")))
        .select(
            "feature",
            "other_feature",
            F.zeroifnull("pair_count").alias("pair_count"),
            "correlation",
            F.dense_rank().over(rank_window).alias("place"),
        )
    )


def approx_distinct_cube(
    df: DataFrame, dimensions: Sequence[str], item: str, measure: str
) -> DataFrame:
    """Compute a distinct count ``estimate`` for ``item`` and the exact sum of ``measure`` over a cube of ``dimensions``.

    HyperLogLog sketches are built once at the finest grain, then unioned to produce the subtotals.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(item), DISTINCT_PRECISION)
    sketches = (
        drop_missing(df, item)
        .groupBy(*dimensions)
        .agg(sketch.alias("sketch"), F.sum(measure).alias(measure))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube(*dimensions).agg(
        estimate.alias("estimate"), F.sum(measure).alias(measure)
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each key's exact ``count`` and named quantiles, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    grouped = df.groupBy(*keys).agg(
        F.count(value_col).alias("count"), estimates.alias("estimates")
    )
    return grouped.select(
        *keys,
        "count",
        *(
            F.get("estimates", index).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def find_frequent_items(df: DataFrame, item: str, min_support: float) -> DataFrame:
    """Find items in at least a ``min_support`` fraction of rows, with a count ``estimate`` and ``total`` row count.

    The frequency error is at most ``min_support / 4``, so no item below ``min_support / 2`` is reported. Only
    sketches are shuffled, never the input rows.
    """
    max_items_tracked = math.ceil(16 / min_support)
    sketches = (
        drop_missing(df, item)
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(`{item}`, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Group by a constant so that empty input yields no rows; a global aggregation would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})) AS (`{item}`, estimate)"
    return sketches.selectExpr(top_k_expr, "total").filter(
        F.col("estimate") >= 0.75 * min_support * F.col("total")
    )

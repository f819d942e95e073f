"""Jobs that prepare and validate features for sales models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.functions.dates import calendar_features
from stockplan.operators import features
from stockplan.operators.keyed import drop_missing
from stockplan.operators.validation import Bounds, update_features
from stockplan.plans.inputs import read_sales_report
from stockplan.session import make_temp_path
from stockplan.sinks.table import Table
from stockplan.sources.tables import read_table

FEATURE_BOUNDS = {
    "acos": Bounds(float, 0, 1),
    "ads_cpc": Bounds(float, 0, 20),
    "price": Bounds(float, 0.01, 1000),
    "units_ordered": Bounds(int, 0, 100_000),
}


def ordered_split(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.7
) -> DataFrame:
    """Number all sales rows chronologically and label the first ``fraction`` as train and the rest as test."""
    sales_df = read_table(spark, data_dir, "product_stats").select(
        "stat_id", "purchase_date"
    )
    return features.split_by_row_number(
        sales_df, ["purchase_date", "stat_id"], fraction
    )


def prepare_training_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    category: str = "led strip lights",
    fraction: float = 0.7,
    drop: Sequence[str] = ("sale_date", "ads_cpc", "acos"),
) -> DataFrame:
    """Write one category's train and test sets, with calendar features and a shared schema.

    The history is split before filtering by category, so all categories share the same cutoff.
    """
    out_dir = out_dir or make_temp_path(spark, "training")
    split_df = features.split_chronologically(
        read_sales_report(spark, data_dir), "sale_date", "stat_id", fraction
    )
    columns = [
        "country",
        "sku",
        "asin",
        "sale_date",
        "sales",
        "price",
        "market_cap",
        "ads_cpc",
        "acos",
    ]
    category_df = split_df.filter(F.col("category") == category).select(
        "stat_id", "data_split", *columns
    )
    features_df = category_df.withColumns(calendar_features("sale_date")).drop(*drop)
    return Table(
        spark, f"{out_dir}/training_frame", partition_by=["data_split"], rebalance=False
    ).replace(features_df)


def feature_range_check(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    bounds: Mapping[str, Bounds] = FEATURE_BOUNDS,
    updates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate each sales row's features against their bounds and quarantine the invalid rows.

    ``updates`` maps features to SQL expressions that correct them before validation.
    """
    out_dir = out_dir or make_temp_path(spark, "feature-check")
    update_exprs = {
        name: F.expr(expression) for name, expression in (updates or {}).items()
    }
    validated_df = update_features(
        read_table(spark, data_dir, "product_stats"), update_exprs, bounds
    )
    invalid_df = drop_missing(validated_df, "errors").select(
        "stat_id", *bounds, "errors"
    )
    Table(spark, f"{out_dir}/out_of_bounds").replace(invalid_df)
    return validated_df.selectExpr("stat_id", "errors IS NULL AS is_valid", "errors")


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    countries: Sequence[str] = ("us", "gb", "de", "jp", "ca"),
    numbers: Sequence[str] = ("price", "market_cap", "sale_month", "sale_day"),
    strict: bool = False,
) -> DataFrame:
    """Build a fixed-layout feature vector per sales row, setting ``error`` for rows that cannot be encoded."""
    sales_df = read_sales_report(spark, data_dir).withColumns(
        calendar_features("sale_date")
    )
    encoded_df = features.assemble_feature_vectors(
        sales_df, {"country": countries}, numbers, strict
    )
    return encoded_df.select("stat_id", "features", "error")

"""Tests for physical plans: pushdown, shuffles and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from stockplan.models import daily
from stockplan.operators.keyed import (
    attach_group_totals,
    hashed_lookup_join,
    is_in_skewed_partition,
)
from stockplan.operators.sales import recent_mean_baseline, rolling_month_sales
from stockplan.operators.sequence import asof_join
from stockplan.operators.stock import compute_pooled_stock
from stockplan.plans import audits, forecast, ordering, prices, sales, shortage, stock
from stockplan.plans.inputs import read_forecast_history, read_sales_report
from stockplan.settings import DEFAULT_SETTINGS
from tests.support import executed_plan, sorted_rows


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling automatic broadcast joins and lowering AQE partition size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )


@pytest.fixture
def skewed_lines(spark):
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS ssku",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS p_sku",
        "'美国仓' AS sto_name",
        "1D AS stockup",
        "0D AS oversea_storage",
    )


@pytest.fixture
def even_sales(spark):
    """Return uniform sales for 1,000 SKUs, each selling one unit per day for ten days."""
    return spark.range(0, 10_000, numPartitions=4).selectExpr(
        "'us' AS country",
        "string(id div 10) AS sku",
        "DATE '2021-05-01' + int(id % 10) AS sale_date",
        "1L AS sales",
    )


@pytest.fixture
def skewed_sales(even_sales):
    """Return `even_sales` plus one hot SKU with 1,000 rows per day."""
    return even_sales.union(even_sales.withColumn("sku", F.lit("hot")))


def test_attach_group_totals_uses_skew_join(as_if_large, skewed_lines):
    assert "skew=true" in executed_plan(
        attach_group_totals(skewed_lines, ["p_sku"], F.count("*"))
    )


def test_pooled_stock_uses_skew_join(as_if_large, skewed_lines):
    pooled_df = compute_pooled_stock(skewed_lines, DEFAULT_SETTINGS)
    assert "skew=true" in executed_plan(pooled_df)
    assert (
        pooled_df.filter("p_sku = 'hot' AND storage_to_send = 30000").count() == 30_000
    )


@pytest.mark.parametrize(
    "job",
    [
        shortage.first_shortage_month,
        shortage.shortage_changes,
        shortage.plan_coverage_gaps,
        ordering.ordering_plan_period_share,
        ordering.sku_net_demand,
        stock.domestic_counted_once,
        stock.stock_movements,
        forecast.forecast_rmspe,
        prices.repair_zero_prices,
    ],
    ids=lambda job: job.__name__,
)
def test_planning_jobs_avoid_unscalable_plan_nodes(spark, as_if_large, small_dir, job):
    plan = executed_plan(job(spark, small_dir))
    assert not [
        node
        for node in ("Python", "Arrow", "Broadcast", "SinglePartition", "Cartesian")
        if node in plan
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = executed_plan(sales.trailing_month_sales(spark, small_dir))
    assert (
        "LessThan(purchase_date,2021-05-18), GreaterThan(purchase_date,2021-04-20)"
        in plan
    )
    assert (
        "ReadSchema: struct<country:string,sku:string,purchase_date:date,units_ordered:bigint>"
        in plan
    )
    assert "EqualTo(price,0.0)" in executed_plan(
        audits.top_zero_price_days(spark, small_dir)
    )
    assert "EqualTo(snapshot_date,2021-05-20)" in executed_plan(
        stock.domestic_stock(spark, small_dir)
    )


def test_cumulative_demand_uses_one_shuffle(spark, small_dir):
    plan = executed_plan(forecast.cumulative_demand(spark, small_dir))
    assert plan.count("Exchange ") == 1 and "Window" not in plan


def test_forecast_revisions_add_one_shuffle_and_one_sort(spark, as_if_large, small_dir):
    input_plan = executed_plan(
        read_forecast_history(spark, small_dir, DEFAULT_SETTINGS)
    )
    plan = executed_plan(forecast.forecast_revisions(spark, small_dir))
    added_nodes = {
        node: plan.count(node) - input_plan.count(node)
        for node in ("Exchange ", "Sort [", "Aggregate")
    }
    assert added_nodes == {"Exchange ": 1, "Sort [": 1, "Aggregate": 0}


def test_rolling_sales_use_one_shuffle_and_one_sort(even_sales):
    plan = executed_plan(rolling_month_sales(even_sales))
    assert (
        plan.count("Exchange ") == 1
        and plan.count("Sort [") == 1
        and "Aggregate" not in plan
    )


def test_only_hot_key_partition_is_flagged_as_skewed(as_if_large, skewed_sales):
    is_skewed = is_in_skewed_partition(skewed_sales, ["sku"], ["sku", "sale_date"])
    repartitioned_df = skewed_sales.repartition(32, "sku").withColumn(
        "partition", F.spark_partition_id()
    )
    partition_stats_df = repartitioned_df.groupBy("partition").agg(
        F.bool_or(F.col("sku") == "hot"), F.avg(is_skewed.cast("int"))
    )
    assert sorted_rows(partition_stats_df.drop("partition")) == [(False, 0)] * 31 + [
        (True, 1)
    ]


def test_rolling_sales_preaggregate_hot_key(skewed_sales):
    rolling_df = rolling_month_sales(skewed_sales)
    assert "partial_sum" in executed_plan(rolling_df).rpartition("Exchange ")[2]
    assert sorted_rows(rolling_df.filter("sku = 'hot'"), "sales", "month_sales") == [
        (1000, 1000 * n) for n in range(1, 11)
    ]
    assert rolling_df.count() == 10_010


def test_baseline_uses_one_shuffle_and_one_sort(even_sales):
    plan = executed_plan(recent_mean_baseline(even_sales))
    assert (
        plan.count("Exchange ") == 1
        and plan.count("Sort [") == 1
        and "Aggregate" not in plan
    )


def test_baseline_preaggregates_hot_key(skewed_sales):
    baseline_df = recent_mean_baseline(skewed_sales)
    assert "partial_sum" in executed_plan(baseline_df).rpartition("Exchange ")[2]
    assert (
        sorted_rows(baseline_df.filter("sku = 'hot'").select(F.expm1("predicted")))
        == [(pytest.approx(1000),)] * 9
    )


def test_shortage_projection_scans_each_input_once(spark, as_if_large, small_dir):
    plan = executed_plan(shortage.first_shortage_month(spark, small_dir))
    assert plan.count("FileScan") == 2 and plan.count("- Exchange ") <= 7


def test_asof_join_does_not_reshuffle_sorted_timeline(spark, as_if_large):
    df = spark.range(1000).selectExpr("id % 3 AS key", "id AS time")
    candidates_df = df.selectExpr("*", "time AS found").filter("time % 7 = 0")
    plan = executed_plan(asof_join(df, candidates_df, ["key"], ["time"]))
    assert "Exchange hashpartitioning" not in plan.partition("BroadcastExchange")[0]


def test_hashed_lookup_uses_skew_join_and_sorts_only_by_hash(as_if_large, skewed_lines):
    plan = executed_plan(
        hashed_lookup_join(
            skewed_lines, skewed_lines.groupBy("p_sku").count(), ["p_sku"]
        )
    )
    assert "skew=true" in plan and plan.count(" ASC ") == 2


def test_hashed_lookup_handles_hash_collisions(spark, as_if_large):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), (None, None), (None, None)],
        "sku string, asin string",
    )
    lookup_df = spark.createDataFrame(
        [("a", None, 1), (None, None, 2)], "sku string, asin string, found int"
    )
    assert df.select(F.xxhash64("sku", "asin")).distinct().count() == 2
    joined_df = hashed_lookup_join(df, lookup_df, ["sku", "asin"])
    assert sorted_rows(joined_df) == [
        (None, None, 2),
        (None, None, 2),
        (None, "a", None),
        ("a", None, 1),
    ]


def test_feature_computation_shuffles_training_rows_once(
    spark, as_if_large, configure, small_dir, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": False})
    plans, original_checkpoint = [], daily.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return original_checkpoint(df)

    monkeypatch.setattr(daily, "checkpoint", capture_plan_and_checkpoint)
    daily.fit(
        read_sales_report(spark, small_dir).filter("sales >= 0"),
        [daily.Boosting(max_depth=1, trees=1)],
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans[0])
    # The second shuffle puts the final training examples in a deterministic order.
    assert sum("stat_id" in columns for columns in shuffle_inputs) == 2
    assert "Generate" not in plans[0]

"""Tests for gradient-boosted trees: parity with MLlib and the number of passes over the data."""

import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from stockplan.models import boosting, daily
from stockplan.models.boosting import Boosting, boost
from stockplan.session import checkpoint


def make_noisy_examples(spark, num_rows, num_partitions):
    rng = np.random.default_rng(num_rows)
    features = np.column_stack(
        [
            rng.normal(size=num_rows),
            rng.integers(-1, 6, num_rows),
            np.ones(num_rows),
            rng.random(num_rows),
        ]
    )
    labels = (
        np.sin(features[:, 0])
        + features[:, 1] * features[:, 3]
        + rng.normal(size=num_rows)
    )
    table = pa.table({"features": list(features.astype(np.float32)), "label": labels})
    return checkpoint(spark.createDataFrame(table).repartition(num_partitions))


def spark_jobs_for_fit(spark, candidates, **options):
    """Fit a model on 600 sales rows and return the IDs of the Spark jobs it triggers."""
    sales = spark.range(600).selectExpr(
        "id AS stat_id",
        *(
            f"string(id % 20) AS {key}"
            for key in ("country", "category", "sku", "asin")
        ),
        "date_add(DATE '2021-01-01', int(id)) AS sale_date",
        "double(id % 13) AS price",
        "double(id % 17) AS market_cap",
        "id % 20 + id % 13 AS sales",
    )
    tag, sc = uuid.uuid4().hex, spark.sparkContext
    sc.addJobTag(tag)
    try:
        daily.fit(sales, candidates, **options)
    finally:
        sc.removeJobTag(tag)
    return list(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


@pytest.mark.parametrize(("rows", "partitions"), [(1, 2), (300, 1), (30_000, 5)])
def test_trees_match_mllib(spark, monkeypatch, rows, partitions):
    for name, value in {
        "FEW_TASKS": 4,
        "SUMS_PER_MERGE": 2,
        "CHECKPOINT_TREES": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    examples = make_noisy_examples(spark, rows, partitions)
    candidates = [Boosting(5, 0.3, 3), Boosting(1, 0.1, 2)]
    vectors = examples.withColumn("features", array_to_vector(examples.features))
    for model, params in zip(
        boost(examples, rows, candidates), candidates, strict=True
    ):
        estimator = GBTRegressor(
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            maxIter=params.trees,
        )
        expected = estimator.setParams(
            minInstancesPerNode=10, seed=7, predictionCol="expected"
        ).fit(vectors)
        predictions = expected.transform(model.transform(vectors))
        assert (
            predictions.selectExpr("max(abs(prediction - expected))").first()[0] < 1e-9
        )
        assert model.featureImportances.toArray() == pytest.approx(
            expected.featureImportances.toArray()
        )
        assert (
            Boosting(model.getMaxDepth(), model.getStepSize(), model.getMaxIter())
            == params
        )


def test_rejects_invalid_hyperparameters(spark):
    with pytest.raises(ValueError, match="learning rate"):
        boost(make_noisy_examples(spark, 1, 1), 1, [Boosting(learning_rate=0)])


def test_candidates_share_training_passes(spark):
    base_params = Boosting(3, 0.1, 10)
    extra_params = Boosting(3, 0.3, 10)
    assert (
        len(spark_jobs_for_fit(spark, [base_params, extra_params]))
        - len(spark_jobs_for_fit(spark, [base_params]))
        < extra_params.max_depth * extra_params.trees
    )


def test_training_passes_do_not_launch_a_task_per_small_partition(spark):
    tracker = spark.sparkContext.statusTracker()
    params = Boosting(3, 0.2, 4)
    stage_ids = {
        stage_id
        for job_id in spark_jobs_for_fit(spark, [params], rows_per_task=10)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts = [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]
    assert 0 < sum(count >= 60 for count in task_counts) < params.trees

import numpy as np
import pytest

from stockplan.llm.kd_tree import KdTree
from stockplan.llm.vector_search import top_k

SCORE_FUNCTIONS = {
    "inner_product": lambda a, b: sum(x * y for x, y in zip(a, b)),
    "euclidean": lambda a, b: -squared_distance(a, b),
}


def squared_distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def brute_force_top_k(vectors, queries, k, metric):
    for query_id, query in queries:
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


def search(
    spark, vectors, queries, k, metric="inner_product", kind="bigint", **options
):
    input_dfs = (
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>")
        for rows in (vectors, queries)
    )
    input_dfs = (
        df.selectExpr("*", "'x' AS score", "'x' AS shard", "'x' AS query_id")
        for df in input_dfs
    )
    return sorted(
        map(tuple, top_k(*input_dfs, k, metric, skip_own_id=True, **options).collect())
    )


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_sharded_search_matches_brute_force_with_ties(spark, metric):
    points = (
        np.random.default_rng(0).integers(-4, 5, (400, 4)).tolist()
        + [[4, 4, 4, 4]] * 200
    )
    vectors = list(enumerate(points))
    actual = search(
        spark,
        vectors,
        vectors[::7],
        5,
        metric,
        shard_rows=100,
        block_rows=10,
        leaf_size=8,
    )
    assert actual == sorted(brute_force_top_k(vectors, vectors[::7], 5, metric))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [2.0, -1.0]),
        (4, [2.0, -1.0]),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan"), 1.0]),
        (8, [float("inf"), 1.0]),
    ]
    actual = search(
        spark,
        valid_rows + invalid_rows,
        valid_rows + invalid_rows,
        9,
        kind="double",
        shard_rows=2,
    )
    assert actual == sorted(
        brute_force_top_k(valid_rows, valid_rows[:-1], 9, "inner_product")
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    assert search(spark, vectors, vectors, 1) == sorted(
        brute_force_top_k(vectors, vectors, 1, "inner_product")
    )


def test_empty_tables(spark):
    assert search(spark, [], [(1, [1])], 3) == search(spark, [(1, [1])], [], 3) == []


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_bounding_boxes_and_initial_score_bound_prune_search(metric):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 3))
    queries = rng.normal(size=(40, 3))
    cold_tree, warm_tree = (
        KdTree(np.arange(len(vectors)), vectors, metric, leaf_size=16) for _ in range(2)
    )
    neighbors = cold_tree.search(queries, 5, np.full(len(queries), -np.inf))
    assert (
        neighbors.ids == np.argsort(-cold_tree.metric.scores(queries, vectors))[:, :5]
    ).all()
    warm_tree.search(queries, 5, neighbors.scores[:, 0])
    assert warm_tree.scored < cold_tree.scored < 0.05 * len(vectors) * len(queries)

from collections import Counter, defaultdict

import pytest

from stockplan.llm.mixing import (
    round_robin_weights,
    mix_sources,
    plan_mix,
    source_targets,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
    split_words,
)

SOURCES = ["web"] * 12 + ["Books", "code", "code", "é", None]
ROWS = [
    (i, generate_text(i, 1 + i % 40), SOURCES[i % len(SOURCES)]) for i in range(850)
]
EDGE_CASE_ROWS = [
    (doc_id, text, "odd") for doc_id, text in make_edge_case_documents()
] + [(1, "", "wordless")]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    weights = dict(
        round_robin_weights(make_documents_df(spark, ROWS), [5, 2, 1]).collect()
    )
    assert weights == {"Books": 5, "code": 2, "web": 1, "é": 5, None: 2}


def test_redistributes_excess_from_capped_sources(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        ("c", 890, 1.0),
        ("d", 0, 4.0),
        ("e", 0, None),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    # "a" and "d" are capped immediately; "b" reaches its cap only after their excess is redistributed.
    targets = dict(
        source_targets(sources_df, 1.0, 3).select("source", "target").collect()
    )
    assert targets == pytest.approx({"a": 30, "b": 300, "c": 670, "d": 0, "e": 0})
    assert (
        sum(row.target for row in source_targets(sources_df, 10.0, 3).collect()) == 3000
    )


def test_sources_are_within_one_document_of_target_regardless_of_partitioning(
    spark, many_blocks
):
    docs_df = make_documents_df(spark, ROWS)
    weights_df = round_robin_weights(docs_df, [5, 2, 1])
    plan = plan_mix(docs_df, weights_df).collect()
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        assert abs(sum(row.taken for row in rows) - rows[0].target) < 40
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
            for row in rows
        )
    assert sum(rows[0].target for rows in rows_by_source.values()) == pytest.approx(
        sum(row.size for row in plan)
    )
    assert sort_null_safe(
        plan_mix(make_documents_df(spark, ROWS[::-1]).coalesce(1), weights_df).collect()
    ) == sort_null_safe(plan)
    assert sort_null_safe(
        plan_mix(docs_df, weights_df, seed=1).collect()
    ) != sort_null_safe(plan)


def test_mix_replicates_full_rows_according_to_plan(spark):
    docs_df = make_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    weights_df = spark.createDataFrame(
        [("odd", 9), ("web", 1), (None, 1), ("wordless", 5)],
        "source string, weight int",
    )
    plan = plan_mix(docs_df, weights_df, share=2).collect()
    expected_sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS + EDGE_CASE_ROWS
    ]
    assert sort_null_safe((row.doc_id, row.size) for row in plan) == sort_null_safe(
        expected_sizes
    )
    mixed_df = mix_sources(docs_df, weights_df, share=2)
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_counts = Counter(map(tuple, mixed_df.select("doc_id", "source").collect()))
    assert sampled_counts == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert {source for _, source in sampled_counts} == {"odd", "web", None}


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_mix(docs_df, round_robin_weights(docs_df, [1])).isEmpty()

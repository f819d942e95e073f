import hashlib
import re
from collections import defaultdict

import pytest

from stockplan.llm.exact_dedup import (
    drop_exact_duplicates,
    duplicate_groups,
    frequent_digests,
    text_digest,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_null_safe,
    min_id,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
)

ROWS = [
    *((i, "the same\n old" + " " * (1 + i % 3) + "text") for i in range(300, 0, -1)),
    *((1000 + i, generate_text(i % 500, 9)) for i in range(600)),
    (2000, "the same old text "),
    (2001, "The same old text"),
    *make_edge_case_documents(),
]


def digest(text):
    return hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()


def compute_expected_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[digest(text)].append(doc_id)
    for key, ids in groups.items():
        keep_id = min_id(ids)
        yield from (
            (doc_id, keep_id, len(ids), i == ids.index(keep_id), key)
            for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [32, 4096])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(
    spark, many_blocks, counters
):
    groups_df = duplicate_groups(make_documents_df(spark, ROWS), counters)
    assert sort_null_safe(groups_df.collect()) == sort_null_safe(
        compute_expected_groups()
    )
    assert not uses_python_udf(groups_df)


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, counters=32)
    assert deduped_df.dtypes == docs_df.dtypes and not uses_python_udf(deduped_df)
    expected = [
        (doc_id, key)
        for doc_id, _, _, is_kept, key in compute_expected_groups()
        if is_kept
    ]
    assert sort_null_safe(
        (row.doc_id, digest(row.text)) for row in deduped_df.collect()
    ) == sort_null_safe(expected)


def test_finds_heavy_hitter_with_few_counters(spark):
    heavy_hitters = [
        row.text_sha256
        for row in frequent_digests(
            make_documents_df(spark, ROWS).select(text_digest()), 32
        ).collect()
    ]
    assert digest("the same old text") in heavy_hitters and len(heavy_hitters) <= 32


def test_empty_table(spark):
    assert duplicate_groups(make_documents_df(spark, [])).isEmpty()

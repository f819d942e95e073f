import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockplan.llm.arrays import counts_to_offsets
from stockplan.llm.hyperminhash import (
    band_keys,
    may_reach_threshold,
    estimate_jaccard,
    build_shingle_sets,
    build_sketches,
)
from stockplan.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    replace_words,
    make_documents_df,
    sort_null_safe,
    min_id,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def word_shingles(text, size):
    words = split_words(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }
        if words
        else set()
    )


def brute_force_near_dedup(rows, size):
    shingle_sets, labels = [word_shingles(text, size) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for label in set(labels):
        members = [i for i in range(len(rows)) if labels[i] == label]
        ids = [rows[i][0] for i in members]
        representative = members[ids.index(min_id(ids))]
        yield from (
            (rows[i][0], len(shingle_sets[i]), min_id(ids), i == representative)
            for i in members
        )


def edge_case_documents():
    rng = random.Random(0)
    base = generate_text(10, 120)
    # These share many LSH buckets but few pairs reach the threshold, so comparing against one pivot is not enough.
    colliding = [
        replace_words(base, rng.sample(range(4, 116, 8), 4), "x") for _ in range(40)
    ]
    chain = [
        " ".join(f"w{word}" for word in range(start, start + 103))
        for start in range(0, 90, 10)
    ]
    near_duplicates = [
        replace_words(generate_text(11, 200), [position], "y") for position in range(60)
    ] + [generate_text(11, 200).upper()] * 3
    at_threshold = [
        "a b c d e f g",
        "A  b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "one two",
        "One two",
        "one",
    ]
    return [
        *enumerate(colliding + chain + near_duplicates + at_threshold),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("block_nodes", [3, 512])
def test_connected_components_match_brute_force(spark, block_nodes):
    rows = edge_case_documents()
    groups = near_duplicate_groups(
        make_documents_df(spark, rows), words=4, block_nodes=block_nodes
    ).drop("key")
    assert sort_null_safe(groups.collect()) == sort_null_safe(
        brute_force_near_dedup(rows, 4)
    )


def test_keeps_one_full_row_per_group(spark):
    rows = edge_case_documents()
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sort_null_safe(deduplicated.select("doc_id").collect()) == sort_null_safe(
        row[:1] for row in brute_force_near_dedup(rows, 5) if row[3]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("union", [5, 20, 100, 1000])
def test_candidate_filters_have_no_false_negatives_at_threshold(union):
    word_lists = [[f"{pair}.{word}" for word in range(union)] for pair in range(1000)]
    text_arrays = [
        pa.array(" ".join(words[:size]) for words in word_lists)
        for size in (union, union * 4 // 5)
    ]
    left, right = (
        build_sketches(*build_shingle_sets(texts, 1)) for texts in text_arrays
    )
    assert (band_keys(left, 0.8) == band_keys(right, 0.8)).any(axis=1).all()
    assert may_reach_threshold(left, right, union, union * 4 // 5, 0.8).all()
    assert not may_reach_threshold(
        left, np.roll(right, 1, axis=0), union, union * 4 // 5, 0.8
    ).any()


def test_jaccard_estimate_corrects_for_random_collisions():
    num_sets, size = 300, 3000
    hashes = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (num_sets, size), np.uint64)
    ).ravel()
    registers = build_sketches(hashes, counts_to_offsets(np.full(num_sets, size)))
    left, right = (registers[rows] for rows in np.triu_indices(num_sets, 1))
    assert (
        abs(estimate_jaccard(left, right, size, size)[0].mean())
        < 0.15 * (left == right).mean()
    )

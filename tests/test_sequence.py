"""Tests for row numbering, train/test splits and as-of joins across block boundaries, checked against plain Python."""

import random
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stockplan.operators.features import split_by_row_number, split_chronologically
from stockplan.operators.sequence import (
    BLOCK_COLUMN,
    asof_join,
    number_rows,
    running_total,
    sort_into_blocks,
)
from tests.support import sorted_rows

pytestmark = pytest.mark.usefixtures("many_blocks")


def test_rows_are_numbered_without_gaps(spark):
    values = random.Random(1).choices([*range(50), *[7] * 25], k=400)
    numbered_df = number_rows(
        spark.createDataFrame([(v,) for v in values], "value int"),
        [F.desc("value")],
        "number",
    )
    assert sorted_rows(numbered_df, "number", "value") == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_running_total_carries_across_blocks(spark):
    values = random.Random(2).choices([None, *range(-3, 9)], k=300)
    totals_df = running_total(
        spark.createDataFrame(enumerate(values), "id int, value int"),
        ["id"],
        "value",
        "sum",
    )
    assert sorted_rows(totals_df, "id", "sum") == list(
        enumerate(accumulate(value or 0 for value in values))
    )


def test_duplicate_rows_are_distributed_across_blocks(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=16).select(
        F.lit("same").alias("value")
    )
    block_sizes = sorted_rows(
        sort_into_blocks(duplicates_df, ["value"]).groupBy(BLOCK_COLUMN).count(),
        "count",
    )
    assert max(block_sizes) <= (2000,)


@pytest.mark.parametrize(
    ("size", "fraction", "train"),
    [(10, 0.7, 7), (90, 0.7, 62), (1, 0.7, 0), (12, 1, 12)],
)
def test_chronological_and_row_number_splits_match(spark, size, fraction, train):
    rng = random.Random(size)
    rows = [
        (date(2021, 1, 1) + timedelta(rng.randrange(3)), row_id)
        for row_id in rng.sample(range(-99, 99), size)
    ]
    expected = [
        (*row, "train" if index < train else "test")
        for index, row in enumerate(sorted(rows))
    ]
    df = spark.createDataFrame(rows, "day date, id long")
    assert sorted_rows(split_chronologically(df, "day", "id", fraction)) == expected
    assert (
        sorted_rows(split_by_row_number(df, ["day", "id"], fraction).drop("row_no"))
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("candidate_count", [0, 4, 200])
def test_asof_join_finds_nearest_candidate(spark, forward, candidate_count):
    rng = random.Random(candidate_count)

    def generate_rows(count):
        keys = ["hot"] * 6 + ["a", "z", None]
        times = [*range(40), None]
        return [
            (rng.choice(keys), rng.choice(times), row_id) for row_id in range(count)
        ]

    rows = generate_rows(300)
    candidates = generate_rows(candidate_count)

    def find_nearest_id(key, time):
        if key is None or time is None:
            return None
        matches = [
            (candidate_time, row_id)
            for candidate_key, candidate_time, row_id in candidates
            if candidate_key == key and candidate_time is not None
        ]
        if forward:
            return min(
                (entry for entry in matches if entry[0] >= time), default=(None, None)
            )[1]
        return max(
            (entry for entry in matches if entry[0] <= time), default=(None, None)
        )[1]

    joined_df = asof_join(
        spark.createDataFrame(rows, "key string, time int, id int"),
        spark.createDataFrame(candidates, "key string, time int, found int"),
        ["key"],
        ["time"],
        forward=forward,
        tie_breakers=["found"],
    )
    assert sorted_rows(joined_df, "id", "found") == [
        (row_id, find_nearest_id(key, time)) for key, time, row_id in rows
    ]

"""Round-trip tests for table, report and database sinks, including write failures."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal
from urllib.parse import urlsplit

import pytest
from stockplan.sinks.column_types import (
    cast_for_sink,
    check_type_limits,
    resolve_column_types,
)
from stockplan.sinks.reports import write_report
from stockplan.sinks.table import Table
from stockplan.task_files import to_arrow_uri
from tests.support import sorted_rows

SCHEMA = "part int, key string, version int"


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(spark, f"{tmp_path}/table", SCHEMA, ["part"])
    partitioned_table.replace(
        spark.createDataFrame([(1, "a", 1), (1, None, 1), (2, "b", 5)], SCHEMA)
    )
    return partitioned_table


def make_failing_df(spark):
    version_expr = "if(id = 99, raise_error('disk full'), 1) AS version"
    return spark.range(0, 100, numPartitions=4).selectExpr(
        "1 AS part", "string(id) AS key", version_expr
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = sorted_rows(table.read())
    with pytest.raises(Exception, match="disk full"):
        table.replace(make_failing_df(spark))
    assert sorted_rows(Table(spark, table.path).read()) == original_rows


def test_replace_with_empty_df_clears_table_but_preserves_earlier_snapshot(
    spark, table
):
    snapshot_df = table.read()
    assert table.replace(snapshot_df.limit(0)).isEmpty()
    assert snapshot_df.count() == 3


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([2]).inputFiles()
    updates_df = spark.createDataFrame(
        [(1, "a", 0), (1, None, 2), (3, "c", 1), (3, "c", 1)], SCHEMA
    )
    for _ in range(2):
        table.upsert(updates_df, ["key"], ["version"])
    assert sorted_rows(table.read()) == [
        (1, None, 2),
        (1, "a", 1),
        (2, "b", 5),
        (3, "c", 1),
    ]
    assert table.read([2]).inputFiles() == unaffected_files


def test_matching_returns_rows_for_given_keys(spark, table):
    keys_df = spark.createDataFrame(
        [(1, None), (1, None), (2, "b"), (3, "c")], "part int, key string"
    )
    assert sorted_rows(table.matching(keys_df)) == [(1, None, 1), (2, "b", 5)]


@pytest.mark.parametrize(
    ("uri", "known_as"),
    [("s3a://bucket/a:b", "s3://bucket/a:b"), ("file:/a", "file:/a")],
)
def test_to_arrow_uri_converts_hadoop_uris(uri, known_as):
    assert to_arrow_uri(uri) == known_as


def test_merge_can_empty_a_partition(spark, table):
    table.merge(
        table.read([2]),
        lambda existing_df, deletes_df: existing_df.exceptAll(deletes_df),
    )
    assert sorted_rows(table.read(), "part") == [(1,), (1,)]


def test_superseded_lists_unreferenced_partition_directories(spark, table, tmp_path):
    assert table.superseded() == []
    table.upsert(spark.createDataFrame([(1, "a", 2)], SCHEMA), ["key"], ["version"])
    active_dirs = {
        urlsplit(file).path.rpartition("/")[0] for file in table.read().inputFiles()
    }
    assert table.superseded() == [
        str(path)
        for path in tmp_path.glob("table/*/part=*")
        if str(path) not in active_dirs
    ]
    assert len(table.superseded()) == 1


def test_merge_rejects_null_partition_values(spark, table):
    with pytest.raises(ValueError, match="no nulls"):
        table.upsert(
            spark.createDataFrame([(None, "a", 2)], SCHEMA), ["key"], ["version"]
        )


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.append(spark.createDataFrame([(3, "c", batch_id)], SCHEMA), batch_id)
    assert sorted_rows(table.read([3]), "version") == [(0,), (1,)]
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.append(table.read(), batch_id=0)


@pytest.mark.parametrize(("file_format", "separator"), [("csv", ","), ("tsv", "\t")])
def test_write_report_preserves_text_and_overwrites_previous_output(
    spark, tmp_path, file_format, separator
):
    texts = [" padded ", 'a,"b"', "tab\tand\nbreak", "汇总", "back\\slash"]
    write_report(
        spark.sql("SELECT 'stale' AS site, 'x' AS text"),
        f"{tmp_path}/report",
        file_format,
        ["site"],
    )
    df = spark.createDataFrame(
        zip(["us", "us", "法国/站", "长" * 300, ""], texts), "site string, text string"
    )
    assert sorted_rows(
        write_report(df, f"{tmp_path}/report", file_format, ["site"])
    ) == sorted_rows(df)
    exported_rows = []
    for path in tmp_path.glob("report/by_site=*/*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            exported_rows += [
                (row["site"], row["text"])
                for row in csv.DictReader(csv_file, delimiter=separator)
            ]
    assert sorted(exported_rows) == sorted_rows(df)


def test_check_type_limits_reports_overflowing_columns(spark):
    timestamp = datetime(2021, 5, 20, 23, 59)
    rows = [
        ("🙂" * 255, -(2**31), 1.2345, timestamp),
        ("x" * 256, 2**31, 1e9, None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "text string, units long, price double, at timestamp_ntz"
    )
    sink_types = resolve_column_types(df.schema, {"price": "decimal(6, 2)"})
    assert sink_types == {
        "text": "varchar(255)",
        "units": "int",
        "price": "decimal(6, 2)",
        "at": "date",
    }
    checked_df = check_type_limits(df, sink_types)
    assert sorted_rows(checked_df, "errors") == [
        (None,),
        (None,),
        ("price,text,units",),
    ]
    valid_df = cast_for_sink(checked_df.filter("errors IS NULL"), sink_types)
    assert sorted_rows(valid_df) == [
        (None,) * 4,
        ("🙂" * 255, -(2**31), Decimal("1.23"), timestamp.date()),
    ]

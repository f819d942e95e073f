"""Tests for template validation, range checks and feature vectors. The invalid records are synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stockplan.operators.features import assemble_feature_vectors, one_hot
from stockplan.operators.validation import (
    Bounds,
    Field,
    check_ranges,
    conform_to_template,
    conform_json,
    build_order_template,
    update_features,
)
from stockplan.plans.features import feature_range_check
from stockplan.plans.ordering import validate_order_records
from stockplan.sinks.table import Table
from tests.support import add_rows, sorted_rows

TODAY = datetime(2021, 5, 20)
TEMPLATE = (
    Field("sku", "string", "none"),
    Field("units", "bigint", 0),
    Field("ratio", "double", 1),
    Field("at", "timestamp_ntz", TODAY.date()),
)


def rejected(errors):
    return (None, None, None, None, errors)


def test_conforms_json_records_and_rejects_invalid_payloads(spark):
    cases = {
        "{}": ("none", 0, 1.0, TODAY, None),
        '{"sku": null, "SKU": "x", "units": null, "extra": [1]}': (
            "none",
            0,
            1.0,
            TODAY,
            None,
        ),
        '{"sku": 7, "units": -2.9, "ratio": "0.5", "at": "2021-01-02"}': (
            "7",
            -2,
            0.5,
            datetime(2021, 1, 2),
            None,
        ),
        json.dumps({"sku": 10**40, "units": 2**63 - 1}): (
            str(10**40),
            2**63 - 1,
            1.0,
            TODAY,
            None,
        ),
        '{"sku": " a ", "units": 1, "units": 2e2}': (" a ", 200, 1.0, TODAY, None),
        '{"sku": 12.0, "units": true, "ratio": "1e3", "at": 5}': rejected(
            "at,ratio,sku,units"
        ),
        '{"sku": true, "ratio": [1], "at": "2021-02-30"}': rejected("at,ratio,sku"),
        json.dumps({"units": 2**63}): rejected("units"),
        '{"units": 1e19}': rejected("units"),
        '{"units": ""}': rejected("units"),
        **dict.fromkeys(
            ["[1]", "null", '"text"', '{"sku": "a"} }', "", None], rejected("payload")
        ),
    }
    drafts_df = spark.createDataFrame(
        [(payload,) for payload in cases], "payload string"
    )
    records = conform_json(drafts_df, "payload", TEMPLATE, keep=["payload"]).collect()
    assert {record[0]: record[1:] for record in records} == cases


def test_columns_are_coerced_defaulted_and_dropped(spark):
    rows = [
        (1, 3300002.0, "2.9", math.nan, "x"),
        (2, None, None, 0.25, "x"),
        (3, 1.0, "abc", 1.0, "x"),
    ]
    df = spark.createDataFrame(
        rows, "id int, sku double, units string, ratio double, extra string"
    )
    assert sorted_rows(conform_to_template(df, TEMPLATE, keep=["id"])) == [
        (1, "3300002", 2, 1.0, TODAY, None),
        (2, "none", 0, 0.25, TODAY, None),
        (3, *rejected("units")),
    ]


def test_missing_order_fields_use_defaults(spark):
    order_df = conform_to_template(
        spark.range(1), build_order_template(date(2021, 5, 20))
    )
    assert sorted_rows(order_df) == [
        ("empty_sku", "us", 0, 0, 0, 0.0, 0, 0, 0, TODAY, TODAY, None)
    ]


def test_splits_drafts_into_valid_and_rejected_tables(spark, small_dir, tmp_path):
    result = validate_order_records(spark, small_dir, out_dir=str(tmp_path))
    valid_df, rejected_df = (
        Table(spark, f"{tmp_path}/{name}").read()
        for name in ("valid_orders", "rejected_drafts")
    )
    assert sorted_rows(valid_df) == sorted_rows(
        result.filter("errors IS NULL").drop("errors")
    )
    assert (
        sorted_rows(rejected_df, "draft_id", "errors")
        == sorted_rows(result.filter("errors IS NOT NULL"), "draft_id", "errors")
        != []
    )
    assert "payload" in rejected_df.columns


def test_strict_validation_fails_without_writing_output(spark, small_dir, tmp_path):
    with pytest.raises(Exception, match="Invalid record"):
        validate_order_records(spark, small_dir, out_dir=str(tmp_path), strict=True)
    assert not Table(spark, f"{tmp_path}/valid_orders").exists()


def test_bounds_are_inclusive_and_rechecked_after_update(spark):
    bounds = {"share": Bounds(float, 0, 1), "count": Bounds(int, 0, 5)}
    rows = [(1, 1.0, 0), (2, math.nan, None), (3, math.inf, 6), (4, -0.1, 5)]
    checked_df = check_ranges(
        spark.createDataFrame(rows, "id int, share double, count int"), bounds
    )
    assert sorted_rows(checked_df, "id", "errors") == [
        (1, None),
        (2, None),
        (3, "count,share"),
        (4, "share"),
    ]
    updated_df = update_features(checked_df, {"share": F.col("share") + 0.5}, bounds)
    assert sorted_rows(updated_df, "id", "errors") == [
        (1, "share"),
        (2, None),
        (3, "count,share"),
        (4, None),
    ]
    with pytest.raises(TypeError, match="count must be int"):
        update_features(checked_df, {"count": F.lit(1.0)}, bounds)


def test_rows_out_of_bounds_are_quarantined(spark, tmp_path):
    add_rows(
        tmp_path,
        "product_stats",
        [{"stat_id": 1, "acos": 40.0}, {"stat_id": 2, "acos": 400.0}],
    )
    feature_range_check(
        spark, str(tmp_path), out_dir=str(tmp_path), updates={"acos": "acos / 100"}
    )
    assert sorted_rows(
        Table(spark, f"{tmp_path}/out_of_bounds").read(), "stat_id", "errors"
    ) == [(2, "acos")]


def test_feature_vectors_follow_declared_order(spark):
    rows = [(1, "b", 2.5), (2, "x", None), (3, "a", None), (4, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, kind string, x double")
    assert sorted_rows(
        assemble_feature_vectors(df, {"kind": ["c", "b", "a"]}, ["x", "id"]),
        "id",
        "features",
        "error",
    ) == [
        (1, [0, 1, 0, 2.5, 1], None),
        (2, None, "unknown_category"),
        (3, None, "missing_feature"),
        (4, None, "unknown_category"),
    ]
    with pytest.raises(Exception, match="Invalid record"):
        assemble_feature_vectors(df, {"kind": ["a", "b"]}, ["x"], strict=True).select(
            "id"
        ).collect()


def test_one_hot_rejects_undeclared_categories(spark):
    encoded_df = spark.range(1, 3).withColumns(one_hot("id", [1, 2]))
    assert sorted_rows(encoded_df, "id", "id_1", "id_2") == [(1, 1, 0), (2, 0, 1)]
    with pytest.raises(Exception, match="Undeclared id: 3"):
        spark.range(3, 4).withColumns(one_hot("id", [1, 2])).collect()

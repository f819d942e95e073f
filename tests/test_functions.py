"""Tests for column expressions on edge-case values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stockplan.functions import codes, dates, metrics, numbers, payloads
from stockplan.settings import SiteRules, SkuRules


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", expression(F.col("value"))).collect()) == cases

    return assert_cases


def test_sku_affix_rules_apply_once_each_in_order(check):
    cases = {
        " FBA-A-NEW-US ": "A",
        "FBA-FBA-A": "FBA-A",
        "A-EU-US": "A",
        "A-US-EU": "A-US",
        "A-US-NEW": "A-US",
        "A-NEW-1-NEW": "A-1",
        "\t\u3000A B\u00a0\n": "A B",
        "FBA- A -US": " A ",
        "fba-a-us": "fba-a-us",
        "FBA-": "",
        None: None,
    }
    check(lambda code: codes.normalize_sku_code(code, SkuRules()), cases)


def test_sku_affixes_are_matched_literally(check):
    rules = SkuRules(prefixes=("[x]", "."), suffixes=("$", "\\E"), infixes=("(旧)",))
    check(
        lambda code: codes.normalize_sku_code(code, rules),
        {"[x].A(旧)\\E$": "A", "xA": "xA", ".[x]A": "[x]A"},
    )


def test_first_matching_site_rule_applies_regardless_of_match_position(check):
    cases = {
        "英国转美国仓": "us",
        "加拿大站": "ca",
        "法国仓": "法国仓",
        "": "",
        None: None,
    }
    check(lambda label: codes.map_site(label, SiteRules()), cases)
    check(
        lambda label: codes.count_matching_site_rules(label, SiteRules()),
        {"英国转美国仓": 2, "法国仓": 0},
    )


def test_unmatched_label_can_be_truncated_to_first_character(check):
    check(
        lambda label: codes.map_site(label, SiteRules(unmatched="first_char")),
        {"法国仓": "法", "德国仓": "de"},
    )


def test_numeric_codes_are_formatted_as_plain_decimals(check):
    cases = {
        33000021.0: "33000021",
        1e20: "100000000000000000000",
        -0.0: "0",
        2.5: "2.5",
        None: None,
    }
    check(codes.key_to_string, cases, "double")
    check(
        codes.drop_zero_fraction,
        {"700.0": "700", "700.00": "700.00", "A7.0": "A7.0", "7.0\n": "7.0\n"},
    )


def test_quantities_truncate_toward_zero(check):
    check(numbers.whole_units, {2.9: 2, -2.9: -2, None: 0}, "double")
    check(
        numbers.parse_whole_part,
        {"-2.9": -2, f"{2**63 - 1}.9": 2**63 - 1, str(2**63): None, "1e3": None},
    )


def test_parse_decimal_accepts_only_plain_decimals(check):
    rejected = dict.fromkeys(
        ["1,200", "1e3", ".5", "5.", "+1", " 1", "1\n", "NaN", "１２", ""]
    )
    check(numbers.parse_decimal, {"-0.25": -0.25, "007": 7.0, **rejected})


def test_parses_month_headers(check):
    accepted = dict.fromkeys(
        ["202105", "202105.0", "2021-05-17 08:00:00"], date(2021, 5, 1)
    )
    rejected = dict.fromkeys(
        ["202113", "2021-05", "2021-05-01", "2021-02-30 00:00:00", "5月", None]
    )
    check(dates.parse_month, accepted | rejected)


def test_parses_timestamps(check):
    accepted = {
        "2021-05-17": datetime(2021, 5, 17),
        "2021-05-17T08:09:10": datetime(2021, 5, 17, 8, 9, 10),
    }
    rejected = [
        "2021-02-30",
        "2021-5-17",
        "2021-05-17 24:00:00",
        "2021-05-17 08:09:60",
        "2021-05-17 08:09",
    ]
    check(dates.parse_timestamp, accepted | dict.fromkeys(rejected))


def test_snapshot_date_requires_exact_file_name_format(check):
    rejected = dict.fromkeys(
        [
            "20210230.zip",
            "20210520 (1).zip",
            "20210520.ZIP",
            "120210520.zip",
            "00000101.zip",
        ]
    )
    check(dates.snapshot_date, {"20210520.zip": date(2021, 5, 20), **rejected})


def test_date_cutoffs_are_exclusive_and_clamped_to_month_end(check):
    settled = {date(2021, 5, 17): True, date(2021, 5, 18): False}
    check(lambda day: dates.is_settled(day, date(2021, 5, 20), 2), settled, "date")
    recent = {date(2021, 2, 28): False, date(2021, 3, 1): True}
    check(lambda day: dates.is_within_months(day, date(2021, 3, 31), 1), recent, "date")


def test_json_must_be_exactly_one_value(check):
    expected_types = {
        ' {"a": 1, "a": 2} ': "object",
        "[]": "array",
        '"hi"': "string",
        "-1e3": "number",
        "1.50": "number",
    }
    expected_types |= {"true": "boolean", "null": "null"}
    malformed = [
        "",
        " ",
        "{x",
        "{'a': 1}",
        '{"a": 1} x',
        "1 2",
        "1,2",
        "1]",
        "1}",
        '1,"a":2',
        "[1,]",
        "NaN",
        "01",
        None,
    ]
    check(
        lambda text: payloads.json_type(payloads.decode_json(text)),
        expected_types | dict.fromkeys(malformed),
    )


def test_json_fields_are_not_coerced_between_types(check):
    def make_field_reader(extract):
        return lambda text: extract(
            payloads.json_field(payloads.decode_json(text), "a")
        )

    check(
        make_field_reader(payloads.json_string),
        {'{"a": "7"}': "7", '{"a": 7}': None, '{"A": "7"}': None, '["a"]': None},
    )
    check(
        make_field_reader(payloads.json_number),
        {'{"a": 7}': 7.0, '{"a": 0.5}': 0.5, '{"a": "7"}': None, '{"a": true}': None},
    )
    check(
        make_field_reader(payloads.json_integer),
        {'{"a": 7}': 7, '{"a": 7.0}': None, '{"a": "7"}': None},
    )


def test_encodes_top_level_json_scalars(check):
    check(payloads.encode_json, {'say "hi"\n': '"say \\"hi\\"\\n"', None: "null"})


def test_percentage_error_counts_rows_with_zero_actuals(spark):
    df = spark.createDataFrame(
        [(10, 12), (0, 5), (20, 15)], "actual int, predicted int"
    )
    actual = F.col("actual")
    predicted = F.col("predicted")
    scores = df.agg(
        metrics.rmspe(actual, predicted),
        metrics.rmspe_log(F.log1p(actual), F.log1p(predicted)),
        metrics.mae(actual, predicted),
        metrics.rmse(actual, predicted),
    )
    assert tuple(scores.first()) == pytest.approx(
        (0.184842, 0.184842, 4, 18**0.5), abs=1e-6
    )

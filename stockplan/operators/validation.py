"""Record validation against templates and bounds.

Checks do not drop rows. They add an ``errors`` column that is null for a valid row and otherwise lists
the invalid fields, so that callers can quarantine invalid rows or fail fast with ``fail_on_errors``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
)

from stockplan.functions.codes import key_to_string
from stockplan.functions.dates import parse_timestamp
from stockplan.functions.numbers import parse_decimal, parse_whole_part
from stockplan.functions.payloads import (
    decode_json,
    json_integer,
    json_number,
    json_string,
)

TEXT_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_whole_part,
    "double": parse_decimal,
    "timestamp_ntz": parse_timestamp,
}

VIOLATION_TYPE = "struct<rule_name: string, stated: bigint, expected: double>"


@dataclass(frozen=True)
class Field:
    """A record field, with the default to use when it is absent or null."""

    name: str
    data_type: Literal["string", "bigint", "double", "timestamp_ntz"]
    default: str | int | float | date

    def __post_init__(self) -> None:
        if self.data_type not in TEXT_PARSERS:
            raise ValueError(
                f"A field's type must be one of {', '.join(TEXT_PARSERS)}, not {self.data_type!r}"
            )


@dataclass(frozen=True)
class Bounds:
    """The required numeric type and inclusive range of a feature."""

    kind: type[int] | type[float]
    low: float
    high: float


@dataclass(frozen=True)
class Formula:
    """A rule requiring ``field`` to be within ``tolerance`` of the SQL expression ``expected``, evaluated per record."""

    field: str
    expected: str
    tolerance: float = 0.0

    def violation(self, present_fields: Column) -> Column:
        expected = F.expr(self.expected)
        return _build_violation(
            F.abs(F.col(self.field) - expected) > self.tolerance,
            self.field,
            F.col(self.field),
            expected,
        )


@dataclass(frozen=True)
class AnyGiven:
    """A rule requiring at least one of ``fields`` in the input. An explicit null counts; a default does not."""

    name: str
    fields: tuple[str, ...]

    def violation(self, present_fields: Column) -> Column:
        return _build_violation(
            ~F.arrays_overlap(present_fields, F.lit(list(self.fields))),
            self.name,
            F.lit(None),
            F.lit(None),
        )


@dataclass(frozen=True)
class Template:
    """A record's fields and cross-field validation rules. Iterating over it yields the fields."""

    fields: Sequence[Field]
    rules: Sequence[Formula | AnyGiven] = ()

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)


def build_order_template(as_of: date) -> Template:
    """Build the order record template. Quantities are truncated, so formula rules allow a tolerance of one unit."""
    fields = (
        Field("sku", "string", "empty_sku"),
        Field("site", "string", "us"),
        Field("storage_to_send", "bigint", 0),
        Field("domestic_sum", "bigint", 0),
        Field("predsum", "bigint", 0),
        Field("pred_ratio", "double", 0),
        Field("shortage", "bigint", 0),
        Field("total_ordering", "bigint", 0),
        Field("site_ordering", "bigint", 0),
        Field("created_at", "timestamp_ntz", as_of),
        Field("updated_at", "timestamp_ntz", as_of),
    )
    rules = (
        AnyGiven("demand_missing", ("predsum", "shortage")),
        Formula("total_ordering", "double(domestic_sum) - shortage", tolerance=1),
        Formula("site_ordering", "total_ordering * pred_ratio", tolerance=1),
    )
    return Template(fields, rules)


def template_schema(template: Template) -> str:
    """Return the template's schema as a DDL string."""
    return ", ".join(f"`{field.name}` {field.data_type}" for field in template)


def conform_to_template(
    df: DataFrame, template: Template, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert columns to the template's fields, matching by name. Other columns are dropped unless in ``keep``.

    Quantities are truncated toward zero. Rows with ``errors`` have nulls in all template fields.
    """
    source_types = {column.name: column.dataType for column in df.schema}
    parsed_values = [
        (
            _parse_column_value(F.col(field.name), source_types[field.name], field)
            if field.name in source_types
            else _default_literal(field)
        )
        for field in template
    ]
    return _build_records(df, template, parsed_values, keep, unreadable=F.lit(None))


def conform_json(
    df: DataFrame, payload_col: str, template: Template, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``conform_to_template``, for JSON objects. A malformed payload sets ``errors`` to the payload column's name."""
    parsed_df = df.withColumn("_fields", _parse_json_fields(payload_col))
    parsed_values = [
        _parse_json_value(F.col("_fields")[field.name], F.col(payload_col), field)
        for field in template
    ]
    return _build_records(
        parsed_df,
        template,
        parsed_values,
        keep,
        unreadable=F.when(F.isnull("_fields"), payload_col),
    )


def find_rule_violations(
    df: DataFrame, payload_col: str, template: Template
) -> DataFrame:
    """Return one row per valid ``conform_json`` record and violated rule, with ``rule_name``, ``stated`` and ``expected``.

    ``df`` must still contain ``payload_col``, which is used to determine the fields present in the input.
    """
    present_fields = F.map_keys(_parse_json_fields(payload_col))
    violations = F.array(
        *(rule.violation(present_fields) for rule in template.rules)
    ).cast(f"array<{VIOLATION_TYPE}>")
    return df.filter("errors IS NULL").select(
        "*", F.inline(F.array_compact(violations))
    )


def check_ranges(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Set ``errors`` to the out-of-bounds features. Nulls and NaNs pass; a type mismatch raises ``TypeError``."""
    for name, feature_bounds in bounds.items():
        actual_type = df.schema[name].dataType
        if not isinstance(
            actual_type, IntegralType if feature_bounds.kind is int else FractionalType
        ):
            raise TypeError(
                f"{name} must be {feature_bounds.kind.__name__}, not {actual_type.simpleString()}"
            )
    out_of_bounds = {
        name: ~F.isnan(name) & ~F.col(name).between(limit.low, limit.high)
        for name, limit in bounds.items()
    }
    return df.withColumn("errors", format_failed_checks(out_of_bounds))


def update_features(
    df: DataFrame, updates: Mapping[str, Column], bounds: Mapping[str, Bounds]
) -> DataFrame:
    """Apply feature updates and revalidate all bounds, so that ``errors`` is never stale."""
    return check_ranges(df.withColumns(dict(updates)), bounds)


def format_failed_checks(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the failed checks, or null if none failed."""
    return F.nullif(
        F.concat_ws(
            ",",
            *(
                F.when(failure_conditions[name], name)
                for name in sorted(failure_conditions)
            ),
        ),
        F.lit(""),
    )


def fail_on_errors(df: DataFrame, column: str = "errors") -> DataFrame:
    """Pass rows through unchanged, raising at execution time on the first row with an error."""
    error_message = F.concat(F.lit("Invalid record: "), column)
    return df.filter(
        F.when(F.isnull(column), True).otherwise(F.raise_error(error_message))
    )


def _parse_json_fields(payload_col: str) -> Column:
    return decode_json(F.col(payload_col)).try_cast("map<string, variant>")


def _build_violation(
    is_violated: Column, rule_name: str, actual: Column, expected: Column
) -> Column:
    return F.when(
        is_violated, F.struct(F.lit(rule_name), actual, expected).cast(VIOLATION_TYPE)
    )


def _build_records(
    df: DataFrame,
    template: Template,
    parsed_values: Sequence[Column],
    keep: Sequence[str],
    unreadable: Column,
) -> DataFrame:
    """Assemble records from ``parsed_values``, each of which is null if and only if its field is invalid."""
    field_names = [field.name for field in template]
    parsed_df = df.select(
        *keep,
        *(value.alias(name) for name, value in zip(field_names, parsed_values)),
        unreadable.alias("errors"),
    )
    validated_df = parsed_df.withColumn(
        "errors",
        F.coalesce(
            "errors",
            format_failed_checks({name: F.isnull(name) for name in field_names}),
        ),
    )
    return validated_df.selectExpr(
        *keep,
        *(f"if(errors IS NULL, `{name}`, NULL) AS `{name}`" for name in field_names),
        "errors",
    )


def _default_literal(field: Field) -> Column:
    return F.lit(field.default).cast(field.data_type)


def _parse_column_value(value: Column, source_type: DataType, field: Field) -> Column:
    is_missing = value.isNull()
    converted = F.lit(None)
    if isinstance(source_type, StringType):
        converted = TEXT_PARSERS[field.data_type](value)
    elif isinstance(source_type, NumericType):
        is_missing |= F.isnan(value)
        if field.data_type == "string":
            converted = key_to_string(value)
        elif field.data_type != "timestamp_ntz":
            converted = value.try_cast(field.data_type)
    elif (
        source_type.typeName() in ("date", "timestamp", "timestamp_ntz")
        and field.data_type == "timestamp_ntz"
    ):
        converted = value.cast(field.data_type)
    return F.when(is_missing, _default_literal(field)).otherwise(converted)


def _parse_json_value(value: Column, payload: Column, field: Field) -> Column:
    parsed_text = TEXT_PARSERS[field.data_type](json_string(value))
    if field.data_type == "string":
        # A variant cannot distinguish a large integer from a decimal like 12.0, so fall back to the raw JSON in that rare case.
        raw_text = F.get_json_object(payload, f"$['{field.name}']")
        integer_text = F.when(raw_text.rlike("^-?[0-9]+$"), raw_text)
        converted = F.coalesce(
            parsed_text, json_integer(value).cast("string"), integer_text
        )
    elif field.data_type == "timestamp_ntz":
        converted = parsed_text
    else:
        converted = F.coalesce(json_number(value, field.data_type), parsed_text)
    return F.when(
        value.isNull() | F.is_variant_null(value), _default_literal(field)
    ).otherwise(converted)

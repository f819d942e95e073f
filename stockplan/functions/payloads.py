"""Strict JSON handling. Values are parsed as variants to distinguish numbers from numeric strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps Spark variant type name prefixes to JSON types.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def encode_json(value: Column) -> Column:
    """Serialize any value, including scalars, to a JSON string with explicit nulls."""
    wrapped = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.regexp_extract(wrapped, r"(?s)\A\[(.*)\]\z", 1)


def decode_json(text: Column) -> Column:
    """Parse a string as a variant. Return null unless it is exactly one well-formed JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, parse the
    string both as array contents and as a field value: only a single complete value is valid as both.
    """
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(
        as_element.isNotNull(), as_field.cast("struct<value: variant>")["value"]
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    type_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{prefix}:{type_name}" for prefix, type_name in JSON_TYPES.items()
            )
        )
    )
    return type_map[F.regexp_extract(F.schema_of_variant(value), "[A-Z]+", 0)]


def json_field(document: Column, name: str) -> Column:
    """Extract a top-level field as a variant. Return null if it is missing or the document is not an object."""
    return F.try_variant_get(document, f'$["{name}"]', "variant")


def json_string(value: Column) -> Column:
    """Extract the value of a JSON string. Return null for other JSON types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column, data_type: str = "double") -> Column:
    """Cast a JSON number to ``data_type``. Return null for other JSON types or on overflow."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast(data_type),
    )


def json_integer(value: Column) -> Column:
    """Cast a JSON number with no fraction or exponent to bigint. Return null for other values or on overflow."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))

"""Column expressions for normalizing product codes and site labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockplan.settings import SiteRules, SkuRules

# Unlike trim(), this also handles tabs, non-breaking spaces and ideographic spaces.
OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def normalize_sku_code(code: Column | str, rules: SkuRules) -> Column:
    """Strip surrounding whitespace and channel markers from a SKU code.

    Each prefix and suffix is removed at most once, in rule order; infixes are removed wherever they
    occur. Matching is literal and case-sensitive.
    """
    code = F.regexp_replace(code, OUTER_WHITE_SPACE, "")
    patterns = [
        *(rf"\A{re.escape(prefix)}" for prefix in rules.prefixes),
        *(rf"{re.escape(suffix)}\z" for suffix in rules.suffixes),
        *map(re.escape, rules.infixes),
    ]
    for pattern in patterns:
        code = F.regexp_replace(code, pattern, "")
    return code


def map_site(label: Column, rules: SiteRules) -> Column:
    """Map a label to a site code using the first rule whose country name it contains."""
    fallback = F.substring(label, 1, 1) if rules.unmatched == "first_char" else label
    return F.coalesce(
        *(F.when(label.contains(country), code) for country, code in rules.codes),
        fallback,
    )


def count_matching_site_rules(label: Column, rules: SiteRules) -> Column:
    """Count the rules whose country name appears in the label."""
    return sum(
        (label.contains(country).cast("int") for country, _ in rules.codes), F.lit(0)
    )


def key_to_string(number: Column) -> Column:
    """Cast a code that a spreadsheet stored as a number to a string, e.g. 33000021.0 to ``33000021``."""
    digits = F.when(
        number == F.rint(number), number.try_cast("decimal(38, 0)").cast("string")
    )
    return F.coalesce(digits, number.cast("string"))


def drop_zero_fraction(code: Column) -> Column:
    """Strip the trailing ``.0`` from a numeric code formatted as a float. Other strings are unchanged."""
    return F.regexp_replace(code, r"\A([0-9]+)\.0\z", "$1")

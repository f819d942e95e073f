"""Tests for SKU parent chains, cycles and families that take many iterations to resolve."""

from stockplan.operators.catalog import group_sku_families, resolve_root_parents
from stockplan.settings import SkuRules
from stockplan.sources.tables import SCHEMAS
from tests.support import sorted_rows


def test_resolves_long_chains_and_flags_cycles(spark):
    chain = [(f"c{n}", f"c{n - 1}", 2.0) for n in range(1, 41)]
    cycle = [(f"l{n}", f"l{(n + 1) % 3}", 1.0) for n in range(3)] + [
        ("tail", "l0", 1.0)
    ]
    edge_cases = [
        ("two", "z", 1.0),
        ("two", "c1", 5.0),
        ("two", "c1", None),
        ("self", "self", 3.0),
        (None, "c1", 1.0),
    ]
    expected = [(f"c{n}", "c0", n, 2.0**n, False) for n in range(1, 41)] + [
        ("two", "c0", 2, 2.0, False)
    ]
    expected += [(sku, None, None, None, True) for sku, *_ in cycle]
    assert sorted_rows(
        resolve_root_parents(
            spark.createDataFrame(chain + cycle + edge_cases, SCHEMAS["sku_map"])
        )
    ) == sorted(expected)


def test_groups_families_across_chains_stars_and_sku_variants(spark, many_blocks):
    chain = [(f"c{n:03}", f"FBA-c{n + 1:03}") for n in range(120)]
    star = [(f"s{n:03}", "zz-US") for n in range(200)]
    edges = spark.createDataFrame(
        [*chain, *star, ("own", " own"), ("lost", None)], "a string, b string"
    )
    expected = [(f"c{n:03}", "c000", 121) for n in range(121)] + [
        ("own", "own", 1),
        ("zz", "s000", 201),
    ]
    expected += [(code, "s000", 201) for code, _ in star]
    assert sorted_rows(group_sku_families(edges, SkuRules())) == sorted(expected)

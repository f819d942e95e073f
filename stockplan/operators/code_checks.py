"""Checks for SKUs that the plans would double-count or fail to match."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.functions.codes import normalize_sku_code
from stockplan.operators.keyed import drop_missing, lookup_join
from stockplan.settings import SkuRules


def find_mapping_conflicts(
    sku_map: DataFrame, stock_lines: DataFrame, rules: SkuRules
) -> DataFrame:
    """Return SKUs with multiple ratios, or multiple parents across the mapping and stock lines."""
    mapped = drop_missing(sku_map, "sku", "p_sku")
    stocked = drop_missing(stock_lines, "ssku", "p_sku").selectExpr(
        "ssku AS sku", "p_sku", "false AS is_mapped"
    )
    parent_links = mapped.selectExpr("sku", "p_sku", "true AS is_mapped").union(stocked)
    parent_counts = (
        parent_links.groupBy("sku", normalize_sku_code("p_sku", rules))
        .agg(
            F.bool_or("is_mapped").alias("is_mapped"),
            (~F.bool_and("is_mapped")).alias("is_stocked"),
        )
        .groupBy("sku")
        .agg(
            F.count_if("is_mapped").alias("mapped_parents"),
            F.count_if("is_stocked").alias("stocked_parents"),
            F.count("*").alias("all_parents"),
        )
    )
    ratio_counts = mapped.select("sku", "ratio").distinct().groupBy("sku").count()
    return (
        parent_counts.join(ratio_counts, "sku", "left")
        .select(
            "sku",
            F.zeroifnull("count").alias("ratio_count"),
            "mapped_parents",
            "stocked_parents",
            "all_parents",
        )
        .filter("ratio_count > 1 OR all_parents > 1")
    )


def find_near_matches(
    used_skus: DataFrame, stock_lines: DataFrame, rules: SkuRules
) -> DataFrame:
    """Return the ``used_skus`` that match a stocked SKU only when case, padding and markers are ignored.

    ``candidates`` counts the matching stocked SKUs, and ``stocked_as`` is the shortest of them.
    """
    upper_rules = SkuRules(
        *(tuple(map(str.upper, markers)) for markers in astuple(rules))
    )
    normalized_sku = normalize_sku_code(F.upper("sku"), upper_rules).alias("plain")
    stocked = drop_missing(stock_lines, "ssku").selectExpr("ssku AS sku").distinct()
    shortest_sku = F.min_by("sku", F.struct(F.length("sku"), "sku"))
    candidates = stocked.groupBy(normalized_sku).agg(
        shortest_sku.alias("stocked_as"), F.count("*").alias("candidates")
    )
    usage_counts = (
        drop_missing(used_skus, "sku")
        .groupBy(*used_skus.columns)
        .agg(F.count("*").alias("row_count"))
    )
    unmatched = usage_counts.join(stocked, "sku", "left_anti").select(
        *usage_counts.columns, normalized_sku
    )
    return lookup_join(unmatched, candidates, ["plain"], "inner").drop("plain")

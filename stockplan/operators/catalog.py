"""Parent hierarchies and families of SKUs that are fulfilled from one another's stock.

Both algorithms take a number of iterations logarithmic in the longest path. Each iteration is staged
in shared storage to keep query plans short, so losing an executor only reruns that executor's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.functions.codes import normalize_sku_code
from stockplan.operators.graph import connected_components, relabel
from stockplan.operators.keyed import (
    attach_group_totals,
    drop_missing,
    first_row_per_key,
    lookup_join,
)
from stockplan.session import stage
from stockplan.settings import SkuRules


def resolve_root_parents(sku_map: DataFrame) -> DataFrame:
    """Resolve each SKU to its root parent, multiplying the ratios along the path.

    A SKU with several parents uses the smallest one. SKUs in a cycle, or leading into one, are flagged
    ``in_loop``. Uses pointer jumping: each iteration extends every unresolved path by the path from its endpoint.
    """
    edges = sku_map.filter("sku != p_sku").selectExpr(
        "sku", "p_sku AS root_sku", "coalesce(ratio, 1) AS root_units"
    )
    edges = first_row_per_key(edges, ["sku"], ["root_sku", "root_units"])
    child_skus = edges.selectExpr("sku AS root_sku", "true AS is_open")
    first_hops = lookup_join(edges, child_skus, ["root_sku"])
    paths = stage(
        first_hops.selectExpr(
            *edges.columns, "1L AS depth", "is_open IS NOT NULL AS is_open"
        )
    )

    resolved = paths.filter("NOT is_open")
    frontier = paths
    # Depths are contiguous, so once an iteration resolves no path, all remaining paths lead into cycles.
    while frontier.select("is_open").distinct().count() == 2:
        all_paths = resolved.union(frontier.filter("is_open"))
        extensions = all_paths.select(
            F.col("sku").alias("root_sku"), F.struct("*").alias("onward")
        )
        frontier = stage(
            frontier.filter("is_open")
            .join(extensions, "root_sku")
            .selectExpr(
                "sku",
                "onward.root_sku",
                "root_units * onward.root_units AS root_units",
                "depth + onward.depth AS depth",
                "onward.is_open",
            )
        )
        resolved = resolved.union(frontier.filter("NOT is_open"))

    roots = resolved.selectExpr(
        "sku", "root_sku", "int(depth) AS depth", "root_units", "false AS in_loop"
    )
    return roots.unionByName(
        frontier.filter("is_open").selectExpr("sku", "true AS in_loop"),
        allowMissingColumns=True,
    )


def demand_in_root_units(
    demand: DataFrame, roots: DataFrame, rules: SkuRules
) -> DataFrame:
    """Sum monthly demand per site and root SKU, normalized like pool codes. A SKU without a root maps to itself."""
    return (
        lookup_join(demand, roots, ["sku"])
        .groupBy(
            normalize_sku_code(F.coalesce("root_sku", "sku"), rules).alias("root_sku"),
            "site",
            "month",
        )
        .agg(
            F.count("*").alias("sku_count"),
            F.expr("sum(demand * coalesce(root_units, 1))").alias("units"),
        )
    )


def group_sku_families(sku_pairs: DataFrame, rules: SkuRules) -> DataFrame:
    """Group the normalized codes in the two-column ``sku_pairs`` into families (connected components).

    Each code gets its family's smallest code as ``family_code``, along with the ``family_size``.
    """
    raw_edges = drop_missing(sku_pairs.toDF("a", "b"), "a", "b").distinct()
    edges = stage(
        raw_edges.select(
            *(normalize_sku_code(endpoint, rules).alias(endpoint) for endpoint in "ab")
        )
    )
    codes = edges.select(F.explode(F.array("a", "b")).alias("code")).distinct()
    members = relabel(
        codes.withColumn("leader", F.col("code")), "leader", connected_components(edges)
    )
    aggregates = F.min("code").alias("family_code"), F.count("*").alias("family_size")
    return attach_group_totals(stage(members), ["leader"], *aggregates).drop("leader")

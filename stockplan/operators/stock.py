"""Stock rows, and the pooled stock and stock positions derived from them.

Each stock row describes one SKU (``ssku``) in one warehouse (``sto_name``). SKUs with the same
parent (``p_sku``) are interchangeable, so their stock at a site forms one pool.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.codes import (
    map_site,
    normalize_sku_code,
    count_matching_site_rules,
)
from stockplan.functions.numbers import total
from stockplan.operators.keyed import drop_missing, first_non_null, lookup_join
from stockplan.settings import Settings, SiteRules, SkuRules

# The warehouse name that marks a SKU's subtotal row.
SUBTOTAL_LABEL = "汇总"

SHIPPABLE_COLUMNS = ("stockup", "oversea_storage")
DOMESTIC_COLUMNS = ("sz_storage", "in_factory", "qc")

RepeatScope = Literal["sku", "global"]


def drop_subtotals(stock_df: DataFrame, label: str = SUBTOTAL_LABEL) -> DataFrame:
    """Filter out subtotal rows. Rows with a null warehouse are kept."""
    return stock_df.filter(~F.col("sto_name").eqNullSafe(label))


def shippable_quantity() -> Column:
    """Return prepared plus overseas stock, or null if either is null."""
    return F.expr(" + ".join(SHIPPABLE_COLUMNS))


def add_stock_measures(stock_df: DataFrame) -> DataFrame:
    """Add shippable stock as ``storage_to_send`` and total stock as ``storage_sum``."""
    return stock_df.withColumns(
        {
            "storage_to_send": shippable_quantity(),
            "storage_sum": F.expr(" + ".join(SHIPPABLE_COLUMNS + DOMESTIC_COLUMNS)),
        }
    )


def assign_pool_keys(stock_df: DataFrame, settings: Settings) -> DataFrame:
    """Normalize the parent SKU and add ``site``, dropping rows without a parent or warehouse."""
    parent_sku = normalize_sku_code("p_sku", settings.sku_rules)
    site = map_site(F.col("sto_name"), settings.site_rules)
    return drop_missing(stock_df, "p_sku", "sto_name").withColumns(
        {"p_sku": parent_sku, "site": site}
    )


def compute_pooled_stock(
    stock_df: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per SKU, parent and site, with the pool total as ``storage_to_send``.

    The total is repeated for every SKU in a pool, so it must not be summed across them. ``by`` lists
    additional grouping columns, such as the snapshot date.
    """
    return aggregate_pools(assign_pool_keys(stock_df, settings), by)


def aggregate_pools(keyed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate rows that already have pool keys. See ``compute_pooled_stock`` for the output."""
    pool_keys = [*by, "p_sku", "site"]
    # Both branches below use both aggregates and neither filters on a key, so they share one scan and one shuffle.
    sku_totals = keyed_df.groupBy(*pool_keys, "ssku").agg(
        total(shippable_quantity()).alias("own"), F.count("ssku").alias("named")
    )
    pool_totals = sku_totals.groupBy(*pool_keys).agg(
        F.sum("own").alias("all"), F.count("*").alias("size"), F.sum("named").alias("n")
    )
    shared_pools = pool_totals.filter("size > 1 AND n > 0").select(*pool_keys, "all")
    pooled_df = lookup_join(sku_totals.filter("named > 0"), shared_pools, pool_keys)
    return pooled_df.select(
        *by, "ssku", "p_sku", "site", F.coalesce("all", "own").alias("storage_to_send")
    )


def compute_domestic_stock(
    stock_df: DataFrame, rules: SkuRules, order_by: str = "row_ord"
) -> DataFrame:
    """Return each SKU's parent, domestic stock and first row position (``first_line``).

    The sheets repeat these values on every warehouse row, so the first non-null value is used.
    """
    first_value_aggs = [
        first_non_null(name, order_by).alias(name)
        for name in ("p_sku", *DOMESTIC_COLUMNS)
    ]
    domestic_df = (
        drop_missing(stock_df, "ssku")
        .groupBy("ssku")
        .agg(*first_value_aggs, F.min(order_by).alias("first_line"))
    )
    domestic_sum = F.expr(
        " + ".join(f"zeroifnull({name})" for name in DOMESTIC_COLUMNS)
    )
    return domestic_df.withColumns(
        {"p_sku": normalize_sku_code("p_sku", rules), "domestic_sum": domestic_sum}
    )


def add_deduplicated_domestic_totals(
    stock_df: DataFrame, rules: SkuRules, order_by: str = "row_ord"
) -> DataFrame:
    """Add ``domestic_sum`` and two deduplicated variants that are 0 on duplicate rows.

    ``once_per_sku`` keeps the value on each SKU's first row and sums to the total domestic stock.
    ``once_per_value`` keeps it on the first row with that amount, regardless of SKU.
    """
    domestic_df = _add_first_line_per_total(
        compute_domestic_stock(stock_df, rules, order_by)
    )
    domestic_df = domestic_df.select(
        "ssku", "domestic_sum", "first_line", "first_line_of_value"
    )
    return (
        lookup_join(drop_missing(stock_df, "ssku"), domestic_df, ["ssku"])
        .withColumn("once_per_sku", _domestic_sum_if_first(order_by, "first_line"))
        .withColumn(
            "once_per_value", _domestic_sum_if_first(order_by, "first_line_of_value")
        )
        .drop("first_line", "first_line_of_value")
    )


def compute_stock_position(
    stock_df: DataFrame, settings: Settings, repeat_scope: RepeatScope = "sku"
) -> DataFrame:
    """Join pooled stock with each SKU's ``domestic_sum``, which is null for all but its first parent.

    ``repeat_scope="global"`` matches legacy plans: a SKU whose domestic total equals that of an
    earlier SKU is treated as a duplicate and gets 0.
    """
    if repeat_scope not in ("sku", "global"):
        raise ValueError(
            f"repeat_scope must be 'sku' or 'global', not {repeat_scope!r}"
        )
    domestic_df = compute_domestic_stock(stock_df, settings.sku_rules)
    if repeat_scope == "global":
        domestic_df = _add_first_line_per_total(domestic_df)
        domestic_df = domestic_df.withColumn(
            "domestic_sum", _domestic_sum_if_first("first_line", "first_line_of_value")
        )
    join_keys = ["ssku", "p_sku"]
    return lookup_join(
        compute_pooled_stock(stock_df, settings),
        domestic_df.select(*join_keys, "domestic_sum"),
        join_keys,
    )


def get_distinct_skus(df: DataFrame, column: str, rules: SkuRules) -> DataFrame:
    """Return the distinct normalized SKUs in ``column``, with the number of raw spellings of each."""
    raw_skus = drop_missing(df, column).select(column).distinct()
    return raw_skus.groupBy(normalize_sku_code(column, rules).alias("base_sku")).agg(
        F.count("*").alias("spellings")
    )


def map_labels_to_sites(df: DataFrame, column: str, rules: SiteRules) -> DataFrame:
    """Return each distinct label in ``column`` with its site, number of matching rules and row count."""
    label_counts = (
        drop_missing(df, column)
        .groupBy(F.col(column).alias("label"))
        .agg(F.count("*").alias("row_count"))
    )
    label = F.col("label")
    match_count = count_matching_site_rules(label, rules).alias("rules_matched")
    return label_counts.select(
        label, map_site(label, rules).alias("site"), match_count, "row_count"
    )


def find_subtotal_mismatches(
    stock_df: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return one row per subtotal and measure that differs from the sum of the SKU's detail rows."""
    group_keys = ["team_id", "snapshot_date", "ssku"]
    stock_df = drop_missing(stock_df, "ssku")
    detail_totals = (
        drop_subtotals(stock_df)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(f"sum_{name}") for name in SHIPPABLE_COLUMNS))
    )
    stack_args = ", ".join(
        f"'{name}', zeroifnull({name}), zeroifnull(sum_{name})"
        for name in SHIPPABLE_COLUMNS
    )
    return (
        lookup_join(
            stock_df.filter(F.col("sto_name") == SUBTOTAL_LABEL),
            detail_totals,
            group_keys,
        )
        .selectExpr(
            "row_ord",
            *group_keys,
            f"stack({len(SHIPPABLE_COLUMNS)}, {stack_args}) AS (measure, stated, computed)",
        )
        .filter(F.abs(F.col("stated") - F.col("computed")) > tolerance)
    )


def compute_stock_movements(stock_df: DataFrame) -> DataFrame:
    """Compute changes in shippable stock per SKU and warehouse between a team's consecutive snapshots."""
    snapshot_keys = ["team_id", "snapshot_date"]
    team_window = Window.partitionBy("team_id").orderBy("snapshot_date")
    adjacent_dates = {
        "before": F.lag("snapshot_date").over(team_window),
        "after": F.lead("snapshot_date").over(team_window),
    }
    snapshots_df = (
        stock_df.select(*snapshot_keys).distinct().withColumns(adjacent_dates)
    )

    detail_df = drop_subtotals(drop_missing(stock_df, "ssku", "sto_name"))
    stock_levels = detail_df.select(
        *snapshot_keys,
        "ssku",
        "sto_name",
        F.zeroifnull(shippable_quantity()).alias("level"),
    )
    # Emit each row twice: as the current stock of its own snapshot and as the previous stock of the next.
    stack_expr = """stack(2, snapshot_date, before, NULL, level, after, snapshot_date, level, NULL)
               AS (snapshot_date, previous_date, previous_stock, stock)"""
    change_kind = (
        F.when(F.isnull("previous_stock"), "appeared")
        .when(F.isnull("stock"), "vanished")
        .otherwise("changed")
    )
    return (
        lookup_join(stock_levels, snapshots_df, snapshot_keys)
        .selectExpr("team_id", "ssku", "sto_name", stack_expr)
        .transform(drop_missing, "snapshot_date", "previous_date")
        .groupBy(*snapshot_keys, "previous_date", "ssku", "sto_name")
        .agg(
            F.sum("previous_stock").alias("previous_stock"),
            F.sum("stock").alias("stock"),
        )
        .filter("previous_stock IS DISTINCT FROM stock")
        .withColumn("change_kind", change_kind)
    )


def find_missing_snapshots(stock_df: DataFrame, as_of: date) -> DataFrame:
    """Find missing dates from each team's first snapshot through ``as_of``, with the last snapshot before each gap."""
    next_snapshot_date = F.lead("last_sent_on").over(
        Window.partitionBy("team_id").orderBy("last_sent_on")
    )
    return (
        stock_df.filter(F.col("snapshot_date") <= as_of)
        .groupBy("team_id", F.col("snapshot_date").alias("last_sent_on"))
        .agg(F.count("*").alias("last_line_count"))
        .withColumn(
            "silent_until", F.coalesce(F.date_sub(next_snapshot_date, 1), F.lit(as_of))
        )
        .filter("silent_until > last_sent_on")
        .withColumn(
            "missed_on",
            F.explode(F.sequence(F.date_add("last_sent_on", 1), "silent_until")),
        )
        .select("team_id", "missed_on", "last_sent_on", "last_line_count")
    )


def _add_first_line_per_total(domestic_df: DataFrame) -> DataFrame:
    first_lines = domestic_df.groupBy("domestic_sum").agg(
        F.min("first_line").alias("first_line_of_value")
    )
    return lookup_join(domestic_df, first_lines, ["domestic_sum"])


def _domestic_sum_if_first(line_col: str, first_line_col: str) -> Column:
    return F.when(
        F.col(line_col) == F.col(first_line_col), F.col("domestic_sum")
    ).otherwise(0.0)

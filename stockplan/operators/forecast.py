"""Demand forecasts.

Planners write forecasts in wide format, with a ``qty_YYYYMM`` column per month. An aggregated forecast has one
row per SKU and site with a ``series``: an array of (month, demand, cum_demand) in month order. Joins therefore
shuffle one row per SKU and site, and months are exploded or pivoted only at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.functions.codes import drop_zero_fraction, map_site
from stockplan.functions.dates import parse_month
from stockplan.functions.numbers import parse_decimal, total, whole_units
from stockplan.operators.keyed import drop_missing, lookup_join
from stockplan.settings import Settings, SiteRules, month_range

# Forecast sheet layout: a title row, then a header row with SKU, site label, an unused column and the months.
FORECAST_SHEET = "分站点预估"
HEADER_ROW = 2
FIRST_MONTH_CELL = 4

# In the primary forecast, uppercase US refers to the seller's own online store.
PRIMARY_SITE_NAMES = {"US": "官网"}


def month_column(prefix: str, month: date) -> str:
    """Return the wide-format column name for a month, such as ``qty_202105``."""
    return f"{prefix}_{month:%Y%m}"


def unpivot_forecast(
    wide_df: DataFrame,
    months: Sequence[date],
    keys: Sequence[str] = ("sku", "site_label"),
) -> DataFrame:
    """Unpivot to one row per input row and month, leaving ``qty`` unchanged and keeping nulls."""
    stack_args = ", ".join(
        f"DATE '{month}', {month_column('qty', month)}" for month in months
    )
    return wide_df.selectExpr(
        *keys, f"stack({len(months)}, {stack_args}) AS (month, qty)"
    )


def demand_series(months: Sequence[Column], quantities: Sequence[Column]) -> Column:
    """Build a series from exact monthly quantities. Running totals are truncated only after summing."""
    points = [
        F.struct(
            month.alias("month"),
            whole_units(qty).alias("demand"),
            whole_units(cum_qty).alias("cum_demand"),
        )
        for month, qty, cum_qty in zip(
            months, quantities, accumulate(quantities), strict=True
        )
    ]
    return F.array(*points).alias("series")


def aggregate_forecast(wide_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the demand series per SKU and site, summed over all labels of that site."""
    columns = [month_column("qty", month) for month in settings.months]
    site = map_site(F.col("site_label"), settings.site_rules).alias("site")
    sums = (
        drop_missing(wide_df, "sku", "site_label")
        .groupBy("sku", site)
        .agg(*(total(c).alias(c) for c in columns))
    )
    return sums.select(
        "sku",
        "site",
        demand_series([*map(F.lit, settings.months)], [*map(F.col, columns)]),
    )


def explode_demand_series(demand: DataFrame) -> DataFrame:
    """Explode each series into one row per month. A null or empty series yields one row with nulls."""
    return demand.select("*", F.inline_outer("series")).drop("series")


def pivot_demand_series(
    demand: DataFrame, months: Sequence[date], measures: Mapping[str, str]
) -> DataFrame:
    """Pivot each series to the planners' wide format. ``measures`` maps column prefixes to series fields."""
    month_exprs = [
        f"series[{index}].{field} AS {month_column(prefix, month)}"
        for prefix, field in measures.items()
        for index, month in enumerate(months)
    ]
    return demand.selectExpr("* EXCEPT (series)", *month_exprs)


def combine_forecasts(
    primary: DataFrame, manual: DataFrame, settings: Settings
) -> DataFrame:
    """Union the two wide forecasts and remove exact duplicates.

    Manual rows first get running totals and are truncated to whole units. Rows for the same SKU and site
    are all kept if they differ in any month.
    """
    columns = [
        month_column("qty", month)
        for month in month_range(settings.as_of, settings.forecast_months)
    ]
    running_totals = zip(
        settings.months, accumulate(F.zeroifnull(name) for name in columns)
    )
    total_cols = [
        whole_units(value).alias(month_column("predsum", month))
        for month, value in running_totals
    ]
    manual_with_totals = manual.select(
        "sku", "site", *(whole_units(name).alias(name) for name in columns), *total_cols
    )
    return (
        primary.replace(PRIMARY_SITE_NAMES, subset=["site"])
        .unionByName(manual_with_totals)
        .distinct()
    )


def forecast_books(sheet_rows: DataFrame, horizon: int) -> DataFrame:
    """Return ``issued_on``, ``months`` and any validation ``problem`` for each workbook with a forecast sheet."""
    header = F.when(F.col("row_no") == HEADER_ROW, F.struct("saved_on", "cells"))
    workbooks = (
        sheet_rows.filter(F.col("sheet") == FORECAST_SHEET)
        .groupBy("book_id")
        .agg(F.max(header).alias("header"))
        .select(
            "book_id",
            F.col("header.saved_on").alias("issued_on"),
            F.slice("header.cells", FIRST_MONTH_CELL, horizon).alias("headings"),
        )
        .withColumn("months", F.transform("headings", parse_month))
    )
    is_incomplete = F.size(F.array_compact("months")) < horizon
    return workbooks.withColumn(
        "problem",
        F.when(F.isnull("months"), "no header row").when(
            is_incomplete, "bad month heading"
        ),
    )


def parse_sheet_demand(
    sheet_rows: DataFrame, workbooks: DataFrame, horizon: int, rules: SiteRules
) -> DataFrame:
    """Parse monthly and cumulative demand per workbook, SKU and site, skipping invalid ``workbooks``."""
    columns = [f"qty_{index}" for index in range(horizon)]
    # Parse as decimals: as doubles, 0.7, 0.2 and 0.1 would sum to just under 1 and be truncated to 0.
    cells = (
        F.trim(F.get("cells", FIRST_MONTH_CELL - 1 + index)) for index in range(horizon)
    )
    quantities = [parse_decimal(cell, "decimal(38, 12)") for cell in cells]
    sku, label = F.get("cells", 0), F.get("cells", 1)
    sums = (
        sheet_rows.filter(
            (F.col("sheet") == FORECAST_SHEET) & (F.col("row_no") > HEADER_ROW)
        )
        .filter(sku.isNotNull() & label.isNotNull())
        .groupBy(
            "book_id",
            drop_zero_fraction(sku).alias("sku"),
            map_site(label, rules).alias("site"),
        )
        .agg(
            *(
                total(quantity).alias(name)
                for name, quantity in zip(columns, quantities)
            )
        )
    )
    valid_workbooks = workbooks.filter(F.isnull("problem")).select(
        "book_id", "issued_on", "months"
    )
    series = demand_series(
        [F.get("months", index) for index in range(horizon)], [*map(F.col, columns)]
    )
    return (
        lookup_join(sums, valid_workbooks, ["book_id"], "inner")
        .select(
            "book_id",
            "issued_on",
            "sku",
            "site",
            F.posexplode(series).alias("index", "point"),
        )
        .selectExpr(
            "book_id", "issued_on", "sku", "site", "index + 1 AS month_no", "point.*"
        )
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Compute the change in demand between consecutive issue dates per SKU, site and month.

    ``forecasts`` is already aggregated per workbook, so window partitions stay small and grouping by issue date first
    would add a shuffle for little gain. The window that compares issue dates also sums each date's workbooks.
    """
    keys = ["sku", "site", "month"]
    issue_window = Window.partitionBy(*keys).orderBy("issued_on")
    same_issue_window = issue_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        forecasts.select(
            *keys, "issued_on", F.sum("demand").over(same_issue_window).alias("demand")
        )
        .select(
            *keys,
            "issued_on",
            F.lag("issued_on").over(issue_window).alias("previous_issued_on"),
            "demand",
            F.lag("demand").over(issue_window).alias("previous_demand"),
        )
        .transform(drop_missing, "previous_issued_on")
        # Each workbook row holds its issue date's total, but only the first is compared with an earlier date.
        .filter(F.col("previous_issued_on") != F.col("issued_on"))
        .withColumn("revision", F.col("demand") - F.col("previous_demand"))
    )

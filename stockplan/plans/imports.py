"""Jobs that ingest a directory of the planners' Excel files into input tables for downstream jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockplan.functions.dates import parse_month
from stockplan.operators.forecast import FIRST_MONTH_CELL, FORECAST_SHEET, HEADER_ROW
from stockplan.session import make_temp_path, stage
from stockplan.settings import DEFAULT_SETTINGS, Settings, month_range
from stockplan.sinks.reports import write_report
from stockplan.sources import workbooks
from stockplan.sources.tables import forecast_schema


class ForecastSheetLayout(NamedTuple):
    """Location of a forecast in its workbook. The site column follows the SKU, and value columns are contiguous."""

    sheet: slice | str
    header_row: int
    sku_cell: int
    first_month_cell: int
    names_months: bool = False


FORECAST_SHEETS = {
    "site_forecasts": ForecastSheetLayout(
        FORECAST_SHEET, HEADER_ROW, 1, FIRST_MONTH_CELL, names_months=True
    ),
    "primary_forecasts": ForecastSheetLayout(
        workbooks.FIRST_SHEET, header_row=1, sku_cell=1, first_month_cell=3
    ),
    "manual_forecasts": ForecastSheetLayout(
        workbooks.FIRST_SHEET, header_row=1, sku_cell=2, first_month_cell=4
    ),
}


def import_forecast(
    spark: SparkSession,
    workbook_dir: str,
    *,
    table: str = "site_forecasts",
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Import a directory of workbooks into one of the three wide forecast tables, mapping columns by position.

    Fails if a workbook is missing the sheet or a header's month differs from the one expected for its column.
    Site forecasts require a valid header for every month; the other layouts also accept non-month text.
    """
    layout = FORECAST_SHEETS[table]
    schema = StructType.fromDDL(forecast_schema(table, settings))
    key_cols = schema.names[:2]
    value_fields = schema.fields[2:]
    rows_df = _read_workbook_rows(spark, workbook_dir, layout.sheet)

    months = month_range(
        settings.as_of, sum(field.name.startswith("qty_") for field in value_fields)
    )
    headers = F.max(
        F.when(F.col("row_no") == layout.header_row, workbooks.row_as_text())
    ).alias("headings")
    header_months = (
        parse_month(F.get("headings", layout.first_month_cell - 1 + i))
        for i in range(len(months))
    )
    is_strict = F.lit(layout.names_months)
    mismatches = [
        F.when(F.coalesce(actual != month, is_strict), month)
        for actual, month in zip(header_months, months)
    ]
    header_checks_df = (
        rows_df.groupBy("path")
        .agg(headers)
        .withColumn("misfit", F.coalesce(*mismatches))
    )
    if invalid_workbook := header_checks_df.filter("misfit IS NOT NULL").first():
        raise ValueError(
            f"{invalid_workbook.path} does not have {invalid_workbook.misfit:%Y-%m} where it belongs"
        )

    positions = {
        name: position for position, name in enumerate(key_cols, layout.sku_cell)
    }
    positions |= {
        field.name: position
        for position, field in enumerate(value_fields, layout.first_month_cell)
    }
    forecast_df = workbooks.pick_by_position(
        rows_df.filter(F.col("row_no") > layout.header_row), positions
    ).select(
        *map(workbooks.cell_text, key_cols),
        *(
            workbooks.cell_quantity(field.name).cast(field.dataType)
            for field in value_fields
        ),
    )
    return write_report(
        forecast_df,
        f"{out_dir or make_temp_path(spark, 'import')}/{table}.parquet",
        "parquet",
    )


def import_sheet_rows(
    spark: SparkSession, workbook_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Import a directory of historical forecasts and lookup lists into the untyped ``sheet_rows`` table."""
    rows_df = _read_workbook_rows(spark, workbook_dir, workbooks.ALL_SHEETS).filter(
        "row_no > 0"
    )
    sheet_rows_df = rows_df.select(
        F.xxhash64("path").alias("book_id"),
        F.to_date("modificationTime").alias("saved_on"),
        "sheet",
        "row_no",
        workbooks.row_as_text().alias("cells"),
    )
    return write_report(
        sheet_rows_df,
        f"{out_dir or make_temp_path(spark, 'import')}/sheet_rows.parquet",
        "parquet",
    )


def _read_workbook_rows(
    spark: SparkSession, workbook_dir: str, sheets: slice | str
) -> DataFrame:
    """Read rows from all workbooks, skipping Excel lock files.

    Missing or unreadable input raises an error, as it would otherwise be treated as zero demand.
    """
    files_df = spark.read.format("binaryFile").load(
        workbook_dir, recursiveFileLookup=True, pathGlobFilter="[!~]*.xls[xm]"
    )
    rows_df = stage(workbooks.read_workbooks(files_df, sheets))
    status_df = rows_df.groupBy("path").agg(
        (F.bool_and("opened") & (F.count("sheet") > 0)).alias("found")
    )
    worst_status = status_df.orderBy("found").first()
    if worst_status is None:
        raise ValueError(f"There are no workbooks in {workbook_dir}")
    if not worst_status.found:
        raise ValueError(
            f"{worst_status.path} is no readable workbook or lacks the sheet"
        )
    return rows_df

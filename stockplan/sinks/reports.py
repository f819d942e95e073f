"""Report exports in CSV, TSV, Excel and Parquet formats."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.session import stage
from stockplan.sinks.files import write_files
from stockplan.sinks.workbooks import to_workbooks

ReportFormat = Literal["csv", "tsv", "xlsx", "parquet"]

# Whitespace is significant in product codes, so values are not trimmed on write.
TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def safe_partition_value(col_name: str) -> Column:
    """Shorten long strings to a prefix plus a hash so they fit in a directory name, even after escaping."""
    shortened = F.concat_ws("~", F.substring(col_name, 1, 30), F.sha1(col_name))
    return F.when(F.octet_length(col_name) > 72, shortened).otherwise(F.col(col_name))


def write_report(
    df: DataFrame,
    path: str,
    file_format: ReportFormat = "csv",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous export, and return the materialized rows.

    The rows are fully materialized before the previous export is modified. Excel output includes a CSV manifest
    of workbook names and cannot be partitioned. Not every string fits in a directory name, so string partition
    columns are kept intact in the files and their directories are named ``by_<column>=<shortened value>``.
    """
    if file_format not in get_args(ReportFormat):
        raise ValueError(f"Unknown report format {file_format!r}")
    if file_format == "xlsx" and partition_by:
        raise ValueError("Workbooks cannot be partitioned")
    staged_df = output_df = stage(df)
    if file_format == "xlsx":
        output_df = write_files(to_workbooks(staged_df), path)
    elif partition_by:
        string_cols = [
            name
            for name, dtype in df.dtypes
            if name in partition_by and dtype == "string"
        ]
        partition_by = [
            f"by_{name}" if name in string_cols else name for name in partition_by
        ]
        partition_exprs = {
            f"by_{name}": safe_partition_value(name) for name in string_cols
        }
        output_df = output_df.withColumns(partition_exprs).hint(
            "rebalance", *partition_by
        )
    writer = (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    if file_format == "parquet":
        writer.parquet(path)
    else:
        writer.csv(path, sep="\t" if file_format == "tsv" else ",", **TEXT_OPTIONS)
    return staged_df

"""Readers for daily sales sharded by country and year into tables named ``sales_<country>_<year>``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.session import apply_sql_defaults
from stockplan.sources.database import Database, read_sql

TABLE_NAME_PATTERN = r"(?s)\Asales_(.*)_([0-9]+)\z"
TABLE_SCHEMA = "sku string, purchase_date date, units_ordered bigint"


def read_yearly_sales(
    spark: SparkSession,
    root: str,
    years: Sequence[int],
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Read the Parquet tables at ``<root>/table=<name>`` for the given years and countries (default: all countries).

    Uses a single scan and parses ``country`` and ``table_year`` from the name. Partition pruning skips other tables.
    """
    apply_sql_defaults(spark)
    sales = (
        spark.read.schema(f"{TABLE_SCHEMA}, table string")
        .parquet(root)
        .select(
            F.regexp_extract("table", TABLE_NAME_PATTERN, 1).alias("country"),
            F.regexp_extract("table", TABLE_NAME_PATTERN, 2)
            .try_cast("int")
            .alias("table_year"),
            "sku",
            F.col("purchase_date").alias("sale_date"),
            F.col("units_ordered").alias("sales"),
        )
        .filter(F.col("table_year").isin(*years))
    )
    return (
        sales if countries is None else sales.filter(F.col("country").isin(*countries))
    )


def fetch_yearly_sales(
    spark: SparkSession,
    database: Database,
    table_template: str,
    years: Sequence[int],
    countries: Sequence[str],
) -> DataFrame:
    """Read the yearly sales tables over JDBC, substituting ``{country}`` and ``{year}`` into ``table_template``.

    Each read is partitioned by date range, and filters are pushed down to the database.
    """
    if not countries or not all(country.isalnum() for country in countries):
        raise ValueError("Name the countries to fetch, by codes of letters and digits")

    def read_shard(country: str, year: int) -> DataFrame:
        query = (
            f"SELECT * FROM {table_template.format(country=country, year=int(year))}"
        )
        return read_sql(spark, database, query, split_by="purchase_date").select(
            F.lit(country).alias("country"),
            F.lit(year).alias("table_year"),
            F.col("sku").cast("string"),
            F.col("purchase_date").cast("date").alias("sale_date"),
            F.col("units_ordered").cast("bigint").alias("sales"),
        )

    return reduce(
        lambda acc, df: acc.union(df), starmap(read_shard, product(countries, years))
    )

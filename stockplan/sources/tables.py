"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.filesystem import Folder
from stockplan.session import apply_sql_defaults
from stockplan.settings import Settings, month_range

SCHEMAS = {
    "order_items": """
        item_id bigint, table_year int, sku string, asin string, purchase_date timestamp_ntz,
        quantity bigint, item_unit_price double""",
    "product_stats": """
        stat_id bigint, country string, table_year int, sku string, asin string, category string,
        purchase_date date, units_ordered bigint, price double, market_cap double, ads_cpc double,
        acos double, loaded_at timestamp_ntz""",
    "stock_rows": """
        row_ord bigint, team_id bigint, snapshot_date date, ssku string, p_sku string, sto_name string,
        stockup double, oversea_storage double, sz_storage double, in_factory double, qc double,
        restock_cycle string, still_sold string, grade string""",
    "sku_map": "sku string, p_sku string, ratio double",
    "sheet_rows": "book_id bigint, saved_on date, sheet string, row_no int, cells array<string>",
    "deliveries": "delivery_id bigint, team_id bigint, file_name string, modified_at timestamp_ntz, content binary",
    "order_drafts": "draft_id bigint, received_at timestamp_ntz, payload string",
    "queue_messages": """
        seq bigint, sent_at timestamp_ntz, publisher string, queue_name string, topic string, body string,
        correlation_id string, reply_to string""",
    "subscription_log": """
        change_id bigint, changed_at timestamp_ntz, publisher string, topic string, subscriber string,
        change_kind string""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

STREAM_OPTIONS = {
    # By default, the file source ignores files more than a week older than the latest file.
    "maxFileAge": "36500d",
    # Cap the micro-batch size so little progress is lost if the job stops while processing a backlog.
    "maxBytesPerTrigger": str(64 * 2**30),
}


def forecast_schema(name: str, settings: Settings) -> str:
    """Build the DDL schema of a wide forecast table, with month columns derived from the planning calendar."""
    months = [
        f"{month:%Y%m}"
        for month in month_range(settings.as_of, settings.forecast_months)
    ]
    horizon_months = months[: settings.horizon]
    columns_by_table = {
        "site_forecasts": [
            "sku string",
            "site_label string",
            *(f"qty_{month} double" for month in horizon_months),
        ],
        "manual_forecasts": [
            "sku string",
            "site string",
            *(f"qty_{month} double" for month in months),
        ],
        "primary_forecasts": [
            "sku string",
            "site string",
            *(f"qty_{month} bigint" for month in months),
            *(f"predsum_{month} bigint" for month in horizon_months),
        ],
    }
    return ", ".join(columns_by_table[name])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. The source feeds use NaN for missing numeric values."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: F.expr(f"if(isnan(`{name}`), NULL, `{name}`)") for name in float_cols}
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN with null.

    ``where`` is applied before NaN is replaced, which allows predicate pushdown on double columns.
    """
    apply_sql_defaults(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return nan_to_null(df.filter(where) if where else df)


def read_forecast(
    spark: SparkSession, data_dir: str, name: str, settings: Settings
) -> DataFrame:
    """Read a wide forecast table. Raise on missing month columns so they are not mistaken for zero demand."""
    apply_sql_defaults(spark)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(forecast_schema(name, settings)).parquet(path)
    if missing_cols := sorted(set(df.columns) - set(spark.read.parquet(path).columns)):
        raise ValueError(f"{name} lacks the columns {', '.join(missing_cols)}")
    return nan_to_null(df)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema, replacing NaN with null."""
    apply_sql_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).options(**STREAM_OPTIONS)
    # Braces turn the path into a glob, so the file source also accepts a single file. Another stream's output
    # needs the literal path, or Spark bypasses its metadata log and picks up files from failed attempts.
    is_stream_output = Folder(spark, data_dir).matches(
        f"{name}.parquet/_spark_metadata"
    )
    return nan_to_null(
        reader.parquet(
            f"{data_dir}/{name if is_stream_output else '{' + name + '}'}.parquet"
        )
    )

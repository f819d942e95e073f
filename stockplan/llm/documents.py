"""Document helpers shared by the corpus operators: text sanitization, word patterns and join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# ASCII whitespace only: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text``, mapping null to an empty string and invalid UTF-8 to the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a key for joining results back to input rows. Distinguishes texts with null or duplicate ids."""
    content_hash = F.xxhash64(F.coalesce(F.col("text"), F.lit("")), *extra_cols)
    # Match the type the key has when read back, so joins avoid a cast that would invalidate their partitioning.
    return F.struct(doc_id(), content_hash).cast(ROW_KEY_TYPE).alias("key")


def repeat_rows(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``key``, inner join to ``copy_counts`` and emit each row ``copies`` times."""
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    unique_docs = keyed_docs.withColumn("first", is_first).filter("first")
    selected_docs = unique_docs.join(copy_counts.filter("copies > 0"), "key")
    return selected_docs.select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("row.*")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured partition count, for small but compute-heavy shuffles that Spark must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

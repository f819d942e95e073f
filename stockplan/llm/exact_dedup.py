"""Exact deduplication with separate handling of heavy hitters, using only built-in Spark functions.

A Misra-Gries sketch identifies frequent digests. These are counted exactly and their canonical rows are
broadcast, so their duplicates are resolved without a shuffle. All other digests are rare enough to shuffle.

Texts are duplicates if they match after collapsing each whitespace run to one space; null is treated as empty.
Each group keeps the row with the lowest ``doc_id``, nulls last. Exactly one row is kept in the case of a tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockplan.llm.documents import WHITESPACE_PATTERN, doc_id
from stockplan.session import stage

SKETCH_COUNTERS = 4096
MERGE_TASKS = 256


def text_digest() -> Column:
    """Return the SHA-256 digest of the normalized text as lowercase hex."""
    return F.sha2(
        F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITESPACE_PATTERN, " "),
        256,
    ).alias("text_sha256")


def duplicate_groups(docs: DataFrame, counters: int = SKETCH_COUNTERS) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``."""
    digests = _with_digests(docs)
    frequent_groups = F.broadcast(_resolve_frequent_groups(digests, counters))
    frequent_rows = digests.join(frequent_groups, "text_sha256").withColumn(
        "kept", F.col("place") == F.col("keep_place")
    )

    ordered_window = _digest_window("doc_id")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rare_rows = digests.join(frequent_groups, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(ordered_window) == 1,
        }
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return frequent_rows.select(columns).union(rare_rows.select(columns))


def drop_exact_duplicates(
    docs: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Deduplicate documents, preserving all columns. Duplicates of frequent texts are dropped before the shuffle."""
    frequent_groups = F.broadcast(
        _resolve_frequent_groups(_with_digests(docs), counters)
    )
    rows = docs.select(text_digest(), F.struct("*").alias("row"))
    candidates = rows.join(frequent_groups, "text_sha256", "left").filter(
        "group_size IS NULL OR row.doc_id <=> keep_id"
    )
    is_first = F.row_number().over(_digest_window("row.doc_id")) == 1
    return (
        candidates.select("row", is_first.alias("first"))
        .filter("first")
        .select("row.*")
    )


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` ``text_sha256`` values, including all with relative frequency above ``7 / counters``.

    ``approx_top_k`` is Spark's mergeable Misra-Gries sketch: when full, it decrements all counters and evicts
    those that reach zero. Each task builds one sketch, and the sketches are merged in two stages.
    """
    sketches = digests.groupBy(F.spark_partition_id() % MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(text_sha256, {counters})").alias("summary")
    )
    # approx_top_k_combine fails on empty partitions, so move the few remaining sketches to a single partition.
    merged = sketches.repartition(1).agg(
        F.expr(f"approx_top_k_combine(summary, {counters})").alias("summary")
    )
    items = merged.selectExpr(f"inline(approx_top_k_estimate(summary, {counters}))")
    return items.select(F.col("item").alias("text_sha256"))


def _with_digests(docs: DataFrame) -> DataFrame:
    """Materialize each row's digest once, with a unique row id (``place``) to distinguish identical rows."""
    return stage(
        docs.select(
            doc_id(), text_digest(), F.monotonically_increasing_id().alias("place")
        )
    )


def _resolve_frequent_groups(digests: DataFrame, counters: int) -> DataFrame:
    """Compute the exact group size and canonical row for each frequent digest. Return at most ``counters`` rows."""
    candidates = (
        digests.select("text_sha256")
        if digests.isEmpty()
        else frequent_digests(digests, counters)
    )
    grouped = digests.join(F.broadcast(candidates), "text_sha256", "left_semi").groupBy(
        "text_sha256"
    )
    frequent_groups = grouped.agg(
        F.min("doc_id").alias("keep_id"),
        F.min_by("place", F.struct(F.isnull("doc_id"), "doc_id", "place")).alias(
            "keep_place"
        ),
        F.count("*").alias("group_size"),
    )
    # Sketches depend on merge order, so materialize the result to give the frequent and rare branches the same groups.
    return stage(frequent_groups.filter("group_size > 1"))


def _digest_window(id_column: str) -> WindowSpec:
    return Window.partitionBy("text_sha256").orderBy(F.asc_nulls_last(id_column))

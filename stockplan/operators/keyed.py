"""Per-key lookups, aggregation and deduplication that stay parallel under data skew.

A window partitioned by the key would send all rows of a hot key to one task. These functions
aggregate instead, which reduces each key's rows before the shuffle, and join the result back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to about this many rows per group, sorting the rows takes no more memory than hashing their groups.
CROWDED_ROWS_PER_GROUP = 1.25


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that lets adaptive query execution split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate on
    the join keys does not. Null-safe keys are hashed differently, which forces that shuffle. Spark still
    broadcasts the lookup if its measured size is small enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    return rows.join(lookup.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def hashed_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left ``lookup_join`` on a hash of string or integer keys, which is cheaper to sort than the keys.

    The keys of rows with equal hashes are still compared, so hash collisions cannot cause false matches.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    left_hash, right_hash = (
        F.xxhash64(*(F.col(name).cast("string") for name in side))
        for side in (keys, aliases.values())
    )
    # Avoid combining the equalities with AND, as Spark would use them as sort keys again.
    keys_match = F.least(
        F.lit(True),
        *(F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(
        lookup.withColumnsRenamed(aliases),
        (left_hash == right_hash) & keys_match,
        "left",
    ).drop(*aliases.values())


def attach_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key get nulls."""
    return lookup_join(
        rows, drop_missing(rows, *keys).groupBy(*keys).agg(*aggregates), keys
    )


def is_in_skewed_partition(
    rows: DataFrame, keys: Sequence[str], group_cols: Sequence[str]
) -> Column:
    """Return a predicate for rows that a shuffle by ``keys`` sends to a partition with many duplicate ``group_cols``.

    Eagerly scans ``rows`` to estimate the skew, and collects at most one row per shuffle partition.
    """
    partition_id = F.pmod(
        F.hash(*keys), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    skewed_partitions = (
        rows.select(
            partition_id.alias("partition"), F.xxhash64(*group_cols).alias("group")
        )
        .groupBy("partition")
        .agg((F.count("*") / F.approx_count_distinct("group")).alias("rows_per_group"))
        .filter(F.col("rows_per_group") > CROWDED_ROWS_PER_GROUP)
    )
    return partition_id.isin([row.partition for row in skewed_partitions.collect()])


def drop_missing(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def first_non_null(column: str, order_by: str) -> Column:
    """Return an aggregate expression for a group's first non-null value."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col(order_by)))


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all columns. Nulls in ``order_by`` sort first."""
    return _row_per_key(rows, keys, order_by, F.min_by)


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, with all columns. Nulls in ``order_by`` sort first."""
    return _row_per_key(rows, keys, order_by, F.max_by)


def upsert_groups(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return all rows of each key's latest version. If both sides have that version, ``incoming`` takes precedence."""
    rows = existing.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True))
    )
    order_by = [*version_cols, "_incoming"]
    latest = last_row_per_key(rows.select(*keys, *order_by), keys, order_by)
    return lookup_join(rows, latest, [*keys, *order_by], "left_semi").drop("_incoming")


def filter_superseding_rows(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows of each key's latest version, unless ``existing`` has a newer one."""
    join_keys = [*keys, *version_cols]
    latest = last_row_per_key(
        existing.select(join_keys).union(incoming.select(join_keys)), keys, version_cols
    )
    return lookup_join(incoming, latest, join_keys, "left_semi")


def _row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )

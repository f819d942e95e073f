"""Globally ordered operations that avoid a single-partition sort.

Rows are range-partitioned into sorted blocks of similar size, regardless of key skew, and each block is
processed independently. The state a block needs from preceding blocks fits in one row, so the only
table that is scanned sequentially and broadcast has one row per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockplan.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

BLOCK_COLUMN = "_block"
POSITION_COLUMN = "_position"


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding a block ID and a position that is consecutive within each block.

    Block boundaries are sampled, so checkpoint the result before reusing it.
    """
    # Break ties by input partition ID so that a large run of identical rows can span several blocks.
    sort_cols = [*order_by, "_origin"]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    index_cols = {
        BLOCK_COLUMN: F.spark_partition_id(),
        POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    return sorted_df.drop("_origin").withColumns(index_cols)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    blocks = checkpoint(sort_into_blocks(df, order_by))
    block_sizes = blocks.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("size"), F.min(POSITION_COLUMN).alias("start")
    )
    preceding_count = F.zeroifnull(F.sum("size").over(_preceding_blocks_window()))
    offsets = block_sizes.select(
        BLOCK_COLUMN, (preceding_count - F.col("start") + 1).alias("_shift")
    )
    row_number = F.col(POSITION_COLUMN) + F.col("_shift")
    return blocks.join(F.broadcast(offsets), BLOCK_COLUMN).select(
        *df.columns, row_number.alias(output_col)
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the global cumulative sum of ``value_col``, including the current row."""
    sum_type = df.agg(F.sum(value_col)).schema[0].dataType
    sorted_df = sort_into_blocks(df, order_by).withColumn(
        output_col, F.zeroifnull(value_col).cast(sum_type)
    )
    blocks = checkpoint(_scan_within_blocks(sorted_df, output_col, _cumulative_sums))
    block_sums = blocks.groupBy(BLOCK_COLUMN).agg(
        F.max_by(output_col, POSITION_COLUMN).alias("sum")
    )
    offsets = block_sums.select(
        BLOCK_COLUMN,
        F.zeroifnull(F.sum("sum").over(_preceding_blocks_window()))
        .cast(sum_type)
        .alias("_carried"),
    )
    cumulative_sum = F.col("_carried") + F.col(output_col)
    return blocks.join(F.broadcast(offsets), BLOCK_COLUMN).select(
        *df.columns, cumulative_sum.alias(output_col)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: Sequence[str],
    *,
    forward: bool = False,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the nearest right row with the same keys, with nulls where there is no match.

    The match is the last right row at or before the left row, ordered by ``on`` and then ``tie_breakers``;
    with ``forward``, it is the first at or after it. Null keys and timestamps never match. Both sides are
    unioned and sorted, then the right values are forward-filled, which avoids a many-to-many range join.
    """
    join_cols = [*keys, *on]
    value_cols = [name for name in right.columns if name not in join_cols]
    is_joinable = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in join_cols))
    candidates = right.filter(is_joinable).select(
        *join_cols, F.struct(*keys, *value_cols).alias("_offer")
    )
    unioned = left.unionByName(candidates, allowMissingColumns=True)

    direction = F.desc if forward else F.asc
    tie_breaker_cols = [direction(f"_offer.{name}") for name in tie_breakers]
    sorted_df = sort_into_blocks(
        unioned, [*keys, *map(direction, on), F.isnull("_offer"), *tie_breaker_cols]
    )
    flagged = sorted_df.withColumn("_is_row", F.isnull("_offer"))
    blocks = checkpoint(_scan_within_blocks(flagged, "_offer", _forward_fill))

    preceding_candidates = (
        blocks.groupBy(BLOCK_COLUMN)
        .agg(F.max_by("_offer", POSITION_COLUMN).alias("_offer"))
        .select(
            BLOCK_COLUMN,
            F.last("_offer", ignorenulls=True)
            .over(_preceding_blocks_window())
            .alias("_inherited"),
        )
    )
    joined = blocks.filter("_is_row").join(
        F.broadcast(preceding_candidates), BLOCK_COLUMN
    )
    joined = joined.withColumn("_nearest", F.coalesce("_offer", "_inherited"))
    is_match = is_joinable & F.expr(
        " AND ".join(f"_nearest.`{key}` = `{key}`" for key in keys)
    )
    return joined.select(
        *left.columns,
        *(F.when(is_match, F.col("_nearest")[name]).alias(name) for name in value_cols),
    )


def _scan_within_blocks(
    blocks: DataFrame, column: str, scan_fn: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replace ``column`` with its prefix scan within each block, avoiding a window's extra shuffle and sort."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = []
        for batch in filter(len, batches):
            scanned = scan_fn(pa.concat_arrays([*carry, batch[column]]))[len(carry) :]
            carry = [scanned[-1:]]
            yield batch.set_column(
                batch.schema.get_field_index(column), column, scanned
            )

    return blocks.mapInArrow(scan_partition, blocks.schema.toNullable())


def _cumulative_sums(values: pa.Array) -> pa.Array:
    return pa.array(np.cumsum(values.to_numpy(zero_copy_only=False)), values.type)


def _forward_fill(values: pa.Array) -> pa.Array:
    return values.take(
        np.maximum.accumulate(np.where(values.is_valid(), np.arange(len(values)), 0))
    )


def _preceding_blocks_window() -> WindowSpec:
    return Window.orderBy(BLOCK_COLUMN).rowsBetween(Window.unboundedPreceding, -1)

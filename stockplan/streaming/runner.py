"""Helpers for running streaming queries with the available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockplan.session import sql_options
from stockplan.sources.tables import stream_table

# Streaming state grows with the product catalog, so store it on disk in RocksDB rather than on the heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(writer: DataStreamWriter, out_dir: str) -> None:
    """Process all available input, then stop. The next run resumes from the checkpoint in ``out_dir``."""
    writer.option("checkpointLocation", f"{out_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], out_dir: str
) -> None:
    """Run the stream with ``run_available_now``, calling ``handler`` on each micro-batch.

    A batch is committed only after ``handler`` returns. An interrupted batch is replayed with the same
    ID, so ``handler`` must be idempotent. Each batch is cached so that multiple actions read it only once.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    run_available_now(stream_df.writeStream.foreachBatch(process_cached_batch), out_dir)


def for_each_update(
    aggregated_df: DataFrame, handler: Callable[[DataFrame], None], out_dir: str
) -> None:
    """Run a streaming aggregation in update mode, calling ``handler`` on each micro-batch's updated rows.

    Works like ``for_each_batch``, but the rows are not cached, so ``handler`` should evaluate them only once.
    """
    with sql_options(aggregated_df.sparkSession, STATE_OPTIONS):
        run_available_now(
            aggregated_df.writeStream.outputMode("update").foreachBatch(
                lambda updates_df, _: handler(updates_df)
            ),
            out_dir,
        )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue messages with a ``sent_on`` date column. Redeliveries keep the original date."""
    return stream_table(spark, data_dir, "queue_messages").withColumn(
        "sent_on", F.to_date("sent_at")
    )

"""Exact top-k search with a KD-tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task processes one
shard and one block. Each query first searches a single shard. Its kth score there becomes a lower bound for all
other shards, which prunes bounding boxes early and keeps all but a few candidates out of the final shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stockplan.llm.documents import shuffle_partitions
from stockplan.llm.kd_tree import METRICS, KdTree
from stockplan.session import stage


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    *,
    skip_own_id: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 16384,
    leaf_size: int = 256,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` highest-scoring vectors per query.

    Both inputs have ``vec_id`` and an array column ``embedding``. ``metric`` is ``"inner_product"`` or
    ``"euclidean"`` (negative squared distance). Ties go to the smaller ``vec_id``. Integer vectors produce exact
    long scores, clamped to that type's range; other types produce doubles.

    Rows with a null ID, a null vector, or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Duplicate vectors all remain candidates, but queries are deduplicated by ID, keeping the minimum
    embedding.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and metric one of {', '.join(METRICS)}")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    search = _TileSearch(k, metric, skip_own_id, leaf_size, is_integral)
    vectors = _filter_valid_vectors(vectors)
    queries = stage(
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("embedding").alias("query"))
    )
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    vectors = vectors.withColumn(
        "shard", _hash_partition_id("vec_id", num_shards, "shard")
    )
    queries = queries.withColumn(
        "home", _hash_partition_id("query_id", num_shards, "home")
    )

    initial_queries = queries.withColumns(
        {"shard": F.col("home"), "floor": F.lit(None).cast(search.score_type)}
    )
    initial_hits = stage(
        _rank_top_k(
            search.run(vectors, initial_queries, math.ceil(num_blocks / num_shards)), k
        )
    )
    min_scores = initial_hits.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    fanout_queries = (
        queries.join(min_scores, "query_id", "left")
        .withColumn("shard", _explode_partition_ids(num_shards))
        .filter("shard != home")
    )
    return _rank_top_k(
        search.run(vectors, fanout_queries, num_blocks).unionByName(
            initial_hits.drop("rank")
        ),
        k,
    )


@dataclass(frozen=True)
class _TileSearch:
    k: int
    metric: str
    skip_own_id: bool
    leaf_size: int
    whole: bool

    @property
    def score_type(self) -> str:
        return "bigint" if self.whole else "double"

    def run(self, vectors: DataFrame, queries: DataFrame, num_blocks: int) -> DataFrame:
        """Search each shard with its assigned queries, split into ``num_blocks`` blocks."""
        inputs = (
            vectors.withColumn("block", _explode_partition_ids(num_blocks)),
            queries.withColumn(
                "block", _hash_partition_id("query_id", num_blocks, "block")
            ),
        )
        num_partitions = shuffle_partitions(vectors.sparkSession)
        shards, blocks = (
            df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for df in inputs
        )
        schema = f"query_id bigint, vec_id bigint, score {self.score_type}"
        return shards.cogroup(blocks).applyInArrow(
            lambda vectors, queries: self._search(vectors, queries), schema
        )

    def _search(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return self._hits(*np.empty((3, 0), np.int64))
        vectors, queries = self._matrices(shard["embedding"], block["query"])
        query_ids = block["query_id"].to_numpy()
        min_scores = block["floor"].fill_null(0).to_numpy().astype(queries.dtype)
        min_scores[block["floor"].is_null().to_numpy()] = -np.inf
        tree = KdTree(shard["vec_id"].to_numpy(), vectors, self.metric, self.leaf_size)
        hits = tree.search(
            queries, self.k, min_scores, query_ids if self.skip_own_id else None
        )
        return self._hits(
            query_ids[hits.filled.nonzero()[0]],
            hits.ids[hits.filled],
            hits.scores[hits.filled],
        )

    def _hits(
        self, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        if self.whole:
            scores = scores.astype(np.longdouble).clip(
                np.iinfo(np.int64).min, np.iinfo(np.int64).max
            )
        scores = scores.astype(np.int64 if self.whole else np.float64)
        return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})

    def _matrices(self, *columns: pa.ChunkedArray) -> list[np.ndarray]:
        """Build zero-padded matrices of equal width, using float64 unless integer scores could lose precision."""
        lengths = [pc.list_value_length(column).to_numpy() for column in columns]
        values = [pc.list_flatten(column).to_numpy() for column in columns]
        width = max(int(sizes.max(initial=1)) for sizes in lengths)
        max_abs = max(np.abs(flat.astype(float)).max(initial=0) for flat in values)
        dtype = (
            np.longdouble
            if self.whole and 16 * width * max_abs**2 >= 2**53
            else np.float64
        )
        matrices = [np.zeros((len(sizes), width), dtype) for sizes in lengths]
        for matrix, sizes, flat in zip(matrices, lengths, values):
            matrix[np.arange(width) < sizes[:, None]] = flat
        return matrices


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id") & is_finite
    )


def _hash_partition_id(id_column: str, num_partitions: int, salt: str) -> Column:
    return F.pmod(F.xxhash64(id_column, F.lit(salt)), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )

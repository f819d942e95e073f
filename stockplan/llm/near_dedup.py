"""Near-duplicate detection with HyperMinHash.

Two documents share an edge if the Jaccard similarity of their word shingles reaches a threshold, and the edges
define connected components. Documents with identical shingle sets are first deduplicated to one node. Nodes whose
sketches match in an LSH band share a bucket; a collision-corrected estimate prunes unlikely candidates, and the
rest are verified against their full shingle sets.

Buckets are never expanded into all pairs. A bucket's nodes are first compared with one pivot, which resolves a group
of duplicates in linear time. If a bucket still spans several components, they are compared with each other in
tiles of bounded size, which emit only the edges that merge components. Every pair in a bucket is therefore either
compared or already connected, regardless of bucket size.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle length becomes one shingle,
and a text that is null or has no words matches nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.llm.arrays import (
    chunks,
    from_byte_buffer,
    to_byte_buffer,
    counts_to_offsets,
    concat_ranges,
)
from stockplan.llm.documents import (
    ROW_KEY_TYPE,
    repeat_rows,
    row_key,
    shuffle_partitions,
    sanitized_text,
)
from stockplan.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    may_reach_threshold,
    build_shingle_sets,
    build_sketches,
)
from stockplan.operators.graph import connected_components, relabel
from stockplan.operators.keyed import lookup_join
from stockplan.session import stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Approximate limits on nodes and shingles per block, whichever is reached first. A tile holds two blocks.
BLOCK_NODES = 512
BLOCK_SHINGLES = 500_000

EDGE_SCHEMA = "a bigint, b bigint"


def near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` flag and ``key``.

    ``component_id`` is the smallest id in the row's component, with nulls last. Exactly one row with that id is
    marked as kept in each component, even if the input contains duplicate rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive and threshold in (0, 1]")
    matcher = _SimilarityMatcher(words, threshold)
    texts = docs.select(row_key(), sanitized_text())
    sketches = texts.mapInArrow(
        matcher.sketch, f"key {ROW_KEY_TYPE}, size bigint, digest binary, sketch binary"
    )
    rows = stage(sketches.withColumn("place", F.monotonically_increasing_id()))

    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "place")
    shingle_sets = rows.filter("size > 0").groupBy("digest", "size")
    shingle_sets = shingle_sets.agg(
        F.min(sort_key).alias("first"), F.first("sketch").alias("sketch")
    )
    nodes = stage(shingle_sets.withColumn("node", F.col("first.place")))

    components = nodes.select("digest", "first", "node")
    for component_mapping in _build_component_mappings(
        nodes, texts, matcher, block_nodes
    ):
        components = relabel(components, "node", component_mapping)
    representatives = components.groupBy("node").agg(F.min("first").alias("winner"))
    representatives = lookup_join(components, representatives, ["node"]).select(
        "digest", "winner"
    )
    return rows.join(representatives, "digest", "left").selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "coalesce(winner.key.doc_id, key.doc_id) AS component_id",
        "coalesce(winner.place, place) = place AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns."""
    representatives = near_duplicate_groups(docs, words, threshold).filter("kept")
    return repeat_rows(
        docs,
        row_key(),
        representatives.groupBy("key").agg(F.count("*").alias("copies")),
    )


def _build_component_mappings(
    nodes: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Return two mappings that, applied in order, give all nodes in a component the same label."""
    bands = nodes.select("node", "sketch").mapInArrow(
        matcher.bands, "node bigint, bucket bigint"
    )
    pivots = (
        bands.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    members = stage(
        lookup_join(bands, pivots, ["bucket"], "inner").filter("node != pivot")
    )

    candidate_ids = members.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_nodes = nodes.join(candidate_ids, "node").select(
        "first.key", "node", "size", "sketch"
    )
    candidates = stage(
        candidate_nodes.join(texts, "key").drop("key").dropDuplicates(["node"])
    )

    pairs = members.selectExpr("pivot AS a", "node AS b").distinct()
    likely_pairs = _join_pair_nodes(pairs, candidates.drop("text")).mapInArrow(
        matcher.estimate, EDGE_SCHEMA
    )
    edges = _join_pair_nodes(
        likely_pairs, candidates.select("node", "text")
    ).mapInArrow(matcher.verify, EDGE_SCHEMA)
    component_mapping = stage(connected_components(edges))

    remaining = relabel(
        members.filter("nodes > 2").selectExpr("bucket", "node", "node AS leader"),
        "leader",
        component_mapping,
    )
    remaining = remaining.join(candidates.select("node", "size"), "node")
    tile_keys = ["bucket", "low_block", "high_block"]
    tiles = _assign_tiles(stage(remaining), block_nodes).join(candidates, "node")
    tiles = tiles.repartition(
        shuffle_partitions(nodes.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return component_mapping, connected_components(
        tiles.applyInArrow(lambda tile: matcher.connect(tile), EDGE_SCHEMA)
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    other_nodes = nodes.toDF("b", *(f"other_{name}" for name in nodes.columns[1:]))
    return pairs.join(nodes.withColumnRenamed("node", "a"), "a").join(other_nodes, "b")


def _assign_tiles(members: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition buckets that span multiple components into blocks, and replicate each block to its tiles.

    The nodes of a bucket's largest component form the last blocks, which are not compared with one another.
    """
    load = F.greatest(
        F.lit(1 / block_nodes), F.least(F.col("size") / BLOCK_SHINGLES, F.lit(1))
    ).cast("decimal(12, 9)")
    components = members.groupBy("bucket", "leader").agg(F.sum(load).alias("load"))
    buckets = components.groupBy("bucket").agg(
        F.max_by("leader", F.struct("load", "leader")).alias("largest"),
        F.ceil(F.sum("load") - F.max("load")).cast("int").alias("outer_blocks"),
        F.when(F.sum("load") > 1, F.ceil(F.max("load")))
        .otherwise(0)
        .cast("int")
        .alias("inner_blocks"),
    )
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    node_hash = F.hash("node")
    is_inner = (F.col("leader") == F.col("largest")) & (inner_blocks > 0)
    assignments = lookup_join(
        members, buckets.filter(outer_blocks > 0), ["bucket"], "inner"
    ).select(
        "bucket",
        "node",
        "leader",
        F.when(is_inner, outer_blocks + F.pmod(node_hash, inner_blocks))
        .otherwise(F.pmod(node_hash, outer_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    tile_columns = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return assignments.withColumns(tile_columns).drop("partner")


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Executor-side matching steps for a given shingle length and similarity threshold."""

    words: int
    threshold: float

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], self.words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            registers = build_sketches(shingles, offsets)
            packed = from_byte_buffer(
                registers, np.arange(len(offsets)) * registers[0].nbytes
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "sketch": packed,
                }
            )

    def bands(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(_unpack_registers(batch["sketch"]), self.threshold).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                    "bucket": keys.ravel(),
                }
            )

    def estimate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            registers = _unpack_registers(pairs["sketch"]), _unpack_registers(
                pairs["other_sketch"]
            )
            sizes = pairs["size"].to_numpy(), pairs["other_size"].to_numpy()
            yield pairs.select(["a", "b"]).filter(
                may_reach_threshold(*registers, *sizes, self.threshold)
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in chunks(batches):
            shingle_sets = build_shingle_sets(
                pa.concat_arrays([pairs["text"], pairs["other_text"]]), self.words
            )
            is_similar = [
                self._similar(*shingle_sets, row, np.array([len(pairs) + row]))[0]
                for row in range(len(pairs))
            ]
            yield pairs.select(["a", "b"]).filter(np.array(is_similar))

    def connect(self, tile: pa.Table) -> pa.Table:
        """Return edges between component labels that merge all components connected by a similar pair in this tile."""
        columns = {name: tile[name].combine_chunks() for name in tile.column_names}
        initial_labels, blocks, sizes = (
            columns[name].to_numpy() for name in ("leader", "block", "size")
        )
        registers = _unpack_registers(columns["sketch"])
        keys = band_keys(registers, self.threshold).view(np.int64)
        earlier_bands = keys[:, : np.argmax(keys[0] == columns["bucket"][0].as_py())]

        labels = initial_labels.copy()
        shingle_sets = None
        edges = set()
        is_pending = blocks == columns["high_block"][0].as_py()
        for row in np.flatnonzero(blocks == columns["low_block"][0].as_py()):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[row]))
            # A pair that shares several buckets is compared only in the first one.
            candidates = candidates[
                ~(earlier_bands[candidates] == earlier_bands[row]).any(axis=1)
            ]
            candidates = candidates[
                may_reach_threshold(
                    registers[row],
                    registers[candidates],
                    sizes[row],
                    sizes[candidates],
                    self.threshold,
                )
            ]
            if len(candidates):
                shingle_sets = shingle_sets or build_shingle_sets(
                    columns["text"], self.words
                )
                matched_labels = np.unique(
                    labels[candidates[self._similar(*shingle_sets, row, candidates)]]
                )
                edges.update((labels[row], label) for label in matched_labels)
                labels[np.isin(labels, matched_labels)] = labels[row]
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T.copy()), ["a", "b"]
        )

    def _similar(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        row: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` whose Jaccard similarity with ``row`` reaches the threshold.

        The comparison uses the full shingle sets and integer arithmetic.
        """
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_shingles = shingles[concat_ranges(offsets[candidates], sizes)]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        min_jaccard = Fraction(self.threshold).limit_denominator(10**6)
        return min_jaccard.denominator * intersection_sizes >= min_jaccard.numerator * (
            len(row_shingles) + sizes - intersection_sizes
        )


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return to_byte_buffer(packed)[0].view(np.uint16).reshape(-1, BUCKETS)

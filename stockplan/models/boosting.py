"""Histogram-based gradient-boosted regression trees, trained for several hyperparameter sets at once.

``GBTRegressor`` caches several objects per row and model, and scans them once per model and tree level. Here a cached
row holds one byte per feature, its label and one prediction per model, and all models share each pass. The driver
receives only a fixed-size sample for the bin edges and the per-node histograms. The results are MLlib models with the
same trees that ``GBTRegressor`` would produce.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from stockplan.filesystem import Folder
from stockplan.session import (
    make_temp_path,
    get_shared_folder,
    register_module_by_value,
)

register_module_by_value(__name__)

BINS = 32
MIN_LEAF_ROWS = 10
SAMPLE_ROWS = 10_000
SEED = 7
# The sampling seed that MLlib derives from ``SEED``, so that both implementations choose the same bins.
SAMPLE_SEED = -1256151688

# Each pass does little work per row, so beyond a few tasks it is more efficient to increase the task size.
FEW_TASKS = 24
MAX_TASK_ROWS = 1_000_000
BLOCK_BATCHES = 16
SUMS_PER_MERGE = 100
CHECKPOINT_TREES = 25

NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters."""

    max_depth: int = 4
    learning_rate: float = 0.2
    trees: int = 20

    def weight(self, tree_id: int) -> float:
        """Return the tree's ensemble weight. The first tree fits the labels directly and has weight 1."""
        return float(self.learning_rate) if tree_id else 1.0


class _Block(NamedTuple):
    """A block of examples, with one row of ``bins`` per feature and one row of ``predictions`` per model."""

    bins: np.ndarray
    labels: np.ndarray
    predictions: np.ndarray


class _Node(NamedTuple):
    """A tree node. ``sums`` holds the count, sum and sum of squares of the targets.

    Rows with a bin up to ``last_bin`` go to node ``left``, and the rest go to ``left + 1``.
    """

    sums: np.ndarray
    gain: float = -1.0
    feature: int = -1
    last_bin: int = -1
    left: int = -1


# Nodes in breadth-first order.
_Tree = list[_Node]


def boost(
    examples: DataFrame, row_count: int, configs: Sequence[Boosting]
) -> list[GBTRegressionModel]:
    """Train one model per config on the ``features`` array and ``label`` of all ``row_count`` materialized examples."""
    if not all(
        config.max_depth >= 0 and 0 < config.learning_rate <= 1 and config.trees > 0
        for config in configs
    ):
        raise ValueError(
            "Boosting needs at least one tree, a depth of 0 or more and a learning rate in (0, 1]"
        )
    spark = examples.sparkSession
    get_shared_folder(spark)
    edges = _compute_bin_edges(examples, row_count)
    packed = examples.select("features", "label").mapInArrow(
        partial(_pack_blocks, edges), "bins binary, labels binary"
    )
    packed = packed.coalesce(max(FEW_TASKS, math.ceil(row_count / MAX_TASK_ROWS)))
    prev_blocks = packed.rdd
    blocks = prev_blocks.map(partial(_unpack_block, len(configs)))
    ensembles = [[] for _ in configs]
    try:
        for tree_id in range(max((config.trees for config in configs), default=0)):
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if (tree_id + 1) % CHECKPOINT_TREES == 0:
                blocks.checkpoint()
            active_configs = {
                model_id: config
                for model_id, config in enumerate(configs)
                if tree_id < config.trees
            }
            trees = _grow_trees(
                blocks, active_configs, max(map(len, edges)) + 1, is_first=tree_id == 0
            )
            for model_id, tree in trees.items():
                ensembles[model_id].append(tree)
            prev_blocks.unpersist()
            weights = {
                model_id: config.weight(tree_id)
                for model_id, config in active_configs.items()
            }
            prev_blocks, blocks = blocks, blocks.map(
                partial(_add_predictions, trees, weights)
            )
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()
    return [
        _to_mllib_model(spark, ensemble, edges, config)
        for ensemble, config in zip(ensembles, configs)
    ]


def _compute_bin_edges(examples: DataFrame, row_count: int) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature from a sample."""
    spark, features, fraction = (
        examples.sparkSession,
        examples.select("features")._jdf,
        min(SAMPLE_ROWS / row_count, 1),
    )
    if fraction < 1:
        sampled = features.javaRDD().sample(False, fraction, SAMPLE_SEED)
        features = spark._jsparkSession.createDataFrame(sampled, features.schema())
    sample = np.array([row.features for row in DataFrame(features, spark).collect()])
    return [_quantile_edges(column, fraction * row_count) for column in sample.T]


def _quantile_edges(sample: np.ndarray, expected_rows: float) -> np.ndarray:
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    # As in MLlib, infer the zero count as the expected sample size minus the nonzero count.
    if (zero_count := expected_rows - counts.sum()) > 1e-9:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = np.cumsum(counts)
    if len(midpoints) < BINS:
        return midpoints
    edges, target_count = [], expected_rows / BINS
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += expected_rows / BINS
    return np.array(edges)


def _pack_blocks(
    edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.concat_batches, batched(batches, BLOCK_BATCHES)):
        columns = batch["features"].flatten().to_numpy().reshape(-1, len(edges)).T
        bins = np.array(list(map(np.searchsorted, edges, columns)), np.uint8)
        yield pa.record_batch(
            {"bins": [bins.tobytes()], "labels": [batch["label"].to_numpy().tobytes()]}
        )


def _unpack_block(num_models: int, packed: tuple[bytes, bytes]) -> _Block:
    bins = np.frombuffer(packed[0], np.uint8)
    labels = np.frombuffer(packed[1])
    return _Block(
        bins.reshape(-1, len(labels)), labels, np.zeros((num_models, len(labels)))
    )


def _grow_trees(
    blocks: RDD, configs: dict[int, Boosting], num_bins: int, is_first: bool
) -> dict[int, _Tree]:
    """Grow the next tree of every model, with one pass over the data per tree level."""
    trees = {model_id: [_Node(np.zeros(3))] for model_id in configs}
    level_starts, depth = dict.fromkeys(configs, 0), 0
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), SUMS_PER_MERGE))
    )
    while level_starts:
        block_histograms = blocks.map(
            partial(_build_level_histograms, trees, level_starts, num_bins, is_first)
        )
        histograms = block_histograms.treeReduce(
            lambda acc, x: {key: acc[key] + x[key] for key in acc}, reduce_depth
        )
        next_level_starts, depth = {}, depth + 1
        for model_id, start in level_starts.items():
            tree, stop = trees[model_id], len(trees[model_id])
            for node_id in range(start, stop):
                _split_node(
                    tree,
                    node_id,
                    histograms[model_id][:, :, node_id - start],
                    may_split=depth <= configs[model_id].max_depth,
                )
            if len(tree) > stop and depth < configs[model_id].max_depth:
                next_level_starts[model_id] = stop
        level_starts = next_level_starts
    return trees


def _build_level_histograms(
    trees: dict[int, _Tree],
    level_starts: dict[int, int],
    num_bins: int,
    is_first: bool,
    block: _Block,
) -> dict[int, np.ndarray]:
    """Compute the target count, sum and sum of squares by feature, node and bin for each growing tree's last level."""
    histograms = {}
    for model_id, start in level_starts.items():
        # Trees after the first fit the negative gradient of the squared error.
        targets = (
            block.labels
            if is_first
            else 2 * (block.labels - block.predictions[model_id])
        )
        stat_weights, num_nodes = (None, targets, targets * targets), len(
            trees[model_id]
        )
        node_offsets = (
            _assign_leaves(trees[model_id], block.bins).astype(np.intp) * num_bins
        )
        flat_idx, totals = np.empty_like(node_offsets), np.empty(
            (3, len(block.bins), num_nodes * num_bins)
        )
        for feature, bins in enumerate(block.bins):
            np.add(node_offsets, bins, out=flat_idx)
            totals[:, feature] = [
                np.bincount(flat_idx, weights, num_nodes * num_bins)
                for weights in stat_weights
            ]
        histograms[model_id] = totals.reshape(3, -1, num_nodes, num_bins)[:, :, start:]
    return histograms


def _split_node(
    tree: _Tree, number: int, histogram: np.ndarray, may_split: bool
) -> None:
    """Apply the split with the largest variance reduction, if any. Ties go to the first feature and bin."""
    left = np.cumsum(histogram, axis=2)
    right = left[:, :, -1:] - left
    if number == 0:
        tree[0] = _Node(left[:, 0, 0] + right[:, 0, 0])
    parent = tree[number].sums
    gains = (
        _variance(parent)
        - left[0] / parent[0] * _variance(left)
        - right[0] / parent[0] * _variance(right)
    )
    gains[np.minimum(left[0], right[0]) < MIN_LEAF_ROWS] = 0
    feature, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    if may_split and gains.max() > 0 and abs(_variance(parent)) >= np.finfo(float).eps:
        tree[number] = _Node(parent, float(gains.max()), feature, last_bin, len(tree))
        tree.extend(
            _Node(child[:, feature, last_bin].copy()) for child in (left, right)
        )


def _variance(sums: np.ndarray) -> np.ndarray:
    count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / count) / count


def _assign_leaves(tree: _Tree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row."""
    leaf_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(tree)))
    for node_id, node in enumerate(tree):
        if node.left > 0:
            child_offsets = (bins[node.feature] > node.last_bin) + leaf_ids.dtype.type(
                node.left - node_id
            )
            leaf_ids += (leaf_ids == node_id) * child_offsets
    return leaf_ids


def _add_predictions(
    trees: dict[int, _Tree], weights: dict[int, float], block: _Block
) -> _Block:
    predictions = block.predictions.copy()
    for model_id, tree in trees.items():
        node_values = np.array(
            [node.sums[1] / node.sums[0] * weights[model_id] for node in tree]
        )
        predictions[model_id] += node_values.take(_assign_leaves(tree, block.bins))
    return block._replace(predictions=predictions)


def _to_mllib_model(
    spark: SparkSession,
    ensemble: list[_Tree],
    edges: list[np.ndarray],
    boosting: Boosting,
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them, since MLlib accepts prebuilt trees no other way."""

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        params = {
            "maxDepth": boosting.max_depth,
            "minInstancesPerNode": MIN_LEAF_ROWS,
            "seed": SEED,
            **params,
        }
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        param_maps = {"paramMap": params, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps({**header, "timestamp": 0, **param_maps, **sizes})

    def encode_node(number: int, node: _Node) -> tuple:
        count, total, _ = sums = node.sums.tolist()
        right, threshold = (
            (node.left + 1, [float(edges[node.feature][node.last_bin])])
            if node.left > 0
            else (-1, [])
        )
        stats = total / count, float(_variance(node.sums)), sums, int(count)
        return (
            number,
            *stats,
            node.gain,
            node.left,
            right,
            (node.feature, threshold, -1),
        )

    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

    params = {"maxIter": boosting.trees, "stepSize": float(boosting.learning_rate)}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(edges), numTrees=len(ensemble)
    )
    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    trees = [
        (tree_id, tree_metadata, boosting.weight(tree_id))
        for tree_id in range(len(ensemble))
    ]
    nodes = [
        (tree_id, encode_node(*node))
        for tree_id, tree in enumerate(ensemble)
        for node in enumerate(tree)
    ]
    path = make_temp_path(spark, "trees")
    create_df([(model_metadata,)], "value string").write.text(f"{path}/metadata")
    Folder(spark, path).remove_on_exit()
    create_df(trees, "_1 int, _2 string, _3 double").write.parquet(
        f"{path}/treesMetadata"
    )
    create_df(nodes, NODE_SCHEMA).write.parquet(f"{path}/data")
    return GBTRegressionModel.load(path)

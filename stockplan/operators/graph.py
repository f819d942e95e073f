"""Connected components of a graph given as an edge list.

Edges are contracted until none remain, which takes a number of iterations logarithmic in the longest path.
Each iteration is staged in shared storage, so losing an executor only reruns that executor's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.operators.keyed import first_row_per_key, lookup_join
from stockplan.session import register_module_by_value, stage

register_module_by_value(__name__)

# Approximate number of edges a task processes at once. Larger chunks need fewer iterations.
EDGES_PER_TASK = 200_000
BATCHES_PER_CHUNK = 20


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(member, leader)`` for each node connected to another node in the two-column ``raw_edges``.

    Nodes share a leader if and only if a path connects them. The leader is an arbitrary node of the component.
    """
    edges = stage(_to_undirected_edges(raw_edges.toDF("a", "b")))
    contractions = []
    while edge_count := edges.count():
        leaders = stage(
            _find_local_leaders(
                edges.coalesce(1 + edge_count // EDGES_PER_TASK), seed=len(contractions)
            )
        )
        contractions.append(leaders)
        edges = stage(
            _to_undirected_edges(relabel(relabel(edges, "a", leaders), "b", leaders))
        )

    components = contractions.pop() if contractions else edges.toDF("member", "leader")
    while contractions:
        components = relabel(contractions.pop(), "leader", components)
    return components


def relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders. Nodes without a leader are unchanged."""
    joined = lookup_join(df, leaders.toDF(column, "_leader"), [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find the lowest-ranked node reachable from each node within any single chunk of edges.

    In the worst case this is its lowest-ranked neighbor. Ranking by hash ensures even a sorted chain is still halved.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    candidates = ranked.mapInPandas(
        _connect_within_batches, f"member {node_type}, leader {node_type}, rank bigint"
    )
    return first_row_per_key(candidates, ["member"], ["rank", "leader"]).drop("rank")


def _connect_within_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for edges in map(pd.concat, batched(batches, BATCHES_PER_CHUNK)):
        endpoint_ranks = pd.Series(
            np.r_[edges.rank_a, edges.rank_b], index=np.r_[edges.a, edges.b]
        )
        ranks = endpoint_ranks[~endpoint_ranks.index.duplicated()].sort_values()
        a = ranks.index.get_indexer(edges.a)
        b = ranks.index.get_indexer(edges.b)
        leader = np.arange(len(ranks))
        while (leader[a] != leader[b]).any():
            np.minimum.at(
                leader,
                np.maximum(leader[a], leader[b]),
                np.minimum(leader[a], leader[b]),
            )
            while (leader != leader[leader]).any():
                leader = leader[leader]
        yield pd.DataFrame(
            {
                "member": ranks.index,
                "leader": ranks.index[leader],
                "rank": ranks.to_numpy()[leader],
            }
        )

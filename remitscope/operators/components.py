"""Connected components by randomised contraction.

In each step, every node selects the nearby node with the lowest random priority as its leader, and
edges are remapped to the leaders. On average this removes at least a quarter of the nodes for any
graph topology, so even a long chain needs only O(log n) steps, each on less data. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from remitscope.operators.lookup import lookup
from remitscope.sources.scratch import Snapshot, scratch_table, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the undirected edges (``a``, ``b``).

    Each component is identified by one of its nodes; which one is unspecified.
    """
    leader_maps = []
    while True:
        leader_maps.append(
            snapshot(_elect_leaders(edges, step=len(leader_maps)), scratch_table)
        )
        contracted = snapshot(_contract_edges(edges, leader_maps[-1]), scratch_table)
        if contracted.count == 0:
            break
        edges = contracted.rows

    components = leader_maps.pop()
    for leader_map in reversed(leader_maps):
        resolved = _join_leaders(leader_map.rows, "leader", components)
        components = snapshot(
            resolved.selectExpr("node", "coalesce(leader_leader, leader) AS leader"),
            scratch_table,
        )
    return components.rows.toDF("node", "component")


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    priorities = {
        f"{endpoint}_priority": xxhash64(lit(step), endpoint) for endpoint in "ab"
    }
    return (
        edges.select("a", "b")
        .withColumns(priorities)
        .mapInArrow(
            _local_leaders, f"node {node_type}, leader {node_type}, priority bigint"
        )
        .groupBy("node")
        .agg(F.min(struct("priority", "leader"))["leader"].alias("leader"))
    )


def _local_leaders(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node reachable using only the edges in its chunk."""
    for edges in chunks:
        encoded = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        priority = np.empty(len(encoded.dictionary), np.int64)
        priority[endpoints] = np.append(edges["a_priority"], edges["b_priority"])
        # Renumber nodes by priority, so the leader has the lowest index in its component.
        order = priority.argsort()
        nodes = encoded.dictionary.take(order)
        priority = priority[order]
        endpoints = order.argsort()[endpoints].reshape(2, -1)

        leader = np.arange(len(nodes))
        while (leader[endpoints[0]] != leader[endpoints[1]]).any():
            np.minimum.at(
                leader, leader[endpoints].max(axis=0), leader[endpoints].min(axis=0)
            )
            while (leader != leader[leader]).any():
                leader = leader[leader]
        columns = {
            "node": nodes,
            "leader": nodes.take(leader),
            "priority": priority[leader],
        }
        yield pa.record_batch(columns)


def _join_leaders(df: DataFrame, node_col: str, leaders: Snapshot) -> DataFrame:
    """Add the leader of the node in ``node_col`` as ``<node_col>_leader``."""
    renamed = replace(leaders, rows=leaders.rows.toDF(node_col, f"{node_col}_leader"))
    return lookup(df, renamed, [node_col])


def _contract_edges(edges: DataFrame, leaders: Snapshot) -> DataFrame:
    """Remap edge endpoints to their leaders, dropping self-loops and duplicates."""
    return (
        _join_leaders(_join_leaders(edges, "a", leaders), "b", leaders)
        .filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )

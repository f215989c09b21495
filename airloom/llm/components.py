"""Connected components, labelled by their minimum node id."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from airloom.llm.arrays import mix64
from airloom.llm.staging import stage_to_parquet
from airloom.llm.tallies import distinct


def find_connected_components(
    links: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return each `node` with the minimum node id in its component as `component_id`.

    `links` holds undirected edges (`a`, `b`); only nodes connected to another node are returned.

    Each iteration hash-partitions the edges evenly, regardless of node degree. Every task finds
    its local components and proposes a random leader for each. Nodes adopt the proposed leader
    with the lowest hash, and the remaining edges between leaders feed the next iteration. The
    number of iterations is logarithmic, even for a path graph.
    """
    labels = None
    edges = stage_to_parquet(_normalize_edges(links))
    for iteration in count():
        n_edges = edges.count()
        if iteration and not n_edges:
            break
        partition_key = pmod(xxhash64("a", "b"), lit(n_edges // links_per_task + 1))
        proposals = (
            edges.withColumns({"share": partition_key, "step": lit(iteration)})
            .groupBy("share")
            .applyInArrow(_propose_leaders, "node long, leader long, luck long")
        )
        leaders = stage_to_parquet(
            proposals.groupBy("node").agg(min_by("leader", "luck").alias("leader"))
        )
        labels = (
            stage_to_parquet(_relabel_nodes(labels, "leader", leaders))
            if iteration
            else leaders
        )
        if n_edges < links_per_task:
            break
        edges = stage_to_parquet(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
            )
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component_id"))
    return labels.join(component_ids, "leader").select("node", "component_id")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to each node's component id. Isolated nodes use their own id."""
    lookup = components.select(
        col("node").alias(node_col), col("component_id").alias("_found")
    )
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(output_col, coalesce("_found", node_col)).drop("_found")


def find_local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` of an in-memory graph with their component's minimum node."""
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return parents


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    return with_component(
        df, node_col, leaders.withColumnRenamed("leader", "component_id"), node_col
    )


def _propose_leaders(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]).astype(
        np.int64
    )
    hashes = mix64(mix64(endpoints.view(np.uint64)) + edges["step"][0].as_py())
    priorities, local_ids = distinct(hashes.view(np.int64))
    nodes = np.empty(len(priorities), np.int64)
    nodes[local_ids] = endpoints
    leaders = find_local_components(*np.split(local_ids, 2), len(nodes))
    return pa.table(
        {"node": nodes, "leader": nodes[leaders], "luck": priorities[leaders]}
    )

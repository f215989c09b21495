"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    xxhash64,
)

from airloom.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label every `node` in the edges (`a`, `b`) with a `component`, the id of one of its members.

    Each iteration contracts every node into the neighbour with the lowest hash, itself included.
    This shrinks the graph by a constant factor on average, so even a path graph takes O(log n)
    iterations. Each iteration is materialized, and high-degree nodes are only ever aggregated.
    """
    contractions = []
    edges = materialize(_symmetrize_edges(input_edges))
    for iteration in count():
        if edges.isEmpty():
            break
        neighbours = edges.select(
            col("a").alias("node"), explode(array("a", "b")).alias("to")
        )
        representative = min_by("to", xxhash64("to", lit(iteration)))
        representatives = materialize(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append(representatives)
        edges = materialize(
            _symmetrize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", representatives), "b", representatives
                )
            )
        )

    labels = edges.select(col("a").alias("node"), col("b").alias("component"))
    for representatives in reversed(contractions):
        labels = _relabel_nodes(representatives, "component", labels)
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.filter(col("a") != col("b")).select(inline(directions)).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    relabelled_df = df.join(lookup, column, "left").withColumn(
        column, coalesce("_label", column)
    )
    return relabelled_df.select(*df.columns)

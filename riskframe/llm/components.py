"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.documents import stored


def _select_parents(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's parent: the node with the smallest priority value among itself and its neighbours.

    The priority is the node id in step 0, and a hash that gives a new pseudorandom order in each later step.
    """

    def priority(node: Column) -> Column:
        return F.xxhash64(node, F.lit(step)) if step else node

    a, b = F.col("a"), F.col("b")
    min_endpoint = F.when(priority(a) < priority(b), a).otherwise(b)
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("parent")
    )
    return candidates.groupBy("node").agg(
        F.min_by("parent", priority(F.col("parent"))).alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    remapped_df = (
        edges.join(parents.toDF("a", "new_a"), "a")
        .join(parents.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
    )
    return remapped_df.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges `a`-`b` to the representative node of its `component`, ignoring self-loops.

    Each step merges nodes with the same parent, which removes a constant fraction of them on average, so the number
    of steps is logarithmic even for long chains. Each step is materialized, and neighbours are aggregated map-side.
    """
    edges = edges.select("a", "b").filter("a != b")
    parent_maps = []
    while not edges.isEmpty():
        parent_maps.append(stored(_select_parents(edges, len(parent_maps)), "parents"))
        edges = stored(_contract_edges(edges, parent_maps[-1]), "edges")

    labels = parent_maps.pop() if parent_maps else edges
    for parents in reversed(parent_maps):
        joined_df = parents.join(labels.toDF("parent", "root"), "parent", "left")
        labels = joined_df.select("node", F.coalesce("root", "parent"))
    return labels.toDF("node", "component")

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks as its parent the node with the lowest hash among itself and its
neighbours, and nodes with the same parent are merged. Any graph, even a long chain, loses a
constant fraction of its nodes per iteration, so the total work is linear in the number of edges.

The neighbours of a high-degree node are never shuffled to a single task: parents are chosen by
partial aggregation and looked up with a salted join.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.joins import lookup_join
from tallyflow.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.select(*endpoints).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.least(rank_a, rank_b).alias("rank"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "rank").alias("parent"))


def _contract(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their parents and drop the resulting self-loops."""
    node = F.explode(F.array("a", "b")).alias("node")
    endpoints = edges.select(F.struct("a", "b").alias("edge"), node)
    parents_by_edge = lookup_join(endpoints, parents, ["node"]).groupBy("edge")
    new_edges = parents_by_edge.agg(
        F.min("parent").alias("a"), F.max("parent").alias("b")
    )
    return new_edges.filter("a != b").select("a", "b").distinct()


def _resolve_roots(parents: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each parent with its root from later iterations, if it has one."""
    joined = lookup_join(parents, roots.toDF("parent", "root"), ["parent"])
    return joined.select("node", F.coalesce("root", "parent").alias("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest node (``group``) and size (``group_size``).

    ``edges`` has columns ``a`` and ``b`` of any sortable type. To include an isolated node, add a
    self-loop for it.
    """
    parent_stack = []
    edges = materialize(_normalize_edges(edges))
    for seed in count():
        parents = materialize(_choose_parents(edges, seed))
        parent_stack.append(parents)
        edges = materialize(_contract(edges, parents))
        if edges.isEmpty():
            break

    roots = parent_stack.pop()
    while parent_stack:
        roots = _resolve_roots(parent_stack.pop(), roots)
    roots = materialize(roots)
    components = roots.groupBy("parent").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return lookup_join(roots, components, ["parent"]).select(
        "node", "group", "group_size"
    )

"""Connected components using per-task union-find, merged level by level.

Each task runs union-find on its edges to build a forest. A node that appears in several tasks'
trees connects their roots, and this much smaller edge set is the input to the next level. Roots are
chosen by a hash seeded with the level, so even a long chain shrinks by a constant factor per level.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import mix64
from tallyflow.llm.groups import with_group_aggregates
from tallyflow.llm.tables import Store
from tallyflow.llm.tasks import Columns, rebatch_by_rows, map_partitions
from tallyflow.operators.joins import lookup_join

LINKS_PER_TASK = 100_000


def _compute_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with path compression."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def _link_to_roots(
    level: int, n_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Reduce each batch of ``n_links`` edges to one edge from each node ``a`` to its root ``b``."""
    for links in rebatch_by_rows(batches, n_links):
        endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
        _, first_indices, ranks = np.unique(
            mix64(mix64(endpoints) + level), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield {"a": nodes, "b": nodes[_compute_roots(*np.split(ranks, 2), len(nodes))]}


def find_roots(
    links: DataFrame, store: Store, links_per_task: int = LINKS_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` in column ``a`` or ``b`` of ``links`` to its component's ``root`` node."""
    links = store(links)
    n_tasks = -(-links.count() // links_per_task)

    def build_forest(df: DataFrame, n_links: int) -> DataFrame:
        return map_partitions(
            df, partial(_link_to_roots, level, n_links), "a long, b long"
        )

    if n_tasks <= 1:
        return store(
            build_forest(links.coalesce(1), links_per_task).toDF("node", "root")
        )

    # Map-side union-find leaves a high-degree node one edge per task instead of one per neighbour.
    both_directions = F.expr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
    shuffled = (
        build_forest(links, links_per_task)
        .select(both_directions)
        .repartition("a")
        .coalesce(n_tasks)
    )
    forest = store(
        build_forest(shuffled.sortWithinPartitions("a", "b"), 4 * links_per_task)
    )
    forest = store(with_group_aggregates(forest, ["a"], ["b"], parent=F.min("b")))

    root_links = (
        forest.filter("b != parent").select("b", "parent").distinct().toDF("a", "b")
    )
    parent_roots = find_roots(root_links, store, links_per_task, level + 1).toDF(
        "parent", "root"
    )
    resolved = lookup_join(forest, parent_roots, ["parent"]).select(
        "a", F.coalesce("root", "parent")
    )
    return store(resolved.toDF("node", "root").distinct())

"""Mine frequent itemsets up to a maximum size by extending prefixes one item at a time.

MLlib's FP-growth has no size limit and would enumerate every subset of a large, frequent basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.frames import union_by_name
from tallyflow.operators.joins import lookup_join
from tallyflow.operators.merges import sum_per_key
from tallyflow.scratch import materialize


def _frequent_extensions(projected: DataFrame, min_count: int) -> DataFrame:
    candidates = projected.select("prefix", F.explode("rest").alias("item"), "n")
    return sum_per_key(candidates, ["prefix", "item"]).filter(F.col("n") >= min_count)


def _project(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each frequent item in ``rest``, then sum the counts of duplicates."""
    frequent_items = extensions.groupBy("prefix").agg(
        F.collect_list("item").alias("usable")
    )
    pruned = lookup_join(projected, frequent_items, ["prefix"], "inner").select(
        "prefix", F.array_intersect("rest", "usable").alias("rest"), "n"
    )
    extended = pruned.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "n",
    )
    return sum_per_key(extended.filter(F.size("rest") > 0), ["prefix", "rest"])


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return itemsets of up to ``max_size`` items that occur in at least ``min_count`` baskets.

    Input and output have sorted, distinct ``items`` and a count ``n``. Only frequent itemsets are
    extended, and only with items that were frequent under the same prefix.
    """
    empty_prefix = F.slice("items", 1, 0)
    projected = baskets.select(
        empty_prefix.alias("prefix"), F.col("items").alias("rest"), "n"
    )
    itemsets = []
    for _ in range(max_size - 1):
        projected = materialize(projected)
        extensions = materialize(_frequent_extensions(projected, min_count))
        itemsets.append(extensions)
        projected = _project(projected, extensions)
    itemsets.append(_frequent_extensions(projected, min_count))
    return union_by_name(*itemsets).select(
        F.array_append("prefix", F.col("item")).alias("items"), "n"
    )

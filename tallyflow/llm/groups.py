"""Join group-level aggregates back to rows, using salting to handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.session import parallelism


def add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Add a ``salt`` that distributes each group across partitions and is stable on task retries."""
    n_salts = parallelism(df.sparkSession)
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)).cast("int")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add window-style group aggregates to each row without shuffling a group to one partition.

    Each task computes partial aggregates, and the result is joined back on every ``salt`` present
    in the group. The output is partitioned by ``keys`` and ``salt``. Keys must not be null.
    """
    df = add_salt(df, salt_cols)
    aggregates_df = df.groupBy(*keys).agg(
        F.collect_set("salt").alias("salt"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return df.join(aggregates_df.withColumn("salt", F.explode("salt")), [*keys, "salt"])

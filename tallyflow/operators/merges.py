"""Deduplication, insert and upsert strategies for merging new rows into a table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.frames import conform_to_schema
from tallyflow.operators.joins import null_safe_join, lookup_join


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return deduped_df.select(*keys, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Each task shuffles only one row per key."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Each task shuffles only one row per key."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def anti_join(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``target_df``, using null-safe equality."""
    return null_safe_join(
        source_df, target_df.select(*keys).distinct(), keys, "left_anti"
    )


def insert_if_absent(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows with new keys (first write wins). Expects one source row per key."""
    return target_df.unionByName(
        conform_to_schema(anti_join(source_df, target_df, keys), target_df.schema)
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update all matching target rows and insert new keys. Expects one source row per key.

    Columns missing from ``source_df`` keep their values. Duplicate target keys are preserved.
    """
    update_cols = [name for name in source_df.columns if name not in keys]
    joined_df = lookup_join(
        target_df, source_df.select(*keys, F.struct(*update_cols).alias("_new")), keys
    )
    new = F.col("_new")
    updated_df = joined_df.withColumns(
        {
            name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
            for name in update_cols
        }
    )
    return updated_df.drop("_new").unionByName(
        conform_to_schema(anti_join(source_df, target_df, keys), target_df.schema)
    )


def wrap_if_listed(field_mask_col: str, name: str) -> Column:
    """Wrap column ``name`` in a struct if the array ``field_mask_col`` lists it, else return null.

    The struct distinguishes a field explicitly set to null from one that is not updated.
    """
    return F.when(
        F.array_contains(field_mask_col, name), F.struct(F.col(name).alias("value"))
    )


def upsert_families(
    target_df: DataFrame,
    updates_df: DataFrame,
    row_key: str,
    families: Mapping[str, Sequence[str]],
    order_by: str,
    field_mask_col: str,
) -> DataFrame:
    """Apply partial updates, ordered by ``order_by``, to a table with one struct per column family.

    Each update sets only the fields in its ``field_mask_col`` array. New row keys are inserted.
    """
    latest_values = []
    for fields in families.values():
        for name in fields:
            value = wrap_if_listed(field_mask_col, name)
            latest = F.max_by(value, F.when(value.isNotNull(), F.col(order_by)))
            latest_values.append(latest.alias(f"_new_{name}"))
    joined_df = target_df.join(
        updates_df.groupBy(row_key).agg(*latest_values), row_key, "full"
    )

    def merge_field(family: str, name: str) -> Column:
        new = F.col(f"_new_{name}")
        return (
            F.when(new.isNull(), F.col(family)[name])
            .otherwise(new["value"])
            .alias(name)
        )

    return joined_df.select(
        row_key,
        *(
            F.struct(*(merge_field(family, name) for name in fields)).alias(family)
            for family, fields in families.items()
        ),
    )


def flatten_families(
    df: DataFrame, row_key: str, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Flatten column family structs into top-level columns. A null family yields null fields."""
    fields = [
        F.col(family)[name].alias(name)
        for family in families
        for name in families[family]
    ]
    return df.select(row_key, *fields)

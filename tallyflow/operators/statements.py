"""Execution of caller-supplied SQL statements."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.folders import Folder
from tallyflow.operators.frames import conform_to_schema, empty_dataframe
from tallyflow.scratch import create_scratch_folder
from tallyflow.sinks.append_log import AppendLog

logger = logging.getLogger(__name__)

GROUPS_PER_PLAN = 16
_ROW_WISE_PLAN_NODES = {"Project", "SubqueryAlias", "View", "Range"}


def run_statement(
    statement: str,
    views: Mapping[str, DataFrame],
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``views`` as temp views and run ``statement`` with ``:name`` parameters."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    spark = next(iter(views.values())).sparkSession
    return spark.sql(statement, args=dict(params) if params else None)


@contextmanager
def run_per_group(
    statement: str, rows: DataFrame, group: str, view: str
) -> Iterator[DataFrame]:
    """Run a query per value of the integer column ``group``, exposing that group's rows as ``view``.

    Yields the combined results, group column first, for use inside the ``with`` block. The query
    runs as a lateral subquery, which Spark decorrelates into one plan for all groups, with no join
    for projection-only queries. Spark does not support nested correlations, so queries with subquery
    expressions use a slower fallback that plans ``GROUPS_PER_PLAN`` groups at a time.
    """
    query = statement.strip().removesuffix(";")
    if (results := _try_lateral_join(query, rows, group, view)) is not None:
        yield results
        return
    logger.info(
        "this statement is run for %d groups at a time: %s", GROUPS_PER_PLAN, query
    )
    scratch_dir = create_scratch_folder(rows.sparkSession, "groups")
    try:
        yield _run_in_chunks(query, rows, group, view, scratch_dir)
    finally:
        scratch_dir.discard()


def _try_lateral_join(
    query: str, rows: DataFrame, group: str, view: str
) -> DataFrame | None:
    empty_df = conform_to_schema(rows.sparkSession.range(0), rows.drop(group).schema)
    plan = run_statement(query, {view: empty_df})._jdf.queryExecution().analyzed()
    if not plan.subqueriesAll().isEmpty():
        return None
    nodes = set(re.findall(r"^\W*(\w+)", plan.treeString(), re.MULTILINE))
    try:
        return _run_lateral_join(
            query, rows, group, view, "View" in nodes and nodes <= _ROW_WISE_PLAN_NODES
        )
    except AnalysisException:
        return None


def _run_lateral_join(
    query: str, rows: DataFrame, group: str, view: str, is_row_wise: bool
) -> DataFrame:
    source_view = f"grouped_{uuid.uuid4().hex}"
    columns = [name for name in rows.columns if name != group]
    if is_row_wise:
        outer_relation = source_view
        view_sql = "SELECT " + ", ".join(f"unit.{name} AS {name}" for name in columns)
    else:
        outer_relation = f"(SELECT DISTINCT {group} FROM {source_view})"
        view_sql = f"SELECT {', '.join(columns)} FROM {source_view} WHERE {group} = unit.{group}"
    lateral_sql = f"""
        SELECT unit.{group}, result.*
        FROM {outer_relation} unit, LATERAL (
            WITH {view} AS ({view_sql})
            SELECT * FROM (
                {query}
            )
        ) result
    """
    try:
        return run_statement(lateral_sql, {source_view: rows})
    finally:
        rows.sparkSession.catalog.dropTempView(source_view)


def _run_in_chunks(
    query: str, rows: DataFrame, group: str, view: str, scratch_dir: Folder
) -> DataFrame:
    """Partition rows on disk by group so each plan reads only its own, and save results per chunk."""
    spark = rows.sparkSession
    staging_dir = scratch_dir / "rows"
    rebalanced_df = rows.dropna(subset=[group]).hint("rebalance", group)
    rebalanced_df.write.parquet(staging_dir.path, partitionBy=group)
    schema = rows.drop(group).schema

    def query_group(value: str | None, group_df: DataFrame) -> DataFrame:
        group_literal = F.lit(value).cast(rows.schema[group].dataType)
        return run_statement(query, {view: group_df}).select(
            group_literal.alias(group), "*"
        )

    results = AppendLog(
        scratch_dir / "results",
        query_group(None, empty_dataframe(spark, schema)).schema,
    )
    for chunk_id, partition_names in enumerate(
        batched(staging_dir.names(), GROUPS_PER_PLAN)
    ):
        group_values = (name.partition("=")[2] for name in partition_names)
        group_dfs = (
            spark.read.schema(schema).parquet((staging_dir / name).path)
            for name in partition_names
        )
        result_dfs = map(query_group, group_values, group_dfs)
        results.append(reduce(DataFrame.union, result_dfs), str(chunk_id))
    return results.read()

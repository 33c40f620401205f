"""Helpers for building small DataFrames and comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, which needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    def normalize_timezone(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return list(
        zip(
            *(
                [normalize_timezone(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def _query_arrow_table(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def query_rows(sql: str, tables_dir: str) -> list[tuple]:
    return _to_tuples(_query_arrow_table(sql, tables_dir))


def _with_tolerance(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, with a small tolerance for floating-point values."""
    actual = Counter(collect_rows(actual) if isinstance(actual, DataFrame) else actual)
    expected = Counter(expected)

    def non_float_sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    unexpected = sorted((actual - expected).elements(), key=non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=non_float_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert actual_row == tuple(map(_with_tolerance, expected_row))


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    actual = df.toArrow()
    expected = _query_arrow_table(sql, tables_dir)

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


def assert_heavy_hitters(
    reported: list[tuple], exact_counts: Counter, one_in: int
) -> None:
    """Require all keys with frequency >= ``1 / one_in``, none far below, and close estimates."""
    threshold = exact_counts.total() / one_in
    estimates = {row[:3]: row[3] for row in reported}
    assert len(estimates) == len(reported)
    assert {row[4] for row in reported} == {exact_counts.total()}
    assert {
        key for key, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] <= estimate <= exact_counts[key] + threshold / 4
        assert exact_counts[key] >= threshold / 2

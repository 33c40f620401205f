"""Helpers for DataFrame schemas and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = str | StructType


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    row = F.lit(None).cast(as_struct(schema)).alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    input_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in as_struct(schema):
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        value = quoted_name if field.name in input_types else "NULL"
        if input_types.get(field.name) == field.dataType:
            columns.append(quoted_name)
        else:
            columns.append(
                f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted_name}"
            )
    return df.selectExpr(*columns)


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first

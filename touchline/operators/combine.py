"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    # A balanced union tree keeps the query plan shallow when there are hundreds of inputs.
    if mid := len(dfs) // 2:
        return union_all(dfs[:mid]).unionByName(
            union_all(dfs[mid:]), allowMissingColumns=True
        )
    return dfs[0]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job summary. With Arrow, reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to run with the configuration of ``spark``. A union inherits the session of its first input."""
    return create_small_dataframe(spark, [], df.schema.toDDL()).union(df)

"""Helpers to create and union DataFrames and estimate their size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tables up to this size on disk fit in a single task and can be broadcast.
SMALL_TABLE_BYTES = 16 * 1024 * 1024


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local Python rows.

    Using Arrow gives Spark exact size statistics and needs no Python workers to read the data.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def size_in_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: the source files' size, or a very large value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_one_task(rows: DataFrame) -> bool:
    """Return whether a DataFrame is known to fit in one task, without triggering a Spark job."""
    return not rows.isStreaming and size_in_bytes(rows) <= SMALL_TABLE_BYTES


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Balance partitions by row count.

Adaptive query execution (AQE) balances tasks by compressed size. Duplicate rows compress to almost
nothing, so AQE would assign all of them to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, when

from tripyard.operators.frames import create_literal_df
from tripyard.operators.joins import lookup_join

# Cap each task's output at about 100 MB of trips. Inputs below the minimum are not split.
MAX_TASK_ROWS = 2_500_000
MIN_TASK_ROWS = 25_000
_SALTS_PER_PARTITION = 16


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that caps rows per task and uses all cores if there is enough data."""
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS)
    return max(math.ceil(row_count / MAX_TASK_ROWS), parallelism, 1)


def salted_range_partition(
    rows: DataFrame, order: Sequence[Column | str], tasks: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, with roughly equal row counts per partition.

    A salt breaks ties, so a hot key is split across adjacent partitions. Omit ``tasks`` and let
    Spark choose the partition count only if there are no duplicate rows.
    """
    salted = rows.withColumn("_salt", _salt(rows))
    partitioned = salted.repartitionByRange(
        *([tasks] if tasks else []), *order, "_salt"
    )
    return partitioned.drop("_salt").sortWithinPartitions(*order)


def group_sizes(rows: DataFrame, key: str, *extra_keys: str) -> dict[object, int]:
    """Count rows per value of a low-cardinality key, such as a day or a month.

    With ``extra_keys``, the result is keyed by tuples.
    """
    counts = rows.groupBy(key, *extra_keys).count().collect()
    return {row[:-1]: row[-1] for row in counts} if extra_keys else dict(counts)


def repartition_by_group_size(
    rows: DataFrame, key: str, sizes: Mapping[object, int]
) -> DataFrame:
    """Repartition rows, keeping each small group in one partition and splitting large groups.

    ``sizes`` maps every value of ``key`` to an upper bound on its row count. Groups are assigned
    to tasks by cumulative row offset, with each task covering an equal range.
    """
    spark = rows.sparkSession
    total_rows = sum(sizes.values())
    # A task writes one file per group, so many groups need many tasks even if they are tiny.
    tasks = max(
        estimate_task_count(spark, total_rows),
        min(spark.sparkContext.defaultParallelism, len(sizes)),
    )
    rows_per_task = max(total_rows, 1) / tasks
    assignments, offset = [], 0
    for value, size in sizes.items():
        num_splits = max(round(size / max(rows_per_task, MIN_TASK_ROWS)), 1)
        assignments.append(
            (value, int((offset + size / num_splits / 2) / rows_per_task), num_splits)
        )
        offset += size

    schema = f"_value {dict(rows.dtypes)[key]}, _first_task int, _pieces int"
    assigned = lookup_join(
        rows,
        create_literal_df(spark, assignments, schema),
        {key: "_value"},
        nulls_match=True,
    )
    split_index = when(col("_pieces") > 1, _salt(rows) % col("_pieces")).otherwise(0)
    partition_id = col("_first_task") + split_index
    return (
        assigned.withColumn("_task", partition_id)
        .repartitionById(tasks, "_task")
        .select(rows.columns)
    )


def _salt(rows: DataFrame) -> Column:
    """Return a deterministic salt that, unlike a random one, is stable across task retries.

    The input partition ID spreads even duplicate rows. A row hash spreads rows within a partition,
    but over only a few buckets to avoid sending tiny shuffle blocks to thousands of tasks.
    """
    return spark_partition_id() + pmod(F.hash(*rows.columns), _SALTS_PER_PARTITION)

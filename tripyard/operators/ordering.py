"""Global row numbers and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tripyard.operators.balance import salted_range_partition
from tripyard.operators.frames import create_literal_df
from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize, new_work_folder

# Number of bits ``monotonically_increasing_id`` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    weight: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add the inclusive running total of the integer column ``weight``, sorted by ``order_by``.

    Without a weight, this is the 1-based row number. The range partitions are materialized so
    their boundaries cannot change between counting and numbering. One total per partition is
    collected to the driver.
    """
    spark = df.sparkSession
    local_row_number = monotonically_increasing_id() % 2**_ROW_OFFSET_BITS + 1
    partitioned_df = salted_range_partition(df, order_by, tasks).withColumns(
        {"_range": spark_partition_id(), "_place": local_row_number}
    )
    sorted_df = materialize(partitioned_df, new_work_folder(spark, "sorted"))
    totals = dict(
        sorted(sorted_df.groupBy("_range").agg(F.sum(weight or lit(1))).collect())
    )
    partition_offsets = create_literal_df(
        spark,
        zip(totals, accumulate(totals.values(), initial=0)),
        "_range int, _start bigint",
    )
    if weight:
        window = Window.partitionBy("_range").orderBy("_place")
        sorted_df = sorted_df.withColumn("_place", F.sum(weight).over(window))
    return lookup_join(sorted_df, partition_offsets, {"_range": "_range"}).select(
        (col("_start") + col("_place")).alias(output_col), *df.columns
    )

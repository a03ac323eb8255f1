"""Partitioning recommendations based on table size and partition statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tripyard.operators.frames import size_in_bytes

# Heuristics: partitioning has no benefit below these table and partition sizes, and at or above
# this partition count the metadata overhead outweighs the savings.
MIN_TABLE_BYTES = 1_000_000_000
MIN_PARTITION_BYTES = 10_000_000
MAX_PARTITIONS = 4000


def recommend_layout(
    df: DataFrame, timestamp_col: str, table_bytes: int | None = None
) -> DataFrame:
    """Return one row with the table size, projected daily partition statistics and ``advice``.

    ``advice`` is ``none``, ``coarsen``, ``cluster`` or ``partition``. The size defaults to that of
    the table's files; pass ``table_bytes`` to plan for another. Only ``timestamp_col`` is read.
    """
    if table_bytes is None:
        table_bytes = size_in_bytes(df)
    daily_counts_df = df.groupBy(col(timestamp_col).cast("date")).agg(
        count("*").alias("day_rows")
    )
    return daily_counts_df.selectExpr(
        "coalesce(sum(day_rows), 0) AS total_rows",
        "count(*) AS day_partitions",
        "coalesce(max(day_rows), 0) AS largest_partition_rows",
        f"{table_bytes}L AS table_bytes",
    ).selectExpr(
        "*",
        f"""CASE
            WHEN table_bytes < {MIN_TABLE_BYTES} THEN 'none'
            WHEN day_partitions >= {MAX_PARTITIONS} THEN 'coarsen'
            WHEN table_bytes < day_partitions * {MIN_PARTITION_BYTES} THEN 'cluster'
            ELSE 'partition'
        END AS advice""",
    )

"""Skew-aware joins against lookup tables of any size."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tripyard.functions.quoting import identifier
from tripyard.operators.frames import fits_in_one_task, get_shuffle_partitions

# Keys with about this many rows or more are salted across several tasks.
HOT_KEY_ROWS = 100_000
HOT_KEY_SAMPLE = 0.01
# Any key outside the 1,000 most frequent has under 0.1% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 1000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Enrich ``rows`` with the non-key columns of ``table``, which must have one row per join key.

    ``on`` maps columns of ``rows`` to the key columns of ``table``, and ``how`` is ``left``,
    ``inner``, ``left_semi`` or ``left_anti``. A table known to be small is broadcast to avoid
    shuffling ``rows``. Larger tables use a shuffle join with hot keys salted.
    """
    key_aliases = {column: f"_key_{index}" for index, column in enumerate(on)}
    table = table.withColumnsRenamed(
        {on[column]: alias for column, alias in key_aliases.items()}
    )
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        expr(f"{identifier(column)} {equality_op} {alias}")
        for column, alias in key_aliases.items()
    ]
    if fits_in_one_task(table):
        table = broadcast(table)
    elif not rows.isStreaming and (
        hot_hashes := _hot_key_hashes(rows, [*map(identifier, key_aliases)])
    ):
        rows, table = _salt_hot_keys(rows, table, key_aliases, hot_hashes)
        conditions.append(col("_row_salt") == col("_key_salt"))
    joined = rows.join(table, reduce(operator.and_, conditions), how)
    return joined.drop("_row_salt", "_key_salt", *key_aliases.values())


def _hot_key_hashes(rows: DataFrame, columns: Sequence[str]) -> list[int]:
    """Return hashes of hot keys found by sampling. They affect only partitioning, never results."""
    sampled = rows.select(xxhash64(*columns).alias("hash")).sample(
        HOT_KEY_SAMPLE, seed=0
    )
    hot_keys = (
        sampled.groupBy("hash")
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
    )
    return [row.hash for row in hot_keys.orderBy(desc("count")).take(_MAX_SALTED_KEYS)]


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    key_aliases: Mapping[str, str],
    hot_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys by input partition ID and replicate their lookup rows for each salt value."""
    num_salts = get_shuffle_partitions(rows.sparkSession)

    def get_salt_count(key_columns: Sequence[Column | str]) -> Column:
        return when(xxhash64(*key_columns).isin(list(hot_hashes)), num_salts).otherwise(
            1
        )

    table_key = [
        col(alias).try_cast(rows.schema[column].dataType)
        for column, alias in key_aliases.items()
    ]
    row_key = [identifier(column) for column in key_aliases]
    return (
        rows.withColumn("_row_salt", spark_partition_id() % get_salt_count(row_key)),
        table.withColumn(
            "_key_salt", explode(sequence(lit(0), get_salt_count(table_key) - 1))
        ),
    )

"""Set operations for insert-only merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, lit, when

from tripyard.functions.quoting import identifier
from tripyard.operators.frames import fits_in_one_task, get_shuffle_partitions
from tripyard.operators.joins import lookup_join
from tripyard.storage import materialize

# Maximum number of copies of one row that a single task generates.
COPIES_PER_TASK = 100_000

_STORED_ARRIVAL = 0


def rows_to_insert(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    batch_seq: Column,
    scratch_dir: str,
    key_filter: Column | None = None,
) -> DataFrame:
    """Return the source rows whose key is in neither the target nor an earlier batch.

    ``batch_seq`` numbers the batches in ``source_df`` from 1, so the result is the same as merging
    them sequentially. Duplicates within a batch are kept. Keys are aggregated map-side and
    shuffled to find conflicts, which are written to ``scratch_dir``. The source is shuffled only
    if there are many conflicts, and is not read again if all its keys are already in the target.

    For a single batch, ``key_filter`` can restrict the comparison to a subset of both sides. It
    must evaluate to true or false consistently for equal keys. Every target key it excludes is
    treated as a conflict.
    """
    in_scope = lit(True) if key_filter is None else key_filter
    target_last_seq = when(in_scope, _STORED_ARRIVAL).otherwise(_STORED_ARRIVAL + 1)
    all_keys = (
        source_df.filter(in_scope)
        .select(key, batch_seq.alias("_first"), batch_seq.alias("_last"))
        .union(target_df.select(key, lit(_STORED_ARRIVAL), target_last_seq))
    )
    observation = Observation()
    in_target = col(key).isNotNull() & (col("_first") == _STORED_ARRIVAL)
    conflicting_keys = materialize(
        all_keys.groupBy(key)
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .observe(observation, every(in_target).alias("all_stored"))
        .filter("_first < _last")
        .drop("_last"),
        scratch_dir,
    )
    if key_filter is None and observation.get["all_stored"]:
        return source_df.limit(0)
    joined = lookup_join(source_df, conflicting_keys, {key: key})
    return joined.filter(col("_first").isNull() | (batch_seq == col("_first"))).drop(
        "_first"
    )


def filter_new_rows(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target. Keys must be unique on each side.

    If the source is small enough, its keys are broadcast to prefilter the target keys, so the
    growing target table is scanned but not shuffled for every batch.
    """
    target_keys = target_df.select(key)
    if fits_in_one_task(source_df):
        target_keys = target_keys.join(
            broadcast(source_df.select(key)), key, "left_semi"
        )
    return source_df.join(target_keys, key, "left_anti")


def except_all_balanced(rows: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Remove one occurrence from ``rows`` for each matching row in ``rows_to_remove``.

    Equivalent to ``exceptAll``, but heavily duplicated rows are spread across tasks to avoid skew.
    """
    columns = rows.columns
    deltas = rows.withColumn("_copies", lit(1)).unionByName(
        rows_to_remove.select(*columns, lit(-1).alias("_copies"))
    )
    return repeat_rows(
        deltas.groupBy(*columns).agg(F.sum("_copies").alias("_copies")), "_copies"
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows with large counts are expanded across multiple tasks to avoid skew.
    """
    columns = [identifier(name) for name in rows.columns if name != count_col]
    chunk_starts = f"explode(sequence(1L, {count_col}, {COPIES_PER_TASK}L)) AS _from"
    chunks = rows.filter(f"{count_col} > 0").selectExpr("*", chunk_starts)
    # An explicit partition count stops AQE from coalescing chunks that look tiny until exploded.
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    expr = f"explode(sequence(_from, least({count_col}, _from + {COPIES_PER_TASK - 1}))) AS _copy"
    return (
        chunks.repartition(num_tasks, "_from", *columns)
        .selectExpr("*", expr)
        .select(*columns)
    )

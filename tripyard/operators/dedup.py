"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def row_number_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Return SQL that numbers the rows of each key in ascending order, nulls last.

    When filtered to row number 1, Spark keeps only each task's first row per key before the
    shuffle, so even a hot key shuffles just one row per task.
    """
    ordering = ", ".join(f"{column} NULLS LAST" for column in order_by)
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering})"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null keys are treated as equal."""
    ranked = df.selectExpr("*", f"{row_number_sql(keys, order_by)} AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")

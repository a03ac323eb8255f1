"""Sketch-based distinct counts and quartiles for tables where exact results are too expensive.

The table is scanned once and only sketches are shuffled. They are merged in two stages so that no
single task has to merge a sketch from every scan task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    when,
)

from tripyard.functions.casts import finite
from tripyard.functions.quoting import identifier, text
from tripyard.operators.profile import QUARTILES, aggregate_to_rows

# HyperLogLog with 2^15 buckets has a standard error of about 0.6%.
_LOG_BUCKETS = 15
# A KLL sketch of this size has a normalized rank error below 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_MERGE_GROUPS = 256


def estimate_distinct_counts(
    df: DataFrame, group_col: str, count_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct counts for each value of ``group_col`` and for the whole table.

    ``count_specs`` maps each output column to the columns whose distinct combinations it counts.
    Combinations containing a null are ignored. ``row_count`` is exact, and ``is_total`` flags the
    grand total row. The total merges the per-group sketches, so the table is scanned once and only
    sketches are shuffled.
    """
    sketches = df.groupBy(group_col, _merge_group()).agg(
        count("*").alias("row_count"),
        *(
            F.expr(_distinct_sketch(columns)).alias(name)
            for name, columns in count_specs.items()
        ),
    )
    rollup_sketches = sketches.withColumn("is_total", explode(lit([False, True])))
    # Emit a grand total row even when the input is empty.
    empty_total = df.sparkSession.sql("SELECT true AS is_total, 0L AS row_count")
    return (
        rollup_sketches.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(when(~col("is_total"), col(group_col)).alias(group_col), "is_total")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in count_specs
            ),
        )
    )


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles and exact count, min and max of each column's finite values.

    Quartiles are values from the input and are not interpolated.
    """
    value_exprs = {name: finite(f"double({identifier(name)})") for name in columns}
    partial_stats = df.groupBy(_merge_group()).agg(
        *(
            F.expr(
                f"struct(count({expr}) AS n, min({expr}) AS low, max({expr}) AS high, "
                f"kll_sketch_agg_double({expr}, {_QUANTILE_SKETCH_SIZE}) AS sketch)"
            ).alias(name)
            for name, expr in value_exprs.items()
        )
    )

    def build_row_spec(name: str) -> dict[str, str]:
        stats = identifier(name)
        merged_sketch = (
            f"if(sum({stats}.n) > 0, kll_merge_agg_double({stats}.sketch), NULL)"
        )
        return {
            "column_name": text(name),
            "value_count": f"coalesce(sum({stats}.n), 0)",
            "min_value": f"min({stats}.low)",
            **{
                label: f"kll_sketch_get_quantile_double({merged_sketch}, {quantile}D)"
                for label, quantile in QUARTILES.items()
            },
            "max_value": f"max({stats}.high)",
        }

    return aggregate_to_rows(partial_stats, [build_row_spec(name) for name in columns])


def _merge_group() -> Column:
    return spark_partition_id() % _MERGE_GROUPS


def _distinct_sketch(columns: Sequence[str]) -> str:
    quoted = [identifier(column) for column in columns]
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in quoted)
    return f"hll_sketch_agg(if({not_null}, xxhash64({', '.join(quoted)}), NULL), {_LOG_BUCKETS})"

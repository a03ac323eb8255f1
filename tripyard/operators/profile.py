"""Column profiling: completeness and numeric summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count
from pyspark.sql.types import NumericType

from tripyard.functions.casts import finite, nan_as_null
from tripyard.functions.quoting import identifier, text
from tripyard.operators.frames import create_literal_df
from tripyard.operators.ordering import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def aggregate_to_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute one row per spec in a single pass. Each spec maps column names to aggregate SQL."""
    structs = (
        "struct(" + ", ".join(f"{expr} AS {name}" for name, expr in spec.items()) + ")"
        for spec in row_specs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS records").selectExpr(
        "inline(records)"
    )


def count_non_missing(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and count of non-null, non-NaN values."""
    row_specs = [
        {
            "column_name": text(name.lower()),
            "column_no": str(position),
            "data_type": text(sql_type),
            "non_null_count": f"count({nan_as_null(identifier(name), sql_type)})",
            "total_rows": "count(*)",
        }
        for position, (name, sql_type) in enumerate(df.dtypes, start=1)
    ]
    return aggregate_to_rows(df, row_specs)


def describe_numbers(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles for each numeric column.

    Only finite values are included. A single scan reduces the table to a histogram of value
    counts, which is then ranked across multiple tasks. ``percentile`` would instead hold all of a
    column's distinct values in one task.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    values_sql = ", ".join(
        finite(f"double({identifier(name)})") for name in numeric_cols
    )
    histogram = (
        df.selectExpr(f"posexplode(array({values_sql})) AS (column_no, value)")
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(count("*").alias("copies"))
    )
    ranked = with_running_total(
        histogram, ["column_no", "value"], "reached", weight="copies"
    )
    totals = ranked.groupBy("column_no").agg(
        F.expr("sum(copies) AS n"),
        F.expr("min(reached - copies) AS earlier"),
        # Clamp the mean so rounding error cannot give a constant column a nonzero stddev.
        F.expr(
            "least(greatest(sum(value * copies) / sum(copies), min(value)), max(value)) mean"
        ),
    )
    # ``totals`` has one row per column, so it is safe to broadcast.
    stats = (
        ranked.join(broadcast(totals), "column_no")
        .groupBy("column_no")
        .agg(
            F.expr("max(n) AS value_count"),
            F.expr("max(mean) AS mean_value"),
            F.expr(
                "sqrt(try_divide(sum(copies * pow(value - mean, 2)), max(n) - 1)) stddev_value"
            ),
            F.expr("min(value) AS min_value"),
            *(
                F.expr(_interpolated_quantile_sql(q)).alias(name)
                for name, q in QUARTILES.items()
            ),
            F.expr("max(value) AS max_value"),
        )
    )
    columns_df = create_literal_df(
        df.sparkSession, enumerate(numeric_cols), "column_no int, column_name string"
    )
    return (
        columns_df.join(stats, "column_no", "left")
        .drop("column_no")
        .fillna(0, "value_count")
    )


def _interpolated_quantile_sql(quantile: float) -> str:
    """Build aggregate SQL for a linearly interpolated quantile of the ranked histogram."""
    lower, upper = (
        f"min(value) FILTER (WHERE reached - earlier > {round_fn}({quantile}D * (n - 1)))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({quantile}D * (max(n) - 1) % 1)"

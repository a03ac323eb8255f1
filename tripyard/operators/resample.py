"""Resample events to a daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence

from tripyard.functions.casts import nan_as_null
from tripyard.functions.quoting import identifier


def daily_maxima(df: DataFrame, timestamp_col: str, date_col: str) -> DataFrame:
    """Compute the daily maximum of each column except ``timestamp_col``, ignoring NaN.

    Columns are aggregated independently. Missing days between the first and last date are
    included with null values.
    """
    dtypes = {name: sql_type for name, sql_type in df.dtypes if name != timestamp_col}
    events = df.filter(col(timestamp_col).isNotNull()).select(
        col(timestamp_col).cast("date").alias(date_col),
        *(
            expr(nan_as_null(identifier(name), dtypes[name])).alias(name)
            for name in dtypes
        ),
    )
    # ``max`` on strings forces a sort aggregate. Grouping by the string columns first lets the
    # full scan use a hash aggregate, so only its small result needs sorting.
    string_cols = [name for name in dtypes if dtypes[name] == "string"]
    partial_maxima = events.groupBy(date_col, *string_cols).agg(
        count("*"),
        *(F.max(name).alias(name) for name in dtypes if name not in string_cols),
    )
    maxima = partial_maxima.groupBy(date_col).agg(
        *(F.max(name).alias(name) for name in dtypes)
    )
    date_spine = events.select(sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_spine.select(explode("days").alias(date_col)).join(
        maxima, date_col, "left"
    )

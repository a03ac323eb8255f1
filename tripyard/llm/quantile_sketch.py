"""Mergeable quantile sketches of non-negative values, as plain DataFrames.

A sketch counts values in logarithmic buckets, so it has a few thousand rows at most, merges by
addition, and does not depend on the order or partitioning of its input. See Masson, Rim and Lee,
"DDSketch" (2019).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

# Maximum relative error of a quantile estimate, plus an absolute error of up to SMALLEST_VALUE.
RELATIVE_ERROR = 0.005
SMALLEST_VALUE = 1e-6
_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key, as rows of ``bucket`` and ``count``. Null values are ignored."""
    log_value = log(greatest(col(value_col), lit(SMALLEST_VALUE)))
    bucket = ceil(log_value / math.log(_GROWTH_FACTOR)).alias("bucket")
    return df.filter(col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or separate runs by summing counts per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and a named estimate column for each of ``quantiles``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.pow(lit(_GROWTH_FACTOR), "bucket") * 2 / (_GROWTH_FACTOR + 1)
    estimates = [
        F.min(when(col("reached") >= quantile, bucket_value)).alias(name)
        for name, quantile in quantiles.items()
    ]
    ranked = sketches.withColumn("reached", cdf)
    return ranked.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)

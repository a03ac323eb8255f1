"""Shard a corpus along a Hilbert curve over its metadata columns.

Rows that are close in every dimension land in the same shard, so each shard has a narrow min/max
range in all dimensions at once, and a filter on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, floor, lit, struct, when

from tripyard.llm.texts import unpack_row
from tripyard.operators.ordering import with_running_total
from tripyard.session import run_concurrently
from tripyard.storage import materialize, new_work_folder

# Each dimension is quantised into 2**CELL_BITS cells.
CELL_BITS = 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot`` (a contiguous index within the shard).

    Dimensions may be numeric, string or date columns. Each is quantised by exact rank, so skew
    wastes no cells, and nulls sort first. Shards are contiguous ranges of the curve whose row
    counts differ by at most one. Rows in the same cell are ordered by ``tie_breakers`` and may be
    split across shards. Rows that still tie get distinct slots in arbitrary order. Empty input
    produces empty output.
    """
    if num_shards < 1 or not 0 < len(dimensions) * CELL_BITS < 64:
        raise ValueError(
            f"need at least one shard, and 1 to {63 // CELL_BITS} dimensions"
        )
    spark = df.sparkSession
    packed = materialize(
        df.select(struct("*").alias("row")), new_work_folder(spark, "unsharded")
    )
    num_rows = packed.count()

    def quantise(dimension: str) -> Column:
        value = col("row")[dimension]
        return _find_cell(
            value, _cell_lower_bounds(packed.select(value.alias("value")), num_rows)
        )

    index = _curve_index(run_concurrently(spark, quantise, dimensions, len(dimensions)))
    sort_keys = ["curve_index", *(col("row")[name] for name in tie_breakers)]
    ranked = with_running_total(
        packed.withColumn("curve_index", index), sort_keys, "position"
    )
    shard = expr(f"(position - 1) * {num_shards} div {max(num_rows, 1)}")
    slot = expr(
        f"position - 1 - (shard * {num_rows}L + {num_shards - 1}) div {num_shards}"
    )
    ranked = ranked.withColumn("shard", shard.cast("int"))
    return unpack_row(ranked, struct("curve_index", "shard", slot.alias("slot")))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder as Parquet, partitioned by shard.

    Rows are range-partitioned along the curve, so a large shard is written as several files.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def shard_manifest(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``rows`` count and per-dimension ``min_`` and ``max_``, for pruning."""
    bounds = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in dimensions
        for agg_func in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells``, which has one row per dimension.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_bits ^ low_mask * level_bit
            axis ^= swap_bits
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # Interleave the bits and decode the Gray code in the same pass.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _curve_index(cells: list[Column]) -> Column:
    bits = CELL_BITS

    @arrow_udf("long")
    def compute_index(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.stack(axes), bits))

    return compute_index(*cells)


def _cell_lower_bounds(values: DataFrame, num_rows: int) -> list[tuple[object, int]]:
    """Return ``(minimum value, cell)`` for each non-empty cell. Values are binned by midrank."""
    counts = values.dropna().groupBy("value").count()
    ranked = with_running_total(counts, ["value"], "reached", weight="count")
    cell = floor((col("reached") - col("count") / 2) * 2**CELL_BITS / max(num_rows, 1))
    lower_bounds = ranked.groupBy(cell.alias("cell")).agg(F.min("value")).collect()
    return [(value, cell) for cell, value in sorted(lower_bounds)]


def _find_cell(value: Column, lower_bounds: list[tuple[object, int]]) -> Column:
    """Build a binary search expression for the cell of ``value``. Null maps to the first cell."""
    if len(lower_bounds) < 2:
        return lit(lower_bounds[0][1] if lower_bounds else 0)
    mid = len(lower_bounds) // 2
    upper = when(
        value >= lit(lower_bounds[mid][0]), _find_cell(value, lower_bounds[mid:])
    )
    return upper.otherwise(_find_cell(value, lower_bounds[:mid]))

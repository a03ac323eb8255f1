"""Partitioned and clustered table layouts that enable partition pruning and data skipping."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, translate

from tripyard.functions.quoting import text
from tripyard.operators import balance
from tripyard.warehouse.layer import (
    REQUIRES_RANGE_PROPERTY,
    DateRangeRequiredError,
    Layer,
)

MAX_CLUSTER_COLUMNS = 4

_ROW_GROUPS_PER_FILE = 4
_MIN_ROWS_PER_ROW_GROUP = 2000

_DAY_COLUMN_PROPERTY = "tripyard.day_column"
_TIME_COLUMN_PROPERTY = "tripyard.time_column"
_CLUSTER_BY_PROPERTY = "tripyard.cluster_by"


def write_clustered(
    layer: Layer, table: str, df: DataFrame, cluster_by: Sequence[str]
) -> DataFrame:
    """Create or replace an unpartitioned table whose files hold sorted, consecutive key ranges."""
    _validate_cluster_columns(cluster_by, at_least=1)
    row_count = df.count()
    num_tasks = balance.estimate_task_count(layer.spark, row_count)
    clustered_df = balance.salted_range_partition(df, cluster_by, num_tasks)
    return layer.replace_table(
        table, clustered_df, options=_build_row_group_options(row_count // num_tasks)
    )


def _build_row_group_options(avg_row_count: int) -> dict[str, str]:
    """Return Parquet options that split a sorted file into a few row groups for data skipping."""
    rows_per_group = min(avg_row_count, balance.MAX_TASK_ROWS) // _ROW_GROUPS_PER_FILE
    return {
        "parquet.block.row.count.limit": str(
            max(rows_per_group, _MIN_ROWS_PER_ROW_GROUP)
        )
    }


def _validate_cluster_columns(cluster_by: Sequence[str], at_least: int) -> None:
    if not at_least <= len(set(cluster_by)) == len(cluster_by) <= MAX_CLUSTER_COLUMNS:
        raise ValueError(
            f"cluster on {at_least} to {MAX_CLUSTER_COLUMNS} different columns, not {cluster_by}"
        )


@dataclass(frozen=True)
class DayTable:
    """A table with one partition per calendar day, plus one for null timestamps."""

    layer: Layer
    name: str
    time_column: str
    day_column: str
    cluster_by: tuple[str, ...]
    requires_range: bool

    @classmethod
    def write(
        cls,
        layer: Layer,
        name: str,
        df: DataFrame,
        time_column: str,
        day_column: str,
        cluster_by: Sequence[str] = (),
        requires_range: bool = False,
    ) -> DayTable:
        """Create or replace the table, partitioned by the date of ``time_column``.

        Small partitions are written as one file and large ones as several. With ``cluster_by``,
        each file is sorted by those columns, and a partition's files hold consecutive key ranges.
        """
        _validate_cluster_columns(cluster_by, at_least=0)
        dated_df = df.withColumn(day_column, col(time_column).cast("date"))
        rows_per_day = balance.group_sizes(dated_df, day_column)
        row_count = sum(rows_per_day.values())
        options = {
            _TIME_COLUMN_PROPERTY: time_column,
            _DAY_COLUMN_PROPERTY: day_column,
            _CLUSTER_BY_PROPERTY: json.dumps(list(cluster_by)),
            REQUIRES_RANGE_PROPERTY: json.dumps(requires_range),
        }
        if cluster_by:
            options |= _build_row_group_options(row_count // max(len(rows_per_day), 1))

        if cluster_by and any(
            count > balance.MIN_TASK_ROWS for count in rows_per_day.values()
        ):
            num_tasks = balance.estimate_task_count(layer.spark, row_count)
            sorted_df = balance.salted_range_partition(
                dated_df, [day_column, *cluster_by], num_tasks
            )
        else:
            repartitioned_df = balance.repartition_by_group_size(
                dated_df, day_column, rows_per_day
            )
            sorted_df = repartitioned_df.sortWithinPartitions(day_column, *cluster_by)
        layer.replace_table(name, sorted_df, day_column, options)
        return cls(
            layer, name, time_column, day_column, tuple(cluster_by), requires_range
        )

    @classmethod
    def open(cls, layer: Layer, name: str) -> DayTable:
        """Open a table created by :meth:`write` in this session or an earlier one."""
        options = layer.options(name)
        if _DAY_COLUMN_PROPERTY not in options:
            raise ValueError(f"{name} is not partitioned by day")
        cluster_by, requires_range = (
            json.loads(options[key])
            for key in (_CLUSTER_BY_PROPERTY, REQUIRES_RANGE_PROPERTY)
        )
        columns = (
            options[_TIME_COLUMN_PROPERTY],
            options[_DAY_COLUMN_PROPERTY],
            tuple(cluster_by),
        )
        return cls(layer, name, *columns, requires_range)

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read an inclusive date range, scanning only the matching partitions.

        Spark does not know that the partition column derives from the timestamp, so a timestamp
        filter alone would not prune partitions. The partition column is not returned.
        """
        if self.requires_range and (first is None or last is None):
            raise DateRangeRequiredError(
                f"{self.name} can only be read with a first and a last day"
            )
        df = self._all_days()
        if first is not None:
            df = df.filter(col(self.day_column) >= expr(f"DATE '{first}'"))
        if last is not None:
            df = df.filter(col(self.day_column) <= expr(f"DATE '{last}'"))
        return df.drop(self.day_column)

    def partition_stats(self) -> DataFrame:
        """Return the row count of each partition, largest first. Only file footers are read."""
        counts_df = count_rows_per_partition(self._all_days(), self.day_column)
        return counts_df.selectExpr(f"{text(self.name)} AS table_name", "*").orderBy(
            desc("total_rows")
        )

    def _all_days(self) -> DataFrame:
        return self.layer.spark.table(self.layer.qualified(self.name))


def count_rows_per_partition(df: DataFrame, day_column: str) -> DataFrame:
    """Return ``partition_id`` and ``total_rows`` for each daily partition."""
    counts_df = df.groupBy(day_column).agg(F.count("*").alias("total_rows"))
    return counts_df.select(partition_id(day_column), "total_rows")


def partition_id(day_column: str) -> Column:
    """Format the partition date as ``yyyyMMdd``."""
    return translate(col(day_column).cast("string"), "-", "").alias("partition_id")

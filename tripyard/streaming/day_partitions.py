"""Append streaming trips to a table partitioned by pickup day."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.balance import group_sizes, repartition_by_group_size
from tripyard.operators.frames import create_literal_df
from tripyard.services import Service
from tripyard.streaming.job import StreamJob
from tripyard.streaming.levels import LevelledTable
from tripyard.streaming.sinks import AVAILABLE_NOW, Trigger, for_each_batch
from tripyard.warehouse.layouts import partition_id

_DAY_COLUMN = "pickup_day"
_SIZES_SCHEMA = f"{_DAY_COLUMN} date, total_rows bigint"


@dataclass(frozen=True)
class DayPartitionJob(StreamJob):
    """Appends each trip to its pickup day's partition and tracks row counts per partition.

    ``columns`` is the trip schema as DDL. Each micro-batch writes the trips and their counts to
    matching levels of two tables, so they are always consistent.
    """

    service: Service
    columns: str

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return for_each_batch(stream_df, self._append, self.checkpoint, trigger)

    def result(self, spark: SparkSession) -> DataFrame:
        df = self._sizes.read(spark, self._trips.finished_batches(spark))
        return df.groupBy(partition_id(_DAY_COLUMN)).agg(
            F.sum("total_rows").alias("total_rows")
        )

    def trips(self, spark: SparkSession) -> DataFrame:
        """Read the stored trips, including the ``pickup_day`` column."""
        return self._trips.read(spark)

    @property
    def _trips(self) -> LevelledTable:
        return LevelledTable(
            f"{self.folder}/trips", f"{self.columns}, {_DAY_COLUMN} date", [_DAY_COLUMN]
        )

    @property
    def _sizes(self) -> LevelledTable:
        return LevelledTable(f"{self.folder}/sizes", _SIZES_SCHEMA)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        trips_df = batch_df.withColumn(
            _DAY_COLUMN, col(self.service.pickup).cast("date")
        )
        counts = Counter(group_sizes(trips_df, _DAY_COLUMN))
        for day, row_count in self._sizes.carried(spark, batch_id).collect():
            counts[day] += row_count
        self._sizes.write(
            create_literal_df(spark, counts.items(), _SIZES_SCHEMA).coalesce(1),
            batch_id,
        )
        merged_df = trips_df.unionByName(self._trips.carried(spark, batch_id))
        self._trips.write(
            repartition_by_group_size(merged_df, _DAY_COLUMN, counts), batch_id
        )

"""Streaming aggregations and data quality checks over trips."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.casts import nan_as_null
from tripyard.plans.zones import with_zone_name
from tripyard.quality.audits import count_failures_per_file
from tripyard.services import Service
from tripyard.streaming.job import StreamJob
from tripyard.streaming.sinks import AVAILABLE_NOW, BatchTable, AggregateTable, Trigger


@dataclass(frozen=True)
class RunningAggregateJob(StreamJob):
    """Maintains a running aggregate of all trips in a table, with one state row per group."""

    keys: ClassVar[tuple[str, ...]]
    schema: ClassVar[str]

    @abstractmethod
    def figures(self, trips_df: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame by ``keys``."""

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return self._table.keep_current(
            self.figures(stream_df), self.checkpoint, trigger
        )

    def result(self, spark: SparkSession) -> DataFrame:
        return self._table.read(spark)

    @property
    def _table(self) -> AggregateTable:
        return AggregateTable(
            BatchTable(f"{self.folder}/figures", self.schema), self.keys
        )


@dataclass(frozen=True)
class ZonePickupsJob(RunningAggregateJob):
    """Computes the daily pickup count and maximum tip per zone name."""

    service: Service
    zones: DataFrame

    keys = ("pickup_day", "pickup_zone")
    schema = "pickup_day date, pickup_zone string, trips bigint, largest_tip double"

    def figures(self, trips_df: DataFrame) -> DataFrame:
        pickup = col(self.service.pickup)
        df = with_zone_name(
            trips_df.filter(pickup.isNotNull()), self.zones, "pickup_zone", "inner"
        )
        return df.groupBy(pickup.cast("date").alias("pickup_day"), "pickup_zone").agg(
            count("*").alias("trips"),
            expr(f"max({nan_as_null('tip_amount')}) AS largest_tip"),
        )


@dataclass(frozen=True)
class QualityChecksJob(RunningAggregateJob):
    """Counts null, zone and payment check failures per monthly file without stopping the stream."""

    zones: DataFrame

    keys = ("file_month",)
    schema = (
        "file_month date, row_count bigint, null_vendor bigint, unlisted_pickup bigint, "
        "unlisted_dropoff bigint, bad_payment bigint, status string"
    )

    def figures(self, trips_df: DataFrame) -> DataFrame:
        return count_failures_per_file(trips_df, self.zones)

"""Streaming job that deduplicates and stages incoming trips."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.dates import month_label
from tripyard.functions.quoting import to_schema_ddl
from tripyard.models.staging import (
    stage_trips,
    staged_columns,
    dedup_order,
    trip_id,
    trip_key,
    typed_columns,
)
from tripyard.operators.balance import group_sizes, repartition_by_group_size
from tripyard.operators.dedup import first_per_key
from tripyard.operators.frames import create_literal_df
from tripyard.operators.merge import filter_new_rows
from tripyard.services import Service
from tripyard.storage import (
    Storage,
    materialize,
    recover_interrupted_appends,
    temporary_folder,
)
from tripyard.streaming.job import StreamJob
from tripyard.streaming.sinks import AVAILABLE_NOW, Trigger, for_each_batch

_MONTH_COLUMN = "pickup_month"


@dataclass(frozen=True)
class TripStagingJob(StreamJob):
    """Stages trips deduplicated by vendor and pickup time, however late duplicates arrive.

    Deduplicating against the target table avoids an unbounded state store. Each micro-batch reads
    only the partitions for its own pickup months, and replaying a batch is idempotent.
    """

    service: Service

    def start(
        self, stream: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return for_each_batch(stream, self._append_unseen, self.checkpoint, trigger)

    def result(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark)

    @property
    def _table(self) -> str:
        return f"{self.folder}/trips"

    def _append_unseen(self, trips_df: DataFrame, _batch_id: int) -> None:
        spark = trips_df.sparkSession
        service = self.service
        recover_interrupted_appends(spark, self._table)
        typed_df = trips_df.selectExpr(
            *typed_columns(service, dict(trips_df.dtypes)),
            f"coalesce({month_label(service.pickup)}, 'undated') AS {_MONTH_COLUMN}",
        ).filter("vendorid IS NOT NULL")
        deduped_df = first_per_key(typed_df, trip_key(service), dedup_order(service))
        with temporary_folder(spark, "batch") as temp_dir:
            batch_df = materialize(deduped_df, temp_dir).withColumn(
                "trip_id", expr(trip_id(service))
            )
            month_counts = group_sizes(batch_df, _MONTH_COLUMN)
            new_df = filter_new_rows(
                batch_df, self._stored(spark, month_counts), "trip_id"
            ).drop("trip_id")
            # Derive the wide ID and decimal columns after the last shuffle to reduce shuffle size.
            repartitioned_df = repartition_by_group_size(
                new_df, _MONTH_COLUMN, month_counts
            )
            writer = repartitioned_df.selectExpr(
                *staged_columns(service), _MONTH_COLUMN
            ).write
            writer.partitionBy(_MONTH_COLUMN).mode("append").parquet(self._table)

    def _stored(
        self, spark: SparkSession, months: Container[str] | None = None
    ) -> DataFrame:
        """Read staged trips. If ``months`` is given, prune partitions before listing files."""
        partition_paths = Storage(spark).partitions(self._table, _MONTH_COLUMN)
        selected_paths = [
            partition_paths[month]
            for month in partition_paths
            if months is None or month in months
        ]
        empty_df = create_literal_df(spark, [], to_schema_ddl(self.service.layout))
        return spark.read.schema(stage_trips(empty_df, self.service).schema).parquet(
            *selected_paths
        )

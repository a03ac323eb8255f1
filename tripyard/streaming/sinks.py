"""Streaming table sinks with exactly-once semantics across restarts and failures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.dedup import first_per_key
from tripyard.storage import Storage, write_output

Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

BATCH_NO = "batch_no"
# Number of batches between full snapshots of an aggregate table.
SNAPSHOT_EVERY = 50


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. The last batch is reprocessed after a failure."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch ID, so a retried batch overwrites its own partition."""

    folder: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition."""
        write_output(rows, self._partition(batch_id))

    def finished_batches(self, spark: SparkSession) -> list[int]:
        """Return the IDs of committed batches. Only the latest batch can be incomplete."""
        storage = Storage(spark)
        batch_ids = sorted(map(int, storage.partitions(self.folder, BATCH_NO)))
        if batch_ids and not storage.is_finished(self._partition(batch_ids[-1])):
            batch_ids.pop()
        return batch_ids

    def read_batches(self, spark: SparkSession, batches: Iterable[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch_no`` column."""
        reader = spark.read.schema(f"{self.schema}, {BATCH_NO} bigint")
        if partition_paths := [self._partition(batch_id) for batch_id in batches]:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*partition_paths)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(spark, self.finished_batches(spark)).drop(BATCH_NO)

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/{BATCH_NO}={batch_id}"


@dataclass(frozen=True)
class AggregateTable:
    """A merge-on-read table holding the current result of a streaming aggregation by ``keys``.

    Each batch writes only the groups it updated, and reads select the latest row per group.
    A full snapshot is written periodically so that reads can skip all earlier batches.
    """

    changes: BatchTable
    keys: Sequence[str]

    def keep_current(
        self, agg_df: DataFrame, checkpoint: str, trigger: Trigger
    ) -> StreamingQuery:
        """Start writing a streaming aggregation to this table."""
        return for_each_batch(agg_df, self._store, checkpoint, trigger, mode="update")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the aggregates as of the last committed batch."""
        return self._latest(
            self._since_snapshot(spark, self.changes.finished_batches(spark))
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            history_df = self._since_snapshot(updates_df.sparkSession, range(batch_id))
            versioned_df = updates_df.withColumn(BATCH_NO, lit(batch_id))
            updates_df = self._latest(history_df.unionByName(versioned_df))
        self.changes.write(updates_df, batch_id)

    def _since_snapshot(self, spark: SparkSession, batches: Sequence[int]) -> DataFrame:
        num_to_read = batches[-1] % SNAPSHOT_EVERY + 1 if batches else 0
        return self.changes.read_batches(spark, batches[len(batches) - num_to_read :])

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return first_per_key(history_df, self.keys, [f"{BATCH_NO} DESC"]).drop(BATCH_NO)

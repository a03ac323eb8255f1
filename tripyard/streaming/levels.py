"""An exactly-once streaming append sink that uses compaction to avoid accumulating small files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.frames import create_literal_df, union_all
from tripyard.storage import Storage

_MARKER_PREFIX = "_BATCHES-"


@dataclass(frozen=True)
class LevelledTable:
    """A Parquet table that compacts micro-batches into levels, with one directory per level.

    Level ``k`` holds ``2**k`` batches and is active while bit ``k`` of the batch count is set. Each
    new batch increments the count and is compacted, together with the levels whose bits are
    cleared, into the level whose bit is set. After ``n`` batches, a read opens ``O(log n)`` levels
    and each row has been rewritten at most ``log2(n)`` times. A batch only overwrites an inactive
    level, so retries are idempotent.
    """

    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def carried(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the existing rows that must be compacted with the given batch."""
        return self._read_levels(spark, range(_active_levels(batch_id + 1)[0]))

    def write(self, merged_df: DataFrame, batch_id: int) -> None:
        """Write a batch that has already been unioned with the rows from :meth:`carried`."""
        level_path = self._level(_active_levels(batch_id + 1)[0])
        writer = merged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(level_path, partitionBy=list(self.partition_by))
        Storage(merged_df.sparkSession).touch(
            f"{level_path}/{_MARKER_PREFIX}{batch_id + 1}"
        )

    def finished_batches(self, spark: SparkSession) -> int:
        """Return the number of committed batches."""
        storage = Storage(spark)
        levels = storage.entries(self.folder, "level-*")
        markers = (
            entry
            for level in levels
            for entry in storage.entries(level.path, f"{_MARKER_PREFIX}*")
        )
        return max(
            (int(marker.name.removeprefix(_MARKER_PREFIX)) for marker in markers),
            default=0,
        )

    def read(self, spark: SparkSession, batches: int | None = None) -> DataFrame:
        """Read all committed batches, or only the first ``batches``.

        ``batches`` may lag the committed count by at most one. The result remains readable until
        two more batches have started.
        """
        batches = self.finished_batches(spark) if batches is None else batches
        return self._read_levels(spark, _active_levels(batches))

    def _level(self, level: int) -> str:
        return f"{self.folder}/level-{level}"

    def _read_levels(self, spark: SparkSession, levels: Iterable[int]) -> DataFrame:
        level_dfs = (
            spark.read.schema(self.schema).parquet(self._level(level))
            for level in levels
        )
        return union_all([create_literal_df(spark, [], self.schema), *level_dfs])


def _active_levels(batches: int) -> list[int]:
    return [level for level in range(batches.bit_length()) if batches >> level & 1]

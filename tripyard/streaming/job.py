"""Base class for jobs that process a streaming DataFrame."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripyard.streaming.sinks import AVAILABLE_NOW, Trigger


@dataclass(frozen=True)
class StreamJob(ABC):
    """A restartable streaming job that stores its tables and checkpoints under ``folder``."""

    folder: str

    @abstractmethod
    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Read the output written so far."""

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @property
    def checkpoint(self) -> str:
        """The job's checkpoint location."""
        return f"{self.folder}/checkpoint"

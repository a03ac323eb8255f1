"""Process a stream of model scoring requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.merge import filter_new_rows
from tripyard.storage import materialize, temporary_folder
from tripyard.streaming.job import StreamJob
from tripyard.streaming.levels import LevelledTable
from tripyard.streaming.sinks import AVAILABLE_NOW, BatchTable, Trigger, for_each_batch
from tripyard.tips.model import ModelVersions
from tripyard.tips.serving import RESPONSES_SCHEMA, score_requests, deduplicate_requests

# Assign ranges of one million IDs to buckets round-robin. Increasing IDs touch only a few buckets
# per batch, and scattered IDs cannot create more than 64 partitions.
_REQUEST_BUCKET = "int(pmod(request_id DIV 1000000, 64))"


@dataclass(frozen=True)
class RequestScoringJob(StreamJob):
    """Scores each request exactly once, no matter how late it or its duplicates arrive.

    Responses are append-only. Processed request IDs are tracked in a separate compacted table,
    partitioned by ID bucket (``stripe``), so each batch reads only the buckets its IDs belong to.
    """

    versions: ModelVersions

    def start(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return for_each_batch(stream_df, self._answer_unseen, self.checkpoint, trigger)

    def result(self, spark: SparkSession) -> DataFrame:
        return self._responses.read(spark)

    @property
    def _responses(self) -> BatchTable:
        return BatchTable(f"{self.folder}/responses", RESPONSES_SCHEMA)

    @property
    def _answered(self) -> LevelledTable:
        return LevelledTable(
            f"{self.folder}/answered", "request_id bigint, stripe int", ["stripe"]
        )

    def _answer_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with temporary_folder(spark, "batch") as temp_dir:
            requests_df = materialize(deduplicate_requests(batch_df), temp_dir)
            aggs = (
                F.min("request_id"),
                F.max("request_id"),
                collect_set(expr(_REQUEST_BUCKET)),
            )
            min_id, max_id, buckets = requests_df.agg(*aggs).collect()[0]
            processed_ids_df = self._answered.read(spark, batches=batch_id).filter(
                col("stripe").isin(buckets) & col("request_id").between(min_id, max_id)
            )
            new_requests_df = filter_new_rows(
                requests_df, processed_ids_df, "request_id"
            )
            self._responses.write(
                score_requests(new_requests_df, self.versions), batch_id
            )
        responses_df = self._responses.read_batches(spark, [batch_id]).filter(
            "instance_no <= 1"
        )
        new_ids_df = responses_df.selectExpr(
            "request_id", f"{_REQUEST_BUCKET} AS stripe"
        )
        merged_df = new_ids_df.unionByName(self._answered.carried(spark, batch_id))
        self._answered.write(merged_df.orderBy("stripe", "request_id"), batch_id)

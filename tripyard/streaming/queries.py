"""Run the streaming jobs against the tables in a data directory.

Each job is stopped after part of its input, then resumed from its checkpoint to process the rest.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tripyard.ingest.landing import Landing
from tripyard.services import GREEN, YELLOW
from tripyard.sources.archive import Archive
from tripyard.sources.datasets import read_table, read_zones
from tripyard.storage import Storage, new_work_folder
from tripyard.streaming.day_partitions import DayPartitionJob
from tripyard.streaming.figures import QualityChecksJob, ZonePickupsJob
from tripyard.streaming.file_watch import watch_folder
from tripyard.streaming.inbox import replay
from tripyard.streaming.job import StreamJob
from tripyard.streaming.scoring import RequestScoringJob
from tripyard.streaming.staging import TripStagingJob
from tripyard.tips.model import ModelVersions
from tripyard.warehouse.layer import Layer


def stream_monthly_files_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green trip files in publication order and return the landing table."""
    archive = Archive.open(spark, data_dir).only(GREEN)
    storage = Storage(spark)
    landing = Landing(Layer.private(spark, "landing"), GREEN)
    sorted_files = sorted(
        archive.files, key=lambda file: (file.published_at, file.name)
    )
    arrivals = list(enumerate(sorted_files, start=int(time.time()) - len(sorted_files)))
    midpoint = len(arrivals) // 2
    with archive.restored(in_pieces=True) as folder:
        input_dir = f"{folder}/inbox"
        for chunk in (arrivals[:midpoint], arrivals[midpoint:]):
            for mtime_seconds, file in chunk:
                storage.move(f"{folder}/{file.name}", f"{input_dir}/{file.name}")
                storage.set_modified(f"{input_dir}/{file.name}", mtime_seconds * 1000)
            watch_folder(landing, input_dir, f"{folder}/checkpoint").awaitTermination()
    return landing.rows()


def stream_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream green trips into staging and return the staged table."""
    job = TripStagingJob(new_work_folder(spark, "stream"), GREEN)
    return _run(job, read_table(spark, data_dir, "green_trips"))


def stream_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2024 yellow trips into daily partitions and return the partition row counts."""
    df = read_table(spark, data_dir, "yellow_trips_2024")
    return _run(
        DayPartitionJob(new_work_folder(spark, "stream"), YELLOW, df.schema.toDDL()), df
    )


def stream_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2025 green trips and return the daily pickup count and maximum tip per zone."""
    job = ZonePickupsJob(
        new_work_folder(spark, "stream"), GREEN, read_zones(spark, data_dir)
    )
    return _run(job, read_table(spark, data_dir, "green_trips_2025"))


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream yellow trips and count null, zone and payment check failures per monthly file."""
    job = QualityChecksJob(
        new_work_folder(spark, "stream"), read_zones(spark, data_dir)
    )
    return _run(job, read_table(spark, data_dir, "yellow_trips"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed JSON request exactly once and return the responses."""
    model_versions = ModelVersions(read_table(spark, data_dir, "tip_models"))
    job = RequestScoringJob(new_work_folder(spark, "stream"), model_versions)
    return _run(job, read_table(spark, data_dir, "tip_requests"))


def _run(job: StreamJob, source_df: DataFrame) -> DataFrame:
    replay(source_df, job.catch_up)
    return job.result(source_df.sparkSession)

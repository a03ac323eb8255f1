"""Streaming output matches batch output regardless of batching, restarts and failures."""

import os
from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    data_files,
    simulate_uncommitted_write,
    run_sql,
    make_trips_df,
    write_csv,
)
from tripyard.ingest.equivalent_sql import GREEN_LANDING
from tripyard.ingest.landing import Landing
from tripyard.models.equivalent_sql import STAGED_GREEN
from tripyard.services import GREEN, YELLOW
from tripyard.sources.archive import Archive
from tripyard.sources.datasets import read_table, read_zones
from tripyard.streaming import equivalent_sql, queries, sinks
from tripyard.streaming.day_partitions import DayPartitionJob
from tripyard.streaming.figures import QualityChecksJob, ZonePickupsJob
from tripyard.streaming.file_watch import watch_folder
from tripyard.streaming.inbox import read_inbox, replay
from tripyard.streaming.scoring import RequestScoringJob
from tripyard.streaming.staging import TripStagingJob
from tripyard.tips.equivalent_sql import RESPONSES
from tripyard.tips.model import ModelVersions
from tripyard.warehouse.layouts import count_rows_per_partition

STAGED_KEYS = f"SELECT trip_id, vendor_id, pickup_datetime FROM ({STAGED_GREEN})"


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    last_commit = max(
        (checkpoint / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture(params=["staged", "requests", "zones", "quality", "partitions"])
def case(request, spark, awkward_dir, tmp_path):
    """Return a job, its input table name and reference SQL for a subset of its output columns."""
    job_dir = str(tmp_path)
    zones = read_zones(spark, awkward_dir)
    versions = ModelVersions(read_table(spark, awkward_dir, "tip_models"))
    recent_trips = read_table(spark, awkward_dir, "yellow_trips_2024")
    return {
        "staged": (TripStagingJob(job_dir, GREEN), "green_trips", STAGED_KEYS),
        "requests": (RequestScoringJob(job_dir, versions), "tip_requests", RESPONSES),
        "zones": (
            ZonePickupsJob(job_dir, GREEN, zones),
            "green_trips_2025",
            equivalent_sql.ZONE_PICKUPS,
        ),
        "quality": (
            QualityChecksJob(job_dir, zones),
            "yellow_trips",
            equivalent_sql.FAILURES_PER_FILE,
        ),
        "partitions": (
            DayPartitionJob(job_dir, YELLOW, recent_trips.schema.toDDL()),
            "yellow_trips_2024",
            equivalent_sql.PARTITION_SIZES,
        ),
    }[request.param]


def test_reprocessed_batches_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, case, tmp_path, monkeypatch
):
    job, table_name, expected_sql = case
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)

    def run_with_crash_recovery(stream):
        job.catch_up(stream)
        for checkpoint in tmp_path.glob("checkpoint*"):
            delete_last_commit(checkpoint)
        job.catch_up(stream)

    replay(read_table(spark, awkward_dir, table_name), run_with_crash_recovery, waves=4)
    columns, expected = run_sql(expected_sql, awkward_dir)
    assert_same_rows(job.result(spark).select(columns), expected)
    if isinstance(job, DayPartitionJob):
        assert_same_rows(
            count_rows_per_partition(job.trips(spark), "pickup_day"), expected
        )


def test_staging_does_not_duplicate_rows_after_uncommitted_write(spark, tmp_path):
    job = TripStagingJob(str(tmp_path), GREEN)

    def run_with_interrupted_write(stream):
        job.catch_up(stream)
        simulate_uncommitted_write(tmp_path / "trips")
        delete_last_commit(tmp_path / "checkpoint")
        job.catch_up(stream)

    replay(
        make_trips_df(spark, GREEN, {}, {"vendorid": 2}),
        run_with_interrupted_write,
        waves=1,
    )
    assert_same_rows(job.result(spark).select("vendor_id"), [(1,), (2,)])


def test_streaming_staging_matches_view_columns_and_keys(spark, data_dir):
    staged_df = queries.stream_staged_trips(spark, data_dir)
    assert staged_df.columns == run_sql(STAGED_GREEN, data_dir)[0]
    assert_matches_sql(
        staged_df.select("trip_id", "vendor_id", "pickup_datetime"),
        STAGED_KEYS,
        data_dir,
    )


def test_staging_keeps_first_row_per_key_and_reads_files_with_old_mtime(
    spark, tmp_path, table_size
):
    job = TripStagingJob(str(tmp_path / "job"), GREEN)
    inbox = tmp_path / "inbox"
    batches = [
        [{"tip_amount": 9.0}],
        [{"vendorid": None}],
        [{"fare_amount": 1.0}, {"pickup": "2001-01-01"}],
    ]
    for index, overrides in enumerate(batches):
        trips = make_trips_df(spark, GREEN, *overrides)
        trips.write.parquet(str(inbox / str(index)))
        if index:
            for part_file in (inbox / str(index)).iterdir():
                os.utime(part_file, (0, 0))
        job.catch_up(read_inbox(spark, str(inbox), trips.schema, max_files=1))
    actual = job.result(spark).selectExpr(
        "pickup_datetime", "int(fare_amount)", "int(tip_amount)"
    )
    assert_same_rows(
        actual, [(datetime(2019, 1, 5, 8), 10, 9), (datetime(2001, 1, 1), 10, 2)]
    )


@pytest.mark.parametrize("stops_after", [[3], [0, 1, 2, 3]])
def test_files_are_merged_in_order_of_arrival(layer, tmp_path, stops_after, caplog):
    shared_line = make_csv_line(GREEN)
    arrivals = [
        ("2019-04", 100, [shared_line, ""]),
        ("2019-02", 200, [shared_line, shared_line]),
        ("2019-03", 200, [shared_line]),
        (
            "2019-01",
            300,
            [
                shared_line,
                make_csv_line(GREEN, vendorid=2, pickup="2001-01-01 00:00:00"),
            ],
        ),
    ]
    landing = Landing(layer, GREEN)
    inbox = tmp_path / "inbox"
    write_csv(inbox, YELLOW, "2019-01", [make_csv_line(GREEN, vendorid=3)])
    for index, (month, mtime, lines) in enumerate(arrivals):
        os.utime(write_csv(inbox, GREEN, month, lines), (mtime, mtime))
        if index in stops_after:
            watch_folder(
                landing, str(inbox), str(tmp_path / "checkpoint")
            ).awaitTermination()
    landing_df = landing.rows().selectExpr("substring(filename, 16, 7)", "vendorid")
    assert_same_rows(landing_df, [("2019-02", "1"), ("2019-02", "1"), ("2019-01", "2")])
    assert "2019-04.csv.gz is refused" in caplog.text


@pytest.mark.parametrize(
    ("limit", "value"),
    [
        ("sources.archive.LINES_PER_PACKER", 5),
        ("sources.monthly_files.LARGE_STREAM_BYTES", 1),
    ],
    ids=["several gzip members", "large streams"],
)
def test_large_files_are_fully_ingested(spark, awkward_dir, monkeypatch, limit, value):
    monkeypatch.setattr(f"tripyard.{limit}", value)
    landing_df = queries.stream_monthly_files_to_landing(spark, awkward_dir)
    assert_matches_sql(
        landing_df, equivalent_sql.GREEN_LANDING_BY_PUBLICATION, awkward_dir
    )


def test_multipart_files_are_fully_ingested(
    spark, layer, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripyard.sources.archive.LINES_PER_PACKER", 5)
    inbox = Archive.open(spark, awkward_dir).restore(
        str(tmp_path / "in"), in_pieces=True
    )
    for file in (tmp_path / "in").iterdir():
        os.utime(file, (100, 100))
    landing = Landing(layer, GREEN)
    watch_folder(landing, inbox, str(tmp_path / "checkpoint")).awaitTermination()
    assert_matches_sql(landing.rows(), GREEN_LANDING, awkward_dir)


def test_running_job_updates_partition_counts_and_compacts_files(spark, tmp_path):
    trips = make_trips_df(spark, YELLOW, {}, {"pickup": None})
    inbox = tmp_path / "inbox"
    job = DayPartitionJob(str(tmp_path / "job"), YELLOW, trips.schema.toDDL())
    inbox.mkdir()
    query = job.start(
        read_inbox(spark, str(inbox), trips.schema), {"processingTime": "0 seconds"}
    )
    try:
        for batch_count in range(1, 9):
            trips.write.parquet(str(tmp_path / "next"))
            (tmp_path / "next").rename(inbox / str(batch_count))
            query.processAllAvailable()
            assert_same_rows(
                job.result(spark), [("20190105", batch_count), (None, batch_count)]
            )
            assert job.trips(spark).count() == 2 * batch_count
            assert len(job.trips(spark).inputFiles()) == 2 * batch_count.bit_count()
    finally:
        query.stop()


def test_scoring_does_not_read_previous_responses(spark, awkward_dir, tmp_path):
    job = RequestScoringJob(
        str(tmp_path), ModelVersions(read_table(spark, awkward_dir, "tip_models"))
    )
    original_contents = {}

    def run_and_corrupt_output(stream):
        job.catch_up(stream)
        # Corrupt the response files so that any attempt to read them fails.
        for part_file in data_files(tmp_path / "responses").keys() - original_contents:
            original_contents[part_file] = part_file.read_bytes()
            part_file.write_bytes(b"not Parquet")

    replay(
        read_table(spark, awkward_dir, "tip_requests"), run_and_corrupt_output, waves=5
    )
    for part_file, content in original_contents.items():
        part_file.write_bytes(content)
    assert_matches_sql(job.result(spark), RESPONSES, awkward_dir)

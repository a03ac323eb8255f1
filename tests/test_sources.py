"""Tests for monthly files, archive restores, JDBC databases and shared storage."""

import gzip
import time
from collections import Counter
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_parsed_in_parallel,
    assert_same_rows,
    make_csv_line,
    local_path,
    run_sql,
    session_settings,
    write_csv,
)
from tripyard import storage
from tripyard.ingest import queries
from tripyard.ingest.equivalent_sql import CONVERTED_GREEN_TRIPS
from tripyard.months import Month
from tripyard.operators.frames import create_literal_df
from tripyard.services import GREEN, YELLOW
from tripyard.sources import archive, monthly_files
from tripyard.sources.archive import Archive
from tripyard.sources.datasets import read_table
from tripyard.sources.jdbc import Database
from tripyard.sources.monthly_files import TripFiles, find_files
from tripyard.sources.unpacking import LineCounts, unpack
from tripyard.warehouse.equivalent_sql import EXTERNAL_CSV_ROWS
from tripyard.warehouse.queries import external_csv_table

FILE_CONTENTS = """
    SELECT source_file, header_text || chr(10)
        || coalesce(string_agg(line_text || chr(10), '' ORDER BY line_id), '')
    FROM trip_files LEFT JOIN trip_csv_lines USING (source_file) GROUP BY source_file, header_text
"""


def read_gzip_text(path):
    part_files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return gzip.decompress(b"".join(part.read_bytes() for part in part_files)).decode()


def line_counts(spark, folder, service):
    files = find_files(spark, str(folder), service)
    with storage.temporary_folder(spark, "test") as temp_dir:
        return unpack(spark, files, service.layout, temp_dir).counts


@pytest.mark.parametrize("in_pieces", [False, True])
@pytest.mark.parametrize("lines_per_packer", [1000, 5])
def test_restore_preserves_line_order_and_uses_requested_file_layout(
    spark, awkward_dir, tmp_path, monkeypatch, lines_per_packer, in_pieces
):
    monkeypatch.setattr(archive, "LINES_PER_PACKER", lines_per_packer)
    Archive.open(spark, awkward_dir).restore(str(tmp_path), in_pieces)
    restored_paths = [path for path in tmp_path.iterdir() if path.suffix != ".crc"]
    _, contents = run_sql(FILE_CONTENTS, awkward_dir)
    assert {path.name: read_gzip_text(path) for path in restored_paths} == dict(
        contents
    )
    assert {path.is_dir() for path in restored_paths} == {in_pieces}


@pytest.mark.parametrize("system", ["LocalFileSystem", "RawLocalFileSystem"])
def test_join_files_works_with_or_without_native_concat(spark, tmp_path, system):
    for name in "abc":
        (tmp_path / name).write_text(name)
    conf = {
        "fs.file.impl": f"org.apache.hadoop.fs.{system}",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, conf):
        merged_path = storage.Storage(spark).join_files(
            [str(tmp_path / name) for name in "abc"]
        )
    assert local_path(merged_path).read_text() == "abc"


def test_queries_read_large_months_without_concatenating_parts(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(archive, "LINES_PER_PACKER", 5)
    monkeypatch.setattr(
        storage.Storage, "join_files", lambda *_: pytest.fail("pieces were joined")
    )
    converted_df = queries.convert_csv_to_parquet(spark, awkward_dir)
    assert_matches_sql(converted_df, CONVERTED_GREEN_TRIPS, awkward_dir)
    assert_matches_sql(
        external_csv_table(spark, awkward_dir), EXTERNAL_CSV_ROWS, awkward_dir
    )


def test_restore_does_not_overwrite_existing_files(spark, awkward_dir, tmp_path):
    existing_file = write_csv(tmp_path, GREEN, "2019-01", ["mine"])
    with pytest.raises(FileExistsError):
        Archive.open(spark, awkward_dir).restore(str(tmp_path))
    assert read_gzip_text(existing_file).endswith("mine\n")


def test_part_files_and_large_streams_match_single_file_reads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def restore_and_read(folder):
        Archive.open(spark, awkward_dir).only(GREEN).restore(
            str(folder), folder.name == "pieces"
        )
        files = TripFiles(spark, find_files(spark, str(folder), GREEN))
        rows = files.rows(GREEN.layout).collect()
        return line_counts(spark, folder, GREEN), rows, files.unfit_lines().collect()

    counts, rows, malformed = restore_and_read(tmp_path / "whole")
    monkeypatch.setattr(archive, "LINES_PER_PACKER", 5)
    monkeypatch.setattr(monthly_files, "LARGE_STREAM_BYTES", 150)
    multipart_counts, multipart_rows, multipart_malformed = restore_and_read(
        tmp_path / "pieces"
    )
    assert multipart_counts == counts
    assert_same_rows(multipart_rows, rows)
    assert_same_rows(multipart_malformed, malformed)


def test_repeated_headers_are_treated_as_data_lines(spark, tmp_path):
    header = ",".join(GREEN.layout)
    name = write_csv(
        tmp_path, GREEN, "2019-01", [header, "", make_csv_line(GREEN), header]
    ).name
    files = TripFiles(spark, find_files(spark, str(tmp_path), GREEN))
    assert line_counts(spark, tmp_path, GREEN) == {name: LineCounts(lines=4, unfit=3)}
    assert_same_rows(files.unfit_lines(), [(name, header), (name, header), (name, "")])


def test_value_counts_exclude_rejected_files(spark, tmp_path):
    vendor_1, vendor_2, null_vendor = (
        make_csv_line(GREEN, vendorid=vendor) for vendor in (1, 2, None)
    )
    write_csv(tmp_path, GREEN, "2019-01", [vendor_1, vendor_1, null_vendor])
    write_csv(tmp_path, GREEN, "2019-02", [vendor_1])
    # Add a synthetic blank line so that the March file is rejected.
    write_csv(tmp_path, GREEN, "2019-03", [vendor_1, vendor_2, ""])
    write_csv(tmp_path, GREEN, "2019-04", [])
    files = find_files(spark, str(tmp_path), GREEN)
    result = unpack(
        spark, files, GREEN.layout, str(tmp_path / "typed"), counted_by="vendorid"
    )
    assert result.rows_per_value == {1: 3, None: 1}
    counts_per_file = [
        (counts.lines, counts.unfit) for counts in result.counts.values()
    ]
    assert counts_per_file == [(3, 0), (1, 0), (3, 1), (0, 0)]


def test_invalid_field_near_line_end_does_not_cause_catastrophic_backtracking(
    spark, tmp_path
):
    # Synthetic input: each padded field can match in nine ways, so backtracking is exponential.
    padded = {
        name: "0" * 30
        for name, sql_type in YELLOW.layout.items()
        if sql_type == "bigint"
    }
    write_csv(
        tmp_path,
        YELLOW,
        "2019-01",
        [make_csv_line(YELLOW, **padded, total_amount="x")] * 50,
    )
    start_time = time.monotonic()
    assert list(line_counts(spark, tmp_path, YELLOW).values()) == [
        LineCounts(lines=50, unfit=50)
    ]
    assert time.monotonic() - start_time < 30


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    write_csv(tmp_path, GREEN, "2019-01", ["2"], header="\N{BYTE ORDER MARK}VendorID")
    files = TripFiles(spark, find_files(spark, str(tmp_path), GREEN))
    assert [row.vendorid for row in files.rows(GREEN.layout).collect()] == [2]


def test_crlf_is_parsed_in_ordinary_csv_mode_and_logged_otherwise(
    spark, tmp_path, caplog
):
    lines = [f"{make_csv_line(GREEN, congestion_surcharge=2.5)}\r"]
    write_csv(tmp_path, GREEN, "2019-01", lines, header=f"{','.join(GREEN.layout)}\r")
    files = TripFiles(spark, find_files(spark, str(tmp_path), GREEN, ordinary_csv=True))
    assert (
        files.rows(GREEN.layout).first().congestion_surcharge == 2.5 and not caplog.text
    )
    line_counts(spark, tmp_path, GREEN)
    assert (
        "has CRLF line ends" in caplog.text and "congestion_surcharge\\r" in caplog.text
    )


def test_large_gzip_stream_is_repartitioned_before_parsing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(monthly_files, "LARGE_STREAM_BYTES", 1)
    write_csv(tmp_path, GREEN, "2019-01", [make_csv_line(GREEN)] * 50_000)
    df = TripFiles(spark, find_files(spark, str(tmp_path), GREEN)).rows(GREEN.layout)
    assert_parsed_in_parallel(df)


def test_find_files_filters_by_service_and_month_and_skips_incomplete_files(
    spark, tmp_path
):
    for service, month in [(GREEN, "2019-02"), (GREEN, "2019-01"), (YELLOW, "2019-01")]:
        write_csv(tmp_path, service, month, [])
    (tmp_path / "green_tripdata_2019-03.csv.gz").touch()
    (tmp_path / "green_tripdata_2019-04.csv.gz.partial").write_text("half a download")

    def find_months(folder, months=None):
        return [
            file.name[15:22] for file in find_files(spark, str(folder), GREEN, months)
        ]

    assert find_months(tmp_path) == ["2019-01", "2019-02"]
    assert find_months(tmp_path, [Month(2019, 2), Month(2020, 1)]) == ["2019-02"]
    assert find_months(tmp_path / "absent") == []


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


def test_database_stores_timestamps_as_wall_clock_time(spark, database):
    df = create_literal_df(
        spark, [(datetime(2021, 3, 14, 2, 30),)], "moment timestamp_ntz"
    )
    database.replace("times", df, row_count=1)
    text_df = spark.read.jdbc(
        database.url, '(SELECT CAST("moment" AS VARCHAR(30)) AS t FROM times) q'
    )
    assert text_df.first()[0].startswith("2021-03-14 02:30:00")
    assert database.read(spark, "times").collect() == df.collect()


def test_timestamps_in_dst_and_calendar_gaps_round_trip(spark):
    berlin_dst_gap = datetime(2021, 3, 28, 2, 30)
    gregorian_gap = datetime(1582, 10, 10, 1)
    timestamps = [berlin_dst_gap, gregorian_gap, datetime.min, datetime.max, None]
    df = create_literal_df(spark, zip(timestamps), "moment timestamp_ntz")
    with session_settings(spark, {"spark.tripyard.jdbc.connections": "3"}):
        database = Database.of_session(spark)
    database.replace("unshifted", df, row_count=5)
    result_df = database.read(spark, "unshifted", split_on="moment")
    assert_same_rows(result_df, zip(timestamps))
    assert result_df.rdd.getNumPartitions() == 3


def test_replace_reloads_table_when_task_retry_duplicates_rows(
    spark, database, monkeypatch
):
    original_send = Database._send
    sends_per_attempt = iter([2, 1])

    def send_with_duplicates(self, *args):
        for _ in range(next(sends_per_attempt)):
            original_send(self, *args)

    monkeypatch.setattr(Database, "_send", send_with_duplicates)
    database.replace("doubled", spark.range(5), row_count=5)
    assert_same_rows(database.read(spark, "doubled", split_on="id"), zip(range(5)))


def test_partitioned_read_is_balanced_and_complete_with_outlier_keys(spark, database):
    codes = [*range(100), None, -7, 2**62 + 1]
    database.replace(
        "codes", create_literal_df(spark, zip(codes), "code bigint"), len(codes)
    )
    result_df = database.read(spark, "codes", split_on="code")
    assert_same_rows(result_df, zip(codes))
    assert_same_rows(result_df.filter("code = 99"), [(99,)])
    partition_sizes = Counter(
        pid for (pid,) in result_df.selectExpr("spark_partition_id()").collect()
    )
    assert (
        len(partition_sizes) == database.connections
        and max(partition_sizes.values()) < 30
    )


def test_temporary_folder_is_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), storage.temporary_folder(
        spark, "test"
    ) as folder:
        spark.range(1).write.parquet(folder)
        raise ZeroDivisionError
    assert folder.startswith(storage.shared_folder(spark))
    assert not local_path(folder).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_and_jdbc_url_config(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    with pytest.raises(RuntimeError, match="spark.tripyard.jdbc.url"):
        Database.of_session(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert storage.shared_folder(configured_session) == "hdfs:///shared"

"""Landing loads are idempotent across reruns, resent data, failures and concurrent runs."""

import gzip
import hashlib
import os
import time
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, udf

from tests.support import (
    assert_same_rows,
    make_csv_line,
    data_files,
    simulate_uncommitted_write,
    local_path,
    session_settings,
    make_trips_df,
    write_csv,
)
from tripyard.ingest import insert_only
from tripyard.ingest.insert_only import InsertOnlyTable
from tripyard.ingest.landing import Landing, backfill, load_month, load_scheduled
from tripyard.months import Month
from tripyard.services import GREEN, YELLOW
from tripyard.session import run_concurrently
from tripyard.sources.unpacking import unpack
from tripyard.storage import Storage, shared_folder
from tripyard.warehouse.layer import Layer
from tripyard.warehouse.lease import LeaseLostError, sole_writer

JANUARY = "green_tripdata_2019-01.csv"
FEBRUARY = "green_tripdata_2019-02.csv"
EXPECTED_LANDING_ROWS = (
    [(JANUARY, "1", 2.0)] * 2 + [(JANUARY, "2", 2.0)] + [(FEBRUARY, "3", 2.0)] * 4
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def folder(tmp_path):
    """Monthly CSVs: February resends a January trip with a new tip; March has a blank line."""
    first, second, third = (
        make_csv_line(GREEN, vendorid=vendor) for vendor in (1, 2, 3)
    )
    write_csv(tmp_path, GREEN, "2019-01", [first, first, second])
    write_csv(
        tmp_path, GREEN, "2019-02", [make_csv_line(GREEN, tip_amount=9), *[third] * 4]
    )
    write_csv(tmp_path, GREEN, "2019-03", [make_csv_line(GREEN, vendorid=4), ""])
    return str(tmp_path)


def read_landing_rows(layer):
    return Landing(layer, GREEN).rows().select("filename", "vendorid", "tip_amount")


def test_backfill_matches_scheduled_monthly_loads(
    spark, layer, folder, table_size, caplog
):
    loads = backfill(layer, folder, ["green"], Month(2019, 1), Month(2019, 4))["green"]
    load_stats = [(load.status, load.line_count, load.inserted_rows) for load in loads]
    assert load_stats == [
        ("loaded", 3, 3),
        ("loaded", 5, 4),
        ("refused", 2, 0),
        ("missing", 0, 0),
    ]
    assert (
        "2019-03.csv.gz is refused" in caplog.text
        and "2019-04.csv.gz is missing" in caplog.text
    )
    assert_same_rows(read_landing_rows(layer), EXPECTED_LANDING_ROWS)

    monthly_layer = Layer.private(spark, "monthly")
    for month in range(1, 5):
        load_scheduled(monthly_layer, folder, "green", date(2019, month, 15))
    assert_same_rows(read_landing_rows(monthly_layer), EXPECTED_LANDING_ROWS)


def test_rerun_writes_no_data_and_leaves_no_temp_dirs(spark, layer, folder):
    Landing(layer, GREEN).load_folder(folder)
    files_before = data_files(layer.location(GREEN.dataset))
    temp_dirs_before = set(local_path(shared_folder(spark)).glob("merge-*"))

    assert [
        load.inserted_rows for load in Landing(layer, GREEN).load_folder(folder)
    ] == [0, 0, 0]
    assert load_month(layer, folder).inserted_rows == 0
    assert data_files(layer.location(GREEN.dataset)) == files_before
    assert set(local_path(shared_folder(spark)).glob("merge-*")) <= temp_dirs_before


def test_each_load_truncates_staging_table(layer, folder):
    staged_counts = []
    for month in (2, 1, 3, 1, 4):
        load_month(layer, folder, month=month)
        staged_counts.append(Landing(layer, GREEN).staged_rows().count())
    assert staged_counts == [5, 3, 0, 3, 0]


def test_accepted_rows_are_staged_without_rewrite(layer, folder, monkeypatch):
    unpacked_contents = []

    def unpack_spy(*args, **kwargs):
        result = unpack(*args, **kwargs)
        for accepted_dir in result.folders.values():
            unpacked_contents.extend(
                part.read_bytes() for part in data_files(accepted_dir)
            )
        return result

    monkeypatch.setattr("tripyard.ingest.landing.unpack", unpack_spy)
    Landing(layer, GREEN).load_folder(folder)
    staged_contents = {
        part.read_bytes()
        for part in data_files(layer.location(f"{GREEN.dataset}_staging"))
    }
    assert len(unpacked_contents) == 2 and staged_contents.issuperset(unpacked_contents)
    assert not list(local_path(layer.folder).glob("_unpacking-*"))


def test_single_task_unpack_preserves_nulls_and_duplicates_in_staging(
    spark, layer, tmp_path
):
    null_line = "," * (len(GREEN.layout) - 1)
    row_id = hashlib.md5(b"").hexdigest()
    write_csv(tmp_path, GREEN, "2019-01", [null_line] * 2)
    write_csv(tmp_path, GREEN, "2019-02", [null_line])
    write_csv(tmp_path, GREEN, "2019-03", [])
    landing = Landing(layer, GREEN)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        loads = landing.load_folder(str(tmp_path))

    load_stats = [(load.status, load.line_count, load.inserted_rows) for load in loads]
    assert load_stats == [("loaded", 2, 2), ("loaded", 1, 0), ("loaded", 0, 0)]
    assert_same_rows(
        landing.staged_rows().select(
            "unique_row_id", "filename", "delivery", "trip_month"
        ),
        [
            (row_id, name, f"{name}#1", "undated")
            for name in (JANUARY, JANUARY, FEBRUARY)
        ],
    )
    assert_same_rows(read_landing_rows(layer), [(JANUARY, None, None)] * 2)


def test_load_does_not_recount_staged_rows(layer, folder, monkeypatch):
    monkeypatch.setattr(
        insert_only, "group_sizes", lambda *_: pytest.fail("counted again")
    )
    Landing(layer, GREEN, ordinary_csv=True).load_folder(folder)
    assert_same_rows(read_landing_rows(layer), EXPECTED_LANDING_ROWS)


def test_republished_file_inserts_only_new_trips(layer, folder, tmp_path):
    landing = Landing(layer, GREEN)
    landing.load_folder(folder)
    write_csv(
        tmp_path,
        GREEN,
        "2019-01",
        [make_csv_line(GREEN, tip_amount=5), make_csv_line(GREEN, vendorid=5)],
    )
    write_csv(tmp_path, GREEN, "2019-03", [make_csv_line(GREEN, vendorid=4)])

    loads = landing.load_folder(folder)
    assert [(load.load_no, load.inserted_rows) for load in loads] == [
        (2, 1),
        (1, 0),
        (2, 1),
    ]
    new_rows = [(JANUARY, "5", 2.0), ("green_tripdata_2019-03.csv", "4", 2.0)]
    assert_same_rows(read_landing_rows(layer), EXPECTED_LANDING_ROWS + new_rows)


@pytest.mark.parametrize("rows_written", [0, 1, 3, 5, 7])
def test_retry_completes_interrupted_load(layer, folder, monkeypatch, rows_written):
    first_attempt = Landing(layer, GREEN)
    original_append = first_attempt.table.append

    def partial_append(df):
        original_append(df.orderBy("filename", "vendorid").limit(rows_written))
        raise SimulatedCrash

    monkeypatch.setattr(first_attempt.table, "append", partial_append)
    with pytest.raises(SimulatedCrash):
        first_attempt.load_folder(folder)
    files_before = data_files(layer.location(GREEN.dataset))
    assert read_landing_rows(layer).count() == rows_written

    loads = Landing(layer, GREEN).load_folder(folder)
    assert [load.inserted_rows for load in loads] == [3, 4, 0]
    assert_same_rows(read_landing_rows(layer), EXPECTED_LANDING_ROWS)
    assert files_before.items() <= data_files(layer.location(GREEN.dataset)).items()


def test_uncommitted_files_from_killed_job_do_not_cause_duplicates(
    layer, folder, monkeypatch
):
    first_attempt = Landing(layer, GREEN)
    original_append = first_attempt.table.append

    def append_without_commit(df):
        original_append(df.limit(4))
        simulate_uncommitted_write(layer.location(GREEN.dataset))
        raise SimulatedCrash

    monkeypatch.setattr(first_attempt.table, "append", append_without_commit)
    with pytest.raises(SimulatedCrash):
        first_attempt.load_folder(folder)
    Landing(layer, GREEN).load_folder(folder)
    assert_same_rows(read_landing_rows(layer), EXPECTED_LANDING_ROWS)


@pytest.mark.parametrize(
    "damage",
    [
        lambda gz: gz[:-20],
        lambda gz: gz[:30],
        lambda gz: gz[:-8] + bytes(8),
        bytes.upper,
    ],
    ids=["cut off", "cut in the header", "wrong checksum", "scrambled"],
)
def test_corrupt_gzip_is_rejected_while_other_months_load(
    layer, folder, damage, caplog
):
    february_path = local_path(folder) / f"{FEBRUARY}.gz"
    original_bytes = february_path.read_bytes()
    # Corrupt the file to simulate a failed transfer.
    february_path.write_bytes(damage(original_bytes))
    loads = Landing(layer, GREEN).load_folder(folder)
    assert [load.status for load in loads] == ["loaded", "refused", "refused"]
    assert f"{FEBRUARY}.gz is refused: it cannot be unpacked" in caplog.text
    assert_same_rows(read_landing_rows(layer), EXPECTED_LANDING_ROWS[:3])

    february_path.write_bytes(original_bytes)
    loads = Landing(layer, GREEN).load_folder(folder)
    assert [(load.load_no, load.inserted_rows) for load in loads] == [
        (1, 0),
        (2, 4),
        (1, 0),
    ]
    assert_same_rows(read_landing_rows(layer), EXPECTED_LANDING_ROWS)


def test_ordinary_csv_mode_handles_quoting_line_endings_and_compression(
    layer, tmp_path
):
    def quote_fields(line):
        return ",".join(f'"{field}"' for field in line.split(","))

    header = ",".join(GREEN.layout)
    escaped_line = quote_fields(make_csv_line(GREEN, vendorid=2)).replace(
        '"N"', '"Y, ""held"""'
    )
    files = {
        "01.csv": f"{header}\r\n{make_csv_line(GREEN, congestion_surcharge=2.5)}\r\n",
        "02.csv.gz": f"{quote_fields(header)}\n{escaped_line}",
        "03.csv": f"{header}\n{make_csv_line(GREEN, vendorid=3, congestion_surcharge=1)}\r\n",
        "04.csv": f"{header}\n{make_csv_line(GREEN, vendorid=4, store_and_fwd_flag='"open')}\n",
    }
    for suffix, content in files.items():
        compress = gzip.compress if suffix.endswith(".gz") else bytes
        (tmp_path / f"green_tripdata_2019-{suffix}").write_bytes(
            compress(content.encode())
        )
    landing = Landing(layer, GREEN, ordinary_csv=True)
    loads = landing.load_folder(str(tmp_path))
    assert [load.status for load in loads] == ["loaded", "loaded", "refused", "refused"]
    result_df = landing.rows().select(
        "filename", "store_and_fwd_flag", "congestion_surcharge"
    )
    assert_same_rows(result_df, [(JANUARY, "N", 2.5), (FEBRUARY, 'Y, "held"', None)])


def test_merge_does_not_append_after_lease_is_lost(spark, layer, tmp_path, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("the storage is down")

    trips_df = make_trips_df(spark, YELLOW, {})
    table = InsertOnlyTable(layer, "trips", YELLOW, dict(trips_df.dtypes))
    with pytest.raises(LeaseLostError), sole_writer(
        spark, str(tmp_path), lease_seconds=1
    ) as lease:
        with monkeypatch.context() as outage:
            outage.setattr(Storage, "touch", raise_storage_error)
            time.sleep(0.5)
        table.merge_keyed(
            table.keyed(trips_df.selectExpr("*", "'a' AS delivery")), ["a"], lease
        )
    assert table.rows().isEmpty()


def test_new_catalog_discovers_previous_loads(spark, layer, folder):
    load_month(layer, folder, month=1)
    new_layer = Layer(spark, f"{layer.name}_again", layer.folder)
    assert read_landing_rows(new_layer).count() == 3
    Landing(new_layer, GREEN).load_folder(folder)
    assert_same_rows(read_landing_rows(new_layer), EXPECTED_LANDING_ROWS)


def test_concurrent_loads_are_serialized(spark, layer, folder):
    Landing(layer, GREEN)
    loads = run_concurrently(
        spark, lambda _: load_month(layer, folder), range(3), at_once=3
    )
    assert sorted(load.inserted_rows for load in loads) == [0, 0, 3]
    assert read_landing_rows(layer).count() == 3


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path):
    stale_lease = tmp_path / "run-killed"
    stale_lease.touch()
    os.utime(stale_lease, (0, 0))
    events = []

    def hold_lease(_):
        with sole_writer(spark, str(tmp_path), lease_seconds=1):
            events.append("enter")
            time.sleep(1.5)
            events.append("leave")

    run_concurrently(spark, hold_lease, range(2), at_once=2)
    assert events == ["enter", "leave"] * 2
    assert list(tmp_path.glob("run-*")) == [stale_lease]


def test_merge_prunes_partitions_outside_batch_months(spark, layer):
    def make_batch(*days):
        return make_trips_df(spark, YELLOW, *({"pickup": day} for day in days))

    table = InsertOnlyTable(layer, "trips", YELLOW, dict(make_batch().dtypes))
    assert table.merge(make_batch("2019-01-05", "2019-02-05"), "first") == 2
    # Corrupt the January partition so that any scan of it fails.
    for part in data_files(f"{layer.location('trips')}/trip_month=2019-01"):
        part.write_bytes(b"not Parquet")
    assert table.merge(make_batch("2019-02-05", "2019-02-06"), "second") == 1


def test_merge_scans_batch_three_times_for_new_month_and_rerun(
    spark, layer, monkeypatch
):
    scan_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_scan(fare):
        scan_count.add(int(fare == 0))
        return True

    monkeypatch.setattr(insert_only, "MAX_STRAY_ROWS", 4)
    january_df = make_trips_df(
        spark, YELLOW, {"pickup": "2019-01-05", "fare_amount": 0.0}
    )
    table = InsertOnlyTable(layer, "trips", YELLOW, dict(january_df.dtypes))
    table.merge(january_df, "January")

    pickup = expr("to_timestamp_ntz(if(id = 0, '2019-01-05', '2019-02-05'))")
    replicated_df = spark.range(50_000).crossJoin(january_df)
    february_df = replicated_df.withColumns(
        {YELLOW.pickup: pickup, "fare_amount": expr("double(id)")}
    )
    batch_df = february_df.drop("id").filter(count_scan("fare_amount"))
    assert (table.merge(batch_df, "February"), scan_count.value) == (49_999, 3)
    assert (table.merge(batch_df, "February again"), scan_count.value) == (0, 6)


def test_merge_into_existing_and_new_partitions_inserts_only_new_trips(
    spark, layer, table_size
):
    def make_batch(*days):
        return make_trips_df(
            spark, YELLOW, *({"pickup": day, "dropoff": day} for day in days)
        )

    old = "2019-01-05"
    late = "2019-01-06"
    new = "2019-02-05"
    table = InsertOnlyTable(layer, "trips", YELLOW, dict(make_batch().dtypes))
    batches = [
        (old, old, None),
        (old, None, new, new),
        (late,),
        (old, late, None, new),
        (),
    ]
    insert_counts = [
        table.merge(make_batch(*days), f"batch {i}") for i, days in enumerate(batches)
    ]
    assert insert_counts == [3, 2, 1, 0, 0]
    expected = make_batch(old, old, None, new, new, late).collect()
    assert_same_rows(table.rows().drop("unique_row_id"), expected)


def test_merge_is_idempotent_for_same_delivery_name(spark, layer):
    trips_df = make_trips_df(
        spark,
        YELLOW,
        {},
        {},
        {"pickup": None, "dropoff": None, "fare_amount": float("nan")},
    )
    table = InsertOnlyTable(layer, "trips", YELLOW, dict(trips_df.dtypes))
    assert [table.merge(trips_df, "only"), table.merge(trips_df, "only")] == [3, 3]
    assert_same_rows(table.rows().drop(col("unique_row_id")), trips_df.collect())


@pytest.mark.parametrize(
    "arguments", [{"service": "blue"}, {"month": 13}, {"month": 0}]
)
def test_invalid_service_or_month_raises_before_table_creation(spark, layer, arguments):
    with pytest.raises(ValueError):
        load_month(layer, "unused", **arguments)
    assert not spark.catalog.tableExists(layer.qualified(GREEN.dataset))

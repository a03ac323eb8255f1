"""Tests for CSV conversion, publishing, monthly partitions, quarantine and file audits."""

import gzip
import json
from math import nan

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    data_files,
    run_sql,
    make_trips_df,
    write_csv,
)
from tripyard.ingest import equivalent_sql, inspection, lake, queries
from tripyard.ingest.conversion import convert_years, summarize_conversions
from tripyard.months import Month
from tripyard.operators.frames import create_literal_df
from tripyard.services import GREEN, YELLOW
from tripyard.sources.archive import Archive


def test_conversion_skips_completed_outputs_and_overwrites_partial_output(
    spark, tmp_path, caplog
):
    source = tmp_path / "csv"
    target = tmp_path / "lake"
    write_csv(source, GREEN, "2019-01", [make_csv_line(GREEN)])
    convert_years(spark, str(source), str(target), "green", [2019])
    completed_files = data_files(target)

    write_csv(
        source,
        GREEN,
        "2019-02",
        ["7.5,2.0,x"] * 2,
        header="Fare_Amount,VENDORID,remark",
    )
    write_csv(source, GREEN, "2019-03", [])
    write_csv(source, GREEN, "2019-04", [make_csv_line(GREEN, fare_amount="free")])
    # Simulate a partial file left by a killed job.
    partial_file = (
        target / "green" / "green_tripdata_2019-02.parquet" / "part-0.parquet"
    )
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")

    conversions = convert_years(spark, str(source), str(target), "green", [2019])
    assert_same_rows(
        summarize_conversions(spark, GREEN, conversions[:5]),
        [
            ("2019-01", "skipped", 1),
            ("2019-02", "converted", 2),
            ("2019-03", "empty", None),
            ("2019-04", "refused", None),
            ("2019-05", "missing", None),
        ],
    )
    assert completed_files.items() <= data_files(target).items()
    february_df = spark.read.parquet(conversions[1].output)
    assert february_df.dtypes == list(GREEN.layout.items())
    assert_same_rows(
        february_df.select("vendorid", "fare_amount", "extra"), [(2, 7.5, None)] * 2
    )
    assert all(
        message in caplog.text
        for message in ("no data lines", "is refused", "is missing")
    )


def three_trips(spark):
    return make_trips_df(
        spark, YELLOW, {}, {}, {"file_month": "2019-02-01", "tip_amount": nan}
    )


def test_overwriting_month_leaves_other_partitions_unchanged(
    spark, tmp_path, table_size
):
    trips = three_trips(spark)
    lake.write_month_partitions(trips, str(tmp_path))
    february_files = data_files(tmp_path / "month_label=2019-02")
    lake.write_month_partitions(trips.distinct(), str(tmp_path), Month(2019, 1))
    assert data_files(tmp_path / "month_label=2019-02") == february_files
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_overwriting_month_with_no_rows_is_noop(spark, tmp_path):
    lake.write_month_partitions(three_trips(spark), str(tmp_path))
    original_files = data_files(tmp_path)
    lake.write_month_partitions(three_trips(spark), str(tmp_path), Month(2019, 3))
    assert data_files(tmp_path) == original_files


def test_publish_preserves_rows_and_is_idempotent(spark, tmp_path):
    trips = three_trips(spark)
    target = str(tmp_path / "lake")
    source = lake.export_monthly_parquet(trips, YELLOW, str(tmp_path / "source"))
    for _ in range(2):
        months = Month(2019, 1).through(Month(2019, 3))
        report = lake.publish_months(spark, source, target, YELLOW, months)
        outcomes = [(result.published, result.row_count) for result in report]
        assert outcomes == [(True, 2), (True, 1), (False, 0)]
        assert_same_rows(spark.read.parquet(f"{target}/*"), trips.collect())


def test_publish_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="itself"):
        lake.publish_months(
            spark, str(tmp_path), f"file:{tmp_path}/", YELLOW, [Month(2019, 1)]
        )


def test_publish_attempts_failing_month_three_times_without_blocking_others(
    spark, tmp_path, monkeypatch, caplog
):
    source = lake.export_monthly_parquet(
        three_trips(spark), YELLOW, str(tmp_path / "source")
    )
    write_output = lake.write_output
    failures_left = {"01.parquet": 2, "02.parquet": 99}

    def write_with_data_loss(df, output):
        failures_left[output[-10:]] -= 1
        write_output(df.limit(0) if failures_left[output[-10:]] >= 0 else df, output)

    monkeypatch.setattr(lake, "write_output", write_with_data_loss)
    months = [Month(2019, 1), Month(2019, 2)]
    report = lake.publish_months(spark, source, str(tmp_path / "lake"), YELLOW, months)
    assert [(result.published, result.row_count) for result in report] == [
        (True, 2),
        (False, 0),
    ]
    assert failures_left["02.parquet"] == 99 - 3
    assert "2019-02.parquet was not published" in caplog.text


def test_append_aligned_rejects_and_reports_rows_with_lossy_casts(spark, layer):
    layer.replace_table("trips", create_literal_df(spark, [(1,)], "riders bigint"))
    batch = create_literal_df(
        spark, [(2.0, 0.5), (1.5, 0.5)], "riders double, airport_fee double"
    )
    (rejected,) = lake.append_aligned(layer, "trips", batch).collect()
    assert_same_rows(layer.read("trips"), [(1,), (2,)])
    assert rejected.lossy_columns == ["riders"]
    assert json.loads(rejected.row) == {"riders": 1.5, "airport_fee": 0.5}


def test_quarantine_contains_exactly_the_rejected_lines(spark, awkward_dir, tmp_path):
    archive = Archive.open(spark, awkward_dir)
    quarantine = str(tmp_path / "quarantine")
    trips = inspection.read_with_quarantine(
        spark, archive.restore(str(tmp_path / "csv")), quarantine
    )
    rejected_sql = f"SELECT source_file, line_text FROM {equivalent_sql.LINES_BY_HEADER} WHERE NOT fits"
    assert_matches_sql(spark.read.parquet(quarantine), rejected_sql, awkward_dir)
    assert (
        trips.count() + len(run_sql(rejected_sql, awkward_dir)[1])
        == archive.lines.count()
    )


def test_audit_covers_every_expected_file(spark, data_dir):
    audit = queries.audit_monthly_files(spark, data_dir)
    assert_matches_sql(audit.drop("stored_bytes"), equivalent_sql.FILE_SIZES, data_dir)


def test_audit_reports_compressed_and_uncompressed_sizes(spark, tmp_path):
    path = write_csv(tmp_path, GREEN, "2019-01", ["é", ""])
    gzipped = path.read_bytes()
    audit = inspection.audit_files(spark, str(tmp_path), [GREEN], [Month(2019, 1)])
    assert_same_rows(
        audit, [(path.name, True, 2, len(gzip.decompress(gzipped)), len(gzipped))]
    )

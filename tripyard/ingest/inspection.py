"""Audit a folder of monthly CSV files and quarantine malformed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tripyard.months import Month
from tripyard.operators.frames import create_literal_df, union_all
from tripyard.services import GREEN, SERVICES, YELLOW, Service
from tripyard.sources.monthly_files import TripFiles, find_files, read_lines


def audit_files(
    spark: SparkSession,
    folder: str,
    services: Sequence[Service],
    months: Sequence[Month],
) -> DataFrame:
    """Report each expected file's presence, data line count, and uncompressed and stored size.

    ``csv_bytes`` is measured by decompressing the file, since gzip only records sizes up to 4 GB.
    """
    files = {
        f.name: f
        for service in services
        for f in find_files(spark, folder, service, months)
    }
    expected_names = [
        service.csv_name(month) for service in services for month in months
    ]
    expected_df = create_literal_df(
        spark,
        [
            (name, files[name].stored_bytes if name in files else None)
            for name in expected_names
        ],
        "source_file string, stored_bytes bigint",
    )
    file_stats_df = (
        read_lines(spark, files.values())
        .groupBy("source_file")
        .agg(
            expr("count(*) - 1 AS line_count"),
            expr("sum(octet_length(line_text) + 1) AS csv_bytes"),
        )
    )
    return expected_df.join(file_stats_df, "source_file", "left").selectExpr(
        "source_file",
        "stored_bytes IS NOT NULL AS present",
        "line_count",
        "csv_bytes",
        "stored_bytes",
    )


def read_with_quarantine(
    spark: SparkSession, folder: str, quarantine_path: str
) -> DataFrame:
    """Read all green and yellow trip files into one schema, casting columns by header name.

    No file is rejected. Malformed lines are written with their file name to a new folder at
    ``quarantine_path``, so every data line is either returned or quarantined.
    """
    readers = {s: TripFiles(spark, find_files(spark, folder, s)) for s in SERVICES}
    union_all(reader.unfit_lines() for reader in readers.values()).write.parquet(
        quarantine_path
    )
    green_df, yellow_df = (
        service.with_common_times(readers[service].rows(service.layout)).select(
            lit(service.name).alias("service"), "*"
        )
        for service in (GREEN, YELLOW)
    )
    return green_df.unionByName(yellow_df, allowMissingColumns=True)

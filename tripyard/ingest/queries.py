"""End-to-end ingestion jobs over the tables in a data directory.

Each job takes a Spark session and the data directory, writes only under ``spark.checkpoint.dir``
and returns either the data it wrote or a report.
"""

from __future__ import annotations

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tripyard.functions.quoting import to_schema_ddl
from tripyard.ingest import inspection, lake
from tripyard.ingest.conversion import convert_years, read_converted
from tripyard.ingest.insert_only import InsertOnlyTable
from tripyard.ingest.landing import Landing, backfill, load_month, load_services
from tripyard.months import Month
from tripyard.operators.frames import create_literal_df
from tripyard.services import GREEN, SERVICES, YELLOW, Service
from tripyard.session import run_concurrently
from tripyard.sources import csv_lines
from tripyard.sources.archive import Archive
from tripyard.sources.datasets import read_table, read_zones
from tripyard.sources.jdbc import Database
from tripyard.sources.monthly_files import find_files
from tripyard.storage import temporary_folder, new_work_folder
from tripyard.warehouse.layer import Layer

log = logging.getLogger(__name__)


def load_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load green 2019-01 and 2019-02 on demand, rerun 2019-01, and report row counts per run."""
    months = [Month(2019, 1), Month(2019, 2), Month(2019, 1)]
    landing = Landing(Layer.private(spark, "landing"), GREEN)
    run_stats = []
    with Archive.open(spark, data_dir).only(GREEN, months).restored(
        in_pieces=True
    ) as folder:
        for run_no, month in enumerate(months, start=1):
            result = load_month(
                landing.layer, folder, GREEN.name, month.year, month.month
            )
            staged_count, landed_count = (
                landing.staged_rows().count(),
                landing.rows().count(),
            )
            run_stats.append(
                (
                    run_no,
                    result.filename,
                    staged_count,
                    result.inserted_rows,
                    landed_count,
                )
            )
    return create_literal_df(
        spark,
        run_stats,
        "run_no int, filename string, staged_rows bigint, inserted_rows bigint, "
        "landing_rows bigint",
    )


def load_green_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every green file into an empty landing table, and return its rows."""
    return _load_all_files(spark, data_dir, GREEN).rows()


def load_yellow_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every yellow file into an empty landing table, and return its rows."""
    return _load_all_files(spark, data_dir, YELLOW).rows()


def landing_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every yellow file, and return each file's status and counts from the load log."""
    history_df = _load_all_files(spark, data_dir, YELLOW).history()
    return history_df.select(
        "filename", "status", "line_count", "unfit_lines", "inserted_rows"
    )


def _load_all_files(spark: SparkSession, data_dir: str, service: Service) -> Landing:
    """Load all months in a single merge, equivalent to running their scheduled loads in order."""
    landing = Landing(Layer.private(spark, "landing"), service)
    with Archive.open(spark, data_dir).only(service).restored(in_pieces=True) as folder:
        landing.load_folder(folder)
    return landing


def reload_republished_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files, then any republished versions, and return the union of the landing tables."""
    layer = Layer.private(spark, "landing")
    original_archive = Archive.open(spark, data_dir)

    def load_all_versions(service: Service) -> DataFrame:
        landing = Landing(layer, service)
        with original_archive.only(service).restored(in_pieces=True) as folder:
            landing.load_folder(folder)
        for release in Archive.releases(spark, data_dir, service):
            with release.restored(in_pieces=True) as folder:
                files_by_name = {
                    file.name: file for file in find_files(spark, folder, service)
                }
                for result in landing.load(
                    [files_by_name[file.name] for file in release.files]
                ):
                    log.info("a new version was published: %s", result)
        trips_df = service.with_common_times(landing.rows())
        return trips_df.select(lit(service.name).alias("service"), "*")

    green_df, yellow_df = run_concurrently(
        spark, load_all_versions, [GREEN, YELLOW], at_once=2
    )
    return green_df.unionByName(yellow_df, allowMissingColumns=True)


def backfill_landing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the months before 2021, backfill 2021-01 to 2021-07, and report each backfill result."""
    start_month = Month(2021, 1)
    end_month = Month(2021, 7)
    services = [service.name for service in SERVICES]
    layer = Layer.private(spark, "landing")
    archive = Archive.open(spark, data_dir)
    earlier_months = sorted(
        {file.month for file in archive.files if file.month < start_month}
    )
    with archive.restored(in_pieces=True) as folder:
        load_services(layer, folder, services, earlier_months)
        results = backfill(layer, folder, services, start_month, end_month)
    return create_literal_df(
        spark,
        (
            (
                service,
                result.filename,
                result.status,
                result.line_count,
                result.inserted_rows,
            )
            for service in services
            for result in results[service]
        ),
        "service string, filename string, status string, line_count bigint, inserted_rows bigint",
    )


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge yellow trips with a ``file_month`` from 2020 on into a table of earlier trips twice."""
    trips_df = read_table(spark, data_dir, "yellow_trips")
    is_before_2020 = expr("file_month < DATE '2020-01-01'")
    target = InsertOnlyTable(
        Layer.private(spark, "merged"), YELLOW.dataset, YELLOW, dict(trips_df.dtypes)
    )
    target.merge(trips_df.filter(is_before_2020), delivery="before 2020")
    target.merge(trips_df.filter(~is_before_2020), delivery="from 2020")
    target.merge(trips_df.filter(~is_before_2020), delivery="from 2020, sent again")
    return target.rows()


def convert_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the green files for 2019 to 2021 to Parquet, and read all outputs back."""
    with Archive.open(spark, data_dir).only(GREEN).restored(in_pieces=True) as folder:
        target = new_work_folder(spark, "lake")
        conversions = convert_years(
            spark, folder, target, GREEN.name, [2019, 2020, 2021]
        )
    return read_converted(spark, GREEN, conversions)


def publish_parquet_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow datasets for 2024-01 to 2024-06, and report each month's status."""
    months = Month(2024, 1).through(Month(2024, 6))
    with temporary_folder(spark, "deliveries") as source:
        lake.export_monthly_parquet(
            read_table(spark, data_dir, "yellow_trips_2024"), YELLOW, source
        )
        results = lake.publish_months(
            spark, source, new_work_folder(spark, "lake"), YELLOW, months
        )
    return create_literal_df(
        spark,
        map(astuple, results),
        "output_name string, published boolean, row_count bigint",
    )


def write_month_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write green trips by month, overwrite only 2019-01, and count the rows per partition."""
    trips_df = read_table(spark, data_dir, "green_trips")
    folder = new_work_folder(spark, "months")
    lake.write_month_partitions(trips_df, folder)
    lake.write_month_partitions(trips_df, folder, Month(2019, 1))
    output_df = spark.read.schema(f"{lake.MONTH_COLUMN} string").parquet(folder)
    return output_df.groupBy(lake.MONTH_COLUMN).agg(count("*").alias("row_count"))


def align_to_first_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the 2024 yellow trips to a table of earlier trips, handling schema drift."""
    layer = Layer.private(spark, "lake")
    layer.replace_table(YELLOW.dataset, read_table(spark, data_dir, "yellow_trips"))
    lake.append_aligned(
        layer, YELLOW.dataset, read_table(spark, data_dir, "yellow_trips_2024")
    )
    return layer.read(YELLOW.dataset)


def read_csv_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files for both services as typed trips, quarantining malformed lines."""
    folder = Archive.open(spark, data_dir).restore(
        new_work_folder(spark, "csv"), in_pieces=True
    )
    return inspection.read_with_quarantine(
        spark, folder, new_work_folder(spark, "quarantine")
    )


def audit_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file presence, line counts and sizes for both services from 2019-01 to 2021-07."""
    folder = Archive.open(spark, data_dir).restore(
        new_work_folder(spark, "csv"), in_pieces=True
    )
    return inspection.audit_files(
        spark, folder, SERVICES, Month(2019, 1).through(Month(2021, 7))
    )


def validate_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived line that does not conform to its file's header, with the reason."""
    archive = Archive.open(spark, data_dir)
    return csv_lines.find_malformed_lines(archive.lines, archive.formats).drop(
        "line_text"
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each file to expose schema drift."""
    archive = Archive.open(spark, data_dir)
    return csv_lines.infer_types(archive.lines, archive.formats)

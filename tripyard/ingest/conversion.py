"""Convert monthly CSV files to typed Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.quoting import to_schema_ddl
from tripyard.months import Month, months_in_years
from tripyard.operators.frames import create_literal_df
from tripyard.services import Service, get_service
from tripyard.sources.monthly_files import find_files
from tripyard.sources.unpacking import UnpackResult, unpack
from tripyard.storage import Storage, write_output

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Conversion:
    """Result of converting one month. ``output`` is its Parquet directory, if any.

    ``status`` is ``converted``, ``skipped`` (already converted), ``missing``, ``empty`` or
    ``refused``.
    """

    month: Month
    status: str
    output: str | None


def output_name(service: Service, month: Month) -> str:
    """Return a month's output path relative to the target directory."""
    return f"{service.name}/{service.parquet_name(month)}"


def convert_years(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    service_name: str,
    years: Iterable[int],
    ordinary_csv: bool = False,
) -> list[Conversion]:
    """Convert each month of the given years to ``<target_dir>/<service_name>/<name>.parquet``.

    Columns are typed by header name, so all outputs have the service's schema. Completed outputs
    are skipped without reading their source files; incomplete ones are overwritten. A month that
    cannot be converted is logged and does not stop the others.
    """
    service = get_service(service_name)
    months = months_in_years(years)
    storage = Storage(spark)
    files_by_name = {
        file.name: file
        for file in find_files(spark, source_dir, service, months, ordinary_csv)
    }
    files = {month: files_by_name.get(service.csv_name(month)) for month in months}
    output_paths = {
        month: f"{target_dir}/{output_name(service, month)}" for month in months
    }
    pending_files = [
        files[m]
        for m in months
        if files[m] and not storage.is_finished(output_paths[m])
    ]

    def convert_month(month: Month, unpack_result: UnpackResult) -> Conversion:
        file, counts = files[month], unpack_result.counts
        if file is None:
            log.warning("%s is missing", service.csv_name(month))
            return Conversion(month, "missing", None)
        if file.name not in counts:
            return Conversion(month, "skipped", output_paths[month])
        if counts[file.name].fault:
            return Conversion(month, "refused", None)
        if not counts[file.name].lines:
            log.warning("%s has no data lines", file.name)
            return Conversion(month, "empty", None)
        _publish(spark, storage, unpack_result.folders[file.name], output_paths[month])
        return Conversion(month, "converted", output_paths[month])

    with storage.temporary_path(target_dir, "_converting") as staging_dir:
        unpack_result = unpack(spark, pending_files, service.layout, staging_dir)
        return [convert_month(month, unpack_result) for month in months]


def _publish(
    spark: SparkSession, storage: Storage, staging_path: str, output_path: str
) -> None:
    """Move a month's staged files into place, or overwrite partial output left by another run."""
    if storage.exists(output_path):
        write_output(spark.read.parquet(staging_path), output_path)
    else:
        storage.move(staging_path, output_path)
        storage.mark_finished(output_path)


def read_converted(
    spark: SparkSession, service: Service, conversions: Iterable[Conversion]
) -> DataFrame:
    """Read all months that have an output, adding its relative path as ``output_name``."""
    output_paths = [
        conversion.output for conversion in conversions if conversion.output
    ]
    relative_path = (
        "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
    )
    trips_df = spark.read.schema(to_schema_ddl(service.layout)).parquet(*output_paths)
    return trips_df.selectExpr(f"{relative_path} AS output_name", "*")


def summarize_conversions(
    spark: SparkSession, service: Service, conversions: Sequence[Conversion]
) -> DataFrame:
    """Return each month's status and the row count read back from its output, if any."""
    status_df = create_literal_df(
        spark,
        ((str(c.month), c.status, output_name(service, c.month)) for c in conversions),
        "month_label string, status string, output_name string",
    )
    row_counts_df = (
        read_converted(spark, service, conversions).groupBy("output_name").count()
    )
    return status_df.join(row_counts_df, "output_name", "left").selectExpr(
        "month_label", "status", "count AS output_rows"
    )

"""Idempotent loads of monthly CSV files into one landing table per service."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, max_by, struct

from tripyard.ingest.insert_only import DELIVERY, KEY, TRIP_MONTH, InsertOnlyTable
from tripyard.months import Month
from tripyard.operators.frames import create_literal_df
from tripyard.services import SERVICES, Service, get_service
from tripyard.session import run_concurrently
from tripyard.sources.csv_lines import case_by_file
from tripyard.sources.monthly_files import MonthlyFile, find_files
from tripyard.sources.unpacking import UnpackResult, unpack
from tripyard.storage import Storage, recover_interrupted_appends
from tripyard.warehouse.layer import Layer
from tripyard.warehouse.lease import Lease

log = logging.getLogger(__name__)

# Landing table overrides for the source column types. IDs stay strings, exactly as written.
_LANDING_TYPES = {
    "vendorid": "string",
    "ratecodeid": "string",
    "pulocationid": "string",
    "dolocationid": "string",
    "passenger_count": "int",
    "payment_type": "int",
    "trip_type": "int",
}

_LOG_COLUMNS = {
    "filename": "string",
    "status": "string",
    "line_count": "bigint",
    "unfit_lines": "bigint",
    "inserted_rows": "bigint",
    "load_no": "int",
    "stored_bytes": "bigint",
    "modified": "bigint",
}


@dataclass(frozen=True)
class FileLoad:
    """Result of loading one file. ``status`` is ``loaded``, ``refused`` or ``missing``.

    ``load_no`` counts loads of this file name. Size and modification time identify the version.
    """

    filename: str
    status: str
    line_count: int = 0
    unfit_lines: int = 0
    inserted_rows: int = 0
    load_no: int = 0
    stored_bytes: int | None = None
    modified: int | None = None

    def was_of(self, file: MonthlyFile) -> bool:
        """Return whether the file's size and modification time are unchanged since this load."""
        return (self.stored_bytes, self.modified) == (file.stored_bytes, file.modified)


def get_landing_filename(source_file: str) -> str:
    """Return the file name as recorded in the landing table, without the ``.gz`` suffix."""
    return source_file.removesuffix(".gz")


class Landing:
    """A service's landing table, staging table and load log, created if they do not exist.

    Set ``ordinary_csv`` to also accept uncompressed files, CRLF line endings and quoted fields.
    """

    def __init__(
        self, layer: Layer, service: Service, ordinary_csv: bool = False
    ) -> None:
        self.layer = layer
        self.service = service
        self.ordinary_csv = ordinary_csv
        self._types = {
            name: _LANDING_TYPES.get(name, sql_type)
            for name, sql_type in service.layout.items()
        }
        self.table = InsertOnlyTable(
            layer, service.dataset, service, {"filename": "string", **self._types}
        )
        self._staging = f"{service.dataset}_staging"
        self._log = f"{service.dataset}_loads"
        layer.create_if_absent(self._staging, self.table.stored_columns)
        layer.create_if_absent(self._log, _LOG_COLUMNS)

    def rows(self) -> DataFrame:
        """Return the trips in the landing table."""
        return self.table.rows()

    def rows_per_file(self) -> DataFrame:
        """Count the landing table's rows and distinct row fingerprints per source file."""
        return (
            self.rows()
            .groupBy("filename")
            .agg(
                count("*").alias("landed_rows"),
                count_distinct(KEY).alias("distinct_ids"),
            )
        )

    def staged_rows(self) -> DataFrame:
        """Return the staged rows from the files accepted by the latest load."""
        return self.layer.read(self._staging)

    def history(self) -> DataFrame:
        """Return one row per completed file load, with the fields of :class:`FileLoad`."""
        return self.layer.read(self._log)

    def load_folder(
        self, folder: str, months: Sequence[Month] | None = None, force: bool = False
    ) -> list[FileLoad]:
        """Load the service's files in ``folder`` in month order, optionally only for ``months``."""
        files = find_files(
            self.layer.spark, folder, self.service, months, self.ordinary_csv
        )
        results = self.load(files, force)
        found_names = {result.filename for result in results}
        for month in months or ():
            if (
                filename := get_landing_filename(self.service.csv_name(month))
            ) not in found_names:
                log.warning("%s is missing", self.service.csv_name(month))
                results.append(FileLoad(filename, "missing"))
        return sorted(results, key=lambda result: result.filename)

    def load(self, files: Sequence[MonthlyFile], force: bool = False) -> list[FileLoad]:
        """Load files in one batch, with the same result as loading them sequentially in order.

        Columns are mapped by position. A file that is corrupt or contains a malformed line is
        rejected in full without stopping the others. Files unchanged since their last completed
        load are skipped unless ``force`` is set.
        """
        with self.table.sole_writer() as lease:
            previous_loads = self._earlier_loads(
                [get_landing_filename(file.name) for file in files]
            )
            results, load_numbers = {}, {}
            for file in files:
                last_load = previous_loads.get(get_landing_filename(file.name))
                if last_load and last_load.was_of(file) and not force:
                    results[file.name] = replace(last_load, inserted_rows=0)
                else:
                    load_numbers[file.name] = last_load.load_no + 1 if last_load else 1
            if load_numbers or force:
                pending_files = [file for file in files if file.name in load_numbers]
                results.update(self._load(pending_files, load_numbers, lease))
            return [results[file.name] for file in files]

    def _earlier_loads(self, filenames: Sequence[str]) -> dict[str, FileLoad]:
        """Return the latest completed load for each file, including loads by other sessions."""
        recover_interrupted_appends(self.layer.spark, self.layer.location(self._log))
        self.layer.spark.catalog.refreshTable(self.layer.qualified(self._log))
        history_df = self.history().filter(col("filename").isin(filenames))
        latest_df = history_df.groupBy("filename").agg(
            max_by(struct(*_LOG_COLUMNS), "load_no")
        )
        return {filename: FileLoad(*record) for filename, record in latest_df.collect()}

    def _load(
        self,
        files: Sequence[MonthlyFile],
        load_numbers: Mapping[str, int],
        lease: Lease,
    ) -> dict[str, FileLoad]:
        """Validate, stage and merge files, then record the results in the load log.

        The log is written last so that a restart reuses the same delivery IDs, which the merge
        uses to identify rows that have already been written.
        """
        spark = self.layer.spark
        add_staging_columns = partial(self._keyed, load_numbers=load_numbers)
        # Moves only work within one file system, so write the temporary files next to the tables.
        with Storage(spark).temporary_path(
            self.layer.folder, "_unpacking"
        ) as temp_path:
            unpacked = unpack(
                spark,
                files,
                self._types,
                temp_path,
                by_position=True,
                extend=add_staging_columns,
                counted_by=TRIP_MONTH,
            )
            self._stage(unpacked)
        line_counts = unpacked.counts

        valid_files = [file for file in files if not line_counts[file.name].fault]
        delivery_ids = {
            f.name: f"{get_landing_filename(f.name)}#{load_numbers[f.name]}"
            for f in valid_files
        }
        inserted_counts = self.table.merge_keyed(
            self.staged_rows(),
            list(delivery_ids.values()),
            lease,
            months=unpacked.rows_per_value,
        )

        results = {
            file.name: FileLoad(
                filename=get_landing_filename(file.name),
                status="loaded" if file.name in delivery_ids else "refused",
                line_count=line_counts[file.name].lines,
                unfit_lines=line_counts[file.name].unfit,
                inserted_rows=inserted_counts.get(delivery_ids.get(file.name), 0),
                load_no=load_numbers[file.name],
                stored_bytes=file.stored_bytes,
                modified=file.modified,
            )
            for file in files
        }
        log_df = create_literal_df(
            spark, map(astuple, results.values()), self.history().schema.toDDL()
        )
        self.layer.append(self._log, log_df.coalesce(1))
        return results

    def _keyed(self, df: DataFrame, load_numbers: Mapping[str, int]) -> DataFrame:
        """Add the staging table's file name, delivery ID and key columns to parsed rows."""
        load_no_sql = case_by_file(
            {name: str(number) for name, number in load_numbers.items()}
        )
        trips_df = df.selectExpr(
            "*", "substring_index(source_file, '.gz', 1) filename"
        ).selectExpr("*", f"filename || '#' || {load_no_sql} AS {DELIVERY}")
        return self.table.keyed(trips_df)

    def _stage(self, unpacked: UnpackResult) -> None:
        """Truncate the staging table and move in the accepted part files without rewriting them."""
        self.layer.refill(self._staging, unpacked.rows().limit(0))
        storage = Storage(self.layer.spark)
        staging_path = self.layer.location(self._staging)
        for i, folder in enumerate(unpacked.folders.values()):
            # A task reuses its part file names in every folder, so add an index to avoid collisions.
            for part in storage.entries(folder, "part-*"):
                storage.move(
                    part.path,
                    f"{staging_path}/part-{i}{part.name.removeprefix('part')}",
                )
        self.layer.spark.catalog.refreshTable(self.layer.qualified(self._staging))


def load_month(
    layer: Layer, folder: str, service: str = "green", year: int = 2019, month: int = 1
) -> FileLoad:
    """Load one month on demand. The file is always staged and merged, but reruns add no rows."""
    resolved_service = get_service(service)
    months = [Month(year, month)]
    return Landing(layer, resolved_service).load_folder(folder, months, force=True)[0]


def load_scheduled(
    layer: Layer, folder: str, service: str, scheduled_for: date
) -> FileLoad:
    """Load the month containing the scheduled date. Concurrent runs execute one at a time."""
    landing = Landing(layer, get_service(service))
    return landing.load_folder(folder, [Month.of(scheduled_for)])[0]


def backfill(
    layer: Layer,
    folder: str,
    services: Sequence[str],
    start_month: Month,
    end_month: Month,
) -> dict[str, list[FileLoad]]:
    """Idempotently load an inclusive range of months for each service."""
    return load_services(layer, folder, services, start_month.through(end_month))


def load_services(
    layer: Layer,
    folder: str,
    services: Sequence[str],
    months: Sequence[Month] | None = None,
) -> dict[str, list[FileLoad]]:
    """Load files for several services concurrently, optionally only for ``months``."""
    resolved_services = [get_service(name) for name in services]
    results = run_concurrently(
        layer.spark,
        lambda service: Landing(layer, service).load_folder(folder, months),
        resolved_services,
        at_once=len(SERVICES),
    )
    return dict(zip(services, results, strict=True))

"""The archive of published CSV files, stored as a file metadata table and a table of raw lines.

Jobs that expect a directory of gzip files first restore the files they need from the archive.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tripyard.functions.quoting import text, texts
from tripyard.months import Month
from tripyard.operators.balance import estimate_task_count
from tripyard.operators.frames import create_literal_df
from tripyard.services import Service, get_service
from tripyard.sources.csv_lines import LineFormat
from tripyard.sources.datasets import read_table
from tripyard.sources.monthly_files import LINE_END, PART_FILE_PREFIX
from tripyard.storage import Storage, temporary_folder

# Files above this line count are written by multiple tasks. The output format is unaffected.
LINES_PER_PACKER = 100_000
_PARTS_PER_CORE = 4


@dataclass(frozen=True)
class ArchivedFile:
    """Metadata for a published file in the archive."""

    name: str
    service: Service
    month: Month
    published_at: datetime
    header: str

    @classmethod
    def of(cls, row: Row) -> ArchivedFile:
        """Create an instance from a row of a file metadata table."""
        service = get_service(row.service)
        month = Month.of(row.file_month)
        return cls(row.source_file, service, month, row.published_at, row.header_text)


@dataclass(frozen=True)
class Archive:
    """A collection of archived files. The list is small: one file per service and month."""

    files: Sequence[ArchivedFile]
    all_lines: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Archive:
        """Load the archive from the ``trip_files`` and ``trip_csv_lines`` tables."""
        file_rows = read_table(spark, data_dir, "trip_files").collect()
        return cls(
            [*map(ArchivedFile.of, file_rows)],
            read_table(spark, data_dir, "trip_csv_lines"),
        )

    @classmethod
    def releases(
        cls, spark: SparkSession, data_dir: str, service: Service
    ) -> list[Archive]:
        """Load a service's file revisions from ``republished_files``, along with their lines.

        Files are batched in publication order into the fewest archives with no duplicate names.
        """
        files_df = read_table(spark, data_dir, "republished_files")
        lines = read_table(spark, data_dir, "republished_csv_lines")
        batches = []
        file_rows = files_df.filter(col("service") == service.name).collect()
        for row in sorted(
            file_rows, key=lambda row: (row.published_at, row.release_id)
        ):
            if not batches or row.source_file in batches[-1]:
                batches.append({})
            batches[-1][row.source_file] = row

        def build_archive(batch: dict[str, Row]) -> Archive:
            names = {row.release_id: text(name) for name, row in batch.items()}
            cases = " ".join(
                f"WHEN {release_id} THEN {name}" for release_id, name in names.items()
            )
            batch_lines = lines.filter(col("release_id").isin(*names)).selectExpr(
                "line_id", f"CASE release_id {cases} END AS source_file", "line_text"
            )
            return cls([ArchivedFile.of(row) for row in batch.values()], batch_lines)

        return [build_archive(batch) for batch in batches]

    def only(self, service: Service, months: Iterable[Month] | None = None) -> Archive:
        """Filter the archive by service and, optionally, by month."""
        files = [file for file in self.files if file.service == service]
        if months is not None:
            selected_months = set(months)
            files = [file for file in files if file.month in selected_months]
        return replace(self, files=files)

    @property
    def lines(self) -> DataFrame:
        """The files' data lines, with columns ``line_id``, ``source_file`` and ``line_text``."""
        return self.all_lines.filter(
            _source_file_predicate(file.name for file in self.files)
        )

    @property
    def formats(self) -> dict[str, LineFormat]:
        """The line format parsed from each file's header, keyed by file name."""
        return {
            f.name: LineFormat.by_header(f.header, f.service.layout) for f in self.files
        }

    def restore(
        self, folder: str, in_pieces: bool = False, line_end: str = LINE_END
    ) -> str:
        """Write each file to ``folder`` under its original name, and return ``folder``.

        Files ending in ``.gz`` are compressed. By default, part files are concatenated into one
        file that any gzip reader can open. With ``in_pieces``, each output is instead a directory
        of part files that can be decompressed in parallel. Each file is written atomically, and
        existing files are never overwritten.
        """
        is_compressed = any(file.name.endswith(".gz") for file in self.files)
        options = {
            "compression": "gzip" if is_compressed else "none",
            "lineSep": line_end,
        }
        write = partial(
            _write_part_files, folder=folder, in_pieces=in_pieces, options=options
        )
        spark = self.all_lines.sparkSession
        headers = create_literal_df(
            spark,
            [(None, file.name, file.header) for file in self.files],
            "line_id bigint, source_file string, line_text string",
        )
        lines = self.lines.unionByName(headers)
        line_counts = self.lines.groupBy("source_file").count()
        large_files = dict(
            line_counts.filter(col("count") > LINES_PER_PACKER).collect()
        )

        write(
            lines.filter(f"NOT {_source_file_predicate(large_files)}").repartition(
                "source_file"
            )
        )
        if large_files:
            total_lines = sum(large_files.values())
            cores = spark.sparkContext.defaultParallelism
            min_partitions = min(
                math.ceil(total_lines / LINES_PER_PACKER), _PARTS_PER_CORE * cores
            )
            num_partitions = max(
                min_partitions, estimate_task_count(spark, total_lines)
            )
            partitioned_lines = lines.filter(
                _source_file_predicate(large_files)
            ).repartitionByRange(num_partitions, "source_file", "line_id")
            write(partitioned_lines)
        return folder

    @contextmanager
    def restored(self, in_pieces: bool = False) -> Iterator[str]:
        """Restore the files to a temporary directory that is deleted when the context exits."""
        with temporary_folder(self.all_lines.sparkSession, "csv") as folder:
            yield self.restore(folder, in_pieces)


def _write_part_files(
    lines: DataFrame, folder: str, in_pieces: bool, options: dict[str, str]
) -> None:
    """Write one part file per source file and partition. Headers sort first (null ``line_id``)."""
    storage = Storage(lines.sparkSession)
    sorted_lines = lines.sortWithinPartitions("source_file", "line_id").drop("line_id")
    with storage.temporary_path(folder, "_restoring") as staging_dir:
        sorted_lines.write.partitionBy("source_file").options(**options).text(
            staging_dir
        )
        for name, partition_dir in storage.partitions(
            staging_dir, "source_file"
        ).items():
            parts = [
                part.path
                for part in storage.entries(partition_dir, f"{PART_FILE_PREFIX}*")
            ]
            storage.move(
                partition_dir if in_pieces else storage.join_files(parts),
                f"{folder}/{name}",
            )


def _source_file_predicate(names: Iterable[str]) -> str:
    quoted_names = texts(names)
    return f"source_file IN ({quoted_names})" if quoted_names else "false"

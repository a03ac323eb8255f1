"""Readers for the monthly gzip CSV trip files published for each service.

Gzip is not splittable, so each file is decompressed by a single task. A month that is too large for
one task may be stored as a directory with the file's name, containing gzip ``part-*`` files ordered
by name. All readers in this module support both forms.

Published files use LF line endings and no quoting. Files from other sources can be read with
``ordinary_csv``, which supports plain or gzip files and quoted fields, and detects the line ending
from the header.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripyard.functions.quoting import to_schema_ddl, text
from tripyard.months import Month
from tripyard.operators.frames import (
    create_literal_df,
    get_shuffle_partitions,
    union_all,
)
from tripyard.operators.merge import except_all_balanced
from tripyard.services import Service
from tripyard.sources.csv_lines import (
    LINES_SCHEMA,
    LineFormat,
    fitting,
    pushdown_barrier,
    case_by_file,
)
from tripyard.storage import FileEntry, Storage

log = logging.getLogger(__name__)

LINE_END = "\n"
PART_FILE_PREFIX = "part-"
# Gzip files above this size are repartitioned after decompression to parallelize parsing.
LARGE_STREAM_BYTES = 64 * 1024 * 1024
# Repartition by chunks of consecutive lines, which stay the same across task retries.
LINE_CHUNK_ID = "monotonically_increasing_id() DIV 10000"


class MonthlyFile:
    """A monthly file or a directory of part files. ``stored_bytes`` is its compressed size."""

    def __init__(
        self, storage: Storage, entry: FileEntry, service: Service, ordinary_csv: bool
    ) -> None:
        self._storage = storage
        self.is_ordinary = ordinary_csv
        self.service = service
        self.name = entry.name
        self.path = entry.path
        self.modified = entry.modified
        self.in_pieces = entry.is_folder
        self.stored_bytes = (
            storage.total_size(entry.path) if entry.is_folder else entry.size
        )

    @property
    def is_large_stream(self) -> bool:
        """Whether this is a single gzip file that is too large to parse in one task."""
        is_single_gzip = self.name.endswith(".gz") and not self.in_pieces
        return is_single_gzip and self.stored_bytes > LARGE_STREAM_BYTES

    @property
    def header(self) -> str:
        """The file's first line."""
        return (
            self._first_line.removesuffix("\r")
            if self.is_ordinary
            else self._first_line
        )

    @property
    def line_end(self) -> str:
        """The file's line separator."""
        return (
            "\r\n" if self.is_ordinary and self._first_line.endswith("\r") else LINE_END
        )

    def line_format(self, by_position: bool) -> LineFormat:
        """Build the line format from the service layout if ``by_position``, else the header."""
        layout = self.service.layout
        if self.header.endswith("\r"):
            log.warning(
                "%s has CRLF line ends, and should be read as ordinary CSV", self.name
            )
        if by_position:
            return LineFormat.by_position(layout, self.is_ordinary)
        fmt = LineFormat.by_header(self.header, layout, self.is_ordinary)
        if unknown_columns := [name for name in fmt.names if name not in layout]:
            log.warning(
                "%s has unknown columns, which are ignored: %s",
                self.name,
                unknown_columns,
            )
        return fmt

    @cached_property
    def _first_line(self) -> str:
        if not self.in_pieces:
            return self._storage.first_line(self.path)
        part_files = self._storage.entries(self.path, f"{PART_FILE_PREFIX}*")
        return self._storage.first_line(part_files[0].path)


def file_pattern(service: Service, ordinary_csv: bool) -> str:
    """Return the glob pattern for a service's files."""
    return (
        service.csv_pattern.replace(".gz", "{,.gz}")
        if ordinary_csv
        else service.csv_pattern
    )


def find_files(
    spark: SparkSession,
    folder: str,
    service: Service,
    months: Iterable[Month] | None = None,
    ordinary_csv: bool = False,
) -> list[MonthlyFile]:
    """List a service's existing files in month order, optionally filtered to ``months``.

    With ``ordinary_csv``, if a file exists both plain and compressed, the newer one is used.
    """
    storage = Storage(spark)
    pattern = file_pattern(service, ordinary_csv)
    requested_names = (
        None if months is None else {service.csv_name(month) for month in months}
    )
    files = {}
    for entry in sorted(
        storage.entries(folder, pattern), key=lambda entry: entry.modified
    ):
        published_name = f"{entry.name.removesuffix('.gz')}.gz"
        if requested_names is None or published_name in requested_names:
            # Skip zero-byte files, whose transfer has not started yet.
            if (
                file := MonthlyFile(storage, entry, service, ordinary_csv)
            ).stored_bytes:
                files[published_name] = file
    return [files[name] for name in sorted(files)]


def file_name_sql(path_expr: str) -> str:
    """Return SQL that extracts the monthly file name from a file or part-file path."""
    name_expr = f"substring_index({path_expr}, '/', -1)"
    parent_expr = f"substring_index(substring_index({path_expr}, '/', -2), '/', 1)"
    return f"if(startswith({name_expr}, {text(PART_FILE_PREFIX)}), {parent_expr}, {name_expr})"


def read_lines(spark: SparkSession, files: Iterable[MonthlyFile]) -> DataFrame:
    """Read every line, including headers, as ``source_file`` and ``line_text`` columns."""
    path_groups, scans = defaultdict(list), []
    for file in files:
        path_groups[file.line_end, file.is_large_stream].append(file.path)
    for (line_sep, is_large), paths in path_groups.items():
        lines_df = spark.read.text(paths, lineSep=line_sep).selectExpr(
            f"{file_name_sql('_metadata.file_path')} AS source_file",
            "value AS line_text",
        )
        if is_large:
            lines_df = lines_df.repartition(
                get_shuffle_partitions(spark), expr(LINE_CHUNK_ID)
            )
        scans.append(lines_df)
    return union_all(scans) if scans else create_literal_df(spark, [], LINES_SCHEMA)


class TripFiles:
    """Reads a set of monthly files, resolving columns by header name or by layout position."""

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[MonthlyFile],
        by_position: bool = False,
    ) -> None:
        self._spark = spark
        self._files = files
        self._formats = {file.name: file.line_format(by_position) for file in files}
        # A scan cannot distinguish the header from a later duplicate of it. Treat every copy as
        # malformed, and subtract one per file wherever malformed lines are reported.
        self._is_data = (
            f"line_text != {case_by_file({f.name: text(f.header) for f in files})}"
        )

    def checked_rows(self, columns: Mapping[str, str]) -> DataFrame:
        """Return each line's ``source_file``, ``fits`` flag and, if valid, its typed columns."""
        if not self._files:
            schema = f"source_file string, fits boolean, {to_schema_ddl(columns)}"
            return create_literal_df(self._spark, [], schema)

        def parse_files(fmt: LineFormat) -> DataFrame:
            files = [file for file in self._files if self._formats[file.name] == fmt]
            fields = pushdown_barrier(
                f"if({self._is_data}, {fmt.fields('line_text')}, NULL)"
            )
            df = read_lines(self._spark, files).selectExpr(
                "source_file", f"{fields} AS fields"
            )
            return df.selectExpr(
                "source_file",
                "fields IS NOT NULL AS fits",
                *fmt.typed_columns("fields", columns),
            )

        # One scan per format makes field positions constant, which keeps the generated code small.
        return union_all(map(parse_files, dict.fromkeys(self._formats.values())))

    def rows(self, columns: Mapping[str, str]) -> DataFrame:
        """Return ``source_file`` and the typed columns of all valid lines."""
        return self.checked_rows(columns).filter("fits").drop("fits")

    def unfit_lines(self) -> DataFrame:
        """Return malformed data lines, including blank lines and duplicate headers."""
        headers = [(file.name, file.header) for file in self._files]
        is_malformed = f"NOT ({self._is_data} AND {fitting(self._formats)})"
        return except_all_balanced(
            read_lines(self._spark, self._files).filter(is_malformed),
            create_literal_df(self._spark, headers, LINES_SCHEMA),
        )

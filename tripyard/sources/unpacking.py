"""Decompress monthly files once into typed Parquet that can be read in parallel.

Gzip decompression is the only load step that does not scale out, so callers that need both a file's
validation result and its rows get them from this module.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.quoting import to_schema_ddl
from tripyard.operators.balance import group_sizes
from tripyard.session import run_concurrently
from tripyard.sources.monthly_files import MonthlyFile, TripFiles

log = logging.getLogger(__name__)

# Hadoop gzip error messages that indicate corrupt data rather than unreachable storage.
_CORRUPT_GZIP_PATTERN = re.compile(
    "Unexpected end of input stream|not a gzip file|gzip stream CRC|stored gzip size"
    "|incorrect (header|data|length) check|invalid (block|code|distance|literal|stored|bit length)"
)


@dataclass(frozen=True)
class LineCounts:
    """Total and malformed data line counts for a file.

    ``is_damaged`` marks a corrupt file that cannot be fully decompressed. Its counts are zero.
    """

    lines: int
    unfit: int
    is_damaged: bool = False

    @property
    def fault(self) -> str | None:
        """The reason for rejecting the file, or ``None`` if it is valid."""
        if self.is_damaged:
            return "it cannot be unpacked to its end"
        return (
            f"{self.unfit} of its {self.lines} lines do not fit" if self.unfit else None
        )


@dataclass(frozen=True)
class UnpackResult:
    """Line ``counts`` for all files, and output ``folders`` for the accepted, non-empty ones.

    ``rows_per_value`` holds accepted row counts grouped by the ``counted_by`` column, if given.
    """

    spark: SparkSession
    columns: Mapping[str, str]
    counts: Mapping[str, LineCounts]
    folders: Mapping[str, str]
    rows_per_value: Mapping[object, int]

    def rows(self) -> DataFrame:
        """Return ``source_file`` and the stored columns for all rows of the accepted files."""
        df = self.spark.read.schema(to_schema_ddl(self.columns)).parquet(
            *self.folders.values()
        )
        name = "substring_index(substring_index(_metadata.file_path, '/source_file=', -1), '/', 1)"
        return df.selectExpr(f"{name} AS source_file", "*")


def unpack(
    spark: SparkSession,
    files: Sequence[MonthlyFile],
    columns: Mapping[str, str],
    folder: str,
    by_position: bool = False,
    extend: Callable[[DataFrame], DataFrame] | None = None,
    counted_by: str | None = None,
) -> UnpackResult:
    """Validate and parse files into Parquet in a new ``folder``, logging any rejected files.

    All files are processed in one job. If it fails on a corrupt file, each is retried separately.
    ``extend`` receives the typed rows with their ``source_file`` and adds columns before the write.
    ``counted_by`` is a low-cardinality column whose values are counted in the line-count pass.
    """

    def parse_files(input_files: Sequence[MonthlyFile]) -> DataFrame:
        df = TripFiles(spark, input_files, by_position).checked_rows(columns)
        # The write needs this sort anyway. Doing it first keeps added columns out of its buffer.
        return extend(df.sortWithinPartitions("source_file", "fits")) if extend else df

    def try_write(attempt: int, input_files: Sequence[MonthlyFile]) -> bool:
        try:
            df = parse_files(input_files)
            df.write.partitionBy("source_file", "fits").parquet(
                f"{folder}/attempt={attempt}"
            )
        except Py4JJavaError as error:
            if not _CORRUPT_GZIP_PATTERN.search(str(error)):
                raise
            return False
        return True

    attempts = dict.fromkeys((file.name for file in files), 0)
    if files and not try_write(0, files):
        retries = dict(enumerate(files, start=1))
        cores = spark.sparkContext.defaultParallelism
        results = run_concurrently(
            spark, lambda n: try_write(n, [retries[n]]), retries, at_once=cores
        )
        attempts = {
            retries[n].name: n for n, succeeded in zip(retries, results) if succeeded
        }

    stored_columns = (
        dict(parse_files([]).drop("source_file", "fits").dtypes) if extend else columns
    )
    group_keys = {"source_file": "string", "fits": "boolean"}
    if counted_by:
        group_keys[counted_by] = stored_columns[counted_by]
    group_counts, totals = {}, Counter()
    if attempts:
        lines = spark.read.schema(to_schema_ddl(group_keys)).option("basePath", folder)
        lines = lines.parquet(
            *(f"{folder}/attempt={n}" for n in set(attempts.values()))
        )
        group_counts = group_sizes(lines, *group_keys)
    for (name, is_valid, *_), row_count in group_counts.items():
        totals[name, is_valid] += row_count
    counts, folders = {}, {}
    for name in (file.name for file in files):
        # Subtract the header, which is counted as a malformed line.
        num_valid = totals.get((name, True), 0)
        num_malformed = totals.get((name, False), 1) - 1
        counts[name] = LineCounts(
            num_valid + num_malformed, num_malformed, is_damaged=name not in attempts
        )
        if counts[name].fault:
            log.warning("%s is refused: %s", name, counts[name].fault)
        elif num_valid:
            folders[name] = (
                f"{folder}/attempt={attempts[name]}/source_file={name}/fits=true"
            )

    rows_per_value = Counter()
    if counted_by:
        for (name, is_valid, value), row_count in group_counts.items():
            if is_valid and name in folders:
                rows_per_value[value] += row_count
    return UnpackResult(spark, stored_columns, counts, folders, dict(rows_per_value))

"""External tables that query files in place. Dropping a table does not delete its files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripyard.functions.quoting import identifier, to_schema_ddl, text
from tripyard.operators.frames import get_shuffle_partitions
from tripyard.sources.csv_lines import LineFormat, pushdown_barrier
from tripyard.sources.monthly_files import LINE_END, LINE_CHUNK_ID
from tripyard.storage import Storage
from tripyard.warehouse.layer import Layer

log = logging.getLogger(__name__)


def create_external_parquet_table(
    layer: Layer, table_name: str, path: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Create or replace an external table over the Parquet files at or under a path, and read it.

    ``schema`` maps column names to SQL types. If omitted, it is inferred from the files.
    """
    schema_ddl = f"({to_schema_ddl(schema)})" if schema else ""
    location = Storage(layer.spark).qualified(path)
    layer.drop(table_name)
    layer.spark.sql(
        f"CREATE TABLE {layer.qualified(table_name)} {schema_ddl} USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {text(location)}"
    )
    return layer.read(table_name)


def create_external_csv_table(
    layer: Layer,
    table_name: str,
    folder: str,
    patterns: Sequence[str],
    schema: Mapping[str, str],
    ordinary_csv: bool = False,
) -> DataFrame:
    """Create or replace an external table over the CSV files matching glob patterns, and read it.

    Fields are mapped by position. Lines that do not match the schema, such as headers, are
    dropped. The table is registered as a view, so every query re-evaluates the patterns. A file
    that matches several is read once, and at least one file must match. Lines are repartitioned
    before parsing, so the task that decompresses a file does not also have to parse it.
    ``ordinary_csv`` allows CRLF line endings and quoted fields.
    """
    storage = Storage(layer.spark)
    file_glob = f"{{{','.join(patterns)}}}"
    for entry in [] if ordinary_csv else storage.entries(folder, file_glob):
        if not entry.is_folder and storage.first_line(entry.path).endswith("\r"):
            log.warning(
                "%s has CRLF line ends, and should be read as ordinary CSV", entry.name
            )
    quoted_path = identifier(f"{storage.qualified(folder)}/{file_glob}")
    options_sql = "" if ordinary_csv else f"WITH ('lineSep' = {text(LINE_END)})"
    line_format = LineFormat.by_position(schema, ordinary_csv)
    return layer.replace_view(
        table_name,
        f"""
        WITH lines AS (SELECT value, {LINE_CHUNK_ID} AS run FROM text.{quoted_path} {options_sql}),
        shared_out AS (
            SELECT /*+ REPARTITION({get_shuffle_partitions(layer.spark)}, run) */ * FROM lines
        )
        SELECT {", ".join(line_format.typed_columns("fields", schema))}
        FROM (SELECT {pushdown_barrier(line_format.fields("value"))} AS fields FROM shared_out)
        WHERE fields IS NOT NULL
        """,
    )

"""Load monthly CSV files into a landing table as they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripyard.ingest.landing import Landing
from tripyard.sources.monthly_files import file_name_sql, file_pattern, find_files
from tripyard.streaming.inbox import ALL_FILES_OPTIONS
from tripyard.streaming.sinks import AVAILABLE_NOW, Trigger, for_each_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def watch_folder(
    landing: Landing, folder: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that merges new files from a directory, ordered by modification time and name.

    Files must be moved into the directory atomically. Each micro-batch takes all available files,
    because the parts of a large file are accepted or rejected together. A rejected file is logged
    and does not stop the stream. Spark processes each file name only once, so a corrected file must
    be loaded on demand.
    """
    spark = landing.layer.spark
    service = landing.service
    ordinary_csv = landing.ordinary_csv

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        file_names = {name for (name,) in batch_df.distinct().collect()}
        files = find_files(spark, folder, service, ordinary_csv=ordinary_csv)
        new_files = (file for file in files if file.name in file_names)
        landing.load(sorted(new_files, key=lambda file: (file.modified, file.name)))

    # Stream only the file names, so that files are not decompressed until they are loaded.
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**ALL_FILES_OPTIONS)
    )
    files_df = reader.load(f"{folder}/{file_pattern(service, ordinary_csv)}")
    return for_each_batch(
        files_df.selectExpr(file_name_sql("path")), load_batch, checkpoint, trigger
    )

"""Read a directory of Parquet files as a stream, and replay a table through such a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from tripyard.storage import Storage, temporary_folder

# By default Spark ignores new files modified more than a week before the newest file.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a directory, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(**ALL_FILES_OPTIONS)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def replay(
    source_df: DataFrame, run_job: Callable[[DataFrame], None], waves: int = 2
) -> None:
    """Replay a table through a streaming job in ``waves`` chunks, stopping the job after each.

    Rows are assigned to chunks round-robin, so later chunks contain late data for every day and
    duplicates of earlier rows. This is the worst-case arrival order for a job's correctness.
    """
    spark = source_df.sparkSession
    storage = Storage(spark)
    with temporary_folder(spark, "replay") as folder:
        chunked_df = source_df.withColumn("wave", monotonically_increasing_id() % waves)
        chunked_df.write.partitionBy("wave").parquet(f"{folder}/waiting")
        for index, chunk in enumerate(storage.entries(f"{folder}/waiting", "wave=*")):
            storage.move(chunk.path, f"{folder}/inbox/{index}")
            run_job(read_inbox(spark, f"{folder}/inbox", source_df.schema))

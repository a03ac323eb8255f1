"""Write typed trips to a Parquet data lake, partitioned by month."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, to_json

from tripyard.functions.dates import month_label
from tripyard.months import Month
from tripyard.operators.align import align_to_schema
from tripyard.operators.balance import group_sizes, repartition_by_group_size
from tripyard.services import Service
from tripyard.session import run_concurrently
from tripyard.storage import Storage, write_output
from tripyard.warehouse.layer import Layer

log = logging.getLogger(__name__)

MONTH_COLUMN = "month_label"
PUBLISH_ATTEMPTS = 3


@dataclass(frozen=True)
class Publication:
    """Publish status for one month and the row count read back from the target."""

    output_name: str
    published: bool
    row_count: int


def write_month_partitions(
    trips: DataFrame, folder: str, month: Month | None = None
) -> None:
    """Write a ``month_label`` partition for each ``file_month``, or only for ``month`` if given.

    Only the partitions being written are overwritten. All others are left unchanged.
    """
    if month is not None:
        trips = trips.filter(col("file_month").between(month.first_day, month.last_day))
    df = trips.withColumn(MONTH_COLUMN, expr(month_label("file_month")))
    repartitioned_df = repartition_by_group_size(
        df, MONTH_COLUMN, group_sizes(df, MONTH_COLUMN)
    )
    writer = repartitioned_df.write.partitionBy(MONTH_COLUMN)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)


def export_monthly_parquet(trips: DataFrame, service: Service, folder: str) -> str:
    """Export trips in their published layout, with one named Parquet dataset per ``file_month``.

    Existing datasets are never overwritten. Returns the output folder.
    """
    storage = Storage(trips.sparkSession)
    with storage.temporary_path(folder, "_exporting") as temp_path:
        write_month_partitions(trips, temp_path)
        for month, partition_path in storage.partitions(
            temp_path, MONTH_COLUMN
        ).items():
            storage.move(
                partition_path, f"{folder}/{service.parquet_name(Month.parse(month))}"
            )
    return folder


def publish_months(
    spark: SparkSession,
    source: str,
    target: str,
    service: Service,
    months: Sequence[Month],
) -> list[Publication]:
    """Copy monthly Parquet datasets to ``target``, overwriting existing copies, and verify each.

    Each month gets up to three attempts. Failures are logged and do not stop the other months.
    """
    storage = Storage(spark)
    if storage.qualified(source) == storage.qualified(target):
        raise ValueError(f"publishing {source} to itself would destroy it")

    def publish_with_retries(name: str) -> Publication:
        if not storage.exists(f"{source}/{name}"):
            log.warning("%s is not in %s", name, source)
            return Publication(name, False, 0)
        for attempt in range(1, PUBLISH_ATTEMPTS + 1):
            try:
                row_count = _copy_and_verify(
                    spark, f"{source}/{name}", f"{target}/{name}"
                )
                return Publication(name, row_count > 0, row_count)
            except (PySparkException, Py4JJavaError, OSError) as error:
                log.warning("attempt %d to publish %s failed: %s", attempt, name, error)
        log.error("%s was not published", name)
        return Publication(name, False, 0)

    names = dict.fromkeys(service.parquet_name(month) for month in months)
    return run_concurrently(
        spark,
        publish_with_retries,
        names,
        at_once=spark.sparkContext.defaultParallelism,
    )


def _copy_and_verify(spark: SparkSession, source: str, output: str) -> int:
    """Copy a dataset unless it is empty, verify its schema and row count, and return the count."""
    source_df = spark.read.parquet(source)
    row_count = source_df.count()
    if row_count:
        write_output(source_df, output)
        output_df = spark.read.parquet(output)
        if output_df.dtypes != source_df.dtypes or output_df.count() != row_count:
            raise OSError(
                f"{output} does not have the schema and {row_count} rows of {source}"
            )
    return row_count


def append_aligned(layer: Layer, table: str, batch_df: DataFrame) -> DataFrame:
    """Align a batch to the table's existing schema and append it.

    Rows that cannot be cast losslessly are quarantined in ``<table>_set_aside``. They are stored
    as JSON because the schema can vary between batches. Returns the quarantine table.
    """
    aligned_df, lossy_df = align_to_schema(batch_df, layer.read(table).schema)
    report_df = lossy_df.select(
        "lossy_columns", to_json(struct(*batch_df.columns)).alias("row")
    )
    layer.create_if_absent(f"{table}_set_aside", dict(report_df.dtypes))
    layer.append(f"{table}_set_aside", report_df)
    layer.append(table, aligned_df)
    quarantine_df = layer.read(f"{table}_set_aside")
    if row_count := quarantine_df.count():
        log.warning(
            "%d rows do not fit the schema of %s and are set aside", row_count, table
        )
    return quarantine_df

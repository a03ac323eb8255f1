"""Queries that build table layouts from a data directory, each in a new, isolated layer."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tripyard.functions.dates import between_timestamps
from tripyard.ingest.lake import export_monthly_parquet
from tripyard.operators.frames import union_all
from tripyard.services import YELLOW
from tripyard.sources.archive import Archive
from tripyard.sources.datasets import TRIP_TABLES, read_table, table_path
from tripyard.storage import new_work_folder
from tripyard.warehouse import comparison
from tripyard.warehouse.advice import recommend_layout
from tripyard.warehouse.comparison import PICKUP_DAY, LayoutSet
from tripyard.warehouse.external import (
    create_external_csv_table,
    create_external_parquet_table,
)
from tripyard.warehouse.layer import DateRangeRequiredError, Layer
from tripyard.warehouse.layouts import DayTable, write_clustered
from tripyard.warehouse.measurement import measure_scan_costs

_YELLOW_2019_2020_FILE_PATTERNS = ("yellow_tripdata_2019-*", "yellow_tripdata_2020-*")
_PARTITIONED_TABLE = "yellow_tripdata_partitioned"


def external_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external table over only the 2019 and 2020 yellow CSVs in a mixed directory."""
    csv_dir = Archive.open(spark, data_dir).restore(
        new_work_folder(spark, "csv"), in_pieces=True
    )
    layer = Layer.private(spark, "warehouse")
    return create_external_csv_table(
        layer, YELLOW.dataset, csv_dir, _YELLOW_2019_2020_FILE_PATTERNS, YELLOW.layout
    )


def external_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct pickup zones in external and native tables of the 2024 trips."""
    trips_df = read_table(spark, data_dir, "yellow_trips_2024")
    parquet_dir = export_monthly_parquet(
        trips_df, YELLOW, new_work_folder(spark, "deliveries")
    )
    layer = Layer.private(spark, "warehouse")
    external_df = create_external_parquet_table(
        layer, "yellow_2024_external", parquet_dir, dict(trips_df.dtypes)
    )
    native_df = layer.replace_table("yellow_2024_native", external_df)
    return union_all(
        df.select(
            lit(kind).alias("table_kind"),
            count("*").alias("total_rows"),
            count_distinct("pulocationid").alias("pickup_zones"),
        )
        for kind, df in {"external": external_df, "native": native_df}.items()
    )


def build_warehouse_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four layouts from the 2019 and 2020 yellow files, and run the same queries on each."""
    archive = Archive.open(spark, data_dir).only(YELLOW)
    csv_dir = archive.restore(new_work_folder(spark, "csv"), in_pieces=True)
    tables = LayoutSet(Layer.private(spark, "warehouse"), YELLOW)
    create_external_csv_table(
        tables.layer,
        tables.table("external"),
        csv_dir,
        _YELLOW_2019_2020_FILE_PATTERNS,
        YELLOW.layout,
    )
    tables.build_copies()
    return tables.answers(
        [comparison.TOTAL_ROWS, comparison.JUNE_VENDORS, comparison.VENDOR_TRIPS]
    )


def layout_scan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run date, vendor, column and count queries on four layouts, and report their scan metrics."""
    tables = LayoutSet(Layer.private(spark, "warehouse"), YELLOW)
    source_path = table_path(data_dir, "yellow_trips")
    create_external_parquet_table(tables.layer, tables.table("external"), source_path)
    tables.build_copies()
    queries = [
        comparison.JUNE_VENDORS,
        comparison.VENDOR_TRIPS,
        comparison.PICKUP_ZONES,
        comparison.ROUTES,
        comparison.TOTAL_ROWS,
    ]
    return measure_scan_costs(tables, queries)


def partition_by_pickup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition yellow trips by pickup day, and read them back with the partition column."""
    table = _write_partitioned_by_pickup_day(spark, data_dir)
    return table.layer.read(table.name)


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition yellow trips by pickup day, and return partition row counts, largest first."""
    layer = _write_partitioned_by_pickup_day(spark, data_dir).layer
    return DayTable.open(layer, _PARTITIONED_TABLE).partition_stats()


def read_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read June 2019 from a table of yellow trips that requires a date range on reads."""
    table = _write_partitioned_by_pickup_day(spark, data_dir, requires_range=True)
    return table.read(date(2019, 6, 1), date(2019, 6, 30))


def reopen_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two day-partitioned tables, reopen them in a new database, and count daily trips."""
    historical_df, recent_df = (
        read_table(spark, data_dir, n) for n in ("yellow_trips", "yellow_trips_2024")
    )
    layer = Layer.private(spark, "warehouse")
    dropoff_table = "yellow_tripdata_2024_partitioned"
    DayTable.write(
        layer,
        _PARTITIONED_TABLE,
        historical_df,
        YELLOW.pickup,
        PICKUP_DAY,
        requires_range=True,
    )
    DayTable.write(
        layer, dropoff_table, recent_df, YELLOW.dropoff, "dropoff_day", ["vendorid"]
    )

    reopened_layer = Layer(spark, f"{layer.name}_later", layer.folder)
    june_df = _count_daily_trips(
        DayTable.open(reopened_layer, _PARTITIONED_TABLE),
        date(2019, 6, 1),
        date(2019, 6, 30),
    )
    march_df = _count_daily_trips(
        DayTable.open(reopened_layer, dropoff_table),
        date(2024, 3, 1),
        date(2024, 3, 15),
    )
    return june_df.unionByName(march_df)


def cluster_days_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition yellow trips by pickup day, cluster by vendor, and count per day and vendor."""
    table = _write_partitioned_by_pickup_day(spark, data_dir, cluster_by=("vendorid",))
    return _count_trips_by(table.layer.read(table.name), PICKUP_DAY, "vendorid")


def partition_by_dropoff_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition 2024 yellow trips by dropoff day, cluster by vendor, and count by both keys."""
    table = _write_partitioned_by_dropoff_day(spark, data_dir)
    return _count_trips_by(table.layer.read(table.name), table.day_column, "vendorid")


def vendors_from_dropoff_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per vendor in a March 2024 dropoff time range, using partition pruning."""
    start = datetime(2024, 3, 1)
    end = datetime(2024, 3, 15)
    trips_df = _write_partitioned_by_dropoff_day(spark, data_dir).read(
        start.date(), end.date()
    )
    return _count_trips_by(
        trips_df.filter(between_timestamps(YELLOW.dropoff, start, end)), "vendorid"
    )


def cluster_by_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unpartitioned yellow trips by pickup and dropoff zone, and count per zone pair."""
    zone_columns = ["pulocationid", "dolocationid"]
    layer = Layer.private(spark, "warehouse")
    trips_df = read_table(spark, data_dir, "yellow_trips")
    return _count_trips_by(
        write_clustered(layer, "yellow_tripdata_by_zones", trips_df, zone_columns),
        *zone_columns,
    )


def layout_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend no change, partitioning, clustering or coarser partitions for each trip table."""
    return union_all(
        recommend_layout(read_table(spark, data_dir, name), service.pickup).select(
            lit(name).alias("table_name"), "*"
        )
        for name, service in TRIP_TABLES.items()
    )


def _write_partitioned_by_pickup_day(
    spark: SparkSession,
    data_dir: str,
    cluster_by: tuple[str, ...] = (),
    requires_range: bool = False,
) -> DayTable:
    layer = Layer.private(spark, "warehouse")
    trips_df = read_table(spark, data_dir, "yellow_trips")
    return DayTable.write(
        layer,
        _PARTITIONED_TABLE,
        trips_df,
        YELLOW.pickup,
        PICKUP_DAY,
        cluster_by,
        requires_range,
    )


def _write_partitioned_by_dropoff_day(spark: SparkSession, data_dir: str) -> DayTable:
    layer = Layer.private(spark, "warehouse")
    trips_df = read_table(spark, data_dir, "yellow_trips_2024")
    return DayTable.write(
        layer, _PARTITIONED_TABLE, trips_df, YELLOW.dropoff, "dropoff_day", ["vendorid"]
    )


def _count_daily_trips(table: DayTable, start: date, end: date) -> DataFrame:
    """Count trips per day in a range, adding the table's layout and whether full scans fail."""
    try:
        table.layer.read(table.name)
        full_scan_rejected = False
    except DateRangeRequiredError:
        full_scan_rejected = True
    trip_dates_df = table.read(start, end).selectExpr(
        f"date({table.time_column}) AS partition_day"
    )
    return _count_trips_by(trip_dates_df, "partition_day").select(
        lit(table.name).alias("table_name"),
        "*",
        lit(table.time_column).alias("day_column"),
        lit(",".join(table.cluster_by) or None).cast("string").alias("clustered_by"),
        lit(full_scan_rejected).alias("full_read_refused"),
    )


def _count_trips_by(trips_df: DataFrame, *keys: str) -> DataFrame:
    return trips_df.groupBy(*keys).agg(count("*").alias("trips"))

"""Readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.services import GREEN, SERVICES, YELLOW, Service

# Maps each typed trip table to the service that defines its schema.
TRIP_TABLES = {
    "yellow_trips": YELLOW,
    "green_trips": GREEN,
    "yellow_trips_2024": YELLOW,
    "green_trips_2025": GREEN,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_table(spark, data_dir, "zone_lookup")


def read_services(spark: SparkSession, data_dir: str) -> dict[Service, DataFrame]:
    """Read the main trip table of each service."""
    return {
        service: read_table(spark, data_dir, f"{service.name}_trips")
        for service in SERVICES
    }

"""Build the models from a data directory's tables into new, isolated layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.models.staging import stage_services
from tripyard.models.star_schema import StarSchema
from tripyard.services import GREEN, SERVICES, YELLOW, Service
from tripyard.sources.archive import Archive
from tripyard.sources.datasets import read_services, read_zones, table_path


def stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green staging view: one typed row per vendor and pickup time."""
    return _init_star_schema(spark, data_dir, [GREEN]).publish_staging(GREEN)


def stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow staging view, which has the same schema as the green view."""
    return _init_star_schema(spark, data_dir, [YELLOW]).publish_staging(YELLOW)


def stage_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both staging views in test-run mode, which caps each at 100 rows."""
    star_schema = _init_star_schema(spark, data_dir)
    star_schema.publish_all_staging(test_run=True)
    return star_schema.staged_trips().selectExpr(
        "service_type", "* EXCEPT (service_type)"
    )


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both services' staged trips, tagged by service, without filtering by zone."""
    return stage_services(read_services(spark, data_dir))


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zone lookup as a seed and build the zone dimension from it."""
    star_schema = StarSchema.private(spark)
    star_schema.store_seed(read_zones(spark, data_dir))
    return star_schema.build_dimension()


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for both services, with pickup and dropoff boroughs and zones."""
    return _init_star_schema(spark, data_dir).build(read_zones(spark, data_dir))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all models, and list them with their row and column counts."""
    star_schema = _init_star_schema(spark, data_dir)
    star_schema.build_and_test(read_zones(spark, data_dir))
    return star_schema.inventory()


def csv_files_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: monthly CSV files, landing tables, staging views, fact table."""
    with Archive.open(spark, data_dir).restored(in_pieces=True) as folder:
        return StarSchema.private(spark).refresh_from_files(
            folder, read_zones(spark, data_dir)
        )


def _init_star_schema(
    spark: SparkSession, data_dir: str, services: Sequence[Service] = SERVICES
) -> StarSchema:
    star_schema = StarSchema.private(spark)
    for service in services:
        star_schema.declare_source(
            service, table_path(data_dir, f"{service.name}_trips")
        )
    return star_schema

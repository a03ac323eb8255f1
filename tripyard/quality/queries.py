"""Data quality checks and audits for the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.payments import payment_type_description
from tripyard.models import core, staging
from tripyard.operators.checks import (
    NotNull,
    find_failing_rows,
    offending_values,
    run_checks,
)
from tripyard.operators.frames import union_all
from tripyard.quality import audits
from tripyard.services import GREEN, YELLOW
from tripyard.sources.datasets import read_services, read_table, read_zones


def run_staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each of the five checks on staged green trips."""
    staged = staging.stage_trips(read_table(spark, data_dir, "green_trips"), GREEN)
    return run_checks(staged, staging.staging_checks(read_zones(spark, data_dir)))


def run_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of the fact table's ID, timestamp and code checks."""
    staged = staging.stage_services(read_services(spark, data_dir))
    return run_checks(
        core.build_trip_facts(staged, read_zones(spark, data_dir)), core.fact_checks()
    )


def check_unique_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (vendor, pickup time) keys in raw trips. Trip IDs derive from this key."""
    return audits.find_duplicate_trip_keys(read_services(spark, data_dir))


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw yellow trips with a null vendor or pickup time, one row per failed check."""
    checks = [NotNull(column) for column in staging.trip_key(YELLOW)]
    return find_failing_rows(read_table(spark, data_dir, "yellow_trips"), checks)


def check_zone_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trips per zone ID missing from the lookup, by service and pickup/dropoff."""
    staged = staging.stage_services(read_services(spark, data_dir))
    checks = staging.zone_checks(read_zones(spark, data_dir))
    return offending_values(staged, checks, by=["service_type"]).selectExpr(
        "service_type",
        "substring_index(column_name, '_', 1) AS trip_end",
        "bigint(value) AS location_id",
        "row_count AS trips",
    )


def check_accepted_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged trips per invalid payment type, by service."""
    staged = staging.stage_services(read_services(spark, data_dir))
    return offending_values(
        staged, [staging.payment_check()], by=["service_type"]
    ).selectExpr(
        "service_type",
        "bigint(value) AS payment_type",
        f"{payment_type_description('bigint(value)')} AS payment_type_description",
        "row_count AS trips",
    )


def file_month_vs_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each monthly file whose pickup time falls outside that month."""
    return union_all(
        audits.compare_pickups_to_file_month(trips, service)
        for service, trips in read_services(spark, data_dir).items()
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row fingerprints shared by distinct yellow trips."""
    return audits.shared_fingerprints(
        read_table(spark, data_dir, "yellow_trips"), YELLOW
    )


def resent_tip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yellow trips resent with a different tip. The monthly load ignores these updates."""
    return audits.find_tip_corrections(
        read_table(spark, data_dir, "yellow_trips"), YELLOW
    )


def reconcile_raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each filter drops between the raw and fact tables, by service."""
    zones = read_zones(spark, data_dir)
    return union_all(
        audits.reconcile_row_counts(trips, service, zones)
        for service, trips in read_services(spark, data_dir).items()
    )

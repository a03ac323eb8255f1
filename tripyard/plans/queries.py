"""Predefined analytical and profiling queries over the tables in a data directory."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tripyard.functions.dates import between_timestamps, month_label, within_date_range
from tripyard.models.core import build_trip_facts
from tripyard.models.staging import stage_services
from tripyard.months import Month
from tripyard.operators import profile
from tripyard.operators.frames import union_all
from tripyard.operators.sketches import approximate_quartiles, estimate_distinct_counts
from tripyard.plans import trips, zones
from tripyard.services import GREEN, YELLOW
from tripyard.sources.datasets import TRIP_TABLES, read_services, read_table, read_zones


def short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count November 2025 green trips of at most one mile, with non-missing counts per column."""
    green = read_table(spark, data_dir, "green_trips_2025")
    return trips.short_trip_counts(green, GREEN, Month(2025, 11))


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date of the longest trip under 100 miles in the 2025 green table."""
    return trips.longest_trip(read_table(spark, data_dir, "green_trips_2025"), GREEN)


def daily_column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's daily maximum in the 2025 green table, including days with no trips."""
    return trips.daily_trip_maxima(
        read_table(spark, data_dir, "green_trips_2025"), GREEN
    )


def busiest_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone name with the most green pickups on 18 November 2025."""
    day = date(2025, 11, 18)
    green = read_table(spark, data_dir, "green_trips_2025")
    day_trips = green.filter(within_date_range(GREEN.pickup, day, day))
    busiest = zones.busiest_zone_per_day(
        day_trips, read_zones(spark, data_dir), GREEN.pickup
    )
    return busiest.select("pickup_zone", "trips")


def busiest_pickup_zone_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone name with the most pickups each day, across both services."""
    pickups = _read_combined_trips(spark, data_dir, "pickup_datetime", "pulocationid")
    return zones.busiest_zone_per_day(
        pickups, read_zones(spark, data_dir), "pickup_datetime"
    )


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the best-tipped green trip of the 2025 table from Tansy Wharf North ended."""
    green = read_table(spark, data_dir, "green_trips_2025")
    return zones.largest_tip_from_zone(
        green, read_zones(spark, data_dir), "Tansy Wharf North"
    )


def top_tip_dropoff_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff zone with the largest tip per pickup zone name, across both services."""
    tips = _read_combined_trips(
        spark, data_dir, "pulocationid", "dolocationid", "tip_amount"
    )
    return zones.largest_tip_per_pickup_zone(tips, read_zones(spark, data_dir))


def trips_with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all yellow trips with their pickup and dropoff zone names, or null if unknown."""
    yellow = read_table(spark, data_dir, "yellow_trips")
    return zones.with_zone_names(yellow, read_zones(spark, data_dir))


def fact_monthly_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip facts into trip count, revenue and largest tip per month and pickup zone."""
    staged = stage_services(read_services(spark, data_dir))
    return zones.monthly_zone_summary(
        build_trip_facts(staged, read_zones(spark, data_dir))
    )


def trips_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's 2020 trips, both by pickup time and by source file month."""
    tables = read_services(spark, data_dir)
    return union_all(
        trips.year_counts(table, service, 2020) for service, table in tables.items()
    )


def trips_per_pickup_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per service and pickup year, including outlier years from bad timestamps."""
    tables = read_services(spark, data_dir)
    return union_all(
        trips.trips_per_year(table, service) for service, table in tables.items()
    )


def vendors_in_pickup_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow pickups per vendor in June 2019."""
    in_range = within_date_range(YELLOW.pickup, date(2019, 6, 1), date(2019, 6, 30))
    return trips.trips_per_vendor(
        read_table(spark, data_dir, "yellow_trips").filter(in_range)
    )


def vendors_in_dropoff_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow dropoffs per vendor from 1 March 2024 to 00:00:00 on 15 March, inclusive."""
    in_range = between_timestamps(
        YELLOW.dropoff, datetime(2024, 3, 1), datetime(2024, 3, 15)
    )
    return trips.trips_per_vendor(
        read_table(spark, data_dir, "yellow_trips_2024").filter(in_range)
    )


def vendor_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor 1's yellow pickups from June 2019 through December 2020."""
    in_range = within_date_range(YELLOW.pickup, date(2019, 6, 1), date(2020, 12, 31))
    return trips.count_vendor_trips(
        read_table(spark, data_dir, "yellow_trips").filter(in_range), 1
    )


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-fare trips in the 2024 yellow table."""
    # Parquet distinguishes -0.0 from 0.0, so a pushed-down equality filter would skip -0.0.
    # This range matches exactly those two values.
    fare, eps = col("fare_amount"), math.ulp(0.0)
    zero_df = read_table(spark, data_dir, "yellow_trips_2024").filter(
        (fare > -eps) & (fare < eps)
    )
    return zero_df.agg(count("fare_amount").alias("zero_fare_trips"))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary yellow trips without a full table scan."""
    return read_table(spark, data_dir, "yellow_trips").limit(10)


def sort_trips_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all yellow trips by descending distance to surface distance errors."""
    columns = ["vendorid", YELLOW.pickup, "pulocationid", "dolocationid", "fare_amount"]
    yellow = read_table(spark, data_dir, "yellow_trips")
    return trips.rank_by_distance(yellow.select("trip_distance", *columns))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-missing count of every column in the four trip tables."""
    return union_all(
        profile.count_non_missing(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in TRIP_TABLES
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of numeric yellow trip columns."""
    return profile.describe_numbers(read_table(spark, data_dir, "yellow_trips"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles for the distance and amount columns of yellow trips."""
    columns = [name for name, sql_type in YELLOW.layout.items() if sql_type == "double"]
    return approximate_quartiles(read_table(spark, data_dir, "yellow_trips"), columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pickup zones, routes and trip keys per yellow file and overall.

    The grand total row is labelled ``all``.
    """
    count_specs = {
        "pickup_zones": ["pulocationid"],
        "routes": ["pulocationid", "dolocationid"],
        "trip_keys": ["vendorid", YELLOW.pickup],
    }
    yellow = read_table(spark, data_dir, "yellow_trips")
    return estimate_distinct_counts(yellow, "file_month", count_specs).selectExpr(
        f"if(is_total, 'all', {month_label('file_month')}) AS month_label",
        "row_count",
        *count_specs,
    )


def _read_combined_trips(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return union_all(
        service.with_common_times(table).select(*columns)
        for service, table in read_services(spark, data_dir).items()
    )

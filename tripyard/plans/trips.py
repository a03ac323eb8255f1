"""Queries on raw trips by time, distance and vendor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_last, expr, lit

from tripyard.functions.casts import nan_as_null
from tripyard.functions.dates import within_date_range
from tripyard.months import Month
from tripyard.operators.balance import estimate_task_count
from tripyard.operators.ordering import with_running_total
from tripyard.operators.profile import count_non_missing
from tripyard.operators.resample import daily_maxima
from tripyard.services import Service

# Distances at or above this threshold are treated as meter errors.
OUTLIER_THRESHOLD_MILES = 100


def short_trip_counts(
    trips: DataFrame, service: Service, month: Month, max_miles: float = 1
) -> DataFrame:
    """Count a month's trips of at most ``max_miles``, with non-missing counts per column."""
    short = trips.filter(
        within_date_range(service.pickup, month.first_day, month.last_day)
    ).filter(col("trip_distance") <= max_miles)
    return count_non_missing(short.select(*service.layout)).selectExpr(
        "column_name", "non_null_count", "total_rows AS trips"
    )


def longest_trip(
    trips: DataFrame, service: Service, threshold: float = OUTLIER_THRESHOLD_MILES
) -> DataFrame:
    """Return the longest distance under ``threshold`` miles and its earliest pickup date."""
    distances = _filter_plausible_trips(trips, service, threshold).select(
        col(service.pickup).cast("date").alias("pickup_day"), "trip_distance"
    )
    return distances.orderBy(desc("trip_distance"), "pickup_day").limit(1)


def daily_trip_maxima(
    trips: DataFrame, service: Service, threshold: float = OUTLIER_THRESHOLD_MILES
) -> DataFrame:
    """Return each column's daily maximum for trips under ``threshold`` miles, with no date gaps."""
    valid_trips = _filter_plausible_trips(trips, service, threshold).select(
        *service.layout
    )
    return daily_maxima(valid_trips, service.pickup, "pickup_day")


def _filter_plausible_trips(
    trips: DataFrame, service: Service, threshold: float
) -> DataFrame:
    # Spark treats NaN as greater than any number, so this comparison also filters out NaN.
    return trips.filter(
        col(service.pickup).isNotNull() & (col("trip_distance") < threshold)
    )


def rank_by_distance(trips: DataFrame) -> DataFrame:
    """Add a ``sort_position`` row number by descending distance, with missing distances last."""
    cleaned_trips = trips.withColumn(
        "trip_distance", expr(nan_as_null("trip_distance"))
    )
    order_by = [desc_nulls_last("trip_distance")]
    num_tasks = estimate_task_count(trips.sparkSession, trips.count())
    return with_running_total(cleaned_trips, order_by, "sort_position", tasks=num_tasks)


def year_counts(trips: DataFrame, service: Service, year: int) -> DataFrame:
    """Count a year's trips, both by pickup time and by source file month.

    The counts can differ when trips appear in a file from an earlier or later year.
    """
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    pickup_in_year = within_date_range(service.pickup, start_date, end_date)
    file_in_year = f"file_month BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    return trips.filter(f"{pickup_in_year} OR {file_in_year}").select(
        lit(service.name).alias("service"),
        expr(f"count_if({pickup_in_year}) AS trips_by_pickup"),
        expr(f"count_if({file_in_year}) AS trips_by_file"),
    )


def trips_per_year(trips: DataFrame, service: Service) -> DataFrame:
    """Count trips per pickup year and include each year's start timestamp.

    Trips with no pickup time are grouped under a null year.
    """
    year = F.year(col(service.pickup).cast("date")).alias("pickup_year")
    return (
        trips.groupBy(year)
        .count()
        .select(
            lit(service.name).alias("service"),
            "pickup_year",
            expr("make_timestamp_ntz(pickup_year, 1, 1, 0, 0, 0) AS year_start"),
            col("count").alias("trips"),
        )
    )


def trips_per_vendor(trips: DataFrame) -> DataFrame:
    """Count trips per vendor, treating a null vendor ID as its own group."""
    return trips.groupBy("vendorid").agg(count("*").alias("trips"))


def count_vendor_trips(trips: DataFrame, vendor_id: int) -> DataFrame:
    """Return a single row with the trip count for ``vendor_id``."""
    return trips.filter(col("vendorid") == vendor_id).agg(count("*").alias("trips"))

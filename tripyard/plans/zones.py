"""Queries by zone name. Location IDs that share a name are grouped together.

Trips are pre-aggregated by location ID, so names are looked up per group rather than per trip.
Ties are broken by zone name in ascending code point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tripyard.functions.casts import nan_as_null
from tripyard.functions.dates import month_label
from tripyard.operators.dedup import first_per_key
from tripyard.operators.joins import lookup_join

_ZONE_ID_COLUMNS = {"pickup_zone": "pulocationid", "dropoff_zone": "dolocationid"}


def with_zone_name(
    trips: DataFrame, zones: DataFrame, column: str, how: str = "left"
) -> DataFrame:
    """Add ``pickup_zone`` or ``dropoff_zone``. An ``inner`` join drops trips with no zone name."""
    zone_lookup = zones.filter("zone IS NOT NULL").selectExpr(
        "locationid", f"zone AS {column}"
    )
    return lookup_join(
        trips, zone_lookup, {_ZONE_ID_COLUMNS[column]: "locationid"}, how
    )


def with_zone_names(trips: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Add pickup and dropoff zone names using independent lookups."""
    for column in _ZONE_ID_COLUMNS:
        trips = with_zone_name(trips, zones, column, how)
    return trips


def busiest_zone_per_day(
    trips: DataFrame, zones: DataFrame, pickup_time_col: str
) -> DataFrame:
    """Return each day's busiest pickup zone, its trip count and the total for all named zones."""
    counts_by_id = (
        trips.filter(col(pickup_time_col).isNotNull())
        .groupBy(col(pickup_time_col).cast("date").alias("pickup_day"), "pulocationid")
        .count()
    )
    counts_by_name = (
        with_zone_name(counts_by_id, zones, "pickup_zone", how="inner")
        .groupBy("pickup_day", "pickup_zone")
        .agg(F.sum("count").alias("trips"))
    )
    return counts_by_name.groupBy("pickup_day").agg(
        expr("min_by(pickup_zone, struct(-trips, pickup_zone)) AS pickup_zone"),
        F.max("trips").alias("trips"),
        F.sum("trips").alias("day_trips"),
    )


def largest_tip_per_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the largest tip for each pickup zone, along with that trip's dropoff zone."""
    max_tips = (
        trips.filter(f"{nan_as_null('tip_amount')} IS NOT NULL")
        .groupBy(*_ZONE_ID_COLUMNS.values())
        .agg(F.max("tip_amount").alias("tip_amount"))
    )
    enriched = with_zone_names(max_tips, zones, how="inner").select(
        *_ZONE_ID_COLUMNS, "tip_amount"
    )
    return first_per_key(enriched, ["pickup_zone"], ["tip_amount DESC", "dropoff_zone"])


def largest_tip_from_zone(
    trips: DataFrame, zones: DataFrame, pickup_zone: str
) -> DataFrame:
    """Return the largest tip for ``pickup_zone``, along with that trip's dropoff zone."""
    location_ids = zones.filter(col("zone") == pickup_zone).select("locationid")
    zone_trips = lookup_join(
        trips, location_ids, {"pulocationid": "locationid"}, how="left_semi"
    )
    return largest_tip_per_pickup_zone(zone_trips, zones).drop("pickup_zone")


def monthly_zone_summary(facts: DataFrame) -> DataFrame:
    """Compute trip count, revenue, largest tip and longest distance per pickup month and zone."""
    month = expr(month_label("pickup_datetime")).alias("month_label")
    return facts.groupBy(month, "pickup_borough", "pickup_zone").agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.max("tip_amount").alias("largest_tip"),
        F.max("trip_distance").alias("longest_distance"),
    )

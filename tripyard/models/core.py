"""The zone dimension and the trip fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripyard.functions.payments import PAYMENT_TYPES
from tripyard.operators.checks import AcceptedValues, Check, NotNull, Unique
from tripyard.operators.joins import lookup_join

# Evaluates to null for a null borough, so filtering on it also drops those zones.
HAS_KNOWN_BOROUGH = "borough != 'Unknown'"


def build_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, replacing ``Boro`` with ``Green`` in ``service_zone``."""
    return zone_lookup.selectExpr(
        "locationid",
        "borough",
        "zone",
        "replace(service_zone, 'Boro', 'Green') AS service_zone",
    )


def build_trip_facts(staged_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Join staged trips to their pickup and dropoff zones, keeping trips with both boroughs known.

    ``service_type`` is dropped. A vendor and pickup time in both services duplicates ``trip_id``.
    """
    known_zones = zones.filter(HAS_KNOWN_BOROUGH)
    facts = staged_trips.drop("service_type", "trip_type")
    for role in ("pickup", "dropoff"):
        role_zones = known_zones.selectExpr(
            "locationid", f"borough AS {role}_borough", f"zone AS {role}_zone"
        )
        facts = lookup_join(
            facts, role_zones, {f"{role}_location_id": "locationid"}, how="inner"
        )
    return facts


def fact_checks() -> list[Check]:
    """Return the fact table checks: unique trip IDs, non-null timestamps and documented codes."""
    return [
        Unique("trip_id"),
        NotNull("pickup_datetime"),
        NotNull("dropoff_datetime"),
        AcceptedValues("vendor_id", (1, 2)),
        AcceptedValues("rate_code_id", (1, 2, 3, 4, 5, 6)),
        AcceptedValues("store_and_fwd_flag", ("Y", "N")),
        AcceptedValues("payment_type", tuple(PAYMENT_TYPES)),
    ]

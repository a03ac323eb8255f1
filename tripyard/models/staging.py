"""Staging: cast both services to a common schema and deduplicate by vendor and pickup time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripyard.functions.casts import to_amount, to_integer
from tripyard.functions.keys import surrogate_key
from tripyard.functions.payments import ACCEPTED_PAYMENT_TYPES, payment_type_description
from tripyard.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from tripyard.operators.dedup import row_number_sql
from tripyard.operators.frames import union_all
from tripyard.services import Service

TEST_RUN_ROWS = 100

# Columns that exist only for green trips; they are null for yellow trips.
_GREEN_ONLY_COLUMNS = {"trip_type": "bigint", "ehail_fee": "double"}
_MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)


def trip_key(service: Service) -> list[str]:
    """Return the raw columns that form a trip's natural key.

    Pickup time comes first: Spark sorts fastest when the first column decides most comparisons.
    """
    return [service.pickup, "vendorid"]


def dedup_order(service: Service) -> list[str]:
    """Return the sort columns for deterministic deduplication. The first row per key is kept."""
    leading_columns = [service.dropoff, "pulocationid", "dolocationid"]
    return leading_columns + [
        name
        for name in service.layout
        if name not in leading_columns + trip_key(service)
    ]


def trip_id(service: Service) -> str:
    """Return SQL for a trip's surrogate key, which is stable across runs and services."""
    return surrogate_key("vendorid", service.pickup)


def typed_columns(service: Service, source_types: Mapping[str, str]) -> list[str]:
    """Return the select list that casts a source to the service's schema. Source IDs may be strings."""
    types_by_name = {name.lower(): sql_type for name, sql_type in source_types.items()}
    columns = {
        name: f"CAST(NULL AS {sql_type})"
        for name, sql_type in _GREEN_ONLY_COLUMNS.items()
    }
    for name, sql_type in service.layout.items():
        is_integer = sql_type == "bigint"
        columns[name] = (
            to_integer(name, types_by_name[name])
            if is_integer
            else f"{name}::{sql_type}"
        )
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def staged_columns(service: Service) -> list[str]:
    """Return the select list that maps :func:`typed_columns` to the staging schema."""
    return [
        f"{trip_id(service)} AS trip_id",
        "vendorid AS vendor_id",
        "ratecodeid AS rate_code_id",
        "pulocationid AS pickup_location_id",
        "dolocationid AS dropoff_location_id",
        f"{service.pickup} AS pickup_datetime",
        f"{service.dropoff} AS dropoff_datetime",
        "store_and_fwd_flag",
        "passenger_count",
        f"{to_amount('trip_distance')} AS trip_distance",
        "trip_type",
        *(f"{to_amount(name)} AS {name}" for name in _MONEY_COLUMNS),
        "coalesce(payment_type, 0) AS payment_type",
        f"{payment_type_description('payment_type')} AS payment_type_description",
    ]


def staging_sql(
    source: str,
    source_types: Mapping[str, str],
    service: Service,
    test_run: bool = False,
) -> str:
    """Build the staging query for the table ``source``, given its column types.

    Trips without a vendor are dropped. ``test_run`` limits the row count after deduplication.
    """
    return f"""
        WITH typed AS (SELECT {", ".join(typed_columns(service, source_types))} FROM {source}),
        ranked AS (
            SELECT *, {row_number_sql(trip_key(service), dedup_order(service))} AS place
            FROM typed
            WHERE vendorid IS NOT NULL
        )
        SELECT {", ".join(staged_columns(service))}
        FROM ranked
        WHERE place = 1
        LIMIT {TEST_RUN_ROWS if test_run else "ALL"}
    """


def stage_trips(
    trips: DataFrame, service: Service, test_run: bool = False
) -> DataFrame:
    """Stage a DataFrame of one service's trips without publishing a view."""
    query = staging_sql("{trips}", dict(trips.dtypes), service, test_run)
    return trips.sparkSession.sql(query, trips=trips)


def union_staged(staged_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Union staged trips across services and add ``service_type``, without deduplicating."""
    return union_all(
        trips.withColumn("service_type", lit(service.label))
        for service, trips in staged_by_service.items()
    )


def stage_services(trips_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Stage each service's trips separately and union the results."""
    return union_staged(
        {
            service: stage_trips(trips, service)
            for service, trips in trips_by_service.items()
        }
    )


def zone_checks(zones: DataFrame) -> list[Check]:
    """Return checks that the pickup and dropoff location IDs exist in the zone lookup."""
    columns = ("pickup_location_id", "dropoff_location_id")
    return [Relationship(column, zones, "locationid") for column in columns]


def payment_check() -> Check:
    """Return the accepted-values check for ``payment_type``."""
    return AcceptedValues("payment_type", ACCEPTED_PAYMENT_TYPES)


def staging_checks(zones: DataFrame) -> list[Check]:
    """Return the data quality checks for a staging view. They only warn and never drop rows."""
    return [Unique("trip_id"), NotNull("trip_id"), *zone_checks(zones), payment_check()]

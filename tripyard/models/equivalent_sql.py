"""DuckDB reference queries for the models, run by the tests against the data directory's tables."""

from __future__ import annotations

from tripyard.ingest.equivalent_sql import landing_table_sql
from tripyard.services import GREEN, YELLOW, Service


def _decimal_sql(column: str) -> str:
    # Cast via text so half-up rounding applies to the decimal digits, not the binary value.
    return f"try_cast({column}::TEXT AS DECIMAL(38, 9))"


def _staged_sql(service: Service, source: str) -> str:
    order_by = [service.dropoff, "pulocationid", "dolocationid", *service.layout]
    trip_type, ehail_fee = (
        ("trip_type", "ehail_fee") if service == GREEN else ("NULL", "NULL")
    )
    return f"""
        SELECT md5(vendorid || '-' || coalesce({service.pickup}::TEXT, '<null>')) AS trip_id,
            vendorid AS vendor_id, ratecodeid AS rate_code_id,
            pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
            {service.pickup} AS pickup_datetime, {service.dropoff} AS dropoff_datetime,
            store_and_fwd_flag, passenger_count::BIGINT AS passenger_count,
            {_decimal_sql("trip_distance")} AS trip_distance, {trip_type}::BIGINT AS trip_type,
            {_decimal_sql("fare_amount")} AS fare_amount, {_decimal_sql("extra")} AS extra,
            {_decimal_sql("mta_tax")} AS mta_tax, {_decimal_sql("tip_amount")} AS tip_amount,
            {_decimal_sql("tolls_amount")} AS tolls_amount, {_decimal_sql(ehail_fee)} AS ehail_fee,
            {_decimal_sql("improvement_surcharge")} AS improvement_surcharge,
            {_decimal_sql("total_amount")} AS total_amount,
            coalesce(payment_type, 0)::BIGINT AS payment_type,
            CASE payment_type
                WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY'
            END AS payment_type_description
        FROM {source} trips
        WHERE vendorid IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY vendorid, {service.pickup}
            ORDER BY {", ".join(f"trips.{column} NULLS LAST" for column in order_by)})
    """


def _union_services_sql(green_sql: str, yellow_sql: str) -> str:
    return f"""
        SELECT *, 'Green' AS service_type FROM ({green_sql})
        UNION ALL SELECT *, 'Yellow' FROM ({yellow_sql})
    """


def _facts_sql(staging_query: str) -> str:
    return f"""
        SELECT trips.* EXCLUDE (trip_type, service_type),
            origin.borough AS pickup_borough, origin.zone AS pickup_zone,
            goal.borough AS dropoff_borough, goal.zone AS dropoff_zone
        FROM ({staging_query}) trips
        JOIN zone_lookup origin ON origin.locationid = pickup_location_id
        JOIN zone_lookup goal ON goal.locationid = dropoff_location_id
        WHERE 'Unknown' NOT IN (origin.borough, goal.borough)
    """


def _staged_from_files_sql(service: Service) -> str:
    id_columns = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
    id_casts = ", ".join(
        f"try({name}::DOUBLE::BIGINT) AS {name}" for name in id_columns
    )
    return _staged_sql(
        service, f"(SELECT * REPLACE ({id_casts}) FROM ({landing_table_sql(service)}))"
    )


STAGED_GREEN = _staged_sql(GREEN, "green_trips")
STAGED_YELLOW = _staged_sql(YELLOW, "yellow_trips")
STAGED_SERVICES = _union_services_sql(STAGED_GREEN, STAGED_YELLOW)
TRIP_FACTS = _facts_sql(STAGED_SERVICES)
TRIP_FACTS_FROM_FILES = _facts_sql(
    _union_services_sql(_staged_from_files_sql(GREEN), _staged_from_files_sql(YELLOW))
)

ZONE_DIMENSION = """
    SELECT * REPLACE (replace(service_zone, 'Boro', 'Green') AS service_zone) FROM zone_lookup
"""

MODEL_SIZES = f"""
    SELECT * FROM (VALUES
        ('stg_green_tripdata', 'staging', 'view', (SELECT count(*) FROM ({STAGED_GREEN})), 21),
        ('stg_yellow_tripdata', 'staging', 'view', (SELECT count(*) FROM ({STAGED_YELLOW})), 21),
        ('dim_zones', 'core', 'table', (SELECT count(*) FROM zone_lookup), 4),
        ('fact_trips', 'core', 'table', (SELECT count(*) FROM ({TRIP_FACTS})), 24)
    ) models(model_name, layer, stored_as, row_count, column_count)
"""

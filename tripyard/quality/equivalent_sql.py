"""DuckDB SQL equivalents of the checks and audits, run by the tests against the source tables."""

from tripyard.ingest.equivalent_sql import row_id_sql
from tripyard.models.equivalent_sql import STAGED_GREEN, STAGED_SERVICES, TRIP_FACTS
from tripyard.plans.equivalent_sql import RAW_TRIPS
from tripyard.services import YELLOW

_NOT_IN_ZONE_LOOKUP = "NOT IN (SELECT locationid FROM zone_lookup)"

STAGING_CHECK_RESULTS = f"""
    WITH staged AS ({STAGED_GREEN})
    SELECT *, 'warn' AS severity, if(failures = 0, 'pass', 'warn') AS status FROM (VALUES
        ('unique', 'trip_id',
            (SELECT count(*) FROM (SELECT trip_id FROM staged GROUP BY 1 HAVING count(*) > 1))),
        ('not_null', 'trip_id', (SELECT count(*) - count(trip_id) FROM staged)),
        ('relationships', 'pickup_location_id',
            (SELECT count(pickup_location_id) FROM staged WHERE pickup_location_id {_NOT_IN_ZONE_LOOKUP})),
        ('relationships', 'dropoff_location_id',
            (SELECT count(dropoff_location_id) FROM staged WHERE dropoff_location_id {_NOT_IN_ZONE_LOOKUP})),
        ('accepted_values', 'payment_type',
            (SELECT count(DISTINCT payment_type) FROM staged
                WHERE payment_type NOT BETWEEN 1 AND 5))
    ) results(check_name, column_name, failures)
"""

FACT_CHECK_RESULTS = f"""
    WITH facts AS ({TRIP_FACTS})
    SELECT *, 'warn' AS severity, if(failures = 0, 'pass', 'warn') AS status FROM (VALUES
        ('unique', 'trip_id',
            (SELECT count(*) FROM (SELECT trip_id FROM facts GROUP BY 1 HAVING count(*) > 1))),
        ('not_null', 'pickup_datetime', (SELECT count(*) - count(pickup_datetime) FROM facts)),
        ('not_null', 'dropoff_datetime', (SELECT count(*) - count(dropoff_datetime) FROM facts)),
        ('accepted_values', 'vendor_id',
            (SELECT count(DISTINCT vendor_id) FROM facts WHERE vendor_id NOT BETWEEN 1 AND 2)),
        ('accepted_values', 'rate_code_id', (
            SELECT count(DISTINCT rate_code_id) FROM facts WHERE rate_code_id NOT BETWEEN 1 AND 6)),
        ('accepted_values', 'store_and_fwd_flag', (
            SELECT count(DISTINCT store_and_fwd_flag) FROM facts
            WHERE store_and_fwd_flag NOT IN ('Y', 'N'))),
        ('accepted_values', 'payment_type', (
            SELECT count(DISTINCT payment_type) FROM facts WHERE payment_type NOT BETWEEN 1 AND 6))
    ) results(check_name, column_name, failures)
"""

DUPLICATE_TRIP_KEYS = f"""
    SELECT vendorid, pickup AS pickup_datetime,
        count(*) FILTER (service = 'green') AS green_rows,
        count(*) FILTER (service = 'yellow') AS yellow_rows,
        count(DISTINCT service) = 2 AS across_services
    FROM {RAW_TRIPS} WHERE vendorid IS NOT NULL AND pickup IS NOT NULL
    GROUP BY vendorid, pickup HAVING count(*) > 1
"""

TRIPS_WITHOUT_KEY = " UNION ALL ".join(
    f"SELECT '{column}' AS failed_column, * FROM yellow_trips WHERE {column} IS NULL"
    for column in ("vendorid", YELLOW.pickup)
)

UNMATCHED_ZONES = f"""
    SELECT service_type, trip_end, location_id, count(*) AS trips
    FROM (
        SELECT service_type, unnest(['pickup', 'dropoff']) AS trip_end,
            unnest([pickup_location_id, dropoff_location_id]) AS location_id
        FROM ({STAGED_SERVICES})
    )
    WHERE location_id IS NOT NULL AND location_id {_NOT_IN_ZONE_LOOKUP} GROUP BY ALL
"""

INVALID_PAYMENT_TYPES = f"""
    SELECT service_type, payment_type, payment_type_description, count(*) AS trips
    FROM ({STAGED_SERVICES}) WHERE payment_type NOT BETWEEN 1 AND 5 GROUP BY ALL
"""

PICKUPS_VS_FILE_MONTH = f"""
    SELECT service, file_month, count(*) AS row_count,
        count(*) FILTER (pickup >= file_month AND pickup < file_month + INTERVAL 1 MONTH)
            AS in_month,
        count(*) FILTER (pickup < file_month) AS before_month,
        count(*) FILTER (pickup >= file_month + INTERVAL 1 MONTH) AS after_month,
        count(*) - count(pickup) AS no_time, min(pickup) AS first_pickup, max(pickup) AS last_pickup
    FROM {RAW_TRIPS} GROUP BY service, file_month
"""

FINGERPRINT_COLLISIONS = f"""
    SELECT {row_id_sql(YELLOW)} AS unique_row_id,
        count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
            dolocationid, fare_amount, trip_distance)) AS different_trips,
        count(*) AS row_count, count(DISTINCT file_month) AS file_months
    FROM yellow_trips GROUP BY unique_row_id HAVING different_trips > 1
"""

TIP_CORRECTIONS = f"""
    SELECT {row_id_sql(YELLOW)} AS unique_row_id, count(*) AS row_count,
        min(file_month) AS first_file_month, max(file_month) AS last_file_month,
        min(nullif(tip_amount, 'NaN')) AS lowest_tip, max(nullif(tip_amount, 'NaN')) AS highest_tip
    FROM (
        SELECT *, file_month = min(file_month) OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
                dolocationid, fare_amount, trip_distance
        ) AS in_first_file
        FROM yellow_trips
    )
    GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        fare_amount, trip_distance
    HAVING count(DISTINCT [nullif(tip_amount, 'NaN')])
        > count(DISTINCT [nullif(tip_amount, 'NaN')]) FILTER (in_first_file)
"""

RAW_TO_FACT_COUNTS = f"""
    WITH fates AS (
        SELECT service_type, CASE
            WHEN origin.locationid IS NULL OR goal.locationid IS NULL THEN 'unlisted'
            WHEN 'Unknown' NOT IN (origin.borough, goal.borough) THEN 'fact'
            ELSE 'unknown' END AS fate
        FROM ({STAGED_SERVICES})
        LEFT JOIN zone_lookup origin ON origin.locationid = pickup_location_id
        LEFT JOIN zone_lookup goal ON goal.locationid = dropoff_location_id
        UNION ALL
        SELECT if(service = 'green', 'Green', 'Yellow'), if(vendorid IS NULL, 'no vendor', 'vendor')
        FROM {RAW_TRIPS}
    )
    SELECT service_type,
        count(*) FILTER (fate LIKE '%vendor') AS raw_rows,
        count(*) FILTER (fate = 'no vendor') AS no_vendor,
        count(*) FILTER (fate = 'vendor') - count(*) FILTER (fate NOT LIKE '%vendor') AS duplicates,
        count(*) FILTER (fate = 'unlisted') AS unlisted_zone,
        count(*) FILTER (fate = 'unknown') AS unknown_borough,
        count(*) FILTER (fate = 'fact') AS fact_rows
    FROM (VALUES ('Green'), ('Yellow')) services(service_type) LEFT JOIN fates USING (service_type)
    GROUP BY service_type
"""

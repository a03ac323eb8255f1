"""DuckDB reference queries over the data directory's tables, used to test the layout jobs."""

from tripyard.ingest.equivalent_sql import LINES_BY_POSITION, typed_columns
from tripyard.services import YELLOW
from tripyard.sources.datasets import TRIP_TABLES

EXTERNAL_CSV_ROWS = f"""
    SELECT {typed_columns(YELLOW.layout)} FROM {LINES_BY_POSITION}
    WHERE fits AND regexp_matches(source_file, '^yellow_tripdata_(2019|2020)-')
"""

EXTERNAL_PARQUET_COUNTS = """
    SELECT unnest(['external', 'native']) AS table_kind, count(*) AS total_rows,
        count(DISTINCT pulocationid) AS pickup_zones
    FROM yellow_trips_2024
"""

LAYOUT_ANSWERS = f"""
    WITH trips AS (SELECT vendorid, tpep_pickup_datetime::DATE AS day FROM ({EXTERNAL_CSV_ROWS}))
    SELECT unnest(['external', 'plain', 'partitioned', 'clustered']) AS layout,
        count(*) AS total_rows,
        count(DISTINCT [vendorid]) FILTER (day BETWEEN '2019-06-01' AND '2019-06-30')
            AS june_vendors,
        count(*) FILTER (vendorid = 1 AND day BETWEEN '2019-06-01' AND '2020-12-31')
            AS vendor_trips
    FROM trips
"""

TRIPS_WITH_PICKUP_DAY = (
    "SELECT *, tpep_pickup_datetime::DATE AS pickup_day FROM yellow_trips"
)

PARTITION_SIZES = """
    SELECT 'yellow_tripdata_partitioned' AS table_name,
        strftime(tpep_pickup_datetime, '%Y%m%d') AS partition_id, count(*) AS total_rows
    FROM yellow_trips GROUP BY ALL ORDER BY total_rows DESC
"""

JUNE_TRIPS = """
    SELECT * FROM yellow_trips
    WHERE tpep_pickup_datetime::DATE BETWEEN '2019-06-01' AND '2019-06-30'
"""

TRIPS_PER_PICKUP_DAY_AND_VENDOR = """
    SELECT tpep_pickup_datetime::DATE AS pickup_day, vendorid, count(*) AS trips
    FROM yellow_trips GROUP BY ALL
"""

TRIPS_PER_DROPOFF_DAY_AND_VENDOR = """
    SELECT tpep_dropoff_datetime::DATE AS dropoff_day, vendorid, count(*) AS trips
    FROM yellow_trips_2024 GROUP BY ALL
"""

MARCH_DROPOFF_VENDORS = """
    SELECT vendorid, count(*) AS trips FROM yellow_trips_2024
    WHERE tpep_dropoff_datetime BETWEEN '2024-03-01 00:00:00' AND '2024-03-15 00:00:00' GROUP BY ALL
"""

TRIPS_PER_ROUTE = """
    SELECT pulocationid, dolocationid, count(*) AS trips FROM yellow_trips GROUP BY ALL
"""

# Excludes the on-disk size and the advice derived from it.
PROJECTED_PARTITION_STATS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
        count(*) AS day_partitions, coalesce(max(n), 0) AS largest_partition_rows
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {service.pickup}::DATE)
    """ for table, service in TRIP_TABLES.items())

REOPENED_DAILY_TRIPS = """
    SELECT 'yellow_tripdata_partitioned' AS table_name, tpep_pickup_datetime::DATE AS partition_day,
        count(*) AS trips, 'tpep_pickup_datetime' AS day_column, NULL AS clustered_by,
        true AS full_read_refused
    FROM yellow_trips WHERE partition_day BETWEEN '2019-06-01' AND '2019-06-30' GROUP BY ALL
    UNION ALL
    SELECT 'yellow_tripdata_2024_partitioned', tpep_dropoff_datetime::DATE AS partition_day,
        count(*), 'tpep_dropoff_datetime', 'vendorid', false
    FROM yellow_trips_2024 WHERE partition_day BETWEEN '2024-03-01' AND '2024-03-15' GROUP BY ALL
"""

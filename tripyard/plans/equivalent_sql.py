"""DuckDB equivalents of the predefined queries, run against the data directory in tests."""

from tripyard.models.equivalent_sql import TRIP_FACTS
from tripyard.services import GREEN, YELLOW
from tripyard.sources.datasets import TRIP_TABLES

RAW_TRIPS = """(
    SELECT 'green' AS service, lpep_pickup_datetime AS pickup, * FROM green_trips
    UNION ALL BY NAME
    SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, * FROM yellow_trips
)"""

_GREEN_2025_WITHOUT_NAN = "(SELECT {} FROM green_trips_2025)".format(
    ", ".join(
        f"nullif({name}, 'NaN') AS {name}" if sql_type == "double" else name
        for name, sql_type in GREEN.layout.items()
    )
)

SHORT_TRIP_COUNTS = f"""
    SELECT unnest({list(GREEN.layout)}) AS column_name,
        unnest([{", ".join(f"count({name})" for name in GREEN.layout)}]) AS non_null_count,
        count(*) AS trips
    FROM {_GREEN_2025_WITHOUT_NAN}
    WHERE lpep_pickup_datetime >= '2025-11-01' AND lpep_pickup_datetime < '2025-12-01'
        AND trip_distance <= 1
"""

LONGEST_TRIP = """
    SELECT lpep_pickup_datetime::DATE AS pickup_day, trip_distance FROM green_trips_2025
    WHERE pickup_day IS NOT NULL AND trip_distance < 100
    ORDER BY trip_distance DESC, pickup_day LIMIT 1
"""

DAILY_MAXIMA = f"""
    WITH maxima AS (
        SELECT lpep_pickup_datetime::DATE AS pickup_day,
            max(COLUMNS(* EXCLUDE (lpep_pickup_datetime)))
        FROM {_GREEN_2025_WITHOUT_NAN}
        WHERE lpep_pickup_datetime IS NOT NULL AND trip_distance < 100 GROUP BY pickup_day
    )
    SELECT * FROM (
        SELECT unnest(generate_series(min(pickup_day), max(pickup_day), INTERVAL 1 DAY))::DATE
            AS pickup_day
        FROM maxima
    ) LEFT JOIN maxima USING (pickup_day)
"""

BUSIEST_ZONE = """
    SELECT zone AS pickup_zone, count(*) AS trips
    FROM green_trips_2025 JOIN zone_lookup ON locationid = pulocationid
    WHERE lpep_pickup_datetime::DATE = '2025-11-18' AND zone IS NOT NULL
    GROUP BY zone ORDER BY trips DESC, zone LIMIT 1
"""

BUSIEST_ZONE_PER_DAY = f"""
    SELECT pickup::DATE AS pickup_day, zone AS pickup_zone, count(*) AS trips,
        (sum(count(*)) OVER (PARTITION BY pickup_day))::BIGINT AS day_trips
    FROM {RAW_TRIPS} JOIN zone_lookup ON locationid = pulocationid
    WHERE pickup IS NOT NULL AND zone IS NOT NULL
    GROUP BY pickup_day, zone
    QUALIFY row_number() OVER (PARTITION BY pickup_day ORDER BY trips DESC, zone) = 1
"""


def _largest_tips_sql(trips_relation: str) -> str:
    return f"""
        SELECT origin.zone AS pickup_zone, goal.zone AS dropoff_zone, tip_amount
        FROM {trips_relation}
        JOIN zone_lookup origin ON origin.locationid = pulocationid
        JOIN zone_lookup goal ON goal.locationid = dolocationid
        WHERE NOT isnan(tip_amount) AND origin.zone IS NOT NULL AND goal.zone IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY origin.zone ORDER BY tip_amount DESC, goal.zone) = 1
    """


LARGEST_TIP_PER_ZONE = _largest_tips_sql(RAW_TRIPS)

LARGEST_TIP_FROM_ZONE = f"""
    SELECT dropoff_zone, tip_amount FROM ({_largest_tips_sql("green_trips_2025")})
    WHERE pickup_zone = 'Tansy Wharf North'
"""

TRIPS_WITH_ZONE_NAMES = """
    SELECT *, (SELECT zone FROM zone_lookup WHERE locationid = pulocationid) AS pickup_zone,
        (SELECT zone FROM zone_lookup WHERE locationid = dolocationid) AS dropoff_zone
    FROM yellow_trips
"""

MONTHLY_ZONE_SUMMARY = f"""
    SELECT strftime(pickup_datetime, '%Y-%m') AS month_label, pickup_borough, pickup_zone,
        count(*) AS trips, sum(total_amount) AS total_amount, max(tip_amount) AS largest_tip,
        max(trip_distance) AS longest_distance
    FROM ({TRIP_FACTS}) GROUP BY ALL
"""

YEAR_COUNTS = f"""
    SELECT service, count(*) FILTER (year(pickup) = 2020) AS trips_by_pickup,
        count(*) FILTER (year(file_month) = 2020) AS trips_by_file
    FROM (VALUES ('green'), ('yellow')) services(service) LEFT JOIN {RAW_TRIPS} USING (service)
    GROUP BY service
"""

TRIPS_PER_YEAR = f"""
    SELECT service, year(pickup)::INTEGER AS pickup_year,
        date_trunc('year', pickup)::TIMESTAMP AS year_start, count(*) AS trips
    FROM {RAW_TRIPS} GROUP BY ALL
"""

JUNE_VENDORS = """
    SELECT vendorid, count(*) AS trips FROM yellow_trips
    WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2019-06' GROUP BY vendorid
"""

MARCH_DROPOFF_VENDORS = """
    SELECT vendorid, count(*) AS trips FROM yellow_trips_2024
    WHERE tpep_dropoff_datetime >= '2024-03-01 00:00:00'
        AND tpep_dropoff_datetime <= '2024-03-15 00:00:00'
    GROUP BY vendorid
"""

VENDOR_TRIP_COUNT = """
    SELECT count(*) AS trips FROM yellow_trips
    WHERE vendorid = 1 AND strftime(tpep_pickup_datetime, '%Y-%m') BETWEEN '2019-06' AND '2020-12'
"""

ZERO_FARE_COUNT = (
    "SELECT count(*) AS zero_fare_trips FROM yellow_trips_2024 WHERE fare_amount = 0"
)

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INTEGER AS column_no,
        CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
        non_null_count, (SELECT count(*) FROM {table}) AS total_rows
    FROM pragma_table_info('{table}') JOIN (
        UNPIVOT (
            SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE',
                nullif(COLUMNS(*)::TEXT LIKE '%nan', true)::TEXT, COLUMNS(*)::TEXT))
            FROM {table}
        ) ON COLUMNS(*) INTO NAME name VALUE non_null_count
    ) USING (name)
    """ for table in TRIP_TABLES)

NUMERIC_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
        stddev_samp(x) AS stddev_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM yellow_trips) WHERE isfinite(x)
    """ for name, sql_type in YELLOW.layout.items() if sql_type in ("bigint", "double"))

"""DuckDB reference SQL for testing each streaming job's output after all input is processed."""

from tripyard.ingest.equivalent_sql import landing_table_sql
from tripyard.services import GREEN
from tripyard.tips.equivalent_sql import RESPONSES

GREEN_LANDING_BY_PUBLICATION = landing_table_sql(GREEN, order="published_at")

# The streaming job produces the same responses as the batch job.
STREAMED_RESPONSES = RESPONSES

PARTITION_SIZES = """
    SELECT strftime(tpep_pickup_datetime, '%Y%m%d') AS partition_id, count(*) AS total_rows
    FROM yellow_trips_2024 GROUP BY ALL
"""

ZONE_PICKUPS = """
    SELECT lpep_pickup_datetime::DATE AS pickup_day, zone AS pickup_zone, count(*) AS trips,
        max(nullif(tip_amount, 'NaN')) AS largest_tip
    FROM green_trips_2025 JOIN zone_lookup ON locationid = pulocationid
    WHERE lpep_pickup_datetime IS NOT NULL AND zone IS NOT NULL GROUP BY ALL
"""

FAILURES_PER_FILE = """
    SELECT file_month, count(*) AS row_count, count(*) - count(vendorid) AS null_vendor,
        count(pulocationid) - count(origin.locationid) AS unlisted_pickup,
        count(dolocationid) - count(goal.locationid) AS unlisted_dropoff,
        count(*) - count(*) FILTER (payment_type BETWEEN 1 AND 5) AS bad_payment,
        if(null_vendor + unlisted_pickup + unlisted_dropoff + bad_payment = 0, 'pass', 'warn')
            AS status
    FROM yellow_trips
    LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup goal ON goal.locationid = dolocationid
    GROUP BY file_month
"""

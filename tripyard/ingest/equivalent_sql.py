"""DuckDB reference queries for the ingestion jobs, run against the data folder's tables.

The tests compare job output with these queries. The queries parse and cast each field, so they
are independent of the regex patterns that the jobs use to validate lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from tripyard.services import GREEN, SERVICES, YELLOW, Service

_IS_NUMBER = r"regexp_full_match(field, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')"
_IS_INTEGER = r"""(
    regexp_full_match(field, '-?([0-9]+(\.0*)?|\.0+)')
    AND try_cast(field AS DOUBLE) BETWEEN -2147483648 AND 2147483647)"""
_IS_TIMESTAMP = """coalesce(
    length(field) = 19 AND field >= '0001'
    AND strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field, false)"""
_DECLARED_TYPES = ", ".join(
    f"('{service.name}', '{name}', '{sql_type}')"
    for service in SERVICES
    for name, sql_type in service.layout.items()
)
_TEXT_IDS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
_FIRST_VERSIONS = "trip_csv_lines JOIN trip_files USING (source_file)"


def _validated_lines_sql(
    column_names_sql: str, source_sql: str = _FIRST_VERSIONS
) -> str:
    """Build a subquery of source lines with their fields, column ``names`` and validity flag."""
    return f"""(
        WITH lines AS (
            SELECT *, string_split(line_text, ',') AS fields, {column_names_sql} AS names
            FROM {source_sql}
        ),
        cells AS (
            SELECT line_id, service, unnest(names) AS name, unnest(fields) AS field,
                generate_subscripts(fields, 1) AS place
            FROM lines WHERE len(fields) = len(names)
        ),
        bad AS (
            SELECT line_id, min(place) AS bad_place
            FROM cells JOIN (VALUES {_DECLARED_TYPES}) declared(service, name, kind) USING (service, name)
            WHERE field != '' AND NOT CASE kind
                WHEN 'double' THEN {_IS_NUMBER}
                WHEN 'bigint' THEN {_IS_INTEGER}
                WHEN 'timestamp_ntz' THEN {_IS_TIMESTAMP}
                ELSE true END
            GROUP BY line_id
        )
        SELECT *, len(fields) = len(names) AND bad_place IS NULL AS fits
        FROM lines LEFT JOIN bad USING (line_id)
    )"""


LINES_BY_HEADER = _validated_lines_sql("string_split(lower(header_text), ',')")
_LAYOUT_NAMES = f"if(service = 'green', {list(GREEN.layout)}, {list(YELLOW.layout)})"
LINES_BY_POSITION = _validated_lines_sql(_LAYOUT_NAMES)
# Lines from all file versions. Republished files have the release ID appended to their name.
_LINES_OF_ALL_VERSIONS = _validated_lines_sql(
    _LAYOUT_NAMES,
    f"""(
        SELECT [0, line_id] AS line_id, line_text, source_file, service, file_month
        FROM {_FIRST_VERSIONS}
        UNION ALL BY NAME
        SELECT [1, line_id] AS line_id, line_text, source_file || release_id AS source_file,
            service, published_at, release_id
        FROM republished_csv_lines JOIN republished_files USING (release_id)
    )""",
)


def typed_columns(column_types: Mapping[str, str]) -> str:
    """Build the select list that casts a validated line's fields to their column types."""
    casts = {
        "bigint": "::DOUBLE::BIGINT",
        "int": "::DOUBLE::INTEGER",
        "double": "::DOUBLE",
        "timestamp_ntz": "::TIMESTAMP",
        "string": "",
    }
    return ", ".join(
        f"try(nullif(fields[list_position(names, '{name}')], ''){casts[sql_type]}) AS {name}"
        for name, sql_type in column_types.items()
    )


def _plain_decimal_sql(value: str) -> str:
    formatted = f"if({value}::TEXT LIKE '%e%', try({value}::DECIMAL(38, 18))::TEXT, {value}::TEXT)"
    return rf"""CASE {value}
        WHEN 0 THEN '0' WHEN 'NaN' THEN 'NaN'
        WHEN 'inf' THEN 'Infinity' WHEN '-inf' THEN '-Infinity'
        ELSE regexp_replace({formatted}, '\.0*$|(\.\d*[1-9])0*$', '\1') END"""


def row_id_sql(service: Service) -> str:
    """Build the expression for a trip's hash key."""
    return f"""md5(concat(
        vendorid, strftime({service.pickup}, '%Y-%m-%d %H:%M:%S'),
        strftime({service.dropoff}, '%Y-%m-%d %H:%M:%S'), pulocationid, dolocationid,
        {_plain_decimal_sql("fare_amount")}, {_plain_decimal_sql("trip_distance")}))"""


def landing_table_sql(
    service: Service,
    order: str = "file_month",
    files: str = "true",
    lines: str = LINES_BY_POSITION,
) -> str:
    """Build a query for the landing table after loading a service's files in the given order."""
    column_types = {
        name: "string" if name in _TEXT_IDS else sql_type.replace("bigint", "int")
        for name, sql_type in service.layout.items()
    }
    return f"""
        SELECT * EXCLUDE (arrival) FROM (
            SELECT {row_id_sql(service)} AS unique_row_id, * FROM (
                SELECT split_part(source_file, '.gz', 1) AS filename, {typed_columns(column_types)},
                    dense_rank() OVER (ORDER BY {order}, source_file) AS arrival
                FROM {lines}
                WHERE service = '{service.name}' AND {files}
                QUALIFY bool_and(fits) OVER (PARTITION BY source_file)
            )
        )
        QUALIFY arrival = min(arrival) OVER (PARTITION BY unique_row_id)
    """


def _month_range_sql(start: str, end: str) -> str:
    return f"""(
        SELECT strftime(first_day, '%Y-%m') AS month_label
        FROM generate_series(DATE '{start}-01', DATE '{end}-01', INTERVAL 1 MONTH) days(first_day)
    )"""


def expected_files_sql(start: str, end: str) -> str:
    """Build a subquery of each service's expected file names for a range of months."""
    return f"""(
        SELECT *, service || '_tripdata_' || month_label || '.csv.gz' AS source_file
        FROM (SELECT unnest(['green', 'yellow']) AS service, * FROM {_month_range_sql(start, end)})
    )"""


def file_counts_sql(lines: str) -> str:
    """Build a subquery of total and invalid line counts for each file in ``trip_files``."""
    return f"""(
        SELECT source_file, count(line_id) AS line_count, count(*) FILTER (NOT fits) AS unfit
        FROM trip_files LEFT JOIN {lines} USING (source_file) GROUP BY source_file
    )"""


GREEN_LANDING = landing_table_sql(GREEN)
YELLOW_LANDING = landing_table_sql(YELLOW)

_VERSION_ORDER = "file_month NULLS LAST, published_at, release_id"
LANDINGS_AFTER_RELEASES = " UNION ALL BY NAME ".join(f"""
    SELECT '{service.name}' AS service,
        * RENAME ({service.pickup} AS pickup_datetime, {service.dropoff} AS dropoff_datetime)
    FROM ({landing_table_sql(service, _VERSION_ORDER, lines=_LINES_OF_ALL_VERSIONS)})
    """ for service in (GREEN, YELLOW))

YELLOW_LOAD_HISTORY = f"""
    SELECT replace(source_file, '.gz', '') AS filename,
        if(unfit = 0, 'loaded', 'refused') AS status,
        line_count, unfit AS unfit_lines, coalesce(added_rows, 0) AS inserted_rows
    FROM {file_counts_sql(LINES_BY_POSITION)}
    LEFT JOIN (
        SELECT filename || '.gz' AS source_file, count(*) AS added_rows
        FROM ({YELLOW_LANDING}) GROUP BY filename
    ) USING (source_file)
    WHERE source_file LIKE 'yellow%'
"""

DATABASE_TRIPS = f"""
    SELECT {typed_columns(YELLOW.layout)} FROM {LINES_BY_HEADER}
    WHERE source_file = 'yellow_tripdata_2021-01.csv.gz'
    QUALIFY bool_and(fits) OVER ()
"""

DATABASE_ZONES = """
    SELECT locationid, nullif(borough, '') AS borough, nullif(zone, '') AS zone,
        nullif(service_zone, '') AS service_zone
    FROM zone_lookup
"""

ON_DEMAND_RUNS = f"""
    WITH runs AS (
        SELECT run_no, 'green_tripdata_' || month || '.csv' AS filename
        FROM (VALUES (1, '2019-01'), (2, '2019-02'), (3, '2019-01')) runs(run_no, month)
    ),
    added AS (
        SELECT filename, count(*) AS added_rows
        FROM ({landing_table_sql(GREEN, files="file_month IN ('2019-01-01', '2019-02-01')")})
        GROUP BY filename
    ),
    counted AS (
        SELECT run_no, filename, if(unfit = 0, line_count, 0) AS staged_rows,
            if(run_no < 3, coalesce(added_rows, 0), 0) AS inserted_rows
        FROM runs
        LEFT JOIN added USING (filename)
        LEFT JOIN {file_counts_sql(LINES_BY_POSITION)} ON source_file = filename || '.gz'
    )
    SELECT *, (sum(inserted_rows) OVER (ORDER BY run_no))::BIGINT AS landing_rows FROM counted
"""

BACKFILLED_MONTHS = f"""
    WITH added AS (
        SELECT filename || '.gz' AS source_file, count(*) AS added_rows
        FROM (FROM ({GREEN_LANDING}) UNION ALL BY NAME FROM ({YELLOW_LANDING}))
        GROUP BY filename
    )
    SELECT service, replace(source_file, '.gz', '') AS filename,
        CASE WHEN unfit IS NULL THEN 'missing' WHEN unfit > 0 THEN 'refused' ELSE 'loaded' END
            AS status,
        coalesce(line_count, 0) AS line_count, coalesce(added_rows, 0) AS inserted_rows
    FROM {expected_files_sql("2021-01", "2021-07")}
    LEFT JOIN {file_counts_sql(LINES_BY_POSITION)} USING (source_file)
    LEFT JOIN added USING (source_file)
"""

MERGED_TRIPS = f"""
    WITH keyed AS (SELECT {row_id_sql(YELLOW)} AS unique_row_id, * FROM yellow_trips)
    SELECT * FROM keyed
    WHERE file_month < '2020-01-01'
        OR unique_row_id NOT IN (SELECT unique_row_id FROM keyed WHERE file_month < '2020-01-01')
"""

CONVERTED_GREEN_TRIPS = f"""
    SELECT 'green/' || replace(source_file, '.csv.gz', '.parquet') AS output_name,
        {typed_columns(GREEN.layout)}
    FROM {LINES_BY_HEADER}
    WHERE service = 'green' AND year(file_month) BETWEEN 2019 AND 2021
    QUALIFY bool_and(fits) OVER (PARTITION BY source_file)
"""

PUBLISHED_MONTHS = f"""
    SELECT 'yellow_tripdata_' || month_label || '.parquet' AS output_name,
        count(file_month) > 0 AS published, count(file_month) AS row_count
    FROM {_month_range_sql("2024-01", "2024-06")}
    LEFT JOIN yellow_trips_2024 ON strftime(file_month, '%Y-%m') = month_label
    GROUP BY month_label
"""

MONTH_OUTPUT_SIZES = """
    SELECT strftime(file_month, '%Y-%m') AS month_label, count(*) AS row_count
    FROM green_trips GROUP BY ALL
"""

ALIGNED_TRIPS = """
    WITH later AS (
        SELECT * EXCLUDE (airport_fee) REPLACE (
            nullif(passenger_count, 'NaN') AS passenger_count,
            nullif(ratecodeid, 'NaN') AS ratecodeid)
        FROM yellow_trips_2024
    )
    SELECT * FROM yellow_trips
    UNION ALL BY NAME
    SELECT * REPLACE (
        try_cast(passenger_count AS BIGINT) AS passenger_count,
        try_cast(ratecodeid AS BIGINT) AS ratecodeid)
    FROM later
    WHERE try_cast(passenger_count AS BIGINT) IS NOT DISTINCT FROM passenger_count
        AND try_cast(ratecodeid AS BIGINT) IS NOT DISTINCT FROM ratecodeid
"""

VALID_TRIPS = " UNION ALL BY NAME ".join(f"""
    SELECT * RENAME ({service.pickup} AS pickup_datetime, {service.dropoff} AS dropoff_datetime)
    FROM (
        SELECT service, source_file, {typed_columns(service.layout)}
        FROM {LINES_BY_HEADER} WHERE fits AND service = '{service.name}'
    )
    """ for service in (GREEN, YELLOW))

INVALID_LINES = f"""
    SELECT line_id, source_file, len(fields)::INTEGER AS field_count,
        if(bad_place IS NULL, 'field_count', 'bad_value') AS reason,
        names[bad_place] AS bad_column, fields[bad_place] AS bad_text
    FROM {LINES_BY_HEADER} WHERE NOT fits
"""

# Excludes the compressed size, which depends on the codec.
FILE_SIZES = f"""
    SELECT source_file, line_count IS NOT NULL AS present, line_count, csv_bytes
    FROM {expected_files_sql("2019-01", "2021-07")}
    LEFT JOIN (
        SELECT source_file, count(line_id) AS line_count,
            (strlen(header_text) + 1 + coalesce(sum(strlen(line_text) + 1), 0))::BIGINT AS csv_bytes
        FROM trip_files LEFT JOIN trip_csv_lines USING (source_file)
        GROUP BY source_file, header_text
    ) USING (source_file)
"""

INFERRED_TYPES = f"""
    WITH files AS (SELECT *, string_split(lower(header_text), ',') AS names FROM trip_files),
    named AS (
        SELECT source_file, generate_subscripts(names, 1)::INTEGER AS column_no,
            unnest(names) AS column_name
        FROM files
    ),
    cells AS (
        SELECT source_file, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
        FROM (SELECT *, string_split(line_text, ',') AS fields FROM trip_csv_lines)
        JOIN files USING (source_file)
        WHERE len(fields) = len(names)
    )
    SELECT named.*,
        CASE
            WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and({_IS_NUMBER}) THEN 'double'
            WHEN bool_and({_IS_TIMESTAMP}) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type,
        count(field) AS value_count
    FROM named LEFT JOIN (FROM cells WHERE field != '') USING (source_file, column_no)
    GROUP BY named.source_file, named.column_no, column_name
"""

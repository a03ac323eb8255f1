"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import gzip
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.quoting import to_schema_ddl
from tripyard.months import Month
from tripyard.operators.frames import create_literal_df
from tripyard.services import Service

ZONES_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"

_DEFAULT_TRIP = {
    "vendorid": 1,
    "pickup": "2019-01-05 08:00:00",
    "dropoff": "2019-01-05 08:10:00",
    "passenger_count": 1,
    "trip_distance": 1.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 4,
    "dolocationid": 17,
    "payment_type": 1,
    "fare_amount": 10.0,
    "tip_amount": 2.0,
    "total_amount": 12.0,
    "file_month": "2019-01-01",
}


def trip(service: Service, **overrides: object) -> dict[str, object]:
    """Build a default trip with overrides; ``pickup`` and ``dropoff`` set its timestamp columns."""
    values = {**_DEFAULT_TRIP, **overrides}
    for alias, column in (("pickup", service.pickup), ("dropoff", service.dropoff)):
        values[column] = values[alias] and datetime.fromisoformat(values[alias])
    row = {name: values.get(name) for name in service.layout}
    return {**row, "file_month": date.fromisoformat(values["file_month"])}


def make_trips_df(
    spark: SparkSession, service: Service, *overrides: Mapping[str, object]
) -> DataFrame:
    """Build a DataFrame in the service's schema with one trip per mapping of overrides."""
    schema = to_schema_ddl({**service.layout, "file_month": "date"})
    return create_literal_df(
        spark, [trip(service, **row).values() for row in overrides], schema
    )


def make_csv_line(service: Service, **overrides: object) -> str:
    """Format a default trip as a CSV line, writing any overrides verbatim."""
    values = {**_DEFAULT_TRIP, **overrides}
    values |= {service.pickup: values["pickup"], service.dropoff: values["dropoff"]}
    fields = (values.get(name) for name in service.layout)
    return ",".join("" if field is None else str(field) for field in fields)


def write_csv(
    folder: Path,
    service: Service,
    month: str,
    lines: Iterable[str],
    header: str | None = None,
) -> Path:
    """Write a monthly gzip CSV file and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / service.csv_name(Month.parse(month))
    content = "".join(
        f"{line}\n" for line in (header or ",".join(service.layout), *lines)
    )
    path.write_bytes(gzip.compress(content.encode()))
    return path


def local_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def data_files(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet part file under a directory to its modification time."""
    return {
        part: part.stat().st_mtime_ns
        for part in local_path(str(folder)).rglob("part-*")
    }


def simulate_uncommitted_write(folder: Path | str) -> None:
    """Move a table's partitions under ``_temporary``, as if killed between task and job commit."""
    table_dir = local_path(str(folder))
    partitions = list(table_dir.glob("*=*"))
    task_dir = table_dir / "_temporary" / "0" / "task_0_0000_m_000000"
    task_dir.mkdir(parents=True)
    for partition in partitions:
        partition.rename(task_dir / partition.name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so tell DuckDB that NaN values may be present.
            scan = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM {scan}")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(rows, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _values_match(*pair) for pair in zip(row, expected_row, strict=True)
        )
        assert rows_match, f"found {tuple(row)}, expected {tuple(expected_row)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, rows = run_sql(query, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def assert_parsed_in_parallel(trips: DataFrame) -> None:
    """Assert that lines from a gzip file are shuffled across partitions before regex matching."""
    plan_steps = re.findall(r"\) Exchange|RLIKE", get_physical_plan(trips))
    assert plan_steps[0].endswith("Exchange") and "RLIKE" in plan_steps
    assert trips.selectExpr("spark_partition_id()").distinct().count() > 2


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding error rarely affects order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected

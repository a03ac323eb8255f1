"""Hash keys for trips, which have no identifier in the source data."""

from __future__ import annotations

from collections.abc import Mapping

from tripyard.functions.casts import FLOAT_TYPES
from tripyard.functions.quoting import text
from tripyard.services import Service

# Zero-padding width. Exceeds the magnitude of any double's decimal exponent.
_DECIMAL_PLACES = 330


def to_canonical_string(value: str, sql_type: str) -> str:
    """Format as a string: timestamps to the second, numbers without exponent or trailing zeros."""
    if sql_type == "timestamp_ntz":
        return f"substring_index(CAST({value} AS string), '.', 1)"
    if sql_type not in FLOAT_TYPES:
        return f"CAST({value} AS string)"
    # Casting is much faster than formatting, but uses scientific notation outside [0.001, 10^7).
    return f"""CASE
        WHEN abs({value}) < 1e7 AND {value} = rint({value})
            THEN CAST(CAST({value} AS bigint) AS string)
        WHEN abs({value}) < 1e-3 OR (abs({value}) >= 1e7 AND abs({value}) < double('Infinity'))
            THEN if({value} < 0, '-', '') || {_format_shortest_decimal(f"abs({value})")}
        ELSE CAST({value} AS string)
    END"""


def _format_shortest_decimal(abs_value: str) -> str:
    """Format a double with the fewest digits (15-17) that round-trip; Java has no such guarantee."""
    cases = " ".join(
        f"WHEN double(format_string('%.{precision}e', {abs_value})) THEN '%.{precision}e'"
        for precision in (14, 15)
    )
    scientific = (
        f"format_string(CASE {abs_value} {cases} ELSE '%.16e' END, {abs_value})"
    )
    digits = f"replace(substring_index({scientific}, 'e', 1), '.')"
    point_position = (
        f"{_DECIMAL_PLACES + 2} + int(substring_index({scientific}, 'e', -1))"
    )
    zeros = f"repeat('0', {_DECIMAL_PLACES})"
    padded = f"overlay({zeros} || {digits} || {zeros} PLACING '.' FROM {point_position} FOR 0)"
    return rf"regexp_extract({padded}, r'^0*(\d+(\.\d*[1-9])?)')"


def key_columns(service: Service) -> tuple[str, ...]:
    """Return the seven columns that form a trip's deduplication key."""
    return (
        "vendorid",
        service.pickup,
        service.dropoff,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "trip_distance",
    )


def key_columns_as_strings(
    service: Service, column_types: Mapping[str, str]
) -> list[str]:
    """Convert the key columns to canonical strings by SQL type. Nulls become empty strings."""
    columns = key_columns(service)
    return [
        f"coalesce({to_canonical_string(name, column_types[name])}, '')"
        for name in columns
    ]


def fingerprint(*values: str, separator: str = "") -> str:
    """Compute the MD5 hex digest of the concatenated strings.

    Without a separator, inputs such as ``('4', '17')`` and ``('41', '7')`` collide.
    """
    return f"md5(concat_ws({text(separator)}, {', '.join(values)}))"


def surrogate_key(*values: str) -> str:
    """Build a deterministic, non-null surrogate key from the given values."""
    null_safe_values = (
        f"coalesce(CAST({value} AS string), '<null>')" for value in values
    )
    return fingerprint(*null_safe_values, separator="-")

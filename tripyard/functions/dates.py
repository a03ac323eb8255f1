"""Formatting and range predicates for timestamps without a time zone.

Range predicates compare the column directly with literals to allow Parquet predicate pushdown.
"""

from __future__ import annotations

from datetime import date, datetime, time


def month_label(timestamp: str) -> str:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return f"substring_index(CAST(CAST({timestamp} AS date) AS string), '-', 2)"


def between_timestamps(timestamp: str, start: datetime, end: datetime) -> str:
    """Build a predicate matching timestamps from ``start`` to ``end``, inclusive."""
    return f"({timestamp} >= TIMESTAMP_NTZ '{start}' AND {timestamp} <= TIMESTAMP_NTZ '{end}')"


def within_date_range(timestamp: str, start_date: date, end_date: date) -> str:
    """Build a predicate matching timestamps in a date range, including both boundary days."""
    return between_timestamps(
        timestamp,
        datetime.combine(start_date, time.min),
        datetime.combine(end_date, time.max),
    )

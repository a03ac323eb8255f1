"""Safe casts that return null for unrepresentable values instead of failing or truncating."""

from __future__ import annotations

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")
AMOUNT_TYPE = "decimal(38,9)"


def nan_as_null(value: str, sql_type: str = "double") -> str:
    """Replace NaN with null. Non-floating-point types are returned unchanged."""
    return f"nanvl({value}, NULL)" if sql_type in FLOAT_TYPES else value


def finite(value: str) -> str:
    """Replace NaN and infinite floating-point values with null."""
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def to_amount(value: str) -> str:
    """Cast a monetary amount or distance to a decimal, rounding half up."""
    return f"try_cast({value} AS {AMOUNT_TYPE})"


def to_integer(value: str, from_type: str, to_type: str = "bigint") -> str:
    """Cast a number or string to an integer. ``2.0`` becomes 2; ``1.5`` becomes null."""
    if from_type in INTEGER_TYPES:
        return f"try_cast({value} AS {to_type})"
    if from_type in FLOAT_TYPES:
        # Exclude 2^63, which Spark would clamp to the maximum bigint (2^63 - 1).
        is_integral = f"{value} = rint({value}) AND {value} < {2**63}D"
        return f"CASE WHEN {is_integral} THEN try_cast({value} AS {to_type}) END"
    decimal = f"try_cast({value} AS decimal(38,18))"
    return f"CASE WHEN {decimal} = floor({decimal}) THEN try_cast({decimal} AS {to_type}) END"

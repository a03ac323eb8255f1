"""Align a batch with schema drift to a target table's schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripyard.functions.casts import INTEGER_TYPES, nan_as_null, to_integer
from tripyard.functions.quoting import identifier, text


class AlignmentResult(NamedTuple):
    """Aligned rows, and the original rows rejected for lossy casts, with ``lossy_columns``."""

    aligned: DataFrame
    set_aside: DataFrame


def align_to_schema(batch: DataFrame, schema: StructType) -> AlignmentResult:
    """Cast a batch to ``schema``, matching column names case-insensitively.

    Extra columns are dropped and missing ones are null. NaN in an integer column becomes null.
    Values are never rounded: a row is rejected if any of its values cannot be cast losslessly.
    """
    batch_types = {name.lower(): sql_type for name, sql_type in batch.dtypes}
    select_exprs, loss_conditions = [], {}
    for field in schema:
        column = identifier(field.name)
        to_type = field.dataType.simpleString()
        from_type = batch_types.get(field.name.lower())
        if from_type is None:
            cast_expr = f"CAST(NULL AS {to_type})"
        elif from_type == to_type:
            cast_expr = column
        else:
            cast_expr, loss_conditions[field.name] = _conversion_sql(
                column, from_type, to_type
            )
        select_exprs.append(f"{cast_expr} AS {column}")

    is_lossy = " OR ".join(loss_conditions.values()) or "false"
    lossy_names_sql = ", ".join(
        f"if({condition}, {text(name)}, NULL)"
        for name, condition in loss_conditions.items()
    )
    return AlignmentResult(
        batch.filter(f"NOT ({is_lossy})").selectExpr(*select_exprs),
        batch.filter(is_lossy).selectExpr(
            "*",
            f"array_compact(CAST(array({lossy_names_sql}) AS array<string>)) AS lossy_columns",
        ),
    )


def _conversion_sql(column: str, from_type: str, to_type: str) -> tuple[str, str]:
    """Return the SQL cast expression and a predicate that is true when the cast is lossy."""
    if to_type in INTEGER_TYPES:
        cast_expr = to_integer(column, from_type, to_type)
        return (
            cast_expr,
            f"({cast_expr} IS NULL AND {nan_as_null(column, from_type)} IS NOT NULL)",
        )
    cast_expr = f"try_cast({column} AS {to_type})"
    if from_type == "string":
        return cast_expr, f"({cast_expr} IS NULL AND {column} IS NOT NULL)"
    return (
        cast_expr,
        f"(try_cast({cast_expr} AS {from_type}) IS DISTINCT FROM {column})",
    )

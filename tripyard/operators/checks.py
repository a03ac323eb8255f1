"""Declarative data quality checks, evaluated together in a single pass over the data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tripyard.functions.quoting import identifier, text
from tripyard.operators.frames import create_literal_df
from tripyard.operators.joins import lookup_join


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on a single column."""

    name: ClassVar[str]
    # Whether failures are counted per distinct value rather than per row.
    counts_values: ClassVar[bool] = False
    # Maximum number of rows that may share a flagged value without failing the check.
    allowed_rows: ClassVar[int] = 0

    column: str
    severity: Literal["warn", "error"] = field(default="warn", kw_only=True)

    @abstractmethod
    def mark(self, df: DataFrame, flag: str) -> DataFrame:
        """Add a boolean column named ``flag`` that is true for potential violations."""


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique."""

    name = "unique"
    counts_values = True
    allowed_rows = 1

    def mark(self, df: DataFrame, flag: str) -> DataFrame:
        return df.withColumn(flag, col(self.column).isNotNull())


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls."""

    name = "not_null"

    def mark(self, df: DataFrame, flag: str) -> DataFrame:
        return df.withColumn(flag, col(self.column).isNull())


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every non-null value is in ``values``."""

    name = "accepted_values"
    counts_values = True

    values: Sequence[object]

    def mark(self, df: DataFrame, flag: str) -> DataFrame:
        return df.withColumn(flag, ~col(self.column).isin(list(self.values)))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: non-null values must exist in ``parent_column`` of ``parent``."""

    name = "relationships"

    parent: DataFrame
    parent_column: str

    def mark(self, df: DataFrame, flag: str) -> DataFrame:
        parent_keys = (
            self.parent.select(self.parent_column)
            .distinct()
            .withColumn(flag, lit(False))
        )
        joined = lookup_join(df, parent_keys, {self.column: self.parent_column})
        return joined.withColumn(flag, coalesce(flag, col(self.column).isNotNull()))


def offending_values(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return each value that fails a check, as a string, with its ``row_count``.

    Checks are evaluated separately for each ``by`` group. An empty result means all checks passed.
    """
    return _find_violations(df, checks, by).select(
        *by, "check_name", "column_name", "value", "row_count"
    )


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed row-level check, with the column name in ``failed_column``."""
    if any(check.allowed_rows for check in checks):
        raise ValueError(
            "uniqueness is not a property of one row; use offending_values"
        )
    flagged, flags = _add_failure_flags(df, checks)
    failed_names_sql = ", ".join(
        f"if({flag}, {text(check.column)}, NULL)"
        for check, flag in zip(checks, flags, strict=True)
    )
    return flagged.filter(" OR ".join(flags)).select(
        expr(f"explode(array_compact(array({failed_names_sql}))) AS failed_column"),
        *df.columns,
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``status`` (``pass`` or its severity)."""
    failure_counts = (
        _find_violations(df, checks, by=())
        .groupBy("check_no")
        .agg(expr("sum(if(counts_values, 1, row_count)) AS failures"))
    )
    return (
        _build_check_metadata(df, checks)
        .join(failure_counts, "check_no", "left")
        .selectExpr(
            "check_name",
            "column_name",
            "coalesce(failures, 0) AS failures",
            "severity",
            "if(failures IS NULL, 'pass', severity) AS status",
        )
    )


def _add_failure_flags(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, list[str]]:
    flags = [f"_suspect_{index}" for index in range(len(checks))]
    for check, flag in zip(checks, flags, strict=True):
        df = check.mark(df, flag)
    return df, flags


def _build_check_metadata(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return create_literal_df(
        df.sparkSession,
        (
            (index, c.name, c.column, c.severity, c.counts_values, c.allowed_rows)
            for index, c in enumerate(checks)
        ),
        "check_no int, check_name string, column_name string, severity string, "
        "counts_values boolean, allowed_rows int",
    )


def _find_violations(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    flagged, flags = _add_failure_flags(df, checks)
    stack_args = ", ".join(
        f"{index}, {flag}, if({flag}, string({identifier(check.column)}), NULL)"
        for index, (check, flag) in enumerate(zip(checks, flags, strict=True))
    )
    flagged_counts = (
        flagged.selectExpr(
            *by, f"stack({len(checks)}, {stack_args}) AS (check_no, suspect, value)"
        )
        .filter("suspect")
        .groupBy(*by, "check_no", "value")
        .agg(count("*").alias("row_count"))
    )
    with_metadata = lookup_join(
        flagged_counts, _build_check_metadata(df, checks), {"check_no": "check_no"}
    )
    return with_metadata.filter("row_count > allowed_rows")

"""Validation and parsing of CSV lines, given as rows of ``source_file`` and ``line_text``.

Fields are split at every comma, without quoting or trimming. A line is valid for its file's format
if it has one field per column, each empty or of the column's type. Spark's CSV reader cannot
enforce that rule: it skips blank lines, rejects ``2.0`` as an integer and validates only the
columns that a query reads.

When ``may_be_quoted`` is set, a field can also be enclosed in double quotes. Inside a quoted
field, commas are literal and quotes are escaped by doubling.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripyard.functions.casts import INTEGER_TYPES
from tripyard.functions.quoting import identifier, text, texts
from tripyard.operators.frames import create_literal_df
from tripyard.sources import field_patterns
from tripyard.sources.field_patterns import (
    TYPE_PATTERNS,
    QUOTED_TEXT,
    build_field_pattern,
    matches,
)

LINES_SCHEMA = "source_file string, line_text string"


@dataclass(frozen=True)
class LineFormat:
    """The field names and declared types of a CSV file."""

    names: tuple[str, ...]
    types: tuple[str, ...]
    may_be_quoted: bool = False

    @classmethod
    def by_position(
        cls, layout: Mapping[str, str], may_be_quoted: bool = False
    ) -> LineFormat:
        """Create a format using the column order of ``layout``, ignoring the file's header."""
        return cls(tuple(layout), tuple(layout.values()), may_be_quoted)

    @classmethod
    def by_header(
        cls, header: str, layout: Mapping[str, str], may_be_quoted: bool = False
    ) -> LineFormat:
        """Create a format from a header, ignoring case. Columns not in ``layout`` are strings."""
        header = header.lower()
        names = tuple(
            next(csv.reader([header])) if may_be_quoted else header.split(",")
        )
        return cls(
            names, tuple(layout.get(name, "string") for name in names), may_be_quoted
        )

    def fits(self, line: str) -> str:
        """Return a SQL predicate that validates a line against this format."""
        return matches(
            line,
            ",".join(
                build_field_pattern(sql_type, self.may_be_quoted)
                for sql_type in self.types
            ),
        )

    def fields(self, line: str) -> str:
        """Return SQL that splits a line into an array of values, or null if it is malformed."""
        values = f"split({line}, ',')"
        if self.may_be_quoted:
            raw_fields = (
                f"regexp_extract_all({line} || ',', r'({QUOTED_TEXT}|[^,]*+),')"
            )
            unquoted = """replace(substring(f, 2, length(f) - 2), '""', '"')"""
            values = f"""transform({raw_fields}, f -> if(startswith(f, '"'), {unquoted}, f))"""
        return f"if({self.fits(line)}, {values}, NULL)"

    def typed_columns(self, fields: str, columns: Mapping[str, str]) -> list[str]:
        """Return SQL expressions that extract and cast ``columns`` from a valid line's field array.

        Empty fields and columns missing from the format become null.
        """
        select_exprs = []
        for name, sql_type in columns.items():
            value = "NULL"
            if name in self.names:
                value = f"nullif(get({fields}, {self.names.index(name)}), '')"
            if sql_type in INTEGER_TYPES:
                # Integers may be written as 2.0; casting via double is exact for 32-bit values.
                value = f"try_cast({value} AS double)"
            select_exprs.append(
                f"try_cast({value} AS {sql_type}) AS {identifier(name)}"
            )
        return select_exprs


def pushdown_barrier(expr: str) -> str:
    """Wrap a SQL expression so that it is evaluated only once, at this point in the plan.

    Catalyst would push a filter on a plain alias below the shuffle that repartitions the lines.
    """
    return f"explode(array({expr}))"


def case_by_file(exprs_by_file: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression on ``source_file`` from a mapping of file names to SQL expressions.

    Most files share an expression, so there is one branch per distinct expression, not per file.
    """
    files_by_expr = defaultdict(list)
    for name, expr in exprs_by_file.items():
        files_by_expr[expr].append(name)
    *other_exprs, most_common = sorted(
        files_by_expr, key=lambda e: len(files_by_expr[e])
    ) or [default]
    if not other_exprs:
        return most_common
    branches = (
        f"WHEN source_file IN ({texts(files_by_expr[e])}) THEN {e}" for e in other_exprs
    )
    return f"CASE {' '.join(branches)} ELSE {most_common} END"


def _case_by_format(
    formats: Mapping[str, LineFormat], build_expr: Callable[[LineFormat], str]
) -> str:
    default = build_expr(LineFormat(("",), ("string",)))
    return case_by_file(
        {name: build_expr(fmt) for name, fmt in formats.items()}, default
    )


def fitting(formats: Mapping[str, LineFormat]) -> str:
    """Return a SQL predicate that validates ``line_text`` against its ``source_file`` format."""
    return _case_by_format(formats, lambda fmt: fmt.fits("line_text"))


def find_malformed_lines(
    lines: DataFrame, formats: Mapping[str, LineFormat]
) -> DataFrame:
    """Return the malformed lines, each with its ``field_count`` and failure ``reason``.

    The reason is ``field_count`` or ``bad_value``; for the latter, ``bad_column`` and
    ``bad_text`` identify the first field that fails type validation.
    """
    type_cases = " ".join(
        f"WHEN {text(sql_type)} THEN {matches('field', pattern)}"
        for sql_type, pattern in TYPE_PATTERNS.items()
    )
    valid_flags = f"zip_with(fields, types, (field, type) -> field = '' OR CASE type {type_cases} END)"
    return (
        lines.filter(f"NOT ({fitting(formats)})")
        .selectExpr(
            "*",
            "split(line_text, ',') AS fields",
            f"{_case_by_format(formats, lambda fmt: f'array({texts(fmt.names)})')} AS names",
            f"{_case_by_format(formats, lambda fmt: f'array({texts(fmt.types)})')} AS types",
        )
        .selectExpr(
            "*",
            f"if(size(fields) = size(types), int(array_position({valid_flags}, false)), NULL) AS bad",
        )
        .selectExpr(
            *lines.columns,
            "size(fields) AS field_count",
            "if(bad IS NULL, 'field_count', 'bad_value') AS reason",
            "get(names, bad - 1) AS bad_column",
            "get(fields, bad - 1) AS bad_text",
        )
    )


def infer_types(lines: DataFrame, formats: Mapping[str, LineFormat]) -> DataFrame:
    """Infer the narrowest type compatible with all values, per ``source_file`` and column.

    All lines with the expected field count are scanned. Empty fields are ignored.
    """
    # Bitmask of candidate types: each field clears the bits of incompatible types.
    integer_bit, decimal_bit, timestamp_bit = 1, 2, 4
    type_mask = f"""CASE
        WHEN {matches("field", field_patterns.PLAIN_INTEGER)} THEN {integer_bit | decimal_bit}
        WHEN {matches("field", field_patterns.DECIMAL)} THEN {decimal_bit}
        WHEN {matches("field", field_patterns.TIMESTAMP)} THEN {timestamp_bit}
        ELSE 0
    END"""
    num_fields = _case_by_format(formats, lambda fmt: str(len(fmt.names)))
    column_stats = (
        lines.selectExpr("source_file", "split(line_text, ',') AS fields")
        .selectExpr(
            "source_file",
            f"posexplode(if(size(fields) = {num_fields}, fields, NULL)) AS (place, field)",
        )
        .filter("field != ''")
        .groupBy("source_file", (col("place") + 1).alias("column_no"))
        .agg(
            F.expr(f"bit_and({type_mask}) AS possible"), count("*").alias("value_count")
        )
    )
    columns_df = create_literal_df(
        lines.sparkSession,
        (
            (source_file, column_no, name)
            for source_file, fmt in formats.items()
            for column_no, name in enumerate(fmt.names, start=1)
        ),
        "source_file string, column_no int, column_name string",
    )
    return columns_df.join(
        column_stats, ["source_file", "column_no"], "left"
    ).selectExpr(
        *columns_df.columns,
        f"""CASE
            WHEN possible & {integer_bit} != 0 THEN 'bigint'
            WHEN possible & {decimal_bit} != 0 THEN 'double'
            WHEN possible & {timestamp_bit} != 0 THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type""",
        "coalesce(value_count, 0) AS value_count",
    )

"""Quoting and escaping for SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Spark substitutes ${...} in SQL text before parsing it, even inside a literal.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\044"})


def identifier(name: str) -> str:
    """Quote a column, table or database name."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return f"'{value.translate(_ESCAPES)}'"


def number(value: float) -> str:
    """Return a SQL double literal that preserves the exact value."""
    return f"double('{float(value)!r}')"


def texts(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(text, values))


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(
        f"{identifier(name)} {sql_type}" for name, sql_type in column_types.items()
    )

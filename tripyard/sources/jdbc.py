"""Read and write relational database tables over JDBC.

JDBC converts timestamps using the JVM's time zone and legacy calendar, which shifts some values.
To avoid this, timestamps are read and written as strings, and the database converts them.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripyard.functions.quoting import identifier
from tripyard.session import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.tripyard.jdbc.url"
CONNECTIONS_SETTING = "spark.tripyard.jdbc.connections"
# Derby ships with Spark and runs inside the JVM that opens it, so it only works in local mode.
EMBEDDED_URL = "jdbc:derby:memory:tripyard;create=true"
BATCH_SIZE = 100_000
CONNECTIONS = 4
_MAX_ATTEMPTS = 3
_TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz")


class _TimestampSyntax(NamedTuple):
    """Dialect-specific SQL templates for converting between strings and timestamps."""

    from_text: str
    to_text: str


_STANDARD_SYNTAX = _TimestampSyntax(
    "CAST({0} AS TIMESTAMP)", "CAST({0} AS VARCHAR(30))"
)
# Derby's casts also use the JVM's calendar, but its date and time functions do not.
_DERBY_SYNTAX = _TimestampSyntax(
    "TIMESTAMP(CAST({0} AS VARCHAR(30)))",
    "SUBSTR(CHAR(10000 + YEAR({0})), 2, 4) || '-' || TRIM(CHAR(MONTH({0}))) || '-' "
    "|| TRIM(CHAR(DAY({0}))) || ' ' || TRIM(CHAR(HOUR({0}))) || ':' || TRIM(CHAR(MINUTE({0}))) "
    "|| SUBSTR(CAST({0} AS VARCHAR(30)), 17)",
)


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds ``user``, ``password`` and other connection settings.

    ``connections`` is the maximum number of tasks that may connect concurrently.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """The database named in ``spark.tripyard.jdbc.url``, or else an embedded one."""
        url = spark.conf.get(URL_SETTING, None)
        if url is None and not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        connections = spark.conf.get(CONNECTIONS_SETTING, str(CONNECTIONS))
        return cls(url or EMBEDDED_URL, connections=int(connections))

    def create_empty(self, table: str, df: DataFrame) -> None:
        """Create or replace ``table`` as an empty table with the schema of ``df``."""
        df.limit(0).write.jdbc(self.url, table, "overwrite", dict(self.properties))

    def append(
        self, table: str, df: DataFrame, row_count: int, batch_size: int = BATCH_SIZE
    ) -> None:
        """Atomically append ``df``, which must contain exactly ``row_count`` rows.

        Rows are written in batches to a per-run staging table, then copied in a single INSERT. If
        an executor is lost just after a task commits, the retried task writes duplicates, so the
        staging table is counted first and reloaded on a row count mismatch.
        """
        spark = df.sparkSession
        staging_table = f"tripyard_{uuid.uuid4().hex}"
        timestamp_cols = _timestamp_columns(df)
        staging_df = df.withColumns(
            {name: col(identifier(name)).cast("string") for name in timestamp_cols}
        )
        self.create_empty(staging_table, staging_df)
        try:
            for _ in range(_MAX_ATTEMPTS):
                self._send(staging_table, staging_df, batch_size)
                if (
                    staged_count := self._value(
                        spark, f"SELECT COUNT(*) n FROM {staging_table}"
                    )
                ) == row_count:
                    column_list, select_list = _column_list_sql(
                        df, "{0}"
                    ), _column_list_sql(df, self._syntax.from_text)
                    insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}"
                    return self._execute(spark, insert_sql)
                log.warning(
                    "%d rows arrived for %s instead of %d",
                    staged_count,
                    table,
                    row_count,
                )
                self.create_empty(staging_table, staging_df)
            raise RuntimeError(
                f"the rows for {table} did not arrive in {_MAX_ATTEMPTS} attempts"
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def replace(
        self, table: str, df: DataFrame, row_count: int, batch_size: int = BATCH_SIZE
    ) -> None:
        """Overwrite a table with ``df``, which must contain exactly ``row_count`` rows."""
        self.create_empty(table, df)
        self.append(table, df, row_count, batch_size)

    def read(
        self, spark: SparkSession, table: str, split_on: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel if ``split_on`` names a timestamp or integer partition column.

        Rows with equal values are read over one connection, so choose a high-cardinality column.
        """
        table_df = self._ask(spark, f"SELECT * FROM {table}")
        select_list = _column_list_sql(table_df, self._syntax.to_text)
        column_list = _column_list_sql(table_df, "{0}")
        split_key = f'"{split_on}"' if split_on else "0"
        subquery = f"(SELECT {select_list}, {split_key} FROM {table}) AS as_text ({column_list}, split_key)"
        is_timestamp = split_on in _timestamp_columns(table_df)
        predicates = (
            self._even_shares(spark, table, split_key, is_timestamp)
            if split_on
            else None
        )
        properties = {"fetchsize": str(BATCH_SIZE), **self.properties}
        df = spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=properties
        )
        timestamp_casts = {
            name: col(identifier(name)).cast("timestamp_ntz")
            for name in _timestamp_columns(table_df)
        }
        return df.withColumns(timestamp_casts).drop("split_key")

    @property
    def _syntax(self) -> _TimestampSyntax:
        return _DERBY_SYNTAX if self.url.startswith("jdbc:derby:") else _STANDARD_SYNTAX

    def _even_shares(
        self, spark: SparkSession, table: str, column: str, is_timestamp: bool
    ) -> list[str] | None:
        """Build range predicates that give each connection roughly the same number of rows.

        Spark uses equal-width ranges, so one outlier timestamp would leave most partitions empty.
        """
        count = self._value(spark, f"SELECT COUNT({column}) n FROM {table}")
        select_expr = self._syntax.to_text.format(column) if is_timestamp else column
        sorted_query = f"SELECT {select_expr} v FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        offsets = sorted(
            {count * n // self.connections for n in range(self.connections)} - {0}
        )
        bound_queries = (
            f"{sorted_query} OFFSET {offset} ROWS FETCH NEXT ROW ONLY"
            for offset in offsets
        )
        bounds = [self._value(spark, query) for query in bound_queries]
        if not bounds:
            return None
        if is_timestamp:
            bounds = [
                self._syntax.from_text.format(f"'{_zero_pad_timestamp(bound)}'")
                for bound in bounds
            ]
        inner_predicates = [
            f"split_key >= {low} AND split_key < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"split_key < {bounds[0]} OR split_key IS NULL",
            *inner_predicates,
            f"split_key >= {bounds[-1]}",
        ]

    def _send(self, table: str, df: DataFrame, batch_size: int) -> None:
        writer = df.repartition(self.connections).write.option("batchsize", batch_size)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def _ask(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return spark.read.load(
            format="jdbc", url=self.url, query=query, **self.properties
        )

    def _value(self, spark: SparkSession, query: str) -> object:
        return self._ask(spark, query).collect()[0][0]

    def _execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a SQL statement. Spark must have already loaded the database's JDBC driver."""
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)


def _timestamp_columns(df: DataFrame) -> list[str]:
    return [name for name, sql_type in df.dtypes if sql_type in _TIMESTAMP_TYPES]


def _column_list_sql(df: DataFrame, timestamp_template: str) -> str:
    """Build a quoted SQL column list, applying ``timestamp_template`` to timestamp columns."""
    timestamp_cols = _timestamp_columns(df)
    return ", ".join(
        (timestamp_template if c in timestamp_cols else "{0}").format(f'"{c}"')
        for c in df.columns
    )


def _zero_pad_timestamp(timestamp: str) -> str:
    return re.sub(r"(?<=[- :])(\d)\b", r"0\1", timestamp)

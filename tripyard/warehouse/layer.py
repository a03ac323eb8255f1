"""A warehouse layer: a catalog database whose tables are stored as Parquet directories."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tripyard.functions.quoting import identifier, to_schema_ddl, text
from tripyard.storage import Storage, new_work_folder

# Table property that prevents full scans by requiring a date range on reads.
REQUIRES_RANGE_PROPERTY = "tripyard.requires_range"


class DateRangeRequiredError(ValueError):
    """Raised when a table that disallows full scans is read without a date range."""


class Layer:
    """The database ``name``, with its tables stored under ``folder``. Created if it does not exist.

    Append-only tables are stored in ``folder/<table>``, and a session with a new catalog can access
    them by registering them again. Replacing a table writes a new version to ``<table>.versions``,
    which is committed once its numbered manifest is written. Any session can then read it by name.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self._storage = storage = Storage(spark)
        self.folder = storage.qualified(folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {text(self.folder)}"
        )
        db_location = unquote(spark.catalog.getDatabase(name).locationUri)
        if storage.qualified(db_location) != self.folder:
            raise ValueError(
                f"the database {name} is kept in {db_location}, not in {folder}"
            )

    @classmethod
    def private(cls, spark: SparkSession, prefix: str) -> Layer:
        """Create an empty layer in the shared directory, isolated from other runs."""
        return cls(
            spark, f"{prefix}_{uuid.uuid4().hex}", new_work_folder(spark, prefix)
        )

    def qualified(self, table: str) -> str:
        """Return the fully qualified SQL name of a table or view in this layer."""
        return f"{identifier(self.name)}.{identifier(table)}"

    def location(self, table: str) -> str:
        """Return the current data directory of a table owned by this layer."""
        manifest = self._latest_version(table)
        return (
            f"{self._versions(table)}/{manifest['folder']}"
            if manifest
            else self._home(table)
        )

    def _home(self, table: str) -> str:
        """Return the table's base path, validating its name to prevent path traversal."""
        if not re.fullmatch(r"\w+", table):
            raise ValueError(
                f"a table name has only letters, digits and underscores: {table!r}"
            )
        return f"{self.folder}/{table}"

    def _versions(self, table: str) -> str:
        return f"{self._home(table)}.versions"

    def _latest_version(self, table: str) -> dict | None:
        manifests = self._storage.entries(self._versions(table), "*.json")
        return (
            json.loads(self._storage.first_line(manifests[-1].path))
            if manifests
            else None
        )

    def stored_at(self, table: str) -> str:
        """Return the table's location from the catalog. External tables may be stored anywhere."""
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)}"
        ).collect()
        return {name: value for name, value, _ in details}["Location"]

    def read(self, table: str) -> DataFrame:
        """Read a table or view by name, raising if it requires a date range."""
        if self.options(table).get(REQUIRES_RANGE_PROPERTY) == "true":
            raise DateRangeRequiredError(
                f"{table} can only be read with a first and a last day"
            )
        return self.spark.table(self.qualified(table))

    def options(self, table: str) -> dict[str, str]:
        """Return the properties of a table created in this session or an earlier one."""
        if not self.spark.catalog.tableExists(self.qualified(table)):
            self.declare_latest(table)
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def create_if_absent(
        self, table: str, columns: Mapping[str, str], partition_by: str | None = None
    ) -> None:
        """Create a table from column names and SQL types if it does not exist."""
        location = self.location(table)
        if not self.spark.catalog.tableExists(self.qualified(table)):
            self._storage.make_folder(location)
            self._declare(table, location, columns, partition_by, {})
        elif self._storage.qualified(self.stored_at(table)) != location:
            raise ValueError(
                f"{table} is an external table, which this layer must not write"
            )

    def declare_latest(self, table: str) -> None:
        """Register a table's latest version in the catalog, whichever session wrote it."""
        if manifest := self._latest_version(table):
            # Use a staging table: a partitioned table is empty until its partitions are recovered.
            staging = f"draft_{uuid.uuid4().hex}"
            self._declare(
                staging, f"{self._versions(table)}/{manifest.pop('folder')}", **manifest
            )
            if manifest["partition_by"]:
                self.spark.catalog.recoverPartitions(self.qualified(staging))
            self.drop(table)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(staging)} RENAME TO {self.qualified(table)}"
            )

    def _declare(
        self,
        table: str,
        location: str,
        columns: Mapping[str, str],
        partition_by: str | None,
        options: Mapping[str, str],
    ) -> None:
        # Static mode makes an overwrite replace all partitions, regardless of the session default.
        properties = {"partitionOverwriteMode": "static", **options}
        props_sql = ", ".join(
            f"{text(key)} = {text(value)}" for key, value in properties.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({to_schema_ddl(columns)})
            USING parquet OPTIONS ({props_sql}) {partition_clause}
            LOCATION {text(location)} TBLPROPERTIES ({props_sql})
            """)

    def is_view(self, name: str) -> bool:
        """Return whether ``name`` exists and is a view."""
        catalog = self.spark.catalog
        full_name = self.qualified(name)
        return (
            catalog.tableExists(full_name)
            and catalog.getTable(full_name).tableType == "VIEW"
        )

    def drop(self, name: str) -> None:
        """Drop a table or view from the catalog if it exists, without deleting its files."""
        object_type = "VIEW" if self.is_view(name) else "TABLE"
        self.spark.sql(f"DROP {object_type} IF EXISTS {self.qualified(name)}")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table, matching columns by name."""
        self._insert(table, df, overwrite=False)

    def refill(self, table: str, df: DataFrame) -> None:
        """Overwrite a table's data with ``df``, preserving the table's schema."""
        self._insert(table, df, overwrite=True)

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        columns = self.spark.table(self.qualified(table)).columns
        aligned_df = df.selectExpr(*map(identifier, columns))
        aligned_df.write.insertInto(self.qualified(table), overwrite)
        # Streaming micro-batches run in a separate session, so refresh to see their writes here.
        self.spark.catalog.refreshTable(self.qualified(table))

    def replace_table(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or replace a table with the schema and data of ``df``, and return the new table.

        The table changes only after all rows are written, and earlier versions are retained for
        active readers. ``options`` are passed to the Parquet writer and stored as table properties.
        """
        manifest = {
            "folder": uuid.uuid4().hex,
            "columns": dict(df.dtypes),
            "partition_by": partition_by,
            "options": dict(options or {}),
        }
        versions_dir = self._versions(table)
        writer = df.write.options(**manifest["options"])
        writer.parquet(f"{versions_dir}/{manifest['folder']}", partitionBy=partition_by)
        versions = (
            int(entry.name[:-5])
            for entry in self._storage.entries(versions_dir, "*.json")
        )
        manifest_path = f"{versions_dir}/{max(versions, default=0) + 1:09d}.json"
        self._storage.write_line(manifest_path, json.dumps(manifest))
        self.declare_latest(table)
        return self.spark.table(self.qualified(table))

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view, and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.read(view)

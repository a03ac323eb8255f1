"""An insert-only trip table that deduplicates trips across deliveries."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, count_if, expr, lit

from tripyard.functions.dates import month_label
from tripyard.functions.keys import fingerprint, key_columns_as_strings
from tripyard.functions.quoting import text, texts
from tripyard.operators.balance import group_sizes, repartition_by_group_size
from tripyard.operators.frames import size_in_bytes
from tripyard.operators.merge import rows_to_insert, except_all_balanced
from tripyard.services import Service
from tripyard.storage import Storage, recover_interrupted_appends, temporary_folder
from tripyard.warehouse.layer import Layer
from tripyard.warehouse.lease import Lease, sole_writer

KEY = "unique_row_id"
DELIVERY = "delivery"
TRIP_MONTH = "trip_month"
# Maximum number of batch keys to broadcast (about 16 MB).
MAX_STRAY_ROWS = 500_000
# Existing data up to this size does not justify an extra pass over the batch to find duplicates.
FEW_STORED_BYTES = 1024 * 1024


class InsertOnlyTable:
    """Trip table keyed on a hash of vendor, timestamps, zones, fare and distance.

    Rows arrive in *deliveries*: named, immutable sets of rows. A row is inserted unless its key
    appeared in an earlier delivery, so duplicates within a delivery are preserved. Rows are
    never updated or deleted. The table is created if it does not exist.
    """

    def __init__(
        self, layer: Layer, name: str, service: Service, columns: Mapping[str, str]
    ) -> None:
        self.layer = layer
        self.name = name
        self.service = service
        self.columns = {KEY: "string", **columns}
        self.stored_columns = {**self.columns, DELIVERY: "string", TRIP_MONTH: "string"}
        layer.create_if_absent(name, self.stored_columns, partition_by=TRIP_MONTH)
        self._register_months()

    def rows(self) -> DataFrame:
        """Return the stored trips with their hash key."""
        return self.layer.read(self.name).drop(DELIVERY, TRIP_MONTH)

    def keyed(self, trips: DataFrame) -> DataFrame:
        """Add the hash key and partition columns to trips.

        The partition is the month of the first non-null timestamp in the hash input. Equal keys
        therefore share a partition, and a merge reads only the months present in its batch.
        """
        key = fingerprint(*key_columns_as_strings(self.service, self.columns))
        month = month_label(f"coalesce({self.service.pickup}, {self.service.dropoff})")
        return trips.selectExpr(
            f"{key} AS {KEY}", "*", f"coalesce({month}, 'undated') AS {TRIP_MONTH}"
        )

    @contextmanager
    def sole_writer(self) -> Iterator[Lease]:
        """Acquire an exclusive write lease on the table, waiting for any active writer.

        Concurrent runs could otherwise both insert the same trip.
        """
        with sole_writer(
            self.layer.spark, f"{self.layer.folder}/_leases/{self.name}"
        ) as lease:
            recover_interrupted_appends(
                self.layer.spark, self.layer.location(self.name)
            )
            yield lease

    def merge(self, trips: DataFrame, delivery: str) -> int:
        """Merge one delivery and return its inserted row count.

        To resume an interrupted run, merge the delivery again under the same name.
        """
        batch_df = self.keyed(trips.withColumn(DELIVERY, lit(delivery)))
        with self.sole_writer() as lease:
            return self.merge_keyed(batch_df, [delivery], lease).get(delivery, 0)

    def merge_keyed(
        self,
        batch_df: DataFrame,
        deliveries: Sequence[str],
        lease: Lease,
        months: Mapping[str, int] | None = None,
    ) -> dict[str, int]:
        """Merge several deliveries in one job, as if applied sequentially in the given order.

        ``batch_df`` comes from :meth:`keyed` and has a ``delivery`` column; ``lease`` comes from
        :meth:`sole_writer`. If the batch's per-month row counts are known, pass them as ``months``
        to avoid an extra scan. Returns the inserted row count for each delivery.
        """
        if months is None:
            months = group_sizes(batch_df, TRIP_MONTH)
        if not months:
            return {}
        in_batch_months = expr(f"{TRIP_MONTH} IN ({texts(months)})")
        in_batch_deliveries = expr(f"{DELIVERY} IN ({texts(deliveries)})")
        delivery_order = expr(
            f"int(array_position(array({texts(deliveries)}), {DELIVERY}))"
        )

        existing_months = self._register_months()
        shared_months = {
            month: count for month, count in months.items() if month in existing_months
        }
        is_retry = self._mark_begun(deliveries)
        existing_df = self.layer.read(self.name).filter(in_batch_months)
        with temporary_folder(self.layer.spark, "merge") as temp_dir:
            insert_df = batch_df
            if shared_months:
                prefiltered_df = _prefilter_existing_rows(
                    existing_df.filter(~in_batch_deliveries), batch_df, shared_months
                )
                dedup_filter = (
                    _dedup_candidate_filter(existing_df, months, shared_months)
                    if len(deliveries) == 1
                    else None
                )
                insert_df = rows_to_insert(
                    batch_df,
                    prefiltered_df,
                    KEY,
                    delivery_order,
                    temp_dir,
                    dedup_filter,
                )
            elif len(deliveries) > 1:
                insert_df = rows_to_insert(
                    batch_df, existing_df, KEY, delivery_order, temp_dir
                )
            if is_retry:
                # Appends are not atomic: an earlier attempt may have written any subset of these
                # rows, even just some copies of a duplicate row. Write only the missing ones.
                insert_df = except_all_balanced(
                    insert_df, existing_df.filter(in_batch_deliveries)
                )
            observation = Observation()
            count_exprs = (
                count_if(col(DELIVERY) == name).alias(name) for name in deliveries
            )
            lease.check()
            self.append(
                repartition_by_group_size(insert_df, TRIP_MONTH, months).observe(
                    observation, *count_exprs
                )
            )

        if not is_retry:
            return observation.get
        written_df = self.layer.read(self.name).filter(
            in_batch_months & in_batch_deliveries
        )
        return dict(written_df.groupBy(DELIVERY).count().collect())

    def append(self, rows: DataFrame) -> None:
        """Append the rows that a merge selected for insertion."""
        self.layer.append(self.name, rows)

    def _mark_begun(self, deliveries: Sequence[str]) -> bool:
        """Write a start marker for each delivery and return whether any already had one."""
        storage = Storage(self.layer.spark)
        marker_dir = f"{self.layer.folder}/_begun/{self.name}"
        markers = [
            f"{marker_dir}/{hashlib.sha256(name.encode()).hexdigest()}"
            for name in deliveries
        ]
        already_started = any(map(storage.exists, markers))
        for marker in markers:
            storage.touch(marker)
        return already_started

    def _register_months(self) -> set[str]:
        """Register every month partition in storage with the catalog and return those months.

        A new catalog has no partitions, and an interrupted run may not have registered its own.
        """
        spark = self.layer.spark
        table = self.layer.qualified(self.name)
        months = set(
            Storage(spark).partitions(self.layer.location(self.name), TRIP_MONTH)
        )
        if months:
            partitions = " ".join(
                f"PARTITION ({TRIP_MONTH} = {text(month)})" for month in months
            )
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return months


def _prefilter_existing_rows(
    existing_df: DataFrame, batch_df: DataFrame, months: Mapping[str, int]
) -> DataFrame:
    """Drop existing rows in the batch's smallest months that have no matching key in the batch.

    A few late-arriving or misdated trips can touch many existing partitions. Broadcasting their
    keys lets those partitions be scanned without a shuffle.
    """
    in_small_month = _is_in_small_month(months)
    broadcast_keys_df = broadcast(batch_df.filter(in_small_month).select(KEY))
    matched_df = existing_df.filter(in_small_month).join(
        broadcast_keys_df, KEY, "left_semi"
    )
    return existing_df.filter(~in_small_month).unionByName(matched_df)


def _dedup_candidate_filter(
    existing_df: DataFrame, months: Mapping[str, int], shared: Mapping[str, int]
) -> Column | None:
    """Return a filter for the delivery's rows to compare with existing rows, or None for all.

    Only the ``months`` that are ``shared`` with the table can contain resent trips. If prefiltering
    leaves little besides known matches, as when a new month arrives, no rows need comparing.
    """
    if (
        size_in_bytes(existing_df.filter(~_is_in_small_month(shared)))
        <= FEW_STORED_BYTES
    ):
        return lit(False)
    return None if shared == months else col(TRIP_MONTH).isin(*shared)


def _is_in_small_month(months: Mapping[str, int]) -> Column:
    """Build a predicate for the batch's smallest months, whose keys fit the broadcast limit."""
    months_by_size = sorted(months, key=months.get)
    running_totals = zip(
        months_by_size, accumulate(map(months.get, months_by_size)), strict=True
    )
    return col(TRIP_MONTH).isin(
        [month for month, total in running_totals if total <= MAX_STRAY_ROWS]
    )

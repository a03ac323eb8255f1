"""Data quality audits for raw trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, count_distinct, lit, xxhash64

from tripyard.functions.casts import nan_as_null
from tripyard.functions.keys import fingerprint, key_columns, key_columns_as_strings
from tripyard.functions.payments import ACCEPTED_PAYMENT_TYPES
from tripyard.models.core import HAS_KNOWN_BOROUGH
from tripyard.models.staging import trip_key
from tripyard.operators.checks import Relationship
from tripyard.operators.dedup import first_per_key
from tripyard.operators.frames import union_all
from tripyard.operators.joins import lookup_join
from tripyard.services import GREEN, Service
from tripyard.storage import materialize, temporary_folder, new_work_folder


def find_duplicate_trip_keys(
    trips_by_service: Mapping[Service, DataFrame],
) -> DataFrame:
    """Find duplicate (vendor, pickup time) keys, within a service or across both."""
    keys = union_all(
        trips.selectExpr(
            "vendorid",
            f"{service.pickup} AS pickup_datetime",
            f"{service == GREEN} AS is_green",
        ).dropna()
        for service, trips in trips_by_service.items()
    )
    return (
        keys.groupBy("vendorid", "pickup_datetime")
        .agg(
            F.expr("count_if(is_green) AS green_rows"),
            F.expr("count_if(NOT is_green) AS yellow_rows"),
        )
        .filter("green_rows + yellow_rows > 1")
        .selectExpr("*", "green_rows > 0 AND yellow_rows > 0 AS across_services")
    )


def compare_pickups_to_file_month(trips: DataFrame, service: Service) -> DataFrame:
    """Count each monthly file's pickups that fall within, before or after its month."""
    offset = f"datediff(trunc(CAST({service.pickup} AS date), 'month'), trunc(file_month, 'month'))"
    return (
        trips.selectExpr(
            "file_month", f"{service.pickup} AS pickup", f"{offset} AS days_off"
        )
        .groupBy(lit(service.name).alias("service"), "file_month")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(days_off = 0) AS in_month"),
            F.expr("count_if(days_off < 0) AS before_month"),
            F.expr("count_if(days_off > 0) AS after_month"),
            F.expr("count_if(pickup IS NULL) AS no_time"),
            F.expr("min(pickup) AS first_pickup"),
            F.expr("max(pickup) AS last_pickup"),
        )
    )


def shared_fingerprints(trips: DataFrame, service: Service) -> DataFrame:
    """Find fingerprint collisions between distinct trips, which a merge would treat as duplicates.

    The first pass shuffles only two hashes per trip: one of the concatenated key values and one of
    the separate values. This finds the few concatenated keys that match but have different field
    boundaries. Only rows with those keys are then counted.
    """
    key_exprs = key_columns_as_strings(service, dict(trips.dtypes))
    aliases = [f"text_{i}" for i in range(len(key_exprs))]
    hashed = trips.selectExpr(
        "file_month",
        *(f"{expr} AS {name}" for name, expr in zip(aliases, key_exprs, strict=True)),
    ).withColumns({"joined": xxhash64(concat(*aliases)), "apart": xxhash64(*aliases)})
    candidates = (
        hashed.groupBy("joined")
        .agg((F.min("apart") < F.max("apart")).alias("is_ambiguous"))
        .filter("is_ambiguous")
    )
    with temporary_folder(trips.sparkSession, "ambiguous") as scratch_dir:
        collisions = (
            lookup_join(
                hashed,
                materialize(candidates, scratch_dir),
                {"joined": "joined"},
                how="left_semi",
            )
            .groupBy(F.expr(fingerprint(*aliases)).alias("unique_row_id"))
            .agg(
                count_distinct(*aliases).alias("different_trips"),
                count("*").alias("row_count"),
                count_distinct("file_month").alias("file_months"),
            )
            .filter("different_trips > 1")
        )
        return materialize(
            collisions, new_work_folder(trips.sparkSession, "shared-fingerprints")
        )


def find_tip_corrections(trips: DataFrame, service: Service) -> DataFrame:
    """Find trips where a later file has a tip amount not recorded for them in their first file.

    An insert-only merge keeps the first file's rows, so it never applies these corrections. A
    missing tip (null or NaN) is treated as a value of its own.
    """
    key_cols = key_columns(service)
    tip_versions = trips.groupBy(
        *key_cols, F.expr(f"{nan_as_null('tip_amount')} AS tip")
    ).agg(
        count("*").alias("copies"),
        F.min("file_month").alias("first_sent"),
        F.max("file_month").alias("last_sent"),
    )
    metrics = {
        "row_count": "sum(copies)",
        "first_file_month": "min(first_sent)",
        "last_file_month": "max(last_sent)",
        "lowest_tip": "min(tip)",
        "highest_tip": "max(tip)",
    }
    agg_exprs = (F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    row_id = fingerprint(*key_columns_as_strings(service, dict(trips.dtypes)))
    return (
        tip_versions.groupBy(*key_cols)
        .agg(F.max("first_sent").alias("last_new_tip"), *agg_exprs)
        .filter("first_file_month < last_new_tip")
        .selectExpr(f"{row_id} AS unique_row_id", *metrics)
    )


def reconcile_row_counts(
    trips: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Return a single row reconciling the raw trip count with the fact row count.

    Each dropped trip is counted under the first step that excludes it.
    """
    # Rows that tie on these columns have the same outcome, so no further tiebreaker columns need
    # to be read or shuffled.
    order_by = [service.dropoff, "pulocationid", "dolocationid"]
    staged = first_per_key(
        trips.filter("vendorid IS NOT NULL"), trip_key(service), order_by
    )
    for column in ("pulocationid", "dolocationid"):
        lookup = zones.selectExpr(
            "locationid", f"({HAS_KNOWN_BOROUGH}) IS TRUE AS {column}_known"
        )
        staged = lookup_join(staged, lookup, {column: "locationid"})
    outcomes = staged.selectExpr("""CASE
            WHEN pulocationid_known IS NULL OR dolocationid_known IS NULL THEN 'unlisted_zone'
            WHEN pulocationid_known AND dolocationid_known THEN 'fact'
            ELSE 'unknown_borough'
        END AS fate""")
    vendor_flags = trips.selectExpr("vendorid IS NOT NULL AS has_vendor")
    return vendor_flags.unionByName(outcomes, allowMissingColumns=True).select(
        lit(service.label).alias("service_type"),
        F.expr("count(has_vendor) AS raw_rows"),
        F.expr("count_if(NOT has_vendor) AS no_vendor"),
        F.expr("count_if(has_vendor) - count(fate) AS duplicates"),
        F.expr("count_if(fate = 'unlisted_zone') AS unlisted_zone"),
        F.expr("count_if(fate = 'unknown_borough') AS unknown_borough"),
        F.expr("count_if(fate = 'fact') AS fact_rows"),
    )


def count_failures_per_file(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count null vendor, zone and payment type check failures per ``file_month``.

    Accepts a batch or streaming DataFrame of raw trips.
    """
    flagged = Relationship("pulocationid", zones, "locationid").mark(
        trips, "bad_pickup"
    )
    flagged = Relationship("dolocationid", zones, "locationid").mark(
        flagged, "bad_dropoff"
    )
    checks = {
        "null_vendor": "vendorid IS NULL",
        "unlisted_pickup": "bad_pickup",
        "unlisted_dropoff": "bad_dropoff",
        "bad_payment": f"(payment_type IN {ACCEPTED_PAYMENT_TYPES}) IS NOT TRUE",
    }
    counts = flagged.groupBy("file_month").agg(
        count("*").alias("row_count"),
        *(
            F.expr(f"count_if({failure_sql}) AS {name}")
            for name, failure_sql in checks.items()
        ),
    )
    return counts.selectExpr(
        "*", f"if({' + '.join(checks)} = 0, 'pass', 'warn') AS status"
    )

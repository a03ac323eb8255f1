"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` unless overridden.

    The library works in any session and never changes its settings.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tripyard")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings for local mode on the local filesystem."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # By default, listing a partitioned table starts one task for every partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Run ``job`` on each item using up to ``at_once`` threads; return results in input order.

    Each run inherits the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]

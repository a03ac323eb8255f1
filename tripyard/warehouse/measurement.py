"""Run benchmark queries against each table layout and report Spark's scan metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import product

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tripyard.operators.frames import create_literal_df
from tripyard.session import run_concurrently
from tripyard.warehouse.comparison import LAYOUTS, LayoutSet, BenchmarkQuery
from tripyard.warehouse.layer import Layer

_SCAN_COSTS_SCHEMA = (
    "layout string, question string, answer bigint, files_opened bigint, rows_read bigint, "
    "bytes_read bigint"
)


def measure_scan_costs(
    tables: LayoutSet, queries: Sequence[BenchmarkQuery]
) -> DataFrame:
    """Return the result and the files, rows and bytes scanned for each layout and query.

    The byte count covers everything that tasks read from storage, including file footers.
    """
    # Disable vectored I/O in this session, as Spark does not count bytes read asynchronously.
    spark = tables.layer.spark.newSession()
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    benchmark_tables = LayoutSet(
        Layer(spark, tables.layer.name, tables.layer.folder), tables.service
    )

    def measure(case: tuple[str, BenchmarkQuery]) -> tuple:
        layout, query = case
        trips_df = benchmark_tables.trips(layout, query).filter(
            query.filter(tables.service)
        )
        return (
            layout,
            query.name,
            *_run(trips_df.selectExpr(query.count(tables.service))),
        )

    costs = run_concurrently(
        spark, measure, product(LAYOUTS, queries), at_once=len(LAYOUTS)
    )
    return create_literal_df(tables.layer.spark, costs, _SCAN_COSTS_SCHEMA)


def _run(count_df: DataFrame) -> tuple[int, int, int, int]:
    """Run a count and return its value and the files, rows and bytes read by this thread's jobs."""
    sc = count_df.sparkSession.sparkContext
    job_group = f"scan-{uuid.uuid4().hex}"
    sc.setJobGroup(job_group, "measure a scan")
    ((result,),) = count_df.collect()
    files_opened = sum(
        _iter_scan_file_counts(count_df._jdf.queryExecution().executedPlan())
    )

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_infos = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    # Spark may immediately evict a skipped stage from the status store.
    stages = [
        store.lastStageAttempt(s.stageId)
        for s in stage_infos
        if s and s.numCompletedTasks
    ]
    rows_read = sum(s.inputRecords() for s in stages)
    bytes_read = sum(s.inputBytes() for s in stages)
    return result, files_opened, rows_read, bytes_read


def _iter_scan_file_counts(plan: JavaObject) -> Iterator[int]:
    """Yield each scan's file count in an executed plan, recursing into AQE's leaf-like nodes."""
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "AdaptiveSparkPlan":
            yield from _iter_scan_file_counts(leaf.executedPlan())
        elif leaf.nodeName().endswith("QueryStage"):
            yield from _iter_scan_file_counts(leaf.plan())
        elif leaf.metrics().contains("numFiles"):
            yield leaf.metrics().apply("numFiles").value()

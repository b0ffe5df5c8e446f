"""SparkSession setup for the CLI and tests, and a helper for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect query results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The rows are narrow and compress well, so even a small partition is worth a task of its own.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A refresh or a stream runs hundreds of stages, many of them similar. Reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Listing a few years of monthly partitions is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("recohort").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks in parallel threads so their Spark jobs can use otherwise idle cores."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(task)) for task in tasks
        ]
        return [future.result() for future in futures]

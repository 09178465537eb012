"""Helpers for creating Spark sessions and running independent Spark actions concurrently."""

import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

T = TypeVar("T")

PAGE_SCAN_SETTINGS = {
    # Rows per scan batch. Spark's default of 4,096 would hold 400 MB of match reports in every task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # A Python worker needs several times the batch size in memory to parse it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

DEFAULT_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Codegen for all 46 player_stat columns can exceed the JIT's method size limit, so fall back to smaller methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# Pages and facts expand about 25x in memory, so Spark's default of 128 MB would mean gigabytes per task.
MAX_TASK_BYTES = 16 << 20
MAX_OPEN_FILES = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, leaving the original unchanged for other threads that may be using it."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Static configs cannot be set per session. They belong to the application, which both sessions share.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def create_memory_bounded_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Call :func:`clone_session` with limits for data that is far larger in memory than on disk.

    Scan partitions are capped at ``MAX_TASK_BYTES``, and partitioned writes keep one file open per partition instead of
    sorting rows. Broadcast joins are chosen only from runtime shuffle statistics, never from estimates based on
    compressed file size.
    """

    def get_capped_size(key: str) -> str:
        number, unit = re.match(
            r"(\d+)([kmgtp]?)", spark.conf.get(key).strip().lower()
        ).groups()
        return str(min(int(number) << 10 * "bkmgtp".index(unit), MAX_TASK_BYTES))

    broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_broadcast_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    memory_settings = {
        **{key: get_capped_size(key) for key in size_keys},
        broadcast_key: "-1",
        aqe_broadcast_key: spark.conf.get(aqe_broadcast_key, None)
        or spark.conf.get(broadcast_key),
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
        # Every open file buffers a row group, and scans cannot split a row group.
        "parquet.block.size": str(MAX_TASK_BYTES // 2),
    }
    return clone_session(spark, {**memory_settings, **(settings or {})})


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in order.

    This keeps one action's straggler tasks from leaving the cluster idle. The actions inherit the caller's
    job group and tags, so cancelling the caller cancels them. All actions finish before any failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]

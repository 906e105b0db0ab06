"""Spark session defaults, library settings and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class Setting(NamedTuple):
    """An integer setting that can be overridden in the Spark configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Inputs up to this file size fit in one task, so they may be broadcast and skip skew detection.
SMALL_INPUT_BYTES = Setting("spark.innstar.smallInputBytes", 10 * 1024 * 1024)
# Maximum in-memory size of a broadcast lookup table or week-indexed history table.
BROADCAST_INDEX_BYTES = Setting("spark.innstar.broadcastIndexBytes", 32 * 1024 * 1024)
# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS = Setting("spark.innstar.minSliceRows", 50_000)
# Maximum size, in 64-bit words, of the Bloom filter that prunes a stored table to a batch's keys.
KEY_FILTER_WORDS = Setting("spark.innstar.keyFilterWords", 1024 * 1024)
# A table's staged batches are coalesced into a few files while they stay below this row count.
SMALL_BATCH_ROWS = Setting("spark.innstar.smallBatchRows", 1_000_000)
# A keyed table is compacted into a new snapshot once it accumulates this many change batches.
MAX_CHANGE_BATCHES = Setting("spark.innstar.maxChangeBatches", 16)
# Maximum number of independent Spark jobs submitted concurrently.
PARALLEL_JOBS = Setting("spark.innstar.parallelJobs", 8)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting each batch just to partition it into accepted and quarantined rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and marts reuse far more generated code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("innstar")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently so straggler tasks do not leave the cluster idle.

    If any jobs fail, the first error is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(PARALLEL_JOBS.of(spark)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]

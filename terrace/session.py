"""Spark session configuration, the shared scratch directory, and caching and checkpoint helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS = 4
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCANNED_BYTES_PER_PARTITION = 10 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply defaults for settings the user has not set.

    Stored timestamps, dates and parts of day are all defined in UTC, so every job calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = {
        # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Optimize skewed joins even when that requires an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Otherwise a cached aggregate keeps every shuffle partition, and is written as tiny files.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # A deduplication task holds its split's distinct rows in memory, at about twenty times
        # their Parquet size.
        "spark.sql.files.maxPartitionBytes": "16m",
        # Also limit memory after a shuffle, where a task may aggregate, sort and rank the same rows.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        # Casting strings and writing a file per day cost far more than the input size suggests, so
        # spread even small batches across cores. A full split holds up to 256 small files.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # Long strings would otherwise reach Python workers in Arrow batches many times this size.
        "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
        # List paths in one wave of tasks instead of one task per path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    name: str = "terrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master, memory and credentials come from spark-submit."""
    builder = SparkSession.builder.appName(name).config(map=dict(settings or {}))
    return configure(builder.getOrCreate())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's input files, skipping sources of unknown size."""
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    jvm_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(jvm_leaves.apply, range(jvm_leaves.size()))
    scans = (leaf for leaf in leaves if leaf.nodeName() == "LogicalRelation")
    sizes = (scan.relation().sizeInBytes() for scan in scans)
    return sum(size for size in sizes if size < unknown_size)


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count from the input size, or use the shuffle partition count if unknown."""
    spark = rows.sparkSession
    if input_bytes := estimate_input_bytes(rows):
        return max(input_bytes // bytes_per_task, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Raise the session's initial shuffle partition count if needed, and return `rows` unchanged.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation.
    """
    conf = rows.sparkSession.conf
    num_partitions = estimate_input_bytes(rows) // SCANNED_BYTES_PER_PARTITION
    if num_partitions > int(
        conf.get(INITIAL_PARTITIONS_KEY, None)
        or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(INITIAL_PARTITIONS_KEY, num_partitions)
    return rows


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="terrace-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/terrace-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame in the shared directory, so it survives executor loss.

    Writing Parquet lets Spark plan later joins using the actual size. `checkpoint` would
    propagate the size estimate, which grows without bound across iterative joins.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a block. If already cached, it stays cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable]
) -> dict[str, Future]:
    """Run independent jobs concurrently and wait for all; each future holds a result or error."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }


def gather_results(spark: SparkSession, jobs: Mapping[str, Callable]) -> dict[str, Any]:
    """Run independent jobs concurrently; return results or raise the first error in job order."""
    return {
        name: future.result() for name, future in run_concurrently(spark, jobs).items()
    }

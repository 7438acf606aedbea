"""Spark session setup, default configuration and concurrent job execution."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

RUNTIME_DEFAULTS = {
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, so keep generated methods below it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicate keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Use JVM case mappings, since loading ICU tables takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Limit memory use: long strings are copied several times, off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

SINGLE_MACHINE_DEFAULTS = {
    # On a local disk, listing partitions sequentially is cheaper than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Task startup is cheap in local mode, so even small shuffles benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to a session without overriding explicit settings."""
    defaults = RUNTIME_DEFAULTS | (
        SINGLE_MACHINE_DEFAULTS if is_single_machine(spark) else {}
    )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the spark-submit setting."""
    builder = (
        SparkSession.builder.appName("kerbline")
        .config("spark.ui.enabled", "false")
        # Recording a Python call site for every column expression makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A refresh generates more classes than the default limit of 100, and streams reuse them.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run `job` concurrently on independent items to improve cluster utilization."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item so that each thread gets its own copy of the job group properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]

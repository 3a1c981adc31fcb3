"""Spark session setup, job configuration, and parallel execution of independent steps."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

JOB_SETTINGS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The driver lists a year of monthly partitions and a few weeks of daily ones faster than a listing job can start.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}

# Target compressed input per shuffle partition (about 1 GB of memory to sort), and the maximum useful partition count.
BYTES_PER_PARTITION = 128 << 20
MAX_PARTITIONS = 50_000

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("airtally")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Each run compiles several hundred generated classes, which the next run or batch reuses.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Capturing a call site for every column expression nearly doubles the calls needed to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return apply_job_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> SparkSession:
    """Apply ``settings`` to the session without overriding values that are already set."""
    _apply_missing_settings(spark, settings)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. A stream started in the block keeps them until it stops."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def tune_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Scale the shuffle partition count to the scan size, unless it was set explicitly, and return ``df`` unchanged.

    The count only increases. Adaptive query execution coalesces the partitions of smaller shuffles.
    """
    spark = df.sparkSession
    if spark.conf.get(_PARTITIONS, None) is None:
        num_partitions = min(
            estimate_size_bytes(df) // BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        if num_partitions > shuffle_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS, num_partitions)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_PARTITIONS))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle.

    Wait for all steps to finish, then return their results in order or raise the first failure.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

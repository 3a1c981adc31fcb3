"""Outlier detection and imputation for session data usage, per session bucket."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    log,
    regr_slope,
    stddev_pop,
    when,
)

from airtally.folders import materialize
from airtally.functions.records import prevent_pushdown
from airtally.models.metrics import BUCKETS, session_bucket
from airtally.models.staging import cleaned_columns, get_latest_versions
from airtally.periods import Period
from airtally.sources.feeds import SESSIONS

# A standard deviation below this is floating-point noise, so the bucket's rates are treated as equal.
SPREAD_EPSILON = 1e-9


def _get_sessions_with_duration(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with a positive duration and add ``session_bucket``."""
    duration = col("session_duration_sec")
    return (
        sessions.withColumn("session_duration_sec", prevent_pushdown(duration))
        .filter(duration > 0)
        .withColumn("session_bucket", session_bucket())
    )


def find_rate_outliers(
    sessions: DataFrame, z_threshold: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Find sessions whose data rate (MB/s) is an outlier for their bucket, with the iteration that removed each.

    Uses iterative sigma clipping so that extreme outliers cannot mask milder ones: each iteration removes log rates more
    than ``z_threshold`` standard deviations from the mean of the remaining rows. A bucket's inliers always form a
    contiguous range, so an iteration is one aggregation over two materialized columns and only the bounds carry over.
    """
    rates = materialize(
        _get_sessions_with_duration(sessions.filter(col("data_used_mb") > 0)).select(
            "session_id",
            "customer_id",
            "session_bucket",
            (col("data_used_mb").cast("double") / col("session_duration_sec")).alias(
                "mb_per_sec"
            ),
        )
    )
    log_rate = col("log_rate")
    bucket = col("session_bucket")
    with_log_rate = rates.withColumn("log_rate", prevent_pushdown(log("mb_per_sec")))
    bucket_bounds = dict.fromkeys(BUCKETS, (-math.inf, math.inf))

    def is_within_bounds() -> Column:
        return coalesce(
            *(
                when(bucket == name, log_rate.between(*bounds))
                for name, bounds in bucket_bounds.items()
            )
        )

    removal_exprs, inlier_count = [], None
    for iteration in range(1, max_iterations + 1):
        stats = (
            with_log_rate.filter(is_within_bounds())
            .groupBy(bucket)
            .agg(
                count("*").alias("rows"),
                avg(log_rate).alias("mean"),
                stddev_pop(log_rate).alias("spread"),
            )
            .take(len(BUCKETS))
        )
        prev_count = inlier_count
        inlier_count = sum(row.rows for row in stats)
        if inlier_count == prev_count:
            break
        for name, _, mean, stddev in stats:
            if stddev >= SPREAD_EPSILON:
                low, high = bucket_bounds[name]
                bucket_bounds[name] = max(low, mean - z_threshold * stddev), min(
                    high, mean + z_threshold * stddev
                )
        removal_exprs.append(when(~is_within_bounds(), iteration))
    return with_log_rate.select(
        *rates.columns, coalesce(*removal_exprs).alias("removed_in_round")
    ).dropna()


def estimate_missing_usage(raw_sessions: DataFrame, period: Period) -> DataFrame:
    """Impute missing usage (MB) for sessions with a positive duration, using a per-bucket linear regression on duration.

    Falls back to the bucket's mean usage if its durations are all equal, and returns null if it has no training data.
    """
    reported_mb = col("reported_mb")
    duration = col("session_duration_sec")
    sessions = _get_sessions_with_duration(
        get_latest_versions(raw_sessions, SESSIONS, period).select(
            *cleaned_columns(SESSIONS),
            col("data_used_mb").cast("double").alias("reported_mb")
        )
    )
    slope = when(
        F.min(duration) < F.max(duration), regr_slope(reported_mb, duration)
    ).otherwise(0.0)
    bucket_models = (
        sessions.filter(reported_mb >= 0)
        .groupBy("session_bucket")
        .agg(
            slope.alias("slope"),
            avg(reported_mb).alias("mean_mb"),
            avg(duration).alias("mean_sec"),
        )
    )
    predicted_mb = col("mean_mb") + col("slope") * (duration - col("mean_sec"))
    estimate = when(predicted_mb < 0, 0.0).otherwise(predicted_mb)
    return (
        sessions.filter(reported_mb.isNull())
        .join(broadcast(bucket_models), "session_bucket", "left")
        .select(
            "session_id",
            "customer_id",
            "session_bucket",
            duration,
            estimate.alias("estimated_mb"),
        )
    )

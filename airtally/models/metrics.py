"""Revenue and usage metrics per customer, computed from staged billing and sessions.

Every metric is built from sums and counts. Spark partially aggregates these within each task, so skewed customers add
no extra cost, and monthly results roll up exactly to lifetime totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from airtally.functions.numbers import (
    AMOUNT_TYPE,
    HIGH_PRECISION_TYPE,
    safe_divide,
    total,
    zero_if_null,
)
from airtally.functions.times import utc_date, utc_month

# Session duration buckets, and the inclusive lower bounds in seconds for "medium" and "long".
BUCKETS = ("short", "medium", "long")
BUCKET_BOUNDS = (60, 300)
BUCKET_COUNT_COLUMNS = tuple(f"{bucket}_sessions" for bucket in BUCKETS)


def monthly_revenue(billing: DataFrame) -> DataFrame:
    """Compute revenue and transaction count per customer and UTC month, omitting months without transactions."""
    return billing.groupBy(
        "customer_id", utc_month("transaction_ts").alias("revenue_month")
    ).agg(
        total("amount").alias("total_revenue"), count("*").alias("total_transactions")
    )


def compute_revenue_totals(billing: DataFrame) -> DataFrame:
    """Compute lifetime revenue and transaction count per billed customer."""
    return billing.groupBy("customer_id").agg(
        total("amount").alias("total_revenue"), count("*").alias("total_transactions")
    )


def revenue_metrics(monthly: DataFrame, ratio_type: str = AMOUNT_TYPE) -> DataFrame:
    """Roll up ``monthly_revenue`` to each customer's lifetime totals and ``arpu`` (revenue per billed month)."""
    return (
        monthly.groupBy("customer_id")
        .agg(
            total("total_revenue").alias("total_revenue"),
            F.sum("total_transactions").alias("total_transactions"),
            count("*").alias("active_revenue_months"),
        )
        .withColumn(
            "arpu", safe_divide("total_revenue", "active_revenue_months", ratio_type)
        )
    )


def compute_arpu_all_customers(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute ``arpu`` to nine decimal places for every billed id, with 0 for customers who were never billed."""
    billed = revenue_metrics(monthly, HIGH_PRECISION_TYPE)
    return billed.join(customers.select("customer_id"), "customer_id", "full").select(
        "customer_id", zero_if_null("arpu").alias("arpu")
    )


def session_bucket(bounds: tuple[int, int] = BUCKET_BOUNDS) -> Column:
    """Return a staged session's duration bucket. Sessions without a valid end time have duration 0 and are short."""
    duration = col("session_duration_sec")
    short, medium, long = BUCKETS
    return (
        when(duration < bounds[0], short)
        .when(duration < bounds[1], medium)
        .otherwise(long)
    )


def label_sessions(
    sessions: DataFrame, bounds: tuple[int, int] = BUCKET_BOUNDS
) -> DataFrame:
    """Return each staged session with its customer id, UTC date, duration and bucket."""
    return sessions.select(
        "session_id",
        "customer_id",
        utc_date("start_ts").alias("session_day"),
        "session_duration_sec",
        session_bucket(bounds).alias("session_bucket"),
    )


def sum_usage(sessions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate data usage (MB), duration (seconds) and session counts by customer and any ``extra_keys``."""
    return (
        sessions.withColumn("session_bucket", session_bucket())
        .groupBy("customer_id", *extra_keys)
        .agg(
            total("data_used_mb").alias("total_data_used_mb"),
            F.sum("session_duration_sec").alias("total_duration_sec"),
            count("*").alias("total_sessions"),
            *(
                count_if(col("session_bucket") == bucket).alias(f"{bucket}_sessions")
                for bucket in BUCKETS
            ),
        )
    )


def monthly_usage(sessions: DataFrame) -> DataFrame:
    """Compute the ``sum_usage`` totals per customer and UTC month."""
    return sum_usage(sessions, utc_month("start_ts").alias("usage_month"))


def compute_usage_metrics(sessions: DataFrame) -> DataFrame:
    """Compute lifetime usage, average session duration and session counts by bucket for each customer."""
    return _with_mean_duration(sum_usage(sessions))


def usage_metrics_from_months(monthly: DataFrame) -> DataFrame:
    """Roll up ``monthly_usage`` to the same result as ``compute_usage_metrics``, without rescanning the sessions."""
    sum_columns = ("total_duration_sec", "total_sessions", *BUCKET_COUNT_COLUMNS)
    return _with_mean_duration(
        monthly.groupBy("customer_id").agg(
            total("total_data_used_mb").alias("total_data_used_mb"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )


def _with_mean_duration(totals: DataFrame) -> DataFrame:
    mean = safe_divide(
        col("total_duration_sec").cast("decimal(20,0)"), "total_sessions"
    )
    return totals.select(
        "customer_id",
        "total_data_used_mb",
        mean.alias("avg_session_duration_sec"),
        "total_sessions",
        *BUCKET_COUNT_COLUMNS,
    )

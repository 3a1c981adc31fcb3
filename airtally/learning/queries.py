"""Model queries that read from a raw data directory, or from a store when only staged tables are needed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.learning import anomalies, churn, forecast, segments, usage
from airtally.models.inputs import (
    infer_period,
    read_customer_table,
    read_staged,
    read_staged_facts,
    read_staged_tables,
)
from airtally.periods import ALL_TIME, Period
from airtally.sources.feeds import SESSIONS, read_raw


def churn_prediction(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Predict each customer's churn probability, alongside the actual outcome in the period's last 60 days."""
    period = period or infer_period(spark, data_dir)
    cutoff = period.end - timedelta(
        days=churn.CHURN_HORIZON_BUCKETS * churn.BUCKET_DAYS
    )
    return churn.predict_churn(*read_staged_tables(spark, data_dir, period), cutoff)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    month: Period | None = None,
) -> DataFrame:
    """Return forecast and actual revenue per billed customer id for ``month`` (default: the period's last full month)."""
    period = period or infer_period(spark, data_dir)
    target_date = (
        month.first_day
        if month
        else period.end.date().replace(day=1) - timedelta(days=1)
    )
    return forecast.forecast_revenue(
        *read_staged_facts(spark, data_dir, period), target_date
    )


def customer_segments(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Assign each customer to one of five segments based on revenue and usage."""
    return segments.segment_customers(read_customer_table(spark, data_dir, period))


def unusual_account_scores(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute an anomaly score for each active customer's combination of billing and usage."""
    return anomalies.score_account_anomalies(
        read_customer_table(spark, data_dir, period)
    )


def usage_rate_outliers(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find sessions whose data rate (MB/s) is an outlier."""
    return usage.find_rate_outliers(read_staged(spark, data_dir, SESSIONS, period))


def impute_missing_usage(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Impute the missing usage values that staging fills with zero."""
    return usage.estimate_missing_usage(
        read_raw(spark, data_dir, SESSIONS.table), period
    )

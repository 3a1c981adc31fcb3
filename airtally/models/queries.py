"""Queries that compute warehouse tables directly from a directory of raw tables or a store's staged tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally.models import analytics, metrics, profiles
from airtally.models.inputs import read_customer_table, read_staged, read_staged_tables
from airtally.periods import ALL_TIME, Period
from airtally.sources.feeds import BILLING, CUSTOMERS, SESSIONS, read_raw


def user_analytics(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return one row per customer with profile, revenue, usage and session counts by bucket."""
    return read_customer_table(spark, data_dir, period)


def user_analytics_all_ids(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return analytics for every customer id found in any feed, so that revenue and usage totals are complete."""
    return analytics.build_analytics_for_all_ids(
        *read_staged_tables(spark, data_dir, period)
    )


def agg_user_revenue(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return lifetime revenue and transaction count per billed customer id."""
    return metrics.compute_revenue_totals(read_staged(spark, data_dir, BILLING, period))


def agg_monthly_revenue(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return revenue per billed customer id and calendar month."""
    return metrics.monthly_revenue(read_staged(spark, data_dir, BILLING, period)).drop(
        "total_transactions"
    )


def agg_arpu(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return average revenue per billed month for each billed customer id."""
    monthly = metrics.monthly_revenue(read_staged(spark, data_dir, BILLING, period))
    return metrics.revenue_metrics(monthly).select(
        "customer_id", "arpu", "active_revenue_months"
    )


def agg_arpu_all_customers(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return average revenue per billed month to nine decimal places, with 0 for customers who were never billed."""
    monthly = metrics.monthly_revenue(read_staged(spark, data_dir, BILLING, period))
    return metrics.compute_arpu_all_customers(
        monthly, read_staged(spark, data_dir, CUSTOMERS)
    )


def agg_user_usage(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return lifetime data usage (MB), average session duration and session count per customer id."""
    return metrics.compute_usage_metrics(
        read_staged(spark, data_dir, SESSIONS, period)
    ).drop(*metrics.BUCKET_COUNT_COLUMNS)


def session_buckets(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Label each session as short, medium or long."""
    labelled = metrics.label_sessions(read_staged(spark, data_dir, SESSIONS, period))
    return labelled.select("session_id", "customer_id", "session_bucket")


def agg_session_distribution(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count short, medium and long sessions per customer id."""
    usage = metrics.compute_usage_metrics(
        read_staged(spark, data_dir, SESSIONS, period)
    )
    return usage.select("customer_id", *metrics.BUCKET_COUNT_COLUMNS)


def customers_without_revenue(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the customers with no billing transactions in ``period``."""
    return analytics.find_unbilled_customers(
        read_staged(spark, data_dir, CUSTOMERS),
        read_staged(spark, data_dir, BILLING, period),
    )


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's profile versions with their validity intervals."""
    updates = read_raw(spark, data_dir, "src_customer_updates")
    return profiles.build_profile_versions(
        profiles.build_state_history(read_staged(spark, data_dir, CUSTOMERS), updates)
    )

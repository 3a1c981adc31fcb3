"""Reports that read from a raw data directory, or from a store when only staged tables are needed."""

from pyspark.sql import DataFrame, SparkSession

from airtally.insights import (
    assurance,
    customer_value,
    engagement,
    identity,
    network,
    revenue,
    sketches,
)
from airtally.models import analytics, metrics, profiles
from airtally.models.inputs import (
    infer_period,
    read_customer_table,
    read_staged,
    read_staged_facts,
    read_staged_tables,
)
from airtally.operators.unions import union_all
from airtally.periods import ALL_TIME, Period
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    FACT_FEEDS,
    SESSIONS,
    read_feeds,
    read_raw,
)
from airtally.sources.tables import Store


def churn_risk(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return all customers, flagging established accounts with low activity and low revenue."""
    period = period or infer_period(spark, data_dir)
    return customer_value.flag_churn_risk(
        read_customer_table(spark, data_dir, period), as_of=period.end
    )


def high_value_customers(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the top 100 customers by revenue, then usage."""
    return customer_value.get_top_customers(
        read_customer_table(spark, data_dir, period)
    )


def customer_value_ranking(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Rank all customers by value, with deciles and cumulative revenue."""
    return customer_value.rank_customers_by_value(
        read_customer_table(spark, data_dir, period)
    )


def revenue_usage_mismatch(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find customers whose revenue is inconsistent with their usage."""
    return customer_value.find_mismatches(read_customer_table(spark, data_dir, period))


def suspected_double_charges(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find charges that look like retries under a new transaction id."""
    return assurance.find_double_charges(read_staged(spark, data_dir, BILLING, period))


def unpaid_sessions(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Find sessions that used data although the customer had not paid in the previous 30 days."""
    period = period or infer_period(spark, data_dir)
    return assurance.find_unpaid_sessions(
        *read_staged_facts(spark, data_dir, period), period
    )


def monthly_country_kpis(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute revenue, usage and customer counts by month and country, with subtotals."""
    return revenue.compute_country_kpis(*read_staged_tables(spark, data_dir, period))


def revenue_by_country_as_of(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute monthly revenue by the customer's country at the time of payment."""
    updates = read_raw(spark, data_dir, "src_customer_updates")
    profile_history = profiles.build_state_history(
        read_staged(spark, data_dir, CUSTOMERS), updates
    )
    return revenue.compute_revenue_by_historical_country(
        read_staged(spark, data_dir, BILLING, period), profile_history
    )


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute the monthly retention rate of each signup cohort."""
    period = period or infer_period(spark, data_dir)
    return revenue.compute_cohort_retention(
        *read_staged_tables(spark, data_dir, period), period
    )


def monthly_revenue_movements(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, growing, shrinking and lost customers."""
    period = period or infer_period(spark, data_dir)
    return revenue.compute_revenue_movements(
        metrics.monthly_revenue(read_staged(spark, data_dir, BILLING, period)), period
    )


def rolling_active_customers(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day counts of customers active on the network."""
    period = period or infer_period(spark, data_dir)
    return engagement.count_rolling_active_customers(
        read_staged(spark, data_dir, SESSIONS, period), period
    )


def inactivity_spells(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Find activity gaps of 30 days or more for previously active customers, and when each gap ended."""
    period = period or infer_period(spark, data_dir)
    return engagement.find_inactive_periods(
        *read_staged_facts(spark, data_dir, period), period
    )


def hourly_network_load(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute session count, peak concurrency and data volume per hour."""
    period = period or infer_period(spark, data_dir)
    return network.compute_hourly_load(
        read_staged(spark, data_dir, SESSIONS, period), period
    )


def connected_time(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compute each customer's time online, merging overlapping sessions."""
    return network.compute_time_online(read_staged(spark, data_dir, SESSIONS, period))


def approx_active_customers(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Estimate distinct customers per day, per month and overall from stored daily sketches."""
    period = period or infer_period(spark, data_dir)
    sketch_table = Store.temporary(spark)[sketches.DAILY_SKETCHES]
    sketch_table.overwrite(
        sketches.build_daily_sketches(read_staged(spark, data_dir, SESSIONS, period))
    )
    return sketches.estimate_active_customers(sketch_table.read(), period)


def approx_session_quantiles(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Estimate monthly percentiles of session duration and usage."""
    return sketches.estimate_session_percentiles(
        read_staged(spark, data_dir, SESSIONS, period)
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 0.2% of a raw fact feed's rows."""
    feeds = read_feeds(spark, data_dir, FACT_FEEDS)
    return union_all(sketches.heavy_customers(df, feed) for feed, df in feeds.items())


def approx_billed_active_overlap(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Estimate monthly counts of customers who were billed, online, or both."""
    return sketches.estimate_billed_online_overlap(
        *read_staged_facts(spark, data_dir, period)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids linked by current or historical email addresses."""
    tables = (
        read_raw(spark, data_dir, table)
        for table in (CUSTOMERS.table, "src_customer_updates")
    )
    return identity.group_linked_accounts(
        union_all(df.select("customer_id", "email") for df in tables)
    )


def orphan_id_repairs(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find orphan ids that are padded variants of a single known customer id, with the affected revenue and usage."""
    customers, billing, sessions = read_staged_tables(spark, data_dir, period)
    return identity.match_orphan_ids(
        analytics.find_orphan_customers(customers, billing, sessions), customers
    )

"""Stage raw feeds into one cleaned, typed row per id.

Rows are filtered before deduplication, so a version that is outside the period or has no customer id never supersedes a
valid one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    timestamp_micros,
    trim,
    unix_micros,
)

from airtally.functions.numbers import zero_if_null
from airtally.functions.text import normalize_email, title_case
from airtally.functions.times import duration_seconds, parse_timestamp, parse_local_date
from airtally.operators.dedup import find_duplicate_keys, get_latest_per_key
from airtally.operators.joins import skew_join
from airtally.operators.key_filters import KeyBloomFilter
from airtally.periods import ALL_TIME, Period
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    SESSIONS,
    Feed,
    with_event_ts,
    filter_by_period,
)

DEFAULT_COUNTRY = "Nigeria"

# Deduplication keeps the version that sorts highest by these columns. Undated customer rows outrank all dated ones.
PRECEDENCE = {
    BILLING: ("event_ts", "customer_id", "amount"),
    SESSIONS: ("event_ts", "customer_id", "start_time", "end_time", "data_used_mb"),
    CUSTOMERS: ("undated", "event_ts", "name", "email", "country"),
}


def stage(
    df: DataFrame,
    feed: Feed,
    period: Period = ALL_TIME,
    duplicate_filter: KeyBloomFilter | None = None,
) -> DataFrame:
    """Deduplicate and clean a feed. Facts are filtered to ``period``; customers are always read in full.

    If given, ``duplicate_filter`` must contain every id duplicated in the period. Only rows that match it are shuffled.
    """
    if duplicate_filter is None:
        return get_latest_versions(df, feed, period).select(*cleaned_columns(feed))
    possible_duplicates, unique_rows = duplicate_filter.split(df)
    return (
        get_staging_candidates(unique_rows, feed, period)
        .select(*cleaned_columns(feed))
        .unionByName(stage(possible_duplicates, feed, period))
    )


def stage_with_ingestion_time(
    df: DataFrame, feed: Feed, period: Period = ALL_TIME
) -> DataFrame:
    """Stage a feed like ``stage``, adding the earliest ``ingested_at`` of each selected version."""
    order = (*PRECEDENCE[feed], "earliness")
    versions = get_staging_candidates(df, feed, period).withColumn(
        "earliness", -unix_micros("ingested_at")
    )
    latest = get_latest_per_key(versions.select(feed.key, *order), [feed.key], order)
    return latest.select(
        *cleaned_columns(feed), timestamp_micros(-col("earliness")).alias("ingested_at")
    )


def get_staging_candidates(df: DataFrame, feed: Feed, period: Period) -> DataFrame:
    """Return the raw rows eligible for staging, with the feed's ``PRECEDENCE`` columns."""
    valid_df = df.filter(~feed.lacks_id())
    if feed == CUSTOMERS:
        return with_event_ts(valid_df, feed).withColumn("undated", isnull("event_ts"))
    return filter_by_period(valid_df, feed, period)


def get_latest_versions(df: DataFrame, feed: Feed, period: Period) -> DataFrame:
    """Return each id with the ``PRECEDENCE`` columns of its highest-precedence row, before cleaning."""
    versions = get_staging_candidates(df, feed, period).select(
        feed.key, *PRECEDENCE[feed]
    )
    return get_latest_per_key(versions, [feed.key], PRECEDENCE[feed])


def cleaned_columns(feed: Feed) -> list[Column]:
    """Return the expressions that derive a feed's staged columns from its id and ``PRECEDENCE`` columns."""
    return {
        BILLING: _billing_columns,
        SESSIONS: _session_columns,
        CUSTOMERS: _customer_columns,
    }[feed]()


def _billing_columns() -> list[Column]:
    return [
        col("transaction_id"),
        col("customer_id"),
        zero_if_null("amount").alias("amount"),
        col("event_ts").alias("transaction_ts"),
    ]


def _session_columns() -> list[Column]:
    end_ts = parse_timestamp("end_time")
    return [
        col("session_id"),
        col("customer_id"),
        col("event_ts").alias("start_ts"),
        end_ts.alias("end_ts"),
        parse_local_date("start_time").alias("session_date"),
        zero_if_null("data_used_mb").alias("data_used_mb"),
        duration_seconds("event_ts", end_ts).alias("session_duration_sec"),
    ]


def _customer_columns() -> list[Column]:
    return [
        col("customer_id"),
        title_case(trim("name")).alias("customer_name"),
        normalize_email("email").alias("email"),
        coalesce(nullif(trim("country"), lit("")), lit(DEFAULT_COUNTRY)).alias(
            "country"
        ),
        col("event_ts").alias("customer_since"),
    ]


def build_customer_snapshot(customers: DataFrame) -> DataFrame:
    """Return every customer row that has an id, lightly cleaned but not trimmed or deduplicated.

    ``key_violation`` flags rows with a duplicate id.
    """
    duplicate_keys = find_duplicate_keys(customers, ["customer_id"])
    return skew_join(
        customers.filter(~CUSTOMERS.lacks_id()), duplicate_keys, ["customer_id"], "left"
    ).select(
        "customer_id",
        title_case("name").alias("name"),
        lower("email").alias("email"),
        coalesce("country", lit(DEFAULT_COUNTRY)).alias("country"),
        parse_timestamp("created_at").alias("created_at"),
        isnotnull("copies").alias("key_violation"),
    )

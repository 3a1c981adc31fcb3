"""Read a query's staged input tables from either a store or a folder of raw tables.

A store's tables are read as of its last run, which avoids parsing and deduplicating the feeds for every report.
Raw tables are staged on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from airtally.functions.times import utc_date
from airtally.models import catalog
from airtally.models.analytics import PROFILE_COLUMNS, build_customer_analytics
from airtally.models.profiles import build_initial_states, get_active_profiles
from airtally.models.staging import stage
from airtally.operators.merges import upsert
from airtally.operators.unions import union_all
from airtally.periods import ALL_TIME, Period, now
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    FACT_FEEDS,
    SESSIONS,
    Feed,
    read_raw,
    with_event_ts,
)
from airtally.sources.tables import Store

STAGED_TABLES = {
    BILLING: catalog.STG_BILLING,
    SESSIONS: catalog.STG_SESSIONS,
    CUSTOMERS: catalog.STG_CUSTOMERS,
}


def read_staged(
    spark: SparkSession, data_dir: str, feed: Feed, period: Period = ALL_TIME
) -> DataFrame:
    """Read a feed's staged rows. Facts are filtered to ``period``; customers are always read in full."""
    spec = STAGED_TABLES[feed]
    store = Store(spark, data_dir)
    table = store.open(spec)
    if not table.exists():
        return stage(read_raw(spark, data_dir, feed.table), feed, period)
    table.require_written()
    if feed == CUSTOMERS:
        return read_stored_customers(store)
    return (
        table.read(table.parts(period))
        .filter(period.holds(spec.dated_by))
        .select(*spec.columns)
        .drop("loaded_at")
    )


def read_stored_customers(store: Store) -> DataFrame:
    """Read a store's staged customers and upsert the applied change log updates, which override even later loads."""
    customers = store.open(catalog.STG_CUSTOMERS).read()
    states = store[catalog.CUSTOMER_STATES]
    if states.was_written():
        changes = states.read().filter(isnotnull("updated_at"))
        customers = get_active_profiles(
            upsert(build_initial_states(customers), changes, states.spec.key)
        )
    return customers.select("customer_id", *PROFILE_COLUMNS)


def infer_period(spark: SparkSession, data_dir: str) -> Period:
    """Return the whole-day period spanning all facts, for reports that need a date range but were not given one.

    Raw events dated after their ingestion date are attributed to clock skew and do not extend the period.
    """

    def read_event_dates(feed: Feed) -> DataFrame:
        table = Store(spark, data_dir).open(STAGED_TABLES[feed])
        if table.was_written():
            partitions = table.parts()
            return table.read(partitions[:1] + partitions[-1:]).select(
                table.spec.day().alias("day")
            )
        events = with_event_ts(read_raw(spark, data_dir, feed.table), feed).withColumn(
            "day", utc_date("event_ts")
        )
        return events.filter(col("day") <= utc_date("ingested_at")).select("day")

    min_date, max_date = (
        union_all(map(read_event_dates, FACT_FEEDS))
        .agg(F.min("day"), F.max("day"))
        .first()
    )
    return (
        Period(Period.day(min_date).start, Period.day(max_date).end)
        if min_date
        else Period.day(now().date())
    )


def read_staged_tables(
    spark: SparkSession, data_dir: str, period: Period
) -> list[DataFrame]:
    """Return staged customers, billing and sessions, in that order."""
    return [
        read_staged(spark, data_dir, feed, period)
        for feed in (CUSTOMERS, BILLING, SESSIONS)
    ]


def read_staged_facts(
    spark: SparkSession, data_dir: str, period: Period
) -> list[DataFrame]:
    """Return staged billing and sessions, in that order."""
    return [read_staged(spark, data_dir, feed, period) for feed in (BILLING, SESSIONS)]


def read_customer_table(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    """Return one row per customer with their metrics over ``period``."""
    return build_customer_analytics(*read_staged_tables(spark, data_dir, period))

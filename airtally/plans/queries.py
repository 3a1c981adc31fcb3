"""Queries that load stored tables from a directory of raw tables.

Each query writes to a store, then reads the table back and returns it. A temporary store is used unless one is provided.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit, when

from airtally.functions.times import utc_date
from airtally.models import catalog, load_runs, profiles
from airtally.models.analytics import (
    build_analytics_from_feeds,
    build_customer_analytics,
)
from airtally.models.inputs import read_staged, read_staged_facts
from airtally.models.staging import stage, stage_with_ingestion_time
from airtally.periods import ALL_TIME, Period, now
from airtally.plans import customer_loads, fact_loads, strict_run
from airtally.plans.aggregates import refresh_aggregates
from airtally.plans.delivery_run import run_deliveries
from airtally.plans.lineage import (
    BILLING_TABLES,
    BILLING_TABLES_WITH_INGESTION_TIME,
    INGESTION_ORDER,
    SESSION_TABLES,
    FactTables,
)
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    SESSIONS,
    filter_ingested_before,
    filter_ingested_within,
    read_feeds,
    read_raw,
)
from airtally.sources.tables import Store

# A bookmark-based load starts on the morning after its run date.
RUN_TIME_OFFSET = timedelta(hours=6)


def stg_billing(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    store: Store | None = None,
) -> DataFrame:
    """Upsert the latest version of each transaction in the period and return the billing staging table."""
    store = store or Store.temporary(spark)
    return _stage_facts(store, data_dir, BILLING_TABLES, period).drop("loaded_at")


def stg_sessions(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    store: Store | None = None,
) -> DataFrame:
    """Upsert the latest version of each session in the period and return the sessions staging table."""
    store = store or Store.temporary(spark)
    return _stage_facts(store, data_dir, SESSION_TABLES, period).drop("loaded_at")


def stg_customers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Upsert one cleaned profile per customer id and return the customers staging table."""
    store = store or Store.temporary(spark)
    customer_loads.upsert_customers(
        store, read_staged(spark, data_dir, CUSTOMERS), now()
    )
    return store[catalog.STG_CUSTOMERS].read().drop("loaded_at")


def snapshot_customers(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Reload and return a full, lightly cleaned snapshot of the customer feed with duplicate ids flagged."""
    store = store or Store.temporary(spark)
    customer_loads.replace_customer_snapshot(
        store, read_raw(spark, data_dir, CUSTOMERS.table)
    )
    return store[catalog.CUSTOMER_SNAPSHOT].read()


def apply_customer_updates(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes, and return the current customers."""
    store = store or Store.temporary(spark)
    customer_loads.seed_customer_states(store, read_staged(spark, data_dir, CUSTOMERS))
    customer_loads.apply_customer_changes(
        store, read_raw(spark, data_dir, "src_customer_updates")
    )
    return customer_loads.read_current_customers(store)


def upsert_billing_reextract(
    spark: SparkSession, data_dir: str, month: Period, period: Period = ALL_TIME
) -> DataFrame:
    """Upsert a month's re-extract and return staged billing with each row's write action."""
    existing_df = read_staged(spark, data_dir, BILLING, period)
    return _upsert_billing(
        BILLING_TABLES,
        existing_df,
        _stage_reextract(spark, data_dir, month),
        version=(),
    )


def upsert_newer_billing(
    spark: SparkSession, data_dir: str, month: Period, period: Period = ALL_TIME
) -> DataFrame:
    """Upsert like ``upsert_billing_reextract``, but never overwrite a row that has a later ingestion time."""
    existing_df = stage_with_ingestion_time(
        read_raw(spark, data_dir, BILLING.table), BILLING, period
    )
    extract_df = stage_with_ingestion_time(
        read_raw(spark, data_dir, "src_billing_reextract"), BILLING, month
    )
    return _upsert_billing(
        BILLING_TABLES_WITH_INGESTION_TIME, existing_df, extract_df, INGESTION_ORDER
    ).drop("ingested_at")


def replace_billing_window(
    spark: SparkSession, data_dir: str, month: Period, period: Period = ALL_TIME
) -> DataFrame:
    """Return staged billing after replacing a month with its re-extract, which removes voided transactions."""
    store = Store.temporary(spark)
    _stage_facts(store, data_dir, BILLING_TABLES, period)
    fact_loads.replace_fact_window(
        store, BILLING_TABLES, _stage_reextract(spark, data_dir, month), month, now()
    )
    return store[catalog.STG_BILLING].read().drop("loaded_at")


def insert_missed_sessions(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    allowance: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Load the sessions ingested within ``allowance``, then insert late-arriving ones whose ids are still missing."""
    store = Store.temporary(spark)
    sessions_df = read_raw(spark, data_dir, SESSIONS.table)
    on_time_df = stage(
        filter_ingested_within(sessions_df, SESSIONS, allowance), SESSIONS, period
    )
    fact_loads.upsert_facts(store, SESSION_TABLES, on_time_df, now())
    run_time = now()
    fact_loads.insert_missing_facts(
        store, SESSION_TABLES, stage(sessions_df, SESSIONS, period), run_time
    )
    return _flag_written(
        store[catalog.STG_SESSIONS].read(), "inserted", "loaded_at", run_time
    )


def bookmark_catchup_sessions(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date]
) -> DataFrame:
    """Run one bookmark-based load per run date and return staged sessions with the run date that last wrote each."""
    store = Store.temporary(spark)
    feeds = read_feeds(spark, data_dir, [SESSIONS])
    for run_date in run_dates:
        started_at = Period.day(run_date).end + RUN_TIME_OFFSET
        strict_run.catch_up(
            filter_ingested_before(feeds, started_at), store, run_date, started_at
        )
    loaded_on = date_sub(utc_date("loaded_at"), 1)
    return (
        store[catalog.STG_SESSIONS]
        .read()
        .withColumn("loaded_on", loaded_on)
        .drop("loaded_at")
    )


def replay_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged runs, reruns and backfills, and return staged billing with the run that last wrote each row."""
    return load_runs.replay_runs(
        read_raw(spark, data_dir, BILLING.table),
        BILLING,
        read_raw(spark, data_dir, "load_runs"),
    )


def refresh_revenue_aggregates(
    spark: SparkSession, data_dir: str, month: Period, period: Period = ALL_TIME
) -> DataFrame:
    """Return revenue and ARPU after upserting a re-extract and recomputing only the affected customers."""
    store = _build_loaded_store(spark, data_dir, BILLING_TABLES, period)
    run_time = now()
    fact_loads.upsert_facts(
        store, BILLING_TABLES, _stage_reextract(spark, data_dir, month), run_time
    )
    refresh_aggregates(store, [BILLING_TABLES], run_time)
    return _join_lifetime_tables(store, BILLING_TABLES, run_time)


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, month: Period, period: Period = ALL_TIME
) -> DataFrame:
    """Return monthly revenue after replacing a month and recomputing only the affected customer-months."""
    facts = replace(BILLING_TABLES, lifetime=())
    store = _build_loaded_store(spark, data_dir, facts, period)
    run_time = now()
    fact_loads.replace_fact_window(
        store, facts, _stage_reextract(spark, data_dir, month), month, run_time
    )
    refresh_aggregates(store, [facts], run_time)
    return _flag_written(
        store[facts.monthly].read().drop("total_transactions"),
        "refreshed",
        "updated_at",
        run_time,
    )


def refresh_usage_aggregates(
    spark: SparkSession, data_dir: str, first: Period, second: Period
) -> DataFrame:
    """Return usage and session distribution after a second, overlapping load recomputes only the affected customers."""
    facts = replace(SESSION_TABLES, views=())
    store = _build_loaded_store(spark, data_dir, facts, first)
    _stage_facts(store, data_dir, facts, second)
    run_time = now()
    refresh_aggregates(store, [facts], run_time)
    return _join_lifetime_tables(store, facts, run_time)


def refresh_session_buckets(
    spark: SparkSession, data_dir: str, first: Period, second: Period
) -> DataFrame:
    """Return the session bucket table after a second, overlapping load relabels only its own sessions."""
    store = Store.temporary(spark)
    fact_loads.upsert_session_buckets(
        store, read_staged(spark, data_dir, SESSIONS, first), now()
    )
    run_time = now()
    fact_loads.upsert_session_buckets(
        store, read_staged(spark, data_dir, SESSIONS, second), run_time
    )
    labeled_df = (
        store[catalog.STANDALONE_SESSION_BUCKETS]
        .read()
        .drop("session_day", "session_duration_sec")
    )
    return _flag_written(labeled_df, "refreshed", "updated_at", run_time)


def warehouse_from_delivered_files(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    store: Store | None = None,
) -> DataFrame:
    """Run the full pipeline on the delivered files and return each table's size and control total."""
    return run_deliveries(
        store or Store.temporary(spark),
        read_raw(spark, data_dir, "feed_file_lines"),
        period,
    )


def _stage_facts(
    store: Store, data_dir: str, facts: FactTables, period: Period
) -> DataFrame:
    fact_loads.upsert_facts(
        store, facts, read_staged(store.spark, data_dir, facts.feed, period), now()
    )
    return store[facts.staged].read()


def _build_loaded_store(
    spark: SparkSession, data_dir: str, facts: FactTables, period: Period
) -> Store:
    store = Store.temporary(spark)
    _stage_facts(store, data_dir, facts, period)
    refresh_aggregates(store, [facts], now())
    return store


def _stage_reextract(spark: SparkSession, data_dir: str, month: Period) -> DataFrame:
    return stage(read_raw(spark, data_dir, "src_billing_reextract"), BILLING, month)


def _upsert_billing(
    facts: FactTables,
    existing_df: DataFrame,
    batch_df: DataFrame,
    version: Sequence[str],
) -> DataFrame:
    store = Store.temporary(existing_df.sparkSession)
    fact_loads.upsert_facts(store, facts, existing_df, now())
    before = store[facts.staged].read()
    run_time = now()
    fact_loads.upsert_facts(store, facts, batch_df, run_time, version)
    after = _flag_written(store[facts.staged].read(), "written", "loaded_at", run_time)
    return _with_action(after, before, facts.staged.key, "write_action")


def _join_lifetime_tables(
    store: Store, facts: FactTables, run_time: datetime
) -> DataFrame:
    left_df, right_df = (store[spec].read() for spec in facts.lifetime)
    return _flag_written(
        left_df.join(right_df.drop("updated_at"), "customer_id"),
        "refreshed",
        "updated_at",
        run_time,
    )


def _flag_written(
    df: DataFrame, flag_col: str, audit_col: str, run_time: datetime
) -> DataFrame:
    """Replace the audit column with a flag indicating whether the run at ``run_time`` wrote the row."""
    return df.withColumn(flag_col, col(audit_col) == lit(run_time)).drop(audit_col)


def _with_action(
    after: DataFrame, before: DataFrame, key: list[str], name: str
) -> DataFrame:
    """Map the ``written`` flag to ``kept``, ``updated`` or ``inserted``. Only written rows are joined to ``before``."""
    columns = after.drop("written").columns
    action = when(col("known"), "updated").otherwise("inserted")
    written_df = after.filter("written").join(
        before.select(*key, lit(True).alias("known")), key, "left"
    )
    unchanged_df = after.filter(~col("written")).select(
        *columns, lit("kept").alias(name)
    )
    return unchanged_df.unionByName(written_df.select(*columns, action.alias(name)))

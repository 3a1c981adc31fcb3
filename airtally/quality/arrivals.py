"""Ingestion audits for blocked runs, stale feeds and late-arriving rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnull,
    lead,
    least,
    lit,
    when,
)

from airtally.functions.numbers import GRAND_TOTAL_TYPE, total, zero_if_null
from airtally.functions.times import seconds_between, time_bucket, utc_date
from airtally.models.load_runs import (
    join_spans,
    build_run_spans,
    aggregate_per_run,
    with_last_run,
)
from airtally.models.staging import get_staging_candidates
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    FACT_FEEDS,
    SESSIONS,
    Feed,
    FeedRows,
    with_event_ts,
    filter_by_period,
)
from airtally.sources.specs import TableSpec

FRESHNESS_LIMIT = timedelta(hours=6)

ARRIVAL_AUDIT = TableSpec(
    "arrival_audit",
    {
        "source": "string",
        "record_id": "string",
        "customer_id": "string",
        "event_ts": "timestamp",
        "ingested_at": "timestamp",
        "lag_sec": "bigint",
        "reason": "string",
    },
)


def check_null_ids_per_run(feeds: FeedRows, runs: DataFrame) -> DataFrame:
    """Return each run's blocking null-id counts and ``loaded_until`` bookmark, which only passing runs advance."""

    def count_null_ids(feed: Feed, count_col: str) -> DataFrame:
        null_ids_df = with_event_ts(feeds[feed].filter(feed.lacks_id()), feed)
        visible_df = join_spans(null_ids_df, "event_ts", build_run_spans(runs)).filter(
            col("ingested_at") < col("started_at")
        )
        return visible_df.groupBy("run_id").agg(count("*").alias(count_col))

    null_customers_df = (
        feeds[CUSTOMERS]
        .filter(CUSTOMERS.lacks_id())
        .select("ingested_at", lit(1).alias("null_customers"))
    )
    count_cols = ["null_billing", "null_sessions", "null_customers"]
    bookmark = F.max(when(col("passed"), col("window_end"))).over(
        Window.orderBy("started_at", "run_id")
    )
    return (
        aggregate_per_run(null_customers_df, runs, null_customers=F.sum)
        .join(runs.select("run_id", "window_end"), "run_id")
        .join(count_null_ids(BILLING, "null_billing"), "run_id", "left")
        .join(count_null_ids(SESSIONS, "null_sessions"), "run_id", "left")
        .fillna(0, count_cols)
        .withColumn("passed", greatest(*count_cols) == 0)
        .select("run_id", *count_cols, "passed", bookmark.alias("loaded_until"))
    )


def freshness(
    rows: DataFrame, feed: Feed, runs: DataFrame, limit: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Return the ingestion lag and event lag at the start of each run, flagged as stale if either exceeds ``limit``.

    Event timestamps later than their ingestion time indicate clock skew and are ignored.
    """
    timestamps_df = with_event_ts(rows, feed).select(
        "ingested_at",
        col("ingested_at").alias("latest_ingested_at"),
        when(col("event_ts") <= col("ingested_at"), col("event_ts")).alias(
            "latest_event_ts"
        ),
    )
    limit_sec = int(limit.total_seconds())
    is_fresh = (col("ingest_lag_sec") <= limit_sec) & (
        col("event_lag_sec") <= limit_sec
    )
    return (
        aggregate_per_run(
            timestamps_df, runs, latest_ingested_at=F.max, latest_event_ts=F.max
        )
        .select(
            "run_id",
            lit(feed.name).alias("source"),
            "latest_ingested_at",
            "latest_event_ts",
            seconds_between("latest_ingested_at", "started_at").alias("ingest_lag_sec"),
            seconds_between("latest_event_ts", "started_at").alias("event_lag_sec"),
        )
        .withColumn("stale", ~is_fresh.eqNullSafe(True))
    )


def find_stale_feeds(
    feeds: FeedRows, run_time: datetime, limit: timedelta = FRESHNESS_LIMIT
) -> list[Feed]:
    """Return the fact feeds that fail the ``freshness`` check for a run starting at ``run_time``."""
    run_df = (
        feeds[BILLING]
        .sparkSession.range(1)
        .select(col("id").alias("run_id"), lit(run_time).alias("started_at"))
    )
    freshness_df = union_all(
        freshness(feeds[feed], feed, run_df, limit) for feed in FACT_FEEDS
    )
    stale_sources = {
        row.source for row in freshness_df.filter("stale").select("source").collect()
    }
    return [feed for feed in FACT_FEEDS if feed.name in stale_sources]


def find_lagging_feeds(
    feeds: FeedRows, as_of: datetime, limit: timedelta = FRESHNESS_LIMIT
) -> list[Feed]:
    """Return the fact feeds with no events within ``limit`` before ``as_of``. Only that time range is scanned."""
    recent_period = Period(as_of - limit, as_of)
    return [
        feed
        for feed in FACT_FEEDS
        if filter_by_period(feeds[feed], feed, recent_period).isEmpty()
    ]


def find_unread_rows(feeds: FeedRows, runs: DataFrame, period: Period) -> DataFrame:
    """Return loadable facts in ``period`` that were missed as ``late`` or outside every run's range (``no_run``)."""
    facts_df = union_all(
        get_staging_candidates(feeds[feed], feed, period).select(
            lit(feed.name).alias("source"),
            col(feed.key).alias("record_id"),
            "customer_id",
            "event_ts",
            "ingested_at",
        )
        for feed in FACT_FEEDS
    )
    has_no_run = isnull("run_id")
    return (
        with_last_run(facts_df, runs)
        .filter(has_no_run | (col("ingested_at") >= col("started_at")))
        .select(
            *facts_df.columns,
            seconds_between("event_ts", "ingested_at").alias("lag_sec"),
            when(has_no_run, "no_run").otherwise("late").alias("reason"),
        )
    )


def lookback_losses(
    rows: DataFrame, feed: Feed, period: Period, max_days: int = 30
) -> DataFrame:
    """Count the rows in ``period`` that daily loads would read and miss for each lookback from 0 to ``max_days``."""
    delay_days = datediff(utc_date("ingested_at"), utc_date("event_ts"))
    min_lookback = least(greatest(delay_days, lit(0)), lit(max_days + 1))
    delays_df = filter_by_period(rows, feed, period).select(
        min_lookback.alias("lookback_days"), "event_ts", feed.measure
    )
    lookbacks_df = rows.sparkSession.range(max_days + 1).select(
        col("id").cast("int").alias("lookback_days")
    )

    lookback_window = Window.orderBy("lookback_days")
    following_window = lookback_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        union_all([delays_df, lookbacks_df])
        .groupBy("lookback_days")
        .agg(
            count("event_ts").alias("rows"),
            total(feed.measure, GRAND_TOTAL_TYPE).alias("measure"),
        )
        .select(
            lit(feed.name).alias("source"),
            "lookback_days",
            F.sum("rows").over(lookback_window).alias("caught_rows"),
            zero_if_null(F.sum("rows").over(following_window)).alias("missed_rows"),
            zero_if_null(F.sum("measure").over(following_window))
            .cast(GRAND_TOTAL_TYPE)
            .alias("missed_measure"),
        )
        .filter(col("lookback_days") <= max_days)
    )


def delivery_gaps(
    rows: DataFrame, feed: Feed, as_of: datetime, limit: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Return the ingestion gaps longer than ``limit`` between a feed's first ingestion and ``as_of``.

    An ongoing gap has a null ``resumed_at``. A gap longer than ``limit`` cannot fit inside a time bucket of that size,
    so only the first and last ingestion time of each bucket are needed.
    """
    limit_sec = int(limit.total_seconds())
    return (
        rows.filter(col("ingested_at") < lit(as_of))
        .groupBy(time_bucket("ingested_at", limit_sec).alias("slot"))
        .agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
        .select(
            lit(feed.name).alias("source"),
            col("last").alias("silent_from"),
            lead("first").over(Window.orderBy("slot")).alias("resumed_at"),
        )
        .withColumn(
            "silent_sec",
            seconds_between("silent_from", coalesce("resumed_at", lit(as_of))),
        )
        .filter(col("silent_sec") > limit_sec)
    )

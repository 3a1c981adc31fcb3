"""The raw feeds and their fixed schemas.

Source systems enforce no constraints: any field can be null, ids can be duplicated, and timestamps are strings.
An ingested feed has ``ingested_at`` in addition to its five source columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.functions.numbers import AMOUNT_TYPE
from airtally.functions.records import any_null, prevent_pushdown
from airtally.functions.times import micros_between, parse_timestamp
from airtally.periods import Period
from airtally.session import apply_job_settings, tune_shuffle_partitions
from airtally.sources.specs import TableSpec, to_ddl
from airtally.sources.tables import Store


@dataclass(frozen=True)
class Feed:
    """A feed's name and source schema. The first column is its key, and the first time column is its event time."""

    name: str
    columns: Mapping[str, str] = field(compare=False)
    time_columns: tuple[str, ...]
    measure: str | None = None

    @property
    def table(self) -> str:
        """The name of the feed's raw table."""
        return f"src_{self.name}"

    @property
    def key(self) -> str:
        """The name of the primary id column."""
        return next(iter(self.columns))

    @property
    def event_time(self) -> str:
        """The name of the string column that holds the event time."""
        return self.time_columns[0]

    @property
    def landed_columns(self) -> dict[str, str]:
        """The source columns plus the ingestion timestamp."""
        return {**self.columns, "ingested_at": "timestamp"}

    def lacks_id(self) -> Column:
        """Return whether a row's primary id or customer id is null. An empty string does not count as missing."""
        return any_null(dict.fromkeys([self.key, "customer_id"]))


BILLING = Feed(
    "billing_transactions",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "amount": AMOUNT_TYPE,
        "currency": "string",
        "transaction_date": "string",
    },
    time_columns=("transaction_date",),
    measure="amount",
)
SESSIONS = Feed(
    "network_sessions",
    {
        "session_id": "string",
        "customer_id": "string",
        "start_time": "string",
        "end_time": "string",
        "data_used_mb": AMOUNT_TYPE,
    },
    time_columns=("start_time", "end_time"),
    measure="data_used_mb",
)
CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "country": "string",
        "created_at": "string",
    },
    time_columns=("created_at",),
)
FACT_FEEDS = (BILLING, SESSIONS)
FEEDS = (BILLING, SESSIONS, CUSTOMERS)

CUSTOMER_UPDATE_COLUMNS = {
    "update_id": "bigint",
    "change_type": "string",
    **CUSTOMERS.columns,
    "updated_at": "timestamp",
}
FILE_LINE_COLUMNS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "feed": "string",
    "line_text": "string",
}
LOAD_RUN_COLUMNS = {
    "run_id": "bigint",
    "run_type": "string",
    "started_at": "timestamp",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "lookback_start": "timestamp",
    "lookback_days": "int",
}
RAW_TABLES = {
    **{feed.table: feed.landed_columns for feed in FEEDS},
    "src_billing_reextract": BILLING.landed_columns,
    "src_customer_updates": CUSTOMER_UPDATE_COLUMNS,
    "feed_file_lines": FILE_LINE_COLUMNS,
    "load_runs": LOAD_RUN_COLUMNS,
}

# Source table specs shared by all loaders. Each row records the name of the delivery it came from.
SOURCE_TABLES = {
    feed: TableSpec(
        feed.table,
        {**feed.landed_columns, "delivery": "string"},
        dated_by=feed.event_time if feed in FACT_FEEDS else None,
        located_by=feed.key if feed in FACT_FEEDS else None,
    )
    for feed in FEEDS
}

FeedRows = Mapping[Feed, DataFrame]


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``RAW_TABLES`` from a store, falling back to the file or folder ``<data_dir>/<table_name>.parquet``."""
    for spec in SOURCE_TABLES.values():
        if (
            spec.name == table_name
            and (stored_table := Store(spark, data_dir)[spec]).was_written()
        ):
            return stored_table.read().select(*RAW_TABLES[table_name])
    reader = apply_job_settings(spark).read.schema(to_ddl(RAW_TABLES[table_name]))
    return tune_shuffle_partitions(reader.parquet(f"{data_dir}/{table_name}.parquet"))


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> FeedRows:
    """Read the raw rows of each feed."""
    return {feed: read_raw(spark, data_dir, feed.table) for feed in feeds}


def without_null_ids(feeds: FeedRows) -> FeedRows:
    """Drop the rows that fail the null-id check, for a rerun after they have been quarantined."""
    return {feed: df.filter(~feed.lacks_id()) for feed, df in feeds.items()}


def filter_ingested_before(feeds: FeedRows, cutoff: datetime) -> FeedRows:
    """Filter each feed to the rows ingested before ``cutoff``, as a job starting then would have seen it."""
    return {
        feed: df.filter(col("ingested_at") < lit(cutoff)) for feed, df in feeds.items()
    }


def filter_ingested_within(
    df: DataFrame, feed: Feed, max_delay: timedelta
) -> DataFrame:
    """Return the rows ingested at most ``max_delay`` after their event time."""
    delay = micros_between(parse_timestamp(feed.event_time), "ingested_at")
    return df.filter(delay <= max_delay // timedelta(microseconds=1))


def with_event_ts(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``event_ts``, the parsed event time, which is null if the raw value is missing or unparseable."""
    return df.withColumn("event_ts", prevent_pushdown(parse_timestamp(feed.event_time)))


def raw_time_predicate(feed: Feed, period: Period) -> Column:
    """Build a predicate on the raw event time string that matches rows that may fall within ``period``.

    Unlike a filter on the parsed timestamp, it can be pushed down to the scan, so a daily load parses only a few days
    of the feed. Unpadded timestamp strings sort by their local date, which a UTC offset shifts by less than a day.
    """
    raw_time = col(feed.event_time)
    lower_bound = period.first_day - timedelta(days=1)
    upper_bound = period.last_day + timedelta(days=2)
    return (
        (raw_time >= lower_bound.isoformat()) & (raw_time < upper_bound.isoformat())
    ) | raw_time.startswith(" ")


def filter_by_period(df: DataFrame, feed: Feed, period: Period) -> DataFrame:
    """Return the raw rows whose event time falls within ``period``, with ``event_ts`` added."""
    return with_event_ts(df.filter(raw_time_predicate(feed, period)), feed).filter(
        period.holds("event_ts")
    )


def filter_facts_by_period(
    df: DataFrame, feed: Feed, period: Period | None
) -> DataFrame:
    """Apply ``filter_by_period`` to a fact feed if a period is given. Customers are never filtered."""
    return (
        df
        if period is None or feed == CUSTOMERS
        else filter_by_period(df, feed, period)
    )

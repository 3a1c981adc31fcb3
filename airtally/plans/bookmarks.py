"""Bookmarks that track load progress per job and feed. They are updated only after the data is written."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, unix_micros

from airtally.operators.constraints import Constraints
from airtally.operators.merges import insert_if_absent, upsert
from airtally.periods import Period
from airtally.sources.feeds import FEEDS, Feed
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store

NEVER_LOADED = date(1970, 1, 1)

JOB_BOOKMARKS = TableSpec(
    "job_bookmarks",
    {"job_name": "string", "loaded_until": "timestamp", "updated_at": "timestamp"},
    Constraints(key=("job_name",), required=("loaded_until",)),
)
FEED_BOOKMARKS = TableSpec(
    "feed_bookmarks",
    {"source_name": "string", "last_processed_date": "date", "updated_at": "timestamp"},
    Constraints(key=("source_name",)),
)


def advance_job_bookmark(
    store: Store, job_name: str, loaded_until: datetime, run_time: datetime
) -> None:
    """Advance a job's bookmark to ``loaded_until``. It never moves backward, so backfills do not affect it."""
    table = store[JOB_BOOKMARKS]
    bookmark_df = (
        store.spark.range(1)
        .select(lit(job_name), lit(loaded_until), lit(run_time))
        .toDF(*JOB_BOOKMARKS.columns)
    )
    table.overwrite(
        upsert(table.read(), bookmark_df, JOB_BOOKMARKS.key, version=["loaded_until"])
    )


def get_job_bookmark(store: Store, job_name: str) -> datetime | None:
    """Return a job's bookmark, or ``None`` if it has never completed a run."""
    bookmark_df = store[JOB_BOOKMARKS].read().filter(col("job_name") == job_name)
    row = bookmark_df.select(unix_micros("loaded_until")).first()
    return (
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=row[0]) if row else None
    )


def seed_feed_bookmarks(store: Store, run_time: datetime) -> None:
    """Initialize missing feed bookmarks to ``NEVER_LOADED``."""
    table = store[FEED_BOOKMARKS]
    seed_df = _build_feed_bookmarks(store, FEEDS, NEVER_LOADED, run_time)
    table.overwrite(insert_if_absent(table.read(), seed_df, FEED_BOOKMARKS.key))


def set_feed_bookmarks(
    store: Store, feeds: Sequence[Feed], run_date: date, run_time: datetime
) -> None:
    """Set the feeds' bookmarks to ``run_date``. An earlier date rewinds them, so the next run reloads from there."""
    table = store[FEED_BOOKMARKS]
    table.overwrite(
        upsert(
            table.read(),
            _build_feed_bookmarks(store, feeds, run_date, run_time),
            FEED_BOOKMARKS.key,
        )
    )


def _build_feed_bookmarks(
    store: Store, feeds: Sequence[Feed], processed_date: date, run_time: datetime
) -> DataFrame:
    feed_names = explode(lit([feed.name for feed in feeds]))
    return (
        store.spark.range(1)
        .select(feed_names, lit(processed_date), lit(run_time))
        .toDF(*FEED_BOOKMARKS.columns)
    )


def get_feed_bookmark(store: Store, feed: Feed) -> date:
    """Return a feed's last processed date, or ``NEVER_LOADED`` if it has none."""
    row = store[FEED_BOOKMARKS].read().filter(col("source_name") == feed.name).first()
    return (row and row.last_processed_date) or NEVER_LOADED


def get_catch_up_period(bookmark: date, run_date: date, lookback_days: int) -> Period:
    """Return the period from ``lookback_days`` before the bookmark through the end of ``run_date``.

    The period is empty if it would start after ``run_date``.
    """
    end = run_date + timedelta(days=1)
    return Period.of(min(bookmark - timedelta(days=lookback_days), end), end)

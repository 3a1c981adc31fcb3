"""Detect invalid raw rows and quarantine them for auditing.

Quarantine copies rows without removing them; staging applies its own rules to the same feeds. A row that violates two
rules is captured twice. A *finding* is a raw row as JSON, with its ``source``, the violated ``rule`` and its ids.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    lit,
    when,
)

from airtally.folders import ScratchFolder
from airtally.functions.records import to_json_object
from airtally.functions.times import is_earlier
from airtally.models.windows import FeedWindow
from airtally.operators.constraints import Constraints
from airtally.operators.dedup import find_duplicate_keys
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.session import run_in_parallel
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    FACT_FEEDS,
    SESSIONS,
    Feed,
    FeedRows,
    filter_facts_by_period,
)
from airtally.sources.specs import TableSpec, to_ddl
from airtally.sources.tables import Store

log = logging.getLogger(__name__)

NULL_ID = "null_id"
DUPLICATE_ID = "duplicate_id"
INVALID_TIME = "invalid_time"

QUARANTINE = TableSpec(
    "quarantine",
    {
        "source": "string",
        "rule": "string",
        "record_id": "string",
        "customer_id": "string",
        "event_time": "string",
        "record_json": "string",
        "run_id": "string",
        "detected_at": "timestamp",
    },
    Constraints(required=("source", "rule", "record_json", "detected_at")),
)


class IssueCounts(NamedTuple):
    """Counts of the data quality issues found in one run."""

    null_id_rows: int
    duplicate_transaction_ids: int
    duplicate_session_ids: int
    invalid_time_rows: int
    captured_rows: int


def to_findings(rows: DataFrame, feed: Feed, rule: str | Column) -> DataFrame:
    """Convert raw rows of ``feed`` to findings for ``rule``."""
    return rows.select(
        lit(feed.name).alias("source"),
        lit(rule).alias("rule"),
        col(feed.key).alias("record_id"),
        "customer_id",
        col(feed.event_time).alias("event_time"),
        to_json_object(feed.columns).alias("record_json"),
    )


def to_raw_records(findings: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Parse the findings of ``feed`` back into raw rows, with ``extra_cols`` as the leading columns."""
    record = from_json("record_json", to_ddl(feed.columns)).alias("record")
    return (
        findings.filter(col("source") == feed.name)
        .select(*extra_cols, record)
        .select(*extra_cols, "record.*")
    )


def find_null_ids(
    rows: DataFrame, feed: Feed, period: Period | None = None
) -> DataFrame:
    """Find rows with a null record id or customer id. The customer feed is not filtered by ``period``."""
    return to_findings(
        filter_facts_by_period(rows.filter(feed.lacks_id()), feed, period),
        feed,
        NULL_ID,
    )


def find_duplicate_id_counts(
    rows: DataFrame, feed: Feed, period: Period | None = None
) -> DataFrame:
    """Return the ids duplicated within ``period``, with their number of ``copies`` in that period."""
    return find_duplicate_keys(filter_facts_by_period(rows, feed, period), [feed.key])


def find_duplicates(
    rows: DataFrame, feed: Feed, scratch: ScratchFolder, period: Period | None = None
) -> DataFrame:
    """Find all rows for each id duplicated within ``period``, including its rows outside the period.

    The duplicate ids are materialized first to determine their size. If there are few, the feed is not shuffled.
    """
    return _find_window_duplicates(FeedWindow(rows, feed, period, scratch))


def _find_window_duplicates(window: FeedWindow) -> DataFrame:
    return to_findings(window.copies(), window.feed, DUPLICATE_ID)


def find_bad_sessions(sessions: DataFrame, period: Period | None = None) -> DataFrame:
    """Apply the ``find_null_ids`` and ``find_invalid_times`` checks to sessions in a single pass."""
    rules = {
        NULL_ID: SESSIONS.lacks_id(),
        INVALID_TIME: is_earlier("end_time", "start_time"),
    }
    violated_rule = explode(
        array_compact(
            array(*(when(condition, rule) for rule, condition in rules.items()))
        )
    )
    invalid_df = filter_facts_by_period(
        sessions.filter(rules[NULL_ID] | rules[INVALID_TIME]), SESSIONS, period
    )
    return to_findings(invalid_df, SESSIONS, violated_rule)


def find_invalid_times(sessions: DataFrame, period: Period | None = None) -> DataFrame:
    """Find sessions that end before they start. Equal or unparseable timestamps are not flagged."""
    invalid_df = sessions.filter(is_earlier("end_time", "start_time"))
    return to_findings(
        filter_facts_by_period(invalid_df, SESSIONS, period), SESSIONS, INVALID_TIME
    )


def run_period_checks(
    feeds: FeedRows, period: Period, scratch: ScratchFolder
) -> DataFrame:
    """Run a windowed run's checks: null ids in all feeds, duplicate ids in fact feeds and invalid session times."""
    return check_feed_windows(
        {feed: FeedWindow(df, feed, period, scratch) for feed, df in feeds.items()}
    )


def check_feed_windows(windows: Mapping[Feed, FeedWindow]) -> DataFrame:
    """Run the same checks as ``run_period_checks`` on existing ``windows``, so staging can reuse them."""
    duplicates = _find_duplicates_in_parallel(
        windows[SESSIONS].scratch, [windows[feed] for feed in FACT_FEEDS]
    )
    null_ids = [
        find_null_ids(windows[feed].nearby, feed, windows[feed].period)
        for feed in (BILLING, CUSTOMERS)
    ]
    return union_all(
        [
            *null_ids,
            *duplicates,
            find_bad_sessions(windows[SESSIONS].nearby, windows[SESSIONS].period),
        ]
    )


def run_full_table_checks(feeds: FeedRows, scratch: ScratchFolder) -> DataFrame:
    """Run a strict run's checks: null and duplicate ids across all rows of the given feeds."""
    null_ids = [find_null_ids(df, feed) for feed, df in feeds.items()]
    windows = [FeedWindow(df, feed, None, scratch) for feed, df in feeds.items()]
    return union_all([*null_ids, *_find_duplicates_in_parallel(scratch, windows)])


def _find_duplicates_in_parallel(
    scratch: ScratchFolder, windows: Sequence[FeedWindow]
) -> list[DataFrame]:
    return run_in_parallel(
        scratch.spark, *(partial(_find_window_duplicates, window) for window in windows)
    )


def quarantine(
    store: Store, findings: DataFrame, run_id: str, detected_at: datetime
) -> DataFrame:
    """Write a run's findings to the quarantine table and return them. A rerun overwrites only its own rows."""
    table = store[QUARANTINE]
    table.overwrite(
        findings.withColumns({"run_id": lit(run_id), "detected_at": lit(detected_at)}),
        [run_id],
    )
    return table.read([run_id])


def count_issues(findings: DataFrame) -> DataFrame:
    """Aggregate findings into one row with the ``IssueCounts`` fields, each defaulting to 0."""
    rule = col("rule")

    def count_duplicate_ids(feed: Feed) -> Column:
        return count_if((rule == DUPLICATE_ID) & (col("source") == feed.name))

    def count_rows_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    counts = IssueCounts(
        null_id_rows=count_rows_if(rule == NULL_ID),
        duplicate_transaction_ids=count_duplicate_ids(BILLING),
        duplicate_session_ids=count_duplicate_ids(SESSIONS),
        invalid_time_rows=count_rows_if(rule == INVALID_TIME),
        captured_rows=count_rows_if(lit(True)),
    )
    return (
        findings.groupBy("source", "rule", "record_id")
        .count()
        .agg(*counts)
        .toDF(*IssueCounts._fields)
    )


def report_issues(findings: DataFrame) -> IssueCounts:
    """Count the findings, then log and return the counts."""
    counts = IssueCounts(*count_issues(findings).first())
    log.info("quarantined %s", counts)
    return counts

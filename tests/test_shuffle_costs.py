"""Test that loads minimize fact shuffles, even when the key set is too large to broadcast. All data is synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, lpad, sha2, to_timestamp, when

from airtally.folders import ScratchFolder, materialize
from airtally.models.staging import stage
from airtally.operators import key_filters
from airtally.operators.unions import union_all
from airtally.periods import ALL_TIME, now
from airtally.plans.aggregates import refresh_aggregates
from airtally.plans.fact_loads import upsert_facts
from airtally.plans.lineage import SESSION_TABLES
from airtally.plans.strict_run import catch_up
from airtally.plans.windowed_run import WindowedRun, run_day
from airtally.quality.quarantine import find_duplicates
from airtally.sources.days import is_scattered
from airtally.sources.feeds import SESSIONS
from airtally.sources.tables import Store
from airtally.streaming.staging import STREAMED_SESSIONS, stage_fact_batch
from tests.building import make_feeds, make_raw_df
from tests.comparing import collect_sorted_rows
from tests.task_metrics import collect_task_metrics

ROWS, OWNERS = 20_000, 20


@pytest.fixture
def store(spark, tmp_path):
    """Return a store whose session has automatic broadcast joins disabled, to simulate a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Store(session, str(tmp_path / "store"))


def make_session_files(store, start_id, end_id, megabytes=1):
    """Return a file-backed DataFrame of time-ordered sessions, 1,000 per day from March 1."""
    df = store.spark.range(start_id, end_id, numPartitions=4).selectExpr(
        "format_string('s%06d', id) AS session_id",
        f"concat('c', id % {OWNERS}) AS customer_id",
        "format_string('2027-03-%02d 12:00:00', 1 + id DIV 1000) AS start_time",
        "CAST(NULL AS string) AS end_time",
        f"CAST({megabytes} AS decimal(18,2)) AS data_used_mb",
    )
    return materialize(df)


@pytest.mark.parametrize("words, most", [(1, 1000), (key_filters.FILTER_WORDS, 110)])
def test_bloom_filter_preserves_rows_and_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(key_filters, "FILTER_WORDS", words)
    df = spark.range(1000).selectExpr("id", "CAST(nullif(id, 0) AS string) AS key")
    with ScratchFolder(spark) as scratch:
        splits = key_filters.KeyBloomFilter(
            df.filter("id < 100"), ["key"], scratch
        ).split(df)
        matched_ids, unmatched_ids = (
            [row.id for row in split_df.collect()] for split_df in splits
        )
    assert sorted(matched_ids + unmatched_ids) == list(range(1000))
    assert set(matched_ids) >= set(range(100)) and len(matched_ids) <= most


def test_stream_shuffles_only_ids_and_duplicate_rows(store):
    def apply_batch(batch_df, batch_id):
        stage_fact_batch(store, STREAMED_SESSIONS, batch_df, ALL_TIME, batch_id, now())

    apply_batch(make_session_files(store, 0, 100, megabytes=3), 0)
    metrics = collect_task_metrics(
        store.spark,
        partial(
            apply_batch,
            make_session_files(store, 0, ROWS).union(
                make_session_files(store, 50, 200, 2)
            ),
            1,
        ),
    )
    version_counts_df = (
        store[STREAMED_SESSIONS.staged]
        .read()
        .groupBy("data_used_mb", "rows_seen")
        .count()
    )
    assert collect_sorted_rows(version_counts_df) == [
        (1, 1, ROWS - 200),
        (2, 2, 100),
        (3, 2, 50),
        (3, 3, 50),
    ]
    assert metrics["shuffled"] < 1.25 * ROWS


def test_detects_rows_not_clustered_by_time(store):
    df = make_session_files(store, 0, ROWS).withColumn(
        "start_ts", to_timestamp("start_time")
    )
    assert not is_scattered(df, STREAMED_SESSIONS.staged)
    assert is_scattered(df.repartition(8), STREAMED_SESSIONS.staged)


def test_refresh_shuffles_aggregates_instead_of_fact_rows(store):
    upsert_facts(
        store,
        SESSION_TABLES,
        stage(make_session_files(store, 0, ROWS), SESSIONS),
        now(),
    )
    refresh_aggregates(store, [SESSION_TABLES], now())
    upsert_facts(
        store,
        SESSION_TABLES,
        stage(make_session_files(store, ROWS, ROWS + OWNERS), SESSIONS),
        now(),
    )
    metrics = collect_task_metrics(
        store.spark, partial(refresh_aggregates, store, [SESSION_TABLES], now())
    )
    assert (
        collect_sorted_rows(store[SESSION_TABLES.monthly].read(), "total_sessions")
        == [(ROWS // OWNERS + 1,)] * OWNERS
    )
    assert metrics["shuffled"] < ROWS / 2


def test_daily_run_scans_feed_once_and_still_quarantines_old_duplicate(store):
    duplicate_rows = [
        ("x", "c1", f"{day} 12:00:00", None, "1")
        for day in ("2020-01-01", "2027-04-10", "2027-04-10")
    ]
    df = materialize(
        make_session_files(store, 0, ROWS).union(
            make_raw_df(store.spark, SESSIONS, duplicate_rows)
        )
    )
    # A single space-padded timestamp in a file prevents a time predicate from skipping that file.
    padded_start_time = when(
        col("session_id").endswith("00"), lpad("start_time", 20, " ")
    ).otherwise(col("start_time"))
    feeds = make_feeds(store.spark) | {
        SESSIONS: materialize(df.withColumn("start_time", padded_start_time))
    }
    results = []
    metrics = collect_task_metrics(
        store.spark, lambda: results.append(run_day(feeds, store, date(2027, 4, 10)))
    )
    assert (results[0].duplicate_session_ids, results[0].captured_rows) == (1, 3)
    assert collect_sorted_rows(store[SESSION_TABLES.staged].read(), "session_id") == [
        ("x",)
    ]
    assert metrics["read"] < 2 * ROWS


def make_wide_row_feeds(store, *extra_dfs):
    """Build feeds whose sessions have long customer IDs, so full rows cost far more to shuffle than session IDs."""
    df = union_all([make_session_files(store, 0, ROWS), *extra_dfs]).withColumn(
        "customer_id", sha2("session_id", 512)
    )
    return make_feeds(store.spark) | {SESSIONS: materialize(df)}


def measure_shuffle_ratio(feeds, action):
    """Return the bytes shuffled by ``action``, relative to one full shuffle of all sessions."""
    sessions_df = feeds[SESSIONS]
    baseline = collect_task_metrics(
        sessions_df.sparkSession, sessions_df.repartition("session_id").toArrow
    )
    return (
        collect_task_metrics(sessions_df.sparkSession, action)["shuffled_bytes"]
        / baseline["shuffled_bytes"]
    )


def test_backfill_shuffles_facts_once(store):
    feeds = make_wide_row_feeds(store, make_session_files(store, 0, 100, megabytes=2))
    assert measure_shuffle_ratio(feeds, WindowedRun(feeds, store, ALL_TIME).stage) < 1.6
    assert collect_sorted_rows(
        store[SESSION_TABLES.staged].read().groupBy("data_used_mb").count()
    ) == [(1, ROWS - 100), (2, 100)]


def test_finds_duplicates_across_history_without_full_shuffle(store, monkeypatch):
    monkeypatch.setattr("airtally.operators.joins.MAX_STEMS", 20)
    feeds = make_wide_row_feeds(
        store, make_session_files(store, 0, ROWS).filter("session_id LIKE '%00'")
    )
    duplicates = []
    with ScratchFolder(store.spark) as scratch:
        find_duplicate_sessions = partial(
            find_duplicates, feeds[SESSIONS], SESSIONS, scratch
        )
        assert (
            measure_shuffle_ratio(
                feeds, lambda: duplicates.extend(find_duplicate_sessions().collect())
            )
            < 0.5
        )
    assert sorted(row.record_id for row in duplicates) == sorted(
        2 * [f"s{n:06d}" for n in range(0, ROWS, 100)]
    )


def test_initial_load_from_bookmark_shuffles_facts_once(store):
    feeds = {SESSIONS: make_wide_row_feeds(store)[SESSIONS]}
    assert (
        measure_shuffle_ratio(
            feeds, partial(catch_up, feeds, store, date(2027, 4, 10), now())
        )
        < 1.6
    )
    assert store[SESSION_TABLES.staged].read().count() == ROWS

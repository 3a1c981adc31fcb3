"""Test that streaming results match batch results regardless of micro-batch boundaries or replays."""

import random
from collections import Counter
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.times import utc_hour, utc_month
from airtally.insights.revenue import aggregate_monthly_activity
from airtally.models.analytics import with_country
from airtally.models.catalog import USER_ANALYTICS
from airtally.models.inputs import read_staged, read_staged_facts
from airtally.models.staging import get_staging_candidates
from airtally.periods import now
from airtally.plans.customer_loads import read_current_customers
from airtally.quality.quarantine import QUARANTINE, to_raw_records, find_invalid_times
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    RAW_TABLES,
    SESSIONS,
    read_raw,
    filter_by_period,
)
from airtally.sources.tables import Store
from airtally.statements import render_statement
from airtally.streaming import customers, hourly_usage, quarantine, staging, warehouse
from airtally.streaming.inbox import Inbox, apply_batches
from tests.building import make_arrow_table
from tests.comparing import assert_matches_sql, collect_sorted_rows, to_tuples
from tests.dates import HISTORY


class StreamHarness:
    """Writes files to an inbox and runs a stream over them from persisted state only, as a restarted job would."""

    def __init__(self, store: Store, folder: Path, monkeypatch) -> None:
        self.store, self.monkeypatch = store, monkeypatch
        self.inbox = Inbox(store.spark, str(folder))
        self.numbers = count()

    def deliver(self, table, rows):
        folder = Path(self.inbox.folder(table))
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(RAW_TABLES[table], rows), folder / "_arriving")
        (folder / "_arriving").rename(folder / f"{next(self.numbers)}.parquet")

    def drain(self, start_query):
        query = start_query(self.inbox, Store(self.store.spark, self.store.folder.path))
        query.awaitTermination()
        return query

    def crash_before_commit(self, start_query):
        """Apply the next micro-batch, then fail before Spark commits it so that it is replayed."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, apply_batch):
            def apply_and_fail(batch_df, batch_id):
                apply_batch(batch_df, batch_id)
                raise OSError("the cluster went away")

            return original_foreach_batch(writer, apply_and_fail)

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.drain(start_query)

    def stream(self, data_dir, tables, start_query, in_landing_order=False):
        """Stream three micro-batches, replaying the second. Row order is random unless ``in_landing_order`` is set."""
        rows_by_table = {
            table: to_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))
            for table in tables
        }
        for rows in rows_by_table.values():
            random.Random(3).shuffle(rows)
            if in_landing_order:
                rows.sort(key=lambda row: row[-1])
        for batch_index in range(3):
            for table, rows in rows_by_table.items():
                self.deliver(
                    table,
                    rows[
                        batch_index
                        * len(rows)
                        // 3 : (batch_index + 1)
                        * len(rows)
                        // 3
                    ],
                )
            if batch_index == 1:
                self.crash_before_commit(start_query)
            else:
                query = self.drain(start_query)
        return query


@pytest.fixture
def deliveries(store, tmp_path, monkeypatch):
    return StreamHarness(store, tmp_path / "inbox", monkeypatch)


def test_staging_keeps_latest_version_and_counts_each_row_once(
    spark, store, deliveries, awkward_data
):
    def start_query(inbox, store):
        return staging.start_staging(
            inbox.feed(SESSIONS), store, staging.STREAMED_SESSIONS, HISTORY
        )

    deliveries.stream(awkward_data, [SESSIONS.table], start_query)
    staged_df = store[staging.STREAMED_SESSIONS.staged].read()
    assert_matches_sql(
        staged_df.drop("loaded_at", "rows_seen", "version"),
        render_statement("stg_sessions"),
        awkward_data,
    )
    candidates_df = get_staging_candidates(
        read_raw(spark, awkward_data, SESSIONS.table), SESSIONS, HISTORY
    )
    assert collect_sorted_rows(
        staged_df, "session_id", "rows_seen"
    ) == collect_sorted_rows(candidates_df.groupBy("session_id").count())


def test_each_invalid_session_is_quarantined_once_per_rule(
    spark, store, deliveries, awkward_data
):
    def start_query(inbox, store):
        return quarantine.start_quarantine(inbox.feed(SESSIONS), store)

    deliveries.stream(awkward_data, [SESSIONS.table], start_query)
    sessions_df = read_raw(spark, awkward_data, SESSIONS.table)
    rows = collect_sorted_rows(sessions_df, *SESSIONS.columns)
    id_counts = Counter(row[0] for row in rows if row[0] is not None)
    expected = [
        *(("null_id", *row) for row in rows if None in row[:2]),
        *(("duplicate_id", *row) for row in rows if id_counts[row[0]] > 1),
        *collect_sorted_rows(
            to_raw_records(find_invalid_times(sessions_df), SESSIONS, "rule")
        ),
    ]
    assert Counter(
        collect_sorted_rows(to_raw_records(store[QUARANTINE].read(), SESSIONS, "rule"))
    ) == Counter(expected)


def test_monthly_revenue_retracts_superseded_versions(
    spark, store, deliveries, awkward_data
):
    def start_query(inbox, store):
        return warehouse.start_monthly_revenue(inbox.feed(BILLING), store, HISTORY)

    deliveries.stream(awkward_data, [BILLING.table], start_query)
    by_month = read_staged(spark, awkward_data, BILLING, HISTORY).groupBy(
        utc_month("transaction_ts")
    )
    expected_df = by_month.agg(
        F.sum("amount"), F.count("*"), count_distinct("customer_id")
    )
    assert collect_sorted_rows(
        store[warehouse.REVENUE_BY_MONTH].read()
    ) == collect_sorted_rows(expected_df)


def start_mismatches(inbox, store):
    return warehouse.start_monthly_mismatches(
        inbox.feed(BILLING), inbox.feed(SESSIONS), store, HISTORY
    )


def test_monthly_mismatches_match_batch_result(spark, store, deliveries, awkward_data):
    deliveries.stream(awkward_data, [BILLING.table, SESSIONS.table], start_mismatches)
    monthly_activity = collect_sorted_rows(
        aggregate_monthly_activity(*read_staged_facts(spark, awkward_data, HISTORY))
    )
    assert collect_sorted_rows(store[warehouse.MONTHLY_MISMATCHES].read()) == [
        (
            customer_id,
            month,
            revenue,
            usage,
            "revenue_without_usage" if revenue > 0 else "usage_without_revenue",
        )
        for customer_id, month, revenue, usage, *_ in monthly_activity
        if (revenue > 0) != (usage > 0)
    ]


def test_mismatch_is_reported_while_one_feed_lags_and_retracted_later(
    store, deliveries
):
    deliveries.deliver(BILLING.table, [])
    deliveries.deliver(
        SESSIONS.table, [("s1", "c1", "2026-01-05 00:00:00", None, "7", "2026-01-05")]
    )
    deliveries.drain(start_mismatches)
    assert collect_sorted_rows(
        store[warehouse.MONTHLY_MISMATCHES].read(), "mismatch"
    ) == [("usage_without_revenue",)]
    deliveries.deliver(
        BILLING.table, [("t1", "c1", "3", None, "2026-01-31 23:59:59", "2026-03-01")]
    )
    deliveries.drain(start_mismatches)
    assert collect_sorted_rows(store[warehouse.MONTHLY_MISMATCHES].read()) == []


def test_handles_out_of_order_customer_updates(spark, store, deliveries, awkward_data):
    def start_query(inbox, store):
        customers_df = read_staged(spark, awkward_data, CUSTOMERS)
        return customers.start_customer_updates(
            inbox.customer_updates(), customers_df, store
        )

    deliveries.stream(awkward_data, ["src_customer_updates"], start_query)
    assert_matches_sql(
        read_current_customers(store),
        render_statement("apply_customer_updates"),
        awkward_data,
    )


def start_watch(inbox, store):
    return customers.start_inactivity_monitor(inbox.feed(SESSIONS), store, HISTORY)


def test_inactive_customers_match_batch_result(spark, store, deliveries, small_data):
    deliveries.stream(small_data, [SESSIONS.table], start_watch)
    activity_df = filter_by_period(
        read_raw(spark, small_data, SESSIONS.table).dropna(subset="customer_id"),
        SESSIONS,
        HISTORY,
    )
    last_seen = dict(collect_sorted_rows(activity_df, "customer_id", "event_ts"))
    inactivity_rows = [
        (customer_id, seen_at, (max(last_seen.values()) - seen_at).days)
        for customer_id, seen_at in last_seen.items()
    ]
    assert (
        collect_sorted_rows(customers.read_inactive_customers(store))
        == [row for row in inactivity_rows if row[2] >= 30]
        != []
    )


def test_running_monitor_flags_customer_as_event_time_advances_and_clears_on_activity(
    store, deliveries, request
):
    deliveries.deliver(SESSIONS.table, [])
    query = customers.start_inactivity_monitor(
        deliveries.inbox.feed(SESSIONS), store, HISTORY, every="100 milliseconds"
    )
    request.addfinalizer(query.stop)

    def ingest_and_get_inactive(customer_id, start_time):
        deliveries.deliver(
            SESSIONS.table, [(None, customer_id, start_time, None, None, start_time)]
        )
        # The first call can return based on a file listing taken just before the new file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return collect_sorted_rows(
            customers.read_inactive_customers(store), "customer_id", "silent_days"
        )

    assert ingest_and_get_inactive("a", "2026-01-01 00:00:00") == []
    assert ingest_and_get_inactive("b", "2026-01-30 23:59:59.999999") == []
    assert ingest_and_get_inactive("b", "2026-01-31 00:00:00") == [("a", 30)]
    assert ingest_and_get_inactive("a", "2026-01-02 00:00:00") == []


def test_hourly_usage_deduplicates_reports_and_evicts_expired_state(
    spark, store, deliveries, awkward_data
):
    customers_df = read_staged(spark, awkward_data, CUSTOMERS)

    def start_query(inbox, store):
        return hourly_usage.start_hourly_usage(
            inbox.feed(SESSIONS), customers_df, store, HISTORY
        )

    query = deliveries.stream(
        awkward_data, [SESSIONS.table], start_query, in_landing_order=True
    )
    delay_micros = unix_micros("ingested_at") - unix_micros("event_ts")
    on_time_df = get_staging_candidates(
        read_raw(spark, awkward_data, SESSIONS.table), SESSIONS, HISTORY
    ).filter(delay_micros.between(0, timedelta(hours=48) // timedelta(microseconds=1)))
    reports_df = with_country(
        on_time_df.drop("ingested_at").distinct(), customers_df
    ).fillna(0, "data_used_mb")
    expected_df = reports_df.groupBy(utc_hour("event_ts"), "country").agg(
        F.count("*"), F.sum("data_used_mb")
    )
    assert collect_sorted_rows(
        store[hourly_usage.HOURLY_USAGE].read()
    ) == collect_sorted_rows(expected_df)

    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsRemoved for operator in state_operators) > 0
    assert sum(operator.numRowsDroppedByWatermark for operator in state_operators) == 0


def test_heavily_duplicated_report_is_preaggregated_before_shuffle_and_counted_once(
    spark, store, deliveries, empty_data
):
    def start_query(inbox, store):
        empty_customers_df = read_staged(spark, empty_data, CUSTOMERS)
        return hourly_usage.start_hourly_usage(
            inbox.feed(SESSIONS), empty_customers_df, store, HISTORY
        )

    for _ in range(2):
        deliveries.deliver(
            SESSIONS.table,
            [("s1", "c1", "2026-01-05 00:00:00", None, "7", "2026-01-05")] * 1000,
        )
        query = deliveries.drain(start_query)
        assert collect_sorted_rows(
            store[hourly_usage.HOURLY_USAGE].read(), "reports", "data_used_mb"
        ) == [(1, 7)]
    assert "partial_min" in query._jsq.explainInternal(False).partition("Exchange")[2]


@pytest.fixture
def csv_inbox(many_tasks, tmp_path):
    """Return a CSV inbox whose files are read in 200-byte splits."""
    many_tasks.conf.set("spark.sql.files.maxPartitionBytes", "200")
    return Inbox(many_tasks, str(tmp_path / "inbox"), "csv")


def write_inbox_csv(inbox, table, filename, records):
    Path(inbox.folder(table)).mkdir(parents=True, exist_ok=True)
    Path(inbox.folder(table), filename).write_text("\n".join(["a,b,c,d,e", *records]))


def read_new_rows(inbox, feed):
    """Return the first two columns and the Spark partition ID of each unprocessed row in the inbox."""
    rows = []

    def collect_batch(batch_df, _batch_id):
        ingested_df = batch_df.dropna(subset="ingested_at")
        rows.extend(
            collect_sorted_rows(
                ingested_df.select(*list(feed.columns)[:2], spark_partition_id())
            )
        )

    apply_batches(
        inbox.feed(feed),
        Store(inbox.spark, inbox.location),
        "noted",
        collect_batch,
        None,
    ).awaitTermination()
    return rows


def test_fact_csv_is_split_across_partitions_and_rejects_multiline_values(csv_inbox):
    records = [f"t{number:02d},c1,1.00,NGN,2024-01-01 00:00:00" for number in range(50)]
    write_inbox_csv(csv_inbox, BILLING.table, "1.csv", records)
    billing_rows = read_new_rows(csv_inbox, BILLING)
    assert (
        len(billing_rows) == 50
        and len({partition_id for *_, partition_id in billing_rows}) > 5
    )

    write_inbox_csv(csv_inbox, BILLING.table, "2.csv", ['t1,"two\nlines",1.00,,'])
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        read_new_rows(csv_inbox, BILLING)


def test_customer_csv_is_split_across_partitions_despite_multiline_values(csv_inbox):
    checkpoint_dir = Path(csv_inbox.spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    names = {
        f"c{number:02d}": "two\n\nlines" if number % 3 else "one line"
        for number in range(60)
    }
    records = [f'{customer_id},"{name}",,,' for customer_id, name in names.items()]
    write_inbox_csv(
        csv_inbox,
        CUSTOMERS.table,
        "part [1] of 50%.csv",
        [*records[:30], "", *records[30:]],
    )
    rows = read_new_rows(csv_inbox, CUSTOMERS)
    assert [row[:2] for row in rows] == list(names.items()) and len(
        {partition_id for *_, partition_id in rows}
    ) > 5
    assert set(checkpoint_dir.iterdir()) == initial_paths

    write_inbox_csv(csv_inbox, CUSTOMERS.table, "2.csv", ["c60,plain,,,"])
    assert read_new_rows(csv_inbox, CUSTOMERS) == [("c60", "plain", 0)]
    Path(csv_inbox.folder(CUSTOMERS.table), "empty.csv").touch()
    assert read_new_rows(csv_inbox, CUSTOMERS) == []
    write_inbox_csv(
        csv_inbox, CUSTOMERS.table, "3.csv", ["c61,fine,,,", 'c62,"never closed,,,']
    )
    with pytest.raises(StreamingQueryException, match="3.csv, line 3"):
        read_new_rows(csv_inbox, CUSTOMERS)


def test_applies_customer_change_log_from_csv(csv_inbox, empty_data, tmp_path):
    store = Store(csv_inbox.spark, str(tmp_path / "store"))
    changes = [
        '10,update,c1,"ada\nobi",,,,2024-01-02T00:00:00Z',
        "9,insert,c1,ada,,,,2024-01-01T00:00:00Z",
    ]
    write_inbox_csv(csv_inbox, "src_customer_updates", "1.csv", changes)
    empty_customers_df = read_staged(store.spark, empty_data, CUSTOMERS)
    customers.start_customer_updates(
        csv_inbox.customer_updates(), empty_customers_df, store
    ).awaitTermination()
    assert collect_sorted_rows(
        read_current_customers(store), "customer_id", "customer_name"
    ) == [("c1", "Ada\nObi")]


def test_second_stream_cannot_use_the_same_store(deliveries):
    deliveries.deliver(BILLING.table, [])
    deliveries.deliver(SESSIONS.table, [])
    deliveries.drain(start_watch)
    with pytest.raises(ValueError, match="belongs to the stream silent_customers"):
        deliveries.drain(start_mismatches)

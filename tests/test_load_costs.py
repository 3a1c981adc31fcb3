"""Check that nightly loads and micro-batches cost about the same as history grows, and still detect old duplicates."""

from datetime import date, timedelta
from functools import partial

from airtally.models import catalog
from airtally.periods import ALL_TIME, Period, now
from airtally.plans.customer_loads import apply_customer_changes
from airtally.plans.window_inputs import read_feeds_for_period
from airtally.plans.windowed_run import WindowedRun
from airtally.quality.quarantine import QUARANTINE
from airtally.session import run_in_parallel
from airtally.sources.feeds import CUSTOMER_UPDATE_COLUMNS, SESSIONS, SOURCE_TABLES
from airtally.sources.tables import Store
from airtally.streaming.quarantine import quarantine_batch
from airtally.streaming.staging import STREAMED_SESSIONS, stage_fact_batch
from tests.building import make_df, make_raw_df
from tests.comparing import collect_sorted_rows
from tests.task_metrics import collect_task_metrics

LOAD_DATE = date(2027, 3, 20)
YEAR_AGO = LOAD_DATE - timedelta(days=365)


def make_session_rows(day):
    return [
        (f"{day:%Y%m%d}{n:03d}", "c1", f"{day} 12:00:00", None, "1") for n in range(100)
    ]


def measure_short_and_long_history(spark, tmp_path, measure):
    """Return the row I/O metrics reported by ``measure`` for 400 and 1,200 days of history."""

    def measure_with_history(n_days):
        history = [
            row
            for days_ago in range(1, n_days + 1)
            for row in make_session_rows(LOAD_DATE - timedelta(days=days_ago))
        ]
        return measure(Store(spark, str(tmp_path / str(n_days))), history)

    return run_in_parallel(
        spark, partial(measure_with_history, 400), partial(measure_with_history, 1200)
    )


def assert_bounded_cost_growth(short_metrics, long_metrics):
    """Assert that 800 extra days of 100 facts each add no writes and only a bounded number of reads.

    Two lookups each read one ID prefix per day, and a rollup reads one aggregate per month.
    """
    assert (
        0
        < short_metrics["read"]
        <= long_metrics["read"]
        <= short_metrics["read"] + 2 * 800 + 30
    )
    assert 0 < short_metrics["written"] == long_metrics["written"]


OLD_SESSION_ID = make_session_rows(YEAR_AGO)[0][0]
INCREMENTAL_ROWS = (
    make_session_rows(LOAD_DATE)
    + [(OLD_SESSION_ID, "c1", f"{LOAD_DATE} 13:00:00", None, "1")] * 2
)


def test_nightly_load_cost_growth_is_bounded(spark, tmp_path):
    def measure(store, history):
        for feed, spec in SOURCE_TABLES.items():
            rows = [
                (*row, LOAD_DATE, "test")
                for row in history + INCREMENTAL_ROWS
                if feed == SESSIONS
            ]
            store[spec].overwrite(make_df(spark, spec.columns, rows))

        def run_load(period):
            WindowedRun(read_feeds_for_period(store, period), store, period).run()

        run_load(Period.of("2020-01-01", LOAD_DATE))
        last_week_paths = store[catalog.STG_SESSIONS].paths(["2027-03-13"])
        metrics = collect_task_metrics(
            spark, partial(run_load, Period.day(LOAD_DATE).with_lookback(2))
        )
        assert (
            store[catalog.STG_SESSIONS].paths(["2027-03-13"]) == last_week_paths != []
        )
        assert (
            collect_sorted_rows(store[QUARANTINE].read(), "record_id")
            == [(OLD_SESSION_ID,)] * 3
        )
        for spec in (catalog.STG_SESSIONS, catalog.SESSION_BUCKETS):
            assert store[spec].read().count() == len(history) + 100
        return metrics

    assert_bounded_cost_growth(
        *measure_short_and_long_history(spark, tmp_path, measure)
    )


def test_micro_batch_cost_growth_is_bounded(spark, tmp_path):
    def measure(store, history):
        def process_batch(rows, batch_id):
            stage_fact_batch(
                store,
                STREAMED_SESSIONS,
                make_raw_df(spark, SESSIONS, rows),
                ALL_TIME,
                batch_id,
                now(),
            )
            quarantine_batch(store, make_raw_df(spark, SESSIONS, rows), batch_id)

        process_batch(history, 0)
        assert not store[QUARANTINE].exists()
        metrics = collect_task_metrics(
            spark, partial(process_batch, INCREMENTAL_ROWS, 1)
        )
        duplicates = store[STREAMED_SESSIONS.staged].read().filter("rows_seen > 1")
        assert collect_sorted_rows(
            duplicates, "session_id", "session_date", "rows_seen"
        ) == [(OLD_SESSION_ID, LOAD_DATE, 3)]
        assert (
            collect_sorted_rows(store[QUARANTINE].read(), "record_id")
            == [(OLD_SESSION_ID,)] * 3
        )
        return metrics

    assert_bounded_cost_growth(
        *measure_short_and_long_history(spark, tmp_path, measure)
    )


def test_single_customer_update_rewrites_one_partition(spark, store):
    def update_and_get_paths(customer_numbers):
        changes = [
            (n, "update", f"c{n}", None, None, None, None, now())
            for n in customer_numbers
        ]
        apply_customer_changes(store, make_df(spark, CUSTOMER_UPDATE_COLUMNS, changes))
        return set(store[catalog.CUSTOMER_STATES].paths())

    initial_paths = update_and_get_paths(range(100))
    assert (
        len(initial_paths) > 20 and len(initial_paths - update_and_get_paths([7])) == 1
    )

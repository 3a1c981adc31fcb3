from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pytest

from airtally.models import catalog
from airtally.models.analytics import build_analytics_from_feeds
from airtally.models.inputs import infer_period
from airtally.models.queries import user_analytics
from airtally.periods import Period
from airtally.plans.bookmarks import get_job_bookmark
from airtally.plans.verification import find_stale_rows
from airtally.plans.windowed_run import (
    JOB_NAME,
    TABLES,
    WindowedRun,
    run_day,
    run_window,
)
from airtally.quality.quarantine import NULL_ID, QUARANTINE, IssueCounts
from airtally.quality.validation import QualityGateError
from airtally.session import run_in_parallel
from airtally.sources.feeds import without_null_ids
from airtally.sources.tables import Store
from tests.building import make_feeds
from tests.comparing import collect_sorted_rows
from tests.dates import QUERIES
from tests.sample_feeds import (
    BILLING_ROWS,
    CUSTOMER_ROWS,
    FIRST_QUARTER,
    FIRST_QUARTER_ANALYTICS,
    SESSION_ROWS,
    MONTH_BOUNDARY_PERIOD,
)

AUDIT_COLUMNS = ("loaded_at", "updated_at", "refreshed_at", "detected_at")


@pytest.fixture
def feeds(spark):
    return make_feeds(spark, BILLING_ROWS, SESSION_ROWS, CUSTOMER_ROWS)


def stored(store, spec, *columns):
    return collect_sorted_rows(store[spec].read().drop(*AUDIT_COLUMNS), *columns)


def read_all_tables(store):
    return run_in_parallel(
        store.spark, *(partial(stored, store, spec) for spec in TABLES)
    )


def test_run_publishes_expected_rows_and_is_idempotent(feeds, store):
    issue_counts = run_window(feeds, store, FIRST_QUARTER, lookback_days=0)
    assert issue_counts == IssueCounts(
        null_id_rows=0,
        duplicate_transaction_ids=2,
        duplicate_session_ids=1,
        invalid_time_rows=2,
        captured_rows=9,
    )
    assert stored(store, catalog.USER_ANALYTICS) == FIRST_QUARTER_ANALYTICS
    assert (
        collect_sorted_rows(build_analytics_from_feeds(feeds, FIRST_QUARTER))
        == FIRST_QUARTER_ANALYTICS
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    store[catalog.USER_ANALYTICS].read(), "refreshed_at"
                )
            )
        )
        == 1
    )
    assert get_job_bookmark(store, JOB_NAME) == FIRST_QUARTER.end

    tables_before_rerun = read_all_tables(store)
    run_window(feeds, store, FIRST_QUARTER, lookback_days=0)
    assert read_all_tables(store) == tables_before_rerun


def test_partition_change_removes_stale_rows_and_backfill_restores_original(
    feeds, store
):
    first_run = WindowedRun(feeds, store, FIRST_QUARTER)
    second_run = WindowedRun(feeds, store, MONTH_BOUNDARY_PERIOD)
    first_run.run()
    january_paths = store[catalog.STG_BILLING].paths(["2024-01"])
    second_run.run()

    customer_months = [
        (customer_id, month.month)
        for customer_id, month, *_ in stored(store, catalog.AGG_MONTHLY_REVENUE)
    ]
    assert customer_months == [("c1", 1), ("c1", 2), ("c2", 1), ("c2", 4), ("c9", 3)]
    assert collect_sorted_rows(
        store[catalog.AGG_ARPU].read(), "customer_id", "arpu", "updated_at"
    ) == [
        ("c1", Decimal("1.01"), first_run.run_time),
        ("c2", 175, second_run.run_time),
        ("c9", 50, first_run.run_time),
    ]
    assert store[catalog.STG_BILLING].paths(["2024-01"]) == january_paths != []

    first_run.run()
    assert ("c2", 150) in stored(store, catalog.USER_ANALYTICS, "customer_id", "arpu")
    assert get_job_bookmark(store, JOB_NAME) == MONTH_BOUNDARY_PERIOD.end


def test_null_ids_are_quarantined_before_run_fails(spark, feeds, store):
    in_period_row = (None, "c1", "5.00", None, "2024-02-01 00:00:00")
    out_of_period_row = ("t9", None, "5.00", None, "2025-01-01 00:00:00")
    invalid_feeds = make_feeds(
        spark,
        [*BILLING_ROWS, in_period_row, out_of_period_row],
        SESSION_ROWS,
        CUSTOMER_ROWS,
    )
    for _ in range(2):
        with pytest.raises(QualityGateError, match="1 rows have a null id"):
            run_window(invalid_feeds, store, FIRST_QUARTER)
    assert (
        stored(store, catalog.STG_BILLING) == stored(store, catalog.STG_CUSTOMERS) == []
    )
    assert get_job_bookmark(store, JOB_NAME) is None

    run_window(feeds, store, FIRST_QUARTER)
    rules = stored(store, QUARANTINE, "rule")
    assert rules.count((NULL_ID,)) == 1 and len(rules) == 1 + 2 * 9
    assert stored(store, catalog.USER_ANALYTICS) == FIRST_QUARTER_ANALYTICS


def test_loads_only_late_rows_within_lookback_window(spark, store):
    late_rows = [
        ("one day", "c1", "1", None, "2024-05-09 00:00:00"),
        ("five days", "c1", "1", None, "2024-05-05 00:00:00"),
    ]
    feeds = make_feeds(spark, billing=late_rows)
    day = date(2024, 5, 10)
    assert run_day(feeds, store, day) == IssueCounts(0, 0, 0, 0, 0)
    assert stored(store, catalog.STG_BILLING, "transaction_id") == [("one day",)]
    run_window(feeds, store, Period.day(day), lookback_start=FIRST_QUARTER.start)
    assert stored(store, catalog.STG_BILLING, "transaction_id") == [
        ("five days",),
        ("one day",),
    ]


def test_lagging_feed_is_staged_but_blocks_publishing(spark, store):
    billing = [("t1", "c1", "1", None, "2024-05-10 17:59:59")]
    sessions = [("s1", "c1", "2024-05-10 18:00:00", None, 1)]
    feeds = make_feeds(spark, billing, sessions)
    day = date(2024, 5, 10)
    with pytest.raises(
        QualityGateError, match="no event in src_billing_transactions within 6:00:00"
    ):
        run_day(feeds, store, day, max_lag=timedelta(hours=6))
    assert stored(store, catalog.STG_BILLING, "transaction_id") == [("t1",)]
    assert (
        get_job_bookmark(store, JOB_NAME) is None
        and not store[catalog.USER_ANALYTICS].was_written()
    )
    WindowedRun(feeds, store, Period.day(day), max_lag=timedelta(hours=7)).publish()
    assert get_job_bookmark(store, JOB_NAME) == Period.day(day).end


def test_verification_reports_stale_rows_until_aggregates_are_refreshed(feeds, store):
    WindowedRun(feeds, store, FIRST_QUARTER).run()
    interrupted_run = WindowedRun(feeds, store, MONTH_BOUNDARY_PERIOD)
    interrupted_run.stage()
    assert set(collect_sorted_rows(find_stale_rows(store))) >= {
        ("agg_monthly_revenue", "c2,2024-03-01", "left_over"),
        ("agg_monthly_revenue", "c2,2024-04-01", "missing"),
        ("agg_arpu", "c2", "outdated"),
    }
    interrupted_run.aggregate()
    assert collect_sorted_rows(find_stale_rows(store)) == []


def with_write_failure(store, spec):
    """Return a new Store at the same path that raises OSError when the given table is overwritten."""
    failing_store = Store(store.spark, store.folder.path)
    failing_store[spec].overwrite = Mock(side_effect=OSError("the cluster went away"))
    return failing_store


def test_restart_recovers_from_write_failure_on_any_table(spark, tmp_path):
    reassigned_transaction = ("t5", "c3", "60.00", None, "2024-04-01 12:00:00")
    feeds = make_feeds(
        spark, [*BILLING_ROWS, reassigned_transaction], customers=CUSTOMER_ROWS
    )
    expected = collect_sorted_rows(
        build_analytics_from_feeds(
            feeds, Period(FIRST_QUARTER.start, MONTH_BOUNDARY_PERIOD.end)
        )
    )

    def fail_and_restart(failing_spec):
        store = Store(spark, str(tmp_path / failing_spec.name))
        WindowedRun(feeds, store, FIRST_QUARTER).run()
        published_rows = stored(store, catalog.USER_ANALYTICS)
        with pytest.raises(OSError):
            WindowedRun(
                feeds, with_write_failure(store, failing_spec), MONTH_BOUNDARY_PERIOD
            ).run()
        assert stored(store, catalog.USER_ANALYTICS) == published_rows
        assert get_job_bookmark(store, JOB_NAME) == FIRST_QUARTER.end

        WindowedRun(feeds, Store(spark, store.folder.path), MONTH_BOUNDARY_PERIOD).run()
        assert stored(store, catalog.USER_ANALYTICS) == expected
        for spec in (
            catalog.AGG_USER_REVENUE,
            catalog.AGG_ARPU,
            catalog.AGG_MONTHLY_REVENUE,
        ):
            assert ("c9",) not in stored(store, spec, "customer_id")

    specs_in_write_order = (
        catalog.STG_BILLING,
        catalog.AGG_MONTHLY_REVENUE,
        catalog.AGG_ARPU,
        catalog.USER_ANALYTICS,
    )
    run_in_parallel(
        spark, *(partial(fail_and_restart, spec) for spec in specs_in_write_order)
    )


def test_report_period_defaults_to_all_loaded_dates(spark, store):
    billing_rows = [
        (day, "c1", "1", None, f"{day} 00:00:00")
        for day in ("2020-01-01", "2031-06-13")
    ]
    for day, *_ in billing_rows:
        run_day(
            make_feeds(spark, billing_rows, customers=CUSTOMER_ROWS[:1]),
            store,
            date.fromisoformat(day),
        )
    report_df = user_analytics(spark, store.folder.path)
    assert collect_sorted_rows(report_df) == stored(
        store, catalog.USER_ANALYTICS
    ) and collect_sorted_rows(report_df, "total_revenue") == [(2,)]
    assert infer_period(spark, store.folder.path) == Period.of(
        "2020-01-01", "2031-06-14"
    )

from datetime import date
from decimal import Decimal

import pytest

from airtally.models import catalog
from airtally.operators.constraints import KeyViolation
from airtally.periods import Period
from airtally.plans.bookmarks import FEED_BOOKMARKS, NEVER_LOADED, get_catch_up_period
from airtally.plans.strict_run import run_strict
from airtally.quality.quarantine import QUARANTINE
from airtally.quality.validation import VALIDATION_RESULTS, QualityGateError
from tests.building import make_feeds
from tests.comparing import collect_sorted_rows
from tests.sample_feeds import BILLING_ROWS, CUSTOMER_ROWS, SESSION_ROWS

RUN_DATE = date(2024, 3, 31)
CLEAN_SESSIONS = SESSION_ROWS[:4]
CLEAN_CUSTOMERS = CUSTOMER_ROWS[:1]


def make_billing_row(transaction_id, day):
    return transaction_id, "c1", "1.00", None, f"{day} 12:00:00"


def test_failed_check_blocks_only_its_feed_and_publishing(spark, store):
    billing_rows = [*BILLING_ROWS, (None, "c1", "1.00", None, None)]
    with pytest.raises(QualityGateError) as exc_info:
        run_strict(
            make_feeds(spark, billing_rows, CLEAN_SESSIONS, CLEAN_CUSTOMERS),
            store,
            RUN_DATE,
        )

    failures = "duplicate_transaction_ids (3), null_primary_ids_billing (1)"
    assert str(exc_info.value) == f"src_billing_transactions failed {failures}"
    assert store[catalog.STG_SESSIONS].read().count() == 4
    assert (
        not store[catalog.STG_BILLING].was_written()
        and not store[catalog.PRECISE_USER_ANALYTICS].was_written()
    )
    assert collect_sorted_rows(
        store[FEED_BOOKMARKS].read(), "source_name", "last_processed_date"
    ) == [
        ("billing_transactions", NEVER_LOADED),
        ("customers", NEVER_LOADED),
        ("network_sessions", RUN_DATE),
    ]

    repaired_rows = [
        make_billing_row("a", "2024-01-01"),
        make_billing_row("b", "2024-02-01"),
        make_billing_row("c", "2024-03-01"),
        make_billing_row("d", RUN_DATE),
    ]
    run_strict(
        make_feeds(spark, repaired_rows, CLEAN_SESSIONS, CLEAN_CUSTOMERS),
        store,
        RUN_DATE,
    )
    assert (
        collect_sorted_rows(store[VALIDATION_RESULTS].read(), "status")
        == [("PASS",)] * 4
    )
    assert store[QUARANTINE].read().count() == 6
    published_df = store[catalog.PRECISE_USER_ANALYTICS].read()
    assert collect_sorted_rows(
        published_df, "customer_name", "arpu", "avg_data_per_session_mb"
    ) == [("  Ada O'Neil-Obi ", Decimal("1.333333333"), Decimal("2.505"))]


def test_repairing_one_of_two_blocked_feeds_keeps_quarantined_rows_of_both(
    spark, store
):
    for billing_rows in (BILLING_ROWS, [make_billing_row("a", "2024-01-01")]):
        with pytest.raises(QualityGateError):
            run_strict(
                make_feeds(spark, billing_rows, SESSION_ROWS, CLEAN_CUSTOMERS),
                store,
                RUN_DATE,
            )
    quarantine_counts_df = store[QUARANTINE].read().groupBy("source").count()
    assert collect_sorted_rows(quarantine_counts_df) == [
        ("billing_transactions", 5),
        ("network_sessions", 2),
    ]


def test_later_run_catches_up_and_deletes_rows_missing_from_reloaded_period(
    spark, store
):
    dates_by_id = {
        "before the lookback": "2024-03-27",
        "voided": "2024-03-28",
        "too early": "2024-04-01",
    }
    first_run_rows = [make_billing_row(key, day) for key, day in dates_by_id.items()]
    run_strict(
        make_feeds(spark, first_run_rows, customers=CLEAN_CUSTOMERS), store, RUN_DATE
    )
    second_run_rows = [
        make_billing_row("too late", "2024-03-27"),
        make_billing_row("missed day", "2024-04-10"),
    ]
    run_strict(
        make_feeds(spark, second_run_rows, customers=CUSTOMER_ROWS[3:]),
        store,
        date(2024, 4, 20),
    )

    assert collect_sorted_rows(store[catalog.STG_BILLING].read(), "transaction_id") == [
        ("before the lookback",),
        ("missed day",),
    ]
    assert store[VALIDATION_RESULTS].read().count() == 8
    assert collect_sorted_rows(
        store[catalog.PRECISE_USER_ANALYTICS].read(), "customer_id", "arpu"
    ) == [("c1", 2), ("c3", 0)]


def test_duplicate_customer_blocks_publishing(spark, store):
    with pytest.raises(KeyViolation, match="c2"):
        run_strict(make_feeds(spark, customers=CUSTOMER_ROWS), store, RUN_DATE)
    assert not store[catalog.PRECISE_USER_ANALYTICS].was_written()


def test_catch_up_period_is_empty_when_run_date_is_far_behind_bookmark():
    assert get_catch_up_period(date(2024, 3, 4), RUN_DATE, 3) == Period.of(
        "2024-03-01", "2024-04-01"
    )
    assert get_catch_up_period(date(2024, 6, 1), RUN_DATE, 3) == Period.of(
        "2024-04-01", "2024-04-01"
    )

"""Boundary-case tests for the audit queries, with hand-computed expected results."""

from datetime import date

import pytest

from airtally.periods import Period, instant
from tests.building import write_tables
from tests.comparing import collect_sorted_rows
from tests.dates import QUERIES

BILLING = "billing_transactions"
SESSIONS = "network_sessions"


def march_timestamp(day_and_time):
    return instant(f"2026-03-{day_and_time}")


def make_billing_row(transaction_id, amount, event_time, ingested_at, owner="c1"):
    return (
        transaction_id,
        owner,
        amount,
        "NGN",
        event_time and f"2026-03-{event_time}",
        march_timestamp(ingested_at),
    )


def run(run_id, started_at, start_day, end_day, lookback_days=0):
    return (
        run_id,
        "scheduled",
        march_timestamp(started_at),
        march_timestamp(start_day),
        march_timestamp(end_day),
        None,
        lookback_days,
    )


# Run 1 reads 1 March, run 2 reads 1 and 2 March, and run 3 reprocesses 1 March. No run covers later dates.
LOAD_RUN_ROWS = [
    run(1, "02 06:00", "01", "02"),
    run(2, "03 06:00", "02", "03", 1),
    run(3, "04 06:00", "01", "02"),
]
BILLING_ROWS = [
    make_billing_row("undone", "10", "01 12:00:00", "01 12:00"),
    make_billing_row("undone", "11", "02 00:00:00", "02 00:00"),
    make_billing_row("resent", "20", "02 10:00:00", "02 10:00"),
    make_billing_row("resent", "20", "02 10:00:00", "05 10:00"),
    make_billing_row("late", "30", "02 23:59:59", "03 06:00"),
    make_billing_row("skipped", "40", "05 00:00:00", "05 00:00", owner="stranger"),
    make_billing_row(None, "50", "02 01:00:00", "02 23:59:59"),
    make_billing_row("undated", None, None, "01 00:00"),
]
SESSION_ROWS = [
    (
        "s1",
        "c1",
        "2036-01-01 00:00:10",
        "2036-01-01 00:00:09",
        "1",
        march_timestamp("02 05:00"),
    ),
    ("s1", "c2", "n/a", None, "1", march_timestamp("02 05:00")),
]
CUSTOMER_ROWS = [("c1", "ada", None, None, None, march_timestamp("01"))]


def tables(folder, runs=LOAD_RUN_ROWS, billing_rows=BILLING_ROWS):
    feeds = {
        "src_billing_transactions": billing_rows,
        "src_network_sessions": SESSION_ROWS,
        "src_customers": CUSTOMER_ROWS,
    }
    return write_tables(folder, load_runs=runs, **feeds)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    data_dir = tables(tmp_path_factory.mktemp("audits"))
    return lambda query_name, where="true", **options: collect_sorted_rows(
        QUERIES[query_name](spark, data_dir, **options).filter(where)
    )


def test_rerunning_old_window_restores_stale_version(ask):
    assert ask("replay_load_runs") == [
        ("resent", "c1", 20, march_timestamp("02 10:00"), 2),
        ("undone", "c1", 10, march_timestamp("01 12:00"), 3),
    ]
    assert ask("backfill_regressions") == [
        (
            "undone",
            "c1",
            10,
            march_timestamp("01 12:00"),
            3,
            "c1",
            11,
            march_timestamp("02"),
        )
    ]


def test_blocked_run_does_not_advance_watermark(ask):
    assert ask("null_id_gate") == [
        (n, int(n == 2), 0, 0, n != 2, march_timestamp("02")) for n in (1, 2, 3)
    ]


def test_validation_gate_counts_rows_ingested_by_end_of_day_per_feed(ask):
    assert ask(
        "validation_gate", period=Period(march_timestamp("01"), march_timestamp("03"))
    ) == [
        (date(2026, 3, 1), "src_billing", True, None),
        (date(2026, 3, 1), "src_network_sessions", True, None),
        (
            date(2026, 3, 2),
            "src_billing",
            False,
            "duplicate_transaction_ids (1), null_primary_ids_billing (1)",
        ),
        (date(2026, 3, 2), "src_network_sessions", False, "duplicate_session_ids (1)"),
    ]


def test_feed_is_stale_one_second_past_threshold_or_without_valid_event_time(ask):
    assert ask("feed_freshness", "run_id < 3") == [
        (
            1,
            BILLING,
            march_timestamp("02"),
            march_timestamp("02"),
            21_600,
            21_600,
            False,
        ),
        (1, SESSIONS, march_timestamp("02 05:00"), None, 3_600, None, True),
        (
            2,
            BILLING,
            march_timestamp("02 23:59:59"),
            march_timestamp("02 10:00"),
            21_601,
            72_000,
            True,
        ),
        (2, SESSIONS, march_timestamp("02 05:00"), None, 90_000, None, True),
    ]


def test_row_ingested_at_start_of_last_covering_run_is_late(ask):
    assert ask("late_arrival_audit") == [
        (
            BILLING,
            "late",
            "c1",
            march_timestamp("02 23:59:59"),
            march_timestamp("03 06:00"),
            21_601,
            "late",
        ),
        (
            BILLING,
            "resent",
            "c1",
            march_timestamp("02 10:00"),
            march_timestamp("05 10:00"),
            259_200,
            "late",
        ),
        (
            BILLING,
            "skipped",
            "stranger",
            march_timestamp("05"),
            march_timestamp("05"),
            0,
            "no_run",
        ),
    ]


def test_lookback_counts_calendar_days(ask):
    expected = [
        (BILLING, 0, 5, 2, 50),
        (BILLING, 1, 6, 1, 20),
        (BILLING, 2, 6, 1, 20),
        (BILLING, 3, 7, 0, 0),
    ]
    assert (
        ask("lookback_coverage", f"source = '{BILLING}' AND lookback_days < 4")
        == expected
    )


def test_reconciliation_assigns_one_outcome_per_raw_row(ask):
    assert ask("load_reconciliation", "row_count > 0") == [
        (BILLING, "no_time", 1, 0),
        (BILLING, "null_id", 1, 50),
        (BILLING, "orphan", 1, 40),
        (BILLING, "published", 3, 61),
        (BILLING, "superseded", 2, 30),
        (SESSIONS, "no_time", 1, 1),
        (SESSIONS, "outside_window", 1, 1),
    ]


def test_source_profile_reports_column_statistics(ask):
    start = instant("2036-01-01 00:00:10")
    end = instant("2036-01-01 00:00:09")
    assert [
        row[1:] for row in ask("profile_sources", "table_name = 'src_network_sessions'")
    ] == [
        ("customer_id", 2, 0, 2, None, None, None, None, None),
        ("data_used_mb", 2, 0, 1, None, None, None, None, None),
        ("end_time", 2, 1, 1, None, 0, end, end, 1),
        ("session_id", 2, 0, 1, 1, None, None, None, None),
        ("start_time", 2, 0, 2, None, 1, start, start, None),
    ]


def test_distinguishes_exact_duplicates_from_conflicts(ask):
    assert ask("duplicate_conflicts") == [
        (BILLING, "resent", 2, 1, "exact_copy"),
        (BILLING, "undone", 2, 2, "value_changed"),
        (SESSIONS, "s1", 2, 2, "owner_changed"),
    ]


def test_defects_are_counted_by_ingestion_date(ask):
    assert [
        (source, day.day, *counts)
        for source, day, *counts in ask("daily_quality_trend")
    ] == [
        (BILLING, 1, 2, 0, 1, 1, 0, 0),
        (BILLING, 2, 3, 1, 0, 0, 0, 1),
        (BILLING, 3, 1, 0, 0, 0, 0, 0),
        (BILLING, 5, 2, 0, 0, 0, 0, 1),
        (SESSIONS, 2, 2, 0, 0, 1, 1, 1),
    ]


def test_ongoing_outage_has_null_end_time(ask):
    resolved_outages = [
        (BILLING, march_timestamp("01"), march_timestamp("01 12:00"), 43_200),
        (BILLING, march_timestamp("01 12:00"), march_timestamp("02"), 43_200),
    ]
    assert (
        ask("delivery_outages", as_of=march_timestamp("02 06:00")) == resolved_outages
    )
    assert ask("delivery_outages", as_of=march_timestamp("02 06:00:01")) == [
        *resolved_outages,
        (BILLING, march_timestamp("02"), None, 21_601),
    ]


def test_backfill_windows_predict_recovered_revenue(spark, tmp_path):
    duplicate_for_complete_day = make_billing_row(
        "undone", "10", "01 12:00:00", "09 00:00"
    )
    billing_rows = [*BILLING_ROWS, duplicate_for_complete_day]

    def compute_staged_revenue(runs):
        staged_df = QUERIES["replay_load_runs"](
            spark, tables(tmp_path, runs, billing_rows)
        )
        return sum(amount for (amount,) in collect_sorted_rows(staged_df, "amount"))

    initial_revenue = compute_staged_revenue(LOAD_RUN_ROWS)
    windows = collect_sorted_rows(QUERIES["backfill_windows"](spark, str(tmp_path)))
    assert windows == [
        (march_timestamp("02"), march_timestamp("03"), 1, 1, 31, 0),
        (march_timestamp("05"), march_timestamp("06"), 1, 0, 40, 0),
    ]
    backfill_runs = [
        (10 + n, "manual", march_timestamp("20"), start, end, None, 0)
        for n, (start, end, *_) in enumerate(windows)
    ]
    assert (
        compute_staged_revenue(LOAD_RUN_ROWS + backfill_runs) - initial_revenue
        == 31 + 40
    )
    assert collect_sorted_rows(QUERIES["backfill_windows"](spark, str(tmp_path))) == []

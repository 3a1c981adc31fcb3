"""Test reports against hand-computed results on small inputs. No period is passed, so each must include all input rows."""

from datetime import date
from decimal import Decimal

import pytest

from airtally.cli import QUERIES
from airtally.periods import Period, instant
from tests.building import write_tables
from tests.comparing import collect_sorted_rows

INGESTED_AT = "2028-01-01"


def make_billing_row(transaction_id, owner, amount, day):
    return transaction_id, owner, amount, None, f"2027-{day} 00:00:00", INGESTED_AT


def session(session_id, owner, start, end=None, megabytes="1"):
    return (
        session_id,
        owner,
        f"2027-{start}",
        end and f"2027-{end}",
        megabytes,
        INGESTED_AT,
    )


def customer(customer_id, country="Ghana", since=None):
    return customer_id, "name", None, country, since, INGESTED_AT


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        name, transactions=(), sessions=(), customers=(), extract=(), **options
    ):
        feeds = {
            "src_billing_transactions": transactions,
            "src_network_sessions": sessions,
            "src_customers": customers,
        }
        return collect_sorted_rows(
            QUERIES[name](
                spark,
                write_tables(tmp_path, src_billing_reextract=extract, **feeds),
                **options,
            )
        )

    return run_report


def test_reextract_is_compared_with_all_stored_transactions(report):
    stored = [
        make_billing_row(key, "c1", "5", "05-10")
        for key in ("amount", "owner", "same", "time", "void")
    ]
    extract = [
        make_billing_row("amount", "c1", "7", "05-10"),
        make_billing_row("moved", "c1", "5", "05-01"),
        make_billing_row("new", "c1", "3", "05-31"),
        make_billing_row("outside", "c1", "3", "06-01"),
        make_billing_row("owner", "c2", "5", "05-10"),
        make_billing_row("same", "c1", "5", "05-10"),
        make_billing_row("time", "c1", "5", "05-09"),
    ]
    stored = [*stored, make_billing_row("moved", "c1", "5", "04-30")]
    month = Period.of("2027-05-01", "2027-06-01")
    assert report("reextract_differences", stored, extract=extract, month=month) == [
        ("amount", "amount_changed", "c1", "c1", 2),
        ("moved", "moved_in", "c1", "c1", 0),
        ("new", "new", None, "c1", 3),
        ("owner", "owner_changed", "c1", "c2", 0),
        ("time", "time_changed", "c1", "c1", 0),
        ("void", "voided", "c1", None, -5),
    ]


def test_hourly_load_prorates_usage_and_adjacent_sessions_do_not_overlap(report):
    sessions = [
        session("a", "c1", "01-01 00:30:00", "01-01 01:30:00", "10"),
        session("b", "c1", "01-01 01:30:00", "01-01 02:00:00", "3"),
        session("c", "c2", "01-01 00:59:59", "01-01 01:00:00", "1"),
        session("backwards", "c2", "01-01 05:00:00", "01-01 04:00:00"),
    ]
    assert report("hourly_network_load", sessions=sessions) == [
        (instant("2027-01-01 00:00"), 2, 1801, 2, pytest.approx(6)),
        (instant("2027-01-01 01:00"), 2, 3600, 1, pytest.approx(8)),
    ]


def test_inactivity_spell_requires_thirty_full_inactive_days(report):
    transactions = [
        make_billing_row("1", "a", "1", "01-01"),
        make_billing_row("2", "b", "1", "01-01"),
        make_billing_row("3", "b", "1", "01-31"),
    ]
    sessions = [
        session("1", "a", "02-01 00:00:00"),
        session("2", "a", "03-02 00:00:00"),
    ]
    expected = [
        ("a", date(2027, 1, 1), date(2027, 2, 1), 30),
        ("b", date(2027, 1, 31), None, 30),
    ]
    assert report("inactivity_spells", transactions, sessions) == expected


def test_classifies_all_revenue_movement_types(report):
    amounts = {"a": (5, 7, 7), "b": (5, -1, 2), "c": (0, 4, 3)}
    transactions = [
        make_billing_row(f"{key}{n}", key, amounts[key][n - 1], f"0{n}-01")
        for key in amounts
        for n in (1, 2, 3)
    ]
    assert [
        (month.month, *rest)
        for month, *rest in report("monthly_revenue_movements", transactions)
    ] == [
        (2, "grew", 1, 2),
        (2, "lost", 1, -6),
        (2, "new", 1, 4),
        (3, "flat", 1, 0),
        (3, "returned", 1, 3),
        (3, "shrank", 1, -1),
    ]


def test_subtotals_count_each_customer_once(report):
    transactions = [
        make_billing_row("1", "a", "0.02", "01-31"),
        make_billing_row("2", "a", "0.03", "02-01"),
    ]
    rows = report(
        "monthly_country_kpis",
        transactions,
        [session("1", "stranger", "02-01 00:00:00")],
        [customer("a")],
    )
    assert [(*row[:3], *map(str, row[3:])) for row in rows] == [
        ("country", "all", "Ghana", "0.05", "0.00", "0", "1", "1", "0.05"),
        ("country", "all", "Unknown", "0.00", "1.00", "1", "0", "1", "0.00"),
        ("month", "2027-01", "all", "0.02", "0.00", "0", "1", "1", "0.02"),
        ("month", "2027-02", "all", "0.03", "1.00", "1", "1", "2", "0.02"),
        ("month_country", "2027-01", "Ghana", "0.02", "0.00", "0", "1", "1", "0.02"),
        ("month_country", "2027-02", "Ghana", "0.03", "0.00", "0", "1", "1", "0.03"),
        ("month_country", "2027-02", "Unknown", "0.00", "1.00", "1", "0", "1", "0.00"),
        ("total", "all", "all", "0.05", "1.00", "1", "1", "2", "0.03"),
    ]


def test_cohort_has_a_row_for_every_month_since_signup(report):
    customers = [customer(key, since="2027-01-31 23:59:59") for key in "ab"]
    customers += [customer("c", since="2027-03-01 00:00:00"), customer("undated")]
    transactions = [
        make_billing_row("1", "a", "5", "01-31"),
        make_billing_row("2", "undated", "9", "02-01"),
    ]
    rows = report(
        "signup_cohort_retention",
        transactions,
        [session(key, key, "03-01 00:00:00") for key in "ab"],
        customers,
    )
    expected = [
        (1, 1, 2, 1, 5, 0.5),
        (1, 2, 2, 0, 0, 0),
        (1, 3, 2, 2, 0, 1),
        (3, 3, 1, 0, 0, 0),
    ]
    assert [
        (cohort.month, month.month, *rest) for cohort, month, *rest in rows
    ] == expected


def test_extreme_outlier_masks_milder_outlier_for_only_one_iteration(report):
    usage_by_session = {f"s{n}": "10" for n in range(20)} | {
        "extreme": "10000000",
        "mild": "20",
    }
    sessions = [
        session(key, "a", "01-01 00:00:00", "01-01 00:00:10", usage_mb)
        for key, usage_mb in usage_by_session.items()
    ]
    outliers = [("extreme", "a", "short", 1e6, 1), ("mild", "a", "short", 2, 2)]
    assert report("usage_rate_outliers", sessions=sessions) == outliers


def test_orphan_id_is_repaired_only_if_exactly_one_customer_matches(report):
    transactions = [
        make_billing_row(customer_id, customer_id, "2.50", "01-01")
        for customer_id in ("007 ", "008", "70", "0")
    ]
    repairs = report(
        "orphan_id_repairs",
        transactions,
        customers=[customer(key) for key in ("7", "8", "08", "")],
    )
    assert repairs == [("007 ", "7", Decimal("2.50"), 0)]

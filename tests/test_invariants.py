"""Cross-table reconciliation checks that must hold for any input data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from airtally.folders import materialize
from airtally.models import analytics, metrics, profiles
from airtally.models.inputs import read_staged_tables
from airtally.models.staging import stage
from airtally.quality.corrections import compute_restatements
from airtally.sources.feeds import BILLING, CUSTOMERS, SESSIONS, read_raw
from tests.comparing import collect_sorted_rows
from tests.dates import HISTORY

TOTAL_COLUMNS = (
    "total_revenue",
    "total_transactions",
    "total_data_used_mb",
    "total_sessions",
)


@pytest.fixture(scope="module")
def staged(spark, awkward_data):
    return [materialize(df) for df in read_staged_tables(spark, awkward_data, HISTORY)]


def sum_totals(df):
    return collect_sorted_rows(df.agg(*map(F.sum, TOTAL_COLUMNS)))


def test_staging_ignores_row_order_and_duplicates(spark, awkward_data, staged):
    for feed, expected in zip((CUSTOMERS, BILLING, SESSIONS), staged):
        raw_df = read_raw(spark, awkward_data, feed.table)
        assert collect_sorted_rows(
            stage(raw_df.union(raw_df).repartition(7), feed, HISTORY)
        ) == collect_sorted_rows(expected)


def test_customer_and_orphan_totals_reconcile_with_staged_facts(staged):
    facts = analytics.union_activity(*staged[1:])
    expected = collect_sorted_rows(
        facts.agg(
            F.sum("amount"),
            count("amount"),
            F.sum("data_used_mb"),
            count("data_used_mb"),
        )
    )
    published = analytics.build_customer_analytics(*staged)
    orphans = analytics.find_orphan_customers(*staged)
    assert (
        sum_totals(
            published.select(*TOTAL_COLUMNS).union(orphans.select(*TOTAL_COLUMNS))
        )
        == expected
        != sum_totals(published)
    )
    assert sum_totals(analytics.build_analytics_for_all_ids(*staged)) == expected


def test_monthly_aggregates_roll_up_to_lifetime_metrics(staged):
    _, billing, sessions = staged
    revenue = metrics.compute_revenue_totals(billing)
    assert collect_sorted_rows(
        metrics.revenue_metrics(metrics.monthly_revenue(billing)), *revenue.columns
    ) == collect_sorted_rows(revenue)
    usage = metrics.compute_usage_metrics(sessions)
    assert collect_sorted_rows(
        metrics.usage_metrics_from_months(metrics.monthly_usage(sessions))
    ) == collect_sorted_rows(usage)
    assert all(
        total == sum(bucket_counts)
        for total, *bucket_counts in collect_sorted_rows(
            usage, "total_sessions", *metrics.BUCKET_COUNT_COLUMNS
        )
    )


def test_restatements_reconcile_month_close_with_staged_revenue(
    spark, awkward_data, staged
):
    restatements = collect_sorted_rows(
        compute_restatements(read_raw(spark, awkward_data, BILLING.table), HISTORY)
    )
    restated_revenue = [
        (month, at_close + late + corrected - moved)
        for month, at_close, late, corrected, moved, _ in restatements
    ]
    assert restated_revenue == collect_sorted_rows(
        metrics.monthly_revenue(staged[1]).groupBy("revenue_month").sum("total_revenue")
    )


def test_open_profile_versions_match_active_profiles(spark, awkward_data, staged):
    states = profiles.build_state_history(
        staged[0], read_raw(spark, awkward_data, "src_customer_updates")
    )
    columns = ("customer_id", *analytics.PROFILE_COLUMNS)
    open_versions = profiles.build_profile_versions(states).filter(isnull("valid_to"))
    assert collect_sorted_rows(open_versions, *columns) == collect_sorted_rows(
        profiles.get_active_profiles(profiles.latest_states(states)), *columns
    )

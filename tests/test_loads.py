"""Tests for individual table loads: idempotency, out-of-order batches and constraint enforcement."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, upper

from airtally.models import catalog
from airtally.models.analytics import build_analytics_from_feeds
from airtally.models.metrics import label_sessions
from airtally.models.staging import stage, stage_with_ingestion_time
from airtally.periods import Period, instant, now
from airtally.plans import fact_loads
from airtally.plans.aggregates import refresh_aggregates
from airtally.plans.customer_loads import (
    apply_customer_changes,
    read_current_customers,
    upsert_customers,
)
from airtally.plans.lineage import (
    BILLING_TABLES,
    BILLING_TABLES_WITH_INGESTION_TIME,
    INGESTION_ORDER,
)
from airtally.sources.feeds import BILLING, CUSTOMER_UPDATE_COLUMNS, CUSTOMERS, SESSIONS
from airtally.statements import render_statement
from tests.building import make_df, make_raw_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.dates import QUERIES
from tests.sample_feeds import (
    BILLING_ROWS,
    CUSTOMER_ROWS,
    FIRST_QUARTER,
    SESSION_ROWS,
    MONTH_BOUNDARY_PERIOD,
)

MONTHLY_ONLY = replace(BILLING_TABLES, lifetime=())


def stage_sample_billing(spark, period):
    return stage(make_raw_df(spark, BILLING, BILLING_ROWS), BILLING, period)


def read_revenue_by_month(store):
    refresh_aggregates(store, [MONTHLY_ONLY], now())
    rows = collect_sorted_rows(
        store[catalog.AGG_MONTHLY_REVENUE].read(),
        "customer_id",
        "revenue_month",
        "total_revenue",
    )
    return {
        (customer_id, month.month): float(revenue)
        for customer_id, month, revenue in rows
    }


@pytest.mark.parametrize(
    "name",
    [
        "stg_billing",
        "stg_sessions",
        "stg_customers",
        "snapshot_customers",
        "apply_customer_updates",
    ],
)
def test_load_is_idempotent(spark, store, awkward_data, name):
    QUERIES[name](spark, awkward_data, store=store)
    assert_matches_sql(
        QUERIES[name](spark, awkward_data, store=store),
        render_statement(name),
        awkward_data,
    )


def test_replaying_original_batch_preserves_corrections_regardless_of_event_time(
    spark, store
):
    originals = [
        (key, "c1", "1.00", None, "2026-05-10 12:00:00", "2026-05-11")
        for key in ("earlier", "later", "same")
    ]
    corrected_dates = {
        "earlier": "2026-05-01",
        "later": "2026-05-20",
        "same": "2026-05-10",
    }
    corrections = [
        (key, "c1", "2.00", None, f"{day} 12:00:00", "2026-07-01")
        for key, day in corrected_dates.items()
    ]
    for rows in (originals, corrections, originals):
        batch = stage_with_ingestion_time(
            make_df(spark, BILLING.landed_columns, rows), BILLING
        )
        fact_loads.upsert_facts(
            store, BILLING_TABLES_WITH_INGESTION_TIME, batch, now(), INGESTION_ORDER
        )
    stored_rows = collect_sorted_rows(
        store[BILLING_TABLES_WITH_INGESTION_TIME.staged].read(),
        "transaction_id",
        "amount",
        "transaction_ts",
    )
    assert stored_rows == [
        (key, 2, instant(f"{day} 12:00:00")) for key, day in corrected_dates.items()
    ]


def test_versioned_upsert_of_older_window_preserves_corrections(spark, store):
    for period in (MONTH_BOUNDARY_PERIOD, FIRST_QUARTER):
        fact_loads.upsert_facts(
            store,
            MONTHLY_ONLY,
            stage_sample_billing(spark, period),
            now(),
            version=["transaction_ts"],
        )
    assert read_revenue_by_month(store) == {
        ("c1", 1): 1,
        ("c1", 2): 1.01,
        ("c2", 1): 0,
        ("c2", 4): 350,
        ("c9", 3): 50,
    }


def test_single_refresh_applies_pending_changes_from_multiple_loads(spark, store):
    fact_loads.upsert_facts(
        store, MONTHLY_ONLY, stage_sample_billing(spark, FIRST_QUARTER), now()
    )
    assert len(read_revenue_by_month(store)) == 5

    cleared_period = Period.of("2024-01-10", "2024-04-01")
    fact_loads.replace_fact_window(
        store,
        MONTHLY_ONLY,
        stage_sample_billing(spark, cleared_period).limit(0),
        cleared_period,
        now(),
    )
    fact_loads.insert_missing_facts(
        store, MONTHLY_ONLY, stage_sample_billing(spark, MONTH_BOUNDARY_PERIOD), now()
    )
    older_version = stage_sample_billing(spark, Period.of("2024-03-30", "2024-04-01"))
    fact_loads.insert_missing_facts(store, MONTHLY_ONLY, older_version, now())
    assert read_revenue_by_month(store) == {("c1", 1): 1, ("c2", 4): 350}
    assert store[MONTHLY_ONLY.pending].parts() == []


def test_upsert_without_existing_aggregates_rewrites_only_affected_months(spark, store):
    january = Period.of("2024-01-01", "2024-02-01")
    table = store[catalog.STG_BILLING]
    for period in (FIRST_QUARTER, january):
        fact_loads.upsert_facts(
            store, MONTHLY_ONLY, stage_sample_billing(spark, period), now()
        )
    january_files = table.paths(["2024-01"])
    fact_loads.upsert_facts(
        store, MONTHLY_ONLY, stage_sample_billing(spark, MONTH_BOUNDARY_PERIOD), now()
    )
    assert table.paths(["2024-01"]) == january_files != []
    assert read_revenue_by_month(store) == {
        ("c1", 1): 1,
        ("c1", 2): 1.01,
        ("c2", 1): 0,
        ("c2", 4): 350,
        ("c9", 3): 50,
    }


def test_session_buckets_table_rejects_invalid_labels(spark, store):
    labeled_df = label_sessions(
        stage(make_raw_df(spark, SESSIONS, SESSION_ROWS), SESSIONS, FIRST_QUARTER)
    )
    uppercased_df = labeled_df.withColumns(
        {"session_bucket": upper("session_bucket"), "updated_at": lit(now())}
    )
    with pytest.raises(
        PySparkException, match="session_bucket breaks the rule allowed_value"
    ):
        store[catalog.SESSION_BUCKETS].overwrite(uppercased_df)


def test_upsert_retains_customers_missing_from_feed(spark, store):
    for rows in (CUSTOMER_ROWS[:2], CUSTOMER_ROWS[2:3]):
        upsert_customers(
            store, stage(make_raw_df(spark, CUSTOMERS, rows), CUSTOMERS), now()
        )
    assert collect_sorted_rows(
        store[catalog.STG_CUSTOMERS].read(), "customer_name"
    ) == [("Ada O'Neil-Obi",), ("Bola Ade",)]


def test_late_arriving_change_does_not_restore_deleted_customer(spark, store):
    def apply_change(update_id, change_type, day):
        change = (update_id, change_type, "c1", "ada", None, None, None, day)
        apply_customer_changes(store, make_df(spark, CUSTOMER_UPDATE_COLUMNS, [change]))
        return collect_sorted_rows(
            read_current_customers(store), "customer_name", "updated_at"
        )

    assert apply_change(2, "delete", "2024-02-01") == []
    assert apply_change(1, "insert", "2024-02-01") == []
    assert apply_change(0, "insert", "2024-03-01") == [("Ada", instant("2024-03-01"))]

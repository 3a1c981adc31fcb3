"""Ad hoc updates to the warehouse job's store. Each function publishes its result and is safe to retry on failure."""

from pyspark.sql import DataFrame

from airtally.folders import ScratchFolder
from airtally.models.catalog import USER_ANALYTICS
from airtally.models.staging import stage
from airtally.periods import Period, now
from airtally.plans.aggregates import refresh_aggregates
from airtally.plans.customer_loads import apply_customer_changes
from airtally.plans.fact_loads import insert_missing_facts, replace_fact_window
from airtally.plans.lineage import BILLING_TABLES, FACT_TABLES
from airtally.plans.publishing import replace_warehouse
from airtally.quality.quarantine import (
    find_duplicates,
    find_null_ids,
    quarantine,
    report_issues,
)
from airtally.sources.feeds import BILLING, FeedRows
from airtally.sources.tables import Store


def correct_billing(store: Store, extract_df: DataFrame, window: Period) -> None:
    """Replace a window of staged billing with a re-extract, deleting voided charges and updating moved ones.

    Rows with a null or duplicate id are quarantined alongside earlier quarantine records and do not block the load.
    """
    store[USER_ANALYTICS].require_written()
    run_time = now()
    with ScratchFolder(store.spark) as scratch:
        issues_df = find_null_ids(extract_df, BILLING, window).union(
            find_duplicates(extract_df, BILLING, scratch, window)
        )
        report_issues(quarantine(store, issues_df, f"{window} correction", run_time))
    replace_fact_window(
        store, BILLING_TABLES, stage(extract_df, BILLING, window), window, run_time
    )
    refresh_and_publish(store)


def backfill_missing_facts(store: Store, feeds: FeedRows, period: Period) -> None:
    """Backfill the ids in ``period`` that are missing from staging. Unlike a rerun, this never overwrites corrections."""
    store[USER_ANALYTICS].require_written()
    for facts in FACT_TABLES:
        insert_missing_facts(
            store, facts, stage(feeds[facts.feed], facts.feed, period), now()
        )
    refresh_and_publish(store)


def apply_change_log(store: Store, updates_df: DataFrame) -> None:
    """Apply customer CDC inserts, updates and deletes to the published table. Changes persist across later runs."""
    store[USER_ANALYTICS].require_written()
    apply_customer_changes(store, updates_df)
    replace_warehouse(store, now())


def refresh_and_publish(store: Store, rebuild: bool = False) -> None:
    """Refresh the aggregates from staging, in full if ``rebuild`` is set, and publish."""
    run_time = now()
    refresh_aggregates(store, FACT_TABLES, run_time, rebuild)
    replace_warehouse(store, run_time)

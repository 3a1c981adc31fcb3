"""The strict warehouse job, for feeds that are expected to be clean.

Unlike the windowed job, it validates full tables, blocks feeds with duplicates, reads from each feed's bookmark, deletes
staged rows no longer in the source, rebuilds all aggregates and stores ratios to nine decimal places. It requires a
dedicated store.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtally.folders import ScratchFolder
from airtally.functions.numbers import HIGH_PRECISION_TYPE
from airtally.models import catalog
from airtally.models.analytics import with_metrics
from airtally.models.metrics import compute_arpu_all_customers
from airtally.models.windows import FeedWindow
from airtally.operators.constraints import require_unique_key
from airtally.periods import now
from airtally.plans.aggregates import refresh_aggregates
from airtally.plans.bookmarks import (
    FEED_BOOKMARKS,
    get_catch_up_period,
    get_feed_bookmark,
    seed_feed_bookmarks,
    set_feed_bookmarks,
)
from airtally.plans.customer_loads import replace_customer_snapshot
from airtally.plans.fact_loads import replace_fact_window
from airtally.plans.lineage import FACT_TABLES, FactTables
from airtally.plans.publishing import merge_into_warehouse
from airtally.quality.quarantine import QUARANTINE, quarantine, run_full_table_checks
from airtally.quality.validation import (
    VALIDATION_RESULTS,
    QualityGateError,
    get_blocked_feeds,
    log_validation,
)
from airtally.session import run_in_parallel
from airtally.sources.feeds import CUSTOMERS, FACT_FEEDS, Feed, FeedRows
from airtally.sources.tables import Store

LOOKBACK_DAYS = 3


def run_strict(
    feeds: FeedRows, store: Store, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> None:
    """Validate, stage and publish all data through the end of ``run_date``.

    A fact feed that fails validation is not staged. The other feeds still are, but ``QualityGateError`` is raised
    before any aggregate is updated.
    """
    run_time = now()
    store.create(
        VALIDATION_RESULTS, QUARANTINE, FEED_BOOKMARKS, catalog.PRECISE_USER_ANALYTICS
    )
    validation_results, _ = run_in_parallel(
        store.spark,
        partial(log_validation, store, feeds, run_date),
        partial(replace_customer_snapshot, store, feeds[CUSTOMERS]),
    )
    blocked_feeds = get_blocked_feeds(validation_results, run_date)
    for feed in blocked_feeds:
        _quarantine_whole_table(store, feeds[feed], feed, run_date, run_time)
    valid_feeds = {
        feed: feeds[feed] for feed in FACT_FEEDS if feed not in blocked_feeds
    }
    catch_up(valid_feeds, store, run_date, run_time, lookback_days)
    if blocked_feeds:
        raise QualityGateError(
            "; ".join(
                f"{feed.table} failed {failures}"
                for feed, failures in blocked_feeds.items()
            )
        )
    _rebuild_and_merge(store, run_time)


def catch_up(
    feeds: FeedRows,
    store: Store,
    run_date: date,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Restage each given fact feed from its bookmark minus the lookback through ``run_date``, covering any missed days."""

    def restage(facts: FactTables) -> None:
        period = get_catch_up_period(
            get_feed_bookmark(store, facts.feed), run_date, lookback_days
        )
        with ScratchFolder(store.spark) as scratch:
            window = FeedWindow(feeds[facts.feed], facts.feed, period, scratch)
            replace_fact_window(store, facts, window.staged(), period, run_time)

    seed_feed_bookmarks(store, run_time)
    facts_to_load = [facts for facts in FACT_TABLES if facts.feed in feeds]
    if facts_to_load:
        run_in_parallel(
            store.spark, *(partial(restage, facts) for facts in facts_to_load)
        )
        set_feed_bookmarks(
            store, [facts.feed for facts in facts_to_load], run_date, run_time
        )


def _quarantine_whole_table(
    store: Store, df: DataFrame, feed: Feed, run_date: date, run_time: datetime
) -> None:
    """Run full-table checks on a feed and quarantine the failing rows.

    Quarantine records are keyed by date and feed, so a rerun after fixing one feed preserves that feed's records.
    """
    with ScratchFolder(store.spark) as scratch:
        quarantine(
            store,
            run_full_table_checks({feed: df}, scratch),
            f"{run_date}/{feed.name}",
            run_time,
        )


def _rebuild_and_merge(store: Store, run_time: datetime) -> None:
    refresh_aggregates(store, FACT_TABLES, run_time, rebuild=True)

    snapshot_df = store[catalog.CUSTOMER_SNAPSHOT].read()
    customers_df = snapshot_df.withColumnsRenamed(
        {"name": "customer_name", "created_at": "customer_since"}
    )
    require_unique_key(customers_df, ["customer_id"])
    arpu_df = compute_arpu_all_customers(
        store[catalog.AGG_MONTHLY_REVENUE].read(), customers_df
    )
    store[catalog.AGG_ARPU_ALL_CUSTOMERS].overwrite(
        arpu_df.withColumn("updated_at", lit(run_time))
    )

    metric_specs = (
        catalog.AGG_USER_REVENUE,
        catalog.AGG_ARPU_ALL_CUSTOMERS,
        catalog.AGG_USER_USAGE,
        catalog.AGG_SESSION_DISTRIBUTION,
    )
    analytics_df = with_metrics(
        customers_df,
        *(store[spec].read() for spec in metric_specs),
        ratio_type=HIGH_PRECISION_TYPE,
    )
    merge_into_warehouse(store, analytics_df, run_time, catalog.PRECISE_USER_ANALYTICS)

"""Streaming jobs that maintain aggregates: the full warehouse, monthly revenue and monthly mismatches.

Each batch is staged and the aggregates are refreshed with the same steps as a windowed run. A superseded record
version is retracted from its previous customer and month, and late rows are never dropped.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from airtally.folders import ScratchFolder
from airtally.functions.numbers import AMOUNT_TYPE, GRAND_TOTAL_TYPE, total
from airtally.insights.customer_value import classify_one_sided_mismatch
from airtally.models.catalog import AGG_MONTHLY_REVENUE, AGG_MONTHLY_USAGE
from airtally.operators.constraints import Constraints
from airtally.operators.unions import union_all
from airtally.periods import Period, now
from airtally.plans.aggregates import refresh_aggregates
from airtally.plans.lineage import FactTables, View
from airtally.plans.publishing import replace_warehouse
from airtally.quality.quarantine import find_null_ids, quarantine
from airtally.session import run_in_parallel
from airtally.sources.feeds import BILLING, CUSTOMERS, FEEDS, SESSIONS, FeedRows
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store
from airtally.streaming.inbox import apply_batches, union_feeds, select_feed_rows
from airtally.streaming.staging import (
    STREAMED_BILLING,
    STREAMED_SESSIONS,
    stage_customer_batch,
    stage_fact_batch,
)

REVENUE_BY_MONTH = TableSpec(
    "revenue_by_month",
    {
        "revenue_month": "date",
        "revenue": GRAND_TOTAL_TYPE,
        "transactions": "bigint",
        "billed_customers": "bigint",
    },
    Constraints(key=("revenue_month",)),
    dated_by="revenue_month",
)
MONTHLY_MISMATCHES = TableSpec(
    "monthly_mismatches",
    {
        "customer_id": "string",
        "activity_month": "date",
        "revenue": AMOUNT_TYPE,
        "data_used_mb": AMOUNT_TYPE,
        "mismatch": "string",
    },
    Constraints(key=("customer_id", "activity_month")),
    dated_by="activity_month",
)


def start_warehouse(
    streams: FeedRows, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Maintain staging and all aggregates from the three feeds. Rows with a null id are quarantined and skipped."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            store.spark,
            partial(_load_customers_and_quarantine, store, period, batch, batch_id),
            partial(
                _load_facts,
                store,
                [STREAMED_BILLING, STREAMED_SESSIONS],
                period,
                batch,
                batch_id,
            ),
        )

    return apply_batches(union_feeds(streams), store, "warehouse", process_batch, every)


def publish_streamed(store: Store, run_time: datetime) -> None:
    """Overwrite the customer table with the data the streams have loaded so far."""
    replace_warehouse(store, run_time)


def load_available_and_publish(streams: FeedRows, store: Store, period: Period) -> None:
    """Load all files that have arrived since the last call, then publish."""
    start_warehouse(streams, store, period).awaitTermination()
    publish_streamed(store, now())


def start_monthly_revenue(
    billing: DataFrame, store: Store, period: Period, every: str | None = None
) -> StreamingQuery:
    """Maintain ``REVENUE_BY_MONTH`` from the billing stream."""
    view = View(REVENUE_BY_MONTH, (AGG_MONTHLY_REVENUE,), _aggregate_revenue_by_month)
    process_batch = partial(
        _load_facts,
        store,
        [replace(STREAMED_BILLING, lifetime=(), views=(view,))],
        period,
    )
    return apply_batches(
        union_feeds({BILLING: billing}),
        store,
        REVENUE_BY_MONTH.name,
        process_batch,
        every,
    )


def start_monthly_mismatches(
    billing: DataFrame,
    sessions: DataFrame,
    store: Store,
    period: Period,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``MONTHLY_MISMATCHES``: customer-months with only revenue or only usage in the data loaded so far."""
    view = View(
        MONTHLY_MISMATCHES,
        (AGG_MONTHLY_REVENUE, AGG_MONTHLY_USAGE),
        _find_monthly_mismatches,
    )
    all_facts = [
        replace(facts, lifetime=(), views=(view,))
        for facts in (STREAMED_BILLING, STREAMED_SESSIONS)
    ]
    process_batch = partial(_load_facts, store, all_facts, period)
    combined_stream = union_feeds({BILLING: billing, SESSIONS: sessions})
    return apply_batches(
        combined_stream, store, MONTHLY_MISMATCHES.name, process_batch, every
    )


def _load_customers_and_quarantine(
    store: Store, period: Period, batch: DataFrame, batch_id: int
) -> None:
    """Quarantine rows with a null id and stage the batch's customers.

    Every action on a batch rescans all of its files, so the rows that are not loadable facts are materialized once.
    """
    run_time = now()
    with ScratchFolder(store.spark) as scratch:
        without_fact_id = scratch.keep(
            batch.filter(BILLING.lacks_id() & SESSIONS.lacks_id())
        )
        rows_by_feed = {feed: select_feed_rows(without_fact_id, feed) for feed in FEEDS}
        findings = union_all(
            find_null_ids(df, feed) for feed, df in rows_by_feed.items()
        )
        if not findings.isEmpty():
            quarantine(store, findings, f"warehouse/{batch_id}", run_time)
        stage_customer_batch(store, rows_by_feed[CUSTOMERS], period, batch_id, run_time)


def _load_facts(
    store: Store,
    all_facts: Sequence[FactTables],
    period: Period,
    batch: DataFrame,
    batch_id: int,
) -> None:
    run_time = now()
    load_tasks = (
        partial(
            stage_fact_batch,
            store,
            facts,
            select_feed_rows(batch, facts.feed),
            period,
            batch_id,
            run_time,
        )
        for facts in all_facts
    )
    run_in_parallel(store.spark, *load_tasks)
    refresh_aggregates(store, all_facts, run_time)


def _aggregate_revenue_by_month(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("revenue_month").agg(
        total("total_revenue", GRAND_TOTAL_TYPE).alias("revenue"),
        F.sum("total_transactions").alias("transactions"),
        count("*").alias("billed_customers"),
    )


def _find_monthly_mismatches(revenue: DataFrame, usage: DataFrame) -> DataFrame:
    monthly_revenue = revenue.select(
        "customer_id", col("revenue_month").alias("activity_month"), "total_revenue"
    )
    monthly_usage = usage.select(
        "customer_id", col("usage_month").alias("activity_month"), "total_data_used_mb"
    )
    return (
        union_all([monthly_revenue, monthly_usage])
        .groupBy(*MONTHLY_MISMATCHES.key)
        .agg(
            total("total_revenue").alias("revenue"),
            total("total_data_used_mb").alias("data_used_mb"),
        )
        .withColumn(
            "mismatch", classify_one_sided_mismatch(col("revenue"), col("data_used_mb"))
        )
        .dropna(subset="mismatch")
    )

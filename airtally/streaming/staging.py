"""Streaming staging loads that keep the same record version as a batch load, regardless of arrival order.

Spark's streaming deduplication keeps the first arrival and drops late rows, so the staged table itself serves as state.
Each stored row also carries its raw ``version``, for comparison with later arrivals, and its id's ``rows_seen`` count.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from airtally.models.catalog import STG_CUSTOMERS
from airtally.models.staging import PRECEDENCE, get_staging_candidates, cleaned_columns
from airtally.operators.dedup import get_latest_per_key
from airtally.periods import Period, now
from airtally.plans.customer_loads import merge_by_hash
from airtally.plans.fact_loads import merge_stream_facts
from airtally.plans.lineage import BILLING_TABLES, SESSION_TABLES, FactTables
from airtally.sources.feeds import CUSTOMERS, Feed
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store
from airtally.streaming.inbox import apply_batches


def _build_versioned_spec(spec: TableSpec, feed: Feed) -> TableSpec:
    types = {"event_ts": "timestamp", "undated": "boolean", **feed.columns}
    fields = ",".join(f"{name}:{types[name]}" for name in PRECEDENCE[feed])
    return spec.with_columns(rows_seen="bigint", version=f"struct<{fields}>")


def _build_versioned_fact_tables(facts: FactTables) -> FactTables:
    staged = _build_versioned_spec(facts.staged, facts.feed)
    return replace(
        facts,
        staged=staged,
        views=tuple(replace(view, inputs=(staged,)) for view in facts.views),
    )


STREAMED_BILLING = _build_versioned_fact_tables(BILLING_TABLES)
STREAMED_SESSIONS = _build_versioned_fact_tables(SESSION_TABLES)
STREAMED_CUSTOMERS = replace(
    _build_versioned_spec(STG_CUSTOMERS, CUSTOMERS), hashed_by=CUSTOMERS.key
)


def start_staging(
    stream: DataFrame,
    store: Store,
    facts: FactTables,
    period: Period,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the staged table of ``STREAMED_BILLING`` or ``STREAMED_SESSIONS`` from a stream of raw rows."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stage_fact_batch(store, facts, rows, period, batch_id, now())

    return apply_batches(stream, store, facts.staged.name, process_batch, every)


def stage_fact_batch(
    store: Store,
    facts: FactTables,
    rows: DataFrame,
    period: Period,
    batch_id: int,
    run_time: datetime,
) -> None:
    """Merge a batch of raw facts into the staged table, unless the batch is already committed."""
    if not store[facts.staged].has_batch(batch_id):
        batch = _build_versioned_rows(rows, facts.feed, period, run_time)
        merge_stream_facts(
            store, facts, batch, partial(_deduplicate_by_version, facts.feed), batch_id
        )


def stage_customer_batch(
    store: Store, rows: DataFrame, period: Period, batch_id: int, run_time: datetime
) -> None:
    """Merge a batch of raw customers into the staged table, unless the batch is already committed."""
    table = store[STREAMED_CUSTOMERS]
    if not table.has_batch(batch_id) and not rows.isEmpty():
        batch = _deduplicate_by_version(
            CUSTOMERS, _build_versioned_rows(rows, CUSTOMERS, period, run_time)
        )
        merge_by_hash(
            table, batch, partial(_deduplicate_by_version, CUSTOMERS), batch_id
        )


def _build_versioned_rows(
    rows: DataFrame, feed: Feed, period: Period, run_time: datetime
) -> DataFrame:
    return get_staging_candidates(rows, feed, period).select(
        *cleaned_columns(feed),
        lit(run_time).alias("loaded_at"),
        lit(1).cast("bigint").alias("rows_seen"),
        struct(*PRECEDENCE[feed]).alias("version"),
    )


def _deduplicate_by_version(feed: Feed, rows: DataFrame) -> DataFrame:
    return get_latest_per_key(
        rows, [feed.key], ["version"], rows_seen=F.sum("rows_seen")
    )

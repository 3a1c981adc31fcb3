"""Streaming jobs that maintain customer profiles and the inactive customers table."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from airtally.folders import ScratchFolder
from airtally.functions.numbers import floor_div
from airtally.functions.times import SECONDS_PER_DAY, seconds_between
from airtally.models.catalog import CUSTOMER_KEY_CONSTRAINTS, CUSTOMER_STATES
from airtally.periods import Period, now
from airtally.plans.bookmarks import advance_job_bookmark, get_job_bookmark
from airtally.plans.customer_loads import (
    apply_customer_changes,
    merge_by_hash,
    seed_customer_states,
)
from airtally.sources.feeds import SESSIONS, filter_by_period
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store
from airtally.streaming.inbox import apply_batches

LAST_SEEN = TableSpec(
    "last_seen",
    {"customer_id": "string", "last_seen": "timestamp"},
    CUSTOMER_KEY_CONSTRAINTS,
    hashed_by="customer_id",
    sorted_by="last_seen",
)
INACTIVE_CUSTOMERS = replace(LAST_SEEN, name="silent_customers")


def start_customer_updates(
    updates: DataFrame, customers: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply changes to a table seeded from the staged ``customers``. Changes may be out of order or redelivered."""

    def process_batch(changes: DataFrame, _batch_id: int) -> None:
        apply_customer_changes(store, changes)

    seed_customer_states(store, customers)
    return apply_batches(updates, store, CUSTOMER_STATES.name, process_batch, every)


def start_inactivity_monitor(
    sessions: DataFrame,
    store: Store,
    period: Period,
    threshold: timedelta = timedelta(days=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``INACTIVE_CUSTOMERS``: those whose last session began at least ``threshold`` before the latest overall.

    Inactivity is measured in event time, so a stalled stream does not make every customer look inactive.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        activity = filter_by_period(
            batch.filter(isnotnull("customer_id")), SESSIONS, period
        )
        with ScratchFolder(store.spark) as scratch:
            _update_inactive_customers(
                store,
                scratch.keep(
                    _get_latest_activity(
                        activity.withColumnRenamed("event_ts", "last_seen")
                    )
                ),
                threshold,
            )

    return apply_batches(sessions, store, INACTIVE_CUSTOMERS.name, process_batch, every)


def read_inactive_customers(store: Store) -> DataFrame:
    """Read the inactive customers with ``silent_days``, computed on read because it changes as event time advances."""
    inactive_sec = seconds_between(
        "last_seen",
        lit(get_job_bookmark(store, INACTIVE_CUSTOMERS.name)).cast("timestamp"),
    )
    return (
        store[INACTIVE_CUSTOMERS]
        .read()
        .withColumn("silent_days", floor_div(inactive_sec, SECONDS_PER_DAY).cast("int"))
    )


def _update_inactive_customers(
    store: Store, signs: DataFrame, threshold: timedelta
) -> None:
    """Recompute the partitions that have new activity in ``signs`` or a newly inactive customer.

    The bookmark is advanced last, so retrying a partially applied batch selects the same partitions.
    """
    batch_max_ts = signs.agg(F.max("last_seen")).toArrow()[0][0].as_py()
    if batch_max_ts is None:
        return
    last_seen_table = store[LAST_SEEN]
    bookmark = get_job_bookmark(store, INACTIVE_CUSTOMERS.name) or batch_max_ts
    new_bookmark = max(bookmark, batch_max_ts)
    is_inactive = col("last_seen") <= lit(new_bookmark - threshold)
    partitions = set(merge_by_hash(last_seen_table, signs, _get_latest_activity))
    partitions.update(
        LAST_SEEN.parts_of(
            last_seen_table.read().filter(
                is_inactive & (col("last_seen") > lit(bookmark - threshold))
            )
        )
    )
    store[INACTIVE_CUSTOMERS].overwrite(
        last_seen_table.read(partitions).filter(is_inactive), partitions
    )
    advance_job_bookmark(store, INACTIVE_CUSTOMERS.name, new_bookmark, now())


def _get_latest_activity(signs: DataFrame) -> DataFrame:
    return signs.groupBy("customer_id").agg(F.max("last_seen").alias("last_seen"))

"""Customer load strategies: upsert a full extract, replace a snapshot, or apply a change log (CDC)."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtally.folders import ScratchFolder
from airtally.models.catalog import CUSTOMER_SNAPSHOT, CUSTOMER_STATES, STG_CUSTOMERS
from airtally.models.profiles import (
    build_change_log_states,
    build_initial_states,
    latest_states,
    get_active_profiles,
)
from airtally.models.staging import build_customer_snapshot
from airtally.operators.merges import resolve_matches, upsert
from airtally.sources.tables import Store, Table


def upsert_customers(store: Store, staged: DataFrame, run_time: datetime) -> None:
    """Upsert staged customers. Customers no longer in the feed are retained."""
    table = store[STG_CUSTOMERS]
    table.overwrite(
        upsert(
            table.read(),
            staged.withColumn("loaded_at", lit(run_time)),
            STG_CUSTOMERS.key,
        )
    )


def replace_customer_snapshot(store: Store, customers: DataFrame) -> None:
    """Overwrite the snapshot with the full raw customer feed after light cleaning."""
    store[CUSTOMER_SNAPSHOT].overwrite(build_customer_snapshot(customers))


def seed_customer_states(store: Store, staged: DataFrame) -> None:
    """Initialize the CDC state table from the staged customers if it has never been written."""
    table = store[CUSTOMER_STATES]
    if not table.was_written():
        table.overwrite(build_initial_states(staged))


def apply_customer_changes(store: Store, updates_df: DataFrame) -> None:
    """Apply a batch of change log records. The merge is idempotent and batches may arrive in any order.

    Deleted customers are kept as tombstones so that an older, late-arriving change cannot restore them.
    """
    merge_by_hash(
        store[CUSTOMER_STATES],
        latest_states(build_change_log_states(updates_df)),
        latest_states,
    )


def merge_by_hash(
    table: Table,
    batch_df: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    batch_id: int = -1,
) -> list[str]:
    """Merge a batch with one row per customer into a hash-partitioned table, using ``resolve`` for matching keys.

    Rewrite only the affected partitions and return their names.
    """
    with ScratchFolder(table.spark) as scratch:
        batch_df = scratch.keep(batch_df)
        if partitions := table.spec.parts_of(batch_df):
            table.overwrite(
                resolve_matches(
                    table.read(partitions), batch_df, table.spec.key, resolve
                ),
                partitions,
                batch_id,
            )
    return partitions


def read_current_customers(store: Store) -> DataFrame:
    """Return the active customer profiles, reflecting all changes applied so far."""
    return get_active_profiles(store[CUSTOMER_STATES].read())

"""Write batches of staged facts to their staging tables.

A correction can change a row's customer or day, so the customers and days of both incoming and replaced rows are
recorded as *pending* before the table is modified. They remain pending until the aggregates are refreshed, so an
interrupted run loses no changes. Nothing is marked pending before the aggregates exist, because their first build is a
full refresh.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtally.folders import COMPACT_OPTIONS, ScratchFolder
from airtally.models.catalog import STANDALONE_SESSION_BUCKETS
from airtally.models.metrics import label_sessions
from airtally.operators.dedup import find_duplicate_keys
from airtally.operators.key_filters import KeyBloomFilter
from airtally.operators.merges import (
    replace_window,
    resolve_duplicates,
    upsert,
    exclude_keys,
)
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.plans.lineage import FactTables
from airtally.session import run_in_parallel
from airtally.sources.days import (
    is_scattered,
    get_recent_months,
    rewrite_days,
    read_rows_by_ids,
)
from airtally.sources.tables import Store


def upsert_facts(
    store: Store,
    facts: FactTables,
    batch_df: DataFrame,
    run_time: datetime,
    version: Sequence[str] = (),
    daily_months: Collection[str] = (),
) -> None:
    """Upsert facts by id. If ``version`` columns are given, an older row never replaces a newer one.

    The initial load is written in one pass, with daily partitions for the ``daily_months`` that later loads will update.
    """
    merge = partial(upsert, keys=facts.staged.key, version=version)
    _merge_facts(
        store,
        facts,
        batch_df.withColumn("loaded_at", lit(run_time)),
        merge,
        daily_months,
    )


def replace_fact_window(
    store: Store,
    facts: FactTables,
    batch_df: DataFrame,
    window: Period,
    run_time: datetime,
) -> None:
    """Replace all rows in ``window`` with ``batch_df``, also deleting rows with matching ids outside the window."""
    merge = partial(
        replace_window,
        keys=facts.staged.key,
        time_column=facts.staged.dated_by,
        window=window,
    )
    timestamped_df = batch_df.withColumn("loaded_at", lit(run_time))
    _merge_facts(
        store,
        facts,
        timestamped_df,
        merge,
        get_recent_months(window.last_day),
        cleared=window,
    )


def insert_missing_facts(
    store: Store, facts: FactTables, batch_df: DataFrame, run_time: datetime
) -> None:
    """Append rows whose ids are not yet in the table, without modifying existing rows or rewriting files."""
    table = store[facts.staged]
    with ScratchFolder(store.spark) as scratch:
        batch_df = scratch.keep(batch_df)
        missing_df = scratch.keep(
            exclude_keys(batch_df, read_rows_by_ids(table, batch_df), facts.staged.key)
        )
        _mark_pending(store, facts, [missing_df])
        table.append(missing_df.withColumn("loaded_at", lit(run_time)))


def merge_stream_facts(
    store: Store,
    facts: FactTables,
    batch_df: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a streaming micro-batch, using ``resolve`` to deduplicate by id across the batch and the table.

    Duplicates are detected from the key columns alone. Only their rows are shuffled, unless the batch is out of time order.
    """
    table = store[facts.staged]
    spec = facts.staged
    key = facts.staged.key
    with ScratchFolder(store.spark) as scratch:
        batch_df = scratch.keep(batch_df, COMPACT_OPTIONS)
        matched_partitions, needs_repartition = run_in_parallel(
            store.spark,
            partial(table.parts_with, batch_df),
            partial(is_scattered, batch_df, spec),
        )
        existing_df = table.read(matched_partitions)
        duplicate_filter = KeyBloomFilter(
            find_duplicate_keys(
                existing_df.select(*key).union(batch_df.select(*key)), key
            ),
            key,
            scratch,
        )

        def deduplicate(candidates_df: DataFrame) -> DataFrame:
            deduped_df = resolve(candidates_df)
            return (
                deduped_df
                if needs_repartition
                else deduped_df.withColumn("month", spec.part())
                .hint("rebalance", "month")
                .drop("month")
            )

        def merge_partitions(partitions: Collection[str]) -> DataFrame:
            return resolve_duplicates(
                table.read(partitions).unionByName(batch_df),
                duplicate_filter,
                deduplicate,
            )

        if table.was_written():
            matched_df, _ = duplicate_filter.split(existing_df)
            rewrite_days(
                table,
                _mark_pending(store, facts, [batch_df, matched_df]),
                merge_partitions,
                batch_id,
                needs_repartition,
            )
        else:
            table.overwrite(
                merge_partitions([]), batch_id=batch_id, gather=needs_repartition
            )


def _merge_facts(
    store: Store,
    facts: FactTables,
    batch_df: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    daily_months: Collection[str],
    cleared: Period | None = None,
) -> None:
    """Rewrite the days affected by the batch or by deletes in ``cleared`` with ``merge(existing, batch_df)``."""
    table = store[facts.staged]
    if not table.was_written():
        table.overwrite(batch_df, daily_months=daily_months)
        return
    with ScratchFolder(store.spark) as scratch:
        batch_df = scratch.keep(batch_df)
        affected_dfs = [batch_df, read_rows_by_ids(table, batch_df)]
        if cleared:
            affected_dfs.append(
                table.read(table.parts(cleared)).filter(
                    cleared.holds(facts.staged.dated_by)
                )
            )
        rewrite_days(
            table,
            _mark_pending(store, facts, affected_dfs),
            lambda partitions: merge(table.read(partitions), batch_df),
        )


def _mark_pending(
    store: Store, facts: FactTables, affected_dfs: Sequence[DataFrame]
) -> list[str]:
    """Mark the customers and days in ``affected_dfs`` as pending for the next refresh, and return all pending days."""
    affected_keys = union_all(
        df.select("customer_id", facts.staged.dated_by) for df in affected_dfs
    )
    if not store[facts.monthly].was_written():
        return facts.staged.days_of(affected_keys)
    pending_table = store[facts.pending]
    pending_table.overwrite(
        pending_table.read()
        .union(affected_keys.select("customer_id", facts.staged.day()))
        .distinct()
    )
    return get_pending_days(store, facts)


def get_pending_days(store: Store, facts: FactTables) -> list[str]:
    """Return the days whose staged rows may have changed since the last refresh."""
    return sorted(
        str(day)
        for (day,) in store[facts.pending].read().select("day").distinct().collect()
    )


def upsert_session_buckets(
    store: Store, sessions_df: DataFrame, run_time: datetime
) -> None:
    """Label a batch of staged sessions and upsert it into the bucket table, for a store that keeps only the labels."""
    table = store[STANDALONE_SESSION_BUCKETS]
    labeled_df = label_sessions(sessions_df).withColumn("updated_at", lit(run_time))
    if not table.was_written():
        table.overwrite(labeled_df)
        return
    with ScratchFolder(store.spark) as scratch:
        labeled_df = scratch.keep(labeled_df)
        days = table.spec.days_of(
            labeled_df.unionByName(read_rows_by_ids(table, labeled_df))
        )
        rewrite_days(
            table,
            days,
            lambda partitions: upsert(
                table.read(partitions), labeled_df, table.spec.key
            ),
        )

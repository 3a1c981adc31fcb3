"""Refresh aggregate tables from the staged facts.

Affected groups are recomputed rather than adjusted by deltas, so a refresh is idempotent and resumable.
"""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trunc

from airtally.folders import ScratchFolder
from airtally.operators.key_filters import KeyBloomFilter
from airtally.operators.merges import replace_groups
from airtally.plans.fact_loads import get_pending_days
from airtally.plans.lineage import FactTables, View
from airtally.session import fits_broadcast, run_in_parallel
from airtally.sources.specs import TableSpec, month_of
from airtally.sources.tables import Store, Table


def refresh_aggregates(
    store: Store,
    all_facts: Sequence[FactTables],
    run_time: datetime,
    rebuild: bool = False,
) -> None:
    """Recompute aggregates for pending customer-months and their customers, deleting groups with no remaining facts.

    Tables that have never been written are built in full. Set ``rebuild`` to fully refresh every table.
    """
    loads = [
        (facts, get_pending_days(store, facts))
        for facts in all_facts
        if store[facts.staged].was_written()
    ]
    views = {view.table.name: view for facts, _ in loads for view in facts.views}

    def get_view_pending_days(view: View) -> set[str]:
        return {day for facts, days in loads if view in facts.views for day in days}

    def refresh_totals(facts: FactTables, days: Collection[str]) -> None:
        _refresh_monthly(store, facts, days, run_time, rebuild)
        _refresh_lifetime(store, facts, days, run_time, rebuild)

    staging_specs = [facts.staged for facts in all_facts]
    upstream_tasks = [partial(refresh_totals, *load) for load in loads]
    downstream_tasks = []
    for view in views.values():
        tasks = (
            upstream_tasks
            if all(spec in staging_specs for spec in view.inputs)
            else downstream_tasks
        )
        tasks.append(
            partial(
                _refresh_view,
                store,
                view,
                get_view_pending_days(view),
                run_time,
                rebuild,
            )
        )
    run_in_parallel(store.spark, *upstream_tasks)
    run_in_parallel(store.spark, *downstream_tasks)
    for facts, _ in loads:
        store[facts.pending].clear()


def _refresh_monthly(
    store: Store,
    facts: FactTables,
    days: Collection[str],
    run_time: datetime,
    rebuild: bool,
) -> None:
    """Refresh the affected months, aggregating before filtering by customer so only aggregates are shuffled."""
    table = store[facts.monthly]
    staging_table = store[facts.staged]
    month_col = facts.monthly.dated_by
    if rebuild or not table.was_written():
        table.overwrite(
            _with_updated_at(facts.sum_by_month(staging_table.read()), table, run_time)
        )
    elif months := set(map(month_of, days)):
        affected_keys = (
            store[facts.pending]
            .read()
            .select("customer_id", trunc("day", "month").alias(month_col))
            .distinct()
        )
        totals_df = facts.sum_by_month(staging_table.read(months)).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        refreshed_df = _with_updated_at(totals_df, table, run_time)
        table.overwrite(
            replace_groups(table.read(months), affected_keys, refreshed_df), months
        )


def _refresh_lifetime(
    store: Store,
    facts: FactTables,
    days: Collection[str],
    run_time: datetime,
    rebuild: bool,
) -> None:
    """Refresh all of a feed's lifetime tables from a single rollup of its monthly aggregates."""
    full_refresh = rebuild or not all(
        store[spec].was_written() for spec in facts.lifetime
    )
    if not facts.lifetime or not (full_refresh or days):
        return
    monthly_df = store[facts.monthly].read()
    pending_df = store[facts.pending].read().select("customer_id")
    affected_keys = pending_df.distinct()

    def write_totals(spec: TableSpec, totals_df: DataFrame) -> None:
        refreshed_df = _with_updated_at(totals_df, store[spec], run_time)
        store[spec].overwrite(
            refreshed_df
            if full_refresh
            else replace_groups(store[spec].read(), affected_keys, refreshed_df)
        )

    with ScratchFolder(store.spark) as scratch:
        if not full_refresh and not fits_broadcast(pending_df):
            monthly_df, _ = KeyBloomFilter(
                pending_df, pending_df.columns, scratch
            ).split(monthly_df)
        totals_df = scratch.keep(
            facts.roll_up(
                monthly_df
                if full_refresh
                else monthly_df.join(affected_keys, "customer_id", "left_semi")
            )
        )
        run_in_parallel(
            store.spark,
            *(partial(write_totals, spec, totals_df) for spec in facts.lifetime),
        )


def _refresh_view(
    store: Store, view: View, days: Collection[str], run_time: datetime, rebuild: bool
) -> None:
    """Recompute the affected partitions of a materialized view.

    A daily view is partitioned by day wherever its inputs are, and refreshed by day wherever it is already stored that
    way. Each of its input files holds a single partition, so the rows need no repartitioning.
    """
    table = store[view.table]
    input_tables = [store[spec] for spec in view.inputs]
    daily_months = (
        set.intersection(*(source.daily_months() for source in input_tables))
        if view.daily
        else set()
    )
    daily_refresh_months = daily_months - set(table.parts())
    partitions = {
        day if month_of(day) in daily_refresh_months else month_of(day) for day in days
    }
    if rebuild or not table.was_written():
        partitions = None
    if partitions is None or partitions:
        refreshed_df = view.compute(
            *(source.read(partitions) for source in input_tables)
        )
        table.overwrite(
            _with_updated_at(refreshed_df, table, run_time),
            partitions,
            daily_months=daily_months,
            gather=not view.daily,
        )


def _with_updated_at(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    return df.withColumn("updated_at", lit(run_time)).select(*table.spec.columns)

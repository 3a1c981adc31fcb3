"""Read the source table rows required for a run over one period."""

from functools import partial

from pyspark.sql import DataFrame

from airtally.folders import materialize
from airtally.operators.joins import skew_join
from airtally.periods import Period
from airtally.quality.quarantine import find_duplicate_id_counts
from airtally.session import run_in_parallel
from airtally.sources.days import RECENT_DAYS
from airtally.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    SOURCE_TABLES,
    Feed,
    FeedRows,
    with_event_ts,
    filter_by_period,
)
from airtally.sources.tables import Store


def read_feeds_for_period(store: Store, period: Period) -> FeedRows:
    """Read all customers, the facts in ``period``, and all other rows for ids duplicated within it, regardless of age.

    For short periods, the fact rows are materialized once so the run's checks and loads avoid rescanning the source.
    """
    return dict(
        zip(
            FEEDS,
            run_in_parallel(
                store.spark,
                *(partial(_read_required_rows, store, feed, period) for feed in FEEDS)
            ),
        )
    )


def _read_required_rows(store: Store, feed: Feed, period: Period) -> DataFrame:
    table = store[SOURCE_TABLES[feed]].require_written()
    if feed == CUSTOMERS:
        return table.read()
    partitions = table.parts(period)
    if (period.end - period.start).days > RECENT_DAYS:
        return table.read(
            {
                *partitions,
                *table.parts_with(
                    find_duplicate_id_counts(table.read(partitions), feed, period)
                ),
            }
        )

    in_period_df = materialize(
        filter_by_period(table.read(partitions), feed, period).drop("event_ts")
    )
    duplicate_keys = materialize(
        find_duplicate_id_counts(in_period_df, feed).drop("copies")
    )
    duplicates_df = with_event_ts(
        skew_join(
            table.read(table.parts_with(duplicate_keys)),
            duplicate_keys,
            [feed.key],
            "left_semi",
        ),
        feed,
    )
    return in_period_df.unionByName(
        materialize(
            duplicates_df.filter(~period.holds("event_ts").eqNullSafe(True)).drop(
                "event_ts"
            )
        )
    )

"""End-to-end pipeline for delivered files: ingest, profile and validate them, then run the warehouse job."""

from functools import partial

from pyspark.sql import DataFrame

from airtally.models.catalog import STG_SESSIONS
from airtally.operators.unions import union_all
from airtally.periods import Period, now
from airtally.plans.windowed_run import WindowedRun
from airtally.quality.profiling import SOURCE_PROFILE, column_profile
from airtally.quality.quarantine import find_null_ids, quarantine
from airtally.quality.reconciliation import CONTROL_COLUMNS, compute_table_sizes
from airtally.quality.validation import VALIDATION_RESULTS, log_validation
from airtally.session import run_in_parallel
from airtally.sources.csv_files import read_stored_feeds
from airtally.sources.delivered_files import load_deliveries
from airtally.sources.feeds import SOURCE_TABLES, without_null_ids
from airtally.sources.tables import Store

# The sessions source table already uses megabytes as its control total, so the staging table uses derived durations.
_REPORTED_TABLES = (
    *((spec, feed.measure) for feed, spec in SOURCE_TABLES.items()),
    (SOURCE_PROFILE, "distinct_values"),
    (VALIDATION_RESULTS, "issue_count"),
    *(
        (spec, "session_duration_sec" if spec == STG_SESSIONS else column)
        for spec, column in CONTROL_COLUMNS
    ),
)


def run_deliveries(store: Store, lines_df: DataFrame, window: Period) -> DataFrame:
    """Process delivered files from ingestion to publishing, and return each table's size and control total.

    Rows with a null id stay in the source tables but are quarantined and excluded from the run, so they do not block it.
    Rerunning the job produces the same figures.
    """
    load_deliveries(store, lines_df)
    feeds = read_stored_feeds(store)
    null_ids_df = union_all(
        find_null_ids(df, feed, window) for feed, df in feeds.items()
    )
    run_in_parallel(
        store.spark,
        partial(
            store[SOURCE_PROFILE].overwrite,
            union_all(column_profile(df, feed) for feed, df in feeds.items()),
        ),
        partial(log_validation, store, feeds, window.last_day),
        partial(quarantine, store, null_ids_df, f"{window} withheld", now()),
    )
    WindowedRun(without_null_ids(feeds), store, window).run()
    return compute_table_sizes(store, _REPORTED_TABLES)

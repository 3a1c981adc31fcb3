"""Plan backfill windows for facts that the logged runs missed, and compute their impact on staging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    isnull,
    row_number,
    struct,
)

from airtally.folders import materialize
from airtally.functions.numbers import GRAND_TOTAL_TYPE, total, zero_if_null
from airtally.functions.times import start_of_day, utc_date
from airtally.models.load_runs import get_last_loaded_versions
from airtally.models.staging import PRECEDENCE, get_staging_candidates
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.sources.feeds import BILLING, FACT_FEEDS, SESSIONS, Feed, FeedRows

_RECOVERED_COLUMNS = {BILLING: "recovered_revenue", SESSIONS: "recovered_data_mb"}


def find_backfill_windows(
    feeds: FeedRows, runs: DataFrame, period: Period
) -> DataFrame:
    """Return windows of consecutive days containing the latest versions of ids that ``runs`` left outdated or missing.

    The metrics show the effect on staging of backfilling all windows in order: ids added and changed, and net revenue
    and usage. Each id is attributed to the last window that writes it, and resent duplicates contribute nothing. A
    rerun overwrites every id it reads, so the metrics also reflect overwriting newer versions outside the windows.
    """
    versions_by_feed = {
        feed: materialize(_get_daily_versions(feeds[feed], feed, runs, period))
        for feed in FACT_FEEDS
    }
    days_df = union_all(
        _find_backfill_days(df) for df in versions_by_feed.values()
    ).distinct()
    streak_window = Window.partitionBy("streak")
    windows_df = materialize(
        days_df.withColumn(
            "streak", date_sub("day", row_number().over(Window.orderBy("day")))
        ).select(
            "day",
            start_of_day(F.min("day").over(streak_window)).alias("window_start"),
            start_of_day(date_add(F.max("day").over(streak_window), 1)).alias(
                "window_end"
            ),
        )
    )
    return (
        union_all(
            _compute_backfill_changes(df, feed, windows_df)
            for feed, df in versions_by_feed.items()
        )
        .groupBy("window_start", "window_end")
        .agg(
            count_if("added").alias("added_rows"),
            count_if(~col("added")).alias("changed_rows"),
            *(
                total(name, GRAND_TOTAL_TYPE).alias(name)
                for name in _RECOVERED_COLUMNS.values()
            ),
        )
    )


def _get_daily_versions(
    rows: DataFrame, feed: Feed, runs: DataFrame, period: Period
) -> DataFrame:
    """Return the highest-precedence ``version`` per ``id`` and ``day``, with the id's currently ``staged`` version."""
    key = col(feed.key).alias("id")
    version = struct(*PRECEDENCE[feed])
    by_id_and_day = get_staging_candidates(rows, feed, period).groupBy(
        key, utc_date("event_ts").alias("day")
    )
    staged_df = get_last_loaded_versions(rows, feed, runs).select(
        key, version.alias("staged")
    )
    return by_id_and_day.agg(F.max(version).alias("version")).join(
        staged_df, "id", "left"
    )


def _find_backfill_days(versions: DataFrame) -> DataFrame:
    newer_df = versions.filter(isnull("staged") | (col("version") > col("staged")))
    return newer_df.groupBy("id").agg(F.max("day").alias("day")).select("day")


def _compute_backfill_changes(
    versions: DataFrame, feed: Feed, windows: DataFrame
) -> DataFrame:
    last_write = F.max(struct("version", "staged", "window_start", "window_end")).alias(
        "last"
    )
    last_writes_df = (
        versions.join(windows, "day").groupBy("id").agg(last_write).select("last.*")
    )
    measure_delta = zero_if_null(f"version.{feed.measure}") - zero_if_null(
        f"staged.{feed.measure}"
    )
    return last_writes_df.filter(~col("version").eqNullSafe(col("staged"))).select(
        "window_start",
        "window_end",
        isnull("staged").alias("added"),
        measure_delta.alias(_RECOVERED_COLUMNS[feed]),
    )

"""Compute the rows visible to and read by each run in the load request log, in a single pass over a feed.

A row is *visible* to a run if it was ingested before the run started. The run *reads* the visible rows whose event time
is in its range. The log has only a few rows per day regardless of feed size, and its ranges are split by day so that
feeds can use an equi-join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    sequence,
    timestamp_micros,
    unix_micros,
)

from airtally.folders import materialize
from airtally.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    start_of_day,
    utc_date,
)
from airtally.models.staging import PRECEDENCE, get_staging_candidates, cleaned_columns
from airtally.operators.dedup import get_latest_per_key
from airtally.operators.unions import union_all
from airtally.periods import ALL_TIME
from airtally.sources.feeds import Feed


def build_run_spans(runs: DataFrame) -> DataFrame:
    """Split each run's time range at midnight into spans with ``day``, ``span_start`` and ``span_end``.

    The range starts at ``lookback_start`` (if null, ``lookback_days`` before the window) and ends at ``window_end``.
    """
    lookback_micros = col("lookback_days").cast("bigint") * (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    start = coalesce(
        "lookback_start",
        timestamp_micros(unix_micros("window_start") - lookback_micros),
    )
    return (
        runs.filter(start < col("window_end"))
        .withColumn("day", explode(sequence(utc_date(start), utc_date("window_end"))))
        .select(
            "run_id",
            "started_at",
            "day",
            greatest(start, start_of_day("day")).alias("span_start"),
            least("window_end", start_of_day(date_add("day", 1))).alias("span_end"),
        )
        .filter(col("span_start") < col("span_end"))
    )


def join_spans(
    df: DataFrame, time_column: str, spans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the spans that contain its ``time_column`` value."""
    ts = col(time_column)
    in_span = (
        (col("day") == utc_date(ts))
        & (col("span_start") <= ts)
        & (ts < col("span_end"))
    )
    return df.join(spans, in_span, how).drop("day", "span_start", "span_end")


def with_last_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``run_id`` and ``started_at`` of the last run whose range contains ``event_ts``, or null if none does.

    A row that is not visible to that run is not visible to any earlier one, so the join never needs to fan out.
    """
    spans = build_run_spans(runs)
    boundaries = spans.select(
        explode(array("span_start", "span_end")).alias("edge")
    ).distinct()
    next_boundary = lead("edge").over(
        Window.partitionBy(utc_date("edge")).orderBy("edge")
    )
    segments = boundaries.withColumn(
        "next_edge",
        coalesce(next_boundary, start_of_day(date_add(utc_date("edge"), 1))),
    )
    last_runs = get_latest_per_key(
        join_spans(segments, "edge", spans), ["edge"], ["started_at", "run_id"]
    ).select(
        "run_id",
        "started_at",
        utc_date("edge").alias("day"),
        col("edge").alias("span_start"),
        col("next_edge").alias("span_end"),
    )
    return join_spans(df, "event_ts", materialize(last_runs), "left")


def aggregate_per_run(
    df: DataFrame, runs: DataFrame, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Aggregate all rows visible to each run, returning one row per run with its ``started_at``.

    ``aggregates`` maps columns of ``df`` to functions that can be reapplied to partial results, such as ``sum`` or
    ``max``. Rows are pre-aggregated by the first run start or midnight after ingestion, then accumulated over time.
    """
    run_starts = runs.select(
        col("started_at").alias("span_end"), utc_date("started_at").alias("day")
    ).distinct()
    previous_start = lag("span_end").over(Window.partitionBy("day").orderBy("span_end"))
    ingestion_spans = run_starts.withColumns(
        {
            "span_start": coalesce(previous_start, start_of_day("day")),
            "next_start": col("span_end"),
        }
    )
    visible_from = coalesce(
        "next_start", start_of_day(date_add(utc_date("ingested_at"), 1))
    )
    partial_aggregates = (
        join_spans(df, "ingested_at", ingestion_spans, "left")
        .groupBy(visible_from.alias("started_at"))
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
    )
    cumulative_window = Window.orderBy("started_at")
    return (
        union_all([runs.select("run_id", "started_at"), partial_aggregates])
        .withColumns(
            {
                name: agg_fn(name).over(cumulative_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(isnotnull("run_id"))
    )


def replay_runs(df: DataFrame, feed: Feed, runs: DataFrame) -> DataFrame:
    """Return the staged table after applying all runs in order, with the ``run_id`` that last wrote each row."""
    return get_last_loaded_versions(df, feed, runs).select(
        *cleaned_columns(feed), "run_id"
    )


def get_last_loaded_versions(
    df: DataFrame, feed: Feed, runs: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each id's last loaded raw version, with its ``run_id`` and ``aggregates`` over the rows read by any run.

    Runs overwrite unconditionally, so an id's final version comes from the last run that read any of its rows. That run
    is also the last run for each of the id's rows it read, which reduces the replay to a single deduplication.
    """
    order = ("started_at", "run_id", *PRECEDENCE[feed])
    loaded_df = with_last_run(get_staging_candidates(df, feed, ALL_TIME), runs).filter(
        col("ingested_at") < col("started_at")
    )
    return get_latest_per_key(
        loaded_df.select(feed.key, *order), [feed.key], order, **aggregates
    )

"""Session interval metrics: hourly network load and each customer's time online, net of overlaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from airtally.functions.numbers import floor_div, zero_if_null
from airtally.functions.records import prevent_pushdown
from airtally.functions.times import SECONDS_PER_HOUR
from airtally.operators.intervals import merge_intervals
from airtally.periods import Period


def to_session_intervals(sessions: DataFrame) -> DataFrame:
    """Convert sessions with a positive duration to ``[start, end)`` intervals in epoch seconds."""
    return (
        sessions.withColumn("seconds", prevent_pushdown(col("session_duration_sec")))
        .filter(col("seconds") > 0)
        .select(
            "customer_id",
            "data_used_mb",
            unix_seconds("start_ts").alias("start"),
            "seconds",
        )
        .withColumn("end", col("start") + col("seconds"))
    )


def compute_time_online(sessions: DataFrame) -> DataFrame:
    """Merge each customer's overlapping sessions into episodes, and report connected and double-counted seconds."""
    duration = col("end") - col("start")
    return (
        merge_intervals(
            to_session_intervals(sessions), ["customer_id"], SECONDS_PER_HOUR
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("episodes"),
            F.sum(duration).alias("connected_sec"),
            F.max(duration).alias("longest_episode_sec"),
            F.sum(col("summed_length") - duration).alias("overlap_sec"),
        )
    )


def compute_hourly_load(sessions: DataFrame, period: Period) -> DataFrame:
    """Compute open sessions, session seconds, peak concurrency and prorated megabytes per active hour of ``period``.

    Uses a sweep line: each session emits one delta at its start and one at its end. Deltas are summed per second,
    accumulated within each hour, and carried forward across hours. After the first aggregation, the cost is bounded by
    the time range rather than the number of sessions.
    """
    first_hour = int(period.start.timestamp() // SECONDS_PER_HOUR)
    end_hour = -int(-period.end.timestamp() // SECONDS_PER_HOUR)
    deltas = _compute_deltas_per_second(to_session_intervals(sessions)).filter(
        col("second") < end_hour * SECONDS_PER_HOUR
    )
    hour_spine = sessions.sparkSession.range(first_hour, end_hour).toDF("hour")

    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_prior_hours(value: Column) -> Column:
        return zero_if_null(F.sum(value).over(prior_hours_window))

    open_before_hour = sum_prior_hours(col("net_opened"))
    full_hour_mb = sum_prior_hours(col("hourly_mb_on") - col("hourly_mb_off")) - col(
        "hourly_mb_off"
    )
    return (
        _sweep_hours(deltas)
        .join(hour_spine, "hour", "full")
        .fillna(0)
        .select(
            timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            (open_before_hour + col("added_sessions")).alias("open_sessions"),
            (open_before_hour * SECONDS_PER_HOUR + col("added_seconds")).alias(
                "busy_seconds"
            ),
            (open_before_hour + col("added_at_peak")).alias("peak_concurrent"),
            (full_hour_mb + col("edge_mb")).alias("data_mb"),
        )
        .filter(
            (col("open_sessions") > 0)
            & (unix_seconds("hour_start") >= first_hour * SECONDS_PER_HOUR)
        )
    )


def _compute_deltas_per_second(intervals: DataFrame) -> DataFrame:
    """Count the sessions opened and closed in each second.

    ``edge_mb`` is their prorated volume within that second's hour. For the full hours in between, a session's hourly
    rate is added at its start and subtracted at its end. The rate is a decimal so that the two cancel exactly.
    """
    start = col("start")
    end = col("end")
    volume = col("data_used_mb")
    seconds = col("seconds")
    first_hour_end = (floor_div(start, SECONDS_PER_HOUR) + 1) * SECONDS_PER_HOUR
    last_hour_start = floor_div(end, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    first_hour_sec = least(end, first_hour_end) - start
    last_hour_sec = when(end > first_hour_end, end - last_hour_start)
    hourly_mb = when(
        last_hour_start > first_hour_end, volume * SECONDS_PER_HOUR / seconds
    )

    is_start = col("opens")
    return (
        intervals.withColumn("opens", explode(lit([True, False])))
        .groupBy(when(is_start, start).otherwise(end).alias("second"))
        .agg(
            count_if(is_start).alias("opened"),
            count_if(~is_start).alias("closed"),
            F.sum(
                volume.cast("double")
                * when(is_start, first_hour_sec).otherwise(last_hour_sec)
                / seconds
            ).alias("edge_mb"),
            F.sum(when(is_start, hourly_mb)).alias("hourly_mb_on"),
            F.sum(when(~is_start, hourly_mb)).alias("hourly_mb_off"),
        )
    )


def _sweep_hours(deltas: DataFrame) -> DataFrame:
    """Aggregate per-second deltas into hourly changes, relative to the sessions open just before each hour."""
    net_opened = col("opened") - col("closed")
    offset = pmod("second", lit(SECONDS_PER_HOUR))
    level_at_start = when(F.min(offset) > 0, 0)
    return (
        deltas.withColumn("hour", floor_div(col("second"), SECONDS_PER_HOUR))
        .withColumn(
            "level",
            F.sum(net_opened).over(Window.partitionBy("hour").orderBy("second")),
        )
        .groupBy("hour")
        .agg(
            F.sum(net_opened).alias("net_opened"),
            F.sum(when(offset == 0, net_opened).otherwise(col("opened"))).alias(
                "added_sessions"
            ),
            F.sum(net_opened * (SECONDS_PER_HOUR - offset)).alias("added_seconds"),
            greatest(F.max("level"), level_at_start).alias("added_at_peak"),
            *(
                F.sum(name).alias(name)
                for name in ("edge_mb", "hourly_mb_on", "hourly_mb_off")
            ),
        )
    )

"""Engagement metrics: rolling active customer counts and periods of inactivity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from airtally.functions.numbers import total
from airtally.functions.times import SECONDS_PER_DAY, time_bucket, utc_date
from airtally.models.analytics import union_activity
from airtally.operators.unions import union_all
from airtally.periods import Period


def count_rolling_active_customers(
    sessions: DataFrame, period: Period, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return the exact distinct count of active customers in each trailing window, for every day of ``period``.

    On any date, a customer is counted only through their most recent active day. Active days are therefore aggregated
    by how long they remain the most recent, and only those counts, not customer rows, are exploded across later dates.
    """
    next_day = lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    counts_by_recency = (
        sessions.select("customer_id", utc_date("start_ts").alias("day"))
        .distinct()
        .withColumn("lasts", least(datediff(next_day, "day"), lit(max(window_days))))
        .groupBy("day", "lasts")
        .count()
        .withColumn("days_ago", explode(sequence(lit(0), col("lasts") - 1)))
        .withColumn("activity_date", date_add("day", col("days_ago")))
    )
    window_counts = {
        f"active_{days}d": when(col("days_ago") < days, col("count"))
        for days in window_days
    }
    date_spine = sessions.sparkSession.range(1).select(
        explode(period.days()).alias("activity_date")
    )
    return (
        union_all([counts_by_recency, date_spine])
        .filter(col("activity_date").between(period.first_day, period.last_day))
        .groupBy("activity_date")
        .agg(
            *(
                total(count, "bigint").alias(name)
                for name, count in window_counts.items()
            )
        )
    )


def find_inactive_periods(
    billing: DataFrame, sessions: DataFrame, period: Period, min_idle_days: int = 30
) -> DataFrame:
    """Return active days followed by at least ``min_idle_days`` with no payment or session, up to the end of ``period``.

    Such a gap cannot fit inside a bucket of that many days, so only each bucket's first and last active day are compared.
    """
    next_active = lead("first_day").over(
        Window.partitionBy("customer_id").orderBy("first_day")
    )
    idle_until = coalesce(date_sub("next_active_date", 1), lit(period.last_day))
    return (
        union_activity(billing, sessions)
        .groupBy(
            "customer_id", time_bucket("event_ts", min_idle_days * SECONDS_PER_DAY)
        )
        .agg(
            utc_date(F.min("event_ts")).alias("first_day"),
            utc_date(F.max("event_ts")).alias("last_active_date"),
        )
        .select(
            "customer_id", "last_active_date", next_active.alias("next_active_date")
        )
        .withColumn("idle_days", datediff(idle_until, "last_active_date"))
        .filter(col("idle_days") >= min_idle_days)
    )

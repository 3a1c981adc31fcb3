"""Approximate aggregations using fixed-size sketches, so shuffle size does not grow with the number of customers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from airtally.functions.numbers import AMOUNT_TYPE
from airtally.functions.times import utc_date, utc_month
from airtally.models.analytics import union_activity
from airtally.operators.constraints import Constraints
from airtally.operators.skew import count_rows_per_bucket, hash_bucket
from airtally.periods import Period
from airtally.sources.feeds import Feed
from airtally.sources.specs import TableSpec

# 2^14 registers take 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_SKETCHES = TableSpec(
    "daily_customer_sketches",
    {"day": "date", "sessions": "bigint", "customers": "binary"},
    Constraints(key=("day",)),
)


def _customer_sketch(condition: Column | None = None) -> Column:
    """Build an HLL sketch of customer ids. Ids are hashed first because sketches skip the empty string, a valid id."""
    customer_hash = xxhash64("customer_id")
    return hll_sketch_agg(
        customer_hash if condition is None else when(condition, customer_hash),
        SKETCH_BITS,
    )


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog sketch of customer ids for each UTC day."""
    return sessions.groupBy(utc_date("start_ts").alias("day")).agg(
        count("*").alias("sessions"), _customer_sketch().alias("customers")
    )


def estimate_active_customers(sketches: DataFrame, period: Period) -> DataFrame:
    """Roll up daily sketches into session counts and approximate distinct customers by day, month and whole ``period``."""
    starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "total": lit(period.first_day),
    }
    grains = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        sketches.filter(col("day").between(period.first_day, period.last_day))
        .select(inline(array(*grains)), "sessions", "customers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("sessions").alias("sessions"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_billed_online_overlap(
    billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Estimate monthly counts of billed customers, online customers, and their union and intersection."""
    billed = hll_sketch_estimate("billed")
    online = hll_sketch_estimate("online")
    union_estimate = hll_sketch_estimate(hll_union("billed", "online"))
    clamped_union = least(greatest(union_estimate, billed, online), billed + online)
    return (
        union_activity(billing, sessions)
        .groupBy(utc_month("event_ts").alias("activity_month"))
        .agg(
            _customer_sketch(isnotnull("amount")).alias("billed"),
            _customer_sketch(isnull("amount")).alias("online"),
        )
        .select(
            "activity_month",
            billed.alias("approx_billed"),
            online.alias("approx_online"),
            clamped_union.alias("approx_either"),
            (billed + online - clamped_union).alias("approx_both"),
        )
    )


def estimate_session_percentiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly duration and usage percentiles with a relative rank error of at most ``rank_error``."""
    measures = ["session_duration_sec", "data_used_mb"]
    quantiles = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    return (
        sessions.groupBy(utc_month("start_ts").alias("session_month"))
        .agg(
            count("*").alias("sessions"),
            *(
                percentile_approx(name, quantiles, accuracy)
                .cast(f"array<{AMOUNT_TYPE}>")
                .alias(name)
                for name in measures
            ),
        )
        .unpivot(["session_month", "sessions"], measures, "measure", "approx_value")
        .withColumn("percent", lit(list(percentiles)))
        .select(
            "session_month",
            "measure",
            "sessions",
            inline(arrays_zip("percent", "approx_value")),
        )
        .select("session_month", "measure", "percent", "sessions", "approx_value")
    )


def heavy_customers(df: DataFrame, feed: Feed, k: int = 500) -> DataFrame:
    """Return row counts for customers with at least ``1/k`` of a raw feed's rows, ignoring null customer ids.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also meet the threshold,
    and at most ``k`` buckets can, so these are broadcast. The second pass counts only the few customers in them.
    """
    bucketed = df.select(
        "customer_id", hash_bucket(df, ["customer_id"]).alias("cell")
    ).dropna(subset="customer_id")
    heavy_buckets = count_rows_per_bucket(bucketed, ["customer_id"]).filter(
        col("cell_rows") * k >= col("all_rows")
    )
    return (
        bucketed.join(broadcast(heavy_buckets), "cell")
        .groupBy(lit(feed.name).alias("source"), "customer_id")
        .agg(count("*").alias("approx_rows"), F.max("all_rows").alias("feed_rows"))
        .filter(col("approx_rows") * k >= col("feed_rows"))
    )

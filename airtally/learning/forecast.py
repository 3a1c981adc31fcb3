"""Monthly revenue forecasting per customer.

The baseline is a customer's exponentially weighted daily revenue. Most spend less than that in a typical month, by a
factor that depends on payment frequency and activity trend. Each such group's factor is fitted to minimise absolute
error on earlier months: it is the median ratio of actual to baseline revenue, weighted by the baseline.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    datediff,
    day,
    explode,
    floor,
    greatest,
    isnotnull,
    last_day,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from airtally.folders import materialize
from airtally.functions.numbers import total
from airtally.functions.times import (
    SECONDS_PER_DAY,
    start_of_day,
    seconds_between,
    utc_month,
)
from airtally.models.analytics import union_activity

TRAINING_MONTHS = 4
# Decay half-lives in days: long for the baseline, short for detecting declining activity.
LONG_MEMORY, SHORT_MEMORY = 120, 20
MIN_HISTORY_DAYS = 30
# Ratios of short-term to long-term activity below which a customer is labelled "gone" and "fading", respectively.
GONE, FADING = 0.35, 0.7
MAX_FACTOR = 3.0

_GROUP_COLUMNS = ["frequency", "momentum"]


def forecast_revenue(billing: DataFrame, sessions: DataFrame, month: date) -> DataFrame:
    """Forecast revenue for each customer id billed before ``month`` from earlier data only, alongside the actuals."""
    month = month.replace(day=1)
    examples = materialize(_build_examples(union_activity(billing, sessions), month))
    factors = _fit_factors(examples.filter(col("target") < month))
    predicted = col("baseline") * coalesce("factor", lit(1.0))
    return (
        examples.filter(col("target") == month)
        .join(broadcast(factors), _GROUP_COLUMNS, "left")
        .select(
            "customer_id",
            "previous_revenue",
            "actual_revenue",
            predicted.alias("predicted_revenue"),
        )
    )


def _build_examples(events: DataFrame, month: date) -> DataFrame:
    """Build one example per customer id and ``target`` month (training or forecast) with prior billing."""
    target_month = col("target")
    event_month = col("month")

    def decay_weight(half_life: int) -> Column:
        age_days = greatest(
            seconds_between("event_ts", start_of_day(lit(month))) / SECONDS_PER_DAY,
            lit(0),
        )
        return F.pow(0.5, age_days / half_life)

    def to_daily_rate(sum_col: str, half_life: int) -> Column:
        """Convert a sum decayed relative to ``month`` into a daily rate as of the start of the target month."""
        history_days = greatest(
            seconds_between("first_event", start_of_day(target_month))
            / SECONDS_PER_DAY,
            lit(MIN_HISTORY_DAYS),
        )
        weighted_days = (
            half_life / math.log(2) * (1 - F.pow(0.5, history_days / half_life))
        )
        return (
            col(sum_col)
            / F.pow(0.5, datediff(lit(month), target_month) / half_life)
            / weighted_days
        )

    weighted_cols = {
        "spent": col("amount") * col("long_weight"),
        "payments": when(isnotnull("amount"), col("long_weight")),
        "long_activity": col("long_weight"),
        "short_activity": decay_weight(SHORT_MEMORY),
    }
    trend = try_divide(
        to_daily_rate("short_activity", SHORT_MEMORY),
        to_daily_rate("long_activity", LONG_MEMORY),
    )
    log2_frequency = floor(log2(30 * to_daily_rate("payments", LONG_MEMORY)))
    return (
        events.withColumn("long_weight", decay_weight(LONG_MEMORY))
        .groupBy("customer_id", utc_month("event_ts").alias("month"))
        .agg(
            total("amount").alias("revenue"),
            F.min("event_ts").alias("first_event"),
            *(F.sum(value).alias(name) for name, value in weighted_cols.items()),
        )
        .withColumn(
            "target",
            explode(
                array(*(add_months(lit(month), -n) for n in range(TRAINING_MONTHS + 1)))
            ),
        )
        .groupBy("customer_id", "target")
        .agg(
            total(
                when(event_month == add_months(target_month, -1), col("revenue"))
            ).alias("previous_revenue"),
            total(when(event_month == target_month, col("revenue"))).alias(
                "actual_revenue"
            ),
            F.min("first_event").alias("first_event"),
            *(
                F.sum(when(event_month < target_month, col(name))).alias(name)
                for name in weighted_cols
            ),
        )
        .filter(isnotnull("payments"))
        .select(
            "customer_id",
            "target",
            "previous_revenue",
            "actual_revenue",
            greatest(
                to_daily_rate("spent", LONG_MEMORY) * day(last_day(target_month)),
                lit(0.0),
            ).alias("baseline"),
            least(greatest(log2_frequency, lit(-2)), lit(4)).alias("frequency"),
            when(trend < GONE, "gone")
            .when(trend < FADING, "fading")
            .otherwise("steady")
            .alias("momentum"),
        )
    )


def _fit_factors(examples: DataFrame) -> DataFrame:
    """Fit one ``factor`` per group (at most 21). Weighted medians come from histograms to avoid sorting the examples."""
    actual_ratio = col("actual_revenue") / col("baseline")
    factor = F.round(least(greatest(actual_ratio, lit(0.0)), lit(MAX_FACTOR)), 2)
    group_window = Window.partitionBy(*_GROUP_COLUMNS)
    return (
        examples.filter(col("baseline") > 0)
        .groupBy(*_GROUP_COLUMNS, factor.alias("factor"))
        .agg(F.sum("baseline").alias("weight"))
        .withColumn(
            "share",
            F.sum("weight").over(group_window.orderBy("factor"))
            / F.sum("weight").over(group_window),
        )
        .filter(col("share") >= 0.5)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.min("factor").alias("factor"))
    )

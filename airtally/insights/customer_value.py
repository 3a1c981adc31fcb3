"""Churn risk, value rankings and revenue/usage mismatch rules over the customer table."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number, when

from airtally.functions.numbers import GRAND_TOTAL_TYPE, floor_div
from airtally.operators.sequences import with_running_totals

# Inclusive lower and upper bounds for normal revenue per megabyte.
REVENUE_PER_MB_RANGE = (Decimal(5), Decimal(500))


def flag_churn_risk(
    analytics: DataFrame,
    as_of: datetime,
    min_tenure_days: int = 30,
    session_cutoff: int = 5,
    revenue_cutoff: Decimal = Decimal("1000.00"),
) -> DataFrame:
    """Flag customers as ``at_risk`` if they are below both cutoffs and ``eligible`` (known to meet the minimum tenure)."""
    is_eligible = (
        col("customer_since") <= lit(as_of - timedelta(days=min_tenure_days))
    ).eqNullSafe(True)
    has_low_activity = (col("total_sessions") < session_cutoff) & (
        col("total_revenue") < revenue_cutoff
    )
    return analytics.select(
        "customer_id",
        "customer_since",
        "total_sessions",
        "total_revenue",
        is_eligible.alias("eligible"),
    ).withColumn("at_risk", col("eligible") & has_low_activity)


def _value_sort_order() -> list[Column]:
    return [desc("total_revenue"), desc("total_data_used_mb"), asc("customer_id")]


def get_top_customers(analytics: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` customers by revenue, then usage. Each task emits only its local top ``n`` rows."""
    rank = (
        row_number()
        .over(Window.orderBy(*_value_sort_order()))
        .cast("bigint")
        .alias("value_rank")
    )
    top_n = analytics.orderBy(*_value_sort_order()).limit(n)
    return top_n.select(
        "customer_id",
        rank,
        "customer_name",
        "country",
        "total_revenue",
        "total_data_used_mb",
        "arpu",
    )


def rank_customers_by_value(analytics: DataFrame) -> DataFrame:
    """Return each customer's value rank and decile, with cumulative revenue in rank order."""
    ranked = with_running_totals(
        analytics.select("customer_id", "total_revenue", "total_data_used_mb"),
        _value_sort_order(),
        value_rank=lit(1),
        cumulative_revenue=col("total_revenue"),
    )
    decile = floor_div(10 * col("value_rank") - 1, col("table_rows")) + 1
    return ranked.select(
        "customer_id",
        "total_revenue",
        "value_rank",
        decile.cast("int").alias("decile"),
        col("cumulative_revenue").cast(GRAND_TOTAL_TYPE),
    )


def classify_one_sided_mismatch(revenue: Column, usage: Column) -> Column:
    """Return the mismatch type if exactly one of revenue and usage is positive, otherwise null."""
    return when((usage > 0) & (revenue <= 0), "usage_without_revenue").when(
        (revenue > 0) & (usage <= 0), "revenue_without_usage"
    )


def classify_mismatch(bounds: tuple[Decimal, Decimal] = REVENUE_PER_MB_RANGE) -> Column:
    """Return the mismatch type if only revenue or only usage is positive, or their ratio is out of ``bounds``, else null.

    The check multiplies instead of dividing, so rounding cannot affect boundary cases.
    """
    revenue = col("total_revenue")
    usage = col("total_data_used_mb")
    low, high = bounds
    return (
        classify_one_sided_mismatch(revenue, usage)
        .when((revenue > 0) & (revenue < usage * low), "underbilled")
        .when((usage > 0) & (revenue > usage * high), "overbilled")
    )


def find_mismatches(
    analytics: DataFrame, bounds: tuple[Decimal, Decimal] = REVENUE_PER_MB_RANGE
) -> DataFrame:
    """Return customers flagged by ``classify_mismatch``, with revenue per megabyte if revenue and usage are positive."""
    revenue = col("total_revenue")
    usage = col("total_data_used_mb")
    revenue_per_mb = when(
        (revenue > 0) & (usage > 0), revenue.cast("double") / usage
    ).alias("revenue_per_mb")
    classified = analytics.select(
        "customer_id",
        revenue,
        usage,
        revenue_per_mb,
        classify_mismatch(bounds).alias("mismatch"),
    )
    return classified.dropna(subset="mismatch")

"""Customer analytics: one row per customer with profile, revenue, usage and session mix, plus reports on excluded ids.

Facts are aggregated to one row per customer before any join, which avoids join key skew and lets each join reuse the
partitioning of the upstream aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from airtally.functions.numbers import AMOUNT_TYPE, safe_divide, total, zero_if_null
from airtally.models.metrics import (
    monthly_revenue,
    revenue_metrics,
    compute_usage_metrics,
)
from airtally.models.staging import stage
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.sources.feeds import BILLING, CUSTOMERS, SESSIONS, FeedRows

UNKNOWN = "Unknown"

PROFILE_COLUMNS = {
    "customer_name": "string",
    "email": "string",
    "country": "string",
    "customer_since": "timestamp",
}
METRIC_COLUMNS = {
    "total_revenue": AMOUNT_TYPE,
    "total_transactions": "bigint",
    "total_data_used_mb": AMOUNT_TYPE,
    "avg_session_duration_sec": AMOUNT_TYPE,
    "total_sessions": "bigint",
    "arpu": AMOUNT_TYPE,
    "short_sessions": "bigint",
    "medium_sessions": "bigint",
    "long_sessions": "bigint",
}
ANALYTICS_COLUMNS = {
    "customer_id": "string",
    **PROFILE_COLUMNS,
    **METRIC_COLUMNS,
    "avg_data_per_session_mb": AMOUNT_TYPE,
}


def with_metrics(
    customers: DataFrame, *metrics: DataFrame, ratio_type: str = AMOUNT_TYPE
) -> DataFrame:
    """Left join customers to the per-customer ``metrics`` tables, which together provide the ``METRIC_COLUMNS``.

    Customers without activity get zeros. Activity without a matching profile is excluded.
    """
    joined = customers
    for metrics_df in metrics:
        joined = joined.join(metrics_df, "customer_id", "left")
    return _select_analytics_columns(joined, ratio_type)


def build_customer_analytics(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Build the customer analytics table from the three staged tables."""
    return with_metrics(
        customers,
        revenue_metrics(monthly_revenue(billing)),
        compute_usage_metrics(sessions),
    )


def build_analytics_from_feeds(feeds: FeedRows, period: Period) -> DataFrame:
    """Build the customer analytics table directly from the three raw feeds."""
    return build_customer_analytics(
        *(stage(feeds[feed], feed, period) for feed in (CUSTOMERS, BILLING, SESSIONS))
    )


def build_analytics_for_all_ids(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Build customer analytics with a placeholder profile for each id that has only activity, so totals are complete."""
    joined = (
        customers.withColumn("has_profile", lit(True))
        .join(revenue_metrics(monthly_revenue(billing)), "customer_id", "full")
        .join(compute_usage_metrics(sessions), "customer_id", "full")
        .fillna({"has_profile": False})
    )
    placeholders = {
        name: when(col("has_profile"), col(name)).otherwise(UNKNOWN)
        for name in ("customer_name", "country")
    }
    return _select_analytics_columns(
        joined.withColumns(placeholders), AMOUNT_TYPE, "has_profile"
    )


def _select_analytics_columns(
    df: DataFrame, ratio_type: str, *extra_columns: str
) -> DataFrame:
    return df.select(
        "customer_id",
        *PROFILE_COLUMNS,
        *(zero_if_null(name).alias(name) for name in METRIC_COLUMNS),
        safe_divide("total_data_used_mb", "total_sessions", ratio_type).alias(
            "avg_data_per_session_mb"
        ),
        *extra_columns,
    )


def union_activity(billing: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union the staged facts. ``amount`` is set only for transactions and ``data_used_mb`` only for sessions."""
    return union_all(
        [
            billing.select(
                "customer_id", col("transaction_ts").alias("event_ts"), "amount"
            ),
            sessions.select(
                "customer_id", col("start_ts").alias("event_ts"), "data_used_mb"
            ),
        ]
    )


def with_country(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each customer's current ``country``, defaulting to ``Unknown`` when there is no profile."""
    return df.join(
        customers.select("customer_id", "country"), "customer_id", "left"
    ).fillna({"country": UNKNOWN})


def find_unbilled_customers(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Return the customers with no staged transactions."""
    return customers.join(
        billing.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def find_orphan_customers(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return ids with activity but no profile, along with their revenue and usage, which customer analytics omits."""
    return (
        union_activity(billing, sessions)
        .groupBy("customer_id")
        .agg(
            total("amount").alias("total_revenue"),
            count("amount").alias("total_transactions"),
            total("data_used_mb").alias("total_data_used_mb"),
            count("data_used_mb").alias("total_sessions"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
        .join(customers, "customer_id", "left_anti")
    )


def diff_customer_analytics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customers added or changed between two versions of the analytics table, with the changed columns."""
    compare_columns = [name for name in ANALYTICS_COLUMNS if name != "customer_id"]
    previous = col("was")
    changed_columns = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(previous[name]), name)
            for name in compare_columns
        ),
    )

    def compute_delta(name: str):
        return (col(name) - zero_if_null(previous[name])).cast(AMOUNT_TYPE)

    return (
        new_df.join(
            old_df.select("customer_id", struct(*compare_columns).alias("was")),
            "customer_id",
            "left",
        )
        .filter(~previous.eqNullSafe(struct(*compare_columns)))
        .select(
            "customer_id",
            when(previous.isNull(), "added").otherwise("changed").alias("change_kind"),
            when(previous.isNotNull(), changed_columns).alias("changed_columns"),
            compute_delta("total_revenue").alias("revenue_delta"),
            compute_delta("total_data_used_mb").alias("usage_delta_mb"),
        )
    )

"""Revenue assurance: detect likely duplicate charges and unpaid usage."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from airtally.folders import materialize
from airtally.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from airtally.operators.joins import skew_join
from airtally.operators.sequences import scan_by_key
from airtally.periods import Period


def find_double_charges(billing: DataFrame, max_gap_sec: int = 300) -> DataFrame:
    """Return charges that repeat a customer and amount within ``max_gap_sec``, each with the preceding charge."""
    lag_columns = {
        "previous_transaction_id": col("transaction_id"),
        "previous_ts": col("transaction_ts"),
    }
    charges = scan_by_key(
        billing.filter(col("amount") > 0),
        keys=["customer_id", "amount"],
        order=["transaction_ts", "transaction_id"],
        previous=lag_columns,
    )
    return charges.filter(
        micros_between("previous_ts", "transaction_ts")
        <= max_gap_sec * MICROS_PER_SECOND
    )


def find_unpaid_sessions(
    billing: DataFrame,
    sessions: DataFrame,
    period: Period,
    coverage: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return sessions that used data more than ``coverage`` after the customer's last payment, or before any payment.

    Sessions within ``coverage`` of the period start are excluded because their billing history is incomplete. Time is
    split into buckets of that length, and each session joins to one payment summary for its customer and bucket. A
    session between a bucket's first and last payment is always covered, so intermediate payments can be ignored.
    """
    coverage_sec = int(coverage.total_seconds())
    start = col("start_ts")
    candidates = sessions.select(
        "session_id", "customer_id", "start_ts", "data_used_mb"
    ).filter(
        (col("data_used_mb") > 0)
        & (start >= lit(period.start + coverage))
        & (start < lit(period.end))
    )
    payments = materialize(_aggregate_payments_by_bucket(billing, period, coverage_sec))
    last_payment = when(start >= col("first_paid"), col("last")).otherwise(
        col("last_before")
    )
    return (
        skew_join(
            candidates.withColumn("slot", time_bucket(start, coverage_sec)),
            payments,
            ["customer_id", "slot"],
            "left",
        )
        .filter(
            last_payment.isNull()
            | (
                micros_between(last_payment.transaction_ts, start)
                > coverage_sec * MICROS_PER_SECOND
            )
        )
        .select(
            *candidates.columns,
            last_payment.transaction_id.alias("last_transaction_id"),
            last_payment.transaction_ts.alias("last_payment_ts"),
        )
    )


def _aggregate_payments_by_bucket(
    billing: DataFrame, period: Period, bucket_seconds: int
) -> DataFrame:
    """Aggregate payments by customer and time bucket (``slot``).

    ``first_paid`` is the time of the bucket's first payment, ``last`` is its last payment, and ``last_before`` is the
    last payment before the bucket. Empty buckets are forward-filled from the most recent bucket with payments.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("paid_slot")
    final_bucket = greatest("paid_slot", time_bucket(lit(period.end), bucket_seconds))
    return (
        billing.filter(col("amount") > 0)
        .groupBy(
            "customer_id",
            time_bucket("transaction_ts", bucket_seconds).alias("paid_slot"),
        )
        .agg(
            F.min("transaction_ts").alias("first_paid"),
            F.max(struct("transaction_ts", "transaction_id")).alias("last"),
        )
        .withColumns(
            {
                "last_before": lag("last").over(customer_window),
                "holds_through": coalesce(
                    lead("paid_slot").over(customer_window) - 1, final_bucket
                ),
            }
        )
        .withColumn("slot", explode(sequence("paid_slot", "holds_through")))
        .drop("paid_slot", "holds_through")
    )

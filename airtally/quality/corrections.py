"""Measure the impact of late-arriving and corrected charges on revenue that was already reported or loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, isnotnull, struct, when

from airtally.functions.numbers import GRAND_TOTAL_TYPE, total, zero_if_null
from airtally.functions.times import start_of_day, utc_month
from airtally.models.load_runs import get_last_loaded_versions
from airtally.models.staging import PRECEDENCE, get_staging_candidates, cleaned_columns
from airtally.periods import Period
from airtally.sources.feeds import BILLING


def compute_restatements(
    raw_billing: DataFrame, period: Period, closing_days: int = 2
) -> DataFrame:
    """Reconcile each month's revenue at close (``closing_days`` after month end) with its current revenue.

    Charges first ingested after the close add ``late_revenue``. Later versions of charges known at close add
    ``corrected_revenue`` if they stay in the month, and subtract ``moved_out_revenue`` if they move to a later month.
    """
    month = col("revenue_month")
    version = struct(*PRECEDENCE[BILLING])
    is_before_close = col("ingested_at") < start_of_day(
        date_add(add_months(month, 1), closing_days)
    )
    is_known_at_close = isnotnull("at_close")
    is_final_month = month == col("last_month")
    closing_amount = zero_if_null("at_close.amount")
    latest_amount = zero_if_null("last_in_month.amount")
    revenue_metrics = {
        "revenue_at_close": closing_amount,
        "late_revenue": when(~is_known_at_close, latest_amount),
        "corrected_revenue": when(is_known_at_close, latest_amount - closing_amount),
        "moved_out_revenue": when(~is_final_month, latest_amount),
        "final_revenue": when(is_final_month, latest_amount),
    }
    return (
        get_staging_candidates(raw_billing, BILLING, period)
        .withColumn("revenue_month", utc_month("event_ts"))
        .groupBy(BILLING.key, month)
        .agg(
            F.max(when(is_before_close, version)).alias("at_close"),
            F.max(version).alias("last_in_month"),
        )
        .withColumn("last_month", F.max(month).over(Window.partitionBy(BILLING.key)))
        .groupBy(month)
        .agg(
            *(
                total(amount, GRAND_TOTAL_TYPE).alias(name)
                for name, amount in revenue_metrics.items()
            )
        )
    )


def find_reverted_corrections(raw_billing: DataFrame, runs: DataFrame) -> DataFrame:
    """Return transactions reverted by a rerun of an old window, with that run's id and the latest version ever loaded.

    Rerunning the day of ``newest_ts`` restores the correction.
    """
    version = struct(*PRECEDENCE[BILLING])
    return (
        get_last_loaded_versions(raw_billing, BILLING, runs, newest=F.max(version))
        .filter(col("newest") != version)
        .select(
            *cleaned_columns(BILLING),
            "run_id",
            col("newest.customer_id").alias("newest_customer_id"),
            zero_if_null("newest.amount").alias("newest_amount"),
            col("newest.event_ts").alias("newest_ts"),
        )
    )

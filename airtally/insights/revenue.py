"""Revenue by month, country and cohort.

Each report pre-aggregates the facts to a bounded number of rows per customer. This turns distinct customer counts into
plain counts and avoids skew, as no single task has to process all rows of a large customer or country.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    greatest,
    grouping,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from airtally.functions.numbers import (
    GRAND_TOTAL_TYPE,
    safe_divide,
    total,
    zero_if_null,
)
from airtally.functions.times import utc_month
from airtally.models.analytics import UNKNOWN, union_activity, with_country
from airtally.operators.sequences import scan_by_key
from airtally.operators.unions import union_all
from airtally.periods import Period


def aggregate_monthly_activity(billing: DataFrame, sessions: DataFrame) -> DataFrame:
    """Aggregate transactions and sessions to one row per customer and active UTC month."""
    return (
        union_activity(billing, sessions)
        .groupBy("customer_id", utc_month("event_ts").alias("activity_month"))
        .agg(
            total("amount").alias("revenue"),
            total("data_used_mb").alias("data_used_mb"),
            count("data_used_mb").alias("sessions"),
            (count("amount") > 0).alias("billed"),
        )
    )


def compute_country_kpis(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute revenue, usage and exact customer counts by month and country, with subtotals and a grand total.

    Totals across months count each customer in their first month only, to avoid double counting.
    """
    month = col("activity_month")
    billed = col("billed")
    customer_window = Window.partitionBy("customer_id")
    by_month = grouping("activity_month") == 0
    by_country = grouping("country") == 0
    grain = (
        when(by_month & by_country, "month_country")
        .when(by_month, "month")
        .when(by_country, "country")
    )
    return (
        with_country(aggregate_monthly_activity(billing, sessions), customers)
        .withColumns(
            {
                "first_active": month == F.min(month).over(customer_window),
                "first_billed": month
                == F.min(when(billed, month)).over(customer_window),
            }
        )
        .cube("activity_month", "country")
        .agg(
            grain.otherwise("total").alias("grain"),
            total("revenue", GRAND_TOTAL_TYPE).alias("revenue"),
            total("data_used_mb", GRAND_TOTAL_TYPE).alias("data_used_mb"),
            F.sum("sessions").alias("sessions"),
            when(by_month, count_if(billed))
            .otherwise(count_if("first_billed"))
            .alias("billed_customers"),
            when(by_month, count("*"))
            .otherwise(count_if("first_active"))
            .alias("active_customers"),
        )
        .select(
            "grain",
            coalesce(date_format(month, "yyyy-MM"), lit("all")).alias("activity_month"),
            coalesce("country", lit("all")).alias("country"),
            "revenue",
            "data_used_mb",
            "sessions",
            "billed_customers",
            "active_customers",
            safe_divide("revenue", "active_customers").alias("revenue_per_active"),
        )
    )


def compute_revenue_by_historical_country(
    billing: DataFrame, profile_history: DataFrame
) -> DataFrame:
    """Compute monthly revenue by the customer's country at the time of payment, or ``Unknown`` if there was none.

    Payments and profile changes are unioned into one timeline per customer and the country is forward-filled, which
    avoids joining payments to profile versions. On timestamp ties, changes sort first, then payments in arbitrary order.
    """
    country = (
        when(col("deleted"), UNKNOWN).otherwise(col("country")).alias("new_country")
    )

    def to_events(
        df: DataFrame,
        ts_col: str,
        is_payment: bool,
        tiebreaker: Column,
        value: Column | str,
    ) -> DataFrame:
        sort_cols = (
            col(ts_col).alias("at"),
            lit(is_payment).alias("paid"),
            tiebreaker.alias("position"),
        )
        return df.select("customer_id", *sort_cols, value)

    changes = to_events(
        profile_history, "updated_at", False, col("update_id"), country
    ).distinct()
    payments = to_events(
        billing, "transaction_ts", True, xxhash64("transaction_id"), "amount"
    )
    timeline = scan_by_key(
        union_all([changes, payments]),
        keys=["customer_id"],
        order=["at", "paid", "position"],
        latest={"country": col("new_country")},
    )
    return (
        timeline.filter("paid")
        .fillna({"country": UNKNOWN})
        .groupBy("customer_id", utc_month("at").alias("revenue_month"), "country")
        .agg(F.sum("amount").alias("revenue"), count("*").alias("transactions"))
        .groupBy("revenue_month", "country")
        .agg(
            total("revenue", GRAND_TOTAL_TYPE).alias("revenue"),
            F.sum("transactions").alias("transactions"),
            count("*").alias("customers"),
        )
    )


def compute_cohort_retention(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame, period: Period
) -> DataFrame:
    """Compute each signup cohort's retention and revenue for every month of ``period`` from signup onwards."""
    customer_cohorts = customers.select(
        "customer_id", utc_month("customer_since").alias("cohort_month")
    ).dropna()
    months = sequence(
        lit(period.first_day.replace(day=1)),
        lit(period.last_day),
        expr("INTERVAL 1 MONTH"),
    )
    cohort_spine = (
        customer_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("activity_month", explode(months))
        .filter(col("activity_month") >= col("cohort_month"))
    )
    cohort_activity = (
        aggregate_monthly_activity(billing, sessions)
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(
            count("*").alias("active_customers"),
            total("revenue", GRAND_TOTAL_TYPE).alias("revenue"),
        )
    )
    return (
        cohort_spine.join(cohort_activity, ["cohort_month", "activity_month"], "left")
        .fillna(0, ["active_customers", "revenue"])
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_revenue_movements(monthly_revenue: DataFrame, period: Period) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, growing, shrinking, unchanged and lost customers.

    A customer counts as paying if their monthly total is positive. The period's first month is excluded because it has
    no previous month to compare with.
    """
    month = col("revenue_month")
    revenue = col("total_revenue")
    customer_window = Window.partitionBy("customer_id").orderBy(month)
    has_prev_month = lag(month).over(customer_window) == add_months(month, -1)
    with_adjacent_months = monthly_revenue.withColumns(
        {
            "month_before": zero_if_null(
                when(has_prev_month, lag(revenue).over(customer_window))
            ),
            "continues": lead(month)
            .over(customer_window)
            .eqNullSafe(add_months(month, 1)),
            "first_paid": F.min(when(revenue > 0, month)).over(customer_window),
        }
    )

    def build_transition(target_month: Column, before: Column, after: Column) -> Column:
        return struct(
            target_month.alias("revenue_month"),
            before.alias("before"),
            after.alias("after"),
        )

    current_transition = build_transition(month, col("month_before"), revenue)
    churn_transition = when(
        ~col("continues"), build_transition(add_months(month, 1), revenue, lit(0))
    )
    before, after = col("before"), col("after")
    movement = (
        when(after <= 0, "lost")
        .when(month == col("first_paid"), "new")
        .when(before <= 0, "returned")
        .when(after > before, "grew")
        .when(after < before, "shrank")
        .otherwise("flat")
    )
    return (
        with_adjacent_months.select(
            "first_paid", inline(array(current_transition, churn_transition))
        )
        .filter(
            (greatest(before, after) > 0)
            & (month > period.first_day)
            & (month <= period.last_day)
        )
        .groupBy("revenue_month", movement.alias("movement"))
        .agg(
            count("*").alias("customers"),
            total(after - before, GRAND_TOTAL_TYPE).alias("revenue_change"),
        )
    )

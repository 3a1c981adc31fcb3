"""Reconcile row counts and totals from feed to customer table, between two extracts and across stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from airtally.functions.numbers import (
    AMOUNT_TYPE,
    GRAND_TOTAL_TYPE,
    total,
    zero_if_null,
)
from airtally.models import catalog
from airtally.models.staging import stage
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.quality.quarantine import QUARANTINE
from airtally.sources.feeds import Feed, with_event_ts
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store

# Possible load outcomes for a raw row, in evaluation order.
OUTCOMES = ("no_time", "outside_window", "null_id", "superseded", "orphan", "published")

# The tables of a warehouse run, each with the column summed for its control total.
CONTROL_COLUMNS = (
    (catalog.STG_BILLING, "amount"),
    (catalog.STG_SESSIONS, "data_used_mb"),
    (catalog.STG_CUSTOMERS, None),
    (catalog.AGG_USER_REVENUE, "total_revenue"),
    (catalog.AGG_USER_USAGE, "total_data_used_mb"),
    (catalog.AGG_MONTHLY_REVENUE, "total_revenue"),
    (catalog.AGG_ARPU, "arpu"),
    (catalog.SESSION_BUCKETS, None),
    (catalog.AGG_SESSION_DISTRIBUTION, "long_sessions"),
    (catalog.USER_ANALYTICS, "total_revenue"),
    (QUARANTINE, None),
)


def reconcile(
    rows: DataFrame, feed: Feed, customers: DataFrame, period: Period
) -> DataFrame:
    """Return the row count and measure total per load outcome for a raw fact feed, given the staged customers.

    All loadable rows are first counted as superseded, then the staged rows are subtracted and reclassified. This
    avoids ranking the duplicates of an id, however many there are.
    """
    pre_dedup_outcome = (
        when(isnull("event_ts"), "no_time")
        .when(~period.holds("event_ts"), "outside_window")
        .when(feed.lacks_id(), "null_id")
        .otherwise("superseded")
    )
    agg_exprs = (count("*").alias("rows"), F.sum(feed.measure).alias("measure"))
    raw_totals_df = (
        with_event_ts(rows, feed)
        .groupBy(pre_dedup_outcome.alias("outcome"))
        .agg(*agg_exprs)
    )

    def build_adjustment(outcome: Column, sign: int) -> Column:
        return struct(
            outcome.alias("outcome"),
            *((sign * col(name)).alias(name) for name in ("rows", "measure"))
        )

    staged_outcome = when(col("known"), "published").otherwise("orphan")
    adjustments_df = (
        stage(rows, feed, period)
        .groupBy("customer_id")
        .agg(*agg_exprs)
        .join(
            customers.select("customer_id", lit(True).alias("known")),
            "customer_id",
            "left",
        )
        .select(
            inline(
                array(
                    build_adjustment(lit("superseded"), -1),
                    build_adjustment(staged_outcome, 1),
                )
            )
        )
    )
    all_outcomes_df = rows.sparkSession.range(1).select(
        explode(lit(list(OUTCOMES))).alias("outcome")
    )
    return (
        union_all([raw_totals_df, adjustments_df, all_outcomes_df])
        .groupBy(lit(feed.name).alias("source"), "outcome")
        .agg(
            total("rows", "bigint").alias("row_count"),
            total("measure", GRAND_TOTAL_TYPE).alias("measure_total"),
        )
    )


def diff_billing_extract(
    staged: DataFrame, extract: DataFrame, window: Period
) -> DataFrame:
    """Return one row per transaction that would change if a re-extract replaced ``window`` of staged billing.

    ``change`` is the first match among ``voided``, ``new``, ``moved_in`` (from outside the window),
    ``owner_changed``, ``amount_changed`` and ``time_changed``. The deltas sum to the change in staged revenue.
    """

    def select_versions(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(
            "transaction_id",
            struct("customer_id", "amount", "transaction_ts").alias(alias),
        )

    in_window = window.holds("transaction_ts")
    affected_df = union_all(
        [
            staged.filter(in_window),
            staged.filter(~in_window).join(extract, "transaction_id", "left_semi"),
        ]
    )
    old, new = col("old"), col("new")
    change_type = (
        when(new.isNull(), "voided")
        .when(old.isNull(), "new")
        .when(~window.holds("old.transaction_ts"), "moved_in")
        .when(old.customer_id != new.customer_id, "owner_changed")
        .when(old.amount != new.amount, "amount_changed")
        .otherwise("time_changed")
    )
    return (
        select_versions(affected_df, "old")
        .join(select_versions(extract, "new"), "transaction_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "transaction_id",
            change_type.alias("change"),
            old.customer_id.alias("old_customer_id"),
            new.customer_id.alias("new_customer_id"),
            (zero_if_null(new.amount) - zero_if_null(old.amount))
            .cast(AMOUNT_TYPE)
            .alias("revenue_delta"),
        )
    )


def compute_table_sizes(
    store: Store, tables: Sequence[tuple[TableSpec, str | None]] = CONTROL_COLUMNS
) -> DataFrame:
    """Return each warehouse table's row count and control total, to compare before and after a run or restart."""
    return union_all(
        store.open(spec)
        .read()
        .agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            total(column or lit(0), GRAND_TOTAL_TYPE).alias("control_total"),
        )
        for spec, column in tables
    )

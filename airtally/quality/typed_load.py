"""Checks for violations that would abort a load into strictly typed tables, even where staging tolerates them as nulls."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, isnotnull, lit

from airtally.functions.times import parse_timestamp
from airtally.models.catalog import (
    SESSION_BUCKETS,
    STG_BILLING,
    STG_CUSTOMERS,
    STG_SESSIONS,
)
from airtally.models.metrics import session_bucket
from airtally.operators.constraints import list_violations, build_violation
from airtally.operators.unions import union_all
from airtally.sources.feeds import Feed

STRICT_SESSION_CONSTRAINTS = replace(
    STG_SESSIONS.constraints,
    required=(*STG_SESSIONS.constraints.required, "end_ts", "session_bucket"),
    allowed=SESSION_BUCKETS.constraints.allowed,
)
STRICT_CUSTOMER_CONSTRAINTS = replace(
    STG_CUSTOMERS.constraints,
    required=(*STG_CUSTOMERS.constraints.required, "customer_name"),
)


def unreadable_times(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return one violation per raw row and time column whose non-null value cannot be parsed as a timestamp."""
    checks = [
        build_violation(
            name, "unreadable_time", isnotnull(name) & parse_timestamp(name).isNull()
        )
        for name in feed.time_columns
    ]
    return _with_table_name(
        feed.table, list_violations(rows, col(feed.key), array(*checks))
    )


def find_staged_violations(
    customers_df: DataFrame, billing_df: DataFrame, sessions_df: DataFrame
) -> DataFrame:
    """Return the staged tables' constraint violations, also requiring session end times, buckets and customer names."""
    labelled_df = sessions_df.withColumn("session_bucket", session_bucket())
    return union_all(
        [
            _with_table_name(
                STG_BILLING.name, STG_BILLING.constraints.violations(billing_df)
            ),
            _with_table_name(
                STG_SESSIONS.name, STRICT_SESSION_CONSTRAINTS.violations(labelled_df)
            ),
            _with_table_name(
                STG_CUSTOMERS.name, STRICT_CUSTOMER_CONSTRAINTS.violations(customers_df)
            ),
        ]
    )


def _with_table_name(table_name: str, violations_df: DataFrame) -> DataFrame:
    return violations_df.select(lit(table_name).alias("table_name"), "*")

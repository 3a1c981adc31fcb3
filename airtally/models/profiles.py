"""Customer profile history, built from the staged customers and the customer system's change log.

Both sources are converted to *states*: a profile or a deletion, with the ``updated_at`` and ``update_id`` of the change
that produced it. Both columns are null for staged rows, so those sort before every change.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from airtally.models.analytics import PROFILE_COLUMNS
from airtally.models.staging import cleaned_columns
from airtally.operators.dedup import get_latest_per_key
from airtally.operators.sequences import scan_by_key
from airtally.sources.feeds import CUSTOMERS, with_event_ts

CHANGE_ORDER = ("updated_at", "update_id")


def build_initial_states(customers: DataFrame) -> DataFrame:
    """Convert the staged customers to initial states."""
    return customers.select(
        "customer_id",
        *PROFILE_COLUMNS,
        lit(False).alias("deleted"),
        lit(None).cast("timestamp").alias("updated_at"),
        lit(None).cast("bigint").alias("update_id"),
    )


def build_change_log_states(updates: DataFrame) -> DataFrame:
    """Convert the change log to states, cleaned like staged customers. Changes without a customer id are dropped."""
    return with_event_ts(updates.filter(~CUSTOMERS.lacks_id()), CUSTOMERS).select(
        *cleaned_columns(CUSTOMERS),
        col("change_type").eqNullSafe("delete").alias("deleted"),
        *CHANGE_ORDER,
    )


def build_state_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the initial and change log states into each customer's full history."""
    return build_initial_states(customers).unionByName(build_change_log_states(updates))


def latest_states(states: DataFrame) -> DataFrame:
    """Return each customer's latest state, which may be a deletion."""
    return get_latest_per_key(states, ["customer_id"], CHANGE_ORDER)


def get_active_profiles(current_states: DataFrame) -> DataFrame:
    """Return the non-deleted profiles from the latest states, with their last update time."""
    return current_states.filter(~col("deleted")).select(
        "customer_id", *PROFILE_COLUMNS, "updated_at"
    )


def build_profile_versions(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer profile version, numbered from 1.

    ``valid_from`` is null for a staged row, and ``valid_to`` is null for the current version. No-op changes do not
    create a version, and a deletion closes the open one. Only the last change at a given timestamp is applied.
    """
    keys, order = ["customer_id"], ["updated_at"]
    is_active = ~col("deleted")
    state = struct(
        "deleted", *(when(is_active, col(name)).alias(name) for name in PROFILE_COLUMNS)
    )

    timeline = get_latest_per_key(
        states.select("customer_id", *CHANGE_ORDER, state.alias("state")),
        ["customer_id", "updated_at"],
        ["update_id"],
    )
    state_changes = (
        scan_by_key(timeline, keys, order, previous={"before": col("state")})
        .filter(~col("state").eqNullSafe(col("before")))
        .select("customer_id", "updated_at", "state.*")
    )
    versions = scan_by_key(
        state_changes,
        keys,
        order,
        following={"valid_to": col("updated_at")},
        running={"version_no": is_active.cast("bigint")},
    )
    return versions.filter(is_active).select(
        "customer_id",
        "version_no",
        *PROFILE_COLUMNS,
        col("updated_at").alias("valid_from"),
        "valid_to",
    )

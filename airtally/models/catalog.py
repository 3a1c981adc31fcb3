"""Specs for the warehouse's stored tables.

The time of the run that last wrote a row is recorded in ``loaded_at`` (staged), ``updated_at`` (derived) or
``refreshed_at`` (published). Tables that grow with the facts are partitioned by date, and a load rewrites only the
affected partitions.
"""

from collections.abc import Mapping
from dataclasses import replace

from airtally.functions.numbers import AMOUNT_TYPE, HIGH_PRECISION_TYPE
from airtally.models.analytics import ANALYTICS_COLUMNS, PROFILE_COLUMNS
from airtally.models.metrics import BUCKET_COUNT_COLUMNS, BUCKETS
from airtally.operators.constraints import Constraints
from airtally.sources.specs import TableSpec

CUSTOMER_KEY_CONSTRAINTS = Constraints(key=("customer_id",))

STG_BILLING = TableSpec(
    "stg_billing",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "amount": AMOUNT_TYPE,
        "transaction_ts": "timestamp",
        "loaded_at": "timestamp",
    },
    Constraints(
        key=("transaction_id",), required=("customer_id", "amount", "transaction_ts")
    ),
    dated_by="transaction_ts",
    located_by="transaction_id",
)
STG_SESSIONS = TableSpec(
    "stg_sessions",
    {
        "session_id": "string",
        "customer_id": "string",
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "session_date": "date",
        "data_used_mb": AMOUNT_TYPE,
        "session_duration_sec": "bigint",
        "loaded_at": "timestamp",
    },
    Constraints(
        key=("session_id",),
        required=("customer_id", "start_ts", "data_used_mb", "session_duration_sec"),
    ),
    dated_by="start_ts",
    located_by="session_id",
)
STG_CUSTOMERS = TableSpec(
    "stg_customers",
    {"customer_id": "string", **PROFILE_COLUMNS, "loaded_at": "timestamp"},
    Constraints(key=("customer_id",), required=("country",)),
)
CUSTOMER_SNAPSHOT = TableSpec(
    "customer_snapshot",
    {
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "country": "string",
        "created_at": "timestamp",
        "key_violation": "boolean",
    },
)
CUSTOMER_STATES = TableSpec(
    "customer_states",
    {
        "customer_id": "string",
        **PROFILE_COLUMNS,
        "deleted": "boolean",
        "updated_at": "timestamp",
        "update_id": "bigint",
    },
    CUSTOMER_KEY_CONSTRAINTS,
    hashed_by="customer_id",
)


def _build_customer_spec(name: str, columns: Mapping[str, str]) -> TableSpec:
    return TableSpec(
        name,
        {"customer_id": "string", **columns, "updated_at": "timestamp"},
        CUSTOMER_KEY_CONSTRAINTS,
    )


def _build_customer_month_spec(
    name: str, month_column: str, columns: Mapping[str, str]
) -> TableSpec:
    return TableSpec(
        name,
        {
            "customer_id": "string",
            month_column: "date",
            **columns,
            "updated_at": "timestamp",
        },
        Constraints(key=("customer_id", month_column)),
        dated_by=month_column,
    )


_REVENUE_COLUMNS = {"total_revenue": AMOUNT_TYPE, "total_transactions": "bigint"}
_BUCKET_COUNT_COLUMNS = dict.fromkeys(BUCKET_COUNT_COLUMNS, "bigint")

AGG_MONTHLY_REVENUE = _build_customer_month_spec(
    "agg_monthly_revenue", "revenue_month", _REVENUE_COLUMNS
)
AGG_USER_REVENUE = _build_customer_spec("agg_user_revenue", _REVENUE_COLUMNS)
AGG_ARPU = _build_customer_spec(
    "agg_arpu", {"arpu": AMOUNT_TYPE, "active_revenue_months": "bigint"}
)
AGG_ARPU_ALL_CUSTOMERS = _build_customer_spec(
    "agg_arpu_all_customers", {"arpu": HIGH_PRECISION_TYPE}
)

AGG_MONTHLY_USAGE = _build_customer_month_spec(
    "agg_monthly_usage",
    "usage_month",
    {
        "total_data_used_mb": AMOUNT_TYPE,
        "total_duration_sec": "bigint",
        "total_sessions": "bigint",
        **_BUCKET_COUNT_COLUMNS,
    },
)
AGG_USER_USAGE = _build_customer_spec(
    "agg_user_usage",
    {
        "total_data_used_mb": AMOUNT_TYPE,
        "avg_session_duration_sec": AMOUNT_TYPE,
        "total_sessions": "bigint",
    },
)
AGG_SESSION_DISTRIBUTION = _build_customer_spec(
    "agg_session_distribution", _BUCKET_COUNT_COLUMNS
)
SESSION_BUCKETS = TableSpec(
    "session_buckets",
    {
        "session_id": "string",
        "customer_id": "string",
        "session_day": "date",
        "session_duration_sec": "bigint",
        "session_bucket": "string",
        "updated_at": "timestamp",
    },
    Constraints(
        key=("session_id",),
        required=("customer_id", "session_bucket"),
        allowed={"session_bucket": BUCKETS},
    ),
    dated_by="session_day",
)
# For stores that hold only the bucket labels and so must look up a session's previous date in this table.
STANDALONE_SESSION_BUCKETS = replace(SESSION_BUCKETS, located_by="session_id")

USER_ANALYTICS = TableSpec(
    "user_analytics",
    {**ANALYTICS_COLUMNS, "refreshed_at": "timestamp"},
    CUSTOMER_KEY_CONSTRAINTS,
)
PRECISE_USER_ANALYTICS = USER_ANALYTICS.with_columns(
    arpu=HIGH_PRECISION_TYPE, avg_data_per_session_mb=HIGH_PRECISION_TYPE
)
ORPHAN_CUSTOMERS = TableSpec(
    "orphan_customers",
    {
        "customer_id": "string",
        **_REVENUE_COLUMNS,
        "total_data_used_mb": AMOUNT_TYPE,
        "total_sessions": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    CUSTOMER_KEY_CONSTRAINTS,
)

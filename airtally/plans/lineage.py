"""Table lineage: the tables derived from each fact feed and the transformations that build them."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from airtally.models import catalog, metrics
from airtally.sources.feeds import BILLING, SESSIONS, Feed
from airtally.sources.specs import TableSpec


@dataclass(frozen=True)
class View:
    """A materialized view where each month (or day, if ``daily``) depends only on the same period of its ``inputs``."""

    table: TableSpec
    inputs: tuple[TableSpec, ...]
    compute: Callable[..., DataFrame]
    daily: bool = False


@dataclass(frozen=True)
class FactTables:
    """A fact feed's tables: staging, aggregates per customer and month, and their rollups to one row per customer.

    The monthly aggregates summarize each customer's history, so a refresh reads facts for the affected months only.
    """

    feed: Feed
    staged: TableSpec
    monthly: TableSpec
    sum_by_month: Callable[[DataFrame], DataFrame]
    lifetime: tuple[TableSpec, ...]
    roll_up: Callable[[DataFrame], DataFrame]
    views: tuple[View, ...] = ()

    @property
    def pending(self) -> TableSpec:
        """The table of customers and days whose staged rows may have changed since the last aggregate refresh."""
        return TableSpec(
            f"{self.staged.name}_pending", {"customer_id": "string", "day": "date"}
        )

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        """All of the feed's stored tables."""
        return (
            self.staged,
            self.pending,
            self.monthly,
            *self.lifetime,
            *(view.table for view in self.views),
        )


BILLING_TABLES = FactTables(
    BILLING,
    staged=catalog.STG_BILLING,
    monthly=catalog.AGG_MONTHLY_REVENUE,
    sum_by_month=metrics.monthly_revenue,
    lifetime=(catalog.AGG_USER_REVENUE, catalog.AGG_ARPU),
    roll_up=metrics.revenue_metrics,
)
SESSION_TABLES = FactTables(
    SESSIONS,
    staged=catalog.STG_SESSIONS,
    monthly=catalog.AGG_MONTHLY_USAGE,
    sum_by_month=metrics.monthly_usage,
    lifetime=(catalog.AGG_USER_USAGE, catalog.AGG_SESSION_DISTRIBUTION),
    roll_up=metrics.usage_metrics_from_months,
    views=(
        View(
            catalog.SESSION_BUCKETS,
            (catalog.STG_SESSIONS,),
            metrics.label_sessions,
            daily=True,
        ),
    ),
)
FACT_TABLES = (BILLING_TABLES, SESSION_TABLES)

# Billing tables that record each version's ingestion time. A correction often has the same or an earlier event time,
# so only ingestion time identifies the latest version.
BILLING_TABLES_WITH_INGESTION_TIME = replace(
    BILLING_TABLES, staged=catalog.STG_BILLING.with_columns(ingested_at="timestamp")
)
INGESTION_ORDER = ("ingested_at", "transaction_ts")

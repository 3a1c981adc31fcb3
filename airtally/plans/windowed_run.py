"""Warehouse job for one time window: check, stage, aggregate and publish. Use a wide window to backfill."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import partial

from airtally.folders import ScratchFolder
from airtally.models.catalog import STG_CUSTOMERS, USER_ANALYTICS
from airtally.models.windows import FeedWindow
from airtally.periods import Period, now
from airtally.plans.aggregates import refresh_aggregates
from airtally.plans.bookmarks import JOB_BOOKMARKS, advance_job_bookmark
from airtally.plans.customer_loads import upsert_customers
from airtally.plans.fact_loads import upsert_facts
from airtally.plans.lineage import FACT_TABLES, FactTables
from airtally.plans.publishing import replace_warehouse
from airtally.quality.arrivals import find_lagging_feeds
from airtally.quality.quarantine import (
    QUARANTINE,
    IssueCounts,
    check_feed_windows,
    quarantine,
    report_issues,
)
from airtally.quality.validation import QualityGateError
from airtally.session import run_in_parallel
from airtally.sources.days import get_recent_months
from airtally.sources.feeds import CUSTOMERS, Feed, FeedRows
from airtally.sources.tables import Store

JOB_NAME = "warehouse"
LOOKBACK_DAYS = 2
TABLES = (
    QUARANTINE,
    STG_CUSTOMERS,
    *(table for facts in FACT_TABLES for table in facts.tables),
    USER_ANALYTICS,
    JOB_BOOKMARKS,
)


@dataclass(frozen=True)
class WindowedRun:
    """A single run of the warehouse job over the events in ``period``.

    Steps are idempotent and share state only through stored tables, so a scheduler can run them as separate tasks
    and an interrupted run can be restarted. Runs with the same ``run_id`` (by default, the same period) overwrite each
    other's quarantine rows. A blocked run's rows are only overwritten by another blocked run, so they remain available
    after a successful rerun. If ``max_lag`` is set, publishing requires both fact feeds to have an event within
    ``max_lag`` of the period's end.
    """

    feeds: FeedRows
    store: Store
    period: Period
    run_id: str | None = None
    max_lag: timedelta | None = None
    run_time: datetime = field(default_factory=now)

    def run(self) -> IssueCounts:
        """Run all steps in order and return the issue counts. The check and stage steps share their feed reads."""
        with self._windows() as windows:
            issues = self._check(windows)
            self._stage(windows)
        self.aggregate()
        self.publish()
        return issues

    def check(self) -> IssueCounts:
        """Create missing tables and quarantine invalid rows, then raise ``QualityGateError`` only for null ids."""
        with self._windows() as windows:
            return self._check(windows)

    def stage(self) -> None:
        """Upsert the period's facts and all customers into the staging tables."""
        with self._windows() as windows:
            self._stage(windows)

    def aggregate(self) -> None:
        """Refresh the aggregates affected by staging changes from this run or an earlier interrupted run."""
        refresh_aggregates(self.store, FACT_TABLES, self.run_time)

    def publish(self) -> None:
        """Replace the customer table and only then advance the bookmark. A lagging feed raises ``QualityGateError``."""
        if self.max_lag is not None and (
            lagging := find_lagging_feeds(self.feeds, self.period.end, self.max_lag)
        ):
            table_names = " and ".join(feed.table for feed in lagging)
            raise QualityGateError(
                f"no event in {table_names} within {self.max_lag} of {self.period.end}"
            )
        replace_warehouse(self.store, self.run_time)
        advance_job_bookmark(self.store, JOB_NAME, self.period.end, self.run_time)

    @contextmanager
    def _windows(self) -> Iterator[Mapping[Feed, FeedWindow]]:
        with ScratchFolder(self.store.spark) as scratch:
            yield {
                feed: FeedWindow(df, feed, self.period, scratch)
                for feed, df in self.feeds.items()
            }

    def _check(self, windows: Mapping[Feed, FeedWindow]) -> IssueCounts:
        self.store.create(*TABLES)
        run_id = self.run_id or str(self.period)
        issues = report_issues(
            quarantine(self.store, check_feed_windows(windows), run_id, self.run_time)
        )
        if issues.null_id_rows:
            self.store[QUARANTINE].relabel(run_id, f"{run_id} blocked")
            raise QualityGateError(
                f"{issues.null_id_rows} rows have a null id; they are quarantined under {run_id}"
            )
        return issues

    def _stage(self, windows: Mapping[Feed, FeedWindow]) -> None:
        def load_facts(facts: FactTables) -> None:
            staged = windows[facts.feed].staged()
            upsert_facts(
                self.store,
                facts,
                staged,
                self.run_time,
                daily_months=get_recent_months(self.period.last_day),
            )

        run_in_parallel(
            self.store.spark,
            *(partial(load_facts, facts) for facts in FACT_TABLES),
            partial(
                upsert_customers, self.store, windows[CUSTOMERS].staged(), self.run_time
            ),
        )


def get_read_range(
    window: Period,
    lookback_days: int = LOOKBACK_DAYS,
    lookback_start: datetime | None = None,
) -> Period:
    """Extend ``window`` for late-arriving rows, back to ``lookback_start`` if given or else by ``lookback_days``."""
    return (
        Period.of(lookback_start, window.end)
        if lookback_start
        else window.with_lookback(lookback_days)
    )


def run_window(
    feeds: FeedRows,
    store: Store,
    window: Period,
    lookback_days: int = LOOKBACK_DAYS,
    lookback_start: datetime | None = None,
    run_id: str | None = None,
    max_lag: timedelta | None = None,
) -> IssueCounts:
    """Run the job for ``window`` plus its lookback (see ``get_read_range``)."""
    return WindowedRun(
        feeds,
        store,
        get_read_range(window, lookback_days, lookback_start),
        run_id,
        max_lag,
    ).run()


def run_day(
    feeds: FeedRows,
    store: Store,
    day: date,
    lookback_days: int = LOOKBACK_DAYS,
    run_id: str | None = None,
    max_lag: timedelta | None = None,
) -> IssueCounts:
    """Run the nightly job for one UTC day."""
    return run_window(
        feeds, store, Period.day(day), lookback_days, run_id=run_id, max_lag=max_lag
    )

"""Data quality checks and audits over a directory of raw tables. Queries that write a table use a temporary store."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.folders import ScratchFolder, materialize
from airtally.models import analytics
from airtally.models.catalog import ORPHAN_CUSTOMERS
from airtally.models.inputs import infer_period, read_staged, read_staged_tables
from airtally.models.staging import stage
from airtally.operators.unions import union_all
from airtally.periods import ALL_TIME, Period, now
from airtally.quality import (
    arrivals,
    backfills,
    corrections,
    profiling,
    quarantine,
    reconciliation,
    typed_load,
    validation,
)
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    FACT_FEEDS,
    SESSIONS,
    Feed,
    FeedRows,
    filter_ingested_before,
    read_feeds,
    read_raw,
)
from airtally.sources.tables import Store

_EVIDENCE_COLUMNS = ("record_id", "customer_id", "event_time", "record_json")


def _union_feed_reports(
    feeds: FeedRows, report_fn: Callable[..., DataFrame], *args
) -> DataFrame:
    """Call ``report_fn(df, feed, *args)`` for each feed and union the results."""
    return union_all(report_fn(df, feed, *args) for feed, df in feeds.items())


def _quarantine_findings(
    spark: SparkSession, find: Callable[[ScratchFolder], DataFrame]
) -> DataFrame:
    """Quarantine the findings from ``find``, log the issue counts and return the quarantined rows."""
    detected_at = now()
    with ScratchFolder(spark) as scratch:
        stored_df = quarantine.quarantine(
            Store.temporary(spark), find(scratch), detected_at.isoformat(), detected_at
        )
    quarantine.report_issues(stored_df)
    return stored_df


def _quarantine_duplicates(
    spark: SparkSession, data_dir: str, feed: Feed, period: Period
) -> DataFrame:
    raw_df = read_raw(spark, data_dir, feed.table)
    stored_df = _quarantine_findings(
        spark, lambda scratch: quarantine.find_duplicates(raw_df, feed, scratch, period)
    )
    return quarantine.to_raw_records(stored_df, feed, "source")


def validation_log(
    spark: SparkSession, data_dir: str, check_date: date | None = None
) -> DataFrame:
    """Return the logged counts and results of the null-id and duplicate-id checks on both fact feeds."""
    feeds = read_feeds(spark, data_dir, FACT_FEEDS)
    return validation.log_validation(
        Store.temporary(spark), feeds, check_date or now().date()
    )


def validation_gate(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Report, per day, whether the strict job would have staged each fact feed and which checks failed."""
    period = period or infer_period(spark, data_dir)
    return validation.evaluate_quality_gates(
        validation.validate_each_day(read_feeds(spark, data_dir, FACT_FEEDS), period)
    )


def null_id_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocking null-id counts and the resulting bookmark for each requested run."""
    return arrivals.check_null_ids_per_run(
        read_feeds(spark, data_dir), read_raw(spark, data_dir, "load_runs")
    )


def quarantine_null_ids(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Quarantine and return the rows with a null id in all three feeds."""
    findings_df = _union_feed_reports(
        read_feeds(spark, data_dir), quarantine.find_null_ids, period
    )
    return _quarantine_findings(spark, lambda _: findings_df).select(
        "source", *_EVIDENCE_COLUMNS
    )


def quarantine_duplicate_transactions(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Quarantine and return all rows for each transaction id duplicated within the period."""
    return _quarantine_duplicates(spark, data_dir, BILLING, period)


def quarantine_duplicate_sessions(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Quarantine and return all rows for each session id duplicated within the period."""
    return _quarantine_duplicates(spark, data_dir, SESSIONS, period)


def quarantine_invalid_session_times(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Quarantine and return the raw sessions that end before they start."""
    findings_df = quarantine.find_invalid_times(
        read_raw(spark, data_dir, SESSIONS.table), period
    )
    return quarantine.to_raw_records(
        _quarantine_findings(spark, lambda _: findings_df), SESSIONS, "source"
    )


def quarantine_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all fact rows with a null or duplicate id."""
    feeds = read_feeds(spark, data_dir, FACT_FEEDS)
    stored_df = _quarantine_findings(
        spark, lambda scratch: quarantine.run_full_table_checks(feeds, scratch)
    )
    return stored_df.select("source", "rule", *_EVIDENCE_COLUMNS)


def window_issue_counts(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the issue counts that a windowed run would report, as a dry run before a backfill."""
    return quarantine.count_issues(
        quarantine.run_period_checks(
            read_feeds(spark, data_dir), period, ScratchFolder(spark)
        )
    )


def check_load_constraints(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find unparseable timestamps and missing fields that would abort a load into strictly typed tables."""
    unparseable_df = _union_feed_reports(
        read_feeds(spark, data_dir), typed_load.unreadable_times
    )
    return unparseable_df.unionByName(
        typed_load.find_staged_violations(*read_staged_tables(spark, data_dir, period))
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and time ranges for each column of the three feeds."""
    return _union_feed_reports(read_feeds(spark, data_dir), profiling.column_profile)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the duplicate ids in all feeds as exact duplicates or conflicting versions."""
    return _union_feed_reports(read_feeds(spark, data_dir), profiling.repeated_id_kinds)


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of defect per fact feed and ingestion date."""
    return _union_feed_reports(
        read_feeds(spark, data_dir, FACT_FEEDS), profiling.daily_defects
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run, whether each fact feed's latest event and ingestion were within the freshness limit."""
    return _union_feed_reports(
        read_feeds(spark, data_dir, FACT_FEEDS),
        arrivals.freshness,
        read_raw(spark, data_dir, "load_runs"),
    )


def delivery_outages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each fact feed's ingestion gaps that exceed the freshness limit, including any ongoing at ``as_of``."""
    return _union_feed_reports(
        read_feeds(spark, data_dir, FACT_FEEDS), arrivals.delivery_gaps, as_of or now()
    )


def late_arrival_audit(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Write and return the audit table of fact rows that no run read and that need a backfill."""
    feeds = read_feeds(spark, data_dir, FACT_FEEDS)
    runs_df = read_raw(spark, data_dir, "load_runs")
    audit_table = Store.temporary(spark)[arrivals.ARRIVAL_AUDIT]
    audit_table.overwrite(arrivals.find_unread_rows(feeds, runs_df, period))
    return audit_table.read()


def backfill_windows(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the whole-day backfill windows for facts missing from staging, with the impact of each."""
    feeds = read_feeds(spark, data_dir, FACT_FEEDS)
    runs_df = read_raw(spark, data_dir, "load_runs")
    return backfills.find_backfill_windows(feeds, runs_df, period)


def lookback_coverage(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Return the row count and the revenue or usage that each lookback length would miss."""
    return _union_feed_reports(
        read_feeds(spark, data_dir, FACT_FEEDS), arrivals.lookback_losses, period
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Break down raw fact row counts and their revenue or usage by load outcome."""
    customers_df = read_staged(spark, data_dir, CUSTOMERS)
    return _union_feed_reports(
        read_feeds(spark, data_dir, FACT_FEEDS),
        reconciliation.reconcile,
        customers_df,
        period,
    )


def reextract_differences(
    spark: SparkSession, data_dir: str, month: Period, period: Period = ALL_TIME
) -> DataFrame:
    """Return the transactions that a month's re-extract voids, adds or changes, for sign-off before loading."""
    extract_df = stage(
        read_raw(spark, data_dir, "src_billing_reextract"), BILLING, month
    )
    staged_df = materialize(read_staged(spark, data_dir, BILLING, period))
    return reconciliation.diff_billing_extract(staged_df, extract_df, month)


def revenue_restatements(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each month's revenue at close and the later adjustments from late, corrected and moved charges."""
    period = period or infer_period(spark, data_dir)
    return corrections.compute_restatements(
        read_raw(spark, data_dir, BILLING.table), period
    )


def backfill_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose correction was loaded and then reverted by a rerun of an older window."""
    billing_df = read_raw(spark, data_dir, BILLING.table)
    runs_df = read_raw(spark, data_dir, "load_runs")
    return corrections.find_reverted_corrections(billing_df, runs_df)


def orphan_customers(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Write and return the exception table of customer ids that have activity but no profile."""
    orphans_table = Store.temporary(spark)[ORPHAN_CUSTOMERS]
    orphans_table.overwrite(
        analytics.find_orphan_customers(*read_staged_tables(spark, data_dir, period))
    )
    return orphans_table.read()


def warehouse_changes(
    spark: SparkSession, data_dir: str, since: datetime, period: Period = ALL_TIME
) -> DataFrame:
    """Return the customer table rows added or changed by data ingested at or after ``since``."""
    feeds = read_feeds(spark, data_dir)
    old_df, new_df = (
        analytics.build_analytics_from_feeds(snapshot, period)
        for snapshot in (filter_ingested_before(feeds, since), feeds)
    )
    return analytics.diff_customer_analytics(old_df, new_df)

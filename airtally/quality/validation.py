"""Full-table id checks on the fact feeds, the validation log, and the quality gates based on it."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from airtally.functions.numbers import zero_if_null
from airtally.operators.constraints import Constraints
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.quality.profiling import daily_defects
from airtally.sources.feeds import BILLING, FACT_FEEDS, SESSIONS, Feed, FeedRows
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store

# Per feed: the names of its null-id and duplicate-id checks, and the table prefix that its quality gate matches.
CHECK_NAMES = {
    BILLING: ("null_primary_ids_billing", "duplicate_transaction_ids"),
    SESSIONS: ("null_primary_ids_sessions", "duplicate_session_ids"),
}
GATE_PREFIXES = {BILLING: "src_billing", SESSIONS: "src_network_sessions"}

VALIDATION_RESULTS = TableSpec(
    "validation_log",
    {
        "check_name": "string",
        "source_table": "string",
        "issue_count": "bigint",
        "check_date": "date",
        "status": "string",
    },
    Constraints(key=("check_date", "check_name"), allowed={"status": ("PASS", "FAIL")}),
)


class QualityGateError(RuntimeError):
    """Raised when a blocking check fails, after its results have been stored."""


def validate(feeds: FeedRows, check_date: date) -> DataFrame:
    """Check both fact feeds for null and duplicate ids. Every row after the first for an id counts as a duplicate."""

    def validate_feed(feed: Feed) -> DataFrame:
        counts_df = feeds[feed].agg(
            count_if(feed.lacks_id()).alias("null_id_rows"),
            (count(feed.key) - count_distinct(feed.key)).alias("surplus_rows"),
        )
        return _to_validation_results(
            counts_df.withColumn("check_date", lit(check_date)), feed
        )

    return union_all(map(validate_feed, FACT_FEEDS))


def validate_each_day(feeds: FeedRows, period: Period) -> DataFrame:
    """Return the ``validate`` results for each day of ``period``, over the rows ingested by the end of that day.

    Both counts are additive across ingestion dates, so a single pass over each feed covers all days.
    """
    cumulative_window = Window.partitionBy("source").orderBy("check_date")
    count_columns = ("null_id_rows", "surplus_rows")

    def validate_feed(feed: Feed) -> DataFrame:
        date_spine_df = (
            feeds[feed]
            .sparkSession.range(1)
            .select(
                lit(feed.name).alias("source"),
                explode(period.days()).alias("ingest_date"),
            )
        )
        cumulative_df = (
            union_all([daily_defects(feeds[feed], feed), date_spine_df])
            .filter(col("ingest_date") <= period.last_day)
            .groupBy(
                "source",
                greatest("ingest_date", lit(period.first_day)).alias("check_date"),
            )
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .withColumns(
                {
                    name: zero_if_null(F.sum(name).over(cumulative_window))
                    for name in count_columns
                }
            )
        )
        return _to_validation_results(cumulative_df, feed)

    return union_all(map(validate_feed, FACT_FEEDS))


def _to_validation_results(counts_df: DataFrame, feed: Feed) -> DataFrame:
    def build_result(check_name: str, count_column: str) -> Column:
        return struct(
            lit(check_name).alias("check_name"),
            lit(feed.table).alias("source_table"),
            col(count_column).alias("issue_count"),
            "check_date",
            when(col(count_column) == 0, "PASS").otherwise("FAIL").alias("status"),
        )

    return counts_df.select(
        inline(
            array(
                *map(build_result, CHECK_NAMES[feed], ("null_id_rows", "surplus_rows"))
            )
        )
    )


def log_validation(store: Store, feeds: FeedRows, check_date: date) -> DataFrame:
    """Run the checks, overwrite the validation log's partition for ``check_date``, and return the results."""
    log_table = store[VALIDATION_RESULTS]
    partitions = [check_date.isoformat()]
    log_table.overwrite(validate(feeds, check_date), partitions)
    return log_table.read(partitions)


def evaluate_quality_gates(results_df: DataFrame) -> DataFrame:
    """Return one row per date and gate, with a ``passed`` flag and any ``failures`` formatted as ``name (count)``."""
    failure = when(
        col("status") == "FAIL", format_string("%s (%d)", "check_name", "issue_count")
    )
    return (
        results_df.withColumn(
            "source_prefix", explode(lit(list(GATE_PREFIXES.values())))
        )
        .filter(col("source_table").startswith(col("source_prefix")))
        .groupBy(col("check_date").alias("run_date"), "source_prefix")
        .agg(
            nullif(array_join(sort_array(collect_set(failure)), ", "), lit("")).alias(
                "failures"
            )
        )
        .select(
            "run_date", "source_prefix", isnull("failures").alias("passed"), "failures"
        )
    )


def get_blocked_feeds(results_df: DataFrame, run_date: date) -> dict[Feed, str]:
    """Map each fact feed that is blocked from staging on ``run_date`` to its failed checks."""
    failed_gates_df = evaluate_quality_gates(
        results_df.filter(col("check_date") == run_date)
    ).filter(~col("passed"))
    failures = {
        gate.source_prefix: gate.failures
        for gate in failed_gates_df.take(len(GATE_PREFIXES))
    }
    return {
        feed: failures[prefix]
        for feed, prefix in GATE_PREFIXES.items()
        if prefix in failures
    }

"""Command-line interface with one subcommand per job, for use by schedulers and operators."""

import inspect
import logging
import sys
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from airtally.folders import scratch_scope
from airtally.insights import queries as insight_queries
from airtally.learning import queries as learning_queries
from airtally.models import queries as model_queries
from airtally.models.catalog import USER_ANALYTICS
from airtally.periods import ALL_TIME, Period, instant, now
from airtally.plans import amendments, strict_run, windowed_run
from airtally.plans import queries as plan_queries
from airtally.plans.bookmarks import FEED_BOOKMARKS, get_job_bookmark
from airtally.plans.publishing import merge_from_database, publish_if_fresh
from airtally.plans.verification import find_stale_rows
from airtally.plans.window_inputs import read_feeds_for_period
from airtally.quality import queries as quality_queries
from airtally.quality.arrivals import FRESHNESS_LIMIT
from airtally.quality.reconciliation import compute_table_sizes
from airtally.quality.validation import QualityGateError
from airtally.session import build_session
from airtally.sources import queries as source_queries
from airtally.sources.csv_files import load_csv_folder, read_stored_feeds
from airtally.sources.database import Database
from airtally.sources.feeds import (
    FEEDS,
    FeedRows,
    read_feeds,
    read_raw,
    without_null_ids,
)
from airtally.sources.json_export import export_json
from airtally.sources.landing import ingest_deliveries
from airtally.sources.tables import Store
from airtally.streaming.inbox import Inbox
from airtally.streaming.warehouse import load_available_and_publish

EXIT_QUALITY_GATE_FAILED = 3

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        model_queries,
        plan_queries,
        source_queries,
        quality_queries,
        insight_queries,
        learning_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_PERIOD = {"nargs": 2, "type": instant, "metavar": ("START", "END")}
_QUERY_OPTIONS = {
    "period": {**_PERIOD, "help": "use only the events in between (default: all)"},
    "month": {**_PERIOD, "help": "the window that a second extract covers"},
    "first": {**_PERIOD, "help": "the window of the first of two loads"},
    "second": {**_PERIOD, "help": "the window of the second of two loads"},
    "run_dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the dates of successive loads",
    },
    "check_date": {
        "type": date.fromisoformat,
        "help": "the date to log checks under (default: today)",
    },
    "since": {"type": instant, "help": "compare with what had landed before then"},
    "published_at": {"type": instant, "help": "the time of the publish to merge into"},
    "as_of": {"type": instant, "help": "the time of the report (default: now)"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Quality gate failures get a distinct code, as retrying won't help."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is _query:
        try:
            inspect.signature(QUERIES[args.name]).bind(
                spark, args.data, **_parse_query_options(args)
            )
        except TypeError as bind_error:
            parser.error(f"{args.name}: {bind_error}")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    try:
        with scratch_scope(spark):
            args.job(spark, args)
    except QualityGateError as error:
        print(f"blocked: {error}", file=sys.stderr)
        return EXIT_QUALITY_GATE_FAILED
    return 0


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the store's three source tables from a folder of CSV feeds."""
    load_csv_folder(Store(spark, args.store), args.folder).show(truncate=False)


def _load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load each delivered CSV file atomically."""
    load_log = source_queries.load_delivered_files(
        spark, args.data, Store(spark, args.store)
    )
    load_log.groupBy("feed", "status").agg(
        F.count("*").alias("files"), F.sum("row_count").alias("rows")
    ).show()


def _land_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Append new CSV deliveries to the source tables, each with its landing timestamp."""
    arrivals = ingest_deliveries(Store(spark, args.store), args.folder)
    arrivals.groupBy("load_no", "source").sum("row_count", "late_rows").orderBy(
        desc("load_no"), "source"
    ).show()


def _run_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load, profile and validate delivered CSV files, then run the warehouse job for a time window."""
    store = Store(spark, args.store)
    window = Period(args.start, args.end)
    plan_queries.warehouse_from_delivered_files(spark, args.data, window, store).show(
        truncate=False
    )


def _run_window(spark: SparkSession, args: Namespace) -> None:
    """Run the warehouse job for a time window. Use a wide window to backfill."""
    _run_windowed_job(
        spark,
        args,
        windowed_run.get_read_range(
            Period(args.start, args.end), args.lookback_days, args.lookback_start
        ),
    )


def _run_day(spark: SparkSession, args: Namespace) -> None:
    """Run the warehouse job for one UTC day."""
    _run_windowed_job(
        spark,
        args,
        windowed_run.get_read_range(Period.day(args.day), args.lookback_days),
    )


def _run_windowed_job(spark: SparkSession, args: Namespace, period: Period) -> None:
    store = Store(spark, args.store)
    windowed_run.WindowedRun(
        _read_feeds(store, args, period), store, period, args.run_id, args.max_lag
    ).run()


def _correct_billing(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a time window of the store's billing data with a re-extract, then publish."""
    extract = read_raw(spark, args.data, "src_billing_reextract")
    amendments.correct_billing(
        Store(spark, args.store), extract, Period(args.start, args.end)
    )


def _add_missed(spark: SparkSession, args: Namespace) -> None:
    """Backfill a time window's missing facts into staging without modifying existing rows, then publish."""
    store = Store(spark, args.store)
    period = Period(args.start, args.end)
    amendments.backfill_missing_facts(store, _read_feeds(store, args, period), period)


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply the customer system's change log to the store's customers, then publish."""
    amendments.apply_change_log(
        Store(spark, args.store), read_raw(spark, args.data, "src_customer_updates")
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all aggregates from staging, then publish."""
    store = Store(spark, args.store)
    store[USER_ANALYTICS].require_written()
    amendments.refresh_and_publish(store, rebuild=True)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build the customer table from the raw feeds and publish it to a fixed folder, unless a feed is stale."""
    publish_if_fresh(
        read_feeds(spark, args.data), args.target, args.as_of or now(), args.max_lag
    )


def _run_strict(spark: SparkSession, args: Namespace) -> None:
    """Run the strict warehouse job from each feed's bookmark through the given day."""
    store = Store(spark, args.store)
    strict_run.run_strict(_read_feeds(store, args), store, args.day, args.lookback_days)


def _drain_inbox(spark: SparkSession, args: Namespace) -> None:
    """Stream the files that have arrived since the last run into the warehouse, then publish."""
    inbox = Inbox(spark, args.inbox, args.format, args.files_per_batch)
    period = Period(*args.period) if args.period else ALL_TIME
    load_available_and_publish(
        {feed: inbox.feed(feed) for feed in FEEDS}, Store(spark, args.store), period
    )


def _merge_database(spark: SparkSession, args: Namespace) -> None:
    """Merge customer rows from a staging database into the customer table."""
    options = (
        tomllib.loads(args.options.read_text(encoding="utf-8")) if args.options else {}
    )
    database = Database(args.url, {name: str(value) for name, value in options.items()})
    merge_from_database(Store(spark, args.store), database, now(), args.connections)


def _export_json(spark: SparkSession, args: Namespace) -> None:
    """Export the published customer table as JSON Lines, replacing the previous export."""
    export_json(
        Store(spark, args.store).open(USER_ANALYTICS).require_written().read(),
        args.target,
        now(),
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show a store's bookmarks and table sizes."""
    store = Store(spark, args.store)
    if bookmark := get_job_bookmark(store, windowed_run.JOB_NAME):
        print(f"loaded until {bookmark}")
    if store[FEED_BOOKMARKS].was_written():
        store[FEED_BOOKMARKS].read().show(truncate=False)
    compute_table_sizes(store).show(truncate=False)


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Compare the stored aggregates with a full rebuild from staging, and fail if any row differs."""
    mismatches = (
        find_stale_rows(Store(spark, args.store))
        .groupBy("table_name", "fault")
        .agg(F.count("*"), F.min("row_key"))
    )
    errors = [
        f"{table} has {count} {fault} rows, such as {key!r}"
        for table, fault, count, key in mismatches.collect()
    ]
    if errors:
        raise QualityGateError("; ".join(sorted(errors)))
    print("the aggregates match staging")


def _unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List folders that no table references, so a retention policy can delete them between runs."""
    for path in Store(spark, args.store).unused_paths():
        print(path)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a store or a folder of raw tables."""
    result = QUERIES[args.name](spark, args.data, **_parse_query_options(args))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _parse_query_options(args: Namespace) -> dict[str, object]:
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _QUERY_OPTIONS and value
    }
    return {
        name: Period(*value) if _QUERY_OPTIONS[name].get("nargs") == 2 else value
        for name, value in options.items()
    }


def _read_feeds(
    store: Store, args: Namespace, period: Period | None = None
) -> FeedRows:
    if args.data:
        feeds = read_feeds(store.spark, args.data)
    else:
        feeds = (
            read_feeds_for_period(store, period) if period else read_stored_feeds(store)
        )
    return without_null_ids(feeds) if args.without_null_ids else feeds


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="airtally",
        description="A subscriber warehouse. Times are ISO 8601, by default UTC.",
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, has_store: bool = True) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if has_store:
            subparser.add_argument("store", help="folder of the stored tables")
        return subparser

    def add_run_command(name: str, job: Callable, lookback_days: int) -> ArgumentParser:
        subparser = add_command(name, job)
        subparser.add_argument("--data", **data_option)
        subparser.add_argument(
            "--without-null-ids",
            action="store_true",
            help="withhold the rows that blocked a run",
        )
        subparser.add_argument(
            "--lookback-days",
            type=int,
            default=lookback_days,
            help="days to read again for late rows",
        )
        return subparser

    def add_window_args(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument("start", type=instant)
        subparser.add_argument(
            "end", type=instant, help="the first instant after the window"
        )
        return subparser

    data_option = {
        "help": "read this folder of raw tables instead of the store's source tables"
    }
    run_id_option = {
        "help": "runs with different ids keep each other's quarantine rows"
    }
    max_lag_option = {
        "type": _hours,
        "metavar": "HOURS",
        "help": "publish only if both fact feeds come this close to the end",
    }

    load_csv_parser = add_command("load-csv", _load_csv)
    load_csv_parser.add_argument(
        "folder", help="folder with a file or folder <table name>.csv per feed"
    )

    add_command("load-deliveries", _load_deliveries).add_argument(
        "data", help="folder with feed_file_lines.parquet"
    )

    landing_parser = add_command("land-deliveries", _land_deliveries)
    landing_parser.add_argument(
        "folder", help="folder with a folder <table name>/landed=<time> per delivery"
    )

    deliveries_parser = add_command("run-deliveries", _run_deliveries)
    deliveries_parser.add_argument("data", help="folder with feed_file_lines.parquet")
    add_window_args(deliveries_parser)

    window_parser = add_window_args(
        add_run_command("run-window", _run_window, windowed_run.LOOKBACK_DAYS)
    )
    window_parser.add_argument(
        "--lookback-start",
        type=instant,
        help="read from here instead of counting days back",
    )
    window_parser.add_argument("--run-id", **run_id_option)
    window_parser.add_argument("--max-lag", **max_lag_option)

    day_parser = add_run_command("run-day", _run_day, windowed_run.LOOKBACK_DAYS)
    day_parser.add_argument("day", type=date.fromisoformat)
    day_parser.add_argument("--run-id", **run_id_option)
    day_parser.add_argument("--max-lag", **max_lag_option)

    add_run_command("run-strict", _run_strict, strict_run.LOOKBACK_DAYS).add_argument(
        "day", type=date.fromisoformat
    )

    correction_parser = add_command("correct-billing", _correct_billing)
    correction_parser.add_argument(
        "data", help="folder with src_billing_reextract.parquet"
    )
    add_window_args(correction_parser)

    backfill_parser = add_window_args(add_command("add-missed", _add_missed))
    backfill_parser.add_argument("--data", **data_option)
    backfill_parser.set_defaults(without_null_ids=True)

    add_command("apply-changes", _apply_changes).add_argument(
        "data", help="folder with src_customer_updates.parquet"
    )
    add_command("rebuild", _rebuild)

    publish_parser = add_command("publish", _publish, has_store=False)
    publish_parser.add_argument(
        "data", help="a store with source tables, or a folder of raw tables"
    )
    publish_parser.add_argument("target", help="the folder that analysts read")
    publish_parser.add_argument(
        "--max-lag",
        **max_lag_option
        | {"default": FRESHNESS_LIMIT, "help": "how old a feed may be (6)"},
    )
    publish_parser.add_argument("--as-of", **_QUERY_OPTIONS["as_of"])

    drain_parser = add_command("drain-inbox", _drain_inbox)
    drain_parser.add_argument(
        "inbox", help="folder with a subfolder of arriving files per feed"
    )
    drain_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    drain_parser.add_argument("--files-per-batch", type=int)
    drain_parser.add_argument("--period", **_QUERY_OPTIONS["period"])

    database_parser = add_command("merge-database", _merge_database)
    database_parser.add_argument("url", help="JDBC address")
    database_parser.add_argument(
        "--options",
        type=Path,
        help="TOML file of JDBC options, such as user and password",
    )
    database_parser.add_argument("--connections", type=int, default=8)

    add_command("export-json", _export_json).add_argument(
        "target", help="the folder that holds the current export"
    )
    add_command("status", _status)
    add_command("verify", _verify)
    add_command("unused-folders", _unused_folders)

    query_parser = add_command("query", _query, has_store=False)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("data", help="a store or a folder of raw tables")
    for name, option in _QUERY_OPTIONS.items():
        query_parser.add_argument(f"--{name.replace('_', '-')}", **option)
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    return parser

"""Append CSV deliveries to the source tables exactly once, with an audit record for each delivery.

A delivery is a folder ``<table>/landed=<time>`` of CSV files with headers. The time is in ISO 8601 basic format,
such as ``20260601T235959.5Z``, and becomes the ``ingested_at`` of the delivery's rows.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    regexp_extract,
    when,
)

from airtally.folders import Folder, ScratchFolder
from airtally.functions.times import utc_date
from airtally.operators.constraints import Constraints
from airtally.operators.unions import union_all
from airtally.periods import instant
from airtally.session import run_in_parallel
from airtally.sources.csv_files import read_csv_files
from airtally.sources.feeds import FACT_FEEDS, FEEDS, SOURCE_TABLES, Feed, with_event_ts
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store

PREFIX = "landed="
# A fact is late-arriving if its ingestion delay in days exceeds the nightly run's lookback window.
LATE_THRESHOLD_DAYS = 2

SOURCE_ARRIVALS = TableSpec(
    "source_arrivals",
    {
        "source": "string",
        "ingested_at": "timestamp",
        "load_no": "int",
        "row_count": "bigint",
        "first_event_ts": "timestamp",
        "last_event_ts": "timestamp",
        "late_rows": "bigint",
    },
    Constraints(key=("source", "ingested_at")),
)


def ingest_deliveries(store: Store, folder: str) -> DataFrame:
    """Append the new deliveries in ``folder`` to the store, and return the audit records from ``read_source_arrivals``.

    A malformed row in any delivery fails the load before anything is stored. Audit records are written first but become
    visible only once their source table commits the load number, so a load interrupted in between is safe to rerun.
    """
    tables = {feed: store[spec] for feed, spec in SOURCE_TABLES.items()}
    load_no = 1 + max(0, *(table.last_batch() for table in tables.values()))
    arrivals_df = read_source_arrivals(store)
    with ScratchFolder(store.spark) as scratch:
        reads = (
            partial(
                _read_new_deliveries,
                Folder(store.spark, folder),
                feed,
                arrivals_df,
                scratch,
            )
            for feed in FEEDS
        )
        new_dfs = {
            feed: df
            for feed, df in zip(FEEDS, run_in_parallel(store.spark, *reads))
            if df is not None
        }
        if new_dfs:
            audit_dfs = (
                _summarize_deliveries(df, feed).withColumn("load_no", lit(load_no))
                for feed, df in new_dfs.items()
            )
            store[SOURCE_ARRIVALS].overwrite(union_all([arrivals_df, *audit_dfs]))
            empty_dfs = {
                feed: table.read()
                for feed, table in tables.items()
                if not table.was_written()
            }
            appends = (
                partial(tables[feed].append, df, load_no)
                for feed, df in (empty_dfs | new_dfs).items()
            )
            run_in_parallel(store.spark, *appends)
    return read_source_arrivals(store)


def read_source_arrivals(store: Store) -> DataFrame:
    """Return one row per committed delivery, with its load number, row count, event time range and late row count."""
    last_load_nos = (
        when(col("source") == feed.name, store[spec].last_batch())
        for feed, spec in SOURCE_TABLES.items()
    )
    return (
        store[SOURCE_ARRIVALS].read().filter(col("load_no") <= coalesce(*last_load_nos))
    )


def _read_new_deliveries(
    folder: Folder, feed: Feed, arrivals: DataFrame, scratch: ScratchFolder
) -> DataFrame | None:
    """Return the parsed rows of a feed's new deliveries, or ``None`` if there are no new deliveries."""
    ingested_times = set(
        arrivals.filter(col("source") == feed.name)
        .select("ingested_at")
        .toArrow()[0]
        .to_pylist()
    )
    deliveries = (
        (name, instant(name.removeprefix(PREFIX)))
        for name in (folder / feed.table).names(f"{PREFIX}*")
    )
    if not (
        new_deliveries := [
            (name, landed_at)
            for name, landed_at in deliveries
            if landed_at not in ingested_times
        ]
    ):
        return None
    df = read_csv_files(
        folder.spark,
        [(folder / feed.table / name).path for name, _ in new_deliveries],
        feed,
    )
    df = df.withColumn(
        "delivery", regexp_extract("file", f".*/({PREFIX}[^/]+)/", 1)
    ).drop("file")
    delivery_times_df = folder.spark.createDataFrame(
        pa.table([*map(list, zip(*new_deliveries))], names=["delivery", "ingested_at"])
    )
    return scratch.keep(df.join(broadcast(delivery_times_df), "delivery"))


def _summarize_deliveries(df: DataFrame, feed: Feed) -> DataFrame:
    is_late = lit(feed in FACT_FEEDS) & (
        datediff(utc_date("ingested_at"), utc_date("event_ts")) > LATE_THRESHOLD_DAYS
    )
    return (
        with_event_ts(df, feed)
        .groupBy(lit(feed.name).alias("source"), "ingested_at")
        .agg(
            count("*").alias("row_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            count_if(is_late).alias("late_rows"),
        )
    )

"""Read incoming files as streams and apply their micro-batches to a store."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from airtally.folders import scratch_scope
from airtally.operators.unions import union_all
from airtally.sources.csv_files import (
    READ_OPTIONS,
    read_records,
    build_string_schema,
    with_typed_measure,
)
from airtally.sources.feeds import CUSTOMER_UPDATE_COLUMNS, CUSTOMERS, Feed, FeedRows
from airtally.sources.specs import to_ddl
from airtally.sources.tables import Store

_CUSTOMER_UPDATES = "src_customer_updates"

# Tables with free-text columns, whose CSV values may span multiple lines.
_FREE_TEXT_TABLES = {
    CUSTOMERS.table: CUSTOMERS.columns,
    _CUSTOMER_UPDATES: CUSTOMER_UPDATE_COLUMNS,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


@dataclass(frozen=True)
class Inbox:
    """A landing folder with one subfolder of ``parquet`` or ``csv`` files per raw table, named after the table.

    Large files are split across tasks. In fact CSV files, a multiline value fails the batch. Customer and customer
    update files may contain multiline values, which Spark's streaming reader supports only with one task per file.
    Their streams therefore only list files, and ``apply_batches`` or ``select_feed_rows`` reads each batch's rows.
    """

    spark: SparkSession
    location: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def folder(self, table: str) -> str:
        """Return the landing path of a raw table."""
        return f"{self.location}/{table}"

    def feed(self, feed: Feed) -> DataFrame:
        """Stream a feed's rows with ``ingested_at``, which for CSV is the file modification time."""
        if self.file_format != "csv":
            return self._read(feed.table, self.file_format, to_ddl(feed.landed_columns))
        if feed.table in _FREE_TEXT_TABLES:
            return self._list(feed.table)
        raw_df = self._read(
            feed.table, "csv", build_string_schema(feed), **READ_OPTIONS
        )
        return with_typed_measure(
            raw_df.withColumn("ingested_at", col("_metadata.file_modification_time")),
            feed,
        )

    def customer_updates(self) -> DataFrame:
        """Stream the customer system's change log."""
        if self.file_format == "csv":
            return self._list(_CUSTOMER_UPDATES)
        return self._read(
            _CUSTOMER_UPDATES, self.file_format, to_ddl(CUSTOMER_UPDATE_COLUMNS)
        )

    def _list(self, table: str) -> DataFrame:
        """Stream one metadata row per incoming file, in a column named after the table. File contents are not read."""
        file_info = struct(
            "path", col("_metadata.file_path").alias("file"), "modificationTime"
        )
        return self._read(table, "binaryFile", _BINARY_FILE_SCHEMA).select(
            file_info.alias(table)
        )

    def _read(
        self, table: str, file_format: str, schema: str, **options: str
    ) -> DataFrame:
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = str(self.files_per_batch)
        return self.spark.readStream.load(
            self.folder(table), file_format, schema, **options
        )


def apply_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(df, batch_id)`` for each micro-batch.

    ``every`` is the trigger interval, such as ``5 minutes``. Without it, the query processes available data and stops.
    The checkpoint is kept in the store so that batch ids always match its tables. After a failure the last batch is
    replayed with the same id, so ``process_batch`` must be idempotent. For an aggregation, a batch contains only the
    updated groups. Scratch files are removed after each batch.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(
                (
                    _read_listed_files(batch, *batch.columns)
                    if _is_file_listing(batch)
                    else batch
                ),
                batch_id,
            )

    checkpoints = store.folder / "checkpoints"
    if other_streams := set(checkpoints.names()) - {name}:
        raise ValueError(
            f"{store.folder.path} belongs to the stream {min(other_streams)}; give {name} a store of its own"
        )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", (checkpoints / name).path
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(run_batch).start()


def union_feeds(streams: FeedRows) -> DataFrame:
    """Union several feeds into one stream so that their shared tables have a single writer."""
    return union_all(
        df.select(
            lit(feed.name).alias("source"),
            *(df.columns if _is_file_listing(df) else feed.columns),
        )
        for feed, df in streams.items()
    )


def select_feed_rows(batch: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows from a batch of a ``union_feeds`` stream."""
    feed_df = batch.filter(col("source") == feed.name)
    return (
        _read_listed_files(feed_df, feed.table)
        if feed.table in feed_df.columns
        else feed_df
    ).select(*feed.columns)


def _is_file_listing(stream: DataFrame) -> bool:
    return any(stream.columns == [table] for table in _FREE_TEXT_TABLES)


def _read_listed_files(batch: DataFrame, table: str) -> DataFrame:
    """Read the CSV files listed in a batch. The collected list is no larger than the one the stream already holds."""
    files = batch.select(f"{table}.*").dropna().toArrow()
    paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in files["path"].to_pylist()
    ]
    records = read_records(
        batch.sparkSession, paths, _FREE_TEXT_TABLES[table], skip_blank_lines=True
    )
    ingestion_times = batch.sparkSession.createDataFrame(
        files.drop_columns("path")
    ).toDF("file", "ingested_at")
    return records.join(broadcast(ingestion_times), "file", "left").drop("file")

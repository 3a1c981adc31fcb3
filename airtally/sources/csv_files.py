"""Read CSV feeds with headers by column position, write them, and load them into the source tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    inline,
    isnull,
    length,
    lit,
    raise_error,
    trim,
    when,
)

from airtally.functions.numbers import GRAND_TOTAL_TYPE, parse_amount, total
from airtally.functions.records import sum_columns
from airtally.operators.unions import union_all
from airtally.periods import now
from airtally.session import run_in_parallel, tune_shuffle_partitions
from airtally.sources.csv_records import has_open_quote, assemble_records
from airtally.sources.feeds import FEEDS, SOURCE_TABLES, Feed, FeedRows
from airtally.sources.specs import to_ddl
from airtally.sources.tables import Store

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The null sentinel never occurs in the data, so only an unquoted empty field is null and "" stays an empty string.
READ_OPTIONS = {
    **_DIALECT,
    "nullValue": "\0null\0",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def build_string_schema(feed: Feed) -> str:
    """Return a DDL schema with all of the feed's columns typed as strings."""
    return to_ddl(dict.fromkeys(feed.columns, "string"))


def with_typed_measure(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's measure as a decimal, failing on invalid values. Spark's CSV reader would parse ``1,2`` as 12."""
    if feed.measure is None:
        return raw_df
    raw_value = col(feed.measure)
    parse_error = raise_error(
        concat(lit(f"{feed.table}.{feed.measure} is not a decimal: "), raw_value)
    )
    return raw_df.withColumn(
        feed.measure,
        when(raw_value.isNotNull(), coalesce(parse_amount(raw_value), parse_error)),
    )


def read_csv(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed from a CSV file or folder. A malformed row raises immediately or fails the job that reads it."""
    return read_csv_files(spark, [path], feed).drop("file")


def read_csv_files(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Read multiple paths like ``read_csv``, adding each row's source ``file``."""
    return with_typed_measure(
        read_records(spark, paths, dict.fromkeys(feed.columns, "string")), feed
    )


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Mapping[str, str],
    skip_blank_lines: bool = False,
) -> DataFrame:
    """Read ``columns`` from CSV files with headers, adding each record's source ``file``.

    Files of any size stay splittable across tasks. Spark's reader supports that only if every line is one record, which
    an initial pass checks. Otherwise the records are reassembled from their lines.
    """
    lines_df = tune_shuffle_partitions(spark.read.text(list(paths)))
    if lines_df.filter(has_open_quote() | (trim("value") == "")).isEmpty():
        df = spark.read.csv(list(paths), to_ddl(columns), **READ_OPTIONS)
        return df.withColumn("file", col("_metadata.file_path"))
    records_df = assemble_records(
        spark.read.text(list(paths), lineSep="\n"), len(columns)
    )
    if skip_blank_lines:
        records_df = records_df.filter(trim("record") != "")
    fields = from_csv("record", to_ddl(columns), {**READ_OPTIONS, "header": "false"})
    return records_df.select(inline(array(fields)), "file")


def write_csv(df: DataFrame, path: str, feed: Feed, *partition_columns: str) -> None:
    """Write a feed's source columns to a new folder, in a format that round-trips through ``read_csv``."""
    df.select(*feed.columns, *partition_columns).write.partitionBy(
        *partition_columns
    ).csv(path, **_DIALECT)


def load_csv_folder(store: Store, folder: str) -> DataFrame:
    """Overwrite the three source tables from ``<folder>/<table name>.csv`` and return their control totals.

    ``ingested_at`` is set to the current time. A malformed row in any feed fails the load and leaves all tables unchanged.
    """
    audit_columns = {"ingested_at": lit(now()), "delivery": lit("full load")}

    def prepare_table(feed: Feed) -> Callable[[], None]:
        df = read_csv(store.spark, f"{folder}/{feed.table}.csv", feed)
        return store[SOURCE_TABLES[feed]].prepare(df.withColumns(audit_columns))

    store.create(*SOURCE_TABLES.values())
    for publish in run_in_parallel(
        store.spark, *(partial(prepare_table, feed) for feed in FEEDS)
    ):
        publish()
    return control_totals(read_stored_feeds(store))


def read_stored_feeds(store: Store) -> FeedRows:
    """Read a store's source tables as input for the warehouse jobs, regardless of how they were loaded."""
    return {
        feed: store[spec].require_written().read()
        for feed, spec in SOURCE_TABLES.items()
    }


def control_totals(feeds: FeedRows) -> DataFrame:
    """Compute per-feed totals to reconcile with the sender: rows, nulls, empty strings, characters and the measure."""

    def sum_counts(name: str, per_row_counts: list[Column]) -> Column:
        return total(sum_columns(per_row_counts), "bigint").alias(name)

    def compute_feed_totals(feed: Feed, df: DataFrame) -> DataFrame:
        string_columns = [col(name) for name in feed.columns if name != feed.measure]
        return df.agg(
            lit(feed.table).alias("table_name"),
            count("*").alias("row_count"),
            sum_counts("null_fields", [isnull(name) for name in feed.columns]),
            sum_counts("empty_fields", [column == "" for column in string_columns]),
            sum_counts("text_chars", [length(column) for column in string_columns]),
            total(feed.measure or lit(0), GRAND_TOTAL_TYPE).alias("measure_total"),
        )

    return union_all(compute_feed_totals(feed, df) for feed, df in feeds.items())

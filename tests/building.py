"""Helpers for building small raw test tables. All names, addresses and figures here and in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airtally.periods import instant
from airtally.sources.feeds import FEEDS, RAW_TABLES, Feed, FeedRows

_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "decimal(18,2)": (pa.decimal128(18, 2), Decimal),
    "timestamp": (pa.timestamp("us", "UTC"), instant),
}


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the given schema. Decimals and timestamps may be passed as strings."""
    rows = list(rows)
    arrays = {}
    for index, (name, data_type) in enumerate(schema.items()):
        arrow_type, convert = _TYPES[data_type]
        arrays[name] = pa.array(
            [None if row[index] is None else convert(row[index]) for row in rows],
            arrow_type,
        )
    return pa.table(arrays)


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_raw_df(spark: SparkSession, feed: Feed, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with the feed's five source columns."""
    return make_df(spark, feed.columns, rows)


def make_feeds(spark: SparkSession, billing=(), sessions=(), customers=()) -> FeedRows:
    return {
        feed: make_raw_df(spark, feed, rows)
        for feed, rows in zip(FEEDS, (billing, sessions, customers))
    }


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every raw table to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    for table, schema in RAW_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)

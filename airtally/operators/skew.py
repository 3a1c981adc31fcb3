"""Detect skewed keys using hash buckets, at a cost that is independent of key cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from airtally.folders import materialize
from airtally.session import shuffle_partitions

MIN_HASH_BUCKETS = 8192


def get_num_hash_buckets(df: DataFrame) -> int:
    """Return the number of hash buckets, at least eight per shuffle partition.

    This ensures that a bucket large enough to fill half a partition is several times the average bucket size.
    """
    return max(MIN_HASH_BUCKETS, 8 * shuffle_partitions(df.sparkSession))


def hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the hash bucket of each row's key."""
    return pmod(xxhash64(*keys), lit(get_num_hash_buckets(df)))


def count_rows_per_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hash bucket (``cell``) with its row count (``cell_rows``) and the total row count (``all_rows``).

    A hot key shows up as an oversized bucket. Each task partially aggregates to one count per bucket, which keeps both
    the shuffle and the result small.
    """
    counts = df.groupBy(hash_bucket(df, keys).alias("cell")).agg(
        count("*").alias("cell_rows")
    )
    return counts.withColumn("all_rows", F.sum("cell_rows").over(Window.partitionBy()))


def split_skewed_rows(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are safe to shuffle by ``keys`` and rows in skewed hash buckets.

    A bucket is skewed if it exceeds half the average shuffle partition size. The input is materialized first so that
    counting and splitting do not recompute it.
    """
    df = materialize(df)
    threshold_divisor = 2 * shuffle_partitions(df.sparkSession)
    skewed_buckets = (
        count_rows_per_bucket(df, keys)
        .filter(col("cell_rows") * threshold_divisor > col("all_rows"))
        .take(threshold_divisor)
    )
    is_skewed = (
        hash_bucket(df, keys).isin([row.cell for row in skewed_buckets])
        if skewed_buckets
        else lit(False)
    )
    return df.filter(~is_skewed), df.filter(is_skewed)

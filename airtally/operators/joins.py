"""Joins between a large, possibly skewed table and a smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    substring,
)

from airtally.operators.skew import (
    count_rows_per_bucket,
    hash_bucket,
    get_num_hash_buckets,
)
from airtally.session import fits_broadcast

# Approximate limit on the number of key prefixes that a prefilter broadcasts, and the prefix lengths it considers.
MAX_STEMS = 100_000
PREFIX_LENGTHS = (*range(1, 17), 20, 24, 32)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    If ``lookup_df`` is within the session's broadcast threshold, it is broadcast and ``df`` is not shuffled. Otherwise,
    keys in skewed hash buckets are salted in proportion to the bucket size, which takes an extra pass over the keys.
    The salt is derived from the input partition id, so it also spreads identical rows and is stable across task
    retries.
    """
    if df.select(*on).dtypes != lookup_df.select(*on).dtypes:
        raise TypeError(
            f"equal keys hash alike only if their types are equal: {list(on)}"
        )
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)

    num_salts = floor(col("cell_rows") / col("all_rows") * get_num_hash_buckets(df) / 4)
    skewed_buckets = (
        count_rows_per_bucket(df, on)
        .select(col("cell").alias("_cell"), num_salts.alias("_salts"))
        .filter("_salts > 1")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salts = input_df.join(
            broadcast(skewed_buckets), hash_bucket(df, on) == col("_cell"), "left"
        )
        return with_salts.fillna({"_salts": 1}).select(
            *input_df.columns, salt.alias("_salt")
        )

    salted_df = add_salt(df, pmod(spark_partition_id(), "_salts"))
    replicated_lookup_df = add_salt(
        lookup_df, explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose string ``key`` is not in ``keys_df``, without shuffling ``df``. Matching rows are all kept.

    Use this before an exact join to an id set that is too large to broadcast. The distinct id prefixes are broadcast
    instead, at the longest length that fits. Sequential ids have few distinct prefixes, so joining to a few days of ids
    shuffles little more than those days' rows. Random ids make the filter ineffective but do not affect correctness.
    """
    ids = keys_df.select(key)
    if fits_broadcast(ids):
        return df
    prefix_counts = ids.agg(
        *(approx_count_distinct(substring(key, 1, length)) for length in PREFIX_LENGTHS)
    ).first()
    length = max(
        (
            length
            for length, count in zip(PREFIX_LENGTHS, prefix_counts)
            if count <= MAX_STEMS
        ),
        default=0,
    )
    prefix = substring(key, 1, length)
    return df.join(
        broadcast(ids.select(prefix.alias("_stem")).distinct()),
        prefix == col("_stem"),
        "left_semi",
    )


def filter_by_ids(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``. Assumes that ``df`` is not skewed on ``key``."""
    return prefilter_by_keys(df, keys_df, key).join(
        keys_df.select(key), key, "left_semi"
    )

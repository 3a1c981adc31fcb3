"""Duplicate key detection and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from airtally.functions.records import any_null


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row that sorts highest by the ``order`` columns for each key. Nulls sort lowest.

    The remaining columns break ties, so the result does not depend on partitioning. Partial aggregation means each task
    shuffles one row per key, regardless of the number of duplicates. ``aggregates`` adds columns computed over all rows
    of each key.
    """
    tiebreakers = [
        column for column in df.columns if column not in {*keys, *order, *aggregates}
    ]
    latest = F.max(struct(*order, *tiebreakers)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*keys, "_latest.*", *aggregates)
        .select(*dict.fromkeys([*df.columns, *aggregates]))
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row count as ``copies``."""
    return (
        df.filter(~any_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )

"""Strategies for merging a batch into a keyed table. The target and the batch must each have one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from airtally.operators.dedup import get_latest_per_key
from airtally.operators.key_filters import KeyBloomFilter
from airtally.periods import Period


def exclude_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``."""
    return df.join(excluded_df.select(*keys), list(keys), "left_anti").select(
        *df.columns
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Insert rows with new keys and overwrite rows with existing keys.

    If ``version`` columns are given, the row with the higher version is kept, and the batch takes precedence on ties.
    """
    if not version:
        return exclude_keys(target, batch, keys).unionByName(batch)
    combined = target.withColumn("_incoming", lit(False)).unionByName(
        batch.withColumn("_incoming", lit(True))
    )
    return get_latest_per_key(combined, keys, [*version, "_incoming"]).drop("_incoming")


def resolve_matches(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate the batch and its matching target rows to one row per key using ``resolve``.

    Unmatched target rows pass through unchanged, without a shuffle if the batch is small.
    """
    candidates = target.join(batch, list(keys), "left_semi").unionByName(batch)
    return exclude_keys(target, batch, keys).unionByName(resolve(candidates))


def resolve_duplicates(
    df: DataFrame,
    duplicate_filter: KeyBloomFilter,
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate like ``resolve_matches``, given the union of target and batch and a filter of its duplicate keys.

    Rows that do not match the filter pass through without a shuffle. False positives may reach ``resolve``, so it must
    leave rows with a unique key unchanged.
    """
    possible_duplicates, unique_rows = duplicate_filter.split(df)
    return unique_rows.unionByName(resolve(possible_duplicates))


def insert_if_absent(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, leaving existing rows unchanged."""
    return target.unionByName(exclude_keys(batch, target, keys))


def replace_window(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    time_column: str,
    window: Period,
) -> DataFrame:
    """Delete the target's rows in ``window``, then upsert the batch, so that source deletions are propagated."""
    return upsert(
        target.filter(isnull(time_column) | ~window.holds(time_column)), batch, keys
    )


def replace_groups(
    target: DataFrame, groups: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace the target rows that match ``groups`` with ``replacements``. Groups without replacements are deleted."""
    return exclude_keys(target, groups, groups.columns).unionByName(replacements)

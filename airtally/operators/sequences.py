"""Window functions over sequences that may be too large for a single task.

A long sequence is split into consecutive slices in sort order. Each slice is its own window partition, and values are
carried across slice boundaries through a summary with one row per slice.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from airtally.folders import materialize
from airtally.functions.numbers import zero_if_null
from airtally.operators.skew import split_skewed_rows

# Maps each output column name to its input expression.
ColumnMap = Mapping[str, Column]

_NO_COLUMNS: ColumnMap = MappingProxyType({})
_SLICE_COLUMN = "_slice"


def scan_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: ColumnMap
) -> DataFrame:
    """Add window columns per key, handling skew. See ``scan_in_slices`` for the supported ``scans``.

    A non-skewed key uses one window partition. Skewed keys are sliced into ranges with equal row counts, so even a key
    whose rows all share one timestamp is distributed evenly. ``order`` must be unique within each key.
    """
    regular_df, skewed_df = split_skewed_rows(df, keys)
    windowed_df = regular_df.withColumns(
        _build_window_columns(Window.partitionBy(*keys).orderBy(*order), **scans)
    )
    if skewed_df.isEmpty():
        return windowed_df
    partitioned_df = _partition_by_range(skewed_df, [*keys, *order])
    return windowed_df.unionByName(
        scan_in_slices(partitioned_df, keys, col(_SLICE_COLUMN), order, **scans)
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column], **running: Column
) -> DataFrame:
    """Add running sums over the whole table, and its row count as ``table_rows``.

    ``order`` must be a total ordering. A running sum of the literal 1 gives each row's rank.
    """
    partitioned_df = _partition_by_range(df, order)
    row_count = partitioned_df.agg(count("*")).scalar()
    return scan_in_slices(
        partitioned_df, [], col(_SLICE_COLUMN), order, running=running
    ).withColumn("table_rows", row_count)


def scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_id: Column,
    order: Sequence[Column | str],
    *,
    previous: ColumnMap = _NO_COLUMNS,
    following: ColumnMap = _NO_COLUMNS,
    latest: ColumnMap = _NO_COLUMNS,
    running: ColumnMap = _NO_COLUMNS,
) -> DataFrame:
    """Add window columns over each key's rows sorted by ``order``, computed per slice.

    ``previous`` is a lag, ``following`` is a lead, ``latest`` forward-fills the last non-null value, and ``running`` is
    a cumulative sum. Keys, ``slice_id`` and all inputs except those of ``latest`` must be non-null, and ``slice_id``
    must be non-decreasing along ``order``. Only running sums support a descending order.
    """
    sliced_df = df.withColumn(_SLICE_COLUMN, slice_id)
    slice_summary = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(
            _last_non_null(value, order).alias(name)
            for name, value in {**previous, **latest}.items()
        ),
        *(
            min_by(value, struct(*order)).alias(name)
            for name, value in following.items()
        ),
        *(F.sum(value).alias(name) for name, value in running.items()),
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding_slices = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_df = slice_summary.withColumns(
        {
            name: last(name, ignorenulls=True).over(preceding_slices)
            for name in (*previous, *latest)
        }
        | {name: lead(name).over(summary_window) for name in following}
        | {name: zero_if_null(F.sum(name).over(preceding_slices)) for name in running}
    )
    slice_columns = _build_window_columns(
        Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order),
        previous,
        following,
        latest,
        running,
    )
    combined = {
        name: value + col(name) if name in running else coalesce(value, name)
        for name, value in slice_columns.items()
    }
    return (
        sliced_df.join(carryover_df, [*keys, _SLICE_COLUMN], "left")
        .withColumns(combined)
        .drop(_SLICE_COLUMN)
    )


def _build_window_columns(
    window: WindowSpec,
    previous: ColumnMap = _NO_COLUMNS,
    following: ColumnMap = _NO_COLUMNS,
    latest: ColumnMap = _NO_COLUMNS,
    running: ColumnMap = _NO_COLUMNS,
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        {name: lag(value).over(window) for name, value in previous.items()}
        | {name: lead(value).over(window) for name, value in following.items()}
        | {
            name: last(value, ignorenulls=True).over(cumulative_window)
            for name, value in latest.items()
        }
        | {
            name: F.sum(value).over(cumulative_window)
            for name, value in running.items()
        }
    )


def _last_non_null(value: Column, order: Sequence[Column | str]) -> Column:
    return max_by(value, when(value.isNotNull(), struct(*order)))


def _partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``order`` and materialize it, so that the summary and the rows use the same slices."""
    return materialize(
        df.repartitionByRange(*order).withColumn(_SLICE_COLUMN, spark_partition_id())
    )

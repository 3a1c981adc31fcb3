"""Operators on half-open intervals ``[start, end)`` measured in whole seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airtally.functions.numbers import floor_div
from airtally.operators.skew import split_skewed_rows


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], slice_seconds: int
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. ``summed_length`` is the sum of their original lengths.

    Skewed keys are pre-aggregated to one interval per start second, then merged within time slices. A slice therefore
    has at most ``slice_seconds`` rows, and the key's remaining row count is bounded by the time range rather than the
    table size.
    """
    with_length = intervals.select(
        *keys, "start", "end", (col("end") - col("start")).alias("summed_length")
    )
    regular_df, skewed_df = split_skewed_rows(with_length, keys)
    sliced_df = _aggregate_by_start(skewed_df, keys).withColumn(
        "_slice", floor_div(col("start"), slice_seconds)
    )
    return _merge_overlapping(
        regular_df.unionByName(
            _merge_overlapping(sliced_df, [*keys, "_slice"]).drop("_slice")
        ),
        keys,
    )


def _merge_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        previous_max_end.isNull() | (col("start") > previous_max_end), col("start")
    )
    with_group_start = intervals.withColumn("_opening", group_start).withColumn(
        "start", F.max("_opening").over(window)
    )
    return _aggregate_by_start(with_group_start, keys)


def _aggregate_by_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    max_end = F.max("end").alias("end")
    summed_length = F.sum("summed_length").alias("summed_length")
    return intervals.groupBy(*keys, "start").agg(max_end, summed_length)

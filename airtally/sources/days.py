"""Read and rewrite only the partitions that a batch affects in a large date-partitioned table.

Recent months are partitioned by day, so a nightly load or micro-batch rewrites only the days that gain or lose a row.
An older month stays a single partition while loads cover most of it, and is split once a load affects only a few days.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, size, spark_partition_id

from airtally.operators.joins import filter_by_ids
from airtally.sources.specs import UNDATED_PARTITION, TableSpec, month_of
from airtally.sources.tables import Table

# Most late rows and corrections arrive within this many days.
RECENT_DAYS = 14
_FULL_MONTH_THRESHOLD_DAYS = 16

# Small-file thresholds: a shuffle pays off if a write would otherwise produce more files per day, with fewer rows each.
_FILES_PER_DAY = 3
_ROWS_PER_FILE = 2_000


def get_recent_months(latest_day: date) -> set[str]:
    """Return the months that loads after ``latest_day`` are likely to affect."""
    return {
        month_of(str(day))
        for day in (latest_day - timedelta(days=RECENT_DAYS), latest_day)
    }


def read_rows_by_ids(table: Table, ids_df: DataFrame) -> DataFrame:
    """Read the stored rows matching any of the ids, regardless of their age."""
    return filter_by_ids(
        table.read(table.parts_with(ids_df)), ids_df, table.spec.located_by
    )


def is_scattered(rows: DataFrame, spec: TableSpec) -> bool:
    """Return whether a scan's tasks would write many small files per day. Time-ordered input does not cause this."""
    file_counts_df = rows.groupBy(spark_partition_id(), spec.day().alias("day")).count()
    num_files, num_days, num_rows = file_counts_df.agg(
        F.count("*"), size(collect_set("day")), F.sum("count")
    ).first()
    return (
        num_files > _FILES_PER_DAY * num_days and num_rows < _ROWS_PER_FILE * num_files
    )


def rewrite_days(
    table: Table,
    days: Sequence[str],
    build_rows: Callable[[Collection[str]], DataFrame],
    batch_id: int = -1,
    repartition: bool = True,
) -> None:
    """Overwrite the partitions containing ``days`` with ``build_rows(partitions)``. Do nothing if ``days`` is empty."""
    if not days:
        return
    existing = set(table.parts())
    days_per_month = Counter(map(month_of, days))
    latest_day = max(set(days) - {UNDATED_PARTITION}, default=None)
    recent = get_recent_months(date.fromisoformat(latest_day)) if latest_day else set()
    daily_months = {
        month
        for month, count in days_per_month.items()
        if month in recent - existing or count < _FULL_MONTH_THRESHOLD_DAYS
    }
    partitions = {
        day if month_of(day) in daily_months - existing else month_of(day)
        for day in days
    }
    table.overwrite(
        build_rows(partitions), partitions, batch_id, daily_months, repartition
    )

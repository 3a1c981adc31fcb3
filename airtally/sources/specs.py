"""Schema and partitioning specifications for stored tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    length,
    lit,
    pmod,
    substr,
    trunc,
    when,
    xxhash64,
)

from airtally.functions.times import parse_timestamp, utc_date
from airtally.operators.constraints import Constraints

UNDATED_PARTITION = "undated"
NUM_HASH_PARTITIONS = 32

# An id's prefix omits this many trailing characters, so up to a thousand sequential ids share a prefix.
_PREFIX_TRIM_LENGTH = 3
_FOUR_DIGIT_YEAR_BOUNDS = ("DATE '0001-01-01'", "DATE '9999-12-31'")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def month_of(part: str) -> str:
    """Return the ``yyyy-MM`` month of a daily or monthly partition name. The undated partition is returned unchanged."""
    return part if part == UNDATED_PARTITION else part[: len("yyyy-MM")]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, constraints and partitioning.

    ``dated_by`` partitions the table by that column's UTC month, or by day for the months that a write specifies.
    ``hashed_by`` splits it into ``NUM_HASH_PARTITIONS`` hash partitions. Otherwise the writer names the partitions.
    ``located_by`` indexes that id column's prefixes per partition, so id lookups can prune partitions without a match.
    """

    name: str
    columns: Mapping[str, str]
    constraints: Constraints = field(default_factory=Constraints)
    dated_by: str | None = None
    hashed_by: str | None = None
    located_by: str | None = None
    sorted_by: str | None = None

    @property
    def key(self) -> list[str]:
        """The primary key columns."""
        return list(self.constraints.key)

    def day(self) -> Column:
        """Return a row's UTC date in a date-partitioned table."""
        data_type = self.columns[self.dated_by]
        if data_type == "date":
            return col(self.dated_by)
        return utc_date(
            parse_timestamp(self.dated_by) if data_type == "string" else self.dated_by
        )

    def part(self, daily_months: Collection[str] = ()) -> Column:
        """Return a row's partition value: its hash bucket, its date or the first day of its month.

        Dates keep their type, because formatting one as a string for every row adds significant write overhead.
        """
        if self.hashed_by:
            return format_string(
                "%02d", pmod(xxhash64(self.hashed_by), lit(NUM_HASH_PARTITIONS))
            )
        day = self.day()
        month = trunc(self.day(), "month")
        is_daily = month.isin(
            [lit(f"{name}-01").try_cast("date") for name in daily_months]
        )
        return when(
            is_daily | ~day.between(*map(expr, _FOUR_DIGIT_YEAR_BOUNDS)), day
        ).otherwise(month)

    def part_name(
        self, partition_value: str | None, daily_months: Collection[str] = ()
    ) -> str:
        """Return the partition name for the string form of a ``part`` value."""
        if partition_value is None:
            return UNDATED_PARTITION
        return (
            partition_value
            if self.hashed_by or month_of(partition_value) in daily_months
            else month_of(partition_value)
        )

    def stem(self) -> Column:
        """Return the prefix of a row's id, used for partition pruning."""
        return substr(
            col(self.located_by), lit(1), length(self.located_by) - _PREFIX_TRIM_LENGTH
        ).alias("stem")

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the names of the monthly or hash partitions that the rows of ``df`` belong to."""
        values = df.select(self.part().cast("string")).distinct().collect()
        return sorted({self.part_name(value) for (value,) in values})

    def days_of(self, df: DataFrame) -> list[str]:
        """Return the distinct dates in ``df`` as partition names. Dates have low cardinality, so collecting is safe."""
        return sorted(
            day or UNDATED_PARTITION
            for (day,) in df.select(self.day().cast("string")).distinct().collect()
        )

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with columns added or their types changed."""
        return replace(self, columns={**self.columns, **columns})

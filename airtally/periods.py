"""Half-open time intervals used to bound every load and report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sequence

TimeLike = str | date | datetime


def instant(moment: TimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a UTC datetime. Naive values are assumed to be in UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def now() -> datetime:
    """Return the current UTC time. A job calls this once and uses the timestamp for every row it writes."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Period:
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before it starts at {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"

    @classmethod
    def of(cls, start: TimeLike, end: TimeLike) -> Period:
        """Create a period from two ISO strings, dates or datetimes."""
        return cls(instant(start), instant(end))

    @classmethod
    def day(cls, day: date) -> Period:
        """Create a period covering one UTC day."""
        return cls.of(day, day + timedelta(days=1))

    @property
    def first_day(self) -> date:
        """The first UTC date in the period."""
        return self.start.date()

    @property
    def last_day(self) -> date:
        """The last UTC date in the period (inclusive)."""
        return (self.end - timedelta(microseconds=1)).date()

    def with_lookback(self, days: int) -> Period:
        """Return a period that starts ``days`` earlier, so a load picks up late-arriving rows."""
        if days < 0:
            raise ValueError(f"a lookback cannot be negative: {days}")
        return Period(self.start - timedelta(days=days), self.end)

    def holds(self, column: str) -> Column:
        """Return a predicate for whether a timestamp column is within the period. Null timestamps yield null."""
        return (col(column) >= lit(self.start)) & (col(column) < lit(self.end))

    def days(self) -> Column:
        """Return an array column of the UTC dates that overlap the period."""
        return sequence(lit(self.first_day), lit(self.last_day))


# Default period for reports and streams.
ALL_TIME = Period.of("0001-01-02", "9999-12-29")

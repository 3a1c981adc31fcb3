"""Intermediate results for one period of a raw feed, shared by data quality checks and staging."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airtally.folders import ScratchFolder
from airtally.models.staging import stage
from airtally.operators.dedup import find_duplicate_keys
from airtally.operators.joins import skew_join
from airtally.operators.key_filters import KeyBloomFilter
from airtally.periods import ALL_TIME, Period
from airtally.session import fits_broadcast
from airtally.sources.feeds import (
    CUSTOMERS,
    Feed,
    filter_facts_by_period,
    raw_time_predicate,
)

# For periods up to this length, materializing the rows is cheaper than rescanning the feed for each use.
SHORT_PERIOD = timedelta(days=62)


@dataclass(frozen=True)
class FeedWindow:
    """A view of a feed's ``rows`` for a run over ``period``. Results are lazily materialized in ``scratch``."""

    rows: DataFrame
    feed: Feed
    period: Period | None
    scratch: ScratchFolder

    @property
    def is_short(self) -> bool:
        """Whether this is a fact feed with a period no longer than ``SHORT_PERIOD``."""
        is_bounded = self.period is not None and self.feed != CUSTOMERS
        return is_bounded and self.period.end - self.period.start <= SHORT_PERIOD

    @cached_property
    def nearby(self) -> DataFrame:
        """A superset of the period's rows. Short periods are prefiltered, leaving few extra rows."""
        if not self.is_short:
            return self.rows
        return self.scratch.keep(
            self.rows.filter(raw_time_predicate(self.feed, self.period)).select(
                *self.feed.columns
            )
        )

    @cached_property
    def repeated(self) -> DataFrame:
        """The ids that are duplicated within the period."""
        period_df = filter_facts_by_period(self.nearby, self.feed, self.period)
        return self.scratch.keep(
            find_duplicate_keys(period_df, [self.feed.key]).drop("copies")
        )

    @cached_property
    def repeat_filter(self) -> KeyBloomFilter:
        """A Bloom filter of the ``repeated`` ids, always small enough to broadcast."""
        return KeyBloomFilter(self.repeated, [self.feed.key], self.scratch)

    def copies(self) -> DataFrame:
        """Return all rows with a ``repeated`` id, including those outside the period.

        For short periods, a min/max filter on the id enables data skipping.
        """
        df, key = self.rows, self.feed.key
        if self.is_short:
            bounds = self.repeated.agg(
                F.min(key).cast("binary"), F.max(key).cast("binary")
            ).first()
            df = df.filter(
                col(key).between(*(lit(bound).cast("string") for bound in bounds))
            )
        if not fits_broadcast(self.repeated):
            df, _ = self.repeat_filter.split(df)
        return skew_join(df, self.repeated, [key], "left_semi")

    def staged(self) -> DataFrame:
        """Return the period's staged rows. For fact feeds over a long period, only possible duplicates are shuffled."""
        duplicate_filter = (
            None if self.is_short or self.feed == CUSTOMERS else self.repeat_filter
        )
        return stage(self.nearby, self.feed, self.period or ALL_TIME, duplicate_filter)

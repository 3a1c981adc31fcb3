"""Streaming session and data usage totals per hour and country."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from airtally.folders import ScratchFolder
from airtally.functions.numbers import GRAND_TOTAL_TYPE, total
from airtally.functions.times import micros_between, utc_hour
from airtally.models.analytics import with_country
from airtally.models.staging import get_staging_candidates
from airtally.operators.constraints import Constraints
from airtally.operators.unions import union_all
from airtally.periods import Period
from airtally.session import default_settings
from airtally.sources.feeds import SESSIONS
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store
from airtally.streaming.inbox import apply_batches

HOURLY_USAGE = TableSpec(
    "hourly_usage",
    {
        "hour_start": "timestamp",
        "country": "string",
        "reports": "bigint",
        "data_used_mb": GRAND_TOTAL_TYPE,
    },
    Constraints(key=("hour_start", "country")),
    dated_by="hour_start",
)

# Use RocksDB because two days of reports do not fit on the executor heaps. No output waits for the watermark, so
# no-data micro-batches are disabled.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_hourly_usage(
    sessions: DataFrame,
    customers: DataFrame,
    store: Store,
    period: Period,
    allowed_lateness: timedelta = timedelta(hours=48),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``HOURLY_USAGE`` from sessions that arrive in ingestion order.

    A report counts if it was ingested within ``allowed_lateness`` of its start time, and duplicates count once. This
    filter uses each row's own timestamps and the watermark lags behind it, so the watermark only evicts state and never
    affects results.
    """
    on_time = micros_between("event_ts", "ingested_at").between(
        0, allowed_lateness // timedelta(microseconds=1)
    )
    watermarked = (
        get_staging_candidates(sessions, SESSIONS, period)
        .filter(on_time)
        .select(*SESSIONS.columns, "event_ts")
        .withWatermark(
            "event_ts", f"{int(allowed_lateness.total_seconds()) + 1} seconds"
        )
    )
    reports = deduplicate_stream(watermarked).select(
        "customer_id", utc_hour("event_ts").alias("hour_start"), "data_used_mb"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        add_reports(store, batch, customers, batch_id)

    with default_settings(sessions.sparkSession, STATE_SETTINGS):
        return apply_batches(reports, store, HOURLY_USAGE.name, process_batch, every)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream, emitting each distinct row in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. The aggregation emits a row in every batch that contains it, so the batch timestamp, which is stable across
    replays, identifies the first occurrence.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        .filter("is_first")
        .drop("is_first")
    )


def add_reports(
    store: Store, reports: DataFrame, customers: DataFrame, batch_id: int
) -> None:
    """Idempotently add a batch of deduplicated reports to the totals.

    Reports are pre-aggregated by customer and hour before the country lookup. The aggregation also runs for a replayed
    batch, because streaming state advances only when the batch is consumed.
    """
    table = store[HOURLY_USAGE]
    usage_sum = total("data_used_mb", GRAND_TOTAL_TYPE).alias("data_used_mb")
    with ScratchFolder(store.spark) as scratch:
        batch_totals = scratch.keep(
            reports.groupBy("customer_id", "hour_start").agg(
                count("*").alias("reports"), usage_sum
            )
        )
        if not table.has_batch(batch_id) and (
            months := HOURLY_USAGE.parts_of(batch_totals)
        ):
            grouped = union_all(
                [table.read(months), with_country(batch_totals, customers)]
            ).groupBy(*HOURLY_USAGE.key)
            table.overwrite(
                grouped.agg(F.sum("reports").alias("reports"), usage_sum),
                months,
                batch_id,
            )

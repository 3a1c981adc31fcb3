"""Quarantine invalid sessions as they arrive, including duplicates that are any number of batches apart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from airtally.folders import ScratchFolder
from airtally.operators.dedup import get_latest_per_key
from airtally.operators.joins import skew_join
from airtally.operators.merges import upsert
from airtally.operators.unions import union_all
from airtally.periods import now
from airtally.quality.quarantine import (
    DUPLICATE_ID,
    to_findings,
    find_bad_sessions,
    quarantine,
)
from airtally.sources.days import rewrite_days, read_rows_by_ids
from airtally.sources.feeds import SESSIONS
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store
from airtally.streaming.inbox import apply_batches

# One row per id: its first occurrence, which is quarantined when a duplicate arrives, and a flag set once that happens.
SEEN_SESSIONS = TableSpec(
    "session_sightings",
    {**SESSIONS.columns, "repeated": "boolean"},
    dated_by=SESSIONS.event_time,
    located_by=SESSIONS.key,
)


def start_quarantine(
    sessions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Quarantine each incoming session once per violated rule: null id, end time before start time, or duplicate id."""
    return apply_batches(
        sessions,
        store,
        "quarantine",
        lambda df, batch_id: quarantine_batch(store, df, batch_id),
        every,
    )


def quarantine_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Quarantine a batch's invalid rows, along with earlier rows whose ids it duplicates for the first time.

    ``SEEN_SESSIONS`` is written last. Until then, a replay finds the same rows and overwrites its own findings.
    """
    seen_table = store[SEEN_SESSIONS]
    key = [SESSIONS.key]
    if seen_table.has_batch(batch_id):
        return
    incoming = batch.filter(isnotnull(SESSIONS.key)).select(*SESSIONS.columns)
    with ScratchFolder(store.spark) as scratch:
        deduplicated = scratch.keep(
            get_latest_per_key(incoming, key, [], repeated=count("*") > 1)
        )
        existing = scratch.keep(read_rows_by_ids(seen_table, deduplicated))
        originals = existing.filter(~col("repeated"))
        duplicate_ids = (
            deduplicated.filter("repeated").unionByName(existing).select(*key)
        )

        duplicates = union_all(
            [skew_join(incoming, duplicate_ids, key, "left_semi"), originals]
        )
        findings = [
            find_bad_sessions(batch),
            to_findings(duplicates, SESSIONS, DUPLICATE_ID),
        ]
        if not (all_findings := scratch.keep(union_all(findings))).isEmpty():
            quarantine(store, all_findings, f"sessions/{batch_id}", now())

        updates = union_all(
            [
                deduplicated.join(existing, key, "left_anti"),
                originals.withColumn("repeated", lit(True)),
            ]
        )
        days = SEEN_SESSIONS.days_of(updates)
        rewrite_days(
            seen_table,
            days,
            lambda partitions: upsert(seen_table.read(partitions), updates, key),
            batch_id,
        )

"""Tests for the physical plans that the jobs rely on at scale."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    md5,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from airtally.folders import ScratchFolder
from airtally.insights.assurance import find_double_charges, find_unpaid_sessions
from airtally.models import queries
from airtally.models.inputs import read_staged
from airtally.operators.dedup import find_duplicate_keys
from airtally.operators.joins import prefilter_by_keys, filter_by_ids, skew_join
from airtally.operators.skew import split_skewed_rows
from airtally.periods import Period, instant
from airtally.quality.quarantine import find_duplicates
from airtally.session import apply_job_settings, shuffle_partitions
from airtally.sources.feeds import BILLING, SESSIONS, read_raw
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.dates import HISTORY


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def large_cluster(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds low enough to split test-sized partitions."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "maxMetadataStringLength": "2000",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return apply_job_settings(session)


@pytest.fixture
def skewed_sessions(large_cluster):
    """Return sessions where a third of the rows share the same session ID and customer ID."""
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return large_cluster.range(0, 30_000, numPartitions=8).select(
        key.alias("session_id"),
        key.alias("customer_id"),
        md5(col("id").cast("string")).alias("start_time"),
        lit("").alias("end_time"),
        (F.abs(F.hash("id")) / 100).cast("decimal(18,2)").alias("data_used_mb"),
        timestamp_micros(
            unix_micros(lit(instant("2026-01-01"))) + F.abs(F.hash("id"))
        ).alias("start_ts"),
    )


def test_daily_load_pushes_down_filters_and_prunes_columns(
    large_cluster, small_data, capsys
):
    read_staged(
        large_cluster, small_data, BILLING, Period.day(date(2026, 3, 10))
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(transaction_date,2026-03-09),LessThan(transaction_date,2026-03-12)"
        in plan
    )
    assert "currency" not in plan and "ingested_at" not in plan
    assert plan.count("RLIKE") == 2


def test_user_analytics_shuffles_only_partial_aggregates_and_not_for_joins(
    large_cluster, small_data
):
    plan_lines = get_final_plan(
        queries.user_analytics(large_cluster, small_data)
    ).splitlines()
    shuffle_inputs = [
        child
        for line, child in zip(plan_lines, plan_lines[1:])
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffle_inputs) == 6 and all(
        "partial_" in line for line in shuffle_inputs
    )
    assert sum("FileScan" in line for line in plan_lines) == 3


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(collect_sorted_rows(df.select(spark_partition_id())))
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed_sessions, how):
    df = skewed_sessions.select("session_id", "end_time").replace(
        "1", None, "session_id"
    )
    counts_df = (
        df.filter(~col("session_id").endswith("7")).groupBy("session_id").count()
    )
    assert collect_sorted_rows(
        skew_join(df, counts_df, ["session_id"], how)
    ) == collect_sorted_rows(df.join(counts_df, "session_id", how))


def test_find_duplicates_spreads_identical_hot_key_rows_across_partitions(
    large_cluster, skewed_sessions
):
    large_cluster.conf.set("spark.sql.adaptive.enabled", "false")
    sessions = skewed_sessions.withColumns(
        {"start_time": lit(""), "data_used_mb": lit(1)}
    )
    with ScratchFolder(large_cluster) as scratch:
        duplicates = find_duplicates(sessions, SESSIONS, scratch)
        assert duplicates.count() == 10_000 and max_partition_share(duplicates) < 0.4
    assert (
        max_partition_share(
            sessions.join(
                find_duplicate_keys(sessions, ["session_id"]), "session_id", "left_semi"
            )
        )
        == 1
    )


def test_find_duplicates_broadcasts_small_aggregate_to_avoid_shuffle(spark, small_data):
    with ScratchFolder(spark) as scratch:
        plan = get_final_plan(
            find_duplicates(
                read_raw(spark, small_data, SESSIONS.table), SESSIONS, scratch
            )
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_high_partition_count_lowers_skew_threshold(large_cluster, monkeypatch):
    monkeypatch.setattr("airtally.operators.skew.shuffle_partitions", lambda _: 20_000)
    low_skew_df = large_cluster.range(600_000).select(
        greatest("id", lit(59)).alias("key")
    )
    _, skewed_df = split_skewed_rows(low_skew_df, ["key"])
    assert skewed_df.filter("key = 59").count() == 60 and skewed_df.count() < 80


def test_skew_join_rejects_mismatched_key_types(large_cluster):
    df = large_cluster.range(3)
    with pytest.raises(TypeError, match="types"):
        skew_join(df, df.select(col("id").cast("int")), ["id"])


def test_recent_id_lookup_prunes_most_history_before_shuffle(
    large_cluster, monkeypatch
):
    monkeypatch.setattr("airtally.operators.joins.MAX_STEMS", 20)
    ids = [*map(str, range(100_000, 120_000)), "", "7", "é", None]
    recent_ids = [*map(str, range(119_000, 120_000, 3)), "100001", "", "7", "unknown"]
    history_df, lookup_df = (
        make_df(large_cluster, {"id": "string"}, [[key] for key in keys])
        for keys in (ids, recent_ids)
    )
    assert prefilter_by_keys(history_df, lookup_df, "id").count() == 1000 + 100 + 2
    assert collect_sorted_rows(filter_by_ids(history_df, lookup_df, "id")) == [
        (key,) for key in sorted(set(ids) & set(recent_ids))
    ]


def test_find_unpaid_sessions_spreads_hot_customer_across_partitions(
    large_cluster, skewed_sessions
):
    large_cluster.conf.set("spark.sql.adaptive.enabled", "false")
    column_mapping = {
        "session_id": "transaction_id",
        "data_used_mb": "amount",
        "start_ts": "transaction_ts",
    }
    other_customer_payments = skewed_sessions.filter(
        col("customer_id") != "hot"
    ).withColumnsRenamed(column_mapping)
    unpaid_df = find_unpaid_sessions(other_customer_payments, skewed_sessions, HISTORY)
    assert unpaid_df.count() == 10_000 and max_partition_share(unpaid_df) < 0.4


def test_find_double_charges_spreads_identical_charges_across_partitions(many_tasks):
    many_tasks.conf.set("spark.sql.shuffle.partitions", "32")
    charges = many_tasks.range(10_000, 19_000).select(
        col("id").cast("string").alias("transaction_id"),
        lit("hot").alias("customer_id"),
        lit(5).cast("decimal(18,2)").alias("amount"),
        lit(instant("2026-01-01")).alias("transaction_ts"),
    )
    double_charges = find_double_charges(charges)
    expected_pairs = [
        (str(number), str(number - 1)) for number in range(10_001, 19_000)
    ]
    assert (
        collect_sorted_rows(double_charges, "transaction_id", "previous_transaction_id")
        == expected_pairs
    )
    assert max_partition_share(double_charges) < 0.3


def test_apply_job_settings_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    apply_job_settings(session)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, small_data, monkeypatch, capsys
):
    monkeypatch.setattr("airtally.session.BYTES_PER_PARTITION", 100)
    session = spark.newSession()
    read_raw(session, small_data, SESSIONS.table)
    assert shuffle_partitions(session) == 8

    session.conf.unset("spark.sql.shuffle.partitions")
    queries.user_analytics(session, small_data).explain()
    expected = Path(small_data, f"{SESSIONS.table}.parquet").stat().st_size // 100
    assert shuffle_partitions(session) == expected > 200
    assert f", {expected}), ENSURE_REQUIREMENTS" in capsys.readouterr().out

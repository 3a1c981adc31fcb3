from decimal import Decimal
from pathlib import Path

import pytest

from airtally.cli import EXIT_QUALITY_GATE_FAILED, main
from airtally.models.catalog import AGG_ARPU, USER_ANALYTICS
from airtally.sources.csv_files import write_csv
from tests.building import make_feeds, write_tables
from tests.comparing import collect_sorted_rows
from tests.sample_feeds import (
    BILLING_ROWS,
    CUSTOMER_ROWS,
    FIRST_QUARTER_ANALYTICS,
    SESSION_ROWS,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args], spark) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_cli


def write_sample(spark, path_pattern):
    for feed, df in make_feeds(
        spark, BILLING_ROWS, SESSION_ROWS, CUSTOMER_ROWS
    ).items():
        write_csv(df.coalesce(2), path_pattern.format(feed.table), feed)


def published(store, *columns):
    return collect_sorted_rows(
        store.spark.read.parquet(f"{store.folder.path}/published").drop("refreshed_at"),
        *columns,
    )


def test_csv_load_to_json_export_end_to_end(spark, store, tmp_path, run):
    write_sample(spark, f"{tmp_path}/csv/{{}}.csv")
    assert "src_network_sessions" in run(
        "load-csv", store.folder.path, tmp_path / "csv"
    )
    run("run-window", store.folder.path, "2024-01-01", "2024-04-01")
    assert published(store) == FIRST_QUARTER_ANALYTICS
    (first_published_path,) = store[USER_ANALYTICS].paths()
    run("run-day", store.folder.path, "2024-04-01")
    unused_paths = run("unused-folders", store.folder.path).splitlines()
    assert first_published_path in unused_paths and not set(unused_paths) & set(
        store[USER_ANALYTICS].paths()
    )
    assert "loaded until 2024-04-02 00:00:00+00:00" in run("status", store.folder.path)
    run("export-json", store.folder.path, tmp_path / "export")
    export_df = spark.read.json(str(tmp_path / "export"))
    assert collect_sorted_rows(export_df, "customer_id", "arpu") == [
        ("c1", "1.01"),
        ("c2", "175.00"),
        ("c3", "0.00"),
    ]


def test_backfills_corrections_and_customer_changes_update_published_analytics(
    spark, store, tmp_path, run
):
    def run_and_read_published(command, *args):
        run(command, store.folder.path, *args)
        return published(store, "customer_id", "country", "total_revenue")

    write_sample(spark, f"{tmp_path}/csv/{{}}.csv")
    run("load-csv", store.folder.path, tmp_path / "csv")
    assert "transaction_date" in run("query", "profile_sources", store.folder.path)
    assert "network_sessions" in run("query", "daily_quality_trend", store.folder.path)

    ada = ("c1", "Nigeria", Decimal("2.01"))
    chi = ("c3", "Kenya", 0)
    assert run_and_read_published("run-window", "2024-01-01", "2024-03-01") == [
        ada,
        ("c2", "Nigeria", 0),
        chi,
    ]
    assert run_and_read_published("add-missed", "2024-01-01", "2024-04-01") == [
        ada,
        ("c2", "Nigeria", 300),
        chi,
    ]

    changes_dir = write_tables(
        tmp_path,
        src_billing_reextract=[
            ("t2", "c3", "7.00", None, "2024-02-11 00:00:00", "2024-05-01")
        ],
        src_customer_updates=[
            (1, "delete", "c2", None, None, None, None, "2024-05-01"),
            (2, "insert", "c9", "new", None, "Togo", None, "2024-05-01"),
        ],
    )
    ada = ("c1", "Nigeria", 1)
    chi = ("c3", "Kenya", 7)
    assert run_and_read_published(
        "correct-billing", changes_dir, "2024-02-01", "2024-03-01"
    ) == [ada, ("c2", "Nigeria", 300), chi]
    assert (
        run_and_read_published("apply-changes", changes_dir)
        == run_and_read_published("run-day", "2024-04-01")
        == [ada, chi, ("c9", "Togo", 50)]
    )
    run("query", "user_analytics", store.folder.path, "--output", tmp_path / "report")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report"))
    ) == published(store)


def test_incoming_csv_files_are_streamed_and_published(spark, store, tmp_path, run):
    write_sample(spark, f"{tmp_path}/inbox/{{}}")
    options = [
        "--format",
        "csv",
        "--files-per-batch",
        "1",
        "--period",
        "2024-01-01",
        "2024-04-01",
    ]
    run("drain-inbox", store.folder.path, tmp_path / "inbox", *options)
    assert published(store) == FIRST_QUARTER_ANALYTICS
    assert "stg_sessions" in run("status", store.folder.path)

    assert "match" in run("verify", store.folder.path)
    arpu_df = store[AGG_ARPU].read()
    store[AGG_ARPU].overwrite(
        arpu_df.replace({"c1": "c2", "c9": "gone"}, subset="customer_id")
    )
    report = run("verify", store.folder.path, exit_code=EXIT_QUALITY_GATE_FAILED)
    for mismatch_type, key in [
        ("missing", "c1"),
        ("repeated", "c2"),
        ("left_over", "gone"),
    ]:
        assert f"{mismatch_type} rows, such as '{key}'" in report


def test_quality_gate_fails_with_dedicated_exit_code_and_passes_without_null_ids(
    store, medium_data, run
):
    assert "rejected" in run("load-deliveries", store.folder.path, medium_data)
    backfill_args = ["run-window", store.folder.path, "2025-06-11", "2026-06-12"]
    assert "null id" in run(*backfill_args, exit_code=EXIT_QUALITY_GATE_FAILED)
    run(*backfill_args, "--without-null-ids")
    assert published(store)
    with pytest.raises(ValueError, match="user_analytics has the columns"):
        run("run-strict", store.folder.path, "2026-06-11", "--data", medium_data)


def test_query_writes_result_to_output_path(spark, tmp_path, small_data, run):
    options = ["--period", "2026-01-01", "2026-01-11", "--output", tmp_path / "out"]
    run("query", "rolling_active_customers", small_data, *options)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_command_cleans_up_only_its_own_temp_files(spark, tmp_path, small_data, run):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "of another job").mkdir()
    existing_paths = set(checkpoint_dir.iterdir())
    run("query", "stg_customers", small_data, "--output", tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out")).count() > 0
        and set(checkpoint_dir.iterdir()) == existing_paths
    )

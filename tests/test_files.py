"""Tests for CSV loading, file delivery ingestion and the JSON export."""

import csv
import json
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from airtally.models.analytics import build_analytics_from_feeds
from airtally.periods import instant
from airtally.sources.csv_files import (
    load_csv_folder,
    read_csv,
    read_stored_feeds,
    write_csv,
)
from airtally.sources.csv_records import MalformedCsv
from airtally.sources.delivered_files import DELIVERY_LOG, load_deliveries
from airtally.sources.feeds import (
    BILLING,
    CUSTOMERS,
    FEEDS,
    FILE_LINE_COLUMNS,
    SOURCE_TABLES,
    read_feeds,
)
from airtally.sources.json_export import JSON_FIELDS, export_json, read_export
from airtally.sources.landing import ingest_deliveries
from airtally.sources.tables import Store
from airtally.statements import render_statement
from tests.building import make_feeds, make_df, make_raw_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.sample_feeds import FIRST_QUARTER

# Synthetic test data: strings that need escaping in CSV and JSON, and deliberately malformed lines.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n\n",
    "#1",
    "null",
    "\\N",
    "₦𝟘",
]
MALFORMED_LINES = [
    "",
    "t1,c1,1.00,NGN",
    "t1,c1,1.00,NGN,2024-01-01 00:00:00,extra",
    "t1,c1,much,NGN,2024-01-01 00:00:00",
    't1,c1,"1,2",NGN,2024-01-01 00:00:00',
    "t1,c1,10000000000000000,NGN,2024-01-01 00:00:00",
    't1,c1,1.00,NGN,"2024-01-01 00:00:00',
    't1,"c"1,1.00,NGN,2024-01-01 00:00:00',
]
VALID_LINE = 't0,"",1.005,,2024-01-01 00:00:00'
VALID_ROW = ("t0", "", Decimal("1.01"), None, "2024-01-01 00:00:00")


def write_csv_folder(folder: Path, *billing_lines: str) -> str:
    folder.mkdir()
    for feed in FEEDS:
        lines = ["a,b,c,d,e", *(billing_lines if feed == BILLING else ())]
        (folder / f"{feed.table}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    df = make_raw_df(
        spark,
        CUSTOMERS,
        [(text, "x", text, None, text) for text in EDGE_CASE_STRINGS] + [(None,) * 5],
    )
    write_csv(df, str(tmp_path / "csv"), CUSTOMERS)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), CUSTOMERS)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_csv_split_across_partitions(spark, tmp_path, line_end):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    texts = [text for text in EDGE_CASE_STRINGS if text is not None] + [
        "longer than a block\n" * 20
    ]
    rows = [(f"c{n:02d}", text, "", text, "x") for n, text in enumerate(texts * 2)]
    with open(tmp_path / "feed.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator=line_end).writerows(
            [["two line\nheader"] * 5, *rows]
        )
    assert (
        collect_sorted_rows(read_csv(session, str(tmp_path / "feed.csv"), CUSTOMERS))
        == rows
    )


@pytest.mark.parametrize(
    "first, second, fault",
    [
        ('c1,"Ada,a,b,c', 'c2,"Bola,a,b,c', "a quote inside a field"),
        ('c1,"Ada,a,b,c', 'c2,Bola,a,b",c', "3 fields instead of 5"),
        ('c1,"Ada,a,b,c', 'c2,Bola",a,b,c', "longer than 5000 bytes"),
        ('c1,"Ada,a,b,c', "c2,Bola,a,b,c", "never closed"),
    ],
)
def test_distant_stray_quotes_raise_error_with_file_and_line(
    spark, tmp_path, monkeypatch, first, second, fault
):
    monkeypatch.setattr("airtally.sources.csv_records.MAX_RECORD_BYTES", 5000)
    filler_lines = ["c0,Chi,a,b,c"] * 700
    (tmp_path / "feed.csv").write_text(
        "\n".join([*filler_lines, first, *filler_lines, second, *filler_lines])
    )
    with pytest.raises(MalformedCsv, match=f"feed.csv, line 701: .*{fault}"):
        read_csv(spark, str(tmp_path / "feed.csv"), CUSTOMERS)


def test_reads_long_multiline_value_among_single_line_records(spark, tmp_path):
    filler_lines = ["c0,Chi,a,b,c"] * 700
    multiline_value = "one, more line\n" * 2000
    (tmp_path / "feed.csv").write_text(
        "\n".join([*filler_lines, f'c1,"{multiline_value}",a,b,c', *filler_lines])
    )
    name_counts_df = (
        read_csv(spark, str(tmp_path / "feed.csv"), CUSTOMERS).groupBy("name").count()
    )
    assert collect_sorted_rows(name_counts_df) == [("Chi", 1399), (multiline_value, 1)]


def test_ingest_deliveries_is_atomic_and_idempotent_across_failures(
    spark, store, tmp_path
):
    def write_delivery(landed_at, *lines):
        partition_dir = tmp_path / "in" / BILLING.table / f"landed={landed_at}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "1.csv").write_text("\n".join(["a,b,c,d,e", *lines]))

    def ingest(target_store=None):
        audit_df = ingest_deliveries(
            target_store or Store(spark, store.folder.path), str(tmp_path / "in")
        )
        return collect_sorted_rows(
            audit_df, "ingested_at", "load_no", "row_count", "late_rows"
        )

    first_ts = instant("2024-01-03 23:59:59.5")
    second_ts = instant("2024-01-04")
    write_delivery("20240103T235959.5Z", VALID_LINE, VALID_LINE)
    assert ingest() == ingest() == [(first_ts, 1, 2, 0)]

    write_delivery("20240104T000000Z", VALID_LINE, "cut,short")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest()
    write_delivery("20240104T000000Z", VALID_LINE)
    store[SOURCE_TABLES[BILLING]].append = Mock(
        side_effect=OSError("the cluster went away")
    )
    with pytest.raises(OSError):
        ingest(store)
    assert ingest() == [(first_ts, 1, 2, 0), (second_ts, 2, 1, 1)]
    assert collect_sorted_rows(read_feeds(spark, store.folder.path)[BILLING]) == [
        (*VALID_ROW, ts) for ts in (first_ts, first_ts, second_ts)
    ]


def test_csv_load_is_idempotent(spark, store, tmp_path, awkward_data):
    feeds = read_feeds(spark, awkward_data)
    for feed, df in feeds.items():
        write_csv(df, f"{tmp_path}/{feed.table}.csv", feed)
    load_csv_folder(store, str(tmp_path))
    assert_matches_sql(
        load_csv_folder(store, str(tmp_path)),
        render_statement("control_totals"),
        awkward_data,
    )
    for feed, loaded_df in read_stored_feeds(store).items():
        assert collect_sorted_rows(loaded_df, *feed.columns) == collect_sorted_rows(
            feeds[feed], *feed.columns
        )


@pytest.mark.parametrize("neighbour", [VALID_LINE, 't0,"two\nlines",1,,'])
def test_malformed_row_fails_load_and_preserves_existing_table(
    store, tmp_path, neighbour
):
    load_csv_folder(store, write_csv_folder(tmp_path / "good", VALID_LINE))
    for i, line in enumerate(MALFORMED_LINES):
        with pytest.raises((MalformedCsv, PySparkException, Py4JJavaError)):
            load_csv_folder(
                store, write_csv_folder(tmp_path / f"bad{i}", neighbour, line)
            )
    assert collect_sorted_rows(
        store[SOURCE_TABLES[BILLING]].read(), *BILLING.columns
    ) == [VALID_ROW]


def test_malformed_feed_leaves_other_source_tables_unchanged(store, tmp_path):
    load_csv_folder(store, write_csv_folder(tmp_path / "good", VALID_LINE))
    empty_billing_dir = write_csv_folder(tmp_path / "bad")
    Path(empty_billing_dir, f"{CUSTOMERS.table}.csv").write_text(
        "a,b,c,d,e\ncut,short\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_csv_folder(store, empty_billing_dir)
    assert collect_sorted_rows(
        store[SOURCE_TABLES[BILLING]].read(), *BILLING.columns
    ) == [VALID_ROW]


def test_read_stored_feeds_raises_on_missing_source_tables(store):
    with pytest.raises(FileNotFoundError, match="src_billing_transactions"):
        read_stored_feeds(store)


def make_file_lines_df(spark, **files):
    lines = [
        (int(name.removeprefix("file")), line_number, BILLING.name, text)
        for name, records in files.items()
        for line_number, text in enumerate(["header", *records], 1)
    ]
    return make_df(spark, FILE_LINE_COLUMNS, lines)


def test_load_deliveries_is_atomic_and_idempotent_per_file(spark, store):
    billing_table = store[SOURCE_TABLES[BILLING]]
    lines_df = make_file_lines_df(
        spark,
        file1=[VALID_LINE, VALID_LINE],
        file2=[VALID_LINE, *MALFORMED_LINES],
        file3=[],
    )
    for _ in range(2):
        log_rows = collect_sorted_rows(
            load_deliveries(store, lines_df),
            "file_id",
            "status",
            "bad_lines",
            "first_bad_line",
            "row_count",
        )
        assert log_rows == [
            (1, "loaded", 0, None, 2),
            (2, "rejected", 8, 3, 0),
            (3, "loaded", 0, None, 0),
        ]
        assert (
            collect_sorted_rows(billing_table.read(), *BILLING.columns)
            == [VALID_ROW] * 2
        )

    corrected_log_df = load_deliveries(
        store, make_file_lines_df(spark, file2=['t2,"say ""hi"", ok",,NGN,'])
    )
    assert collect_sorted_rows(corrected_log_df, "status") == [("loaded",)] * 3
    assert collect_sorted_rows(billing_table.read(), "customer_id") == [
        ("",),
        ("",),
        ('say "hi", ok',),
    ]


def test_retry_after_missed_log_write_does_not_duplicate_records(spark, store):
    lines_df = make_file_lines_df(spark, file1=[VALID_LINE])
    load_deliveries(store, lines_df)
    store[DELIVERY_LOG].clear()
    assert collect_sorted_rows(load_deliveries(store, lines_df), "row_count") == [(1,)]
    assert store[SOURCE_TABLES[BILLING]].read().count() == 1


def test_json_export_includes_all_fields_and_overwrites_previous_export(
    spark, tmp_path
):
    customer_rows = [
        (f"c{n:02d}", None, text, None, "2023-01-01 01:00:00.5+01:00")
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    refund_rows = [("t1", "c00", "-12.5", None, "2024-01-01 00:00:00")]
    analytics_df = build_analytics_from_feeds(
        make_feeds(spark, refund_rows, customers=customer_rows), FIRST_QUARTER
    )
    export_dir = str(tmp_path / "export")
    for day in ("2024-04-01", "2024-04-02"):
        export_json(analytics_df, export_dir, instant(day))

    lines = [
        line
        for part_file in Path(export_dir).glob("*.json")
        for line in part_file.read_bytes().splitlines()
    ]
    records = sorted(map(json.loads, lines), key=lambda row: row["customer_id"])
    assert all(list(row) == list(JSON_FIELDS) for row in records)
    assert [row["email"] for row in records] == [
        text and text.strip(" ").lower() for text in EDGE_CASE_STRINGS
    ]
    assert records[0].items() >= {
        ("customer_name", None),
        ("customer_since", "2023-01-01T00:00:00.500000+00:00"),
        ("total_revenue", "-12.50"),
        ("total_transactions", 1),
        ("total_data_used_mb", "0.00"),
        ("refreshed_at", "2024-04-02T00:00:00+00:00"),
    }
    assert collect_sorted_rows(read_export(spark, export_dir)) == [
        tuple(row.values()) for row in records
    ]

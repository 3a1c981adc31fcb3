import random
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lag, last, lead, lit

from airtally.operators.components import connected_components
from airtally.operators.constraints import Constraints, KeyViolation, require_unique_key
from airtally.operators.dedup import find_duplicate_keys, get_latest_per_key
from airtally.operators.intervals import merge_intervals
from airtally.operators.merges import (
    insert_if_absent,
    replace_groups,
    replace_window,
    upsert,
)
from airtally.operators.sequences import (
    with_running_totals,
    scan_by_key,
    scan_in_slices,
)
from airtally.operators.skew import split_skewed_rows
from airtally.periods import Period
from tests.building import make_df
from tests.comparing import collect_sorted_rows

VERSIONED_COLUMNS = {"id": "string", "version": "int", "value": "string"}


@pytest.mark.parametrize("partitions", [1, 5])
def test_get_latest_per_key_is_independent_of_partitioning(spark, partitions):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", None, "z"),
        ("b", None, None),
    ]
    repartitioned_df = make_df(spark, VERSIONED_COLUMNS, rows).repartition(partitions)
    latest_df = get_latest_per_key(
        repartitioned_df, ["id"], ["version"], seen=count("*")
    )
    assert collect_sorted_rows(latest_df) == [("a", 2, "y", 5), ("b", None, None, 1)]


def test_find_duplicate_keys_ignores_nulls_but_not_empty_strings(spark):
    df = make_df(
        spark, {"id": "string"}, [[None], [None], [""], [""], ["1"], ["01"], ["1 "]]
    )
    assert collect_sorted_rows(find_duplicate_keys(df, ["id"])) == [("", 2)]


def test_merge_strategies_resolve_key_conflicts(spark):
    target = make_df(
        spark,
        VERSIONED_COLUMNS,
        [
            ("kept", 1, "old"),
            ("newer", 1, "old"),
            ("older", 2, "old"),
            ("tied", 1, "old"),
        ],
    )
    batch = make_df(
        spark,
        VERSIONED_COLUMNS,
        [
            ("added", 1, "new"),
            ("newer", 2, "new"),
            ("older", 1, "new"),
            ("tied", 1, "new"),
        ],
    )

    def get_written_keys(merged_df):
        assert merged_df.count() == 5
        return [
            key for key, _, value in collect_sorted_rows(merged_df) if value == "new"
        ]

    assert get_written_keys(upsert(target, batch, ["id"])) == [
        "added",
        "newer",
        "older",
        "tied",
    ]
    assert get_written_keys(upsert(target, batch, ["id"], ["version"])) == [
        "added",
        "newer",
        "tied",
    ]
    assert get_written_keys(insert_if_absent(target, batch, ["id"])) == ["added"]


def test_replace_window_deletes_missing_rows_and_keeps_ids_unique(spark):
    columns = {"id": "string", "at": "timestamp"}
    target_rows = [
        ("voided", "2026-05-01"),
        ("moved in", "2026-04-30"),
        ("after", "2026-06-01"),
        ("undated", None),
    ]
    batch = make_df(spark, columns, [("moved in", "2026-05-02")])
    result_df = replace_window(
        make_df(spark, columns, target_rows),
        batch,
        ["id"],
        "at",
        Period.of("2026-05-01", "2026-06-01"),
    )
    months = [(key, ts and ts.month) for key, ts in collect_sorted_rows(result_df)]
    assert months == [("after", 6), ("moved in", 5), ("undated", None)]


def test_replace_groups_deletes_groups_without_replacement_rows(spark):
    target = make_df(
        spark, VERSIONED_COLUMNS, [("a", 1, "old"), ("b", 1, "old"), ("c", 1, "old")]
    )
    groups = make_df(spark, {"id": "string"}, [["a"], ["b"]])
    replacements = make_df(spark, VERSIONED_COLUMNS, [("a", 2, "new")])
    assert collect_sorted_rows(replace_groups(target, groups, replacements)) == [
        ("a", 2, "new"),
        ("c", 1, "old"),
    ]


@given(
    st.sets(st.tuples(st.sampled_from("ab"), st.integers(0, 60)), min_size=15),
    st.integers(1, 20),
)
def test_scan_in_slices_matches_window_functions(spark, rows, slice_width):
    df = make_df(spark, {"key": "string", "at": "bigint"}, rows)
    order_col = col("at")
    result_df = scan_in_slices(
        df,
        ["key"],
        floor(order_col / slice_width),
        ["at"],
        previous={"last": order_col},
        following={"next": order_col},
        running={"sum": order_col},
    )
    window = Window.partitionBy("key").orderBy("at")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select("*", *(f(order_col).over(window) for f in (lag, lead, F.sum)))
    )


def test_split_skewed_rows_isolates_only_hot_keys(spark):
    keys = [*["hot"] * 100, *map(str, range(200)), "", None]
    unskewed_df, skewed_df = split_skewed_rows(
        make_df(spark, {"key": "string"}, [[key] for key in keys]), ["key"]
    )
    assert (
        collect_sorted_rows(skewed_df) == [("hot",)] * 100
        and unskewed_df.count() == 202
    )
    assert split_skewed_rows(unskewed_df, ["key"])[1].isEmpty()


def test_scan_by_key_matches_window_functions_for_skewed_and_unskewed_keys(many_tasks):
    rows = [
        ("hot" if n % 3 == 0 else str(n % 70), n, f"mark {n}" if n % 47 == 9 else None)
        for n in range(420)
    ]
    df = make_df(many_tasks, {"key": "string", "at": "bigint", "mark": "string"}, rows)
    order_col = col("at")
    scans = {
        "previous": {"last": order_col},
        "following": {"next": order_col},
        "running": {"sum": order_col},
    }
    result_df = scan_by_key(df, ["key"], ["at"], latest={"known": col("mark")}, **scans)
    window = Window.partitionBy("key").orderBy("at")
    expected = [
        *(f(order_col).over(window) for f in (lag, lead, F.sum)),
        last("mark", ignorenulls=True).over(window),
    ]
    assert collect_sorted_rows(
        result_df, "at", "last", "next", "sum", "known"
    ) == collect_sorted_rows(df.select(order_col, *expected))


def test_running_totals_accumulate_across_range_partitions(many_tasks):
    values = random.Random(1).sample(range(-500, 500), 300)
    df = make_df(many_tasks, {"value": "bigint"}, [[value] for value in values])
    totals = with_running_totals(df, [desc("value")], rank=lit(1), so_far=col("value"))
    expected = [
        (rank, running_total, 300)
        for rank, running_total in enumerate(
            accumulate(sorted(values, reverse=True)), 1
        )
    ]
    assert collect_sorted_rows(totals, "rank", "so_far", "table_rows") == expected


@given(
    st.lists(st.tuples(st.integers(-50, 150), st.integers(1, 25)), min_size=12),
    st.integers(1, 30),
)
def test_merge_intervals_returns_contiguous_covered_ranges(spark, spans, slice_seconds):
    columns = {"key": "string", "start": "bigint", "end": "bigint"}
    intervals = make_df(
        spark, columns, [("k", start, start + length) for start, length in spans]
    )
    merged = collect_sorted_rows(
        merge_intervals(intervals, ["key"], slice_seconds),
        "start",
        "end",
        "summed_length",
    )

    covered = {
        second for start, length in spans for second in range(start, start + length)
    }
    assert [start for start, _, _ in merged] == sorted(
        second for second in covered if second - 1 not in covered
    )
    assert [end for _, end, _ in merged] == sorted(
        second + 1 for second in covered if second + 1 not in covered
    )
    assert sum(summed_length for _, _, summed_length in merged) == sum(
        length for _, length in spans
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = [f"chain{n:04d}" for n in range(600)]
    spokes = [f"spoke{n}" for n in range(600)]
    edges = [
        *pairwise(chain),
        *(("hub", spoke) for spoke in spokes),
        ("", "x"),
        ("x", ""),
        ("alone", "alone"),
    ]
    components = {}
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, {"a": "string", "b": "string"}, edges))
    ):
        components.setdefault(component, set()).add(node)
    assert sorted(components.values(), key=len) == [
        {"", "x"},
        set(chain),
        {"hub", *spokes},
    ]


def test_constraints_report_all_violation_types(spark):
    constraints = Constraints(
        key=("id",), required=("version",), allowed={"value": ("on", "off")}
    )
    rows = [
        ("fine", 1, "on"),
        ("twice", 1, "on"),
        ("twice", 2, "off"),
        (None, 1, "on"),
        ("both", None, "maybe"),
    ]
    assert collect_sorted_rows(
        constraints.violations(make_df(spark, VERSIONED_COLUMNS, rows))
    ) == [
        (None, "id", "not_null", None),
        ("both", "value", "allowed_value", "maybe"),
        ("both", "version", "not_null", None),
        ("twice", "id", "unique_key", "twice"),
    ]


@pytest.mark.parametrize("ids", [["a", "a"], ["a", None]])
def test_require_unique_key_rejects_duplicate_and_null_keys(spark, ids):
    with pytest.raises(KeyViolation):
        require_unique_key(
            make_df(spark, {"id": "string"}, [[key] for key in ids]), ["id"]
        )

"""Test that sketch estimates stay within their error bounds of the exact results."""

import pytest

from airtally.statements import render_statement
from tests.comparing import run_duckdb_query, collect_sorted_rows
from tests.dates import HISTORY, QUERIES


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def with_calendar_columns(df, time_column):
    days = [timestamp.date() for timestamp in df[time_column]]
    return df.assign(
        day=days, month=[day.replace(day=1) for day in days], total=HISTORY.first_day
    )


def test_estimates_distinct_customers_by_day_month_and_total(spark, data_dir):
    sessions_df = with_calendar_columns(
        run_duckdb_query(render_statement("stg_sessions"), data_dir), "start_ts"
    )
    assert collect_sorted_rows(QUERIES["approx_active_customers"](spark, data_dir)) == [
        (
            grain,
            start,
            len(group_df),
            pytest.approx(group_df.customer_id.nunique(), rel=0.05, abs=2),
        )
        for grain in ("day", "month", "total")
        for start, group_df in sessions_df.groupby(grain)
    ]


def test_estimates_billed_and_active_customers_and_their_overlap(spark, data_dir):
    events_by_month = with_calendar_columns(
        run_duckdb_query(render_statement("staged_activity"), data_dir), "event_ts"
    ).groupby("month")
    estimates = collect_sorted_rows(
        QUERIES["approx_billed_active_overlap"](spark, data_dir)
    )
    assert [row[0] for row in estimates] == list(events_by_month.groups)
    for (_, *counts, overlap), (_, events_df) in zip(estimates, events_by_month):
        billed_ids, active_ids = (
            set(events_df.customer_id[events_df[column].notna()])
            for column in ("amount", "data_used_mb")
        )
        assert counts == pytest.approx(
            [len(billed_ids), len(active_ids), len(billed_ids | active_ids)],
            rel=0.05,
            abs=2,
        )
        assert overlap == pytest.approx(
            len(billed_ids & active_ids), abs=max(4, 0.1 * len(billed_ids | active_ids))
        )
        assert 0 <= overlap <= min(counts)


def test_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    sessions_by_month = dict(
        list(
            with_calendar_columns(
                run_duckdb_query(render_statement("stg_sessions"), data_dir), "start_ts"
            ).groupby("month")
        )
    )
    estimates = collect_sorted_rows(
        QUERIES["approx_session_quantiles"](spark, data_dir)
    )
    assert len(estimates) == len(sessions_by_month) * 2 * 5
    for month, measure, percentile, session_count, estimate in estimates:
        values = sessions_by_month[month][measure].astype(float)
        estimated_value = float(estimate)
        assert session_count == len(values) and (values == estimated_value).any()
        assert 100 * (values <= estimated_value).mean() >= percentile - 0.5
        assert 100 * (values < estimated_value).mean() <= percentile + 0.5

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from airtally.functions.numbers import (
    AMOUNT_TYPE,
    HIGH_PRECISION_TYPE,
    floor_div,
    parse_amount,
    safe_divide,
)
from airtally.functions.text import title_case
from airtally.functions.times import (
    duration_seconds,
    is_earlier,
    format_iso_timestamp,
    parse_timestamp,
    utc_date,
    utc_month,
    parse_local_date,
)
from airtally.periods import Period, instant
from tests.awkward_tables import INVALID_TIMESTAMPS
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def assert_maps(spark, data_type, expression, expected):
    """Assert that the expression maps each key of ``expected``, passed as column ``x``, to its value."""
    df = make_df(
        spark,
        {"x": data_type, "position": "int"},
        [(value, n) for n, value in enumerate(expected)],
    )
    results = [
        result for _, result in collect_sorted_rows(df.select("position", expression))
    ]
    assert dict(zip(expected, results)) == expected


def test_parse_timestamp_accepts_all_supported_formats(spark):
    noon = instant("2026-03-08 12:00:00")
    expected = {
        "2026-03-08 12:00:00": noon,
        "2026-03-08T12:00:00Z": noon,
        "  2026-03-08 12:00:00 ": noon,
        " 2026-03-08 13:00:00+01:00  ": noon,
        "2026-03-07 23:30:00-12:30": noon,
        "2026-03-08 12:00:00.5": noon.replace(microsecond=500000),
        "2024-02-29 00:00:00.000001": instant("2024-02-29 00:00:00.000001"),
    }
    assert_maps(spark, "string", parse_timestamp("x"), expected)


def test_parse_timestamp_uses_utc_across_session_dst_transitions(spark):
    timestamps = [
        "2026-03-08 02:30:00",
        "2025-11-02 01:30:00",
        "1969-12-31 23:59:59",
        "0001-01-02 00:00:00",
    ]
    variants = [text + fraction for text in timestamps for fraction in ("", ".25")]
    assert_maps(
        spark,
        "string",
        parse_timestamp("x"),
        {text: instant(text) for text in variants},
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    assert_maps(
        spark,
        "string",
        parse_timestamp("x"),
        dict.fromkeys([None, "2026-05-01 10:00:00+25:00", *INVALID_TIMESTAMPS]),
    )


def test_is_earlier_compares_chronologically_not_lexicographically(spark):
    expected = {
        "2026-01-01 09:59:59": True,
        "2026-01-01T09:00:00": True,
        "2026-01-01 10:30:00+01:00": True,
        "2026-01-01 10:00:00": False,
        "2026-01-01 09:30:00-01:00": False,
        " 2026-01-01 11:00:00": False,
        "2025-02-30 00:00:00": False,
        None: False,
    }
    df = make_df(
        spark,
        {"x": "string", "y": "string"},
        [(text, "2026-01-01 10:00:00") for text in expected],
    )
    assert (
        dict(collect_sorted_rows(df.select("x", is_earlier("x", "y").eqNullSafe(True))))
        == expected
    )


def test_parse_local_date_ignores_utc_offset(spark):
    assert_maps(
        spark,
        "string",
        parse_local_date("x"),
        {" 2026-01-01T00:30:00+01:00": date(2026, 1, 1)},
    )


def test_date_and_month_truncation_uses_utc(spark):
    days = {
        "2026-05-01 00:00:00": date(2026, 5, 1),
        "1969-12-31 23:59:59.999999": date(1969, 12, 31),
    }
    assert_maps(spark, "timestamp", utc_date("x"), days)
    assert_maps(
        spark,
        "timestamp",
        utc_month("x"),
        {text: day.replace(day=1) for text, day in days.items()},
    )


def test_duration_seconds_rounds_half_up_and_is_never_negative(spark):
    expected = {
        "2026-01-01 00:00:59.499999": 59,
        "2026-01-01 00:00:59.5": 60,
        "2025-12-31 23:00:00": 0,
        None: 0,
    }
    assert_maps(
        spark, "timestamp", duration_seconds(lit(instant("2026-01-01")), "x"), expected
    )


def test_format_iso_timestamp_omits_zero_fractional_seconds(spark):
    expected = {
        "2026-03-08 02:30:09": "2026-03-08T02:30:09+00:00",
        "1969-12-31 23:59:59.25": "1969-12-31T23:59:59.250000+00:00",
        None: None,
    }
    assert_maps(spark, "timestamp", format_iso_timestamp("x"), expected)


def test_title_case_capitalizes_after_non_alphanumeric_characters(spark):
    expected = {
        "d'URO-vek 2ND": "D'Uro-Vek 2nd",
        "éMILE ṣỌLÁ": "Émile Ṣọlá",
        "a_b\nc": "A_B\nC",
        "": "",
        None: None,
    }
    assert_maps(spark, "string", title_case("x"), expected)


def test_safe_divide_rounds_half_away_from_zero_without_double_rounding(spark):
    assert_maps(
        spark,
        AMOUNT_TYPE,
        safe_divide("x", lit(2)),
        {"2.01": Decimal("1.01"), "-2.01": Decimal("-1.01"), None: 0},
    )
    numerator = lit(50).cast(AMOUNT_TYPE)
    assert_maps(
        spark,
        "bigint",
        safe_divide(numerator, "x"),
        {10_001: 0, 10_000: Decimal("0.01"), 0: 0, None: 0},
    )
    assert_maps(
        spark,
        "bigint",
        safe_divide(numerator, "x", HIGH_PRECISION_TYPE),
        {3: Decimal("16.666666667")},
    )


def test_floor_div_rounds_toward_negative_infinity(spark):
    assert_maps(
        spark,
        "bigint",
        floor_div(col("x"), 10),
        {-11: -2, -10: -1, -1: -1, 0: 0, 19: 1},
    )


def test_parse_amount_accepts_only_plain_decimals_in_range(spark):
    valid_cases = {
        " -2.005 ": Decimal("-2.01"),
        "+.5": Decimal("0.5"),
        "9" * 16 + ".994": Decimal("9" * 16 + ".99"),
    }
    invalid_cases = dict.fromkeys(
        ["", ".", "1e3", "1,250.00", "NaN", "\t1", "9" * 16 + ".995"]
    )
    assert_maps(spark, "string", parse_amount(col("x")), valid_cases | invalid_cases)


def test_period_includes_start_and_excludes_end(spark):
    expected = {
        "2026-01-01": True,
        "2026-01-01 23:59:59.999999": True,
        "2026-01-02": False,
        None: None,
    }
    assert_maps(spark, "timestamp", Period.day(date(2026, 1, 1)).holds("x"), expected)


def test_period_normalizes_to_utc_and_validates_bounds():
    assert Period.of("2026-01-03T01:00+01:00", "2026-01-04").with_lookback(
        2
    ) == Period.of("2026-01-01", "2026-01-04")
    with pytest.raises(ValueError, match="before it starts"):
        Period.of("2026-01-02", "2026-01-01")
    with pytest.raises(ValueError, match="negative"):
        Period.day(date(2026, 1, 1)).with_lookback(-1)

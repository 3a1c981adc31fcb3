"""Exact decimal arithmetic for monetary amounts and data volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
)

AMOUNT_TYPE = "decimal(18,2)"
GRAND_TOTAL_TYPE = "decimal(28,2)"
HIGH_PRECISION_TYPE = "decimal(38,9)"

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return coalesce(value, lit(0))


def total(value: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Return the sum cast to ``data_type``, or 0 if the group is empty or all null."""
    return zero_if_null(F.sum(value)).cast(data_type)


def safe_divide(
    amount: Column | str, count: Column | str, data_type: str = AMOUNT_TYPE
) -> Column:
    """Divide a decimal by a count, rounding half away from zero to ``data_type``. Return 0 if the count is 0 or null.

    ``avg`` is not equivalent: it rounds decimals twice and averages integers as doubles.
    """
    return zero_if_null(try_divide(amount, count).cast(data_type))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def parse_amount(text: Column) -> Column:
    """Parse a plain, optionally signed decimal string, rounding to two places. Return null if invalid or too large."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(AMOUNT_TYPE))


def log_scale(value: Column | str) -> Column:
    """Return ``ln(1 + value)`` with negative inputs clamped to 0, to reduce skew in long-tailed metrics."""
    return log1p(greatest(value, lit(0)).cast("double"))

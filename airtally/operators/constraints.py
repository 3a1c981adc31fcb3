"""Unique key, not-null and allowed-value constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from airtally.functions.records import any_null


class KeyViolation(ValueError):
    """Raised when a unique key is null or duplicated."""


@dataclass(frozen=True)
class Constraints:
    """Validation rules for a table. Key columns are always required."""

    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row of ``record_id``, ``column_name``, ``rule`` and ``bad_value`` per key and violated rule.

        All rules are checked in one aggregation by key, so input already partitioned by the key is not shuffled.
        """
        row_violations = [F.max(build_violation(*rule)) for rule in self._row_rules()]
        key_violation = build_violation(self.key[0], "unique_key", count("*") > 1)
        record_id = when(~any_null(self.key), concat_ws(",", *self.key))
        per_key = df.groupBy(*self.key).agg(
            array(*row_violations, key_violation).alias("_found")
        )
        return list_violations(per_key, record_id, col("_found"))

    def enforce(self, df: DataFrame, table_name: str) -> DataFrame:
        """Add inline checks that fail any job that evaluates a missing or disallowed value, without an extra pass."""
        checked_columns: dict[str, Column] = {}
        for column, rule, is_violated in self._row_rules():
            error = raise_error(f"{table_name}.{column} breaks the rule {rule}")
            checked_columns[column] = when(is_violated, error).otherwise(
                checked_columns.get(column, col(column))
            )
        return df.withColumns(checked_columns)

    def _row_rules(self) -> list[tuple[str, str, Column]]:
        return [
            (column, "not_null", isnull(column))
            for column in (*self.key, *self.required)
        ] + [
            (column, "allowed_value", ~col(column).isin(*values))
            for column, values in self.allowed.items()
        ]


def build_violation(column: str, rule: str, is_violated: Column) -> Column:
    """Build a struct of column name, rule name and invalid value where ``is_violated`` is true, otherwise null."""
    name_fields = lit(column).alias("column_name"), lit(rule).alias("rule")
    return when(
        is_violated, struct(*name_fields, col(column).cast("string").alias("bad_value"))
    )


def list_violations(df: DataFrame, record_id: Column, violations: Column) -> DataFrame:
    """Explode an array of ``build_violation`` structs into one row per non-null entry."""
    return (
        df.select(record_id.alias("record_id"), explode(violations).alias("violation"))
        .filter(isnotnull("violation"))
        .select("record_id", "violation.*")
    )


def require_unique_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``KeyViolation`` unless ``key`` is non-null and unique."""
    invalid_key = (
        df.groupBy(*key).count().filter(any_null(key) | (col("count") > 1)).first()
    )
    if invalid_key is not None:
        raise KeyViolation(f"null or repeated key: {invalid_key.asDict()}")

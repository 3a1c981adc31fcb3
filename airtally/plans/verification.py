"""Verify that incrementally maintained tables match a full rebuild from staging."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnotnull, lit, struct, when

from airtally.folders import materialize
from airtally.operators.unions import union_all
from airtally.plans.lineage import FACT_TABLES, FactTables
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store


def find_stale_rows(
    store: Store, all_facts: Sequence[FactTables] = FACT_TABLES
) -> DataFrame:
    """Return the ``table_name``, ``row_key`` and ``fault`` of each derived row that differs from a full rebuild.

    ``fault`` is ``missing``, ``left_over``, ``repeated`` or ``outdated``. The result is empty after a complete run.
    The store is not modified.
    """
    return union_all(
        _find_mismatches(spec, store.open(spec).read(), expected_df)
        for facts in all_facts
        for spec, expected_df in _recompute_tables(store, facts)
    )


def _recompute_tables(
    store: Store, facts: FactTables
) -> Iterator[tuple[TableSpec, DataFrame]]:
    monthly_df = materialize(
        facts.sum_by_month(store.open(facts.staged).require_written().read())
    )
    yield facts.monthly, monthly_df
    for spec in facts.lifetime:
        yield spec, facts.roll_up(monthly_df)
    for view in facts.views:
        yield view.table, view.compute(
            *(store.open(spec).read() for spec in view.inputs)
        )


def _find_mismatches(
    spec: TableSpec, actual_df: DataFrame, expected_df: DataFrame
) -> DataFrame:
    values = struct(
        *(name for name in spec.columns if name not in (*spec.key, "updated_at"))
    )
    mismatch_type = (
        when(count("stored") == 0, "missing")
        .when(count("rebuilt") == 0, "left_over")
        .when(count("stored") > 1, "repeated")
        .when(F.max("stored") != F.max("rebuilt"), "outdated")
    )
    comparison_dfs = [
        actual_df.select(*spec.key, values.alias("stored")),
        expected_df.select(*spec.key, values.alias("rebuilt")),
    ]
    return (
        union_all(comparison_dfs)
        .groupBy(*spec.key)
        .agg(mismatch_type.alias("fault"))
        .filter(isnotnull("fault"))
        .select(
            lit(spec.name).alias("table_name"),
            concat_ws(",", *spec.key).alias("row_key"),
            "fault",
        )
    )

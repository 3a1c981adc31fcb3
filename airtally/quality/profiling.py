"""Raw feed profiling: column statistics, duplicate id classification and daily defect counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from airtally.functions.numbers import zero_if_null
from airtally.functions.times import is_earlier, parse_timestamp, utc_date
from airtally.operators.dedup import find_duplicate_keys
from airtally.operators.joins import skew_join
from airtally.operators.unions import union_all
from airtally.sources.feeds import SESSIONS, Feed
from airtally.sources.specs import TableSpec

# Columns where a mismatch between duplicates is a value conflict rather than a formatting difference.
VALUE_COLUMNS = ("amount", "data_used_mb", "name", "email", "country")

SOURCE_PROFILE = TableSpec(
    "profile_sources",
    {
        **dict.fromkeys(("table_name", "column_name"), "string"),
        **dict.fromkeys(
            ("row_count", "null_count", "distinct_values", "surplus_ids", "unreadable"),
            "bigint",
        ),
        **dict.fromkeys(("min_time", "max_time"), "timestamp"),
        "backwards_rows": "bigint",
    },
)


def column_profile(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per source column with null and distinct counts, plus metrics for key and timestamp columns.

    All counts are exact. Distinct counts need a separate scan and shuffle per column; all other metrics are computed
    in a single pass without a shuffle.
    """
    null_bigint = lit(None).cast("bigint")
    null_timestamp = lit(None).cast("timestamp")

    def build_column_metrics(name: str) -> Column:
        is_time_col = name in feed.time_columns
        ts_col = f"{name}_ts"
        invalid_time_count = (
            count_if(col("end_time_ts") < col("start_time_ts"))
            if name == "end_time"
            else null_bigint
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            (count(name) - count(ts_col) if is_time_col else null_bigint).alias(
                "unreadable"
            ),
            (F.min(ts_col) if is_time_col else null_timestamp).alias("min_time"),
            (F.max(ts_col) if is_time_col else null_timestamp).alias("max_time"),
            invalid_time_count.alias("backwards_rows"),
        )

    metrics_df = (
        rows.withColumns(
            {f"{name}_ts": parse_timestamp(name) for name in feed.time_columns}
        )
        .agg(array(*map(build_column_metrics, feed.columns)).alias("columns"))
        .select(inline("columns"))
    )
    distinct_counts_df = union_all(
        rows.agg(
            lit(name).alias("column_name"),
            count_distinct(name).alias("distinct_values"),
        )
        for name in feed.columns
    )
    duplicate_count = col("row_count") - col("null_count") - col("distinct_values")
    return metrics_df.join(distinct_counts_df, "column_name").select(
        lit(feed.table).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        "distinct_values",
        when(col("column_name") == feed.key, duplicate_count).alias("surplus_ids"),
        "unreadable",
        "min_time",
        "max_time",
        "backwards_rows",
    )


def repeated_id_kinds(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return each duplicate id with its counts of ``copies`` and distinct ``versions`` and its most severe conflict."""

    def has_conflict(columns: list[str]) -> Column:
        return F.min(struct(*columns)) != F.max(struct(*columns))

    conflict_type = (
        when(count("*") == 1, "exact_copy")
        .when(has_conflict(["customer_id"]), "owner_changed")
        .when(
            has_conflict([name for name in feed.columns if name in VALUE_COLUMNS]),
            "value_changed",
        )
        .otherwise("other")
    )
    return (
        skew_join(rows, find_duplicate_keys(rows, [feed.key]), [feed.key], "left_semi")
        .groupBy(*feed.columns)
        .count()
        .groupBy(lit(feed.name).alias("source"), col(feed.key).alias("record_id"))
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            conflict_type.alias("kind"),
        )
    )


def daily_defects(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count a fact feed's defects by type and UTC ingestion date. ``surplus_rows`` counts duplicates of earlier ids."""
    ingested_df = rows.withColumn("ingest_date", utc_date("ingested_at"))
    defects_df = ingested_df.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        count_if(feed.lacks_id()).alias("null_id_rows"),
        count_if(isnull(feed.measure)).alias("null_measure_rows"),
        count_if(parse_timestamp(feed.event_time).isNull()).alias("no_time_rows"),
        count_if(
            is_earlier("end_time", "start_time") if feed == SESSIONS else lit(False)
        ).alias("backwards_rows"),
        count(feed.key).alias("id_rows"),
    )
    new_ids_df = (
        ingested_df.filter(isnotnull(feed.key))
        .groupBy(feed.key)
        .agg(F.min("ingest_date").alias("ingest_date"))
        .groupBy("ingest_date")
        .agg(count("*").alias("new_ids"))
    )
    duplicate_count = (col("id_rows") - zero_if_null("new_ids")).alias("surplus_rows")
    return (
        defects_df.join(new_ids_df, "ingest_date", "left")
        .select(lit(feed.name).alias("source"), "*", duplicate_count)
        .drop("id_rows", "new_ids")
    )

"""Reassemble multiline CSV records while keeping files of any size splittable across tasks.

Lines with an odd number of quotes form pairs, each delimiting one record. These lines are counted per chunk of
consecutive lines (the ``cell`` column), and a running count over a file's chunks assigns each line to its record. Only
the lines of multiline records are then shuffled, and they are validated before their text is concatenated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    every,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from airtally.folders import materialize
from airtally.operators.joins import skew_join
from airtally.session import apply_job_settings

MAX_RECORD_BYTES = 64 << 20

_CHUNK_BITS = 8
_CHUNK_KEY = ["file", "block", "cell"]
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_RECORD_PATTERN = rf'\A(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)(?:,(?:{_QUOTED_FIELD_PATTERN}|[^",]*+))*+\r?\z'


class MalformedCsv(ValueError):
    """Raised when an opening quote does not start a well-formed CSV record. The message includes the file and line."""


def has_open_quote() -> Column:
    """Return whether a line has an odd number of quotes, meaning that it starts or ends a multiline value."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return quote_count.bitwiseAND(1) == 1


def assemble_records(text_df: DataFrame, num_fields: int) -> DataFrame:
    """Assemble the lines of a text scan into one row per CSV ``record``, with its source ``file``, skipping headers."""
    # Positions are compared across scans, so file splits must stay the same even if the cluster scales up in between.
    spark = text_df.sparkSession
    apply_job_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    lines_df = text_df.select(
        "value",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        has_open_quote().alias("open"),
    ).withColumn("cell", shiftright("position", _CHUNK_BITS))

    boundary_count = col("opened_before") + size(
        F.filter("openings", lambda position: position <= col("position"))
    )
    indexed_df = skew_join(
        lines_df,
        materialize(_find_header_or_multiline_chunks(lines_df)),
        _CHUNK_KEY,
        "left",
    ).withColumns(
        {
            "line_no": col("position") + col("to_line_no"),
            "opened": coalesce(boundary_count, lit(0)),
        }
    )
    is_multiline = col("open") | (col("opened") % 2 == 1)
    multiline_df = materialize(
        indexed_df.filter(is_multiline).select(
            "file", "line_no", "open", "opened", "value"
        )
    )
    _require_well_formed(multiline_df, num_fields)

    sorted_lines = sort_array(collect_list(struct("line_no", "value")))
    merged_df = _aggregate_per_record(
        multiline_df, array_join(sorted_lines["value"], "\n").alias("value")
    )
    records_df = merged_df.unionByName(
        indexed_df.filter(~is_multiline).select(*merged_df.columns)
    ).filter(~col("line_no").eqNullSafe(1))
    return records_df.select(
        "file", regexp_replace("value", r"\r\z", "").alias("record")
    )


def _find_header_or_multiline_chunks(lines_df: DataFrame) -> DataFrame:
    """Return the chunks containing a header or part of a multiline record. In all others, each line is one record."""
    chunks_df = lines_df.groupBy(*_CHUNK_KEY).agg(
        F.min("position").alias("first"),
        F.count("*").alias("n_lines"),
        collect_list(when(col("open"), col("position"))).alias("openings"),
    )

    def sum_preceding(count: Column) -> Column:
        return (
            F.sum(count).over(Window.partitionBy("file").orderBy("block", "cell"))
            - count
        )

    return (
        chunks_df.withColumns(
            {
                "lines_before": sum_preceding(col("n_lines")),
                "opened_before": sum_preceding(size("openings")),
            }
        )
        .filter("lines_before = 0 OR opened_before % 2 = 1 OR size(openings) > 0")
        .selectExpr(
            *_CHUNK_KEY,
            "openings",
            "opened_before",
            "lines_before + 1 - first AS to_line_no",
        )
    )


def _require_well_formed(multiline_df: DataFrame, num_fields: int) -> None:
    """Raise on the first malformed multiline record. Each line's quotes are balanced so it can be checked independently."""
    ends_in_quotes = col("opened") % 2 == 1
    starts_in_quotes = ends_in_quotes != col("open")
    balanced_line = concat_ws(
        "", when(starts_in_quotes, '"'), "value", when(ends_in_quotes, '"')
    )
    field_count = (
        F.sum(
            regexp_count(
                regexp_replace(balanced_line, _QUOTED_FIELD_PATTERN, ""), lit(",")
            )
        )
        + 1
    )
    error = (
        when(count_if("open") < 2, "has a quote that is never closed")
        .when(
            ~every(balanced_line.rlike(_RECORD_PATTERN)), "has a quote inside a field"
        )
        .when(
            field_count != num_fields,
            format_string(f"has %d fields instead of {num_fields}", field_count),
        )
        .when(
            F.sum(octet_length("value") + 1) > MAX_RECORD_BYTES,
            f"is longer than {MAX_RECORD_BYTES} bytes",
        )
    )
    if (
        bad_row := _aggregate_per_record(multiline_df, error.alias("fault"))
        .dropna(subset="fault")
        .orderBy("file", "line_no")
        .first()
    ):
        raise MalformedCsv(
            f"{bad_row.file}, line {bad_row.line_no}: the record that starts here {bad_row.fault}"
        )


def _aggregate_per_record(multiline_df: DataFrame, agg_expr: Column) -> DataFrame:
    record_no = shiftright(col("opened") + 1, 1).alias("number")
    return (
        multiline_df.groupBy("file", record_no)
        .agg(F.min("line_no").alias("line_no"), agg_expr)
        .drop("number")
    )

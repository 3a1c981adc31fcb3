"""Load delivered CSV files, supplied as one row per line. Each file is either fully loaded or rejected.

Lines are validated independently and the results are aggregated per file, so no file is ever collected into a single
task, regardless of its size.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substr,
    when,
)

from airtally.folders import ScratchFolder
from airtally.functions.numbers import GRAND_TOTAL_TYPE, parse_amount, total
from airtally.functions.records import sum_columns
from airtally.operators.constraints import Constraints
from airtally.operators.joins import skew_join
from airtally.operators.merges import upsert, exclude_keys
from airtally.periods import now
from airtally.session import run_in_parallel
from airtally.sources.feeds import FACT_FEEDS, FEEDS, SOURCE_TABLES, Feed
from airtally.sources.specs import TableSpec
from airtally.sources.tables import Store

FIELDS = [f"field_{position}" for position in range(1, 6)]

# Matches one field and its trailing comma, anchored at the end of the previous match. A field is either quoted, with
# inner quotes doubled, or contains no quotes. There is no backtracking, so a line of any length is scanned once.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

DELIVERY_LOG = TableSpec(
    "delivery_log",
    {
        "file_id": "bigint",
        "feed": "string",
        "status": "string",
        "bad_lines": "bigint",
        "first_bad_line": "bigint",
        "row_count": "bigint",
        "null_fields": "bigint",
        "measure_total": GRAND_TOTAL_TYPE,
    },
    Constraints(key=("file_id", "feed"), allowed={"status": ("loaded", "rejected")}),
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Split each line into ``FIELDS``, parse its ``measure`` and flag it as ``bad`` if it violates its feed's schema.

    A line is bad if it has malformed quoting, the wrong field count, or a measure that is not a valid in-range decimal.
    Line 1 is the header and is never flagged.
    """
    raw_fields = col("written")
    is_well_formed = (size(raw_fields) == len(FIELDS)) & (
        array_join(raw_fields, ",") == col("line_text")
    )
    measure_text = coalesce(
        *(
            when(col("feed") == feed.name, _field(feed, feed.measure))
            for feed in FACT_FEEDS
        )
    )
    has_invalid_measure = measure_text.isNotNull() & isnull("measure")
    return (
        lines_df.withColumn(
            "written",
            regexp_extract_all(concat("line_text", lit(",")), lit(_NEXT_FIELD_PATTERN)),
        )
        .withColumns(
            {
                name: _unquote(get(raw_fields, index))
                for index, name in enumerate(FIELDS)
            }
        )
        .withColumns(
            {"is_record": col("line_no") != 1, "measure": parse_amount(measure_text)}
        )
        .withColumn("bad", col("is_record") & (~is_well_formed | has_invalid_measure))
        .drop("written", "line_text")
    )


def _unquote(raw_field: Column) -> Column:
    unquoted = replace(
        substr(raw_field, lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    return when(raw_field.startswith('"'), unquoted).when(raw_field != "", raw_field)


def _field(feed: Feed, column: str) -> Column:
    return col(FIELDS[list(feed.columns).index(column)])


def validate_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its load status, first bad line and control totals (zero if rejected)."""
    is_record = col("is_record")
    is_valid = count_if("bad") == 0

    def zero_if_rejected(name: str, value: Column) -> Column:
        return when(is_valid, value).otherwise(0).alias(name)

    return parsed.groupBy(*DELIVERY_LOG.key).agg(
        when(is_valid, "loaded").otherwise("rejected").alias("status"),
        count_if("bad").alias("bad_lines"),
        F.min(when(col("bad"), col("line_no"))).alias("first_bad_line"),
        zero_if_rejected("row_count", count_if(is_record)),
        zero_if_rejected(
            "null_fields",
            total(when(is_record, sum_columns(map(isnull, FIELDS))), "bigint"),
        ),
        zero_if_rejected(
            "measure_total", total(when(is_record, col("measure")), GRAND_TOTAL_TYPE)
        ),
    )


def load_deliveries(store: Store, lines_df: DataFrame) -> DataFrame:
    """Append valid files to the source tables with the current ingestion time, and return the full delivery log.

    Files that are already loaded are skipped. A rejected file can be redelivered under the same id.
    """
    log_table = store[DELIVERY_LOG]
    with ScratchFolder(store.spark) as scratch:
        parsed = scratch.keep(parse_lines(lines_df))
        results_df = exclude_keys(
            validate_files(parsed),
            log_table.read().filter(col("status") == "loaded"),
            DELIVERY_LOG.key,
        )
        results_df = scratch.keep(results_df)
        run_in_parallel(
            store.spark,
            *(partial(_add_records, store, feed, parsed, results_df) for feed in FEEDS),
        )
        log_table.overwrite(upsert(log_table.read(), results_df, DELIVERY_LOG.key))
    return log_table.read()


def _add_records(
    store: Store, feed: Feed, parsed: DataFrame, verdicts: DataFrame
) -> None:
    """Append new valid files. Check the table as well as the log, since a load may have failed between the two writes."""
    table = store[SOURCE_TABLES[feed]]
    matches_feed = col("feed") == feed.name
    delivery = format_string("file %d", "file_id").alias("delivery")
    valid_files_df = verdicts.filter(matches_feed & (col("status") == "loaded")).select(
        "file_id", delivery
    )
    new_files_df = exclude_keys(
        valid_files_df, table.read().select("delivery").distinct(), ["delivery"]
    )
    records_df = skew_join(
        parsed.filter(matches_feed & col("is_record")),
        new_files_df,
        ["file_id"],
        "left_semi",
    )
    columns = (
        (col("measure") if name == feed.measure else _field(feed, name)).alias(name)
        for name in feed.columns
    )
    table.append(records_df.select(*columns, lit(now()).alias("ingested_at"), delivery))

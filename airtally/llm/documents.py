"""Helpers for document tables, which have ``doc_id`` and ``text`` columns and optionally others.

All operators follow the same conventions. Null text is treated as empty. A ``doc_id`` may be null or duplicated, and
each row is evaluated on its own text. Output columns overwrite input columns of the same name. Empty input produces an
empty result with the usual schema.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from airtally.folders import ScratchFolder
from airtally.session import (
    apply_job_settings,
    default_settings,
    tune_shuffle_partitions,
)

_STEP_SPARK_CONF = {
    # Every step materializes a table, after which its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows can be a megabyte each, so keep row groups small and check their size starting from the first row.
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return tune_shuffle_partitions(
        apply_job_settings(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit("")).alias("text")


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(column)).alias("text")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of a value's SHA-256, for use as a join key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key(text_column: str = "text") -> Column:
    """Build a key for joining results back to documents. Rows share a key only if both their id and text match."""
    return digest(
        concat(
            coalesce(col("doc_id").cast("string"), lit("")),
            lit(":"),
            text_or_empty(text_column),
        )
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


@contextmanager
def written_steps(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Provide shared scratch space for a job that materializes each step. Intermediate tables are deleted on exit."""
    with default_settings(apply_job_settings(spark), _STEP_SPARK_CONF), ScratchFolder(
        spark
    ) as scratch:
        yield scratch

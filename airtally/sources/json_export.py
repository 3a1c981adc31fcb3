"""Export the customer table as JSON Lines, for warehouses that load files and would parse JSON numbers as floats."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.folders import Folder
from airtally.functions.times import format_iso_timestamp
from airtally.models.catalog import USER_ANALYTICS
from airtally.sources.specs import to_ddl
from airtally.sources.targets import replace_target

JSON_FIELDS = {
    name: "bigint" if data_type == "bigint" else "string"
    for name, data_type in USER_ANALYTICS.columns.items()
}


def export_json(analytics_df: DataFrame, target: str, run_time: datetime) -> None:
    """Write one JSON object per customer to ``target``, with counts as numbers and decimals and timestamps as strings.

    The previous export is replaced only after the new one is complete.
    """
    time_columns = [
        name
        for name, data_type in USER_ANALYTICS.columns.items()
        if data_type == "timestamp"
    ]
    df = analytics_df.withColumn("refreshed_at", lit(run_time)).withColumns(
        {name: format_iso_timestamp(name) for name in time_columns}
    )
    df = df.select(
        *(col(name).cast(data_type) for name, data_type in JSON_FIELDS.items())
    )
    replace_target(
        Folder(df.sparkSession, target),
        partial(df.write.json, lineSep="\n", ignoreNullFields=False),
    )


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """Read a JSON export, keeping each field's exported type."""
    return spark.read.json(target, to_ddl(JSON_FIELDS), lineSep="\n")

"""File loads and exports over a folder of raw tables. They write to the shared checkpoint folder by default."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.folders import ScratchFolder
from airtally.models.inputs import read_customer_table
from airtally.periods import ALL_TIME, Period, now
from airtally.sources.delivered_files import load_deliveries
from airtally.sources.feeds import read_raw
from airtally.sources.json_export import export_json, read_export
from airtally.sources.tables import Store


def load_delivered_files(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Fully load or reject each delivered CSV file, and return the log with each rejected file's first bad line."""
    return load_deliveries(
        store or Store.temporary(spark), read_raw(spark, data_dir, "feed_file_lines")
    )


def warehouse_json_export(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    as_of: datetime | None = None,
) -> DataFrame:
    """Export the customer table as JSON Lines with ``as_of`` as the refresh time, and read the export back."""
    target = (ScratchFolder(spark) / "export").path
    export_json(read_customer_table(spark, data_dir, period), target, as_of or now())
    return read_export(spark, target)

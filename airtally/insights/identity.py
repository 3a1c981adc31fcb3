"""Identity resolution: find IDs that likely belong to the same customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    trim,
)

from airtally.functions.text import normalize_email
from airtally.operators.components import connected_components
from airtally.operators.joins import skew_join


def group_linked_accounts(registrations: DataFrame) -> DataFrame:
    """Group customer IDs that are transitively linked by any email address they have ever shared.

    ``registrations`` has a ``customer_id`` and an ``email`` per row. Each ID gets its group's minimum ID and size. IDs
    are linked only to the minimum ID for each address, so even a widely shared address yields at most one edge per row.
    """
    valid_registrations = registrations.filter(isnotnull("customer_id"))
    customer_emails = valid_registrations.filter(col("email").contains("@")).select(
        col("customer_id").alias("a"), normalize_email("email").alias("address")
    )
    shared_emails = (
        customer_emails.groupBy("address")
        .agg(F.min("a").alias("b"), count("*").alias("uses"))
        .filter(col("uses") > 1)
    )
    components = connected_components(
        skew_join(customer_emails, shared_emails, ["address"])
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_accounts = skew_join(components, groups, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return (
        valid_registrations.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def match_orphan_ids(orphans: DataFrame, customers: DataFrame) -> DataFrame:
    """Match orphan IDs to customer IDs, ignoring surrounding spaces and leading zeros. Keep only unambiguous matches."""

    def normalize_id(column: str) -> Column:
        return nullif(regexp_replace(trim(column), "^0+", ""), lit("")).alias("bare_id")

    unambiguous_ids = (
        customers.groupBy(normalize_id("customer_id"))
        .agg(
            F.min("customer_id").alias("likely_customer_id"),
            count("*").alias("profiles"),
        )
        .filter(col("profiles") == 1)
    )
    return (
        orphans.select("*", normalize_id("customer_id"))
        .join(unambiguous_ids, "bare_id")
        .select(
            "customer_id", "likely_customer_id", "total_revenue", "total_data_used_mb"
        )
    )

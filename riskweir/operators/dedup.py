"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.schemas import EVENT_FIELDS


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark applies the rank filter on the map side as well, so a hot key sends one row per task into the shuffle.
    """
    # Ids often share a prefix, and Spark's sort compares only the first eight bytes cheaply, so sort by a hash first.
    rank = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls rank lowest."""
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by])


def summarise_deliveries(payments: DataFrame) -> DataFrame:
    """Return each transaction's latest event, with its counts of rows, receipts and distinct payload versions.

    More rows than receipts indicates redelivery, more receipts than versions a retry, and multiple versions a conflict.
    """
    versions = (
        payments.filter("transaction_id IS NOT NULL")
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("receipt_id").alias("receipts"),
            F.max("receipt_id").alias("receipt_id"),
        )
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.max(F.struct("event_timestamp", "receipt_id", "amount_gbp")).alias(
                "kept"
            ),
            F.sum("rows").alias("row_count"),
            F.sum("receipts").alias("receipt_count"),
            F.count("*").alias("version_count"),
        )
        .select(
            "transaction_id",
            "kept.receipt_id",
            "kept.event_timestamp",
            "kept.amount_gbp",
            "row_count",
            "receipt_count",
            "version_count",
        )
    )

"""Approximate aggregations using bounded-size, mergeable sketches, for when exact results are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.functions.calendar import seconds_between, utc_date
from riskweir.functions.salt import Salt

DELAY_QUANTILES = {
    "p50_seconds": 0.5,
    "p90_seconds": 0.9,
    "p99_seconds": 0.99,
    "p992_seconds": 0.992,
}
_MERGE_BUCKETS = 256


def estimate_delay_percentiles(
    payments: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate arrival delay percentiles per payment type, with a relative rank error of at most 1 / ``accuracy``."""
    delay = seconds_between("event_timestamp", "enqueued_time")
    return (
        payments.dropna(subset=["event_timestamp", "transaction_type"])
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("event_count"),
            F.max(delay).alias("max_seconds"),
            F.percentile_approx(delay, list(DELAY_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(DELAY_QUANTILES)),
        )
    )


def estimate_accounts_per_device(payments: DataFrame) -> DataFrame:
    """Count rows and estimate distinct accounts per device from a raw feed.

    The estimate is exact for a few accounts and otherwise within about 2%.
    """
    return (
        payments.filter("account_id IS NOT NULL AND device_id != ''")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("row_count"),
            _build_hll_sketch("account_id", 12).alias("accounts"),
        )
        .select(
            "device_id",
            "row_count",
            _estimate_cardinality("accounts").alias("approx_accounts"),
        )
    )


def build_daily_account_sketches(silver: DataFrame) -> DataFrame:
    """Compute the payment count and an HLL sketch of accounts (at most 16 KB) per date and risk label."""
    return silver.groupBy(
        utc_date("event_timestamp").alias("event_date"), "risk_label"
    ).agg(
        F.count("*").alias("transaction_count"),
        _build_hll_sketch("account_id_hash", 14).alias("accounts"),
    )


def estimate_active_accounts(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct accounts per risk label for each date and its trailing ``days``, using only daily sketches."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    is_same_day = F.col("age") == 0
    return (
        exploded.groupBy(
            F.date_add("event_date", "age").alias("event_date"), "risk_label"
        )
        .agg(
            F.sum(F.when(is_same_day, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            F.hll_union_agg(F.when(is_same_day, F.col("accounts"))).alias("day"),
            F.hll_union_agg("accounts").alias("period"),
        )
        .filter("transaction_count IS NOT NULL")
        .select(
            "event_date",
            "risk_label",
            "transaction_count",
            _estimate_cardinality("day").alias("accounts_1d"),
            _estimate_cardinality("period").alias(f"accounts_{days}d"),
        )
    )


def find_heavy_hitter_payees(
    payments: DataFrame, salt: Salt, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find payees that account for at least ``share`` of the rows with a payee, in one pass and bounded memory.

    The count error is less than half of ``tolerance`` times the total. Lowering the threshold by that amount
    gives no false negatives, and no false positives more than ``tolerance`` below ``share``.
    """
    max_items_tracked = math.ceil(8 / tolerance)
    max_heavy_hitters = math.ceil(1 / (share - tolerance))
    # Merge sketches in two stages so that no single task has to merge one from every input split.
    partial_sketches = (
        payments.filter("counterparty_iban != ''")
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(counterparty_iban, {max_items_tracked}) AS summary"
            ),
        )
    )
    # Group by a constant so empty input returns no rows; Spark would otherwise fail combining zero sketches.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        )
        .selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(summary, {max_heavy_hitters}))"
        )
        .filter(F.col("count") >= F.col("total_rows") * (share - tolerance / 2))
        .select(
            salt.hasher(payments.sparkSession)("item").alias("counterparty_iban_hash"),
            F.col("count").alias("approx_count"),
            "total_rows",
        )
    )


def _build_hll_sketch(column: str, precision: int) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(column), precision)


def _estimate_cardinality(sketch: str) -> Column:
    # A merged sketch is estimated from its registers alone, so row order and duplicates cannot affect the result.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

"""Account and device summaries for analysts. All expect silver with one row per transaction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.functions.money import decimal_sum
from riskweir.operators.running import with_running_aggregates, total
from riskweir.operators.scoring import is_high_value, is_sar
from riskweir.schemas import RISK_RESULT_FIELDS
from riskweir.sources.scratch import materialize

_ACCOUNT_KEY = "account_id_hash"


def find_shared_devices(silver: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Return devices used by at least ``min_accounts`` accounts, with an exact distinct account count."""
    return (
        silver.filter("device_id != ''")
        .groupBy("device_id")
        .agg(
            F.count_distinct(_ACCOUNT_KEY).alias("account_count"),
            *_volume_aggregates(),
            *_lifetime_aggregates(),
        )
        .filter(F.col("account_count") >= min_accounts)
    )


def rank_accounts_by_risk(silver: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` accounts by exact sum of amount times risk score, breaking ties by account hash."""
    totals = silver.groupBy(_ACCOUNT_KEY).agg(
        decimal_sum("amount_gbp", F.col("risk_score").try_cast("decimal(6,4)")).alias(
            "exact_value"
        ),
        F.expr("sum(amount_gbp * risk_score)").alias("rough_value"),
        *_volume_aggregates(),
    )
    order_by = [F.desc("risk_value_gbp"), F.desc("exact_value"), F.asc(_ACCOUNT_KEY)]
    return (
        totals.withColumn(
            "risk_value_gbp", F.expr("coalesce(double(exact_value), rough_value)")
        )
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("account_rank", F.row_number().over(Window.orderBy(*order_by)))
        .select(
            "account_rank",
            _ACCOUNT_KEY,
            "risk_value_gbp",
            "transaction_count",
            "sar_count",
            "total_amount_gbp",
        )
    )


def build_account_profiles(silver: DataFrame) -> DataFrame:
    """A due-diligence profile of each account: volume, typical amount, risk, devices, countries and category."""
    payments = materialize(
        silver.selectExpr(
            _ACCOUNT_KEY,
            "amount_gbp",
            "event_timestamp",
            *RISK_RESULT_FIELDS,
            "device_id AS device",
            "country_code AS country",
            "upper(merchant_category) AS category",
        )
    )
    totals = payments.groupBy(_ACCOUNT_KEY).agg(
        *_volume_aggregates(),
        *_lifetime_aggregates(),
        F.count_if(is_high_value()).alias("high_value_count"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    categorical_stats = (
        payments.unpivot(
            _ACCOUNT_KEY, ["device", "country", "category"], "facet", "value"
        )
        .filter("value != ''")
        .groupBy(_ACCOUNT_KEY, "facet", "value")
        .count()
        .groupBy(_ACCOUNT_KEY)
        .agg(
            F.expr("count_if(facet = 'device') AS device_count"),
            F.expr("count_if(facet = 'country') AS country_count"),
            F.expr(
                "min_by(value, (-count, value)) FILTER (WHERE facet = 'category') AS top_category"
            ),
        )
    )
    medians = compute_exact_median(
        payments, _ACCOUNT_KEY, "amount_gbp", "median_amount_gbp"
    )
    return (
        totals.join(medians, _ACCOUNT_KEY)
        .join(categorical_stats, _ACCOUNT_KEY, "left")
        .fillna(0, ["device_count", "country_count"])
        .select(
            _ACCOUNT_KEY,
            "transaction_count",
            "high_value_count",
            "sar_count",
            "total_amount_gbp",
            "median_amount_gbp",
            "avg_risk_score",
            "device_count",
            "country_count",
            "top_category",
            "first_seen",
            "last_seen",
        )
    )


def compute_exact_median(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of a finite, non-null ``value_col`` per key, without collecting a key's values in one task.

    A value is a middle value if at least half of the rows are at or below it, and at least half at or above.
    """
    value_counts = materialize(df.groupBy(key_col, value_col).count())
    return (
        with_running_aggregates(
            value_counts,
            [key_col],
            [value_col],
            {"up_to": total("count")},
            {"from_on": total("count")},
        )
        .filter("abs(up_to - from_on) <= count")
        .groupBy(key_col)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transaction_count"),
        F.count_if(is_sar()).alias("sar_count"),
        F.sum("amount_gbp").alias("total_amount_gbp"),
    ]


def _lifetime_aggregates() -> list[Column]:
    return [
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    ]

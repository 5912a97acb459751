"""Hourly and daily fraud KPIs over scored transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.functions.calendar import local_date, utc_hour
from riskweir.functions.money import decimal_sum
from riskweir.operators.scoring import is_sar

KPI_KEYS = ("hour_bucket", "transaction_type", "risk_label")
KPI_FIELDS = (
    *KPI_KEYS,
    "transaction_count",
    "total_amount_gbp",
    "avg_amount_gbp",
    "max_amount_gbp",
    "avg_risk_score",
    "sar_count",
)


def kpi_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transaction_count"),
        F.sum("amount_gbp").alias("total_amount_gbp"),
        F.avg("amount_gbp").alias("avg_amount_gbp"),
        F.max("amount_gbp").alias("max_amount_gbp"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.count_if(is_sar()).alias("sar_count"),
    ]


def hourly_kpis(transactions: DataFrame) -> DataFrame:
    """Compute KPIs per event hour, payment type and risk label.

    The output includes the decimal sums ``exact_amount_gbp`` and ``exact_score_sum`` so that the dashboard can
    deterministically round a mean that falls exactly halfway between two values.
    """
    hourly = transactions.withColumn("hour_bucket", utc_hour("event_timestamp"))
    # Scores have four decimal places, so scaling them to integers makes the sum exact.
    score_sum = F.expr("sum(bigint(rint(risk_score * 10000))) * 0.0001BD")
    kpis = hourly.groupBy(*KPI_KEYS).agg(
        *kpi_aggregates(),
        decimal_sum("amount_gbp").alias("exact_amount_gbp"),
        score_sum.alias("exact_score_sum")
    )
    return kpis.withColumns(
        {
            "total_amount_gbp": F.expr(
                "coalesce(double(exact_amount_gbp), total_amount_gbp)"
            ),
            "avg_amount_gbp": F.expr(
                "coalesce(double(exact_amount_gbp / transaction_count), avg_amount_gbp)"
            ),
            "avg_risk_score": F.expr("double(exact_score_sum / transaction_count)"),
            "calculated_at": F.current_timestamp(),
        }
    )


def compute_kpi_rollup(transactions: DataFrame) -> DataFrame:
    """Compute hourly KPIs (level 0), subtotals per hour and type (1) and per hour (2), and a grand total (3)."""
    # Pre-aggregate at the finest grain; a rollup of the raw payments would expand each row into four.
    pre_aggregated = transactions.groupBy(
        utc_hour("event_timestamp").alias("hour_bucket"), *KPI_KEYS[1:]
    ).agg(*kpi_aggregates(), F.sum("risk_score").alias("score_sum"))
    transaction_count = F.sum("transaction_count")
    return (
        pre_aggregated.rollup(*KPI_KEYS)
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            transaction_count.alias("transaction_count"),
            F.sum("total_amount_gbp").alias("total_amount_gbp"),
            (F.sum("total_amount_gbp") / transaction_count).alias("avg_amount_gbp"),
            F.max("max_amount_gbp").alias("max_amount_gbp"),
            (F.sum("score_sum") / transaction_count).alias("avg_risk_score"),
            F.sum("sar_count").alias("sar_count"),
        )
        .select("rollup_level", *KPI_FIELDS)
    )


def compute_daily_kpis(
    transactions: DataFrame, timezone: str = "Europe/London"
) -> DataFrame:
    """Compute totals per local date, with the mean risk score per payment and the rolling seven-day SAR rate."""
    daily = transactions.groupBy(
        local_date("event_timestamp", timezone).alias("report_date")
    ).agg(*kpi_aggregates())
    # Each date also contributes to the rolling windows of the following six dates.
    rolling_window = Window.partitionBy(F.date_add("report_date", "age"))
    rolling_sar_rate = (
        100
        * F.sum("sar_count").over(rolling_window)
        / F.sum("transaction_count").over(rolling_window)
    )
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("sar_rate_7d_pct", rolling_sar_rate)
        .filter("age = 0")
        .selectExpr(
            "report_date",
            "transaction_count AS total_transactions",
            "total_amount_gbp AS total_value_gbp",
            "sar_count AS total_sar_events",
            "max_amount_gbp AS max_single_txn_gbp",
            "avg_risk_score AS weighted_risk_score",
            "100 * sar_count / transaction_count AS sar_rate_pct",
            "sar_rate_7d_pct",
        )
    )

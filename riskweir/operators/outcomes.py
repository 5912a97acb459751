"""Evaluate risk scores against confirmed fraud. Silver inputs must have one row per transaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweir.functions.calendar import utc_date
from riskweir.functions.money import is_finite
from riskweir.operators.cases import with_case_status
from riskweir.operators.dedup import last_per_key
from riskweir.operators.scoring import (
    FACTORS,
    is_sar,
    with_factors,
    with_score_and_label,
)
from riskweir.schemas import RISK_RESULT_FIELDS


def filter_confirmed_reports(fraud_reports: DataFrame) -> DataFrame:
    return fraud_reports.filter("outcome = 'CONFIRMED' AND transaction_id IS NOT NULL")


def with_fraud_flag(payments: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Add ``is_fraud``, which is true if the transaction has at least one confirmed fraud report."""
    fraud_flags = (
        filter_confirmed_reports(fraud_reports)
        .select("transaction_id")
        .distinct()
        .withColumn("is_fraud", F.lit(True))
    )
    return payments.join(fraud_flags, "transaction_id", "left").fillna(
        False, ["is_fraud"]
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add precision and recall from counts of flagged payments, true positives and false negatives."""
    return counts.selectExpr(
        "*",
        "try_divide(caught_count, flagged_count) AS alert_precision",
        "try_divide(caught_count, caught_count + missed_count) AS alert_recall",
    )


def compute_threshold_curve(silver: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Compute precision and recall using each observed risk score as the alert threshold."""
    score_totals = (
        with_fraud_flag(silver, fraud_reports)
        .groupBy(F.col("risk_score").alias("score_threshold"))
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_fraud").alias("frauds"),
            F.expr("sum(IF(is_fraud, amount_gbp, 0)) AS fraud_amount"),
        )
    )
    # Five binary factors give at most 32 distinct scores, so unpartitioned windows are safe here.
    cumulative_window = Window.orderBy(F.desc("score_threshold"))
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return score_totals.select(
        "score_threshold",
        F.sum("payments").over(cumulative_window).alias("flagged_count"),
        F.sum("frauds").over(cumulative_window).alias("caught_count"),
        (
            F.sum("frauds").over(global_window)
            - F.sum("frauds").over(cumulative_window)
        ).alias("missed_count"),
        F.sum("fraud_amount").over(cumulative_window).alias("caught_amount_gbp"),
    ).transform(with_accuracy)


def count_factor_combinations(silver: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Count payments and confirmed frauds per observed combination of risk factors (at most 32 rows)."""
    return (
        with_fraud_flag(with_factors(silver), fraud_reports)
        .groupBy(*FACTORS)
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )


def build_factor_table(silver: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Return all 32 risk factor combinations with their scoring result, transaction count and fraud rate."""
    all_combinations = silver.sparkSession.range(
        0, 2 ** len(FACTORS), numPartitions=1
    ).selectExpr(
        *(f"double(getbit(id, {bit})) AS {name}" for bit, name in enumerate(FACTORS)),
        "0L AS transaction_count",
        "0L AS fraud_count",
    )
    counts = (
        count_factor_combinations(silver, fraud_reports)
        .unionByName(all_combinations)
        .groupBy(*FACTORS)
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("fraud_count").alias("fraud_count"),
        )
    )
    return with_score_and_label(counts).selectExpr(
        *(f"{name} > 0 AS {name}" for name in FACTORS),
        *RISK_RESULT_FIELDS,
        "transaction_count",
        "fraud_count",
        "try_divide(fraud_count, transaction_count) AS fraud_rate",
    )


def compute_monthly_losses(silver: DataFrame, fraud_reports: DataFrame) -> DataFrame:
    """Sum losses by report month, fraud type and risk label, using the latest confirmed report per transaction."""
    latest_reports = last_per_key(
        filter_confirmed_reports(fraud_reports),
        ["transaction_id"],
        ["reported_at", "report_id"],
    )
    loss = F.when(is_finite("loss_gbp"), F.col("loss_gbp"))
    return (
        latest_reports.join(silver, "transaction_id", "left")
        .groupBy(
            F.trunc(utc_date("reported_at"), "month").alias("report_month"),
            F.expr("ifnull(fraud_type, 'UNKNOWN') AS fraud_type"),
            F.expr("ifnull(risk_label, 'UNMATCHED') AS risk_label"),
        )
        .agg(
            F.count("*").alias("case_count"),
            F.coalesce(F.sum(loss), F.lit(0.0)).alias("loss_gbp"),
            F.count_if(loss.isNull()).alias("unpriced_count"),
        )
    )


def summarise_case_outcomes(
    silver: DataFrame, sar_reviews: DataFrame, fraud_reports: DataFrame
) -> DataFrame:
    """Count suspicious-activity cases, and those confirmed as fraud, per week and current status.

    Fraud in dismissed cases was missed by analysts; fraud in pending cases shows the cost of the review backlog.
    """
    return (
        with_fraud_flag(
            with_case_status(silver.filter(is_sar()), sar_reviews), fraud_reports
        )
        .groupBy(
            F.trunc(utc_date("event_timestamp"), "week").alias("week_start"),
            "sar_status",
        )
        .agg(
            F.count("*").alias("case_count"),
            F.count_if("is_fraud").alias("fraud_count"),
            F.expr("sum(IF(is_fraud, amount_gbp, 0)) AS fraud_amount_gbp"),
        )
        .selectExpr("*", "fraud_count / case_count AS fraud_rate")
    )


def draw_audit_sample(
    silver: DataFrame, sampling_key: str, samples_per_stratum: int = 5
) -> DataFrame:
    """Draw a reproducible sample stratified by event date and risk label.

    Selects the rows in each stratum with the lowest SHA-256 hash of the transaction ID and ``sampling_key``.
    """
    stratum_keys = ["event_date", "risk_label"]
    payments = silver.select(
        "transaction_id", utc_date("event_timestamp").alias("event_date"), "risk_label"
    )
    sampling_hash = F.sha2(F.concat("transaction_id", F.lit(sampling_key)), 256)
    # The rank filter also runs map-side, so each task shuffles only a few rows per stratum.
    ranked = payments.withColumn(
        "sample_rank",
        F.row_number().over(Window.partitionBy(*stratum_keys).orderBy(sampling_hash)),
    )
    stratum_sizes = payments.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        ranked.filter(F.col("sample_rank") <= samples_per_stratum)
        .join(stratum_sizes, stratum_keys)
        .selectExpr(
            *payments.columns,
            "sample_rank",
            "stratum_size",
            f"stratum_size / least(stratum_size, {samples_per_stratum}) AS sample_weight",
        )
    )

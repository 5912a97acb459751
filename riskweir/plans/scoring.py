"""Risk scoring with the standard and configured rules, and evaluation of the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.jobs.loading import route_payments
from riskweir.operators import outcomes, rule_history
from riskweir.operators.patterns import score_with_velocity
from riskweir.operators.rules import HIGH_VALUE_GBP, load_rules, build_rule_set_report
from riskweir.operators.scoring import (
    FACTORS,
    select_high_value_transactions,
    score_events,
)
from riskweir.plans.inputs import DEMO_SALT, create_temp_table, silver
from riskweir.schemas import HASHED_EVENT_FIELDS, RISK_RESULT_FIELDS
from riskweir.sources.feeds import read_feed


def risk_scoring(
    spark: SparkSession, data_dir: str, rules_file: str | None = None
) -> DataFrame:
    """Return the five risk factors, risk score and risk label for each payment."""
    scored_df = score_events(
        read_feed(spark, data_dir, "payments"), load_rules(spark, rules_file)
    )
    return scored_df.select(
        "receipt_id", "transaction_id", *FACTORS, *RISK_RESULT_FIELDS
    )


def sar_routing(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Hash and score valid payments, route them to the SAR or standard table, and return the union of both."""
    sar_table, standard_table, quarantine_table = (
        create_temp_table(spark, name) for name in ("sar", "standard", "set-aside")
    )
    route_payments(
        read_feed(spark, data_dir, "payments"),
        sar_table,
        standard_table,
        quarantine_table,
        salt,
    )
    columns = ["receipt_id", *HASHED_EVENT_FIELDS, *RISK_RESULT_FIELDS]
    sar_df = sar_table.read().select(F.lit("SAR").alias("route"), *columns)
    return sar_df.union(standard_table.read().select(F.lit("STANDARD"), *columns))


def high_value_payments(
    spark: SparkSession,
    data_dir: str,
    salt: Salt = DEMO_SALT,
    threshold_gbp: float = HIGH_VALUE_GBP,
) -> DataFrame:
    """Return transactions whose current amount requires enhanced due diligence."""
    return select_high_value_transactions(silver(spark, data_dir, salt), threshold_gbp)


def velocity_scoring(
    spark: SparkSession, data_dir: str, min_payments: int = 3
) -> DataFrame:
    """Compare the standard score with one that uses hourly payment velocity instead of round amounts."""
    return score_with_velocity(silver(spark, data_dir), min_payments)


def rules_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rule sets and report the first error in each invalid one."""
    return build_rule_set_report(read_feed(spark, data_dir, "rule_sets"))


def rules_in_force_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction with the rule set in effect at its event time."""
    return rule_history.score_with_effective_rules(
        silver(spark, data_dir), read_feed(spark, data_dir, "rule_sets")
    )


def rules_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen and score each transaction against the effective-dated country and category lists."""
    return rule_history.score_with_effective_lists(
        silver(spark, data_dir), read_feed(spark, data_dir, "risk_lists")
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid rule set on the full history and count the transactions that would change label."""
    return rule_history.backtest_rule_sets(
        silver(spark, data_dir), read_feed(spark, data_dir, "rule_sets")
    )


def rule_set_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against confirmed fraud for the cases each valid rule set would raise."""
    rule_sets_df, reports_df = (
        read_feed(spark, data_dir, name) for name in ("rule_sets", "fraud_reports")
    )
    return rule_history.rule_set_accuracy(
        silver(spark, data_dir), rule_sets_df, reports_df
    )


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against confirmed fraud for every possible alert threshold."""
    return outcomes.compute_threshold_curve(
        silver(spark, data_dir), read_feed(spark, data_dir, "fraud_reports")
    )


def factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each of the 32 risk factor combinations occurs and how often it is fraud."""
    return outcomes.build_factor_table(
        silver(spark, data_dir), read_feed(spark, data_dir, "fraud_reports")
    )


def fraud_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed losses by month, fraud type and assigned risk label."""
    return outcomes.compute_monthly_losses(
        silver(spark, data_dir), read_feed(spark, data_dir, "fraud_reports")
    )


def sar_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SAR cases by week and current status, including the number confirmed as fraud."""
    reviews_df, reports_df = (
        read_feed(spark, data_dir, name) for name in ("sar_reviews", "fraud_reports")
    )
    return outcomes.summarise_case_outcomes(
        silver(spark, data_dir), reviews_df, reports_df
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    sampling_key: str = "audit-1",
    per_stratum: int = 5,
) -> DataFrame:
    """Draw a reproducible audit sample, stratified by day and risk label, with sampling weights."""
    return outcomes.draw_audit_sample(
        silver(spark, data_dir), sampling_key, per_stratum
    )

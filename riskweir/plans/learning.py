"""Plans that train models on payments and confirmed fraud reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskweir.functions.salt import Salt
from riskweir.models import anomalies, classifier, factor_weights, rule_mining, segments
from riskweir.plans.inputs import DEMO_SALT, create_temp_table, silver
from riskweir.sources.feeds import read_feed
from riskweir.sources.scratch import materialize, new_scratch_path

TRAINING_CUT_OFF = datetime(2025, 3, 10, tzinfo=UTC)


def learn_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store weights for the five risk factors, for comparison with the manually configured weights."""
    table = create_temp_table(spark, "factor-weights")
    weights = factor_weights.fit_factor_weights(
        silver(spark, data_dir), read_feed(spark, data_dir, "fraud_reports")
    )
    table.append(weights.hint("rebalance"))
    return table.read()


def fraud_classifier(
    spark: SparkSession, data_dir: str, cut_off: datetime = TRAINING_CUT_OFF
) -> DataFrame:
    """Train a fraud classifier on data available before ``cut_off`` and use it to score later transactions."""
    reports = read_feed(spark, data_dir, "fraud_reports")
    model_path = new_scratch_path(spark, "fraud-model")
    return classifier.backtest(
        silver(spark, data_dir), reports, DEMO_SALT, cut_off, model_path
    ).scores


def account_segments(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Cluster the accounts into six behavioural segments, and save the scaling parameters and centroids."""
    features = materialize(
        segments.build_account_features(silver(spark, data_dir, salt))
    )
    segmentation = segments.Segmentation.fit(features)
    segmentation.save(spark, f"{new_scratch_path(spark, 'segments')}/segmentation.json")
    return segmentation.assign(features)


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Compute each transaction's unsupervised anomaly score relative to its account, with the main reason."""
    return anomalies.compute_anomaly_scores(silver(spark, data_dir, salt), salt)


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine combinations of payment attributes associated with confirmed fraud, as candidates for new rules."""
    return rule_mining.mine_rules(
        silver(spark, data_dir), read_feed(spark, data_dir, "fraud_reports")
    )

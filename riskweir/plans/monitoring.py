"""Plans that monitor feed quality, consumer health and case handling."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from riskweir.operators import cases, consumer_log, feed_quality, sketches, validation
from riskweir.operators.tiers import validate_and_score_messages, silver_rows
from riskweir.plans.inputs import DEMO_SALT, silver
from riskweir.sources.broker import MESSAGES_PER_BATCH
from riskweir.sources.feeds import read_feed, read_messages


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payments feed: its size and the proportions of high-value, international and incomplete rows."""
    return feed_quality.profile_feed(read_feed(spark, data_dir, "payments"))


def domain_violations(
    spark: SparkSession,
    data_dir: str,
    rules: Collection[str] = tuple(validation.DOMAIN_RULES),
) -> DataFrame:
    """Find receipts with values that match the schema but violate business rules."""
    return validation.find_domain_violations(
        read_feed(spark, data_dir, "payments"), rules
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of events that each candidate watermark would cover, per payment type."""
    return feed_quality.compute_watermark_coverage(
        read_feed(spark, data_dir, "payments")
    )


def watermark_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak streaming state size under each candidate watermark."""
    return feed_quality.compute_watermark_state_peaks(
        read_feed(spark, data_dir, "payments")
    )


def lateness_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per payment type."""
    return sketches.estimate_delay_percentiles(read_feed(spark, data_dir, "payments"))


def trigger_load(
    spark: SparkSession,
    data_dir: str,
    interval_seconds: int = 10,
    batch_limit: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Compare each day's peak trigger interval with the stream's per-batch message limit."""
    return feed_quality.trigger_load(
        read_feed(spark, data_dir, "broker_messages"), interval_seconds, batch_limit
    )


def dead_letter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dead-letter rate per minute and category, as a share of all messages."""
    return feed_quality.count_dead_letters_per_minute(read_messages(spark, data_dir))


def gateway_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a gateway's dead letters spiked far above its baseline."""
    return feed_quality.gateway_incidents(read_messages(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types per gateway and day, flagging first occurrences."""
    return feed_quality.profile_json_fields(read_messages(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that the consumer skipped or read more than once."""
    commits = read_feed(spark, data_dir, "stream_commits")
    return consumer_log.audit_offsets(
        read_feed(spark, data_dir, "broker_messages"), commits
    )


def alert_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consumer batches that finished more than two minutes after one of their messages arrived."""
    commits = read_feed(spark, data_dir, "stream_commits")
    return consumer_log.find_lagging_batches(
        read_feed(spark, data_dir, "broker_messages"), commits
    )


def detection_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suspicious messages detected within 30 seconds of their event time, per day."""
    valid_messages = silver_rows(
        validate_and_score_messages(read_messages(spark, data_dir), DEMO_SALT)
    )
    return consumer_log.compute_detection_compliance(
        valid_messages, read_feed(spark, data_dir, "stream_commits")
    )


def sar_submission_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each case's report was submitted within 60 minutes of its payment."""
    return cases.compute_submission_outcomes(
        silver(spark, data_dir), read_feed(spark, data_dir, "sar_reviews")
    )


def alert_sar_backlog(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Compute the hourly backlog of pending cases, with an alert when it exceeds ``limit``."""
    return cases.compute_hourly_backlog(
        silver(spark, data_dir), read_feed(spark, data_dir, "sar_reviews"), limit
    )

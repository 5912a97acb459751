"""Monitoring job: checks four alert thresholds and two SLA targets and writes a daily breach log."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.config import Limits
from riskweir.functions.calendar import utc_date, utc_minute
from riskweir.functions.money import is_finite
from riskweir.operators.cases import compute_hourly_backlog, compute_submission_outcomes
from riskweir.operators.consumer_log import (
    compute_detection_latencies,
    find_lagging_batches,
)
from riskweir.operators.parsing import message_receipt_id
from riskweir.operators.scoring import is_high_value
from riskweir.operators.tiers import get_latest_transactions
from riskweir.schemas import MESSAGE_KEY
from riskweir.sources.lake import Lake
from riskweir.sources.merge import upsert
from riskweir.sources.table import Table
from riskweir.streaming.alerts import LATENESS_MINUTES, is_timely

_BREACH_KEY = ("profile", "check_name", "breach_date")


@dataclass(frozen=True)
class Evidence:
    """Input data for the monitoring checks.

    ``receipts`` contains complete payments including duplicates, ``transactions`` their latest scored versions, and
    ``deliveries`` the scored broker messages. Only suspicious rows are used from the last two.
    """

    receipts: DataFrame
    transactions: DataFrame
    reviews: DataFrame
    messages: DataFrame
    deliveries: DataFrame
    dead_letters: DataFrame
    commits: DataFrame
    lateness_minutes: int = LATENESS_MINUTES

    @classmethod
    def stored_in(
        cls, lake: Lake, reviews: DataFrame, lateness_minutes: int = LATENESS_MINUTES
    ) -> "Evidence":
        """Read the inputs from the tables of a broker-fed deployment, without reparsing message bodies."""
        silver = lake.silver.read()
        return cls(
            receipts=silver.withColumn("receipt_id", message_receipt_id()),
            transactions=get_latest_transactions(silver),
            reviews=reviews,
            messages=lake.bronze.read(),
            deliveries=silver,
            dead_letters=lake.dead_letters.read(),
            commits=lake.commits.read(),
            lateness_minutes=lateness_minutes,
        )


def _high_values_per_window(data: Evidence) -> DataFrame:
    high_value = data.receipts.filter(
        is_high_value() & is_finite("amount_gbp") & is_timely(data.lateness_minutes)
    )
    deduplicated = high_value.select("receipt_id", "event_timestamp").distinct()
    return (
        deduplicated.groupBy(F.window("event_timestamp", "5 minutes"))
        .count()
        .select("window.start", "count")
    )


def _delay_per_batch(data: Evidence) -> DataFrame:
    return find_lagging_batches(data.messages, data.commits, limit_seconds=0).select(
        "committed_at", "delay_seconds"
    )


def _dead_letters_per_minute(data: Evidence) -> DataFrame:
    deduplicated = data.dead_letters.select(*MESSAGE_KEY, "enqueued_time").distinct()
    return deduplicated.groupBy(utc_minute("enqueued_time")).count()


def _backlog_per_hour(data: Evidence) -> DataFrame:
    return compute_hourly_backlog(data.transactions, data.reviews).select(
        "check_at", "pending_count"
    )


def _latency_per_message(data: Evidence) -> DataFrame:
    return compute_detection_latencies(data.deliveries, data.commits).select(
        "event_timestamp", "latency_seconds"
    )


def _minutes_per_submission(data: Evidence) -> DataFrame:
    return compute_submission_outcomes(data.transactions, data.reviews).select(
        "event_timestamp", "minutes_to_submit"
    )


# Maps each check to its ``Limits`` field and a metric function that returns (time, value) rows.
CHECKS: dict[str, tuple[str, Callable[[Evidence], DataFrame]]] = {
    "fraud_spike": ("high_value_spike_limit", _high_values_per_window),
    "lag": ("lag_limit_seconds", _delay_per_batch),
    "dead_letter_spike": ("dead_letter_spike_limit", _dead_letters_per_minute),
    "sar_backlog": ("backlog_limit", _backlog_per_hour),
    "detection": ("detection_target_seconds", _latency_per_message),
    "submission": ("submission_target_minutes", _minutes_per_submission),
}


def run_monitor(
    data: Evidence, profiles: Mapping[str, Limits], breach_log: Table
) -> int:
    """Run all checks for each limit profile and log the breaches; return the number of log rows written.

    Daily rows are upserted, so reruns do not create duplicates. Rows are retained for days whose source data has
    expired.
    """
    return upsert(
        breach_log, daily_breaches(data, profiles), _BREACH_KEY, check_keys=False
    )


def daily_breaches(data: Evidence, profiles: Mapping[str, Limits]) -> DataFrame:
    """Return the count and maximum of the values strictly above the limit, per profile, check and UTC date.

    Unread messages and unsubmitted cases have no value and are excluded. Each metric is computed once, regardless
    of the number of profiles.
    """

    def compute_metric_with_limits(check_name: str) -> DataFrame:
        field, metric_fn = CHECKS[check_name]
        limits = F.map_from_arrays(
            F.lit([*profiles]),
            F.lit([float(getattr(p, field)) for p in profiles.values()]),
        )
        values = metric_fn(data).toDF("time", "value")
        return values.select(
            F.explode(limits).alias("profile", "limit_value"),
            F.lit(check_name).alias("check_name"),
            utc_date("time").alias("breach_date"),
            F.col("value").cast("double"),
        )

    return (
        reduce(DataFrame.union, map(compute_metric_with_limits, CHECKS))
        .filter("value > limit_value")
        .groupBy(*_BREACH_KEY, "limit_value")
        .agg(F.count("*").alias("breach_count"), F.max("value").alias("worst_value"))
    )

"""Reports for analysts and operators, built from a deployment's stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskweir.config import Settings
from riskweir.functions.salt import Salt
from riskweir.models.anomalies import compute_anomaly_scores
from riskweir.operators import (
    accounts,
    cases,
    consumer_log,
    feed_quality,
    kpis,
    networks,
    patterns,
)
from riskweir.operators.parsing import messages_to_payments
from riskweir.operators.rules import load_rules
from riskweir.operators.scoring import select_high_value_transactions
from riskweir.operators.tiers import get_latest_transactions, reconcile_daily_totals
from riskweir.schemas import FEED_SCHEMAS
from riskweir.sources.lake import Lake


@dataclass(frozen=True)
class Stored:
    """Data sources available to reports. The salt is fetched lazily, only by reports that need it."""

    lake: Lake
    settings: Settings

    def salt(self) -> Salt:
        return self.settings.salt()

    def messages(self) -> DataFrame:
        return self.lake.bronze.read()

    def deliveries(self) -> DataFrame:
        return self.lake.silver.read()

    def transactions(self) -> DataFrame:
        return get_latest_transactions(self.deliveries())

    def commits(self) -> DataFrame:
        return self.lake.commits.read()

    def reviews(self) -> DataFrame:
        if not self.settings.reviews_folder:
            raise ValueError("this report needs reviews_folder in the settings")
        return self.lake.spark.read.schema(FEED_SCHEMAS["sar_reviews"]).parquet(
            self.settings.reviews_folder
        )

    def high_value(self) -> DataFrame:
        rules = load_rules(self.lake.spark, self.settings.rules_file)
        return select_high_value_transactions(
            self.transactions(), rules.high_value_threshold_gbp
        )


REPORTS: dict[str, Callable[[Stored], DataFrame]] = {
    "high-value": Stored.high_value,
    "daily-history": lambda data: kpis.compute_daily_kpis(data.transactions()),
    "riskiest-accounts": lambda data: accounts.rank_accounts_by_risk(
        data.transactions()
    ),
    "account-profiles": lambda data: accounts.build_account_profiles(
        data.transactions()
    ),
    "anomalies": lambda data: compute_anomaly_scores(data.transactions(), data.salt()),
    "velocity-scores": lambda data: patterns.score_with_velocity(data.transactions()),
    "country-hops": lambda data: patterns.detect_impossible_travel(data.transactions()),
    "card-testing": lambda data: patterns.detect_large_payments_after_probes(
        data.transactions()
    ),
    "structuring": lambda data: patterns.detect_structuring(
        data.transactions(), data.salt()
    ),
    "pass-through": lambda data: patterns.detect_pass_through_transfers(
        data.transactions(), data.salt()
    ),
    "large-first-payments": lambda data: patterns.detect_large_first_payments(
        data.transactions(), data.salt()
    ),
    "payee-fan-in": lambda data: patterns.detect_payee_fan_in(
        data.transactions(), data.salt()
    ),
    "device-rings": lambda data: networks.find_shared_device_rings(data.transactions()),
    "money-circles": lambda data: networks.find_circular_transfer_groups(
        data.transactions(), data.salt()
    ),
    "tier-balance": lambda data: reconcile_daily_totals(
        data.messages(), data.deliveries(), data.lake.dead_letters.read()
    ),
    "lateness": lambda data: feed_quality.compute_watermark_coverage(
        messages_to_payments(data.messages())
    ),
    "dead-letter-rate": lambda data: feed_quality.count_dead_letters_per_minute(
        data.messages()
    ),
    "gateway-incidents": lambda data: feed_quality.gateway_incidents(data.messages()),
    "schema-drift": lambda data: feed_quality.profile_json_fields(data.messages()),
    "offset-audit": lambda data: consumer_log.audit_offsets(
        data.messages(), data.commits()
    ),
    "lagging-batches": lambda data: consumer_log.find_lagging_batches(
        data.messages(), data.commits(), data.settings.lag_limit_seconds
    ),
    "detection-sla": lambda data: consumer_log.compute_detection_compliance(
        data.deliveries(), data.commits(), data.settings.detection_target_seconds
    ),
    "submission-sla": lambda data: cases.compute_submission_outcomes(
        data.transactions(), data.reviews(), data.settings.submission_target_minutes
    ),
    "case-backlog": lambda data: cases.compute_hourly_backlog(
        data.transactions(), data.reviews(), data.settings.backlog_limit
    ),
}

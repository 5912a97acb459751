"""Tests that reports over broker-ingested payments match the reference SQL over the equivalent typed feed."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskweir.config import Settings
from riskweir.jobs.reports import REPORTS, Stored
from riskweir.plans import sql
from riskweir.plans.inputs import DEMO_SALT
from riskweir.sources.feeds import feed_path, read_feed
from riskweir.streaming.ingest import start_ingest
from riskweir.streaming.queries import await_all
from tests.awkward import generate_edge_case_feeds
from tests.builders import message, write_feeds
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    "daily-history": "executive_daily_weighted",
    "riskiest-accounts": "top_accounts",
    "account-profiles": "account_risk_profile",
    "velocity-scores": "velocity_scoring",
    "country-hops": "country_hop",
    "card-testing": "probe_then_large",
    "structuring": "split_payments",
    "pass-through": "mule_pass_through",
    "large-first-payments": "new_payee_high_value",
    "payee-fan-in": "shared_counterparty",
    "device-rings": "device_rings",
    "money-circles": "round_trip_groups",
    "tier-balance": "tier_balance",
    "lateness": "lateness_profile",
    "dead-letter-rate": "dead_letter_rate",
    "gateway-incidents": "gateway_incidents",
    "schema-drift": "schema_drift",
    "offset-audit": "offset_audit",
    "lagging-batches": "alert_lag",
    "detection-sla": "detection_sla",
    "high-value": "high_value_payments",
    "submission-sla": "sar_submission_sla",
    "case-backlog": "alert_sar_backlog",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the JSON-serialisable edge-case payments as both a typed feed and broker messages."""
    feeds = generate_edge_case_feeds(seed=2)
    payments = [
        row for row in feeds["payments"] if math.isfinite(row["amount_gbp"] or 0)
    ]
    messages = [message(row["receipt_id"], row) for row in payments]
    return write_feeds(
        tmp_path_factory.mktemp("feeds"),
        **feeds | {"payments": payments, "broker_messages": messages},
    )


@pytest.fixture(scope="module")
def reports(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("deployment")
    settings = Settings(
        source={"kind": "folder", "path": feed_path(data_dir, "broker_messages")},
        reviews_folder=feed_path(data_dir, "sar_reviews"),
        **{
            name: f"{root}/{name}"
            for name in ("bronze", "silver", "gold", "checkpoints")
        },
    )
    lake = settings.lake(spark)
    await_all(
        [
            start_ingest(
                settings.messages(spark),
                lake,
                f"{root}/checkpoint",
                DEMO_SALT,
                interval=None,
            )
        ]
    )
    lake.commits.append(read_feed(spark, data_dir, "stream_commits"))

    def run_report(name: str):
        return REPORTS[name](
            Stored(settings.lake(spark.newSession()), settings)
        ).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(Settings, "salt", lambda _: DEMO_SALT)
        yield {name: pool.submit(run_report, name) for name in REPORTS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_reference_sql(reports, data_dir, name):
    assert_same_rows(
        reports[name].result(), run_sql(data_dir, sql.load_sql(STATEMENTS[name]))
    )


def test_every_transaction_gets_an_anomaly_score(reports, data_dir):
    scores = reports["anomalies"].result()
    silver = run_sql(data_dir, sql.load_sql("silver_load"))
    assert_same_rows(
        scores.select(["transaction_id"]), silver.select(["transaction_id"])
    )
    assert all(0 <= score < math.inf for score in scores["anomaly_score"].to_pylist())

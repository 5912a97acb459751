"""Boundary tests that compare plan output with hand-calculated results. All data is synthetic."""

from datetime import date

import pytest

from riskweir.plans.catalogue import PLANS
from riskweir.plans.inputs import DEMO_SALT
from tests.builders import (
    STANDARD_RULES_JSON,
    START,
    SUSPICIOUS_FIELDS,
    timestamp_at,
    message,
    make_payment,
    write_feeds,
)
from tests.comparing import assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def expect(spark, tmp_path):
    def assert_plan_output(
        plan_name: str, columns: str, expected: list[tuple], **feeds: list[dict]
    ) -> None:
        assert_same_rows(
            PLANS[plan_name](spark, write_feeds(tmp_path / plan_name, **feeds)).select(
                columns.split()
            ),
            expected,
        )

    return assert_plan_output


def make_payment_at(number: int, seconds: float = 0, **overrides) -> dict:
    return make_payment(
        number, event_timestamp=timestamp_at(seconds=seconds), **overrides
    )


def make_transfer(
    number: int, seconds: float, route: str, amount: float = 20.0
) -> dict:
    return make_payment_at(
        number, seconds, iban=route[0], counterparty_iban=route[1], amount_gbp=amount
    )


def make_case_actions(*rows: tuple[str, float, str | None]) -> list[dict]:
    return [
        {
            "action_id": action_id,
            "transaction_id": transaction_id,
            "acted_at": timestamp_at(seconds=seconds),
            "sar_status": status,
        }
        for action_id, (transaction_id, seconds, status) in enumerate(rows)
    ]


def commits(*rows: tuple[int, int, float]) -> list[dict]:
    return [
        {
            "commit_id": n,
            "batch_id": n,
            "partition_id": 0,
            "committed_at": timestamp_at(seconds=seconds),
        }
        | {"first_sequence": first_sequence, "last_sequence": last_sequence}
        for n, (first_sequence, last_sequence, seconds) in enumerate(rows)
    ]


def make_fraud_reports(*transaction_ids: str) -> list[dict]:
    confirmed_fields = {
        "reported_at": START,
        "outcome": "CONFIRMED",
        "fraud_type": "PUSH_PAYMENT",
    }
    return [
        confirmed_fields | {"report_id": n, "transaction_id": transaction_id}
        for n, transaction_id in enumerate(transaction_ids)
    ]


def test_sar_backlog_counts_actions_on_hour_boundary_and_reopened_cases(expect):
    payments = [
        make_payment_at(
            n, enqueued_time=timestamp_at(seconds=seconds), **SUSPICIOUS_FIELDS
        )
        for n, seconds in enumerate([0, 0, 7201])
    ]
    reviews = make_case_actions(
        ("T0", 3600, "SUBMITTED"),
        ("T1", 3601, "DISMISSED"),
        ("T0", 9000, "PENDING_NCA_REVIEW"),
    )
    expected = [
        (timestamp_at(hours=hour), pending_count)
        for hour, pending_count in enumerate([2, 1, 0, 2])
    ]
    expect(
        "alert_sar_backlog",
        "check_at pending_count",
        expected,
        payments=payments,
        sar_reviews=reviews,
    )


def test_lag_alert_fires_only_when_batch_delay_exceeds_two_minutes(expect):
    feeds = {
        "broker_messages": [message(number, "{}") for number in (1, 2, 2)],
        "stream_commits": commits((1, 1, 120), (1, 2, 120.5), (7, 9, 999)),
    }
    expect(
        "alert_lag", "batch_id message_count delay_seconds", [(1, 2, 120.5)], **feeds
    )


def test_offset_audit_groups_findings_across_sequence_gaps(expect):
    feeds = {
        "broker_messages": [message(number, "{}") for number in (1, 4, 5, 6, 7, 8)],
        "stream_commits": commits((5, 7, 0), (6, 7, 0), (7, 7, 0)),
    }
    expected = [
        (1, 4, "SKIPPED", 2, 0),
        (6, 7, "REREAD", 2, 3),
        (8, 8, "SKIPPED", 1, 0),
    ]
    expect(
        "offset_audit",
        "first_sequence last_sequence finding message_count max_reads",
        expected,
        **feeds,
    )


def test_detection_sla_is_met_at_exactly_thirty_seconds(expect):
    feeds = {
        "broker_messages": [
            message(n, make_payment_at(n, **SUSPICIOUS_FIELDS)) for n in (1, 1, 2, 3)
        ]
        + [message(4, make_payment_at(4))],
        "stream_commits": commits((1, 1, 30), (1, 2, 30.25)),
    }
    columns = (
        "sar_messages met_count breached_count undetected_count max_latency_seconds"
    )
    expect("detection_sla", columns, [(3, 1, 1, 1, 30.25)], **feeds)


def test_sar_case_uses_first_submission_and_latest_status(expect):
    submissions = [
        ("T1", 3600, "SUBMITTED"),
        ("T1", 9000, "SUBMITTED"),
        ("T2", 3630, "SUBMITTED"),
    ]
    other_actions = [
        ("T3", 1, "DISMISSED"),
        ("T3", 2, None),
        ("T4", 5, "DISMISSED"),
        ("T4", 5, "UNDER_REVIEW"),
    ]
    feeds = {
        "payments": [make_payment_at(n, **SUSPICIOUS_FIELDS) for n in range(1, 5)],
        "sar_reviews": make_case_actions(*submissions, *other_actions),
    }
    expected_sla = [
        ("T1", 60.0, "MET"),
        ("T2", 60.5, "BREACHED"),
        ("T3", None, "DISMISSED"),
        ("T4", None, "OPEN"),
    ]
    expect(
        "sar_submission_sla",
        "transaction_id minutes_to_submit sla_outcome",
        expected_sla,
        **feeds,
    )
    expected_outcomes = [
        (date(2025, 2, 24), *row)
        for row in [("SUBMITTED", 2, 1), ("DISMISSED", 1, 0), ("UNDER_REVIEW", 1, 0)]
    ]
    columns = "week_start sar_status case_count fraud_count"
    expect(
        "sar_case_outcomes",
        columns,
        expected_outcomes,
        fraud_reports=make_fraud_reports("T1", "T1"),
        **feeds,
    )


def test_country_hop_uses_one_hour_window_and_ignores_case_and_blanks(expect):
    events = [
        (0, "GB"),
        (10, " gb "),
        (20, ""),
        (3610, "FR"),
        (7211, "GB"),
        (7211, "UK"),
    ]
    payments = [
        make_payment_at(number, seconds, country_code=country)
        for number, (seconds, country) in enumerate(events)
    ]
    expected = [("T1", "T3", "GB", "FR", 3600.0), ("T4", "T5", "GB", "UK", 0.0)]
    columns = (
        "previous_transaction_id transaction_id from_country to_country gap_seconds"
    )
    expect("country_hop", columns, expected, payments=payments)


def test_shared_counterparty_includes_payers_exactly_one_day_apart(expect):
    events = [
        (0, "A", "X"),
        (SECONDS_PER_DAY, "B", "X"),
        (SECONDS_PER_DAY + 1, "C", "X"),
        (0, "A", "Y"),
        (SECONDS_PER_DAY + 1, "B", "Y"),
    ]
    payments = [
        make_payment_at(n, seconds, account_id=payer, counterparty_iban=payee)
        for n, (seconds, payer, payee) in enumerate(events)
    ]
    expected = [(DEMO_SALT.digest("X"), 2, timestamp_at(days=1), 3)]
    expect(
        "shared_counterparty",
        "counterparty_iban_hash peak_payers peak_at payer_count",
        expected,
        payments=payments,
    )


def test_mule_pass_through_80_percent_threshold_is_exact_at_any_magnitude(expect):
    at_threshold = [
        make_transfer(1, 0, "AB", 5000.1),
        make_transfer(2, 1, "BZ", 4000.0),
        make_transfer(3, SECONDS_PER_DAY, "BZ", 0.08),
    ]
    outside_window = [
        make_transfer(4, 0, "AC", 5000.0),
        make_transfer(5, 0, "CZ", 4000.0),
        make_transfer(6, SECONDS_PER_DAY + 1, "CZ", 4000.0),
    ]
    below_threshold = [
        make_transfer(7, 0, "AD", 1e12),
        make_transfer(8, 1, "DZ", 799_999_999_999.0),
        make_transfer(9, 2, "DZ", 0.99999999),
    ]
    large_transfers = [
        make_transfer(10, 0, "AE", 9e19),
        make_transfer(11, 1, "EZ", 7e19),
        make_transfer(12, 1, "EZ", 7e19),
    ]
    extreme_transfers = [
        make_transfer(13, 0, "AF", 1e300),
        make_transfer(14, 1, "FZ", 9e299),
    ]
    payments = (
        at_threshold
        + outside_window
        + below_threshold
        + large_transfers
        + extreme_transfers
    )
    expected = [("T1", 2, 4000.08), ("T10", 2, 1.4e20), ("T13", 1, 9e299)]
    expect(
        "mule_pass_through",
        "transaction_id onward_count onward_amount_gbp",
        expected,
        payments=payments,
    )


def test_scam_trace_follows_strictly_later_transfers_within_one_day_per_hop(expect):
    transfers = [
        (0, "AB"),
        (0, "ZB"),
        (0, "BX"),
        (SECONDS_PER_DAY, "BC"),
        (SECONDS_PER_DAY + 1, "BY"),
        (2 * SECONDS_PER_DAY, "CA"),
    ]
    payments = [
        make_transfer(number, *transfer) for number, transfer in enumerate(transfers)
    ]
    expected = [("T0", 0, "T0"), ("T1", 0, "T1"), ("T3", 1, "T0"), ("T5", 2, "T0")]
    columns = "transaction_id hops origin_transaction_id"
    expect(
        "scam_money_trace",
        columns,
        expected,
        payments=payments,
        fraud_reports=make_fraud_reports("T1", "T0"),
    )


def test_risk_list_validity_period_includes_start_and_excludes_end(expect):
    period = {
        "listed_from": timestamp_at(seconds=1),
        "listed_until": timestamp_at(seconds=2),
    }
    entries = [
        ("COUNTRY", "GB", period),
        ("COUNTRY", "GB", period),
        ("COUNTRY", "gb", {}),
        ("CATEGORY", "grocery", {}),
    ]
    risk_lists = [
        {"entry_id": n, "list_name": list_name, "list_code": code} | validity
        for n, (list_name, code, validity) in enumerate(entries)
    ]
    expected = [
        ("T0", False, True, 0.2),
        ("T1", True, True, 0.4),
        ("T2", False, True, 0.2),
    ]
    columns = "transaction_id country_listed category_listed risk_score"
    expect(
        "rules_join",
        columns,
        expected,
        payments=[make_payment_at(n, n) for n in range(3)],
        risk_lists=risk_lists,
    )


def test_pii_leak_scan_matches_only_whole_identifiers(expect):
    payments = [
        make_payment_at(
            1,
            device_id="ACC-1/ZZ01PAYER ACC-1é ACC-12",
            merchant_category="acc-1 xACC-1",
        )
    ]
    expected = [("device_id", 2, "[PII]/[PII] [PII]é ACC-12")]
    expect(
        "pii_leak_scan",
        "column_name leak_count redacted_value",
        expected,
        payments=payments,
    )


def test_trigger_load_breaks_peak_ties_by_earliest_trigger(expect):
    arrivals = [(9.999, "abcde"), (10, "a"), (19.999, None), (20, "a"), (21, "a")]
    messages = [
        message(n, body, enqueued_time=timestamp_at(seconds=seconds))
        for n, (seconds, body) in enumerate(arrivals)
    ]
    expected = [(5, 2, timestamp_at(seconds=10), 5)]
    expect(
        "trigger_load",
        "message_count peak_messages peak_at peak_bytes",
        expected,
        broker_messages=messages,
    )


def test_longer_watermark_accepts_more_late_events_and_retains_more_state(expect):
    payments = [
        make_payment_at(1),
        make_payment_at(1),
        make_payment_at(2, 120),
        make_payment_at(3, 120, enqueued_time=timestamp_at(seconds=720)),
    ]
    expected = [(1, 2, 1), (2, 2, 2), (5, 2, 2), (10, 3, 3), (30, 3, 3), (60, 3, 3)]
    expect(
        "watermark_state_size",
        "watermark_minutes admitted_count peak_state_rows",
        expected,
        payments=payments,
    )


def test_gateway_incident_requires_five_dead_letters_and_triple_the_baseline_rate(
    expect,
):
    events = (
        [(0, "12")] * 2 + [(0, None)] * 3 + [(3600, None)] * 4 + [(3600, 20.0)] * 12
    )
    messages = [
        message(n, make_payment_at(n, seconds, amount_gbp=amount))
        for n, (seconds, amount) in enumerate(events)
    ]
    columns = "hour_start dead_letter_count rescuable_count usual_share"
    expect(
        "gateway_incidents", columns, [(START, 5, 2, 0.25)], broker_messages=messages
    )


def test_rule_set_accuracy_reports_precision_and_recall(expect):
    feeds = {
        "payments": [make_payment_at(n, **SUSPICIOUS_FIELDS) for n in range(4)]
        + [make_payment_at(4)],
        "fraud_reports": make_fraud_reports("T0", "T4"),
        "rule_sets": [
            {"rule_set_id": 1, "rules_json": STANDARD_RULES_JSON},
            {"rule_set_id": 2, "rules_json": "{"},
        ],
    }
    expect(
        "rule_set_accuracy",
        "rule_set_id alert_precision alert_recall",
        [(1, 0.25, 0.5)],
        **feeds,
    )

"""Small synthetic test feeds containing edge cases and deliberately malformed records.

Rare cases are overrepresented: timestamps tie or fall exactly on window boundaries, amounts equal thresholds, one
hot account produces a third of the rows, and text fields include null, empty, padded, long and non-ASCII values.
"""

import csv
import io
import json
import random
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from riskweir.operators.rules import STANDARD_RULES, WEIGHT_FIELDS
from riskweir.schemas import EVENT_FIELDS
from tests.builders import body_of, message, make_payment

_BASE_TIME = datetime(2025, 3, 30, tzinfo=UTC)
_AMOUNTS = [
    0.01,
    1.005,
    2.675,
    5.0,
    5.01,
    20.0,
    1000.0,
    1333.3,
    2666.7,
    4000.0,
    4999.99,
    5000.0,
    6250.0,
    7000.1234,
]
_EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.005,
    -6000.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    9.9e9,
]
_EDGE_CASE_CATEGORIES = [
    None,
    "",
    " CRYPTO",
    "café",
    'a, "b" \\',
    "x " * 3000 + "ZZ1;ZZ1 ZZ1-",
]
_CASE_STATUSES = [
    "UNDER_REVIEW",
    "SUBMITTED",
    "DISMISSED",
    "PENDING_NCA_REVIEW",
    "submitted",
    "",
    None,
]
_MALFORMED_BODIES = [
    None,
    b"",
    b"null",
    b"[]",
    b"{}",
    b"ping ACC-3",
    b"\xff\xfeACC-4\x00",
    b'{"transaction_id":"T1',
]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    payments = _add_duplicates(rng, [_generate_payment(rng, i) for i in range(900)])
    messages = _generate_messages(rng)
    return {
        "payments": payments
        + _generate_payment_bursts(rng)
        + _generate_transfer_cycles(rng),
        "broker_messages": _add_duplicates(rng, messages),
        "stream_commits": [_generate_commit(rng, i, messages) for i in range(60)],
        "dead_letter_reviews": [
            _generate_dead_letter_review(rng, i, rng.choice(messages))
            for i in range(500)
        ],
        "export_lines": _generate_export_lines(rng),
        "sar_reviews": [
            _generate_case_review(rng, i, rng.choice(payments)) for i in range(1200)
        ],
        "fraud_reports": [
            _generate_fraud_report(rng, i, rng.choice(payments)) for i in range(150)
        ],
        "subject_requests": [_generate_privacy_request(rng, i) for i in range(24)],
        "rule_sets": [_generate_rule_set(rng, i) for i in range(12)],
        "risk_lists": [_generate_list_entry(rng, i) for i in range(30)],
    }


def _choose_with_edge_cases(rng, typical_values, edge_cases, edge_case_rate=0.12):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _random_timestamp(rng) -> datetime:
    day_offset = _choose_with_edge_cases(rng, range(5), [-95, -86, -85, -25, -7, 9])
    minutes = rng.choice([0, 10, 30, 60, 120, 1380])
    return _BASE_TIME + timedelta(
        days=day_offset, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _add_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _generate_payment(rng, receipt_id: int) -> dict:
    event_time = _random_timestamp(rng)
    account = _choose_with_edge_cases(rng, range(1, 40), [0], 1 / 3)
    delay = timedelta(
        seconds=_choose_with_edge_cases(
            rng,
            [0, 1, 30, 599, 600],
            [-1e-6, -86_400, 600.000001, 90_000, 400_000],
            0.2,
        )
    )
    return {
        "receipt_id": receipt_id,
        "transaction_id": _choose_with_edge_cases(
            rng,
            [f"T{receipt_id}"],
            [None, "", "t1", "T1 ", "Té", f"T{rng.randrange(900)}"],
            0.25,
        ),
        "account_id": _choose_with_edge_cases(
            rng, [f"ACC-{account}"], [None, "", "acc-1"], 0.05
        ),
        "iban": _choose_with_edge_cases(rng, [f"ZZ{account}"], [None, "", "ZZ 1"]),
        "counterparty_iban": _choose_with_edge_cases(
            rng, [f"ZZ{rng.randrange(90)}"] * 4 + ["ZZ1"], [None, None, ""], 0.3
        ),
        "amount_gbp": _choose_with_edge_cases(rng, _AMOUNTS, _EDGE_CASE_AMOUNTS, 0.08),
        "currency": _choose_with_edge_cases(rng, ["GBP"], [None, "", "gbp"]),
        "transaction_type": _choose_with_edge_cases(
            rng,
            ["CARD", "FPS"],
            [None, "", " ", "card", "007", "a/b=c%", "振込", "X" * 300],
        ),
        "merchant_category": _choose_with_edge_cases(
            rng, ["GROCERY", "CRYPTO", "gambling"], _EDGE_CASE_CATEGORIES
        ),
        "country_code": _choose_with_edge_cases(
            rng, ["GB", "GB", "FR", "RU"], [None, "", " gb ", "ru", "  "]
        ),
        "event_timestamp": _choose_with_edge_cases(
            rng, [event_time], [None, datetime(1969, 12, 31, 23, 30, tzinfo=UTC)], 0.03
        ),
        "device_id": _choose_with_edge_cases(
            rng,
            [f"DEV-{account // 3}"],
            [None, "", "app/ACC-2/ACC-5", f"K{rng.randrange(300)}"],
            0.04,
        ),
        "ip_country": _choose_with_edge_cases(rng, ["GB", "FR"], [None, ""]),
        "is_international": rng.choice([None, False, True]),
        "enqueued_time": event_time + delay,
    }


def _generate_payment_bursts(rng) -> list[dict]:
    """Generate exactly 50 high-value payments in one five-minute window and 51 in the next."""
    event_times = [
        _BASE_TIME + timedelta(hours=5, minutes=5, microseconds=-(i < 50))
        for i in range(101)
    ]
    overrides = {"account_id": "ACC-0", "amount_gbp": 5000.0, "transaction_type": "FPS"}
    return [
        _generate_payment(rng, i)
        | overrides
        | {
            "transaction_id": f"T{i}",
            "event_timestamp": event_time,
            "enqueued_time": event_time,
        }
        for i, event_time in enumerate(event_times, start=1000)
    ]


def _generate_transfer_cycles(rng) -> list[dict]:
    """Generate two cycles of high-value transfers connected by a single directed edge."""
    edges = [(1, 2), (2, 3), (3, 1), (3, 100), (100, 101), (101, 102), (102, 101)]
    iban_pairs = [
        {"iban": f"ZZ{payer}", "counterparty_iban": f"ZZ{payee}"}
        for payer, payee in edges
    ]
    return [
        make_payment(
            2000 + i, amount_gbp=5000.0, event_timestamp=_random_timestamp(rng), **pair
        )
        for i, pair in enumerate(iban_pairs)
    ]


def _generate_messages(rng) -> list[dict]:
    sequence_number, messages = -70, []
    for i in range(400):
        sequence_number += _choose_with_edge_cases(rng, [1], [2, 64, 5000, 2**40], 0.05)
        event = _generate_payment(rng, i)
        event["amount_gbp"] = _choose_with_edge_cases(
            rng, _AMOUNTS, [None, "1,250.00", " 12.5 ", "NaN", "12,34", True, 7]
        )
        event["is_international"] = _choose_with_edge_cases(
            rng, [True, False], [None, "TRUE", " true", 1]
        )
        body = _choose_with_edge_cases(rng, [body_of(event)], _MALFORMED_BODIES)
        envelope = {
            "partition_id": rng.choice([0, 0, 7]),
            "publisher": rng.choice(["one", "two", None]),
        }
        messages.append(
            message(
                sequence_number, body, enqueued_time=event["enqueued_time"], **envelope
            )
        )
    outage_bodies = [rng.choice([b"{}", b'{"transaction_id":"T"}']) for _ in range(12)]
    outage_envelope = {
        "partition_id": 9,
        "enqueued_time": _BASE_TIME,
        "publisher": "three",
    }
    return messages + [
        message(i, body, **outage_envelope) for i, body in enumerate(outage_bodies)
    ]


def _generate_commit(rng, commit_id: int, messages: list[dict]) -> dict:
    first_message = rng.choice(messages)
    return {
        "commit_id": commit_id,
        "committed_at": first_message["enqueued_time"]
        + timedelta(seconds=rng.choice([-5, 30, 120, 120.000001])),
        "batch_id": _choose_with_edge_cases(rng, [commit_id], [0], 1 / 3),
        "partition_id": first_message["partition_id"],
        "first_sequence": first_message["sequence_number"],
        "last_sequence": first_message["sequence_number"]
        + _choose_with_edge_cases(rng, [0, 0, 1, 5], [-3, 63, 200, 9000, 2**41], 0.25),
    }


def _generate_dead_letter_review(rng, review_id: int, source_message: dict) -> dict:
    corrected_payment = _generate_payment(rng, rng.randrange(390, 420)) | {
        "amount_gbp": rng.choice(_AMOUNTS)
    }
    return {
        "review_id": review_id,
        "reviewed_at": _random_timestamp(rng),
        "partition_id": source_message["partition_id"],
        "sequence_number": source_message["sequence_number"],
        "review_status": rng.choice(
            ["FIXED", "FIXED", "FIXED", "PENDING", "DISCARDED", "fixed", None]
        ),
        "corrected_body": _choose_with_edge_cases(
            rng, [body_of(corrected_payment).decode()], [None, "", "{"]
        ),
    }


def _generate_export_lines(rng) -> list[dict]:
    def generate_csv_line() -> str:
        event = _generate_payment(rng, rng.randrange(90))
        event_time = _choose_with_edge_cases(
            rng,
            [f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}"],
            ["2025-02-30 10:00:00", "2025-03-01", ""],
        )
        event |= {
            "event_timestamp": event_time,
            "amount_gbp": _choose_with_edge_cases(
                rng, _AMOUNTS, ["1e3", "1,000", " 5", "-7", "NaN"]
            ),
        }
        buffer = io.StringIO()
        values = [event[name] for name in EVENT_FIELDS]
        writer = csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(
            _choose_with_edge_cases(
                rng,
                [values],
                [values[:-1], [*values, ""], [], EVENT_FIELDS, ["#T", *values[1:]]],
            )
        )
        return buffer.getvalue()

    file_names = [
        "export_2025-02-01.csv",
        "export_2025-03-01.csv",
        "_hidden a/b=%20é.csv",
        "0042",
    ]
    return [
        {"file_name": name, "line_number": i, "line_text": generate_csv_line()}
        for name in file_names
        for i in range(1, 50)
    ]


def _generate_case_review(rng, action_id: int, payment: dict) -> dict:
    delay = timedelta(seconds=rng.choice([-7200, -1e-6, 0, 3600, 3600.000001, 50_000]))
    return {
        "action_id": action_id,
        "acted_at": (payment["event_timestamp"] or _BASE_TIME) + delay,
        "transaction_id": payment["transaction_id"],
        "sar_status": rng.choice(_CASE_STATUSES),
    }


def _generate_fraud_report(rng, report_id: int, payment: dict) -> dict:
    return {
        "report_id": report_id,
        "reported_at": _random_timestamp(rng),
        "transaction_id": _choose_with_edge_cases(
            rng, [payment["transaction_id"]], ["unknown"]
        ),
        "fraud_type": rng.choice(["PUSH_PAYMENT", "OTHER", None]),
        "outcome": rng.choice(
            ["CONFIRMED", "CONFIRMED", "REJECTED", "confirmed", None]
        ),
        "loss_gbp": _choose_with_edge_cases(rng, _AMOUNTS, _EDGE_CASE_AMOUNTS, 0.3),
    }


def _generate_privacy_request(rng, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "received_at": _BASE_TIME,
        "request_type": rng.choice(["TRACE", "TRACE", "ERASE", "ERASE", None]),
        "raw_identifier": rng.choice(
            ["ACC-0", "ACC-3", "ACC-4", "ZZ1", "ZZ 1", "acc-1", " ACC-5", "", None]
        ),
    }


def _generate_rule_set(rng, rule_set_id: int) -> dict:
    rules = asdict(STANDARD_RULES) | {
        "high_value_threshold_gbp": rng.choice([0, 1000, 5000.0]),
        "high_risk_countries": rng.choice([[], ["FR", ""], ["ru"]]),
        "high_risk_merchant_categories": rng.choice(
            [["GAMBLING"], ["gambling", "CAFÉ"]]
        ),
        "weights": {name: rng.choice([0, 0.1, 0.2, 0.33333]) for name in WEIGHT_FIELDS},
    }
    rules |= _choose_with_edge_cases(
        rng,
        [{}],
        [
            {"weights": []},
            {"sar_score_threshold": "0.6"},
            {"high_risk_countries": [None]},
        ],
        0.3,
    )
    valid_from = _choose_with_edge_cases(
        rng, [_random_timestamp(rng)], [None, _BASE_TIME], 0.4
    )
    return {
        "rule_set_id": rule_set_id,
        "valid_from": valid_from,
        "rules_json": json.dumps(rules),
    }


def _generate_list_entry(rng, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "list_name": _choose_with_edge_cases(
            rng, ["COUNTRY", "CATEGORY"], [None, "country"]
        ),
        "list_code": rng.choice(["FR", "RU", "ru", "Gambling", "CRYPTO", "", None]),
        "listed_from": _choose_with_edge_cases(rng, [_random_timestamp(rng)], [None]),
        "listed_until": _choose_with_edge_cases(rng, [_random_timestamp(rng)], [None]),
    }

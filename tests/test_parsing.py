"""Tests for message parsing and dead-letter validation. All message bodies are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskweir.operators.feed_quality import profile_json_fields
from riskweir.operators.parsing import parse_events
from riskweir.operators.validation import (
    classify_failures,
    find_domain_violations,
    split_valid,
)
from riskweir.schemas import EVENT_FIELDS
from tests.builders import body_of, make_feed_df, message, make_payment
from tests.comparing import rows_of

HALF_PAST_NINE = datetime(2025, 1, 31, 9, 30, tzinfo=UTC)

UNPARSEABLE_BODIES = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b"plain text",
    b'[{"transaction_id":"T"}]',
    b'{"transaction_id":"T"',
    b'{"transaction_id":"T",}',
    b"{'transaction_id':'T'}",
    b'{"transaction_id":"T","amount_gbp":NaN}',
    b'{"transaction_id":"T","currency":"\xff"}',
    b'{"transaction_id":"T","currency":"\t"}',
    b'{"transaction_id":"T","currency":"\t}',
    b'\xef\xbb\xbf{"transaction_id":"T"}',
    b'{"transaction_id":"T"} trailing',
    b'{"transaction_id":"T"}{}',
    b'{"transaction_id":"T"},{}',
    b'{"transaction_id":"T"},{}]}',
    b'{"transaction_id":"T"},{}],"other":[1',
]
# (field name, raw JSON value, expected value in strict mode, expected value in lenient mode)
FIELD_VALUE_CASES = [
    ("amount_gbp", "12.50", 12.5, 12.5),
    ("amount_gbp", "-7", -7.0, -7.0),
    ("amount_gbp", "1.5e300", 1.5e300, 1.5e300),
    ("amount_gbp", '"12.50"', None, 12.5),
    ("amount_gbp", '" -3,200.50 "', None, -3200.5),
    ("amount_gbp", '"1.250,75"', None, None),
    ("amount_gbp", '"12,34"', None, None),
    ("amount_gbp", '"12\\n"', None, None),
    ("amount_gbp", '"NaN"', None, None),
    ("amount_gbp", '""', None, None),
    ("amount_gbp", "true", None, None),
    ("amount_gbp", "[1]", None, None),
    ("is_international", "false", False, False),
    ("is_international", '"TRUE"', None, True),
    ("is_international", '" true"', None, None),
    ("is_international", "1", None, None),
    ("is_international", '{"a":1,"a":2}', None, None),
    ("currency", '""', "", ""),
    ("currency", "826", "826", "826"),
    ("currency", '{"code":[true]}', '{"code":[true]}', '{"code":[true]}'),
    ("currency", '"first","currency":"last"', "last", "last"),
    ("amount_gbp", '1,"amount_gbp":"x"', None, None),
]
TIMESTAMP_CASES = [
    ('"2025-01-31 09:30:00"', HALF_PAST_NINE),
    ('"2025-01-31T09:30:00.000123Z"', HALF_PAST_NINE.replace(microsecond=123)),
    ('"2025-01-31T10:30:00+01:00"', HALF_PAST_NINE),
    ("1738315800", HALF_PAST_NINE),
    ('"1738315800"', None),
    ("1738315800.5", None),
    ("1738315800.0", None),
    ("99999999999999999999", None),
    ('"2025-02-30 09:30:00"', None),
    ('"2025-01-31 24:00:00"', None),
    ('"2025-01-31"', None),
    ('"2025-01-31 09:30:00 Europe/Paris"', None),
]
FIELD_VALUE_CASES += [
    ("event_timestamp", raw_json, timestamp, timestamp)
    for raw_json, timestamp in TIMESTAMP_CASES
]


def parse_bodies(spark, bodies, **options) -> list[dict]:
    messages_df = make_feed_df(
        spark, "broker_messages", [message(i, body) for i, body in enumerate(bodies)]
    )
    return (
        parse_events(messages_df, **options)
        .toArrow()
        .sort_by("sequence_number")
        .to_pylist()
    )


def test_body_that_is_not_a_single_json_object_parses_to_nulls(spark):
    for row in parse_bodies(spark, UNPARSEABLE_BODIES):
        assert row["malformed"] and {row[name] for name in EVENT_FIELDS} == {None}, row[
            "body"
        ]


@pytest.mark.parametrize("lenient", [False, True])
def test_invalid_value_nulls_only_its_own_field(spark, lenient):
    bodies = [
        f'{{"{name}":{raw_json},"transaction_id":"T"}}'
        for name, raw_json, *_ in FIELD_VALUE_CASES
    ]
    for row, (name, _, *expected_by_mode) in zip(
        parse_bodies(spark, bodies, lenient=lenient), FIELD_VALUE_CASES, strict=True
    ):
        expected = expected_by_mode[lenient]
        assert (row[name], row["malformed"], row["transaction_id"]) == (
            expected,
            expected is None,
            "T",
        ), row["body"]


def test_duplicate_key_in_invalid_value_preserves_other_field_types(spark):
    common_fields = '"is_international":[{"a":1,"a":2}],"iban":"a\\"b"'
    variants = [
        '"amount_gbp":12.5,"event_timestamp":1738315800',
        '"amount_gbp":"12.5","event_timestamp":"1738315800"',
    ]
    numeric, quoted = parse_bodies(
        spark, [f"{{{common_fields},{fields}}}" for fields in variants]
    )
    assert (numeric["amount_gbp"], numeric["event_timestamp"], numeric["iban"]) == (
        12.5,
        HALF_PAST_NINE,
        'a"b',
    )
    assert (quoted["amount_gbp"], quoted["event_timestamp"], quoted["iban"]) == (
        None,
        None,
        'a"b',
    )


def test_missing_null_and_unknown_keys_are_not_malformed(spark):
    for row in parse_bodies(
        spark,
        [
            "{}",
            ' {"amount_gbp": null}\n',
            '{"AMOUNT_GBP": 1, "fault": {"amount_gbp": 2}}',
        ],
    ):
        assert not row["malformed"] and row["amount_gbp"] is None


EVENTS = st.fixed_dictionaries(
    {name: st.none() | st.text(max_size=8) for name in EVENT_FIELDS}
    | {
        "amount_gbp": st.none() | st.floats(allow_nan=False, allow_infinity=False),
        "event_timestamp": st.none()
        | st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)),
        "is_international": st.none() | st.booleans(),
    }
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(events=st.lists(EVENTS, min_size=25, max_size=25))
def test_events_round_trip_through_json(spark, events):
    parsed = parse_bodies(spark, map(body_of, events))
    assert [{name: row[name] for name in EVENT_FIELDS} for row in parsed] == events


def test_corrupted_bodies_parse_exactly_when_stdlib_json_accepts_them(spark):
    valid_body = b'{"transaction_id": "T", "extra": [1.5, {"a": null}], "amount_gbp": 20, "iban": "a\\"b"}'
    start = valid_body.index(b",")
    replacements = (b"", b"]", b'"', b"}")
    bodies = [
        valid_body[:i] + replacement + valid_body[i + 1 :]
        for i in range(start, len(valid_body))
        for replacement in replacements
    ]

    def is_json_object(body: bytes) -> bool:
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    assert [row["transaction_id"] == "T" for row in parse_bodies(spark, bodies)] == [
        is_json_object(body) for body in bodies
    ]


def test_first_missing_required_field_sets_failure_category(spark):
    required_fields = [
        "transaction_id",
        "amount_gbp",
        "event_timestamp",
        "account_id",
        "transaction_type",
    ]
    payments = [
        make_payment(i, iban=None, **dict.fromkeys(required_fields[i:]))
        for i in range(6)
    ]
    valid_df, rejected_df = split_valid(make_feed_df(spark, "payments", payments))
    assert rows_of(valid_df.select("receipt_id")) == [(5,)]
    dead_letters = rejected_df.collect()
    assert [row.failure_category.removeprefix("MISSING_") for row in dead_letters] == [
        "TRANSACTION_ID",
        "AMOUNT",
        "TIMESTAMP",
        "ACCOUNT_ID",
        "TXN_TYPE",
    ]
    assert all(
        row.review_status == "PENDING" and row.captured_at for row in dead_letters
    )
    assert classify_failures(valid_df).first().failure_category == "SCHEMA_MISMATCH"


def test_parse_errors_option_categorises_unparseable_bodies_separately(spark):
    events_df = parse_events(
        make_feed_df(spark, "broker_messages", [message(0, "{"), message(1, "{}")])
    )
    categories_df = split_valid(events_df, parse_errors=True)[1].select(
        "sequence_number", "failure_category"
    )
    assert rows_of(categories_df) == [(0, "PARSE_ERROR"), (1, "MISSING_TRANSACTION_ID")]


def test_domain_rules_can_be_disabled(spark):
    payments_df = make_feed_df(
        spark, "payments", [make_payment(1, amount_gbp=-1.0, currency="EUR")]
    )
    assert rows_of(find_domain_violations(payments_df, ["NON_GBP_CURRENCY"])) == [
        (1, "NON_GBP_CURRENCY", "T1")
    ]
    assert rows_of(find_domain_violations(payments_df, [])) == []
    with pytest.raises(ValueError, match="NO_SUCH_RULE"):
        find_domain_violations(payments_df, ["NO_SUCH_RULE"])


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    messages_df = make_feed_df(
        spark,
        "broker_messages",
        [message(0, '{"a": 1, "b": null, "a": "1"}'), message(1, "{}")],
    )
    profile_df = profile_json_fields(messages_df).select(
        "field_name", "json_kind", "message_share"
    )
    assert rows_of(profile_df) == [("a", "string", 0.5), ("b", "null", 0.5)]


def test_field_profile_handles_duplicate_key_in_nested_object(spark):
    messages_df = make_feed_df(
        spark,
        "broker_messages",
        [message(0, '{"meta": {"a": 1, "a": 2}, "x\\"y": "{", "": [true]}')],
    )
    profile_df = profile_json_fields(messages_df).select("field_name", "json_kind")
    assert rows_of(profile_df) == [("", "array"), ("meta", "object"), ('x"y', "string")]

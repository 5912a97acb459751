"""Tests for CSV exports, broker publishing and the synthetic payment generator."""

import pytest

from riskweir.operators.parsing import parse_events
from riskweir.operators.validation import split_valid
from riskweir.schemas import EVENT_FIELDS, PAYMENTS_SCHEMA, check_schema
from riskweir.sources import broker, exports, synthetic
from tests.builders import timestamp_at, make_feed_df, make_payment
from tests.comparing import assert_same_rows, rows_of

EDGE_CASE_PAYMENTS = [
    make_payment(1, merchant_category='a, "b" \\', amount_gbp=12345678.9),
    make_payment(2, device_id=" padded é ", is_international=None, amount_gbp=-0.0001),
    make_payment(3, currency=None, event_timestamp=timestamp_at(days=120)),
]


def test_events_round_trip_through_csv_export(spark, tmp_path):
    events_df = make_feed_df(spark, "payments", EDGE_CASE_PAYMENTS).select(
        *EVENT_FIELDS
    )
    exports.write_exports(events_df, f"{tmp_path}/csv")
    assert_same_rows(
        exports.select_accepted_rows(
            exports.read_exports(spark, f"{tmp_path}/csv")
        ).drop("file_name"),
        events_df,
    )


def test_rejected_lines_include_file_name_and_reason(spark, tmp_path):
    # Synthetic CSV data: one valid line, then variants with one error each.
    valid_line = "T1,ACC-1,,,12.5,GBP,CARD,,GB,2025-03-01 10:00:00,,,TRUE"
    lines = [
        exports.HEADER,
        valid_line,
        "",
        f"{valid_line},",
        valid_line.replace("12.5", "1e3"),
        valid_line.replace(" 10", "T10"),
    ]
    (tmp_path / "day 1+2.csv").write_text("\n".join(lines))
    parsed_df = exports.read_exports(spark, str(tmp_path))
    assert rows_of(
        exports.select_accepted_rows(parsed_df).select(
            "amount_gbp", "iban", "is_international"
        )
    ) == [(12.5, None, True)]
    reasons = ["WRONG_FIELD_COUNT", "MISSING_AMOUNT", "MISSING_TIMESTAMP"]
    assert_same_rows(
        exports.select_rejected_rows(parsed_df),
        [("day 1+2.csv", *rejection) for rejection in zip(lines[3:], reasons)],
    )


def test_publish_preserves_events_and_assigns_unique_sequence_numbers(spark, tmp_path):
    events_df = make_feed_df(
        spark,
        "payments",
        [
            *EDGE_CASE_PAYMENTS,
            make_payment(4, event_timestamp=timestamp_at(microseconds=1)),
        ],
    ).coalesce(1)
    assert [
        broker.publish(broker.serialise_events(events_df), str(tmp_path), batch_size=3)
        for _ in range(2)
    ] == [4, 4]
    messages_df = spark.read.parquet(str(tmp_path))
    assert (
        len(messages_df.inputFiles()) == 4
        and len(set(rows_of(messages_df.select("sequence_number")))) == 8
    )
    assert_same_rows(
        parse_events(messages_df).select(*EVENT_FIELDS),
        events_df.union(events_df).select(*EVENT_FIELDS),
    )


def test_generated_payments_depend_on_seed_but_not_partitioning(spark):
    baseline, repartitioned, reseeded = (
        rows_of(
            synthetic.generate_payments(spark, 200, seed, partitions=partitions).drop(
                "transaction_id"
            )
        )
        for seed, partitions in [(1, 1), (1, 7), (2, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_generated_payments_follow_expected_distributions(spark):
    generated_df = synthetic.generate_payments(spark, 20_000)
    check_schema(generated_df.schema, PAYMENTS_SCHEMA)
    payments = generated_df.toArrow().to_pandas()
    expected_distributions = {
        "transaction_type": synthetic.TYPE_WEIGHTS,
        "merchant_category": synthetic.CATEGORY_WEIGHTS,
    }
    for column, weights in expected_distributions.items():
        assert payments[column].value_counts(normalize=True).to_dict() == pytest.approx(
            weights, abs=0.01
        )
    assert payments.country_code.isin(
        synthetic.HIGH_RISK_COUNTRIES
    ).mean() == pytest.approx(0.01, abs=0.003)
    assert payments.amount_gbp[
        payments.transaction_type == "CHAPS"
    ].median() == pytest.approx(8103, rel=0.15)
    assert payments.transaction_id.is_unique and payments.drop(
        columns="counterparty_iban"
    ).notna().all(axis=None)
    assert payments.counterparty_iban.isna().equals(payments.transaction_type == "CARD")


def test_generated_malformed_bodies_all_become_dead_letters(spark):
    _, dead_letters_df = split_valid(
        parse_events(synthetic.generate_malformed_bodies(spark, 20))
    )
    counts_df = dead_letters_df.groupBy("failure_category").count()
    assert rows_of(counts_df) == [("MISSING_AMOUNT", 8), ("MISSING_TRANSACTION_ID", 12)]

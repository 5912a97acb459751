"""Tests for the five risk factors, risk scores, risk labels and scoring rules."""

import json
from collections import Counter
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from pathlib import Path

import pytest

from riskweir.operators.rules import (
    STANDARD_RULES,
    WEIGHT_FIELDS,
    InvalidRulesError,
    load_rules,
    validate_rule_sets,
)
from riskweir.operators.scoring import (
    FACTORS,
    is_high_value,
    route_by_label,
    score_events,
    with_score_and_label,
)
from riskweir.sources.feeds import read_feed
from tests.builders import SUSPICIOUS_FIELDS, make_feed_df, make_df, make_payment
from tests.comparing import get_query_plan, rows_of

STANDARD_RULES_PATH = Path(__file__).parents[1] / "configs" / "standard_rules.json"
HIGH_VALUE, INTERNATIONAL, CATEGORY, MISMATCH, ROUND_AMOUNT = FACTORS

FACTOR_CASES = [
    ({}, set()),
    ({"amount_gbp": 4999.99}, set()),
    ({"amount_gbp": 5000.0}, {HIGH_VALUE, ROUND_AMOUNT}),
    ({"amount_gbp": 10000.55}, {HIGH_VALUE}),
    ({"amount_gbp": 1000.0}, {ROUND_AMOUNT}),
    ({"amount_gbp": 0.0}, set()),
    ({"amount_gbp": -6000.0}, set()),
    ({"amount_gbp": None}, set()),
    ({"amount_gbp": float("nan")}, {HIGH_VALUE}),
    ({"amount_gbp": float("inf")}, {HIGH_VALUE}),
    ({"is_international": True}, {INTERNATIONAL}),
    ({"is_international": None}, set()),
    (
        {"is_international": None, "country_code": "SD", "ip_country": "SD"},
        {INTERNATIONAL},
    ),
    ({"country_code": "ru", "ip_country": "ru"}, set()),
    ({"merchant_category": "gambling"}, {CATEGORY}),
    ({"merchant_category": " CRYPTO"}, set()),
    ({"merchant_category": None}, set()),
    ({"ip_country": "gb"}, {MISMATCH}),
    ({"ip_country": None}, set()),
    ({"country_code": None}, set()),
]


@pytest.fixture(scope="module")
def scored_cases(spark):
    payments = [
        make_payment(i, **overrides) for i, (overrides, _) in enumerate(FACTOR_CASES)
    ]
    return score_events(make_feed_df(spark, "payments", payments)).collect()


@pytest.fixture(scope="module")
def combinations(spark):
    return make_df(
        spark,
        ", ".join(f"{name} double" for name in FACTORS),
        product([0.0, 1.0], repeat=5),
    )


@pytest.mark.parametrize(
    "number",
    range(len(FACTOR_CASES)),
    ids=[str(overrides) for overrides, _ in FACTOR_CASES],
)
def test_payment_triggers_expected_risk_factors(scored_cases, number):
    expected = FACTOR_CASES[number][1]
    assert [scored_cases[number][name] for name in FACTORS] == [
        float(name in expected) for name in FACTORS
    ]


def test_label_counts_across_all_factor_combinations(combinations):
    label_counts = Counter(
        row.risk_label for row in with_score_and_label(combinations).collect()
    )
    assert label_counts == {
        "SAR_ELIGIBLE": 12,
        "ENHANCED_DUE_DILIGENCE": 9,
        "ELEVATED": 8,
        "LOW": 3,
    }


@pytest.mark.parametrize(
    "weights", [(0.35, 0.2, 0.2, 0.1, 0.15), (0.33335, 0.00005, 0.12344, 0.26665, 7)]
)
def test_score_is_exact_weighted_sum_rounded_half_up(combinations, weights):
    rules = replace(STANDARD_RULES, **dict(zip(WEIGHT_FIELDS, weights)))
    for row in with_score_and_label(combinations, rules).collect():
        exact_score = sum(
            Decimal(str(weight)) * int(factor) for weight, factor in zip(weights, row)
        )
        assert row.risk_score == float(
            exact_score.quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )


def test_routing_splits_by_label_and_timestamps_only_suspicious_rows(spark):
    suspicious_df, standard_df = route_by_label(
        score_events(
            make_feed_df(
                spark,
                "payments",
                [make_payment(1), make_payment(2, **SUSPICIOUS_FIELDS)],
            )
        )
    )
    assert rows_of(
        suspicious_df.selectExpr("receipt_id", "sar_triggered_at IS NOT NULL")
    ) == [(2, True)]
    assert rows_of(standard_df.select("receipt_id")) == [(1,)]
    assert "sar_triggered_at" not in standard_df.columns


def test_high_value_threshold_is_inclusive_and_configurable(spark):
    amounts_df = make_df(
        spark,
        "amount_gbp double",
        [(999.99,), (1000.0,), (5000.0,), (None,), (-9000.0,)],
    )
    assert rows_of(amounts_df.filter(is_high_value())) == [(5000.0,)]
    assert rows_of(amounts_df.filter(is_high_value(1000))) == [(1000.0,), (5000.0,)]


def test_scoring_avoids_shuffle_and_allows_predicate_pushdown(spark, sample_dir):
    high_value_df = (
        score_events(read_feed(spark, sample_dir, "payments"))
        .filter(is_high_value())
        .select("risk_label")
    )
    physical_plan = get_query_plan(high_value_df).partition("== Physical Plan ==")[2]
    assert "GreaterThanOrEqual(amount_gbp,5000.0)" in physical_plan
    assert not [
        token
        for token in ("Exchange", "from_json", "device_id")
        if token in physical_plan
    ]


def test_standard_rules_file_matches_built_in_rules(spark):
    assert (
        load_rules(spark, str(STANDARD_RULES_PATH))
        == load_rules(spark)
        == STANDARD_RULES
    )


def test_rules_file_sets_weights_thresholds_and_lists(spark, tmp_path):
    rules_config = json.loads(STANDARD_RULES_PATH.read_text())
    rules_config |= {
        "high_value_threshold_gbp": 10,
        "sar_score_threshold": 0.95,
        "edd_score_threshold": 0.9,
    }
    rules_config |= {
        "high_risk_countries": ["it's ${odd}"],
        "high_risk_merchant_categories": ["GROCERY"],
    }
    rules_config["weights"]["high_value_weight"] = 0.5
    (tmp_path / "rules.json").write_text(json.dumps(rules_config))
    payments_df = make_feed_df(
        spark,
        "payments",
        [make_payment(1, country_code="it's ${odd}", ip_country=None)],
    )
    scored_df = score_events(
        payments_df, load_rules(spark, str(tmp_path / "rules.json"))
    )
    assert rows_of(scored_df.select("risk_score", "risk_label")) == [
        (0.9, "ENHANCED_DUE_DILIGENCE")
    ]


def test_missing_or_invalid_rules_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_rules(spark, str(tmp_path / "rules.json"))
    (tmp_path / "rules.json").write_text('{"high_value_weight": 0.5}')
    with pytest.raises(InvalidRulesError, match="MISSING_KEY"):
        load_rules(spark, str(tmp_path / "rules.json"))


def test_rule_set_validation_reports_each_error_type(spark):
    valid_rules = json.loads(STANDARD_RULES_PATH.read_text())
    override_cases = [
        ({"anything_else": 1}, "OK"),
        ({"high_risk_countries": []}, "OK"),
        ({"high_risk_countries": None}, "MISSING_KEY"),
        ({"weights": "heavy"}, "MISSING_KEY"),
        ({"weights": valid_rules["weights"] | {"night_weight": None}}, "UNKNOWN_KEY"),
        ({"weights": valid_rules["weights"] | {"velocity_weight": -0.1}}, "BAD_VALUE"),
        ({"weights": valid_rules["weights"] | {"velocity_weight": True}}, "BAD_VALUE"),
        ({"sar_score_threshold": "0.6"}, "BAD_VALUE"),
        ({"edd_score_threshold": 0.61}, "BAD_VALUE"),
        ({"high_risk_countries": "KP"}, "BAD_VALUE"),
        ({"high_risk_countries": ["KP", 7]}, "BAD_VALUE"),
    ]
    cases = [
        (json.dumps(valid_rules | overrides), status)
        for overrides, status in override_cases
    ]
    cases += [
        (text, "NOT_JSON")
        for text in (
            None,
            "",
            "[]",
            json.dumps(valid_rules)[:-1],
            json.dumps(valid_rules) + "}",
        )
    ]
    validated_df = validate_rule_sets(
        make_df(spark, "rules_json string, expected string", cases)
    )
    assert rows_of(validated_df.select("rules_json", "status")) == rows_of(
        validated_df.select("rules_json", "expected")
    )

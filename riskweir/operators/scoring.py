"""Rule-based risk scoring. Uses plain SQL expressions, so it works on both batch and streaming DataFrames.

Rules are either a single ``RiskRules`` object for all rows, which Catalyst constant-folds into the expressions,
or a struct column of per-row rules.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.operators.rules import (
    HIGH_VALUE_GBP,
    STANDARD_RULES,
    WEIGHT_FIELDS,
    RiskRules,
)
from riskweir.schemas import RISK_RESULT_FIELDS

SAR_ELIGIBLE = "SAR_ELIGIBLE"

# SQL condition for each risk factor, in the same order as WEIGHT_FIELDS.
_FACTOR_CONDITIONS = {
    "risk_high_value": "amount_gbp >= _rules.high_value_threshold_gbp",
    "risk_international": "is_international OR array_contains(_rules.high_risk_countries, country_code)",
    "risk_merchant_category": "array_contains(_rules.high_risk_merchant_categories, upper(merchant_category))",
    "risk_geo_mismatch": "ip_country != country_code",
    "risk_round_amount": "amount_gbp >= 1000 AND amount_gbp % 1000 = 0",
}
FACTORS = tuple(_FACTOR_CONDITIONS)

# Minimum score for each label above LOW, in ascending order of severity.
_LABEL_THRESHOLDS = {
    "ELEVATED": "0.2D",
    "ENHANCED_DUE_DILIGENCE": "_rules.edd_score_threshold",
    SAR_ELIGIBLE: "_rules.sar_score_threshold",
}

Rules = RiskRules | Column


def score_events(
    events: DataFrame, rules: Rules = STANDARD_RULES, **condition_overrides: str
) -> DataFrame:
    """Add or replace the five factors, ``risk_score`` and ``risk_label``. These columns are never null.

    ``condition_overrides`` maps factor names to SQL conditions that replace the defaults.
    """
    exprs = _build_factor_exprs(
        _FACTOR_CONDITIONS | condition_overrides
    ) | _build_score_and_label_exprs(FACTORS, RISK_RESULT_FIELDS)
    return _apply_rule_exprs(events, rules, exprs)


def with_factors(events: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add the five factor columns, each 1.0 or 0.0. A condition that evaluates to null gives 0.0."""
    return _apply_rule_exprs(events, rules, _build_factor_exprs(_FACTOR_CONDITIONS))


def with_score_and_label(
    df: DataFrame,
    rules: Rules = STANDARD_RULES,
    factors: Sequence[str] = FACTORS,
    names: tuple[str, str] = RISK_RESULT_FIELDS,
) -> DataFrame:
    """Add the weighted sum of five factor columns, rounded to four decimals, and the most severe label it qualifies for."""
    return _apply_rule_exprs(df, rules, _build_score_and_label_exprs(factors, names))


def is_sar() -> Column:
    """Return a predicate for payments that require a suspicious activity report (SAR)."""
    return F.expr(f"risk_label = '{SAR_ELIGIBLE}'")


def is_high_value(threshold_gbp: float = HIGH_VALUE_GBP) -> Column:
    """Return a predicate for payments whose amount alone requires enhanced due diligence."""
    return F.col("amount_gbp") >= threshold_gbp


def select_high_value_transactions(
    transactions: DataFrame, threshold_gbp: float = HIGH_VALUE_GBP
) -> DataFrame:
    """Return transactions whose amount alone requires enhanced due diligence, with the columns for analyst review."""
    party_columns = ("account_id_hash", "counterparty_iban_hash")
    output_columns = (
        "transaction_id",
        *party_columns,
        "amount_gbp",
        "transaction_type",
        "event_timestamp",
        *RISK_RESULT_FIELDS,
    )
    return transactions.filter(is_high_value(threshold_gbp)).select(*output_columns)


def route_by_label(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payments into (suspicious, standard), setting ``sar_triggered_at`` to the current time on suspicious rows."""
    suspicious = scored.filter(is_sar())
    standard = scored.filter(~is_sar())
    return suspicious.withColumn("sar_triggered_at", F.current_timestamp()), standard


def _build_factor_exprs(conditions: Mapping[str, str]) -> dict[str, str]:
    return {
        factor: f"IF({condition}, 1D, 0D)" for factor, condition in conditions.items()
    }


def _build_score_and_label_exprs(
    factors: Sequence[str], names: tuple[str, str]
) -> dict[str, str]:
    score_column, label_column = names
    weighted_sum = " + ".join(
        f"{factor} * _rules.{weight}"
        for factor, weight in zip(factors, WEIGHT_FIELDS, strict=True)
    )
    # Unlike a CASE, nested IFs let Catalyst reduce a filter on one label to a single comparison.
    label_expr = "'LOW'"
    for label, min_score in _LABEL_THRESHOLDS.items():
        label_expr = f"IF({score_column} >= {min_score}, '{label}', {label_expr})"
    # Spark's round() allocates a decimal per row, so use rint() with a small epsilon for the same half-up rounding.
    return {
        score_column: f"rint(({weighted_sum}) * 1e4 + 1e-7) / 1e4",
        label_column: label_expr,
    }


def _apply_rule_exprs(
    events: DataFrame, rules: Rules, exprs: Mapping[str, str]
) -> DataFrame:
    """Add or replace each column in ``exprs``. An expression may reference ``_rules`` and any earlier column."""
    events_with_rules = events.drop(*exprs).withColumn(
        "_rules", rules.as_column() if isinstance(rules, RiskRules) else rules
    )
    return events_with_rules.selectExpr(
        "* EXCEPT (_rules)", *(f"{expr} AS {name}" for name, expr in exprs.items())
    )

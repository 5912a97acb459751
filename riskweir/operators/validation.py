"""Event validation and failure classification."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.functions.money import is_finite
from riskweir.schemas import EVENT_FIELDS

# Mandatory fields in order of precedence, mapped to the failure category used when the field is null.
FAILURE_CATEGORIES = {
    "transaction_id": "MISSING_TRANSACTION_ID",
    "amount_gbp": "MISSING_AMOUNT",
    "event_timestamp": "MISSING_TIMESTAMP",
    "account_id": "MISSING_ACCOUNT_ID",
    "transaction_type": "MISSING_TXN_TYPE",
}
FAILURE_REASON = "null_on_mandatory_field"
AWAITING_REVIEW = "PENDING"

# Optional business rules: each violation name mapped to the SQL condition that triggers it.
DOMAIN_RULES = {
    "NON_FINITE_AMOUNT": "abs(amount_gbp) >= double('inf')",
    "NON_POSITIVE_AMOUNT": "amount_gbp <= 0 AND amount_gbp > double('-inf')",
    "UNKNOWN_TXN_TYPE": "transaction_type NOT IN ('CARD', 'BACS', 'CHAPS', 'FPS')",
    "NON_GBP_CURRENCY": "currency != 'GBP'",
}


def is_complete() -> Column:
    """Check that all mandatory fields are present. Never null, so every row matches either it or its negation."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FAILURE_CATEGORIES))


def is_usable() -> Column:
    """Check that all mandatory fields are present and the amount is finite."""
    return is_complete() & is_finite("amount_gbp")


def failure_category() -> Column:
    """Return the failure category of the first missing mandatory field, or null for a complete event."""
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN '{category}'"
        for name, category in FAILURE_CATEGORIES.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def classify_failures(rejected: DataFrame, *, parse_errors: bool = False) -> DataFrame:
    """Convert rejected events to dead letters. An event with all mandatory fields present is a SCHEMA_MISMATCH.

    With ``parse_errors``, a ``malformed`` message whose event fields are all null is a PARSE_ERROR.
    """
    category = F.coalesce(failure_category(), F.lit("SCHEMA_MISMATCH"))
    if parse_errors:
        is_unparseable = F.expr(
            " AND ".join(["malformed", *(f"{name} IS NULL" for name in EVENT_FIELDS)])
        )
        category = F.when(is_unparseable, "PARSE_ERROR").otherwise(category)
    return with_dead_letter_metadata(rejected.withColumn("failure_category", category))


def with_dead_letter_metadata(categorised: DataFrame) -> DataFrame:
    """Add the failure reason, initial review status and capture timestamp to new dead letters."""
    return categorised.withColumns(
        {
            "failure_reason": F.lit(FAILURE_REASON),
            "review_status": F.lit(AWAITING_REVIEW),
            "captured_at": F.current_timestamp(),
        }
    )


def split_valid(
    events: DataFrame, *, parse_errors: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the input into complete events and classified dead letters."""
    return events.filter(is_complete()), classify_failures(
        events.filter(~is_complete()), parse_errors=parse_errors
    )


def find_domain_violations(
    payments: DataFrame, rules: Collection[str] = tuple(DOMAIN_RULES)
) -> DataFrame:
    """Check the named ``rules`` and return one row per receipt and violation. Null values never violate a rule."""
    if unknown := set(rules) - set(DOMAIN_RULES):
        raise ValueError(f"unknown domain rules: {sorted(unknown)}")
    enabled = {
        name: condition for name, condition in DOMAIN_RULES.items() if name in rules
    }
    violations = F.array(
        *(F.when(F.expr(condition), name) for name, condition in enabled.items())
    ).cast("array<string>")
    return (
        payments.filter(" OR ".join(["false", *enabled.values()]))
        .select(
            "receipt_id", F.explode(violations).alias("violation"), "transaction_id"
        )
        .filter("violation IS NOT NULL")
        .distinct()
    )

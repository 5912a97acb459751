"""Transformations for each tier: bronze (raw), silver (validated, hashed and scored) and dead letters (invalid)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.functions.calendar import utc_date
from riskweir.functions.salt import Salt
from riskweir.operators.dedup import last_per_key
from riskweir.operators.parsing import message_receipt_id, parse_events
from riskweir.operators.privacy import pseudonymise
from riskweir.operators.rules import STANDARD_RULES, RiskRules
from riskweir.operators.scoring import is_sar, score_events
from riskweir.operators.validation import (
    with_dead_letter_metadata,
    failure_category,
    is_usable,
)
from riskweir.schemas import (
    ENVELOPE_FIELDS,
    HASHED_EVENT_FIELDS,
    MESSAGE_KEY,
    PAYMENT_SILVER_SCHEMA,
    RISK_RESULT_FIELDS,
)

# Silver loaded from typed payments has one row per transaction; silver fed by the broker has one row per delivery.
PAYMENT_SILVER_FIELDS = tuple(PAYMENT_SILVER_SCHEMA.names)
MESSAGE_SILVER_FIELDS = (*ENVELOPE_FIELDS, *HASHED_EVENT_FIELDS, *RISK_RESULT_FIELDS)
DEAD_LETTER_FIELDS = (
    *ENVELOPE_FIELDS,
    *HASHED_EVENT_FIELDS,
    "failure_reason",
    "failure_category",
    "review_status",
    "captured_at",
)


def bronze_rows(messages: DataFrame) -> DataFrame:
    return messages.withColumn("ingest_date", utc_date("enqueued_time"))


def validate_and_score_messages(
    messages: DataFrame,
    salt: Salt,
    rules: RiskRules = STANDARD_RULES,
    *,
    lenient: bool = False,
) -> DataFrame:
    """Parse, validate, hash and score messages in one pass. ``failure_category`` is null for valid messages."""
    events = parse_events(messages, lenient=lenient).withColumn(
        "failure_category", failure_category()
    )
    return score_events(pseudonymise(events, salt), rules)


def silver_rows(assessed: DataFrame) -> DataFrame:
    return assessed.filter("failure_category IS NULL").selectExpr(
        *MESSAGE_SILVER_FIELDS
    )


def dead_letter_rows(assessed: DataFrame) -> DataFrame:
    """Return invalid messages without the body, which can be looked up in bronze by partition and sequence number."""
    return with_dead_letter_metadata(
        assessed.filter("failure_category IS NOT NULL")
    ).selectExpr(*DEAD_LETTER_FIELDS)


def build_silver(
    payments: DataFrame, salt: Salt, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Return the latest valid record for each transaction, hashed and scored.

    Hashing and scoring run after the only shuffle, so column pruning skips whatever the caller does not select.
    """
    latest = last_per_key(
        payments.filter(is_usable()),
        ["transaction_id"],
        ["event_timestamp", "receipt_id"],
    )
    return score_events(pseudonymise(latest, salt), rules).selectExpr(
        *PAYMENT_SILVER_FIELDS
    )


def build_payment_quarantine(payments: DataFrame, salt: Salt) -> DataFrame:
    """Return the payments that fail silver validation, with hashed PII and a quarantine reason."""
    reason = F.coalesce(failure_category(), F.lit("NON_FINITE_AMOUNT"))
    return pseudonymise(
        payments.filter(~is_usable()).withColumn("quarantine_reason", reason), salt
    )


def has_delivery_grain(silver: DataFrame) -> bool:
    """Return whether this silver table has one row per delivery rather than per transaction."""
    return "receipt_id" not in silver.columns


def get_latest_transactions(silver: DataFrame) -> DataFrame:
    """Return one row per transaction, with the ``receipt_id`` of its latest delivery, from silver of either grain."""
    if not has_delivery_grain(silver):
        return silver
    latest = last_per_key(silver, ["transaction_id"], ["event_timestamp", *MESSAGE_KEY])
    return latest.withColumn("receipt_id", message_receipt_id())


def reconcile_daily_totals(
    bronze: DataFrame, silver: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Reconcile bronze row counts against silver plus dead letters per ingest date, reporting any difference."""

    def tag_with_tier(df: DataFrame, tier: str, is_suspicious: Column) -> DataFrame:
        return bronze_rows(df).select(
            "ingest_date", F.lit(tier).alias("tier"), is_suspicious.alias("suspicious")
        )

    return (
        tag_with_tier(bronze, "bronze", F.lit(False))
        .union(tag_with_tier(silver, "silver", is_sar()))
        .union(tag_with_tier(dead_letters, "dead_letter", F.lit(False)))
        .groupBy("ingest_date")
        .agg(
            *(
                F.expr(f"count_if(tier = '{tier}') AS {tier}_rows")
                for tier in ("bronze", "silver", "dead_letter")
            ),
            F.count_if("suspicious").alias("sar_rows"),
        )
        .selectExpr(
            "*", "bronze_rows - silver_rows - dead_letter_rows AS unaccounted_rows"
        )
    )

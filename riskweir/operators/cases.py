"""Suspicious activity report (SAR) cases, dead letters and their review decisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.functions.calendar import HOUR, MINUTE, floor_to, micros_between, utc_date
from riskweir.operators.dedup import last_per_key
from riskweir.operators.running import with_running_aggregates, total
from riskweir.operators.scoring import FACTORS, is_sar, with_factors
from riskweir.operators.skew import lookup_join
from riskweir.schemas import MESSAGE_KEY, RISK_RESULT_FIELDS
from riskweir.sources.scratch import Stage

PENDING = "PENDING_NCA_REVIEW"
SUBMITTED = "SUBMITTED"
DISMISSED = "DISMISSED"
SUBMISSION_TARGET_MINUTES = 60
BACKLOG_LIMIT = 100

CASE_FIELDS = (
    "transaction_id",
    "iban_hash",
    "counterparty_iban_hash",
    "amount_gbp",
    "transaction_type",
    "merchant_category",
    "country_code",
    "event_timestamp",
    *RISK_RESULT_FIELDS,
    "sar_status",
)


def open_cases(scored: DataFrame, triggered_at: Column | None = None) -> DataFrame:
    """Create a pending case for each suspicious payment. ``triggered_at`` defaults to the current timestamp.

    Payments ingested from the broker keep their message key and enqueued time.
    """
    trigger_time = F.current_timestamp() if triggered_at is None else triggered_at
    message_cols = (
        [*MESSAGE_KEY, "enqueued_time"]
        if set(MESSAGE_KEY) <= set(scored.columns)
        else []
    )
    cases = scored.filter(is_sar()).withColumn("sar_status", F.lit(PENDING))
    return cases.select(
        *CASE_FIELDS, *message_cols, trigger_time.alias("sar_triggered_at")
    )


def get_latest_case_decisions(sar_reviews: DataFrame) -> DataFrame:
    """Return the latest status per transaction as ``decision``, ignoring notes (actions without a status)."""
    actions = sar_reviews.dropna(subset=["transaction_id", "sar_status"])
    latest_actions = last_per_key(
        actions, ["transaction_id"], ["acted_at", "action_id"]
    )
    return latest_actions.selectExpr("transaction_id", "sar_status AS decision")


def with_case_status(cases: DataFrame, sar_reviews: DataFrame) -> DataFrame:
    """Set ``sar_status`` to each case's latest decision, defaulting to pending."""
    joined = cases.join(
        get_latest_case_decisions(sar_reviews), "transaction_id", "left"
    )
    return joined.withColumn("sar_status", F.coalesce("decision", F.lit(PENDING))).drop(
        "decision"
    )


def get_latest_dead_letter_decisions(reviews: DataFrame) -> DataFrame:
    """Return the latest status per message as ``decision``, with that review's id and corrected body."""
    latest_reviews = last_per_key(
        reviews.filter("review_status IS NOT NULL"),
        MESSAGE_KEY,
        ["reviewed_at", "review_id"],
    )
    return latest_reviews.selectExpr(
        *MESSAGE_KEY, "review_id", "review_status AS decision", "corrected_body"
    )


def with_review_status(dead_letters: DataFrame, reviews: DataFrame) -> DataFrame:
    """Update ``review_status`` with the latest operator decision for each message."""
    decisions = get_latest_dead_letter_decisions(reviews).select(
        *MESSAGE_KEY, "decision"
    )
    joined = lookup_join(dead_letters, decisions, MESSAGE_KEY, "left")
    return joined.withColumn(
        "review_status", F.coalesce("decision", "review_status")
    ).drop("decision")


def compute_submission_outcomes(
    silver: DataFrame,
    sar_reviews: DataFrame,
    target_minutes: int = SUBMISSION_TARGET_MINUTES,
) -> DataFrame:
    """Compute each case's SLA outcome: MET or BREACHED based on its first submission, otherwise DISMISSED or OPEN."""
    actions = (
        sar_reviews.dropna(subset=["transaction_id", "sar_status"])
        .groupBy("transaction_id")
        .agg(
            F.min(F.when(F.col("sar_status") == SUBMITTED, F.col("acted_at"))).alias(
                "submitted_at"
            ),
            F.max_by("sar_status", F.struct("acted_at", "action_id")).alias("decision"),
        )
    )
    delay = micros_between("event_timestamp", "submitted_at")
    outcome = (
        F.when(delay <= target_minutes * MINUTE, "MET")
        .when(delay.isNotNull(), "BREACHED")
        .when(F.col("decision") == DISMISSED, DISMISSED)
        .otherwise("OPEN")
    )
    return (
        silver.filter(is_sar())
        .join(actions, "transaction_id", "left")
        .select(
            "transaction_id",
            "event_timestamp",
            "submitted_at",
            (delay / MINUTE).alias("minutes_to_submit"),
            outcome.alias("sla_outcome"),
        )
    )


def compute_hourly_backlog(
    silver: DataFrame, sar_reviews: DataFrame, limit: int = BACKLOG_LIMIT
) -> DataFrame:
    """Count pending cases at each hour boundary from the first case opened to the last, alerting above ``limit``.

    Each case emits deltas for the hours at which it enters or leaves the backlog; their running sum is the count.
    """
    deltas = Stage(
        _compute_backlog_deltas(silver, sar_reviews),
        first=F.min("hour"),
        last=F.max(F.when(F.col("has_opening"), F.col("hour"))),
    )
    start, end = (
        (deltas.metrics["first"], deltas.metrics["last"] + 1)
        if deltas.count
        else (0, 0)
    )
    hourly_deltas = (
        silver.sparkSession.range(start, end, HOUR)
        .toDF("hour")
        .join(deltas.rows, "hour", "left")
    )
    return with_running_aggregates(
        hourly_deltas, [], ["hour"], {"pending_count": total("change")}
    ).select(
        F.timestamp_micros("hour").alias("check_at"),
        "pending_count",
        (F.col("pending_count") > limit).alias("alert"),
    )


def _compute_backlog_deltas(silver: DataFrame, sar_reviews: DataFrame) -> DataFrame:
    def ceil_to_hour(timestamp_col: str) -> Column:
        return floor_to(F.unix_micros(timestamp_col) + (HOUR - 1), HOUR)

    cases = silver.filter(is_sar()).select(
        "transaction_id", ceil_to_hour("enqueued_time").alias("opened")
    )
    # Keep only the latest action per case and hour, since earlier ones cannot affect the hourly count.
    actions = (
        sar_reviews.dropna(subset=["transaction_id", "sar_status"])
        .groupBy("transaction_id", ceil_to_hour("acted_at").alias("acted"))
        .agg(
            F.max_by(
                (F.col("sar_status") == PENDING).cast("int"),
                F.struct("acted_at", "action_id"),
            ).alias("pending")
        )
    )
    case_window = Window.partitionBy("transaction_id").orderBy("acted")
    history = cases.join(actions, "transaction_id", "left").withColumns(
        {
            "is_first": F.row_number().over(case_window) == 1,
            "step": F.col("pending") - F.lag("pending", 1, 1).over(case_window),
        }
    )
    opening_delta = (
        "named_struct('hour', opened, 'change', int(is_first), 'is_opening', true)"
    )
    action_delta = "named_struct('hour', greatest(opened, acted), 'change', step, 'is_opening', false)"
    return (
        history.selectExpr(f"inline(array({opening_delta}, {action_delta}))")
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or("is_opening").alias("has_opening"),
        )
    )


def case_files(silver: DataFrame, sar_reviews: DataFrame) -> DataFrame:
    """Summarise pending cases per account and day, listing them in time order with the triggered risk factors."""
    pending_cases = with_case_status(silver.filter(is_sar()), sar_reviews).filter(
        F.col("sar_status") == PENDING
    )
    sorted_cases = F.sort_array(
        F.collect_list(F.struct("event_timestamp", "receipt_id", "transaction_id"))
    )
    reasons = F.array_compact(
        F.array(*(F.when(F.max(name) > 0, name) for name in sorted(FACTORS)))
    )
    return (
        with_factors(pending_cases)
        .groupBy("account_id_hash", utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("case_count"),
            F.sum("amount_gbp").alias("total_amount_gbp"),
            F.max("risk_score").alias("max_risk_score"),
            sorted_cases["transaction_id"].alias("transaction_ids"),
            reasons.alias("reasons"),
        )
    )

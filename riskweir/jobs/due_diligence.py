"""Maintain the due diligence table: the current state of every transaction that has ever been high-value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.operators.rules import HIGH_VALUE_GBP
from riskweir.operators.scoring import is_high_value
from riskweir.operators.skew import lookup_join
from riskweir.operators.tiers import has_delivery_grain
from riskweir.schemas import MESSAGE_KEY, RISK_RESULT_FIELDS
from riskweir.sources.keyed import KeyedTable
from riskweir.sources.scratch import Stage
from riskweir.sources.table import Table, Version

_CURRENT_STATE_COLUMNS = (
    "account_id_hash",
    "counterparty_iban_hash",
    "amount_gbp",
    "transaction_type",
    "event_timestamp",
    *RISK_RESULT_FIELDS,
)


def update_due_diligence(
    silver: Table, target: KeyedTable, threshold_gbp: float = HIGH_VALUE_GBP
) -> int:
    """Incrementally upsert from silver into ``target``, and return the number of entries inserted or updated.

    The target tracks the last processed silver version. Only transactions with rows written since then are
    recomputed, and only changed entries are written. A correction or a higher threshold never removes a
    transaction; its ``still_high_value`` becomes false instead.
    """
    current = silver.version()
    progress_key = f"silver from {float(threshold_gbp)} GBP"
    silver_df = silver.read(current.number)
    last_seen = target.table.version().last_batches.get(progress_key, 0)
    batch = (progress_key, current.number)
    if not target.table.exists():
        flagged_ids = (
            silver_df.filter(is_high_value(threshold_gbp))
            .select("transaction_id")
            .distinct()
        )
        return target.upsert(
            _entries(silver_df, flagged_ids, threshold_gbp),
            check_keys=False,
            batch=batch,
        )
    existing = target.read()
    with Stage(
        _get_affected_ids(
            _read_rows_since_version(silver, last_seen, current),
            existing,
            threshold_gbp,
        )
    ) as affected:
        if last_seen == current.number and not affected.count:
            return 0
        changes = _changes(_entries(silver_df, affected.rows, threshold_gbp), existing)
        return target.upsert(changes, check_keys=False, batch=batch)


def _read_rows_since_version(
    silver: Table, since_version: int, current: Version
) -> DataFrame:
    """Read the parts added after ``since_version``, or all rows if that version has been removed."""
    try:
        previous_parts = set(silver.version(since_version).parts)
    except FileNotFoundError:
        previous_parts = set()
    return silver.scan(
        current.schema, [part for part in current.parts if part not in previous_parts]
    )


def _get_affected_ids(
    new_rows: DataFrame, existing: DataFrame, threshold_gbp: float
) -> DataFrame:
    """Return the ids flagged or corrected by new rows, plus those last evaluated against a different threshold."""
    flagged_ids = new_rows.filter(is_high_value(threshold_gbp)).select("transaction_id")
    corrected_ids = existing.select("transaction_id").intersect(
        new_rows.select("transaction_id").distinct()
    )
    stale_ids = existing.filter(F.col("threshold_gbp") != threshold_gbp).select(
        "transaction_id"
    )
    return flagged_ids.union(corrected_ids).union(stale_ids).distinct()


def _entries(silver_df: DataFrame, ids: DataFrame, threshold_gbp: float) -> DataFrame:
    """Aggregate all rows for each id into one entry. The latest row by event time may arrive before the flagged one."""
    is_high = is_high_value(threshold_gbp)
    tiebreakers = MESSAGE_KEY if has_delivery_grain(silver_df) else ["receipt_id"]
    state = F.struct(is_high.alias("still_high_value"), *_CURRENT_STATE_COLUMNS)
    return (
        lookup_join(silver_df, ids, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.min(F.when(is_high, F.col("enqueued_time"))).alias("flagged_at"),
            F.max(F.when(is_high, F.col("amount_gbp"))).alias("peak_amount_gbp"),
            F.max_by(state, F.struct("event_timestamp", *tiebreakers)).alias("state"),
        )
        .select("transaction_id", "flagged_at", "peak_amount_gbp", "state.*")
        .withColumn("threshold_gbp", F.lit(float(threshold_gbp)))
    )


def _changes(entries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or changed entries, keeping the first flag time and peak amount even if silver rows were deleted."""
    before = existing.select(
        "transaction_id", F.struct(*entries.columns).alias("before")
    )
    return (
        entries.join(before, "transaction_id", "left")
        .withColumn("flagged_at", F.least("flagged_at", "before.flagged_at"))
        .withColumn(
            "peak_amount_gbp", F.greatest("peak_amount_gbp", "before.peak_amount_gbp")
        )
        .filter(~F.struct(*entries.columns).eqNullSafe(F.col("before")))
        .drop("before")
    )

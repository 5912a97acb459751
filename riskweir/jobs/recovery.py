"""Recovery of transactions that the streaming job did not write to silver."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.jobs.gold import queue_cases, refresh_hours
from riskweir.operators.cases import get_latest_dead_letter_decisions
from riskweir.operators.consumer_log import with_read_counts
from riskweir.operators.rules import STANDARD_RULES, RiskRules
from riskweir.operators.skew import lookup_join
from riskweir.operators.tiers import (
    MESSAGE_SILVER_FIELDS,
    validate_and_score_messages,
    get_latest_transactions,
    silver_rows,
)
from riskweir.schemas import ENVELOPE_FIELDS, MESSAGE_KEY, RISK_RESULT_FIELDS
from riskweir.sources.lake import Lake
from riskweir.sources.merge import update_column
from riskweir.sources.scratch import Stage, materialize
from riskweir.sources.table import Table, side_by_side

log = logging.getLogger(__name__)


def reconcile(
    lake: Lake,
    commits: DataFrame,
    salt: Salt,
    rules: RiskRules = STANDARD_RULES,
    *,
    since: date | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Backfill valid bronze transactions that are missing from silver, and update gold accordingly.

    If ``since`` is set, only ingest dates on or after it are scanned. Returns the recovered rows with a
    ``cause``: UNREAD if no commit covers the message, otherwise LATE.
    """
    silver = lake.silver.read()
    bronze = lake.bronze.read()
    if since:
        bronze = bronze.filter(F.col("ingest_date") >= since)
    valid = silver_rows(
        validate_and_score_messages(
            _find_missing_messages(bronze, silver), salt, rules, lenient=lenient
        )
    )
    missing = Stage(
        get_latest_transactions(
            lookup_join(valid, _transaction_ids(silver), "transaction_id", "left_anti")
        )
    )
    recovered = missing.rows.select(*MESSAGE_SILVER_FIELDS)
    if missing.count:
        updated_silver = silver.unionByName(recovered)
        changed_times = recovered.select("event_timestamp")
        gold_updates = {
            "kpi_rows": partial(
                refresh_hours, lake.fraud_kpis, updated_silver, changed_times
            ),
            "cases_queued": partial(queue_cases, lake.sar_queue, recovered),
        }
        side_by_side(lake.spark, gold_updates)
        # Append to silver last, so that a retry after a failure finds the same rows and repeats the gold updates.
        lake.silver.append(recovered)
    log.info("reconciliation recovered %d transactions", missing.count)
    return recovered.join(
        with_read_counts(recovered.select(*MESSAGE_KEY), commits), list(MESSAGE_KEY)
    ).selectExpr(*MESSAGE_SILVER_FIELDS, "IF(reads = 0, 'UNREAD', 'LATE') AS cause")


def replay_dead_letters(
    lake: Lake, reviews: DataFrame, salt: Salt, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Append operator-corrected dead letters to silver, skipping transactions that already exist.

    Returns each corrected message with its ``outcome``: REPLAYED, DUPLICATE or STILL_INVALID. If a transaction has
    several valid fixes, the one with the lowest review ID is replayed.
    """
    fixes = (
        get_latest_dead_letter_decisions(reviews)
        .filter("decision = 'FIXED'")
        .withColumnRenamed("corrected_body", "body")
    )
    envelopes = lake.dead_letters.read().select(*ENVELOPE_FIELDS).distinct()
    corrected = materialize(
        validate_and_score_messages(
            envelopes.join(fixes, list(MESSAGE_KEY)), salt, rules
        ).select(*MESSAGE_SILVER_FIELDS, "review_id", "failure_category")
    )
    to_replay = (
        corrected.filter("failure_category IS NULL")
        .groupBy("transaction_id")
        .agg(F.min("review_id").alias("chosen_review"))
        .join(_transaction_ids(lake.silver.read()), "transaction_id", "left_anti")
    )
    outcome = (
        F.when(F.col("failure_category").isNotNull(), "STILL_INVALID")
        .when(F.col("review_id") == F.col("chosen_review"), "REPLAYED")
        .otherwise("DUPLICATE")
    )
    results = materialize(
        lookup_join(corrected, to_replay, "transaction_id", "left").withColumn(
            "outcome", outcome
        )
    )
    log.info(
        "replayed %d dead letters",
        lake.silver.append(silver_rows(results.filter("outcome = 'REPLAYED'"))),
    )
    return results.selectExpr(
        *MESSAGE_KEY,
        "review_id",
        "outcome",
        "transaction_id",
        "amount_gbp",
        *(
            f"IF(outcome = 'REPLAYED', {name}, NULL) AS {name}"
            for name in RISK_RESULT_FIELDS
        ),
    )


def record_reviews(dead_letters: Table, reviews: DataFrame) -> int:
    """Set each dead letter's review status to the latest operator decision; return the number of rows updated."""
    decisions = get_latest_dead_letter_decisions(reviews).withColumnRenamed(
        "decision", "review_status"
    )
    return update_column(dead_letters, "review_status", decisions, MESSAGE_KEY)


def _find_missing_messages(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return bronze messages missing from silver. Anti-joining on the message key avoids parsing other bodies."""
    bronze_keys, silver_keys = (
        df.select(*MESSAGE_KEY).distinct() for df in (bronze, silver)
    )
    missing_keys = materialize(
        bronze_keys.join(silver_keys, list(MESSAGE_KEY), "left_anti")
    )
    return bronze.join(missing_keys, list(MESSAGE_KEY), "left_semi")


def _transaction_ids(silver: DataFrame) -> DataFrame:
    return silver.select("transaction_id").distinct()

"""Sessionize streaming payments by account.

A payment stays in streaming state only until its window closes. Emitted payments are merged with the open
sessions, which are stored in their own table partition. This lets analysts query sessions in progress, and
the stream never rereads or rewrites a closed session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweir.functions.calendar import MINUTE, floor_to, micros_between
from riskweir.functions.salt import Salt
from riskweir.operators.privacy import pseudonymise
from riskweir.operators.rules import STANDARD_RULES, RiskRules
from riskweir.operators.scoring import score_events
from riskweir.sources.table import Table
from riskweir.streaming.alerts import LATENESS_MINUTES, timely_payments
from riskweir.streaming.queries import TRIGGER_INTERVAL, get_batch_key, cached, start
from riskweir.streaming.windows import closed_windows

STATUS = "session_status"


def start_account_sessions(
    payments: DataFrame,
    table: Table,
    checkpoint: str,
    salt: Salt,
    interval: str | None = TRIGGER_INTERVAL,
    *,
    gap_minutes: int = 30,
    update_minutes: int = 5,
    rules: RiskRules = STANDARD_RULES,
    lateness_minutes: int = LATENESS_MINUTES,
) -> StreamingQuery:
    """Maintain one row per session in a table partitioned by ``STATUS``.

    A session ends after more than ``gap_minutes`` of inactivity.
    """
    if table.partition_by != STATUS:
        raise ValueError(f"the table of sessions must be partitioned by {STATUS}")
    gap_micros = gap_minutes * MINUTE
    on_time_df = pseudonymise(
        timely_payments(score_events(payments, rules), lateness_minutes), salt
    )
    columns = [
        "account_id_hash",
        "amount_gbp",
        "risk_score",
        F.unix_micros("event_timestamp").alias("at"),
    ]
    receipts_df = closed_windows(
        on_time_df,
        F.window("event_timestamp", f"{update_minutes} minutes"),
        ["receipt_id"],
        columns,
    )
    table.declare(
        _aggregate_by_time_bucket(receipts_df, gap_micros)
        .withColumn(STATUS, F.lit("OPEN"))
        .schema
    )

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = get_batch_key(batch_df, batch_id)
        with cached(batch_df):
            max_window_end = batch_df.agg(F.unix_micros(F.max("window.end"))).first()[0]
            if max_window_end is None or table.holds(batch_key):
                return
            version = table.version()
            open_parts = [name for name in version.parts if name.endswith("=OPEN")]
            partial_sessions_df = _aggregate_by_time_bucket(
                batch_df, gap_micros
            ).unionByName(table.scan(version.schema, open_parts).drop(STATUS))
            status = F.when(
                F.unix_micros("session_end") + gap_micros >= max_window_end, "OPEN"
            ).otherwise("CLOSED")
            load = table.write(
                _merge_sessions(partial_sessions_df, gap_micros).withColumn(
                    STATUS, status
                )
            )
        table.publish([load], dropping=open_parts, batch=batch_key)

    return start(
        receipts_df,
        receipts_df.writeStream.foreachBatch(update_sessions),
        checkpoint,
        interval,
    )


def _aggregate_by_time_bucket(receipts_df: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate each account's payments into time buckets of width ``gap_micros``.

    No gap within a bucket can end a session, so the merge needs only one row per bucket, even for hot accounts.
    """
    return (
        receipts_df.groupBy(
            "account_id_hash", floor_to(F.col("at"), gap_micros).alias("slot")
        )
        .agg(
            F.timestamp_micros(F.min("at")).alias("session_start"),
            F.timestamp_micros(F.max("at")).alias("session_end"),
            F.count("*").alias("payment_count"),
            F.sum("amount_gbp").alias("total_amount_gbp"),
            F.max("risk_score").alias("max_risk_score"),
        )
        .drop("slot")
    )


def _merge_sessions(sessions_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each account's sessions that are at most ``gap_micros`` apart."""
    window_seconds = (
        micros_between("session_start", "session_end") + gap_micros
    ) * F.expr("0.000001BD")
    return (
        sessions_df.groupBy(
            "account_id_hash",
            F.session_window("session_start", F.make_interval(secs=window_seconds)),
        )
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("payment_count").alias("payment_count"),
            F.sum("total_amount_gbp").alias("total_amount_gbp"),
            F.max("max_risk_score").alias("max_risk_score"),
        )
        .drop("session_window")
    )

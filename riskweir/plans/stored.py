"""Plans that load the feeds into stored tables and run a deployment's recurring jobs on them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.config import Limits
from riskweir.functions.calendar import utc_hour
from riskweir.functions.salt import Salt
from riskweir.jobs import chain
from riskweir.jobs.due_diligence import update_due_diligence
from riskweir.jobs.gold import update_case_statuses, run_gold
from riskweir.jobs.monitor import Evidence, run_monitor
from riskweir.jobs.recovery import record_reviews
from riskweir.jobs.rescoring import rescore_history
from riskweir.jobs.tracing import process_trace_requests
from riskweir.jobs.upkeep import run_upkeep
from riskweir.operators.kpis import KPI_KEYS
from riskweir.operators.rules import HIGH_VALUE_GBP, get_latest_valid_rules_json
from riskweir.operators.scoring import is_sar, with_factors, with_score_and_label
from riskweir.operators.skew import lookup_join
from riskweir.operators.tiers import validate_and_score_messages, dead_letter_rows
from riskweir.operators.validation import is_complete
from riskweir.plans.inputs import (
    DEMO_SALT,
    HISTORY_CUT_OFF,
    arrived_before,
    create_temp_deployment,
    write_temp_json,
    create_temp_lake,
    silver,
)
from riskweir.schemas import MESSAGE_KEY, RISK_RESULT_FIELDS
from riskweir.sources.broker import read_backlog_stream
from riskweir.sources.feeds import get_max_enqueued_time, read_feed, read_messages
from riskweir.sources.files import RunFileManager
from riskweir.sources.lake import Lake
from riskweir.sources.scratch import WRITE_OPTIONS, Stage, new_scratch_path
from riskweir.streaming.ingest import start_ingest

# Timestamp and amount SQL expressions for each dashboard view.
_VIEW_SUMMARY_COLUMNS = {
    "vw_fraud_kpis": ("hour_bucket", "total_amount_gbp"),
    "vw_sar_queue": ("sar_triggered_at", "amount_gbp"),
    "vw_dead_letter": ("captured_at", "double(NULL)"),
    "vw_executive_summary": (
        "timestamp_seconds(unix_date(report_date) * 86400L)",
        "total_value_gbp",
    ),
}
_CYCLE_REPORT_SCHEMA = """cycle_number int, as_of timestamp, expired_rows bigint, bronze_rows bigint,
    transaction_count bigint, oldest_readable_cycle int"""
# Micro-batches read whole files, so each file must be small relative to the batch size.
_MESSAGES_PER_FILE = 25_000


def dashboard_catalog(
    spark: SparkSession, data_dir: str, cut_off: datetime = HISTORY_CUT_OFF
) -> DataFrame:
    """Create the four dashboard views once and summarise them from another session as their tables change.

    Stage 1 loads the arrivals and reviews before ``cut_off``. Stage 2 loads the rest, then compacts and vacuums
    the tables. Cases and dead letters are timestamped with their ``enqueued_time``.
    """
    lake = create_temp_lake(spark)
    reader_session = spark.newSession()
    is_history = arrived_before(cut_off)
    sar_reviews_df, dead_letter_reviews_df = (
        read_feed(spark, data_dir, name)
        for name in ("sar_reviews", "dead_letter_reviews")
    )
    rejected_df = dead_letter_rows(
        validate_and_score_messages(read_messages(spark, data_dir), DEMO_SALT)
    )

    def load_batch(
        payments_df: DataFrame,
        dead_letters_df: DataFrame,
        sar_reviews_df: DataFrame,
        dead_letter_reviews_df: DataFrame,
    ) -> None:
        lake.silver.append(payments_df)
        lake.dead_letters.append(
            dead_letters_df.withColumn("captured_at", F.col("enqueued_time"))
        )
        run_gold(lake, triggered_at=F.col("enqueued_time"))
        update_case_statuses(lake.sar_queue, sar_reviews_df)
        record_reviews(lake.dead_letters, dead_letter_reviews_df)

    with (
        Stage(silver(spark, data_dir)) as staged_payments,
        Stage(rejected_df) as staged_dead_letters,
    ):
        historical_reviews = sar_reviews_df.filter(
            F.col("acted_at") < cut_off
        ), dead_letter_reviews_df.filter(F.col("reviewed_at") < cut_off)
        load_batch(
            staged_payments.rows.filter(is_history),
            staged_dead_letters.rows.filter(is_history),
            *historical_reviews,
        )
        chain.create_dashboard_views(lake, as_of=cut_off)
        initial_summary = _summarise_views(reader_session, lake.database, stage=1)
        load_batch(
            staged_payments.rows.filter(~is_history),
            staged_dead_letters.rows.filter(~is_history),
            sar_reviews_df,
            dead_letter_reviews_df,
        )
    chain.compact_and_vacuum_tables(
        spark,
        chain.gold_sort_columns(lake) | {lake.dead_letters: "enqueued_time"},
        retention=timedelta(0),
    )
    return spark.createDataFrame(
        pa.concat_tables(
            [initial_summary, _summarise_views(reader_session, lake.database, stage=2)]
        )
    )


def scheduled_upkeep(
    spark: SparkSession, data_dir: str, ages_hours: Sequence[int] = (400, 200, 100, 0)
) -> DataFrame:
    """Run load and maintenance cycles as of ``ages_hours`` before the last arrival, and report table state after each.

    Each cycle reopens the tables, processes messages up to its as-of time through to the dashboards, expires bronze
    rows and vacuums outdated gold versions.
    """
    messages = read_feed(spark, data_dir, "broker_messages")
    root = new_scratch_path(spark, "lake")
    if messages.isEmpty():
        return spark.createDataFrame([], _CYCLE_REPORT_SCHEMA)
    max_enqueued_time = get_max_enqueued_time(messages)
    cycle_times = [max_enqueued_time - timedelta(hours=age) for age in ages_hours]
    is_ingested = F.lit(False)
    cycle_by_kpi_version = {}
    report_rows = []
    with _temp_landing_dir(spark) as landing_dir:
        for cycle, as_of in enumerate(cycle_times, start=1):
            lake, has_arrived = (
                Lake.under(spark, root, as_of),
                F.col("enqueued_time") <= as_of,
            )
            _append_and_ingest(
                read_messages(spark, data_dir).filter(has_arrived & ~is_ingested),
                landing_dir,
                lake,
                f"{root}/checkpoint",
                DEMO_SALT,
            )
            is_ingested |= has_arrived
            chain.record_run(lake, "gold", chain.publish_gold(lake))
            cycle_by_kpi_version[lake.fraud_kpis.version().number] = cycle
            expired_rows = run_upkeep(lake, as_of)["expired_rows"]
            transaction_count = (
                lake.fraud_kpis.read().agg(F.sum("transaction_count")).first()[0] or 0
            )
            oldest_readable_cycle = min(
                cycle_by_kpi_version[version]
                for version in lake.fraud_kpis.version_numbers()
                if version in cycle_by_kpi_version
            )
            report_rows.append(
                (
                    cycle,
                    as_of,
                    expired_rows,
                    lake.bronze.rows_in_storage(),
                    transaction_count,
                    oldest_readable_cycle,
                )
            )
    return spark.createDataFrame(report_rows, _CYCLE_REPORT_SCHEMA)


def due_diligence_list(
    spark: SparkSession,
    data_dir: str,
    salt: Salt = DEMO_SALT,
    threshold_gbp: float = HIGH_VALUE_GBP,
    cut_off: datetime = HISTORY_CUT_OFF,
) -> DataFrame:
    """Return the current state of every transaction that was ever high-value, updated after each of two loads."""
    lake = create_temp_lake(spark)
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    # Messages with a null enqueued_time go into the second load.
    messages = read_messages(spark, data_dir)
    is_history = arrived_before(cut_off).eqNullSafe(True)
    with _temp_landing_dir(spark) as landing_dir:
        for batch_filter in (is_history, ~is_history):
            _append_and_ingest(
                messages.filter(batch_filter), landing_dir, lake, checkpoint_dir, salt
            )
            update_due_diligence(lake.silver, lake.due_diligence, threshold_gbp)
    return lake.due_diligence.read().drop("threshold_gbp")


def subject_trace(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Run the full pipeline, then find all stored messages matching the account IDs and IBANs in trace requests."""
    deployment = create_temp_deployment(spark, data_dir)
    chain.run_pipeline(spark, deployment, salt)
    lake = deployment.lake(spark)
    process_trace_requests(lake, read_feed(spark, data_dir, "subject_requests"), salt)
    return lake.trace_findings.read()


def service_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily log of alert limit and service target breaches, for both the default and halved limits."""
    limit_overrides = {
        "default": {},
        "strict": {name: limit / 2 for name, limit in asdict(Limits()).items()},
    }
    profiles = {
        name: Limits.load(spark, write_temp_json(spark, values))
        for name, values in limit_overrides.items()
    }
    breach_log = create_temp_lake(spark).breach_log
    required_columns = ["event_timestamp", "enqueued_time", "risk_label"]
    scored_df = validate_and_score_messages(read_messages(spark, data_dir), DEMO_SALT)
    is_rejected = F.col("failure_category").isNotNull()
    with (
        Stage(
            silver(spark, data_dir)
            .filter(is_sar())
            .select("transaction_id", *required_columns)
        ) as staged_cases,
        Stage(
            scored_df.filter(is_sar() | is_rejected).select(
                *MESSAGE_KEY, "failure_category", *required_columns
            )
        ) as staged_sar_or_rejected,
    ):
        evidence = Evidence(
            receipts=read_feed(spark, data_dir, "payments").filter(is_complete()),
            transactions=staged_cases.rows,
            reviews=read_feed(spark, data_dir, "sar_reviews"),
            messages=read_feed(spark, data_dir, "broker_messages"),
            deliveries=staged_sar_or_rejected.rows.filter(~is_rejected),
            dead_letters=staged_sar_or_rejected.rows.filter(is_rejected),
            commits=read_feed(spark, data_dir, "stream_commits"),
        )
        run_monitor(evidence, profiles, breach_log)
    return breach_log.read()


def rescore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all history and reviews, rescore with the latest valid rule set, and return each transaction's state."""
    lake = create_temp_lake(spark)
    lake.silver.append(silver(spark, data_dir))
    run_gold(lake)
    update_case_statuses(lake.sar_queue, read_feed(spark, data_dir, "sar_reviews"))
    if rules_json := get_latest_valid_rules_json(
        read_feed(spark, data_dir, "rule_sets")
    ):
        rescore_history(lake, rules_json)
    comparison_df = with_score_and_label(
        with_factors(lake.silver.read()), names=("old_score", "old_label")
    )
    with_cases_df = comparison_df.join(
        lake.sar_queue.read().select("transaction_id", "sar_status"),
        "transaction_id",
        "left",
    )
    kpi_counts_df = lake.fraud_kpis.read().selectExpr(
        *KPI_KEYS, "transaction_count AS kpi_count"
    )
    with_counts_df = lookup_join(
        with_cases_df.withColumn("hour_bucket", utc_hour("event_timestamp")),
        kpi_counts_df,
        KPI_KEYS,
        "left",
    )
    return with_counts_df.select(
        "transaction_id", "old_label", *RISK_RESULT_FIELDS, "sar_status", "kpi_count"
    )


@contextmanager
def _temp_landing_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a landing directory for broker messages, deleting it on exit because they contain raw identifiers."""
    file_manager = RunFileManager(spark)
    landing_dir = file_manager.new_folder(f"{new_scratch_path(spark, 'inbox')}-")
    try:
        yield landing_dir
    finally:
        file_manager.remove(landing_dir)


def _append_and_ingest(
    messages: DataFrame, landing_dir: str, lake: Lake, checkpoint_dir: str, salt: Salt
) -> None:
    """Append messages to the landing directory and ingest all files not yet recorded in the checkpoint."""
    messages.write.options(
        **WRITE_OPTIONS, maxRecordsPerFile=_MESSAGES_PER_FILE
    ).parquet(landing_dir, mode="append")
    start_ingest(
        read_backlog_stream(lake.spark, landing_dir),
        lake,
        checkpoint_dir,
        salt,
        interval=None,
    ).awaitTermination()


def _summarise_views(
    reader_session: SparkSession, database: str, stage: int
) -> pa.Table:
    """Eagerly query each view by name and return its row count, latest timestamp and total amount."""
    summary_dfs = (
        reader_session.table(f"{database}.{view}").selectExpr(
            f"{stage} AS stage",
            f"'{view}' AS view_name",
            "count(*) AS row_count",
            f"max({timestamp_expr}) AS newest_at",
            f"sum({amount_expr}) AS value_gbp",
        )
        for view, (timestamp_expr, amount_expr) in _VIEW_SUMMARY_COLUMNS.items()
    )
    return reduce(DataFrame.union, summary_dfs).toArrow()

"""Configure jobs from the deployment settings and run the end-to-end pipeline from broker to dashboards."""

import json
import logging
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweir.config import Settings
from riskweir.functions.salt import Salt
from riskweir.jobs.gold import run_gold
from riskweir.jobs.layout import TARGET_FILE_BYTES, compact
from riskweir.operators import dashboards
from riskweir.operators.parsing import messages_to_payments
from riskweir.operators.rules import load_rules
from riskweir.schemas import FEED_SCHEMAS
from riskweir.sources import broker
from riskweir.sources.lake import Lake
from riskweir.sources.table import Table, side_by_side
from riskweir.streaming import alerts
from riskweir.streaming.ingest import OUTPUTS, start_case_queue, start_ingest
from riskweir.streaming.sessions import start_account_sessions

log = logging.getLogger(__name__)


def run_pipeline(spark: SparkSession, settings: Settings, salt: Salt) -> dict[str, int]:
    """Ingest all pending messages, update and compact gold, create the dashboard views and log the run."""
    lake = settings.lake(spark)
    ingest_counts = Counter(dict.fromkeys(OUTPUTS, 0))
    start_configured_ingest(
        lake, settings, salt, until_drained=True, on_batch=ingest_counts.update
    ).awaitTermination()
    counts = dict(ingest_counts) | publish_gold(lake, settings.target_file_bytes)
    record_run(lake, "chain", counts)
    return counts


def publish_gold(
    lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Merge silver changes into both gold tables, compact them and create the dashboard views."""
    counts = run_gold(lake)
    _compact(lake.spark, gold_sort_columns(lake), target_file_bytes)
    create_dashboard_views(lake)
    return counts


def start_configured_ingest(
    lake: Lake,
    settings: Settings,
    salt: Salt,
    *,
    until_drained: bool = False,
    on_batch: Callable[[dict[str, int]], None] | None = None,
) -> StreamingQuery:
    """Start the ingest stream from the broker to the bronze, silver, dead-letter and consumer log tables."""
    return start_ingest(
        settings.messages(lake.spark),
        lake,
        settings.checkpoint("ingest"),
        salt,
        None if until_drained else settings.trigger_interval,
        rules=load_rules(lake.spark, settings.rules_file),
        lenient=settings.lenient_parsing,
        log_commits=True,
        lag_limit_seconds=settings.lag_limit_seconds,
        on_batch=on_batch,
    )


def start_configured_alerts(
    spark: SparkSession, settings: Settings, salt: Salt, *, until_drained: bool = False
) -> list[StreamingQuery]:
    """Start the case queue and session streams, and the KPI and alert streams that write to ``lake.live`` tables.

    Overdue cases are monitored only if ``settings.reviews_folder`` is set.
    """
    messages = settings.messages(spark)
    rules = load_rules(spark, settings.rules_file)
    payments = messages_to_payments(messages, lenient=settings.lenient_parsing)
    lateness = settings.watermark_minutes
    outputs = {
        "hourly_kpis": alerts.live_hourly_kpis(payments, rules, lateness),
        "high_value_spikes": alerts.high_value_spikes(
            payments, settings.high_value_spike_limit, lateness
        ),
        "dead_letter_spikes": alerts.dead_letter_spikes(
            messages, settings.dead_letter_spike_limit, lateness
        ),
        "busy_accounts": alerts.busy_accounts(
            payments, salt, lateness_minutes=lateness
        ),
        "card_testing": alerts.card_testing_pairs(
            payments, salt, lanes=settings.card_testing_lanes, lateness_minutes=lateness
        ),
        "untimely_payments": alerts.untimely_payments(payments, salt, lateness),
    }
    if settings.reviews_folder:
        reviews = broker.folder_stream(
            spark, settings.reviews_folder, schema=FEED_SCHEMAS["sar_reviews"]
        )
        target_minutes = settings.submission_target_minutes
        outputs["overdue_cases"] = alerts.overdue_cases(
            payments, reviews, target_minutes, rules, lateness
        )
    lake = settings.lake(spark)
    interval = None if until_drained else settings.trigger_interval
    queries = [
        output.start(lake.live(name), settings.checkpoint(name), interval)
        for name, output in outputs.items()
    ]
    case_query = start_case_queue(
        messages,
        lake.sar_queue,
        settings.checkpoint("cases"),
        salt,
        interval,
        rules=rules,
        lenient=settings.lenient_parsing,
    )
    session_query = start_account_sessions(
        payments,
        lake.sessions,
        settings.checkpoint("sessions"),
        salt,
        interval,
        rules=rules,
        lateness_minutes=lateness,
    )
    return [*queries, case_query, session_query]


def gold_sort_columns(lake: Lake) -> dict[Table, str]:
    """Map both gold tables to their sort column, the most common lookup key for each."""
    return {lake.fraud_kpis: "hour_bucket", lake.sar_queue: "transaction_id"}


def compact_and_vacuum_gold(lake: Lake, settings: Settings) -> list[str]:
    """Compact small files in the gold tables and vacuum them; return the paths still to be deleted."""
    if lake.due_diligence.needs_folding():
        lake.due_diligence.fold()
    pending_paths = lake.due_diligence.table.vacuum(
        settings.version_retention
    ).left_to_remove
    return [
        *pending_paths,
        *compact_and_vacuum_tables(
            lake.spark,
            gold_sort_columns(lake),
            settings.version_retention,
            settings.target_file_bytes,
        ),
    ]


def compact_and_vacuum_landing(lake: Lake, settings: Settings) -> list[str]:
    """Compact small files in the streaming sink tables and vacuum them. Safe to run while the streams are active."""
    sort_columns = {
        lake.bronze: "enqueued_time",
        lake.silver: "event_timestamp",
        lake.dead_letters: "enqueued_time",
        lake.commits: "committed_at",
        **{table: table.version().schema.names[0] for table in lake.live_tables()},
    }
    return compact_and_vacuum_tables(
        lake.spark, sort_columns, settings.version_retention, settings.target_file_bytes
    )


def compact_and_vacuum_tables(
    spark: SparkSession,
    sort_columns: dict[Table, str],
    retention: timedelta,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact each table, ordered by its sort column, and vacuum it; return the paths still to be deleted."""
    _compact(spark, sort_columns, target_file_bytes)
    return [
        path
        for table in sort_columns
        for path in table.vacuum(retention).left_to_remove
    ]


def create_dashboard_views(
    lake: Lake, as_of: datetime | None = None
) -> dict[str, DataFrame]:
    """Register the four dashboard views in the catalogue. They reflect later changes to the underlying tables.

    The executive view's lookback window ends at ``as_of``, which defaults to query time.
    """
    return {
        "vw_fraud_kpis": dashboards.create_fraud_kpi_view(lake),
        "vw_executive_summary": dashboards.create_executive_summary_view(lake, as_of),
        "vw_sar_queue": dashboards.create_sar_queue_view(lake),
        "vw_dead_letter": dashboards.create_dead_letter_view(lake),
    }


def record_run(lake: Lake, job: str, counts: dict[str, int]) -> None:
    """Append the job name, finish time and row counts to the run log."""
    log.info("%s finished with %s", job, counts)
    entry = {
        "job": F.lit(job),
        "finished_at": F.current_timestamp(),
        "row_counts": F.lit(json.dumps(counts)),
    }
    lake.run_log.append(
        lake.spark.range(0, 1, numPartitions=1).withColumns(entry).drop("id")
    )


def _compact(
    spark: SparkSession, sort_columns: dict[Table, str], target_file_bytes: int
) -> None:
    rewrite = partial(
        compact, target_file_bytes=target_file_bytes, only_small_files=True
    )
    counts = side_by_side(
        spark,
        {
            table.path: partial(rewrite, table, [column])
            for table, column in sort_columns.items()
        },
    )
    log.info("compaction rewrote %s rows", counts)

"""Plans that ingest raw messages, typed payments and CSV exports into the bronze, silver and dead-letter tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.jobs.loading import load_exports, load_silver
from riskweir.jobs.recovery import replay_dead_letters
from riskweir.operators import parsing
from riskweir.operators.dedup import summarise_deliveries
from riskweir.operators.privacy import pseudonymise
from riskweir.operators.tiers import (
    DEAD_LETTER_FIELDS,
    reconcile_daily_totals,
    build_payment_quarantine,
)
from riskweir.operators.validation import split_valid
from riskweir.plans.inputs import DEMO_SALT, create_temp_lake, create_temp_table
from riskweir.schemas import (
    ENVELOPE_FIELDS,
    EVENT_FIELDS,
    HASHED_EVENT_FIELDS,
    MESSAGE_KEY,
    PAYMENT_SILVER_SCHEMA,
    RISK_RESULT_FIELDS,
)
from riskweir.sources import broker, exports
from riskweir.sources.feeds import (
    feed_path,
    read_feed,
    read_messages,
    repartition_if_needed,
)
from riskweir.sources.lake import Lake
from riskweir.sources.scratch import new_scratch_path
from riskweir.streaming.ingest import OUTPUTS, start_ingest
from riskweir.streaming.queries import await_all
from riskweir.streaming.replay import Replay, play

log = logging.getLogger(__name__)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every broker message into event fields, flagging bodies that do not match the schema."""
    return parsing.parse_events(read_messages(spark, data_dir)).select(
        *ENVELOPE_FIELDS, *EVENT_FIELDS, "malformed"
    )


def parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which messages are recovered by lenient parsing, which also accepts amounts and flags sent as strings."""
    return parsing.parse_events(read_messages(spark, data_dir), lenient=True).select(
        *MESSAGE_KEY,
        "transaction_id",
        "amount_gbp",
        "is_international",
        parsing.lenient_parse_outcome().alias("outcome")
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per transaction, with counts that distinguish redeliveries, retries and conflicts."""
    return summarise_deliveries(read_feed(spark, data_dir, "payments"))


def silver_load(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Load the payments into silver, one hashed and scored row per transaction, and quarantine invalid rows."""
    lake = create_temp_lake(spark)
    load_silver(spark.read.parquet(feed_path(data_dir, "payments")), lake, salt)
    return lake.silver.read(schema=PAYMENT_SILVER_SCHEMA)


def payment_quarantine(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Return the payments that fail silver validation, with hashed PII and the first missing field or other reason."""
    return build_payment_quarantine(read_feed(spark, data_dir, "payments"), salt)


def ingest_stream(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Stream the broker messages into the bronze, silver and dead-letter tables, and return silver."""
    return _ingest(spark, feed_path(data_dir, "broker_messages"), salt).silver.read()


def tier_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages, then reconcile daily row counts across the stored tables."""
    lake = _ingest(spark, feed_path(data_dir, "broker_messages"), DEMO_SALT)
    return reconcile_daily_totals(
        lake.bronze.read(), lake.silver.read(), lake.dead_letters.read()
    )


def bronze_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every message to bronze unmodified, and return the table with each body's length and SHA-256 digest."""
    bronze = _ingest(
        spark, feed_path(data_dir, "broker_messages"), DEMO_SALT, ("bronze",)
    ).bronze.read()
    return bronze.selectExpr(
        "* EXCEPT (body)",
        "bigint(length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def dead_letter_stream(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Stream messages missing a mandatory field into the dead-letter table, classified and hashed."""
    lake = _ingest(
        spark, feed_path(data_dir, "broker_messages"), salt, ("dead_letters",)
    )
    return lake.dead_letters.read().drop("captured_at")


def dead_letter_classified(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Build the dead letters in one batch pass, classifying completely unparseable bodies as PARSE_ERROR."""
    _, dead_letters = split_valid(
        parsing.parse_events(read_messages(spark, data_dir)), parse_errors=True
    )
    return (
        pseudonymise(dead_letters, salt)
        .select(*DEAD_LETTER_FIELDS, "malformed")
        .drop("captured_at")
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Ingest the messages, then replay operator-corrected dead letters into silver; return the outcomes."""
    lake = _ingest(
        spark, feed_path(data_dir, "broker_messages"), salt, ("silver", "dead_letters")
    )
    return replay_dead_letters(
        lake, read_feed(spark, data_dir, "dead_letter_reviews"), salt
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Ingest with repeated restarts from the checkpoint, and count each message's rows in the three outputs."""
    lake = create_temp_lake(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    replay = Replay(read_messages(spark, data_dir))

    def start_queries():
        return [start_ingest(replay.stream, lake, checkpoint, salt, interval=None)]

    play([replay], start_queries)
    await_all(start_queries())
    replay.discard()
    tagged_outputs = [
        getattr(lake, name).read().select(*MESSAGE_KEY, F.lit(name).alias("output"))
        for name in OUTPUTS
    ]
    return (
        reduce(DataFrame.union, tagged_outputs)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.expr("count_if(output = 'bronze') AS bronze_rows"),
            F.expr("count_if(output = 'silver') AS silver_rows"),
            F.expr("count_if(output = 'dead_letters') AS dead_letter_rows"),
        )
    )


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export lines as CSV files and load them into a typed table, quarantining invalid lines."""
    export_dir = new_scratch_path(spark, "exports")
    events_table = create_temp_table(spark, "export-events")
    exports.write_export_lines(read_feed(spark, data_dir, "export_lines"), export_dir)
    load_exports(
        export_dir, events_table, create_temp_table(spark, "export-quarantine")
    )
    return events_table.read()


def csv_replay_stream(
    spark: SparkSession,
    data_dir: str,
    salt: Salt = DEMO_SALT,
    batch_size: int = broker.MESSAGES_PER_BATCH,
    limit: int | None = None,
) -> DataFrame:
    """Backfill: publish the accepted export rows as broker messages, ingest them and return silver."""
    lines = repartition_if_needed(
        read_feed(spark, data_dir, "export_lines"), feed_path(data_dir, "export_lines")
    )
    bodies = broker.serialise_events(
        exports.select_accepted_rows(exports.parse_export_lines(lines))
    )
    topic = new_scratch_path(spark, "topic")
    published_count = broker.publish(
        bodies if limit is None else bodies.limit(limit), topic, batch_size
    )
    log.info("published %d messages", published_count)
    return (
        _ingest(spark, topic, salt)
        .silver.read()
        .select(*HASHED_EVENT_FIELDS, *RISK_RESULT_FIELDS)
    )


def _ingest(
    spark: SparkSession, source: str, salt: Salt, outputs: tuple[str, ...] = OUTPUTS
) -> Lake:
    lake = create_temp_lake(spark)
    messages = repartition_if_needed(broker.read_backlog_stream(spark, source), source)
    await_all(
        [
            start_ingest(
                messages,
                lake,
                new_scratch_path(spark, "checkpoint"),
                salt,
                interval=None,
                outputs=outputs,
            )
        ]
    )
    return lake

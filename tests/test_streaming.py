"""Tests for streaming restarts, failures between sink writes, micro-batch boundaries and bounded state."""

import logging
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType, StructType
from riskweir.plans import sql
from riskweir.schemas import BROKER_MESSAGES_SCHEMA
from riskweir.session import session_settings
from riskweir.sources import broker
from riskweir.streaming.ingest import start_ingest
from riskweir.streaming.queries import await_all
from tests.builders import (
    SALT,
    START,
    to_arrow_table,
    timestamp_at,
    deliver,
    make_df,
    message,
)
from tests.comparing import rows_of, run_sql


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def topic(tmp_path):
    return tmp_path / "topic"


@pytest.fixture
def ingest(spark, lake, topic, tmp_path):
    def run_ingest(schema=BROKER_MESSAGES_SCHEMA, **options):
        messages_df = broker.folder_stream(
            spark, str(topic), files_per_batch=1, schema=schema
        )
        await_all(
            [
                start_ingest(
                    messages_df,
                    lake,
                    str(tmp_path / "checkpoint"),
                    SALT,
                    interval=None,
                    **options
                )
            ]
        )

    return run_ingest


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(
        data_dir, sql.load_sql(query_name).replace("count(*) > 50", "count(*) > 0")
    )


def raise_storage_error(*_args, **_kwargs):
    raise OSError("storage is away")


def test_bronze_preserves_raw_bytes_evolves_schema_and_logs_lag(
    lake, topic, ingest, caplog
):
    caplog.set_level(logging.INFO, "riskweir")
    deliver(topic, [message(0, b"\xff\x00")])
    ingest(outputs=["bronze"])
    recent_messages = to_arrow_table(
        "broker_messages", [message(1, None, enqueued_time=datetime.now(UTC))]
    )
    pq.write_table(
        recent_messages.append_column("region", pa.array(["north"])),
        topic / "wider.parquet",
    )
    ingest(
        StructType([*BROKER_MESSAGES_SCHEMA]).add("region", StringType()),
        outputs=["bronze"],
    )
    bronze_df = lake.bronze.read().select("sequence_number", "body", "region")
    assert rows_of(bronze_df) == [(0, b"\xff\x00", None), (1, None, "north")]
    assert [
        record.levelname for record in caplog.records if "lag" in record.message
    ] == ["WARNING", "INFO"]


def test_kafka_records_map_to_broker_message_schema(spark):
    kafka_schema = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = broker.from_kafka_records(
        make_df(spark, kafka_schema, [(b"{}", "payments", 2, 41, START)])
    )
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in BROKER_MESSAGES_SCHEMA
    ]
    assert rows_of(messages_df) == [(2, 41, "41", START, "payments", b"{}")]
    options = broker.build_kafka_options(
        "broker.invalid:9092", "payments", "scoring", broker.MESSAGES_PER_BATCH
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "10000",
    )

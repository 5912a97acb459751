"""Builders for small test inputs. All ids, account numbers and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweir.functions.salt import Salt
from riskweir.operators.tiers import build_silver
from riskweir.schemas import EVENT_FIELDS, FEED_SCHEMAS

SALT_TEXT = "made-up-test-salt"
SALT = Salt(SALT_TEXT)
START = datetime(2025, 3, 1, 10, tzinfo=UTC)
STANDARD_RULES_JSON = (
    Path(__file__).parents[1] / "configs" / "standard_rules.json"
).read_text()

# Field values that make a payment suspicious: high-value, international and in a high-risk category.
SUSPICIOUS_FIELDS = {
    "amount_gbp": 7200.5,
    "is_international": True,
    "merchant_category": "CRYPTO",
}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_payment(receipt_id: int, **overrides) -> dict:
    """Build a low-risk, on-time card payment with optional field overrides."""
    event_time = overrides.get("event_timestamp") or START
    return {
        "receipt_id": receipt_id,
        "transaction_id": f"T{receipt_id}",
        "account_id": "ACC-1",
        "iban": "ZZ01PAYER",
        "counterparty_iban": None,
        "amount_gbp": 20.0,
        "currency": "GBP",
        "transaction_type": "CARD",
        "merchant_category": "GROCERY",
        "country_code": "GB",
        "event_timestamp": event_time,
        "device_id": "DEV-1",
        "ip_country": "GB",
        "is_international": False,
        "enqueued_time": event_time + timedelta(seconds=1),
    } | overrides


def body_of(event: dict) -> bytes:
    return json.dumps(
        {name: event[name] for name in EVENT_FIELDS}, default=datetime.isoformat
    ).encode()


def message(sequence_number: int, body: bytes | str | dict | None, **overrides) -> dict:
    """Build a broker message from raw bytes, a string or a payment."""
    return {
        "partition_id": 0,
        "sequence_number": sequence_number,
        "broker_offset": str(sequence_number * 100),
        "enqueued_time": body["enqueued_time"] if isinstance(body, dict) else START,
        "publisher": "gateway",
        "body": (
            body_of(body)
            if isinstance(body, dict)
            else body.encode() if isinstance(body, str) else body
        ),
    } | overrides


def to_arrow_table(feed_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(FEED_SCHEMAS[feed_name]))


def make_feed_df(
    spark: SparkSession, feed_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(feed_name, rows), FEED_SCHEMAS[feed_name]
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def make_silver_df(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    return build_silver(make_feed_df(spark, "payments", payments), SALT)


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Write one Parquet file per feed and return the directory path. Omitted feeds are written empty."""
    folder.mkdir(exist_ok=True)
    for feed_name in FEED_SCHEMAS:
        pq.write_table(
            to_arrow_table(feed_name, feeds.get(feed_name, [])),
            folder / f"{feed_name}.parquet",
        )
    return str(folder)


def deliver(
    folder: Path, rows: Iterable[dict], feed_name: str = "broker_messages"
) -> None:
    """Write the rows as a new Parquet file in a streaming source directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(feed_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def corrupt_column(path: str, column: str) -> None:
    """Deliberately corrupt a column's data but not its statistics, so that only a scan that skips it can succeed."""
    parquet_file = pq.ParquetFile(path)
    data = bytearray(Path(path).read_bytes())
    chunk = parquet_file.metadata.row_group(0).column(
        parquet_file.schema.names.index(column)
    )
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    data[start : start + chunk.total_compressed_size] = (
        b"\xff" * chunk.total_compressed_size
    )
    Path(path).write_bytes(data)
    Path(path).with_name(f".{Path(path).name}.crc").unlink()

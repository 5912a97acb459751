"""Stream and publish broker messages using Kafka or a directory of Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweir.schemas import BROKER_MESSAGES_SCHEMA, EVENT_FIELDS
from riskweir.sources import files

MESSAGES_PER_BATCH = 10_000
FILES_PER_BATCH = 1_000
# Measured in compressed bytes; parsed messages are about ten times larger.
_BACKLOG_BYTES_PER_CORE = 8 * 2**20

# Use microsecond precision and an explicit offset so timestamps round-trip regardless of session time zone.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}
_ROW_INDEX_MASK = 2**33 - 1


def build_kafka_options(
    servers: str, topic: str, consumer_group: str, messages_per_batch: int
) -> dict[str, str]:
    """Build options that start at the earliest offset, use a dedicated consumer group and fail on data loss."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "groupIdPrefix": consumer_group,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(messages_per_batch),
        "failOnDataLoss": "true",
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the broker message schema, using the topic as the publisher."""
    return records_df.selectExpr(
        "bigint(partition) AS partition_id",
        "offset AS sequence_number",
        "string(offset) AS broker_offset",
        "timestamp AS enqueued_time",
        "topic AS publisher",
        "value AS body",
    )


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    consumer_group: str,
    messages_per_batch: int = MESSAGES_PER_BATCH,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from a Kafka-compatible broker. Requires Spark's Kafka connector on the classpath."""
    reader_options = {
        **build_kafka_options(servers, topic, consumer_group, messages_per_batch),
        # Allow a busy Kafka partition to be split across multiple tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def folder_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    schema: StructType = BROKER_MESSAGES_SCHEMA,
) -> DataFrame:
    """Stream messages from a Parquet file or directory, oldest file first."""
    return _read_file_stream(spark, path, schema, maxFilesPerTrigger=files_per_batch)


def read_backlog_stream(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Like ``folder_stream``, but limit micro-batches by bytes, defaulting to a size the cluster can cache.

    Each batch contains at least one file. Files are read in write order, regardless of message timestamps.
    """
    max_bytes = (
        bytes_per_batch
        or _BACKLOG_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return _read_file_stream(
        spark, path, BROKER_MESSAGES_SCHEMA, maxBytesPerTrigger=max_bytes
    )


def serialise_events(events: DataFrame) -> DataFrame:
    """Serialise each event to a JSON ``body``, with amounts as numbers and flags as booleans."""
    return events.select(
        F.to_json(F.struct(*EVENT_FIELDS), _JSON_OPTIONS).alias("body")
    )


def publish(
    bodies_df: DataFrame,
    folder: str,
    batch_size: int = MESSAGES_PER_BATCH,
    publisher: str = "backfill",
) -> int:
    """Append messages to a ``folder_stream`` directory, at most ``batch_size`` per file, and return the count.

    Each task acts as one broker partition. Sequence numbers continue from the highest already in the directory.
    """
    spark = bodies_df.sparkSession
    start_sequence = 0
    if files.list_directory(spark, folder):
        start_sequence = (
            spark.read.schema(BROKER_MESSAGES_SCHEMA)
            .parquet(folder)
            .agg(F.max("sequence_number") + 1)
            .first()[0]
            or 0
        )
    sequenced_df = bodies_df.select(
        F.spark_partition_id().cast("bigint").alias("partition_id"),
        (
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + start_sequence
        ).alias("sequence_number"),
        F.current_timestamp().alias("enqueued_time"),
        F.lit(publisher).alias("publisher"),
        F.col("body").cast("binary"),
    )
    messages_df = sequenced_df.withColumn(
        "broker_offset", F.col("sequence_number").cast("string")
    )
    observation = Observation()
    writer = (
        messages_df.select(*BROKER_MESSAGES_SCHEMA.names)
        .observe(observation, F.count("*").alias("messages"))
        .write
    )
    writer.option("maxRecordsPerFile", batch_size).parquet(folder, mode="append")
    return observation.get["messages"]


def publish_to_kafka(
    bodies_df: DataFrame,
    servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> int:
    """Publish messages to a Kafka-compatible broker with at-least-once delivery and return the count."""
    observation = Observation()
    writer = (
        bodies_df.selectExpr("body AS value")
        .observe(observation, F.count("*").alias("messages"))
        .write.format("kafka")
    )
    writer.options(
        **{"kafka.bootstrap.servers": servers, "topic": topic, **(options or {})}
    ).save()
    return observation.get["messages"]


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **limit: int
) -> DataFrame:
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so wrap the name in braces to match just this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**limit).parquet(path)

"""Input feed readers. Each feed is a Parquet file or directory directly under the data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.functions.calendar import from_micros
from riskweir.schemas import FEED_SCHEMAS
from riskweir.sources import files

# Parquet files can only be split at row group boundaries, and row groups are rarely smaller than this.
_SPLIT_BYTES = 32 * 1024 * 1024


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition the data read from ``path`` across all cores before expensive per-row processing.

    Skip the shuffle if the input already has enough files or bytes for one split per core.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    disk_usage = files.get_disk_usage(df.sparkSession, path)
    return (
        df.repartition(parallelism)
        if max(disk_usage.files, disk_usage.bytes // _SPLIT_BYTES) < parallelism
        else df
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker messages, repartitioning if needed for parallel parsing."""
    return repartition_if_needed(
        read_feed(spark, data_dir, "broker_messages"),
        feed_path(data_dir, "broker_messages"),
    )


def get_max_enqueued_time(df: DataFrame) -> datetime:
    """Return the latest ``enqueued_time``, or the epoch if empty. Used as the current time for historical data."""
    return from_micros(df.agg(F.unix_micros(F.max("enqueued_time"))).first()[0] or 0)

"""Plans for PII hashing, data subject tracing, leak detection, retention and erasure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.jobs.retention import (
    BRONZE_RETENTION_DAYS,
    erase_subjects,
    expire_bronze,
    rotate_stored_salt,
)
from riskweir.operators.privacy import find_pii_leaks, pseudonymise, trace_subjects
from riskweir.operators.tiers import bronze_rows
from riskweir.plans.inputs import DEMO_SALT, NEXT_DEMO_SALT, create_temp_lake, silver
from riskweir.schemas import PII_FIELDS
from riskweir.sources.feeds import get_max_enqueued_time, read_feed
from riskweir.sources.scratch import materialize


def pii_hashed(spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT) -> DataFrame:
    """Return the payments with their three PII fields replaced by salted hashes."""
    return pseudonymise(read_feed(spark, data_dir, "payments"), salt)


def hash_lookup(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Look up transactions for the account ids and IBANs in trace requests. Requires the salt."""
    return trace_subjects(
        silver(spark, data_dir, salt),
        read_feed(spark, data_dir, "subject_requests"),
        salt,
    )


def salt_rotation(
    spark: SparkSession,
    data_dir: str,
    old: Salt = DEMO_SALT,
    new: Salt = NEXT_DEMO_SALT,
) -> DataFrame:
    """Write silver, rotate its salt from ``old`` to ``new``, and return each transaction's three PII hashes."""
    lake = create_temp_lake(spark)
    lake.silver.append(silver(spark, data_dir, old))
    rotate_stored_salt(lake, read_feed(spark, data_dir, "payments"), old, new)
    return lake.silver.read().select(
        "transaction_id", *(f"{name}_hash" for name in PII_FIELDS)
    )


def pii_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free-text values in silver that contain a raw account id or IBAN, with the identifier redacted."""
    return find_pii_leaks(
        silver(spark, data_dir), read_feed(spark, data_dir, "payments")
    )


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    retention_days: int = BRONZE_RETENTION_DAYS,
) -> DataFrame:
    """Load bronze, delete ingest dates past the retention period, and report row counts per date before and after."""
    messages = read_feed(spark, data_dir, "broker_messages")
    lake = create_temp_lake(spark)
    bronze = lake.bronze
    bronze.append(bronze_rows(messages))
    as_of = as_of or get_max_enqueued_time(messages).date()
    size_aggs = [
        F.count("*").alias("rows_before"),
        F.expr("sum(ifnull(length(body), 0)) AS body_bytes"),
    ]
    stats_before = materialize(bronze.read().groupBy("ingest_date").agg(*size_aggs))
    expire_bronze(lake, as_of, retention_days)
    return stats_before.join(
        bronze.read().groupBy("ingest_date").count(), "ingest_date", "left"
    ).select(
        *stats_before.columns,
        (F.datediff(F.lit(as_of), "ingest_date") > retention_days).alias("expired"),
        F.expr("ifnull(count, 0) AS rows_after"),
    )


def bronze_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, delete messages that reference the subject of an erasure request, and return the erasure log."""
    lake = create_temp_lake(spark)
    lake.bronze.append(bronze_rows(read_feed(spark, data_dir, "broker_messages")))
    erase_subjects(lake, read_feed(spark, data_dir, "subject_requests"))
    return lake.erasure_log.read().drop("status")

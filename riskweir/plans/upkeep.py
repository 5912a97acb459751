"""Plans for merging into stored tables and optimising their file layout."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.jobs import layout
from riskweir.jobs.loading import load_first_versions
from riskweir.operators.tiers import build_silver
from riskweir.plans.inputs import (
    DEMO_SALT,
    HISTORY_CUT_OFF,
    arrived_before,
    create_temp_table,
    silver,
)
from riskweir.schemas import HASHED_EVENT_FIELDS, RISK_RESULT_FIELDS
from riskweir.sources import files
from riskweir.sources.feeds import read_feed
from riskweir.sources.keyed import KeyedTable


def merge_upsert(
    spark: SparkSession,
    data_dir: str,
    salt: Salt = DEMO_SALT,
    cut_off: datetime = HISTORY_CUT_OFF,
) -> DataFrame:
    """Upsert arrivals at or after ``cut_off`` into a table of earlier ones, and report each row's merge action."""
    payments_df = read_feed(spark, data_dir, "payments")
    is_history = arrived_before(cut_off)
    table = KeyedTable(create_temp_table(spark, "silver"), ["transaction_id"])
    table.upsert(build_silver(payments_df.filter(is_history), salt), check_keys=False)
    existing_keys_df = table.read().select(
        "transaction_id", F.lit("UPDATED").alias("merge_action")
    )
    table.upsert(build_silver(payments_df.filter(~is_history), salt))
    merged_df = table.read()
    unchanged_df = merged_df.filter(is_history).withColumn(
        "merge_action", F.lit("KEPT")
    )
    upserted_df = (
        merged_df.filter(~is_history)
        .join(existing_keys_df, "transaction_id", "left")
        .fillna("INSERTED", "merge_action")
    )
    return unchanged_df.unionByName(upserted_df).select(
        *HASHED_EVENT_FIELDS, "receipt_id", *RISK_RESULT_FIELDS, "merge_action"
    )


def merge_insert_only(
    spark: SparkSession, data_dir: str, second_batch_from: str = "export_2025-03"
) -> DataFrame:
    """Load overlapping exports in two batches, split by file name, keeping each transaction's first version."""
    lines_df = read_feed(spark, data_dir, "export_lines")
    table = create_temp_table(spark, "first-versions")
    load_first_versions(
        lines_df.filter(F.col("file_name") < second_batch_from), table, 1
    )
    load_first_versions(
        lines_df.filter(F.col("file_name") >= second_batch_from), table, 2
    )
    return table.read().select(
        "transaction_id",
        "load_batch",
        "file_name",
        "line_number",
        "amount_gbp",
        "transaction_type",
        "event_timestamp",
    )


def silver_clustering(
    spark: SparkSession,
    data_dir: str,
    salt: Salt = DEMO_SALT,
    columns: Sequence[str] = ("account_id_hash", "event_timestamp"),
    file_count: int | None = None,
) -> DataFrame:
    """Cluster silver for data skipping on any of ``columns``, and return each row with its file name.

    By default, the file count is derived from the table size, with a minimum of 64.
    """
    table = create_temp_table(spark, "silver")
    table.append(silver(spark, data_dir, salt))
    estimated_file_count = (
        files.get_disk_usage(spark, table.path).bytes // layout.TARGET_FILE_BYTES
    )
    layout.cluster(table, columns, file_count or max(64, estimated_file_count))
    return layout.with_file_name(table).select(
        "transaction_id",
        "account_id_hash",
        "event_timestamp",
        "amount_gbp",
        "file_name",
    )

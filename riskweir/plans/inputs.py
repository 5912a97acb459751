"""Shared plan helpers: demo salts, silver derived from the payments feed, and temporary storage."""

import json
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.config import Settings
from riskweir.functions.salt import Salt
from riskweir.operators.tiers import build_silver
from riskweir.sources.feeds import feed_path, read_feed
from riskweir.sources.files import RunFileManager
from riskweir.sources.lake import Lake
from riskweir.sources.scratch import new_scratch_path
from riskweir.sources.table import Table

# For sample data only. Pass a secret salt for real data.
DEMO_SALT = Salt("demo-salt")
NEXT_DEMO_SALT = Salt("next-demo-salt")

# Incremental plans treat rows that arrived before this timestamp as the initial historical load.
HISTORY_CUT_OFF = datetime(2025, 4, 1, tzinfo=UTC)


def silver(spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT) -> DataFrame:
    """Build silver directly from the payments feed. Nothing is persisted, and only the required columns are read."""
    return build_silver(read_feed(spark, data_dir, "payments"), salt)


def arrived_before(cut_off: datetime) -> Column:
    return F.col("enqueued_time") < cut_off


def create_temp_lake(spark: SparkSession) -> Lake:
    return Lake.under(spark, new_scratch_path(spark, "lake"))


def create_temp_deployment(spark: SparkSession, data_dir: str) -> Settings:
    """Write and load a config file for an empty deployment that uses the broker messages feed as its source."""
    root = new_scratch_path(spark, "deployment")
    paths = {
        name: f"{root}/{name}" for name in ("bronze", "silver", "gold", "checkpoints")
    }
    source = {"kind": "folder", "path": feed_path(data_dir, "broker_messages")}
    return Settings.load(spark, write_temp_json(spark, paths | {"source": source}))


def write_temp_json(spark: SparkSession, config: Mapping[str, object]) -> str:
    """Write a temporary JSON config file and return its path."""
    path = f"{new_scratch_path(spark, 'configuration')}.json"
    RunFileManager(spark).publish_text(path, json.dumps(config))
    return path


def create_temp_table(spark: SparkSession, name: str, **layout: str) -> Table:
    return Table(spark, new_scratch_path(spark, name), **layout)

"""Deployment settings loaded from JSON. The file names the salt's environment variable, never the salt itself."""

import json
import math
from dataclasses import dataclass, fields
from datetime import timedelta
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from riskweir.functions.salt import Salt
from riskweir.operators.cases import BACKLOG_LIMIT, SUBMISSION_TARGET_MINUTES
from riskweir.operators.consumer_log import DETECTION_TARGET_SECONDS, LAG_LIMIT_SECONDS
from riskweir.sources import broker, files
from riskweir.sources.lake import Lake
from riskweir.streaming.alerts import (
    CARD_TESTING_LANES,
    DEAD_LETTER_SPIKE_LIMIT,
    HIGH_VALUE_SPIKE_LIMIT,
)

_SOURCES = {"folder": broker.folder_stream, "kafka": broker.kafka_stream}


@dataclass(frozen=True, kw_only=True)
class Limits:
    """Service-level targets and alert thresholds. Each must be a finite, non-negative number."""

    detection_target_seconds: float = DETECTION_TARGET_SECONDS
    submission_target_minutes: int = SUBMISSION_TARGET_MINUTES
    lag_limit_seconds: float = LAG_LIMIT_SECONDS
    high_value_spike_limit: int = HIGH_VALUE_SPIKE_LIMIT
    dead_letter_spike_limit: int = DEAD_LETTER_SPIKE_LIMIT
    backlog_limit: int = BACKLOG_LIMIT

    def __post_init__(self) -> None:
        for field in fields(Limits):
            value = getattr(self, field.name)
            if type(value) not in (int, float) or not 0 <= value < math.inf:
                raise ValueError(
                    f"{field.name} must be a number of at least 0, not {value!r}"
                )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load from a JSON file. Missing keys use their defaults; unknown keys raise an error to catch typos."""
        values = json.loads(files.read_text(spark, path))
        if unknown := set(values) - {field.name for field in fields(cls)}:
            raise ValueError(f"{path}: unknown settings {sorted(unknown)}")
        return cls(**values)


@dataclass(frozen=True)
class Settings(Limits):
    """Deployment settings. ``source`` holds a ``kind`` (folder or kafka) and the arguments for its stream reader.

    ``reviews_folder`` is where analyst reviews arrive as Parquet files, and ``database`` is the Spark catalogue
    database that holds the dashboard views.
    """

    source: dict[str, Any]
    bronze: str
    silver: str
    gold: str
    checkpoints: str
    trigger_interval_seconds: int = 10
    watermark_minutes: int = 10
    lenient_parsing: bool = False
    rules_file: str | None = None
    salt_variable: str = "RISKWEIR_SALT"
    target_file_megabytes: int = 128
    version_retention_hours: int = 168
    bronze_retention_days: int = 90
    reviews_folder: str | None = None
    database: str | None = None
    card_testing_lanes: int = CARD_TESTING_LANES

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.source.get("kind") not in _SOURCES:
            raise ValueError(f"source.kind must be one of {sorted(_SOURCES)}")

    @property
    def trigger_interval(self) -> str:
        return f"{self.trigger_interval_seconds} seconds"

    @property
    def target_file_bytes(self) -> int:
        return self.target_file_megabytes * 2**20

    @property
    def version_retention(self) -> timedelta:
        return timedelta(hours=self.version_retention_hours)

    def salt(self) -> Salt:
        return Salt.from_environment(self.salt_variable)

    def lake(self, spark: SparkSession) -> Lake:
        return Lake(
            spark,
            bronze=self.bronze,
            silver=self.silver,
            gold=self.gold,
            database=self.database,
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        kwargs = dict(self.source)
        return _SOURCES[kwargs.pop("kind")](spark, **kwargs)

    def send(self, bodies: DataFrame) -> int:
        """Publish message bodies to the source and return the number sent."""
        source = self.source
        if source["kind"] == "kafka":
            return broker.publish_to_kafka(
                bodies, source["servers"], source["topic"], source.get("options")
            )
        return broker.publish(bodies, source["path"])

    def checkpoint(self, job: str) -> str:
        return f"{self.checkpoints}/{job}"

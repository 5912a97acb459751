"""Data lake table definitions for a single deployment."""

import hashlib
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from riskweir.sources import catalogue, files
from riskweir.sources.keyed import KeyedTable
from riskweir.sources.table import Table


class Lake:
    """The bronze, silver and gold tables.

    Views are registered in ``database`` in the Spark catalog. Its default name is derived from the gold path.
    ``as_of`` replaces the current time as the timestamp of new dashboard table versions, for historical runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        bronze: str,
        silver: str,
        gold: str,
        database: str | None = None,
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.database = (
            database or f"riskweir_{hashlib.sha256(gold.encode()).hexdigest()[:12]}"
        )
        self._gold = gold
        self._as_of = as_of
        self.bronze = Table(
            spark, bronze, partition_by="ingest_date", gather_by="ingest_date"
        )
        self.silver = Table(spark, silver, partition_by="transaction_type")
        self.dead_letters = self._followed(
            "dead_letters", partition_by="failure_category"
        )
        self.commits = Table(spark, f"{gold}/stream_commits")
        self.quarantine = Table(spark, f"{gold}/quarantine")
        self.fraud_kpis = self._followed("fraud_kpis")
        self.sar_queue = self._followed("sar_queue")
        self.case_files = Table(
            spark,
            f"{gold}/case_files",
            partition_by="event_date",
            gather_by="event_date",
            file_format="json",
        )
        self.erasure_log = Table(spark, f"{gold}/erasure_log")
        self.pending_deletions = Table(spark, f"{gold}/pending_deletions")
        self.sessions = Table(spark, f"{gold}/sessions", partition_by="session_status")
        self.due_diligence = KeyedTable(
            Table(spark, f"{gold}/due_diligence"), ["transaction_id"]
        )
        self.trace_findings = Table(spark, f"{gold}/trace_findings")
        self.breach_log = Table(spark, f"{gold}/breach_log")
        self.run_log = Table(spark, f"{gold}/run_log")

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, as_of: datetime | None = None
    ) -> "Lake":
        """Create a lake with all three layers under one root directory."""
        return cls(
            spark,
            bronze=f"{root}/bronze",
            silver=f"{root}/silver",
            gold=f"{root}/gold",
            as_of=as_of,
        )

    def live(self, name: str) -> Table:
        """Return the output table of a streaming report or alert."""
        return Table(self.spark, f"{self._gold}/live/{name}")

    def live_tables(self) -> list[Table]:
        """List the tables written by streaming reports and alerts so far."""
        return [
            self.live(name)
            for name in files.list_directory(self.spark, f"{self._gold}/live")
        ]

    def hashed_tables(self) -> list[Table]:
        """List the tables that may contain hashed identifiers."""
        tables = [
            self.silver,
            self.dead_letters,
            self.quarantine,
            self.sar_queue,
            self.case_files,
            self.sessions,
        ]
        return [*tables, self.due_diligence.table, *self.live_tables()]

    def expose(self, name: str) -> str:
        """Register a view for ``fraud_kpis``, ``sar_queue`` or ``dead_letters`` and return its qualified name."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {self._gold + '/catalogue'!r}"
        )
        catalogue.expose(getattr(self, name), f"{self.database}.{name}")
        return f"{self.database}.{name}"

    def _followed(self, name: str, **table_options: str) -> Table:
        """Return a gold table whose view, once registered, is updated whenever a new version is published."""
        refresh_view = partial(catalogue.repoint, f"{self.database}.{name}")
        return Table(
            self.spark,
            f"{self._gold}/{name}",
            on_publish=refresh_view,
            as_of=self._as_of,
            **table_options,
        )

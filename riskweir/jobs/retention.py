"""Removal of personal data: raw message retention, erasure requests and rotation of a leaked salt.

A run physically deletes only the files it wrote. Files from earlier runs are dropped from their table immediately, but
remain in storage until the storage owner deletes them. Until a later run confirms the deletion, they are listed in
``lake.pending_deletions`` and the related erasures stay PENDING in the erasure log.
"""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.operators.privacy import (
    get_hashed_columns,
    find_messages_to_erase,
    rotate_salt,
    build_hash_mapping,
)
from riskweir.schemas import MESSAGE_KEY
from riskweir.sources.lake import Lake
from riskweir.sources.merge import delete_matching, update_column, upsert
from riskweir.sources.scratch import Stage
from riskweir.sources.table import Cleanup, Table

log = logging.getLogger(__name__)

BRONZE_RETENTION_DAYS = 90
PENDING, ERASED = "PENDING", "ERASED"


def expired_parts(bronze: Table, as_of: date, retention_days: int) -> list[str]:
    """Return the bronze parts whose ingest date is more than ``retention_days`` before ``as_of``."""
    cutoff_date = as_of - timedelta(days=retention_days)
    return [
        name
        for name in bronze.version().parts
        if date.fromisoformat(name.rpartition("=")[2]) < cutoff_date
    ]


def expire_bronze(
    lake: Lake, as_of: date, retention_days: int = BRONZE_RETENTION_DAYS
) -> Cleanup:
    """Drop partitions ingested more than ``retention_days`` before ``as_of``, without reading or rewriting data."""
    if expired := expired_parts(lake.bronze, as_of, retention_days):
        lake.bronze.publish([], dropping=expired)
    return _purge_bronze(lake)


def erase_subjects(lake: Lake, requests: DataFrame) -> Cleanup:
    """Delete every raw message that references the subject of an ERASE request, and record it in the erasure log."""
    with Stage(find_messages_to_erase(lake.bronze.read(), requests)) as to_erase:
        # Write the log first, so that no message is deleted without an audit entry.
        upsert(
            lake.erasure_log,
            to_erase.rows.withColumn("status", F.lit(PENDING)),
            MESSAGE_KEY,
            check_keys=False,
        )
        if to_erase.count:
            delete_matching(lake.bronze, to_erase.rows.select(*MESSAGE_KEY))
    log.info("took %d messages out of bronze", to_erase.count)
    return _purge_bronze(lake)


def rotate_stored_salt(
    lake: Lake, raw_events: DataFrame, old_salt: Salt, new_salt: Salt
) -> list[str]:
    """Rehash identifiers in all stored tables with a new salt; return the paths that still contain old hashes.

    Stop the streams first. Each table commits the rotation ID together with its new rows, so a retry after a failure
    processes only the remaining tables. The old-to-new hash mapping is always deleted, even on failure.
    """
    rotation_id = (f"salt-{new_salt.digest('rotation')[:16]}", 0)
    remaining_paths = []
    if lake.due_diligence.needs_folding():
        lake.due_diligence.fold()
    with Stage(build_hash_mapping(raw_events, old_salt, new_salt)) as hash_mapping:
        for table in lake.hashed_tables():
            snapshot = table.version()
            if not get_hashed_columns(snapshot.schema.names):
                continue
            if not table.holds(rotation_id):
                load = table.write(
                    rotate_salt(table.rows_of(snapshot), hash_mapping.rows, new_salt)
                )
                table.publish(
                    [load],
                    dropping=snapshot.parts,
                    only_after=snapshot,
                    batch=rotation_id,
                )
            remaining_paths += _purge(lake, table).data_left
    return remaining_paths


def vacuum_table(
    lake: Lake, table: Table, retention: timedelta, as_of: datetime | None
) -> Cleanup:
    """Vacuum a table and record the data paths that are still pending deletion."""
    cleanup = table.vacuum(retention, as_of)
    if cleanup.data_left or lake.pending_deletions.exists():
        rows = [(table.path, path) for path in cleanup.data_left]
        pending = lake.spark.createDataFrame(
            rows, "table string, path string"
        ).coalesce(1)
        upsert(
            lake.pending_deletions,
            pending,
            ["path"],
            delete_where=F.col("table") == table.path,
            check_keys=False,
        )
    if cleanup.data_left:
        log.warning(
            "%d obsolete paths remain in %s", len(cleanup.data_left), table.path
        )
    return cleanup


def _purge(lake: Lake, table: Table) -> Cleanup:
    """Vacuum with zero retention to free storage that the current version does not reference."""
    return vacuum_table(lake, table, timedelta(0), table.version().published_at)


def _purge_bronze(lake: Lake) -> Cleanup:
    """Purge bronze and mark pending erasures as ERASED once no remaining file can contain their message."""
    cleanup = _purge(lake, lake.bronze)
    pending_dates = {path.partition("/ingest_date=")[2] for path in cleanup.data_left}
    # Orphan files from a failed run are listed without an ingest date and may contain data from any date.
    if lake.erasure_log.exists() and "" not in pending_dates:
        is_eligible = (F.col("status") == PENDING) & ~F.col("ingest_date").cast(
            "string"
        ).isin(pending_dates)
        erased = (
            lake.erasure_log.read()
            .filter(is_eligible)
            .join(lake.bronze.read(), [*MESSAGE_KEY, "ingest_date"], "anti")
        )
        update_column(
            lake.erasure_log,
            "status",
            erased.withColumn("status", F.lit(ERASED)),
            MESSAGE_KEY,
        )
    return cleanup

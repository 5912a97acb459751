"""Post-load maintenance: enforce bronze retention and vacuum outdated gold table versions."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from riskweir.jobs.chain import gold_sort_columns, record_run
from riskweir.jobs.retention import (
    BRONZE_RETENTION_DAYS,
    expire_bronze,
    expired_parts,
    vacuum_table,
)
from riskweir.sources.lake import Lake
from riskweir.sources.table import VERSION_RETENTION

log = logging.getLogger(__name__)


class DeletionsPending(RuntimeError):
    """Raised when expired data remains at ``paths`` that this run was unable or not allowed to delete."""

    def __init__(self, paths: Sequence[str]):
        super().__init__(f"data past its retention is still in {len(paths)} paths")
        self.paths = paths


def run_upkeep(
    lake: Lake,
    as_of: datetime,
    bronze_retention_days: int = BRONZE_RETENTION_DAYS,
    version_retention: timedelta = VERSION_RETENTION,
) -> dict[str, int]:
    """Expire raw messages and vacuum gold versions that were not current at any point in the retention window.

    Returns and logs the number of expired bronze rows and removed paths; a rerun removes nothing. Silver and the
    current gold versions are not modified. Expired files that cannot be deleted, or that an earlier run wrote, are
    recorded in ``lake.pending_deletions``. If any remain, the job finishes its other work and then raises
    ``DeletionsPending``.
    """
    if bronze_retention_days < 0 or version_retention < timedelta(0):
        raise ValueError("a retention period cannot be negative")
    today = as_of.astimezone(UTC).date()
    bronze = lake.bronze
    expired_rows = bronze.scan(
        bronze.version().schema, expired_parts(bronze, today, bronze_retention_days)
    ).count()
    cleanups = [expire_bronze(lake, today, bronze_retention_days)]
    cleanups += [
        vacuum_table(lake, table, version_retention, as_of)
        for table in gold_sort_columns(lake)
    ]
    removed_paths = [path for cleanup in cleanups for path in cleanup.removed]
    pending_paths = [path for cleanup in cleanups for path in cleanup.data_left]
    for path in removed_paths:
        log.info("upkeep removed %s", path)
    counts = {
        "expired_rows": expired_rows,
        "paths_removed": len(removed_paths),
        "paths_pending": len(pending_paths),
    }
    record_run(lake, "upkeep", counts)
    if pending_paths:
        raise DeletionsPending(pending_paths)
    return counts

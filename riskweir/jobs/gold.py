"""Silver-to-gold job: builds the hourly KPIs and the suspicious activity report (SAR) queue."""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskweir.functions.calendar import HOUR, utc_hour
from riskweir.operators.cases import get_latest_case_decisions, case_files, open_cases
from riskweir.operators.kpis import KPI_KEYS, hourly_kpis
from riskweir.operators.scoring import is_sar
from riskweir.operators.tiers import get_latest_transactions, has_delivery_grain
from riskweir.schemas import MESSAGE_KEY
from riskweir.sources.lake import Lake
from riskweir.sources.merge import insert_new, replace_matching, update_column, upsert
from riskweir.sources.scratch import Stage, materialize
from riskweir.sources.table import Table, Version, side_by_side

log = logging.getLogger(__name__)

# Checkpoint key under which the KPI table records the last processed silver version; 0 means none.
_SILVER_VERSION = "silver"
_KPI_INPUTS = (
    "event_timestamp",
    "transaction_type",
    "amount_gbp",
    "risk_score",
    "risk_label",
)
_VERSION_KEYS = ("transaction_id", "receipt_id", *MESSAGE_KEY)
_CASE_INPUTS = (
    "iban_hash",
    "counterparty_iban_hash",
    "merchant_category",
    "country_code",
)
# Limits on the time ranges pushed down to a scan and on the hours collected to build them.
_MAX_SCAN_RANGES = 100
_MAX_LISTED_HOURS = 100_000


def run_gold(
    lake: Lake,
    *,
    until: datetime | None = None,
    rebuild: bool = False,
    replace_queued_cases: bool = False,
    triggered_at: Column | None = None,
) -> dict[str, int]:
    """Update the KPIs and the SAR queue from silver, excluding rows enqueued at or after ``until``.

    Gold checkpoints the last processed silver version. Only hours affected by later changes are recomputed, including
    any hour that a correction moves a transaction out of, so the result always matches a full ``rebuild``. The returned
    counts cover the recomputed hours. Existing cases are unchanged unless ``replace_queued_cases`` is set, which resets
    their status. New cases are timestamped with ``triggered_at``, which defaults to the current time.
    """
    silver, observation = (
        lake.silver.read((version := lake.silver.version()).number),
        Observation(),
    )
    changed = (
        None
        if until or rebuild or replace_queued_cases
        else _changes_since_last_run(lake, version)
    )
    if has_delivery_grain(silver):
        # Only SAR cases need these columns, so null them in other rows to reduce shuffle and storage size.
        case_columns = map(_null_unless_sar, _CASE_INPUTS)
        silver = silver.select(
            "transaction_id", *_KPI_INPUTS, *case_columns, "enqueued_time", *MESSAGE_KEY
        )
    if changed is None:
        hours = None
        transactions = get_latest_transactions(
            silver.filter(F.col("enqueued_time") < until) if until else silver
        )
    else:
        hours = _stage_hour_buckets(_get_affected_event_times(silver, changed))
        transactions = _read_transactions_in_hours(silver, hours)
    if has_delivery_grain(silver):
        lineage_columns = map(
            _null_unless_sar, ("transaction_id", "enqueued_time", *MESSAGE_KEY)
        )
        transactions = materialize(
            transactions.select(*_KPI_INPUTS, *_CASE_INPUTS, *lineage_columns)
        )
    kpis = hourly_kpis(transactions).observe(
        observation, F.expr("ifnull(sum(sar_count), 0) AS sar_eligible")
    )
    merges = {
        "kpi_rows": partial(_merge_kpis, lake.fraud_kpis, kpis, hours),
        "cases_queued": partial(
            queue_cases,
            lake.sar_queue,
            transactions,
            replace_queued_cases,
            triggered_at,
        ),
    }
    counts = side_by_side(lake.spark, merges) | observation.get
    # Commit the checkpoint last, so that a retry after a failure finds the same changes and repeats both merges.
    lake.fraud_kpis.publish([], batch=(_SILVER_VERSION, 0 if until else version.number))
    log.info(
        "gold: %(kpi_rows)d KPI rows, %(sar_eligible)d SAR-eligible transactions, %(cases_queued)d queued",
        counts,
    )
    return counts


def queue_cases(
    queue: Table,
    transactions: DataFrame,
    replace: bool = False,
    triggered_at: Column | None = None,
) -> int:
    """Insert missing cases for suspicious transactions, or upsert all with ``replace``; return the number written."""
    cases = open_cases(transactions, triggered_at)
    if replace:
        return upsert(queue, cases, ["transaction_id"])
    return insert_new(queue, cases, ["transaction_id"], order=["event_timestamp"])


def refresh_hours(
    kpis: Table, silver: DataFrame, changed_times: DataFrame, **labels: int
) -> int:
    """Recompute KPIs only for the hours covering ``changed_times``, a single-column DataFrame of timestamps.

    Groups that have become empty are deleted. ``labels`` are added to the recomputed rows as literal columns.
    """
    kpi_inputs = silver.select(
        *_KPI_INPUTS, *(name for name in _VERSION_KEYS if name in silver.columns)
    )
    with _stage_hour_buckets(changed_times) as hours:
        new_kpis = hourly_kpis(_read_transactions_in_hours(kpi_inputs, hours))
        return _merge_kpis(
            kpis,
            new_kpis.withColumns(
                {name: F.lit(value) for name, value in labels.items()}
            ),
            hours,
        )


def update_case_statuses(queue: Table, sar_reviews: DataFrame) -> int:
    """Set each queued case's status to the latest analyst decision; return the number of cases updated."""
    decisions = get_latest_case_decisions(sar_reviews).withColumnRenamed(
        "decision", "sar_status"
    )
    return update_column(queue, "sar_status", decisions, ["transaction_id"])


def export_case_files(silver: DataFrame, sar_reviews: DataFrame, table: Table) -> int:
    """Overwrite ``table`` with the report entries for pending cases; return the number of entries."""
    entry_count = table.replace(case_files(silver, sar_reviews))
    if remaining_paths := table.vacuum(timedelta(0)).data_left:
        log.warning(
            "the entries that earlier runs exported are still in storage: %s",
            ", ".join(remaining_paths),
        )
    return entry_count


def _null_unless_sar(name: str) -> Column:
    return F.when(is_sar(), F.col(name)).alias(name)


def _merge_kpis(table: Table, kpis: DataFrame, hours: Stage | None) -> int:
    """Replace the KPIs for ``hours`` (all hours if None), deleting any groups that a correction has left empty."""
    if hours is None:
        return upsert(table, kpis, KPI_KEYS, delete_where=F.lit(True), check_keys=False)
    load = table.write(kpis)
    if hours.count or not table.exists():
        replace_matching(table, hours.rows, load)
    return load.row_count


def _changes_since_last_run(lake: Lake, version: Version) -> DataFrame | None:
    """Return the ID and event time of rows added to or removed from silver, or None if no baseline is available."""
    last_processed = lake.fraud_kpis.version().last_batches.get(_SILVER_VERSION)
    if not last_processed:
        return None
    try:
        before = set(lake.silver.version(last_processed).parts)
        after = set(version.parts)
        added, removed = (
            lake.silver.scan(version.schema, parts)
            for parts in (after - before, before - after)
        )
    except (FileNotFoundError, AnalysisException):
        log.warning(
            "version %d of silver has been removed, so gold is rebuilt", last_processed
        )
        return None
    # Rows that compaction only moved between files appear on both sides and cancel out.
    return materialize(
        added.withColumn("sign", F.lit(1))
        .union(removed.withColumn("sign", F.lit(-1)))
        .groupBy("transaction_id", "event_timestamp", F.xxhash64(*version.schema.names))
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
        .select("transaction_id", "event_timestamp")
    )


def _get_affected_event_times(silver: DataFrame, changed: DataFrame) -> DataFrame:
    versions = silver.select(*changed.columns).join(
        changed, "transaction_id", "left_semi"
    )
    return (changed.union(versions) if has_delivery_grain(silver) else changed).select(
        "event_timestamp"
    )


def _stage_hour_buckets(timestamps: DataFrame) -> Stage:
    hours = (
        timestamps.toDF("time").select(utc_hour("time").alias("hour_bucket")).distinct()
    )
    return Stage(hours, first=F.expr("ifnull(unix_micros(min(hour_bucket)), 0)"))


def _read_transactions_in_hours(silver: DataFrame, hours: Stage) -> DataFrame:
    """Return the latest version of each transaction if it falls within ``hours``, skipping irrelevant files."""
    from_first_hour = silver.filter(
        F.col("event_timestamp") >= F.timestamp_micros(F.lit(hours.metrics["first"]))
    )
    in_hours = utc_hour("event_timestamp") == F.col("hour_bucket")
    candidates = get_latest_transactions(
        from_first_hour.filter(_build_time_range_filter(hours)).join(
            hours.rows, in_hours, "left_semi"
        )
    )
    if not has_delivery_grain(silver):
        return candidates
    # Outside these hours, only a later event can supersede a row, so the check needs just the IDs and event times.
    candidates = materialize(candidates)
    candidate_times = candidates.selectExpr(
        "transaction_id AS found_id", "event_timestamp AS found_time"
    )
    superseded_ids = (
        from_first_hour.join(hours.rows, in_hours, "left_anti")
        .join(
            candidate_times,
            F.expr("transaction_id = found_id AND event_timestamp > found_time"),
            "left_semi",
        )
        .select("transaction_id")
        .distinct()
    )
    # Materialize the IDs so that Spark knows they are small enough to broadcast and does not reshuffle the candidates.
    return candidates.join(materialize(superseded_ids), "transaction_id", "left_anti")


def _build_time_range_filter(hours: Stage) -> Column:
    """Build an event-time filter covering ``hours`` but not the largest gaps. Unlike a join, it can be pushed down."""
    if not 0 < hours.count <= _MAX_LISTED_HOURS:
        return F.lit(hours.count > 0)
    starts = sorted(
        start for (start,) in hours.rows.select(F.unix_micros("hour_bucket")).collect()
    )
    gaps = [
        (previous + HOUR, current)
        for previous, current in zip(starts, starts[1:])
        if current > previous + HOUR
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SCAN_RANGES - 1]
    bounds = sorted(
        [
            starts[0],
            *(bound for gap in largest_gaps for bound in gap),
            starts[-1] + HOUR,
        ]
    )
    predicates = (
        f"(event_timestamp >= timestamp_micros({start}) AND event_timestamp < timestamp_micros({end}))"
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return F.expr(" OR ".join(predicates))

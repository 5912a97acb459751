"""Incremental batch updates of silver and the hourly KPIs, including late payments and corrections.

Corrections span months, so updating rows in place would rewrite most files for every batch. Instead, each correction
is appended with a reference to the receipt it supersedes (merge-on-read). ``read_silver`` filters out superseded
receipts, and ``purge_superseded_rows`` physically deletes them whenever a rewrite is convenient.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.calendar import utc_date
from riskweir.functions.salt import Salt
from riskweir.jobs.gold import refresh_hours
from riskweir.operators.dedup import last_per_key
from riskweir.operators.rules import STANDARD_RULES, RiskRules
from riskweir.operators.tiers import PAYMENT_SILVER_FIELDS, build_silver
from riskweir.sources.merge import delete_matching
from riskweir.sources.table import Table

_VERSION_ORDER_COLUMNS = ("event_timestamp", "receipt_id")


def upsert_payments(
    payments: DataFrame,
    batch_number: int,
    silver: Table,
    kpis: Table,
    salt: Salt,
    rules: RiskRules = STANDARD_RULES,
) -> int:
    """Upsert a batch of new, late and corrected payments into silver and refresh the KPIs for the affected hours.

    Returns the number of changed transactions. Reprocessing a batch is idempotent and returns 0.
    """
    incoming = build_silver(payments, salt, rules)
    precedence = F.struct(*_VERSION_ORDER_COLUMNS)
    silver.declare(incoming.withColumn("replaced", precedence).schema)
    snapshot = silver.version()
    existing = silver.rows_of(snapshot).join(
        payments.select("transaction_id").distinct(), "transaction_id", "left_semi"
    )
    latest = last_per_key(existing, ["transaction_id"], _VERSION_ORDER_COLUMNS).select(
        "transaction_id", precedence.alias("replaced")
    )
    is_newer = F.col("replaced").isNull() | (precedence > F.col("replaced"))
    load = silver.write(
        incoming.join(latest, "transaction_id", "left").filter(is_newer),
        arrange=_cluster_by_event_time,
    )
    if load.row_count or not kpis.exists():
        updated_silver = _get_current_records(
            silver.scan(snapshot.schema, [*snapshot.parts, *load.parts])
        )
        changed_times = silver.rows_of(load).select(
            F.explode(F.array("event_timestamp", "replaced.event_timestamp"))
        )
        # Update gold first, so that a retry after a failure in between finds the same changes and repeats both steps.
        refresh_hours(
            kpis, updated_silver, changed_times.dropna(), last_batch=batch_number
        )
        silver.publish([load], only_after=snapshot)
    return load.row_count


def read_silver(silver: Table) -> DataFrame:
    """Return the latest valid version of each transaction across all processed batches."""
    return _get_current_records(silver.read())


def purge_superseded_rows(silver: Table) -> None:
    """Delete superseded rows by rewriting the files that contain them. The ``read_silver`` result is unchanged."""
    delete_matching(silver, _get_superseded_receipt_ids(silver.read()))


def _cluster_by_event_time(rows: DataFrame) -> DataFrame:
    """Cluster rows by date and sort them by event time, so that refreshing a few hours can skip most data."""
    with_date = rows.withColumn("_date", utc_date("event_timestamp"))
    return (
        with_date.hint("rebalance", "_date")
        .drop("_date")
        .sortWithinPartitions("event_timestamp")
    )


def _get_current_records(silver: DataFrame) -> DataFrame:
    return silver.join(
        _get_superseded_receipt_ids(silver), "receipt_id", "left_anti"
    ).select(*PAYMENT_SILVER_FIELDS)


def _get_superseded_receipt_ids(silver: DataFrame) -> DataFrame:
    return silver.select("replaced.receipt_id").dropna()

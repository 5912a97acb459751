"""Batch loads of typed payments and CSV exports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.operators.privacy import pseudonymise
from riskweir.operators.rules import STANDARD_RULES, RiskRules
from riskweir.operators.scoring import route_by_label, score_events
from riskweir.operators.tiers import (
    PAYMENT_SILVER_FIELDS,
    build_silver,
    build_payment_quarantine,
)
from riskweir.operators.validation import split_valid
from riskweir.schemas import PAYMENTS_SCHEMA, check_schema
from riskweir.sources import exports
from riskweir.sources.lake import Lake
from riskweir.sources.merge import insert_new
from riskweir.sources.table import Table, side_by_side

log = logging.getLogger(__name__)


def load_silver(
    payments: DataFrame, lake: Lake, salt: Salt, rules: RiskRules = STANDARD_RULES
) -> dict[str, int]:
    """Rebuild the silver and quarantine tables from the full payments feed."""
    check_schema(payments.schema, PAYMENTS_SCHEMA)
    payments = payments.select(*PAYMENTS_SCHEMA.names)
    writes = {
        "quarantined": lambda: lake.quarantine.replace(
            build_payment_quarantine(payments, salt)
        ),
        "silver": lambda: lake.silver.replace(build_silver(payments, salt, rules)),
    }
    counts = side_by_side(lake.spark, writes)
    log.info("silver load wrote %s", counts)
    return counts


def route_payments(
    payments: DataFrame,
    sar: Table,
    standard: Table,
    quarantine: Table,
    salt: Salt,
    rules: RiskRules = STANDARD_RULES,
) -> dict[str, int]:
    """Pseudonymise each payment and route it to exactly one table: SAR, standard, or quarantine if incomplete."""
    valid, incomplete = split_valid(payments)
    suspicious, non_suspicious = route_by_label(
        score_events(pseudonymise(valid, salt), rules).select(*PAYMENT_SILVER_FIELDS)
    )
    writes = {
        "sar": lambda: sar.replace(suspicious),
        "standard": lambda: standard.replace(non_suspicious),
        "set_aside": lambda: quarantine.replace(pseudonymise(incomplete, salt)),
    }
    counts = side_by_side(payments.sparkSession, writes)
    log.info("routing wrote %s", counts)
    return counts


def load_exports(folder: str, events: Table, quarantine: Table) -> dict[str, int]:
    """Load CSV exports into a typed table and quarantine rejects. Like bronze, both outputs contain raw identifiers."""
    parsed = exports.read_exports(events.spark, folder)
    writes = {
        "accepted": lambda: events.replace(exports.select_accepted_rows(parsed)),
        "rejected": lambda: quarantine.replace(exports.select_rejected_rows(parsed)),
    }
    counts = side_by_side(events.spark, writes)
    log.info("export load wrote %s", counts)
    return counts


def load_first_versions(
    export_lines: DataFrame, table: Table, batch_number: int
) -> int:
    """Insert the first valid line of each transaction not already in the table; return the number of rows inserted."""
    events = exports.select_accepted_rows(
        exports.parse_export_lines(export_lines)
    ).withColumn("load_batch", F.lit(batch_number))
    return insert_new(
        table, events, ["transaction_id"], order=["file_name", "line_number"]
    )

"""Trace request processing: finds every stored message that references an account ID or IBAN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.operators.dedup import last_per_key
from riskweir.operators.privacy import (
    get_hashed_columns,
    find_subject_messages,
    get_requested_identifiers,
)
from riskweir.operators.skew import lookup_join
from riskweir.schemas import MESSAGE_KEY
from riskweir.sources.lake import Lake
from riskweir.sources.merge import replace_matching
from riskweir.sources.scratch import Stage

_DETAILS = ("transaction_id", "amount_gbp", "event_timestamp")


def process_trace_requests(lake: Lake, requests: DataFrame, salt: Salt) -> int:
    """Write one finding per TRACE request and matching message to ``lake.trace_findings``; return the row count.

    Each finding records where the identifier matched, which table contains the message, and whether its transaction
    has a case. Replayed dead letters are reported as silver, and ``stored_in`` is null for bronze-only messages.
    New findings replace earlier ones for the same request. The searched tables are not modified, and message bodies,
    requested identifiers and the salt are never written, even to scratch storage.
    """
    subjects = get_requested_identifiers(requests, "TRACE")
    processed = _select_trace_columns(lake.silver.read(), "silver").unionByName(
        _select_trace_columns(lake.dead_letters.read(), "dead_letter")
    )
    queued_cases = lake.sar_queue.read().select(
        "transaction_id", F.lit(True).alias("sar_queued")
    )
    with Stage(
        find_subject_messages(subjects, lake.bronze.read(), processed, salt)
    ) as matches:
        details = processed.join(matches.rows, list(MESSAGE_KEY), "left_semi")
        enriched = matches.rows.join(
            last_per_key(details, MESSAGE_KEY, ["stored_in"]), list(MESSAGE_KEY), "left"
        )
        findings = lookup_join(enriched, queued_cases, "transaction_id", "left").fillna(
            False, "sar_queued"
        )
        load = lake.trace_findings.write(
            findings.select(
                "request_id",
                *MESSAGE_KEY,
                "matched_on",
                "stored_in",
                *_DETAILS,
                "sar_queued"
            )
        )
    replace_matching(lake.trace_findings, subjects.select("request_id"), load)
    return load.row_count


def _select_trace_columns(df: DataFrame, source_name: str) -> DataFrame:
    return df.select(
        *MESSAGE_KEY,
        *get_hashed_columns(df.columns),
        *_DETAILS,
        F.lit(source_name).alias("stored_in")
    )

"""The four dashboard views. Each function creates or replaces its view in the lake's catalog database and returns it.

A view always shows the current version of its table, in every session.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from riskweir.functions.calendar import to_micros
from riskweir.operators.cases import PENDING
from riskweir.operators.validation import AWAITING_REVIEW
from riskweir.sources.lake import Lake

_FRAUD_KPIS_SQL = """
SELECT hour_bucket, transaction_type, risk_label, transaction_count,
       coalesce(double(round(exact_amount_gbp, 2)), round(total_amount_gbp, 2)) AS total_amount_gbp,
       coalesce(double(round(exact_amount_gbp / transaction_count, 2)), round(avg_amount_gbp, 2)) AS avg_amount_gbp,
       round(max_amount_gbp, 2) AS max_amount_gbp,
       double(round(exact_score_sum / transaction_count, 4)) AS avg_risk_score,
       sar_count, calculated_at,
       CASE WHEN exact_score_sum >= 0.6 * transaction_count THEN 'Red'
            WHEN exact_score_sum >= 0.4 * transaction_count THEN 'Amber'
            ELSE 'Green' END AS rag_status
FROM {source}
ORDER BY hour_bucket DESC
"""

_SAR_QUEUE_SQL = f"""
SELECT transaction_id, iban_hash, counterparty_iban_hash, round(amount_gbp, 2) AS amount_gbp, transaction_type,
       merchant_category, country_code, event_timestamp, risk_score, risk_label, sar_triggered_at, sar_status
FROM {{source}}
WHERE sar_status = '{PENDING}'
ORDER BY sar_triggered_at DESC
"""

_DEAD_LETTER_SQL = f"""
SELECT transaction_id, failure_category, review_status, captured_at
FROM {{source}}
WHERE review_status = '{AWAITING_REVIEW}'
ORDER BY captured_at DESC
"""

# Aggregates the rounded values from the KPI view, so the two dashboards always reconcile to the penny.
_EXECUTIVE_SUMMARY_SQL = """
SELECT date_from_unix_date(int(floor(unix_seconds(hour_bucket) / 86400))) AS report_date,
       sum(transaction_count) AS total_transactions,
       IF(max(abs(total_amount_gbp)) < 1e20,
          double(sum(try_cast(total_amount_gbp AS decimal(24, 2)))),
          sum(total_amount_gbp)) AS total_value_gbp,
       sum(sar_count) AS total_sar_events,
       double(round(100BD * sum(sar_count) / sum(transaction_count), 4)) AS sar_rate_pct,
       double(round(sum(cast(avg_risk_score AS decimal(14, 4))) / count(*), 4)) AS avg_risk_score,
       max(max_amount_gbp) AS max_single_txn_gbp
FROM {source}
WHERE hour_bucket >= timestamp_micros({as_of_micros} - 86400000000)
GROUP BY 1
ORDER BY report_date DESC
"""


def create_fraud_kpi_view(lake: Lake) -> DataFrame:
    """Create ``vw_fraud_kpis``: rounded hourly KPIs, newest first, with a RAG status from the unrounded mean score."""
    return _create_view(
        lake, "vw_fraud_kpis", _FRAUD_KPIS_SQL.format(source=lake.expose("fraud_kpis"))
    )


def create_sar_queue_view(lake: Lake) -> DataFrame:
    """Create ``vw_sar_queue``: cases awaiting review, newest first."""
    return _create_view(
        lake, "vw_sar_queue", _SAR_QUEUE_SQL.format(source=lake.expose("sar_queue"))
    )


def create_dead_letter_view(lake: Lake) -> DataFrame:
    """Create ``vw_dead_letter``: dead letters awaiting operator review, newest first."""
    return _create_view(
        lake,
        "vw_dead_letter",
        _DEAD_LETTER_SQL.format(source=lake.expose("dead_letters")),
    )


def create_executive_summary_view(
    lake: Lake, as_of: datetime | None = None
) -> DataFrame:
    """Create ``vw_executive_summary``: ``vw_fraud_kpis`` by date, starting 24 hours before ``as_of`` (default: now)."""
    as_of_micros = to_micros(as_of) if as_of else "unix_micros(current_timestamp())"
    query = _EXECUTIVE_SUMMARY_SQL.format(
        source=f"{lake.database}.vw_fraud_kpis", as_of_micros=as_of_micros
    )
    return _create_view(lake, "vw_executive_summary", query)


def _create_view(lake: Lake, name: str, query: str) -> DataFrame:
    lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.database}.{name} AS {query}")
    return lake.spark.table(f"{lake.database}.{name}")

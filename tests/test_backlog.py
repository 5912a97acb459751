"""Tests for ingesting a backlog that exceeds the micro-batch size limit. All messages are synthetic."""

from functools import partial

import pytest

from riskweir.plans import ingestion
from riskweir.sources import broker
from tests.builders import START, deliver, message, make_payment
from tests.comparing import rows_of


@pytest.fixture
def batches(tmp_path, monkeypatch) -> list[dict[str, int]]:
    """Write two feed files to ``tmp_path``, one per batch, and return a list that collects per-batch row counts."""
    for offset in (0, 2):
        deliver(
            tmp_path / "broker_messages.parquet",
            [message(offset, make_payment(offset)), message(offset + 1, None)],
        )
    batch_counts = []
    monkeypatch.setattr(broker, "_BACKLOG_BYTES_PER_CORE", 1, raising=False)
    monkeypatch.setattr(
        ingestion,
        "start_ingest",
        partial(ingestion.start_ingest, on_batch=batch_counts.append),
    )
    return batch_counts


def test_backlog_is_fully_ingested_in_bounded_batches(spark, tmp_path, batches):
    assert rows_of(
        ingestion.ingest_stream(spark, str(tmp_path)).select("sequence_number")
    ) == [(0,), (2,)]
    assert batches == [{"bronze": 2, "silver": 1, "dead_letters": 1}] * 2


def test_daily_tier_counts_reconcile_across_batches(spark, tmp_path, batches):
    assert rows_of(ingestion.tier_balance(spark, str(tmp_path))) == [
        (START.date(), 4, 2, 2, 0, 0)
    ]
    assert [batch["bronze"] for batch in batches] == [2, 2]

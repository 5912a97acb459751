"""Upkeep, the due-diligence list, traces, monitoring and rescoring, on made-up payments worked out by hand."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskweir.config import Limits
from riskweir.functions.salt import Salt
from riskweir.jobs import gold
from riskweir.jobs.due_diligence import update_due_diligence
from riskweir.jobs.monitor import Evidence, run_monitor
from riskweir.jobs.rescoring import rescore_history
from riskweir.jobs.retention import rotate_stored_salt
from riskweir.jobs.tracing import process_trace_requests
from riskweir.jobs.upkeep import DeletionsPending, run_upkeep
from riskweir.operators.rules import InvalidRulesError
from riskweir.operators.tiers import (
    validate_and_score_messages,
    bronze_rows,
    dead_letter_rows,
    silver_rows,
)
from riskweir.plans import sql, stored
from riskweir.schemas import RISK_RESULT_FIELDS
from riskweir.sources import broker
from riskweir.sources.files import RunFileManager
from riskweir.sources.lake import Lake
from riskweir.sources.scratch import shared_root
from tests.builders import (
    SALT,
    STANDARD_RULES_JSON,
    START,
    SUSPICIOUS_FIELDS,
    timestamp_at,
    make_feed_df,
    message,
    make_payment,
    make_silver_df,
    write_feeds,
)
from tests.comparing import assert_same_rows, rows_of, run_sql


def ingest_messages(lake: Lake, messages: list[dict]) -> None:
    raw_df = make_feed_df(lake.spark, "broker_messages", messages).coalesce(1)
    scored_df = validate_and_score_messages(raw_df, SALT)
    lake.bronze.append(bronze_rows(raw_df))
    lake.silver.append(silver_rows(scored_df))
    lake.dead_letters.append(dead_letter_rows(scored_df))


def refuse(*_, **__):
    raise OSError("made-up storage failure")


def test_upkeep_raises_on_storage_failure_and_retries_deletions_idempotently(
    spark, tmp_path, monkeypatch
):
    for i, day in enumerate((-91, -90)):
        lake = Lake.under(spark, str(tmp_path), as_of=timestamp_at(days=day))
        ingest_messages(
            lake,
            [message(i, make_payment(i, enqueued_time=timestamp_at(days=day)))] * 2,
        )
        gold.run_gold(lake)
    original_remove = RunFileManager.remove
    failing_dirs = ("/bronze/", "/fraud_kpis/")

    def remove_or_fail(file_manager: RunFileManager, path: str) -> None:
        (refuse if any(name in path for name in failing_dirs) else original_remove)(
            file_manager, path
        )

    with monkeypatch.context() as patch, pytest.raises(DeletionsPending) as exc_info:
        patch.setattr(RunFileManager, "remove", remove_or_fail)
        run_upkeep(lake, START)
    pending_paths = sorted(exc_info.value.paths)
    assert [[name in path for name in failing_dirs] for path in pending_paths] == [
        [True, False],
        [False, True],
    ]
    assert rows_of(lake.pending_deletions.read().select("path")) == [
        (path,) for path in pending_paths
    ]
    assert (lake.bronze.read().count(), lake.bronze.rows_in_storage()) == (2, 4)

    assert run_upkeep(lake, START)["paths_removed"] and not [
        path for path in pending_paths if Path(path).exists()
    ]
    assert (
        lake.bronze.rows_in_storage() == 2 and lake.pending_deletions.read().isEmpty()
    )
    assert run_upkeep(lake, START) == {
        "expired_rows": 0,
        "paths_removed": 0,
        "paths_pending": 0,
    }
    assert rows_of(lake.fraud_kpis.read().select("transaction_count")) == [(2,)]


def test_incremental_due_diligence_loads_cover_every_message(spark, tmp_path):
    messages = [
        message(0, make_payment(1, amount_gbp=6000.0)),
        message(
            1, make_payment(2, amount_gbp=7000.0, enqueued_time=timestamp_at(hours=1))
        ),
        message(
            2,
            make_payment(1, event_timestamp=timestamp_at(minutes=5)),
            enqueued_time=None,
        ),
    ]
    data_dir = write_feeds(tmp_path, broker_messages=messages)
    due_diligence_df = stored.due_diligence_list(
        spark, data_dir, cut_off=timestamp_at(hours=1)
    )
    assert rows_of(due_diligence_df.select("transaction_id", "still_high_value")) == [
        ("T1", False),
        ("T2", True),
    ]
    assert_same_rows(
        due_diligence_df, run_sql(data_dir, sql.load_sql("due_diligence_list"))
    )


def test_correction_never_removes_transaction_from_due_diligence_list(spark, lake):
    def make_version(
        sequence_number: int, transaction_id: str, amount: float, hour: int
    ) -> dict:
        event = make_payment(
            sequence_number,
            transaction_id=transaction_id,
            amount_gbp=amount,
            event_timestamp=timestamp_at(hours=hour),
        )
        return message(
            sequence_number, event, enqueued_time=timestamp_at(days=sequence_number)
        )

    def read_entries() -> list[tuple]:
        columns = [
            "transaction_id",
            "flagged_at",
            "peak_amount_gbp",
            "still_high_value",
            "amount_gbp",
        ]
        return rows_of(lake.due_diligence.read().select(*columns))

    ingest_messages(
        lake,
        [
            make_version(1, "A", 5000.0, 0),
            make_version(2, "B", 4999.99, 5),
            make_version(3, "C", 7000.0, 0),
        ],
    )
    assert update_due_diligence(lake.silver, lake.due_diligence) == 2
    ingest_messages(
        lake,
        [
            make_version(4, "A", 10.0, 1),
            make_version(5, "B", 9000.0, 0),
            make_version(3, "C", 7000.0, 0),
        ],
    )
    assert update_due_diligence(lake.silver, lake.due_diligence) == 2
    corrected = [
        ("A", timestamp_at(days=1), 5000.0, False, 10.0),
        ("B", timestamp_at(days=5), 9000.0, False, 4999.99),
    ]
    assert read_entries() == [
        *corrected,
        ("C", timestamp_at(days=3), 7000.0, True, 7000.0),
    ]

    version_before = lake.due_diligence.table.version()
    assert (
        not update_due_diligence(lake.silver, lake.due_diligence)
        and lake.due_diligence.table.version() == version_before
    )
    assert (
        update_due_diligence(lake.silver, lake.due_diligence, threshold_gbp=8000) == 3
    )
    new_salt = Salt("another made-up salt")
    rotate_stored_salt(
        lake, make_feed_df(spark, "payments", [make_payment(1)]), SALT, new_salt
    )
    assert read_entries() == [
        *corrected,
        ("C", timestamp_at(days=3), 7000.0, False, 7000.0),
    ]
    assert rows_of(lake.due_diligence.read().select("account_id_hash").distinct()) == [
        (new_salt.digest("ACC-1"),)
    ]


def test_trace_finds_all_message_types_without_persisting_raw_identifiers(spark, lake):
    self_transfer = message(1, make_payment(1, iban="ZZ77", counterparty_iban="ZZ77"))
    correction = message(
        2,
        make_payment(
            2,
            transaction_id="T1",
            event_timestamp=timestamp_at(hours=1),
            iban="ZZ 77",
            **SUSPICIOUS_FIELDS,
        ),
    )
    rejected = [
        message(3, make_payment(3, iban="ZZ77", amount_gbp=None)),
        message(4, b"\xffZZ77\xfe"),
        message(5, "ZZ777"),
    ]
    ingest_messages(lake, [self_transfer, self_transfer, correction, *rejected])
    gold.run_gold(lake)
    request_specs = [
        ("ERASE", "ACC-1"),
        ("TRACE", "ZZ77"),
        ("TRACE", "ZZ77"),
        ("TRACE", "ZZ 77"),
        ("TRACE", "zz77"),
    ]
    requests = [
        {
            "request_id": i,
            "received_at": START,
            "request_type": request_type,
            "raw_identifier": identifier,
        }
        for i, (request_type, identifier) in enumerate(request_specs)
    ]
    source_tables = (lake.bronze, lake.silver, lake.dead_letters, lake.sar_queue)
    versions_before = [table.version() for table in source_tables]
    scratch_files_before = set(Path(shared_root(spark)).rglob("*.parquet"))
    for _ in range(2):
        assert (
            process_trace_requests(
                lake, make_feed_df(spark, "subject_requests", requests), SALT
            )
            == 4
        )
    assert rows_of(lake.trace_findings.read().drop("partition_id")) == [
        (
            1,
            1,
            ["body", "counterparty_iban", "iban"],
            "silver",
            "T1",
            20.0,
            START,
            True,
        ),
        (1, 3, ["body", "iban"], "dead_letter", "T3", None, START, False),
        (1, 4, ["body"], "dead_letter", None, None, None, False),
        (3, 2, ["iban"], "silver", "T1", 7200.5, timestamp_at(hours=1), True),
    ]
    assert [table.version() for table in source_tables] == versions_before
    assert set(Path(shared_root(spark)).rglob("*.parquet")) == scratch_files_before
    stored_findings = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(lake.trace_findings.path).rglob("*.parquet")
    ]
    assert "ZZ77" not in str(stored_findings)


def test_monitor_logs_only_limit_breaches_and_is_idempotent(spark, lake):
    suspicious = [message(i, make_payment(i, **SUSPICIOUS_FIELDS)) for i in (1, 2)]
    ingest_messages(
        lake,
        [
            *suspicious,
            *suspicious,
            message(3, "junk"),
            message(3, "junk"),
            message(4, None),
        ],
    )
    offset_range = {"partition_id": 0, "first_sequence": 1, "last_sequence": 1}
    commit = {
        "commit_id": 1,
        "committed_at": timestamp_at(seconds=30),
        "batch_id": 1,
    } | offset_range
    lake.commits.append(make_feed_df(spark, "stream_commits", [commit]))
    review = {
        "action_id": 1,
        "acted_at": timestamp_at(minutes=60),
        "transaction_id": "T1",
        "sar_status": "SUBMITTED",
    }
    evidence = Evidence.stored_in(lake, make_feed_df(spark, "sar_reviews", [review]))
    met_limits = Limits(
        lag_limit_seconds=29,
        high_value_spike_limit=2,
        dead_letter_spike_limit=2,
        backlog_limit=1,
    )
    breached_limits = Limits(
        **{name: limit - 0.5 for name, limit in vars(met_limits).items()}
    )
    for _ in range(2):
        run_monitor(
            evidence, {"met": met_limits, "missed": breached_limits}, lake.breach_log
        )
    peak_values = dict(
        fraud_spike=2.0,
        lag=29.0,
        dead_letter_spike=2.0,
        sar_backlog=1.0,
        detection=30.0,
        submission=60.0,
    )
    expected = [
        ("missed", check, START.date(), value - 0.5, 1, value)
        for check, value in peak_values.items()
    ]
    assert_same_rows(lake.breach_log.read(), expected)


@pytest.mark.parametrize(
    "value", ["-1", '"5"', "true", "null", "NaN", "Infinity", '1, "backlog_limits": 1']
)
def test_invalid_limit_is_rejected(spark, tmp_path, value):
    (tmp_path / "limits.json").write_text(f'{{"backlog_limit": {value}}}')
    with pytest.raises(ValueError, match="backlog_limit"):
        Limits.load(spark, str(tmp_path / "limits.json"))


def test_failed_rescoring_completes_on_retry_and_preserves_reviewed_cases(
    spark, lake, monkeypatch
):
    lake.silver.append(
        make_silver_df(
            spark,
            [
                make_payment(1, **SUSPICIOUS_FIELDS),
                make_payment(2, ip_country="FR", transaction_type=""),
            ],
        )
    )
    gold.run_gold(lake)
    review = {
        "action_id": 1,
        "acted_at": START,
        "transaction_id": "T1",
        "sar_status": "UNDER_REVIEW",
    }
    gold.update_case_statuses(
        lake.sar_queue, make_feed_df(spark, "sar_reviews", [review])
    )
    events_before = rows_of(lake.silver.read().drop(*RISK_RESULT_FIELDS))
    version_before = lake.silver.version()
    rules = json.loads(STANDARD_RULES_JSON)
    rules["weights"] |= {"high_value_weight": 0, "geo_mismatch_weight": 0.7}
    with pytest.raises(InvalidRulesError):
        rescore_history(lake, json.dumps(rules)[:-1])
    assert lake.silver.version() == version_before

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gold, "queue_cases", refuse)
        rescore_history(lake, json.dumps(rules))
    assert lake.sar_queue.read().count() == 1
    assert rescore_history(lake, json.dumps(rules))["cases_queued"] == 1
    assert not any(rescore_history(lake, json.dumps(rules)).values())
    assert rows_of(lake.silver.read().drop(*RISK_RESULT_FIELDS)) == events_before
    cases_df = lake.sar_queue.read().select(
        "transaction_id", "risk_score", "sar_status"
    )
    assert rows_of(cases_df) == [
        ("T1", 0.75, "UNDER_REVIEW"),
        ("T2", 0.7, "PENDING_NCA_REVIEW"),
    ]
    kpis_df = lake.fraud_kpis.read().select("risk_label", "transaction_count")
    assert rows_of(kpis_df) == [("ENHANCED_DUE_DILIGENCE", 1), ("SAR_ELIGIBLE", 1)]


def test_large_due_diligence_load_is_split_into_micro_batches(
    spark, tmp_path, monkeypatch
):
    messages = [message(i, make_payment(i, amount_gbp=6000.0)) for i in range(3)]
    data_dir = write_feeds(tmp_path / "data", broker_messages=messages)
    batches = []
    monkeypatch.setattr(
        stored,
        "read_messages",
        lambda *_: make_feed_df(spark, "broker_messages", messages).coalesce(1),
    )
    monkeypatch.setattr(stored, "_MESSAGES_PER_FILE", 2, raising=False)
    monkeypatch.setattr(broker, "_BACKLOG_BYTES_PER_CORE", 1, raising=False)
    monkeypatch.setattr(
        stored, "start_ingest", partial(stored.start_ingest, on_batch=batches.append)
    )
    due_diligence_df = stored.due_diligence_list(spark, data_dir)
    assert max(batch["bronze"] for batch in batches) == 2
    assert_same_rows(
        due_diligence_df, run_sql(data_dir, sql.load_sql("due_diligence_list"))
    )

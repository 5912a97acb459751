"""Tests for the persisted output and idempotency of batch jobs."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskweir.jobs import chain, gold, loading, retention
from riskweir.operators.tiers import (
    validate_and_score_messages,
    bronze_rows,
    dead_letter_rows,
    silver_rows,
)
from riskweir.plans import sql, upkeep
from riskweir.schemas import SchemaMismatchError
from riskweir.sources import scratch
from riskweir.sources.lake import Lake
from tests.builders import (
    SALT,
    START,
    SUSPICIOUS_FIELDS,
    timestamp_at,
    make_feed_df,
    message,
    make_payment,
    make_silver_df,
)
from tests.comparing import assert_same_rows, rows_of, run_sql


def make_messages_df(spark, payments):
    return make_feed_df(
        spark, "broker_messages", [message(row["receipt_id"], row) for row in payments]
    ).coalesce(1)


def append_to_silver(spark, lake, payments) -> None:
    lake.silver.append(
        silver_rows(
            validate_and_score_messages(make_messages_df(spark, payments), SALT)
        )
    )


def test_silver_load_quarantines_invalid_rows_validates_schema_and_is_idempotent(
    spark, lake
):
    payments_df = make_feed_df(
        spark,
        "payments",
        [make_payment(1), make_payment(1), make_payment(2, amount_gbp=float("nan"))],
    )
    assert [loading.load_silver(payments_df, lake, SALT) for _ in range(2)] == [
        {"quarantined": 1, "silver": 1}
    ] * 2
    assert lake.silver.read().count() == 1 and lake.silver.version().parts[0].endswith(
        "transaction_type=CARD"
    )
    quarantined_df = lake.quarantine.read().select(
        "account_id_hash", "quarantine_reason"
    )
    assert rows_of(quarantined_df) == [(SALT.digest("ACC-1"), "NON_FINITE_AMOUNT")]
    with pytest.raises(SchemaMismatchError, match="amount_gbp"):
        loading.load_silver(
            payments_df.withColumn("amount_gbp", payments_df.currency), lake, SALT
        )


def test_dashboard_views_sort_newest_first_and_reflect_updates_across_sessions(
    spark, lake
):
    payments = [
        make_payment(n, event_timestamp=timestamp_at(hours=n), **SUSPICIOUS_FIELDS)
        for n in (2, 1, 3)
    ]
    dead_letters_df = dead_letter_rows(
        validate_and_score_messages(
            make_messages_df(spark, [make_payment(9, amount_gbp=None)]), SALT
        )
    )
    lake.dead_letters.declare(dead_letters_df.schema)
    for row in payments:
        append_to_silver(spark, lake, [row])
        gold.run_gold(lake, rebuild=True)
        if row is payments[0]:
            chain.create_dashboard_views(lake)
        lake.dead_letters.append(dead_letters_df.replace("T9", row["transaction_id"]))
    other_session = spark.newSession()

    def read_view_column(view: str, column: str) -> list:
        return (
            other_session.table(f"{lake.database}.{view}").toArrow()[column].to_pylist()
        )

    assert read_view_column("vw_fraud_kpis", "hour_bucket") == [
        timestamp_at(hours=n) for n in (3, 2, 1)
    ]
    assert (
        read_view_column("vw_sar_queue", "transaction_id")
        == read_view_column("vw_dead_letter", "transaction_id")
        == ["T3", "T1", "T2"]
    )
    decision = {
        "action_id": 1,
        "acted_at": START,
        "transaction_id": "T1",
        "sar_status": "SUBMITTED",
    }
    gold.update_case_statuses(
        lake.sar_queue, make_feed_df(spark, "sar_reviews", [decision])
    )
    assert lake.sar_queue.vacuum(timedelta(0)).removed and read_view_column(
        "vw_sar_queue", "transaction_id"
    ) == ["T3", "T2"]


def test_erasure_stays_pending_until_files_from_earlier_runs_are_deleted(
    spark, tmp_path, monkeypatch, begin_new_run
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"{tmp_path}/scratch")
    payments = [
        make_payment(1, account_id="ACC-7"),
        make_payment(2),
        make_payment(3, event_timestamp=timestamp_at(days=-91)),
    ]
    Lake.under(spark, str(tmp_path)).bronze.append(
        bronze_rows(make_messages_df(spark, payments))
    )
    begin_new_run()
    lake = Lake.under(spark, str(tmp_path))
    request = {
        "request_id": 5,
        "received_at": START,
        "request_type": "ERASE",
        "raw_identifier": "ACC-7",
    }
    (erasure_path,) = retention.erase_subjects(
        lake, make_feed_df(spark, "subject_requests", [request])
    ).data_left
    _, expired_path = retention.expire_bronze(lake, START.date()).data_left
    assert rows_of(lake.pending_deletions.read().select("path")) == [
        (expired_path,),
        (erasure_path,),
    ]
    assert rows_of(lake.erasure_log.read().select("sequence_number", "status")) == [
        (1, "PENDING")
    ]
    assert not list((tmp_path / "scratch").rglob("*.parquet"))

    shutil.rmtree(erasure_path)
    assert retention.expire_bronze(lake, START.date()).data_left == (expired_path,)
    assert rows_of(lake.pending_deletions.read().select("path")) == [(expired_path,)]
    assert rows_of(lake.erasure_log.read().select("status")) == [("ERASED",)]


def test_case_files_are_overwritten_on_rerun(spark, lake):
    silver_df = make_silver_df(
        spark,
        [
            make_payment(
                n, event_timestamp=timestamp_at(days=n // 2), **SUSPICIOUS_FIELDS
            )
            for n in range(3)
        ],
    )
    for _ in range(2):
        gold.export_case_files(
            silver_df, make_feed_df(spark, "sar_reviews", []), lake.case_files
        )
    output_files = sorted(Path(lake.case_files.path, "data").rglob("*.json"))
    assert [
        (path.parent.name, len(path.read_text().splitlines())) for path in output_files
    ] == [
        ("event_date=2025-03-01", 1),
        ("event_date=2025-03-02", 1),
    ]


def test_clustering_enables_data_skipping_on_both_columns(spark, sample_dir):
    result = upkeep.silver_clustering(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, sql.load_sql("silver_load")).select(
        result.column_names[:-1]
    )
    assert_same_rows(result.drop_columns("file_name"), expected)
    rows = result.to_pandas()
    assert rows.file_name.value_counts().max() <= len(rows) / 16
    for column in ("account_id_hash", "event_timestamp"):
        file_ranges = rows.groupby("file_name")[column].agg(["min", "max"])
        assert (
            sum(
                rows[column].between(low, high).mean()
                for low, high in file_ranges.to_numpy()
            )
            <= len(file_ranges) / 2
        )

"""End-to-end CLI tests that run commands in sequence, as a scheduler would."""

import json
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from riskweir import cli
from riskweir.config import Settings
from riskweir.session import session_settings
from tests.builders import (
    SALT_TEXT,
    STANDARD_RULES_JSON,
    START,
    SUSPICIOUS_FIELDS,
    timestamp_at,
    deliver,
    message,
    make_payment,
    write_feeds,
)
from tests.comparing import rows_of


@pytest.fixture
def settings_file(tmp_path, monkeypatch) -> str:
    monkeypatch.setenv("RISKWEIR_SALT", SALT_TEXT)
    settings = {
        name: f"{tmp_path}/{name}"
        for name in ("bronze", "silver", "gold", "checkpoints")
    }
    settings |= {
        "source": {"kind": "folder", "path": f"{tmp_path}/topic"},
        "version_retention_hours": 0,
    }
    settings |= {
        "reviews_folder": f"{tmp_path}/reviews",
        "submission_target_minutes": 5,
    }
    (tmp_path / "reviews").mkdir()
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    return str(tmp_path / "settings.json")


@pytest.fixture
def command(spark, capsys):
    def run(*args) -> str:
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            cli.run_command(spark, cli.build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out

    return run


def test_pipeline_runs_from_synthetic_payments_to_dashboards(
    spark, tmp_path, settings_file, command
):
    command("generate", tmp_path / "sample", "--rows", 500, "--malformed", 15)
    assert (
        command("publish", settings_file, tmp_path / "sample/csv")
        == "sent 500 messages\n"
    )
    assert "sent 12 " in command(
        "publish",
        settings_file,
        tmp_path / "sample/jsonl",
        "--kind",
        "jsonl",
        "--limit",
        12,
    )
    command("ingest", settings_file, "--until-drained")
    command("update-gold", settings_file)
    command("reconcile", settings_file, "--last-days", 1)
    lake = Settings.load(spark, settings_file).lake(spark)
    silver_rows = rows_of(lake.silver.read())

    for path in map(Path, command("tidy", settings_file).splitlines()):
        assert path.exists() and path.is_relative_to(tmp_path)
    assert (
        rows_of(lake.silver.read()) == silver_rows
        and len(lake.silver.read().inputFiles()) == 4
    )
    assert command("show", settings_file, "vw_dead_letter").count("PENDING") == 12
    command("report", settings_file, "tier-balance", "--output", tmp_path / "balance")
    balance_df = (
        spark.read.parquet(f"{tmp_path}/balance")
        .groupBy()
        .sum("bronze_rows", "unaccounted_rows")
    )
    assert rows_of(balance_df) == [(512, 0)]

    transaction_id = lake.sar_queue.read().first().transaction_id
    decision = {
        "action_id": 1,
        "acted_at": START,
        "transaction_id": transaction_id,
        "sar_status": "DISMISSED",
    }
    feeds_dir = write_feeds(tmp_path / "feeds", sar_reviews=[decision])
    command("decide-cases", settings_file, f"{feeds_dir}/sar_reviews.parquet")
    counts_by_job = {
        job: json.loads(counts)
        for job, counts in rows_of(lake.run_log.read().select("job", "row_counts"))
    }
    assert (
        counts_by_job["gold"]["cases_queued"]
        == counts_by_job["gold"]["sar_eligible"]
        > 0
    )
    assert (counts_by_job["reconcile"], counts_by_job["decide-cases"]) == (
        {"recovered": 0},
        {"changed": 1},
    )


def test_streaming_alerts_consume_broker_messages(
    spark, tmp_path, settings_file, command
):
    on_time = [
        message(
            n,
            make_payment(
                n, amount_gbp=6000.0, event_timestamp=timestamp_at(hours=2 * (n // 51))
            ),
        )
        for n in range(52)
    ]
    late = message(
        99,
        make_payment(
            99,
            event_timestamp=timestamp_at(days=-2),
            enqueued_time=START,
            **SUSPICIOUS_FIELDS,
        ),
    )
    future_dated = message(
        98, make_payment(98) | {"event_timestamp": datetime(9999, 1, 1, tzinfo=UTC)}
    )
    for batch in ([future_dated], [*on_time, *on_time, late]):
        deliver(tmp_path / "topic", batch)
        command("alerts", settings_file, "--until-drained")
    lake = Settings.load(spark, settings_file).lake(spark)
    kpis_df, spikes_df = (
        lake.live(name).read() for name in ("hourly_kpis", "high_value_spikes")
    )
    assert rows_of(kpis_df.select("hour_bucket", "transaction_count")) == [(START, 51)]
    assert rows_of(spikes_df.select("window_start", "high_value_count")) == [
        (START, 51)
    ]
    assert rows_of(lake.sar_queue.read().select("transaction_id")) == [("T99",)]
    assert rows_of(lake.live("untimely_payments").read().select("transaction_id")) == [
        ("T98",),
        ("T99",),
    ]
    assert (
        rows_of(lake.sessions.read().select("payment_count")) == [(51,)]
        and lake.live("overdue_cases").exists()
    )

    table = lake.live("hourly_kpis")
    table.append(kpis_df)
    command("tidy", settings_file)
    assert len(table.version().parts) == 1 and table.read().count() == 2


def test_stored_payments_are_reported_and_traced_after_salt_rotation(
    spark, tmp_path, settings_file, command, monkeypatch
):
    deliver(
        tmp_path / "topic",
        [
            message(1, make_payment(1, **SUSPICIOUS_FIELDS)),
            message(2, make_payment(2, account_id="ACC-2")),
        ],
    )
    command("run-all", settings_file)
    monkeypatch.setenv("OLD_SALT", SALT_TEXT)
    monkeypatch.setenv("RISKWEIR_SALT", "another made-up salt")
    command("rotate-salt", settings_file, "OLD_SALT")
    request = {
        "request_id": 1,
        "received_at": START,
        "request_type": "TRACE",
        "raw_identifier": "ACC-2",
    }
    deliver(tmp_path / "requests", [request], "subject_requests")
    review = {
        "action_id": 1,
        "acted_at": timestamp_at(minutes=6),
        "transaction_id": "T1",
        "sar_status": "SUBMITTED",
    }
    deliver(tmp_path / "reviews", [review], "sar_reviews")
    trace_output = command("trace", settings_file, tmp_path / "requests")
    report_output = command("report", settings_file, "high-value")
    assert (
        "T1|" in trace_output,
        "T2|" in trace_output,
        "T1|" in report_output,
        "T2|" in report_output,
    ) == (False, True, True, False)
    assert "BREACHED" in command("report", settings_file, "submission-sla")


def test_scheduled_jobs_update_output_tables(spark, tmp_path, settings_file, command):
    other_payment = make_payment(2, account_id="ACC-2", amount_gbp=5000.5)
    deliver(
        tmp_path / "topic",
        [message(1, make_payment(1, **SUSPICIOUS_FIELDS)), message(2, other_payment)],
    )
    review = {
        "action_id": 1,
        "acted_at": timestamp_at(minutes=6),
        "transaction_id": "T1",
        "sar_status": "SUBMITTED",
    }
    request = {
        "request_id": 1,
        "received_at": START,
        "request_type": "TRACE",
        "raw_identifier": "ACC-2",
    }
    deliver(tmp_path / "reviews", [review], "sar_reviews")
    deliver(tmp_path / "requests", [request], "subject_requests")
    (tmp_path / "wary.json").write_text(json.dumps({"high_value_spike_limit": 1}))
    lower_thresholds = {"sar_score_threshold": 0.3, "edd_score_threshold": 0.3}
    (tmp_path / "rules.json").write_text(
        json.dumps(json.loads(STANDARD_RULES_JSON) | lower_thresholds)
    )
    command("run-all", settings_file)
    command("monitor", settings_file, "--profile", tmp_path / "wary.json")
    command("rescore", settings_file, tmp_path / "rules.json")
    command("due-diligence", settings_file)
    command("trace-messages", settings_file, tmp_path / "requests")

    lake = Settings.load(spark, settings_file).lake(spark)
    breaches_df = (
        lake.breach_log.read()
        .filter("check_name NOT IN ('lag', 'detection')")
        .drop("breach_date")
    )
    assert rows_of(breaches_df) == [
        ("default", "submission", 5.0, 1, 6.0),
        ("wary", "fraud_spike", 1.0, 1, 2.0),
    ]
    assert (
        rows_of(lake.due_diligence.read().select("risk_label"))
        == [("SAR_ELIGIBLE",)] * 2
    )
    assert rows_of(
        lake.trace_findings.read().select("transaction_id", "sar_queued")
    ) == [("T2", True)]


@pytest.mark.parametrize("job", ["expire", "upkeep"])
def test_expiry_fails_until_raw_data_is_deleted(
    tmp_path, settings_file, command, begin_new_run, capsys, job
):
    deliver(
        tmp_path / "topic",
        [message(1, make_payment(1, event_timestamp=timestamp_at(days=-400)))],
    )
    command("ingest", settings_file, "--until-drained")
    begin_new_run()
    for _ in range(2):
        with pytest.raises(SystemExit, match="still in 1 paths"):
            command(job, settings_file)
        (path,) = capsys.readouterr().out.splitlines()
    assert Path(path).is_relative_to(tmp_path / "bronze")
    shutil.rmtree(path)
    assert command(job, settings_file) == ""


def test_plan_command_writes_output(spark, awkward_dir, tmp_path, command):
    command("plan", "profile_stats", awkward_dir, "--output", tmp_path / "profile")
    assert spark.read.parquet(str(tmp_path / "profile")).first().total_rows > 1000


@pytest.mark.parametrize(
    "change", [{"watermark_minute": 5}, {"source": {"kind": "pigeon"}}]
)
def test_rejects_invalid_settings(spark, settings_file, change):
    Path(settings_file).write_text(
        json.dumps(json.loads(Path(settings_file).read_text()) | change)
    )
    with pytest.raises(ValueError, match="watermark_minute|source.kind"):
        Settings.load(spark, settings_file)


def test_loads_example_settings(spark):
    settings = Settings.load(
        spark, str(Path(__file__).parents[1] / "configs" / "settings.json")
    )
    assert settings.trigger_interval == "10 seconds"

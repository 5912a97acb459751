"""The command line: one subcommand per job, for a scheduler to call. Run ``python -m riskweir --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from riskweir.config import Limits, Settings
from riskweir.functions.salt import Salt
from riskweir.jobs import chain, gold, recovery, retention
from riskweir.jobs.due_diligence import update_due_diligence
from riskweir.jobs.monitor import Evidence, run_monitor
from riskweir.jobs.reports import REPORTS, Stored
from riskweir.jobs.rescoring import rescore_history
from riskweir.jobs.tracing import process_trace_requests
from riskweir.jobs.upkeep import DeletionsPending, run_upkeep
from riskweir.operators.parsing import parse_events
from riskweir.operators.privacy import trace_subjects
from riskweir.operators.rules import load_rules
from riskweir.plans.catalogue import PLANS
from riskweir.schemas import FEED_SCHEMAS
from riskweir.session import build_session
from riskweir.sources import broker, exports, files, synthetic
from riskweir.sources.scratch import release_scratch
from riskweir.streaming.queries import await_all

_VIEWS = ("vw_fraud_kpis", "vw_executive_summary", "vw_sar_queue", "vw_dead_letter")


def ingest(spark: SparkSession, settings: Settings, until_drained: bool) -> None:
    """Stream broker messages into bronze, silver and the dead letters."""
    lake = settings.lake(spark)
    await_all(
        [
            chain.start_configured_ingest(
                lake, settings, settings.salt(), until_drained=until_drained
            )
        ]
    )


def alerts(spark: SparkSession, settings: Settings, until_drained: bool) -> None:
    """Stream suspicious payments into the case queue, and keep the live KPIs and alerts."""
    await_all(
        chain.start_configured_alerts(
            spark, settings, settings.salt(), until_drained=until_drained
        )
    )


def update_gold(
    spark: SparkSession, settings: Settings, rebuild: bool, replace_queued_cases: bool
) -> None:
    """Merge what has changed in silver since the last run into the KPIs and the suspicious-activity cases."""
    lake = settings.lake(spark)
    chain.record_run(
        lake,
        "gold",
        gold.run_gold(lake, rebuild=rebuild, replace_queued_cases=replace_queued_cases),
    )


def run_all(spark: SparkSession, settings: Settings) -> None:
    """Ingest all waiting messages, then update and compact gold."""
    chain.run_pipeline(spark, settings, settings.salt())


def reconcile(spark: SparkSession, settings: Settings, last_days: int | None) -> None:
    """Recover from bronze the transactions that silver lacks."""
    lake = settings.lake(spark)
    rules = load_rules(spark, settings.rules_file)
    since = None if last_days is None else _utc_now_minus(days=last_days).date()
    recovered = recovery.reconcile(
        lake,
        lake.commits.read(),
        settings.salt(),
        rules,
        since=since,
        lenient=settings.lenient_parsing,
    )
    chain.record_run(lake, "reconcile", {"recovered": recovered.count()})


def decide_cases(spark: SparkSession, settings: Settings, feed: str) -> None:
    """Give queued cases the status that analysts last set."""
    lake = settings.lake(spark)
    changed = gold.update_case_statuses(
        lake.sar_queue, _read_feed(spark, "sar_reviews", feed)
    )
    chain.record_run(lake, "decide-cases", {"changed": changed})


def replay_dead_letters(spark: SparkSession, settings: Settings, feed: str) -> None:
    """Move the dead letters that operators fixed into silver, and record all their decisions."""
    lake = settings.lake(spark)
    reviews = _read_feed(spark, "dead_letter_reviews", feed)
    outcomes = recovery.replay_dead_letters(
        lake, reviews, settings.salt(), load_rules(spark, settings.rules_file)
    )
    counts = {
        "replayed": outcomes.filter("outcome = 'REPLAYED'").count(),
        "changed": recovery.record_reviews(lake.dead_letters, reviews),
    }
    chain.record_run(lake, "replay-dead-letters", counts)


def tidy(spark: SparkSession, settings: Settings) -> None:
    """Compact all tables, and print the paths that no retained version needs."""
    lake = settings.lake(spark)
    _print_paths(
        [
            *chain.compact_and_vacuum_landing(lake, settings),
            *chain.compact_and_vacuum_gold(lake, settings),
        ]
    )


def expire(spark: SparkSession, settings: Settings) -> None:
    """Drop the dates past retention from bronze. Fails, and prints the paths to delete, while raw data remains."""
    cleanup = retention.expire_bronze(
        settings.lake(spark), _utc_now_minus().date(), settings.bronze_retention_days
    )
    _require_paths_deleted(cleanup.data_left)


def upkeep(spark: SparkSession, settings: Settings) -> None:
    """Expire bronze and free outdated gold versions. Fails, and prints the paths to delete, while any remains."""
    try:
        run_upkeep(
            settings.lake(spark),
            _utc_now_minus(),
            settings.bronze_retention_days,
            settings.version_retention,
        )
    except DeletionsPending as pending:
        _require_paths_deleted(pending.paths)


def erase(spark: SparkSession, settings: Settings, feed: str) -> None:
    """Drop the messages of erasure subjects from bronze. Fails, and prints the paths to delete, while any remains."""
    _require_paths_deleted(
        retention.erase_subjects(
            settings.lake(spark), _read_feed(spark, "subject_requests", feed)
        ).data_left
    )


def trace(
    spark: SparkSession, settings: Settings, feed: str, output: str | None
) -> None:
    """List the stored transactions of the account ids and IBANs named in trace requests."""
    transactions = Stored(settings.lake(spark), settings).transactions()
    _write_or_show(
        trace_subjects(
            transactions, _read_feed(spark, "subject_requests", feed), settings.salt()
        ),
        output,
    )


def trace_messages(spark: SparkSession, settings: Settings, feed: str) -> None:
    """Store in trace_findings every message about the subjects of trace requests, rejected ones included."""
    lake = settings.lake(spark)
    findings = process_trace_requests(
        lake, _read_feed(spark, "subject_requests", feed), settings.salt()
    )
    chain.record_run(lake, "trace-messages", {"findings": findings})


def due_diligence(spark: SparkSession, settings: Settings) -> None:
    """Update the stored list of the transactions that ever reached the high-value threshold of the rules."""
    lake = settings.lake(spark)
    rules = load_rules(spark, settings.rules_file)
    changed = update_due_diligence(
        lake.silver, lake.due_diligence, rules.high_value_threshold_gbp
    )
    chain.record_run(lake, "due-diligence", {"changed": changed})


def monitor(spark: SparkSession, settings: Settings, profile: Sequence[str]) -> None:
    """Hold the alert limits and service targets against the stored tables, and update the daily breach_log."""
    profiles = {"default": settings} | {
        PurePosixPath(path).stem: Limits.load(spark, path) for path in profile
    }
    lake = settings.lake(spark)
    evidence = Evidence.stored_in(
        lake, Stored(lake, settings).reviews(), settings.watermark_minutes
    )
    chain.record_run(
        lake, "monitor", {"log_rows": run_monitor(evidence, profiles, lake.breach_log)}
    )


def rescore(spark: SparkSession, settings: Settings, rules_file: str) -> None:
    """Score all stored history under new rules, correct the KPIs and queue the newly suspicious payments."""
    lake = settings.lake(spark)
    chain.record_run(
        lake, "rescore", rescore_history(lake, files.read_text(spark, rules_file))
    )


def rotate_salt(
    spark: SparkSession, settings: Settings, old_salt_variable: str
) -> None:
    """Bring all stored hashes under the present salt. Fails, and prints the paths to delete, while old ones remain."""
    lake = settings.lake(spark)
    old = Salt.from_environment(old_salt_variable)
    _require_paths_deleted(
        retention.rotate_stored_salt(
            lake, parse_events(lake.bronze.read()), old, settings.salt()
        )
    )


def show(spark: SparkSession, settings: Settings, view: str) -> None:
    """Print the top of a dashboard view."""
    chain.create_dashboard_views(settings.lake(spark))[view].show()


def report(
    spark: SparkSession, settings: Settings, name: str, output: str | None
) -> None:
    """Draw an investigation or monitoring report from the stored tables."""
    _write_or_show(REPORTS[name](Stored(settings.lake(spark), settings)), output)


def generate(
    spark: SparkSession, folder: str, rows: int, malformed: int, seed: int
) -> None:
    """Write made-up payments to FOLDER/csv and made-up malformed bodies to FOLDER/jsonl."""
    exports.write_exports(
        synthetic.generate_payments(spark, rows, seed), f"{folder}/csv"
    )
    synthetic.generate_malformed_bodies(spark, malformed).write.text(f"{folder}/jsonl")


def publish(
    spark: SparkSession, settings: Settings, folder: str, kind: str, limit: int | None
) -> None:
    """Send CSV exports, or files with one JSON body per line, to the configured source."""
    if kind == "csv":
        bodies = broker.serialise_events(
            exports.select_accepted_rows(exports.read_exports(spark, folder))
        )
    else:
        bodies = spark.read.text(folder).toDF("body")
    print(
        f"sent {settings.send(bodies if limit is None else bodies.limit(limit))} messages"
    )


def plan(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a ready-made plan over a folder of input feeds."""
    _write_or_show(PLANS[name](spark, data_dir), output)


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry out a parsed command line on the given session."""
    arguments = dict(vars(options))
    if "settings" in arguments:
        arguments["settings"] = Settings.load(spark, arguments["settings"])
    arguments.pop("job")(spark, **arguments)


def main() -> None:
    options = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        run_command(spark, options)
    finally:
        release_scratch(spark)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskweir", description="Payment fraud scoring on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[..., None], *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    for stream in (ingest, alerts):
        command(stream, "settings").add_argument(
            "--until-drained", action="store_true", help="stop once caught up"
        )
    updating = command(update_gold, "settings")
    updating.add_argument("--rebuild", action="store_true", help="recompute all hours")
    updating.add_argument(
        "--replace-queued-cases", action="store_true", help="also resets their status"
    )
    command(reconcile, "settings").add_argument(
        "--last-days", type=int, help="search only recent ingest dates"
    )
    for job in (run_all, tidy, expire, upkeep, due_diligence):
        command(job, "settings")
    for job in (decide_cases, replay_dead_letters, erase, trace_messages):
        command(job, "settings").add_argument(
            "feed", help="Parquet file or folder of the decisions or requests"
        )
    command(trace, "settings", "feed").add_argument(
        "--output", help="new folder for the whole result"
    )
    command(monitor, "settings").add_argument(
        "--profile",
        action="append",
        default=[],
        help="a JSON file of further limits, logged under the file's name",
    )
    command(rescore, "settings", "rules_file")
    command(rotate_salt, "settings").add_argument(
        "old_salt_variable", help="the variable that holds the old salt"
    )
    command(show, "settings").add_argument("view", choices=_VIEWS)
    generating = command(generate, "folder")
    generating.add_argument("--rows", type=int, default=100_000)
    generating.add_argument("--malformed", type=int, default=20)
    generating.add_argument("--seed", type=int, default=0)
    publishing = command(publish, "settings", "folder")
    publishing.add_argument("--kind", choices=("csv", "jsonl"), default="csv")
    publishing.add_argument(
        "--limit", type=int, help="send at most this many, for a smoke test"
    )
    reporting = command(report, "settings")
    planning = command(plan)
    for subparser, names in ((reporting, REPORTS), (planning, PLANS)):
        subparser.add_argument(
            "name", choices=names, metavar="name", help=", ".join(names)
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result; by default its top is printed",
        )
    planning.add_argument("data_dir")
    return parser


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _utc_now_minus(**span: int) -> datetime:
    return datetime.now(UTC) - timedelta(**span)


def _read_feed(spark: SparkSession, feed_name: str, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMAS[feed_name]).parquet(path)


def _print_paths(paths: Sequence[str]) -> None:
    for path in paths:
        print(path)


def _require_paths_deleted(paths: Sequence[str]) -> None:
    _print_paths(paths)
    if paths:
        raise SystemExit(
            f"the data is still in {len(paths)} paths; delete them and run this again"
        )

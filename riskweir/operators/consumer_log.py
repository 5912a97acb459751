"""Reconcile broker messages with the consumer's commit log to measure read counts and latency.

A commit covers a range of sequence numbers. Joining on the partition alone would compare every message with
every commit, and replays overlap so much that even the matching pairs grow quadratically. Each range is
therefore split into a few aligned cells (range join bins) of width 1, 64, 4,096... Both sides are aggregated per
cell and matched with an equi-join, regardless of range width or gaps in the sequence numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.calendar import seconds_between, utc_date
from riskweir.operators.running import max_aggregate, with_running_aggregates, total
from riskweir.operators.scoring import is_sar
from riskweir.operators.skew import lookup_join
from riskweir.schemas import MESSAGE_KEY
from riskweir.sources.scratch import Stage, materialize

DETECTION_TARGET_SECONDS = 30
LAG_LIMIT_SECONDS = 120

_CELL_JOIN_KEYS = ["partition_id", "bits", "cell"]
_LEVEL_BITS = 6
_TOP_BITS = 60


def build_commit_rows(batch: DataFrame, stream_id: str, batch_id: int) -> DataFrame:
    """Build the commit log rows for a micro-batch: the range read from each partition, with the current timestamp."""
    ranges = batch.groupBy("partition_id").agg(
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
    )
    return ranges.select(
        F.xxhash64(F.lit(f"{stream_id}/{batch_id}"), "partition_id").alias("commit_id"),
        F.current_timestamp().alias("committed_at"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "*",
    )


def with_read_counts(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``reads``, the number of commits that cover each message, and ``first_read_at``, the earliest commit time.

    Messages are deduplicated. Pass only the columns needed, since all of them become grouping keys.
    """
    cells = Stage(
        _split_ranges_into_cells(commits)
        .groupBy(*_CELL_JOIN_KEYS)
        .agg(F.count("*").alias("reads"), F.min("committed_at").alias("first")),
        top_bits=F.max("bits"),
    )
    return (
        _with_enclosing_cells(messages.distinct(), cells)
        .join(cells.rows, _CELL_JOIN_KEYS, "left")
        .groupBy(*messages.columns)
        .agg(
            F.coalesce(F.sum("reads"), F.lit(0)).alias("reads"),
            F.min("first").alias("first_read_at"),
        )
    )


def audit_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive messages that were all SKIPPED or all REREAD."""
    read_counts = materialize(with_read_counts(messages.select(*MESSAGE_KEY), commits))
    # Gaps and islands: the number of preceding messages with a different finding identifies each run.
    with_run_ids = with_running_aggregates(
        read_counts.selectExpr(
            "*", "int(reads > 0) AS not_skipped", "int(reads < 2) AS not_reread"
        ),
        ["partition_id"],
        ["sequence_number"],
        {"skipped_run": total("not_skipped"), "reread_run": total("not_reread")},
    )
    return (
        with_run_ids.filter("reads != 1")
        .groupBy(
            "partition_id",
            F.expr("IF(reads = 0, 'SKIPPED', 'REREAD') AS finding"),
            F.expr("IF(reads = 0, skipped_run, reread_run) AS run"),
        )
        .agg(
            F.min("sequence_number").alias("first_sequence"),
            F.max("sequence_number").alias("last_sequence"),
            F.count("*").alias("message_count"),
            F.max("reads").alias("max_reads"),
        )
        .select(
            "partition_id",
            "first_sequence",
            "last_sequence",
            "finding",
            "message_count",
            "max_reads",
        )
    )


def compute_detection_latencies(silver: DataFrame, commits: DataFrame) -> DataFrame:
    """Return distinct suspicious messages with ``latency_seconds`` from event to first commit (null if never read)."""
    sar_messages = with_read_counts(
        silver.filter(is_sar()).select(*MESSAGE_KEY, "event_timestamp"), commits
    )
    return sar_messages.withColumn(
        "latency_seconds", seconds_between("event_timestamp", "first_read_at")
    )


def compute_detection_compliance(
    silver: DataFrame,
    commits: DataFrame,
    target_seconds: float = DETECTION_TARGET_SECONDS,
) -> DataFrame:
    """Count the suspicious messages per event date that were first read within the target, late, or never."""
    sar_messages = compute_detection_latencies(silver, commits)
    latency = F.col("latency_seconds")
    return sar_messages.groupBy(utc_date("event_timestamp").alias("event_date")).agg(
        F.count("*").alias("sar_messages"),
        F.count_if(latency <= target_seconds).alias("met_count"),
        F.count_if(latency > target_seconds).alias("breached_count"),
        F.count_if(latency.isNull()).alias("undetected_count"),
        F.max(latency).alias("max_latency_seconds"),
    )


def find_lagging_batches(
    messages: DataFrame, commits: DataFrame, limit_seconds: float = LAG_LIMIT_SECONDS
) -> DataFrame:
    """Return the batches that committed a message more than ``limit_seconds`` after it was enqueued."""
    cells = Stage(
        _split_ranges_into_cells(_split_overlaps(commits)), top_bits=F.max("bits")
    )
    cell_stats = (
        _with_enclosing_cells(
            messages.select(*MESSAGE_KEY, "enqueued_time").distinct(), cells
        )
        .groupBy(*_CELL_JOIN_KEYS)
        .agg(F.count("*").alias("messages"), F.min("enqueued_time").alias("oldest"))
    )
    batch_delays = (
        lookup_join(cells.rows, cell_stats, _CELL_JOIN_KEYS)
        .groupBy("batch_id")
        .agg(
            F.min("oldest").alias("oldest_enqueued_time"),
            F.expr("sum(IF(is_first_read, messages, 0))").alias("message_count"),
            F.max(seconds_between("oldest", "committed_at")).alias("delay_seconds"),
        )
    )
    batch_commit_times = commits.groupBy("batch_id").agg(
        F.max("committed_at").alias("committed_at")
    )
    return batch_commit_times.join(
        batch_delays.filter(F.col("delay_seconds") > limit_seconds), "batch_id"
    )


def _split_overlaps(commits: DataFrame) -> DataFrame:
    """Split each range into the part that overlaps earlier ranges in its batch and the part that does not."""
    ranges = with_running_aggregates(
        commits.filter("first_sequence <= last_sequence"),
        ["batch_id", "partition_id"],
        ["first_sequence", "commit_id"],
        {"reached": max_aggregate("last_sequence")},
        inclusive=False,
    )
    return (
        ranges.withColumn("is_first_read", F.explode(F.lit([True, False])))
        .filter(
            "IF(is_first_read, reached IS NULL OR reached < last_sequence, reached >= first_sequence)"
        )
        .selectExpr(
            "batch_id",
            "committed_at",
            "partition_id",
            "is_first_read",
            "IF(is_first_read, greatest(first_sequence, reached + 1), first_sequence) AS first_sequence",
            "IF(is_first_read, last_sequence, least(last_sequence, reached)) AS last_sequence",
        )
    )


def _split_ranges_into_cells(ranges: DataFrame) -> DataFrame:
    """Explode each range into its maximal aligned cells; cell c of width 2**bits starts at c * 2**bits."""

    def is_within_range(cell: str, bits: str) -> str:
        start = f"shiftleft({cell}, {bits})"
        return f"({start} >= first_sequence AND ({start} | (shiftleft(1L, {bits}) - 1)) <= last_sequence)"

    # Skip cells more than one parent's width from both ends of the range, since their parent is fully contained.
    max_cell_offset = 2**_LEVEL_BITS - 1
    first_cell = "shiftright(first_sequence, bits)"
    last_cell = "shiftright(last_sequence, bits)"
    boundary_cells = (
        f"array_union(sequence({first_cell}, least({last_cell}, try_add({first_cell}, {max_cell_offset}))),"
        f" sequence(greatest({first_cell}, try_subtract({last_cell}, {max_cell_offset})), {last_cell}))"
    )
    parent_within_range = is_within_range(
        f"shiftright(cell, {_LEVEL_BITS})", f"bits + {_LEVEL_BITS}"
    )
    return (
        ranges.filter("first_sequence <= last_sequence")
        .withColumn("bits", F.expr(f"explode(sequence(0, {_TOP_BITS}, {_LEVEL_BITS}))"))
        .filter("try_add(first_sequence, shiftleft(1L, bits) - 1) <= last_sequence")
        .withColumn("cell", F.expr(f"explode({boundary_cells})"))
        .filter(
            f"{is_within_range('cell', 'bits')} AND (bits = {_TOP_BITS} OR NOT {parent_within_range})"
        )
        .drop("first_sequence", "last_sequence")
    )


def _with_enclosing_cells(messages: DataFrame, cells: Stage) -> DataFrame:
    """Explode each message into one row per cell width, up to the largest width used by the commits."""
    width_bits = F.expr(
        f"explode(sequence(0, {cells.metrics['top_bits'] or 0}, {_LEVEL_BITS}))"
    )
    return messages.withColumn("bits", width_bits).withColumn(
        "cell", F.expr("shiftright(sequence_number, bits)")
    )

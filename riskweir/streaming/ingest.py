"""Streaming ingestion into the lake tables."""

import logging
import math
import time
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweir.functions.salt import Salt
from riskweir.operators.cases import open_cases
from riskweir.operators.consumer_log import LAG_LIMIT_SECONDS, build_commit_rows
from riskweir.operators.privacy import pseudonymise
from riskweir.operators.rules import STANDARD_RULES, RiskRules
from riskweir.operators.scoring import is_sar
from riskweir.operators.tiers import (
    validate_and_score_messages,
    bronze_rows,
    dead_letter_rows,
    silver_rows,
)
from riskweir.operators.validation import is_complete
from riskweir.schemas import MESSAGE_KEY
from riskweir.sources.lake import Lake
from riskweir.sources.merge import insert_new
from riskweir.sources.table import Table, side_by_side
from riskweir.streaming.queries import (
    TRIGGER_INTERVAL,
    Output,
    get_batch_key,
    cached,
    start,
)

log = logging.getLogger(__name__)

OUTPUTS = ("bronze", "silver", "dead_letters")

_CACHED_BYTES_PER_TASK = 128 * 2**20
# Approximate per-message size of the envelope, parsed fields and hashes, in addition to the body.
_MESSAGE_OVERHEAD_BYTES = 400


def start_ingest(
    messages: DataFrame,
    lake: Lake,
    checkpoint: str,
    salt: Salt,
    interval: str | None = TRIGGER_INTERVAL,
    *,
    rules: RiskRules = STANDARD_RULES,
    lenient: bool = False,
    outputs: Collection[str] = OUTPUTS,
    log_commits: bool = False,
    lag_limit_seconds: float = LAG_LIMIT_SECONDS,
    on_batch: Callable[[dict[str, int]], None] | None = None,
) -> StreamingQuery:
    """Write each message exactly once to bronze and to either silver or the dead-letter table.

    One query feeds all outputs, so each body is parsed only once, in tasks of bounded size. Each table records its
    last committed batch. After a crash between writes, the batch is replayed and tables that committed it skip it.
    A warning is logged if a batch finishes more than ``lag_limit_seconds`` after its oldest message was enqueued.
    With ``log_commits``, consumed offset ranges are recorded in ``lake.commits`` for auditing. ``on_batch`` is called
    with the number of rows written to each output.
    """
    routes = {
        "bronze": (
            lake.bronze,
            lambda batch_df: bronze_rows(batch_df.select(*messages.columns)),
        ),
        "silver": (lake.silver, silver_rows),
        "dead_letters": (lake.dead_letters, dead_letter_rows),
    }
    routes = {name: routes[name] for name in outputs}

    def prepare_messages(raw_df: DataFrame) -> DataFrame:
        # Each batch is cached, so keep only the data that the selected outputs need.
        df = (
            raw_df
            if set(routes) == {"bronze"}
            else validate_and_score_messages(raw_df, salt, rules, lenient=lenient)
        )
        if "bronze" not in routes:
            df = df.drop("body")
        if set(routes) == {"dead_letters"} and not log_commits:
            df = df.filter("failure_category IS NOT NULL")
        return df

    prepared_df = prepare_messages(messages)
    for table, transform in routes.values():
        table.declare(transform(prepared_df).schema)

    def write_batch(raw_df: DataFrame, batch_id: int) -> None:
        batch_key = get_batch_key(raw_df, batch_id)
        batch_df = prepare_messages(_repartition_large_batch(raw_df))
        with cached(batch_df):
            # This action also populates the cache before the concurrent writes read it.
            min_enqueued_time = batch_df.selectExpr(
                "double(min(enqueued_time))"
            ).first()[0]
            writes = {
                name: partial(table.append, transform(batch_df), batch_key)
                for name, (table, transform) in routes.items()
            }
            row_counts = side_by_side(batch_df.sparkSession, writes)
            if log_commits:
                lake.commits.append(build_commit_rows(batch_df, *batch_key), batch_key)
        lag_seconds = (
            0 if min_enqueued_time is None else time.time() - min_enqueued_time
        )
        level = logging.WARNING if lag_seconds > lag_limit_seconds else logging.INFO
        log.log(
            level,
            "ingest batch %d added %s with a lag of %.0f seconds",
            batch_id,
            row_counts,
            lag_seconds,
        )
        if on_batch:
            on_batch(row_counts)

    return start(
        messages, messages.writeStream.foreachBatch(write_batch), checkpoint, interval
    )


def start_case_queue(
    messages: DataFrame,
    queue: Table,
    checkpoint: str,
    salt: Salt,
    interval: str | None = TRIGGER_INTERVAL,
    *,
    rules: RiskRules = STANDARD_RULES,
    lenient: bool = False,
) -> StreamingQuery:
    """Open a case for the first suspicious message of each transaction.

    Transactions are deduplicated against the queue table, so replays are idempotent even without the checkpoint.
    """
    suspicious_df = silver_rows(
        validate_and_score_messages(messages, salt, rules, lenient=lenient)
    ).filter(is_sar())
    queue.declare(open_cases(suspicious_df).schema)

    def enqueue_cases(batch_df: DataFrame, batch_id: int) -> None:
        order_columns = ["enqueued_time", *MESSAGE_KEY]
        opened_count = insert_new(
            queue, open_cases(batch_df), ["transaction_id"], order=order_columns
        )
        log.info("case batch %d opened %d cases", batch_id, opened_count)

    return start(
        suspicious_df,
        suspicious_df.writeStream.foreachBatch(enqueue_cases),
        checkpoint,
        interval,
    )


def start_payment_deduplication(
    payments: DataFrame,
    table: Table,
    checkpoint: str,
    salt: Salt,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write the first complete row per transaction, pseudonymised, and drop duplicates however late they arrive.

    There is no watermark, so the state retains one ID and count per transaction indefinitely. A transaction is new
    if its cumulative count equals its count in the current batch. ``dropDuplicates`` would keep an arbitrary row
    from that batch instead of the earliest, and would not partially aggregate duplicates before the shuffle.
    """
    complete_df = pseudonymise(payments.filter(is_complete()), salt)
    order_columns = ["enqueued_time", "receipt_id"]
    value_columns = [
        name
        for name in complete_df.columns
        if name not in (*order_columns, "transaction_id")
    ]

    def select_new_transactions(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("transaction_id")
            .agg(
                F.min("arrival").alias("first"),
                (F.count("arrival") == F.max("count")).alias("is_new"),
            )
            .filter("is_new")
            .select("transaction_id", "first.*")
            .select(*complete_df.columns)
        )

    arrivals_df = complete_df.select(
        "transaction_id", F.struct(*order_columns, *value_columns).alias("arrival")
    )
    with_counts_df = arrivals_df.unionByName(
        complete_df.groupBy("transaction_id").count(), allowMissingColumns=True
    )
    return Output(with_counts_df, select_new_transactions, mode="update").start(
        table, checkpoint, interval
    )


def _repartition_large_batch(messages: DataFrame) -> DataFrame:
    """Repartition a batch only if a partition would exceed the per-task cache limit.

    Spark splits files by compressed size, and only at row group boundaries. Parsed messages are ten times as large.
    """
    size_expr = F.expr(
        f"sum(ifnull(length(body), 0L) + {_MESSAGE_OVERHEAD_BYTES}) AS size"
    )
    partition_sizes = [
        row.size
        for row in messages.groupBy(F.spark_partition_id()).agg(size_expr).collect()
    ]
    if max(partition_sizes, default=0) <= _CACHED_BYTES_PER_TASK:
        return messages
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    return messages.repartition(
        parallelism
        * math.ceil(sum(partition_sizes) / parallelism / _CACHED_BYTES_PER_TASK)
    )

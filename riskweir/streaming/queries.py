"""Helpers for managing the lifecycle of streaming queries."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskweir.session import session_settings

TRIGGER_INTERVAL = "10 seconds"
# Checkpoint only each batch's state changes. Enabled unless overridden in the session config.
CHANGELOG_CHECKPOINTS = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

_STREAM_SETTINGS = {
    # Keep state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Cached micro-batches are read only a few times before being dropped, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def start(
    df: DataFrame, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start the writer for ``df`` from its checkpoint. Without an interval, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    changelog_settings = {
        CHANGELOG_CHECKPOINTS: df.sparkSession.conf.get(CHANGELOG_CHECKPOINTS, "true")
    }
    with session_settings(df.sparkSession, _STREAM_SETTINGS | changelog_settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def get_batch_key(batch: DataFrame, batch_id: int) -> tuple[str, int]:
    """Return the query ID and batch ID, which identify a micro-batch across restarts.

    The query ID is stored in the checkpoint, so a new checkpoint produces new keys.
    """
    return (
        batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
        batch_id,
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse within a ``with`` block and unpersist it on exit."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()

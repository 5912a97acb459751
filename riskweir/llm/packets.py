"""Shuffle small records in batches, as one compressed payload per destination.

One Spark row per token would use five times the space and take ten times as long. Instead, each task groups its
records by shard and emits one row, a *packet*, per shard for Spark to shuffle and store. Records are the columns of a
uint64 matrix, and a packet's ``kind`` identifies the record type.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.llm.arrays import group_offsets
from riskweir.llm.joins import shuffle_partitions, stage_rows
from riskweir.session import session_settings
from riskweir.sources.scratch import Stage

PACKET_SCHEMA = "shard long, kind long, payload binary"
SHARD_RECORDS = 1_000_000
FAN_OUT = 512
BATCH_BYTES = 6 << 20
# Sentinel shard ID for records that should not be sent.
NO_SHARD = -1

_RECORDS_PER_BATCH = 1 << 19
_PACKETS_PER_BATCH = 256
# Field count, record count, number of values wider than 32 bits, and whether the first field is delta-encoded.
_HEADER_FORMAT = "<IIQ?"
_LARGE_ROW_SETTINGS = {
    # Filters on shard or kind can only skip pages if those columns have as few rows per page as the payload column.
    "parquet.page.row.count.limit": "8",
    "parquet.page.size.row.check.min": "8",
    # With the defaults, a scan would read an entire file at once and copy it into a single batch.
    "parquet.hadoop.vectored.io.enabled": "false",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    # Each batch is held in both JVM off-heap memory and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


class Packet(NamedTuple):
    shard: int
    kind: int
    payload: bytes


# The (kind, records) batches received by one shard, ordered by kind.
ShardBatches = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class Exchange:
    """Routes records to ``shards`` destinations distributed across ``tasks`` tasks.

    Each task writes to at most ``fan_out`` destinations at a time; otherwise packets would shrink to single records as
    the corpus grows. With more shards than that, records are routed to a shard range first and relayed from there.
    """

    shards: int
    tasks: int
    fan_out: int

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        num_records: float,
        records_per_shard: int = SHARD_RECORDS,
        fan_out: int = FAN_OUT,
    ) -> "Exchange":
        """Size an exchange by record count, with at least one shard per core. More shards would only shrink packets."""
        num_shards = max(
            math.ceil(num_records / records_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        return cls(num_shards, min(num_shards, shuffle_partitions(spark)), fan_out)

    def coarser(self, factor: int) -> "Exchange":
        """Return an exchange sized for ``factor`` times fewer records."""
        num_shards = math.ceil(self.shards / factor)
        return Exchange(num_shards, min(num_shards, self.tasks), self.fan_out)

    def with_fewer_tasks(self, spark: SparkSession, factor: int) -> "Exchange":
        """Return an exchange with the same shards and up to ``factor`` times fewer tasks, without idling any cores."""
        num_tasks = max(
            math.ceil(self.tasks / factor), spark.sparkContext.defaultParallelism
        )
        return replace(self, tasks=min(num_tasks, self.tasks))

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(self.shards) >> 32).view(np.int64)

    def send(
        self, kind: int, records: np.ndarray, shard_ids: np.ndarray
    ) -> Iterator[Packet]:
        """Partition records into packets by destination shard, preserving record order. Runs on executors."""
        return _partition_records(kind, records, shard_ids, self._ranges()[0])

    def deliver(
        self, packets: DataFrame, stored_packets: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle packets to their shards, sorted by kind. ``stored_packets`` already have their final shard IDs."""
        hop_widths = self._ranges()
        for width, next_width in zip(hop_widths, hop_widths[1:]):
            # The source partition selects the relay, so a retried task routes records the same way even if rebatched.
            routed = packets.withColumn(
                "relay", F.col("shard") + F.spark_partition_id() % width
            )
            packets = process_shards(
                self._gather(routed, F.col("relay")).drop("relay"),
                partial(_forward_records, next_width),
            )
        return self._gather(
            packets if stored_packets is None else packets.union(stored_packets),
            F.col("shard"),
        )

    def parts(self, max_parts: int) -> list[Column]:
        """Return up to ``max_parts`` predicates that split the shards into ranges for separate shuffles."""
        width = self._ranges()[0]
        step = width * math.ceil(self.shards / width / max_parts)
        return [
            F.col("shard").between(start, start + step - 1)
            for start in range(0, self.shards, step)
        ]

    def _gather(self, packets: DataFrame, partition_key: Column) -> DataFrame:
        partition_id = (partition_key % self.tasks).cast("int")
        return packets.repartitionById(self.tasks, partition_id).sortWithinPartitions(
            "shard", "kind"
        )

    def _ranges(self) -> list[int]:
        """Return the number of shards per destination at each hop."""
        hop_widths = [1]
        while hop_widths[0] * self.fan_out < self.shards:
            hop_widths.insert(0, hop_widths[0] * self.fan_out)
        return hop_widths


def emit_packets(
    df: DataFrame, build_packets: Callable[[Iterator[pa.RecordBatch]], Iterable[Packet]]
) -> DataFrame:
    """Apply ``build_packets`` to each partition and return the packets as a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packets in batched(build_packets(batches), _PACKETS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(field) for field in zip(*packets)], names=Packet._fields
            )
        # Python workers are reused, and both allocators would otherwise retain the memory this task freed.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(map_partition, PACKET_SCHEMA)


def process_shards(
    shuffled_df: DataFrame, handler: Callable[[int, ShardBatches], Iterable[Packet]]
) -> DataFrame:
    """Call ``handler`` with each shard's ID and record batches, and return the packets it emits."""
    return emit_packets(
        shuffled_df,
        lambda batches: (
            packet
            for shard, shard_batches in iter_shard_batches(batches)
            for packet in handler(shard, shard_batches)
        ),
    )


def packet_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily configure the session for packet I/O, as Spark's defaults are tuned for much smaller rows."""
    return session_settings(spark, _LARGE_ROW_SETTINGS)


def stage_packets(packets: DataFrame) -> Stage:
    """Write packets to scratch storage in a layout that supports selective reads by shard or kind."""
    with packet_settings(packets.sparkSession):
        return stage_rows(packets)


def iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, ShardBatches]]:
    """Yield each shard ID with its records, unpacked in batches of bounded size. Runs on executors."""
    packets = (
        Packet(shard, kind, payload.as_py())
        for shard_ids, kinds, payloads in map(attrgetter("columns"), batches)
        for shard, kind, payload in zip(
            shard_ids.to_pylist(), kinds.to_pylist(), payloads
        )
    )
    return (
        (shard, _unpack_batches(shard_packets))
        for shard, shard_packets in groupby(packets, attrgetter("shard"))
    )


def pack(records: np.ndarray) -> bytes:
    """Serialize and compress records. Each field is split into byte planes so that small values compress well."""
    values = np.add(records, np.uint64(1), order="C")
    first_field = values[0] - np.uint64(1)
    use_delta_encoding = 32 * np.count_nonzero(
        first_field[1:] < first_field[:-1]
    ) < len(first_field)
    if use_delta_encoding:
        values[0, 1:] -= first_field[:-1]
    # Values that overflow 32 bits are stored separately, with 0 as a placeholder.
    values_u32 = values.astype("<u4", order="C")
    overflow_indices = np.flatnonzero((values > 0xFFFFFFFF) | (values_u32 == 0))
    overflow_values = values.take(overflow_indices).astype("<u8")
    values_u32.ravel()[overflow_indices] = 0
    byte_planes = (
        values_u32.view(np.uint8).reshape(*records.shape, 4).transpose(0, 2, 1).copy()
    )
    codec = pa.Codec("zstd", 1)
    header = struct.pack(
        _HEADER_FORMAT, *records.shape, len(overflow_values), use_delta_encoding
    )
    return b"".join(
        [
            header,
            codec.compress(overflow_values, asbytes=True),
            codec.compress(byte_planes, asbytes=True),
        ]
    )


def unpack(payload: bytes, out: np.ndarray | None = None) -> np.ndarray:
    num_fields, num_records, num_overflows, use_delta_encoding = struct.unpack_from(
        _HEADER_FORMAT, payload
    )
    frames = memoryview(payload)[struct.calcsize(_HEADER_FORMAT) :]
    data = pa.Codec("zstd").decompress(
        frames, 8 * num_overflows + 4 * num_fields * num_records
    )
    byte_planes = np.frombuffer(data, np.uint8, offset=8 * num_overflows).reshape(
        num_fields, 4, num_records
    )
    values_u32 = np.stack(byte_planes.transpose(1, 0, 2), axis=2).view("<u4")[:, :, 0]
    records = values_u32.astype(np.uint64, order="C")
    if num_overflows:
        records.ravel()[np.flatnonzero(values_u32 == 0)] = np.frombuffer(
            data, "<u8", num_overflows
        )
    records = np.subtract(records, 1, out=records if out is None else out)
    if use_delta_encoding:
        np.cumsum(records[0], out=records[0])
    return records


def _partition_records(
    kind: int, records: np.ndarray, shard_ids: np.ndarray, width: int
) -> Iterator[Packet]:
    """Yield one packet per range of ``width`` shards. If ``width`` > 1, append each record's offset in its range."""
    if not len(shard_ids):
        return
    if width > 1:
        records = np.vstack([records, (shard_ids % width).view(np.uint64)])
        shard_ids = shard_ids // width
    min_shard = int(shard_ids.min())
    targets = (shard_ids - min_shard).astype(np.uint16)
    sort_order = np.argsort(targets, kind="stable")
    offsets = group_offsets(np.bincount(targets))
    # Use row-major layout so each record is a single contiguous read.
    rows = np.ascontiguousarray(records.T)
    for target in np.flatnonzero(np.diff(offsets)).tolist():
        if min_shard + target != NO_SHARD:
            target_records = rows.take(
                sort_order[offsets[target] : offsets[target + 1]], axis=0
            ).T
            yield Packet((min_shard + target) * width, int(kind), pack(target_records))


def _forward_records(
    width: int, first_shard: int, loads: ShardBatches
) -> Iterator[Packet]:
    for kind, records in loads:
        yield from _partition_records(
            kind, records[:-1], first_shard + records[-1].view(np.int64), width
        )


def _unpack_batches(packets: Iterator[Packet]) -> ShardBatches:
    for kind, kind_packets in groupby(packets, attrgetter("kind")):
        payloads, num_records = [], 0
        for packet in kind_packets:
            payloads.append(packet.payload)
            num_records += struct.unpack_from(_HEADER_FORMAT, packet.payload)[1]
            if num_records >= _RECORDS_PER_BATCH:
                yield kind, _unpack_all(payloads)
                payloads, num_records = [], 0
        if payloads:
            yield kind, _unpack_all(payloads)


def _unpack_all(payloads: list[bytes]) -> np.ndarray:
    field_counts, record_counts, *_ = zip(
        *(struct.unpack_from(_HEADER_FORMAT, payload) for payload in payloads)
    )
    records = np.empty((field_counts[0], sum(record_counts)), np.uint64)
    for payload, (start, end) in zip(payloads, pairwise(group_offsets(record_counts))):
        unpack(payload, records[:, start:end])
    return records

"""File compaction and clustering to improve data skipping."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.operators.running import with_running_aggregates, total
from riskweir.sources import files
from riskweir.sources.scratch import materialize
from riskweir.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

_MAX_RANK_BITS = 12
_SAMPLES_PER_RANK = 32


def compact(
    table: Table,
    cluster_by: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    only_small_files: bool = False,
) -> int:
    """Rewrite a table into clustered files of about the target size; return the number of rows rewritten.

    The rewrite is atomic for readers and preserves concurrent appends. With ``only_small_files``, parts whose
    average file size is at least half the target are skipped, so the cost scales with the data added since the
    last run rather than with the table size.
    """
    sizes = _part_sizes(table)
    if only_small_files:
        sizes = {
            name: size
            for name, size in sizes.items()
            if 2 * size.bytes < size.files * target_file_bytes
        }
    file_count = sum(size.files for size in sizes.values())
    byte_count = sum(size.bytes for size in sizes.values())
    if file_count < 2:
        return 0
    return _rewrite_parts(
        table,
        list(sizes),
        cluster_by,
        min(file_count, math.ceil(byte_count / target_file_bytes)),
    )


def cluster(table: Table, columns: Sequence[str], file_count: int) -> int:
    """Rewrite a table into about ``file_count`` equal files, range-clustered on one column or Z-ordered on several."""
    return _rewrite_parts(table, table.version().parts, columns, file_count)


def cluster_rows(
    df: DataFrame,
    columns: Sequence[str],
    num_partitions: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Range-partition rows evenly and sort them by ``partition_by``, then by ``columns`` (Z-ordered if several)."""
    cluster_key = (
        F.col(columns[0])
        if len(columns) == 1
        else _z_value(df, columns, num_partitions)
    )
    # The tie-breaker lets a skewed key span multiple files.
    keyed = df.withColumns({"_position": cluster_key, "_tie": F.expr("xxhash64(*)")})
    partitioned = keyed.repartitionByRange(
        num_partitions, *partition_by, "_position", "_tie"
    )
    return partitioned.sortWithinPartitions(*partition_by, "_position").drop(
        "_position", "_tie"
    )


def with_file_name(table: Table) -> DataFrame:
    return table.read().withColumn(
        "file_name", F.substring_index(F.input_file_name(), "/", -1)
    )


def count_overlapping_file_pairs(table: Table, time_column: str) -> DataFrame:
    """Return a single row counting the file pairs in which each time range starts strictly before the other ends."""
    time_micros = F.unix_micros(time_column)
    file_ranges = materialize(
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy("file")
        .agg(F.min(time_micros).alias("first"), F.max(time_micros).alias("last"))
    )
    # Sweep-line algorithm. At equal timestamps, process interval ends, then zero-length intervals, then starts.
    point = "array((first AS at, 0 AS step))"
    interval = "array((first AS at, 1 AS step), (last AS at, -1 AS step))"
    endpoints = file_ranges.selectExpr(f"inline(IF(first = last, {point}, {interval}))")
    open_counts = with_running_aggregates(
        endpoints, [], ["at", "step"], {"open": total("step")}, inclusive=False
    )
    return open_counts.agg(
        F.expr("ifnull(sum(open) FILTER (WHERE step >= 0), 0) AS overlapping_pairs")
    )


def _part_sizes(table: Table) -> dict[str, files.DiskUsage]:
    """Return the file count and total bytes of each part, using a single distributed file listing."""
    parts = table.version().parts
    if len(parts) < 2:
        return {
            name: files.get_disk_usage(table.spark, table.part_path(name))
            for name in parts
        }
    listing = table.spark.read.load(
        [*map(table.part_path, parts)], "binaryFile", recursiveFileLookup=True
    )
    name = F.substring_index(
        F.substring_index("path", "/", -3 if table.partition_by else -2), "/", 2
    )
    sizes = listing.groupBy(name).agg(F.count("*"), F.sum("length")).collect()
    return {part: files.DiskUsage(*usage) for part, *usage in sizes}


def _rewrite_parts(
    table: Table, parts: Sequence[str], columns: Sequence[str], file_count: int
) -> int:
    partition_by = [table.partition_by] if table.partition_by else []
    existing = table.scan(table.version().schema, parts)
    load = table.write(
        existing, arrange=lambda df: cluster_rows(df, columns, file_count, partition_by)
    )
    table.publish([load], dropping=parts)
    return load.row_count


def _z_value(df: DataFrame, columns: Sequence[str], num_partitions: int) -> Column:
    """Compute the Z-order value by interleaving the bits of each column's rank. Using ranks balances skewed columns."""
    num_cols = len(columns)
    bits = min(
        math.ceil(math.log2(num_partitions) / num_cols) + 3,
        _MAX_RANK_BITS,
        62 // num_cols,
    )
    sample_size = _SAMPLES_PER_RANK * 2**bits
    # The bounded sample only determines the rank boundaries; every row is then ranked against them.
    fraction = min(1.0, sample_size / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=0).limit(2 * sample_size)
    sorted_samples = sample.agg(
        *(F.sort_array(F.collect_list(name)) for name in columns)
    ).first()
    z_value = F.lit(0).cast("bigint")
    for i, (name, values) in enumerate(zip(columns, sorted_samples)):
        if values:
            boundaries = F.lit(
                [values[len(values) * rank >> bits] for rank in range(2**bits)]
            )
            # Treating a rank's bits as digits in base 2**num_cols leaves room to interleave the other columns' bits.
            spread_ranks = ", ".join(
                f"{int(('0' * (num_cols - 1)).join(f'{rank:b}'), 2) << i}L"
                for rank in range(2**bits)
            )
            z_value += F.expr(f"array({spread_ranks})")[
                _binary_search(boundaries, F.col(name), bits)
            ]
    return z_value


def _binary_search(boundaries: Column, value: Column, bits: int) -> Column:
    """Return the index of the last of the 2**bits sorted boundaries that is <= ``value``, or 0 if there is none."""
    strides = F.lit([2**bit for bit in reversed(range(bits))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda i, step: F.when(boundaries[i + step] <= value, i + step).otherwise(i),
    )

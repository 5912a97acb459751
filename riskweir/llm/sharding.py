"""Uniform random shuffle into exact-size shards, using one exchange and only built-in Spark functions on the rows.

Under a uniform permutation, the number of rows each partition sends to each shard is hypergeometric (Gustedt, 2003).
Partitions are therefore permuted locally and counted, the communication matrix is sampled, each partition is split
according to its matrix row, and each shard permutes the rows it receives. Each shard is sorted in multiple buckets
(``cell``), so no task holds an entire shard.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.llm.columns import pack_other_columns, uniform
from riskweir.llm.joins import shuffle_partitions, stage_rows

# The matrix is sampled on the driver and broadcast. Partitions are coalesced to keep it within this many entries.
MAX_MATRIX_ENTRIES = 1 << 22

_CELLS_PER_TASK = 8
# monotonically_increasing_id() puts the partition id in the high bits and a row counter in this many low bits.
_COUNTER_BITS = 33
# NumPy's hypergeometric sampler only supports populations smaller than this.
_NUMPY_HYPERGEOMETRIC_LIMIT = 10**9


def shuffle_into_shards(df: DataFrame, n_shards: int, *, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's zero-based, gapless position within its shard.

    Shard row counts differ by at most one, with the larger shards first. Assignment ignores column values, so nulls
    and duplicates are treated like any other row. The result is deterministic for a given seed and input partitioning.
    Existing columns with these two names are overwritten; all others are kept. With fewer rows than shards, the last
    shards are empty.
    """
    if not 0 < n_shards <= MAX_MATRIX_ENTRIES:
        raise ValueError(f"the number of shards must be from 1 to {MAX_MATRIX_ENTRIES}")
    permuted_df = stage_rows(
        df.coalesce(MAX_MATRIX_ENTRIES // n_shards)
        .select(
            pack_other_columns(df, "shard", "slot").alias("row"),
            F.monotonically_increasing_id().alias("serial"),
        )
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.lit("before"), "serial"))
        .withColumn("serial", F.monotonically_increasing_id())
    ).rows.withColumn("part", F.shiftright("serial", _COUNTER_BITS))
    n_cells = math.ceil(
        _CELLS_PER_TASK * shuffle_partitions(df.sparkSession) / n_shards
    )
    sort_key = uniform(seed, F.lit("after"), "serial")
    assigned_df = permuted_df.join(
        F.broadcast(_compute_shard_boundaries(permuted_df, n_shards, seed)), "part"
    ).select(
        "row",
        "serial",
        _bisect_right(
            F.col("cuts"), F.col("serial") % 2**_COUNTER_BITS, n_shards
        ).alias("shard"),
        sort_key.alias("draw"),
        F.floor(sort_key * n_cells).alias("cell"),
    )
    shard_window = Window.partitionBy("shard").orderBy("cell")
    offsets_df = (
        assigned_df.groupBy("shard", "cell")
        .count()
        .withColumn("start", F.sum("count").over(shard_window) - F.col("count"))
    )
    rank_in_cell = F.row_number().over(
        Window.partitionBy("shard", "cell").orderBy("draw", "serial")
    )
    joined_df = assigned_df.join(F.broadcast(offsets_df), ["shard", "cell"])
    return joined_df.select(
        "row.*", "shard", (F.col("start") + rank_in_cell - 1).alias("slot")
    )


def write_shards(df: DataFrame, path: str, n_shards: int, *, seed: int = 0) -> None:
    """Shuffle and write Parquet to a new directory, partitioned by ``shard``. Each file is sorted by ``slot``."""
    sharded_df = shuffle_into_shards(df, n_shards, seed=seed)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: list[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform permutation."""
    rng = np.random.default_rng(seed)
    capacity = sum(partition_sizes) // n_shards + (
        np.arange(n_shards) < sum(partition_sizes) % n_shards
    )
    matrix = np.zeros((len(partition_sizes), n_shards), np.int64)
    for partition, size in enumerate(partition_sizes):
        matrix[partition] = _sample_shard_counts(rng, capacity, size)
        capacity -= matrix[partition]
    return matrix


def _compute_shard_boundaries(
    permuted_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Return the shard boundaries (``cuts``) of each partition (``part``) as cumulative row counts."""
    partition_sizes = dict(sorted(permuted_df.groupBy("part").count().collect()))
    boundaries = (
        sample_communication_matrix(list(partition_sizes.values()), n_shards, seed)
        .cumsum(axis=1)
        .tolist()
    )
    payload = json.dumps(
        [
            {"part": partition, "cuts": row}
            for partition, row in zip(partition_sizes, boundaries)
        ]
    )
    parsed = F.from_json(F.lit(payload), "array<struct<part: long, cuts: array<long>>>")
    return permuted_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(parsed)
    )


def _bisect_right(sorted_array: Column, value: Column, length: int) -> Column:
    """Count the entries less than or equal to ``value`` using binary search."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(length.bit_length()))))

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _sample_shard_counts(
    rng: np.random.Generator, capacity: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sample without replacement from the shards' remaining capacity, splitting recursively to fit NumPy's limit."""
    if len(capacity) == 1:
        return np.array([n_rows])
    if capacity.sum() < _NUMPY_HYPERGEOMETRIC_LIMIT:
        return rng.multivariate_hypergeometric(capacity, n_rows)
    left, right = np.array_split(capacity, 2)
    n_left = _sample_hypergeometric(rng, int(left.sum()), int(right.sum()), n_rows)
    return np.concatenate(
        [
            _sample_shard_counts(rng, left, n_left),
            _sample_shard_counts(rng, right, n_rows - n_left),
        ]
    )


def _sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample by inverse transform. By Hoeffding's bound, the truncated tails have a probability below 1e-30."""
    mean = n_draws * n_good // (n_good + n_bad)
    radius = 6 * math.isqrt(n_draws) + 7
    outcomes = np.arange(
        max(0, n_draws - n_bad, mean - radius), min(n_good, n_draws, mean + radius) + 1
    )
    k = outcomes[:-1].astype(float)
    log_weights = np.append(
        0,
        np.log(
            (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
        ).cumsum(),
    )
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(outcomes, p=weights / weights.sum()))

"""Join and partitioning helpers for large tables with heavily skewed keys."""

import math
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hot key threshold: a key with fewer rows than this will not overload a task.
BUSY_KEY_ROWS = 20_000

_SAMPLES_PER_HOT_KEY = 50
_SAMPLES_PER_BLOCK = 16
_MIN_SPLITS = 256
_SPLITS_PER_CORE = 4
# Above this value, distinct integers can round to the same double.
_MAX_EXACT_DOUBLE_INT = 2**53


class HotKeyBlocks(NamedTuple):
    """Rows with their block number, and a predicate matching the rows in large tie groups.

    A large tie group is at least one block's worth of rows with the same key and position, and gets its own block.
    ``is_crowd`` is None if there are no such groups.
    """

    rows: DataFrame
    is_crowd: Column | None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a table with many rows per key to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is under the session's threshold. Otherwise
    it splits hot keys across tasks, but only when both inputs come directly from a shuffle, which a lookup table
    just aggregated on the join key does not. The rebalance hint adds that shuffle.
    """
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, (str, Column)) else list(on), how
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], position: str, name: str
) -> HotKeyBlocks | None:
    """Add a block number column ``name`` for hot keys (null for other keys), or return None if no key is hot.

    Block numbers increase with the numeric ``position`` and boundaries follow its quantiles, so bursts are split as
    finely as steady traffic. Except for at most n large tie groups, no block or non-hot key holds more than about
    1/n of the rows. n scales with cluster size rather than data size, and bounds both samples collected to the driver.
    """
    num_splits = max(
        _MIN_SPLITS,
        _SPLITS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Adding zero casts the position to double and normalises -0.0 to 0.0.
    position_expr = f"{position} + 0D"
    key_hash, key_position_hash = (
        f"xxhash64({', '.join([seed, *keys])})" for seed in ("0", position_expr)
    )
    hot_key_counts = _estimate_hot_key_counts(
        rows.selectExpr(f"{key_hash} AS key"), num_splits
    )
    if not hot_key_counts:
        return None
    is_hot = _is_in(key_hash, hot_key_counts, "L")
    sample_size = _SAMPLES_PER_BLOCK * num_splits
    sample_df = (
        rows.filter(is_hot)
        .selectExpr(position_expr, key_position_hash)
        .sample(min(1.0, sample_size / sum(hot_key_counts.values())), seed=0)
    )
    sample = sorted(sample_df.collect())
    large_ties = {
        group_hash: pos
        for (pos, group_hash), count in Counter(sample).most_common(num_splits)
        if count > _SAMPLES_PER_BLOCK and abs(pos) < _MAX_EXACT_DOUBLE_INT
    }
    boundaries = {
        -math.inf,
        0.0,
        math.inf,
        *(pos for pos, _ in sample[::_SAMPLES_PER_BLOCK]),
    }
    boundaries |= {
        edge
        for pos in large_ties.values()
        for edge in (pos, math.nextafter(pos, math.inf))
    }
    with_position = rows.withColumn("_place", F.when(is_hot, F.expr(position_expr)))
    bucketed = (
        Bucketizer(splits=sorted(boundaries), inputCol="_place", outputCol=name)
        .transform(with_position)
        .drop("_place")
    )
    if not large_ties:
        return HotKeyBlocks(bucketed, None)
    return HotKeyBlocks(
        bucketed,
        is_hot
        & _is_in(position_expr, large_ties.values(), "D")
        & _is_in(key_position_hash, large_ties, "L"),
    )


def _estimate_hot_key_counts(keys_df: DataFrame, count: int) -> dict[int, float]:
    """Estimate the row count of each hot ``key`` from a sample, returning at most the ``count`` largest."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / BUSY_KEY_ROWS)
    key_counts = (
        keys_df.sample(fraction, seed=0)
        .groupBy("key")
        .agg((F.count("*") / fraction).alias("rows"))
    )
    return dict(
        key_counts.filter(F.col("rows") >= BUSY_KEY_ROWS)
        .orderBy(F.desc("rows"))
        .take(count)
    )


def _is_in(expression: str, values: Collection[float], type_suffix: str) -> Column:
    # Column.isin would make a call to the JVM for every value.
    return F.expr(
        f"{expression} IN ({', '.join(f'{value}{type_suffix}' for value in values)})"
    )

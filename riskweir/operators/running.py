"""Skew-resistant running and sliding window aggregates that spread hot keys across tasks.

A plain window sorts each key in a single task, which becomes a straggler when one account makes a large share of
all payments. This module splits hot keys into blocks by position. Each block is pre-aggregated, the partial
aggregates are accumulated per key, and every block gets a seed row with the aggregates of the key's other blocks.
A single window then handles both blocks and unsplit keys. A large tie group (rows at the same position, such as a
payroll run) cannot be split this way, so its aggregates are joined in instead. Results are exact and need no
row-level self-join.

Positions must be finite, non-null numbers, usually microseconds. The input is scanned several times, so pass a
stored or staged DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.functions.calendar import floor_to
from riskweir.operators.skew import split_hot_keys


class CombinableAggregate(NamedTuple):
    """An aggregate of one column whose partial results can be combined. Nulls are ignored."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]


class _DirectionalAggregates(NamedTuple):
    """Aggregates over preceding (``so_far``) and following (``to_come``) rows, keyed by the column each replaces."""

    so_far: Mapping[str, CombinableAggregate]
    to_come: Mapping[str, CombinableAggregate]

    @property
    def folds(self) -> dict[str, CombinableAggregate]:
        return {**self.so_far, **self.to_come}


def total(column: str) -> CombinableAggregate:
    return CombinableAggregate(
        column,
        F.sum,
        lambda left, right: F.coalesce(F.col(left) + F.col(right), left, right),
    )


def min_aggregate(column: str) -> CombinableAggregate:
    return CombinableAggregate(column, F.min, F.least)


def max_aggregate(column: str) -> CombinableAggregate:
    return CombinableAggregate(column, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    preceding: Mapping[str, CombinableAggregate],
    following: Mapping[str, CombinableAggregate] | None = None,
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per key over rows up to the current row (``preceding``) and from it onward (``following``).

    ``order_by`` is the position column followed by any numeric tie-breakers. If ``inclusive``, the frame includes
    the current row and its ties; otherwise it covers only rows sorted strictly before or after it.
    """
    spec = _DirectionalAggregates(preceding, following or {})
    window_input = df.withColumns(
        {name: F.col(agg.column) for name, agg in spec.folds.items()}
    )
    return _aggregate_in_blocks(window_input, keys, order_by, spec, inclusive)


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    window_size: int,
    aggregates: Mapping[str, CombinableAggregate],
) -> DataFrame:
    """Add aggregates per key over the trailing window from ``position - window_size`` to ``position``, inclusive.

    Integer positions are bucketed by ``window_size``, so each window is a prefix of the current bucket plus a suffix
    of the previous one. Each row is copied ``window_size`` later to supply that suffix. Nothing is subtracted, so min
    and max are supported, and a very large amount cannot cause precision loss in sums after it leaves the window.
    """
    value_columns = sorted({agg.column for agg in aggregates.values()})
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in value_columns)
    exploded = df.withColumn(
        "_echo", F.expr(f"explode(IF({has_value}, array(false, true), array(false)))")
    )
    exploded = exploded.withColumn(
        position, F.expr(f"{position} + IF(_echo, {window_size}, 0)")
    )
    prefix_aggs = {f"_near_{name}": agg for name, agg in aggregates.items()}
    suffix_aggs = {f"_far_{name}": agg for name, agg in aggregates.items()}
    exploded = exploded.select(
        *keys,
        position,
        "_echo",
        floor_to(F.col(position), window_size).alias("_tile"),
        *(
            F.expr(f"IF(_echo, NULL, {name}) AS {name}")
            for name in df.columns
            if name not in (*keys, position)
        ),
        *(
            F.expr(f"IF(_echo, NULL, {agg.column}) AS {name}")
            for name, agg in prefix_aggs.items()
        ),
        *(
            F.expr(f"IF(_echo, {agg.column}, NULL) AS {name}")
            for name, agg in suffix_aggs.items()
        ),
    )
    prefix_aggs, suffix_aggs = (
        {name: agg._replace(column=name) for name, agg in aggs.items()}
        for aggs in (prefix_aggs, suffix_aggs)
    )
    aggregated = with_running_aggregates(
        exploded, [*keys, "_tile"], [position], prefix_aggs, suffix_aggs
    )
    results = [
        agg.combine(f"_near_{name}", f"_far_{name}").alias(name)
        for name, agg in aggregates.items()
    ]
    return aggregated.filter("NOT _echo").select(*df.columns, *results)


def with_range_aggregates(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    offsets: tuple[int, int],
    aggregates: Mapping[str, CombinableAggregate],
) -> DataFrame:
    """For each anchor row, add aggregates over events with the same key within ``offsets`` of its timestamp.

    Equivalent to a range join and aggregation, without generating row pairs. Both inputs need an ``event_timestamp``.
    Offsets are inclusive bounds in microseconds; aggregates are null when no event is in range.
    """
    start_offset, end_offset = offsets
    event_micros = F.unix_micros("event_timestamp")
    value_columns = sorted({agg.column for agg in aggregates.values()})
    timeline = anchors.withColumns(
        {"_at": event_micros + end_offset, "_anchor": F.lit(True)}
    ).unionByName(
        events.select(key, event_micros.alias("_at"), *value_columns),
        allowMissingColumns=True,
    )
    return (
        with_trailing_aggregates(
            timeline, [key], "_at", end_offset - start_offset, aggregates
        )
        .filter("_anchor")
        .select(*anchors.columns, *aggregates)
    )


def _aggregate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    spec: _DirectionalAggregates,
    inclusive: bool,
) -> DataFrame:
    position, *tie_breakers = order_by
    block_column = f"_block_of_{position}"
    blocks = split_hot_keys(df, keys, position, block_column)
    if blocks is None:
        return _aggregate_over_window(df, keys, order_by, spec, inclusive)
    # With an exclusive frame and no tie-breakers, only the window can order tied rows, so they must go through it.
    has_tie_groups = blocks.is_crowd is not None and (inclusive or bool(tie_breakers))
    block_keys = [*keys, block_column]
    is_tie_group = blocks.is_crowd if has_tie_groups else F.lit(False)
    partials = (
        blocks.rows.dropna(subset=block_column)
        .groupBy(*block_keys, is_tie_group.alias("_crowd"))
        .agg(*(agg.aggregate(name).alias(name) for name, agg in spec.folds.items()))
    )
    seeds = _aggregate_over_window(
        partials, keys, [block_column], spec, inclusive=False
    )
    # The seed row holding the other blocks' aggregates has a null position, so it sorts first in both directions.
    seeded = blocks.rows.filter(~is_tie_group).unionByName(
        seeds.drop("_crowd"), allowMissingColumns=True
    )
    aggregated = _aggregate_over_window(
        seeded, block_keys, order_by, spec, inclusive
    ).dropna(subset=position)
    if has_tie_groups:
        tied_rows = blocks.rows.filter(is_tie_group)
        if tie_breakers:
            tied_rows = _aggregate_in_blocks(
                tied_rows, block_keys, tie_breakers, spec, inclusive
            )
            block_results = seeds
        else:
            tied_rows = tied_rows.withColumns(dict.fromkeys(spec.folds, F.lit(None)))
            block_results = _aggregate_over_window(
                partials, keys, [block_column], spec, inclusive=True
            )
        aggregated = aggregated.unionByName(
            _merge_tie_group_aggregates(
                tied_rows, block_results.filter("_crowd"), block_keys, spec.folds
            )
        )
    return aggregated.drop(block_column)


def _merge_tie_group_aggregates(
    tied_rows: DataFrame,
    block_results: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, CombinableAggregate],
) -> DataFrame:
    """Combine each row's partial aggregates with its tie group's row in ``block_results``.

    There is one such row per tie group and the number of groups is bounded, so the broadcast is safe.
    """
    renamed = block_results.toDF(*(f"_rest_{name}" for name in block_results.columns))
    joined = tied_rows.join(
        F.broadcast(renamed),
        F.expr(" AND ".join(f"{key} <=> _rest_{key}" for key in keys)),
    )
    combined = {
        name: agg.combine(name, f"_rest_{name}") for name, agg in aggregates.items()
    }
    return joined.withColumns(combined).select(*tied_rows.columns)


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    spec: _DirectionalAggregates,
    inclusive: bool,
) -> DataFrame:
    """Replace each column named in ``spec`` with its running aggregate over a plain window."""
    results = {}
    for aggregates, direction in (
        (spec.so_far, F.asc_nulls_first),
        (spec.to_come, F.desc_nulls_first),
    ):
        if aggregates:
            window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
            start = Window.unboundedPreceding
            window = (
                window.rangeBetween(start, Window.currentRow)
                if inclusive
                else window.rowsBetween(start, -1)
            )
            results |= {
                name: agg.aggregate(name).over(window)
                for name, agg in aggregates.items()
            }
    return df.withColumns(results)

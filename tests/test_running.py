"""Tests for running and sliding aggregates against a brute-force reference, with a third of the rows on one hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweir.operators import skew
from riskweir.operators.running import (
    max_aggregate,
    with_running_aggregates,
    total,
    with_trailing_aggregates,
)
from riskweir.session import session_settings
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of

_RNG = random.Random(3)
_KEYS = [*["hot"] * 10, None, *"abcdefghijklmnopqrs"]
_VALUES = [None, *range(-3, 9)]
# (id, key, position, value). Positions often tie and may be negative; keys and values may be null.
ROWS = [
    (row_id, _RNG.choice(_KEYS), _RNG.randint(-60, 60), _RNG.choice(_VALUES))
    for row_id in range(300)
]


@pytest.fixture(
    params=[1, 30, 1000], ids=["all keys busy", "one key busy", "no key busy"]
)
def any_split(request, monkeypatch):
    monkeypatch.setattr(skew, "BUSY_KEY_ROWS", request.param)
    monkeypatch.setattr(skew, "_SAMPLES_PER_BLOCK", min(request.param, 8))


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(spark, "id int, key string, at bigint, value bigint", ROWS)


def fold(agg_func, key, is_in_frame):
    values = [
        row[3]
        for row in ROWS
        if row[1] == key and row[3] is not None and is_in_frame(row[2], row[0])
    ]
    return agg_func(values) if values else None


def test_running_aggregates_include_ties(rows, any_split):
    result_df = with_running_aggregates(
        rows, ["key"], ["at"], {"sum": total("value")}, {"top": max_aggregate("value")}
    )
    expected = [
        (
            row_id,
            fold(sum, key, lambda other, _: other <= pos),
            fold(max, key, lambda other, _: other >= pos),
        )
        for row_id, key, pos, _ in ROWS
    ]
    assert_same_rows(result_df.select("id", "sum", "top"), expected)


def test_exclusive_running_aggregates_use_only_preceding_rows(rows, any_split):
    result_df = with_running_aggregates(
        rows, ["key"], ["at", "id"], {"sum": total("value")}, inclusive=False
    )
    expected = [
        (row_id, fold(sum, key, lambda *other: other < (pos, row_id)))
        for row_id, key, pos, _ in ROWS
    ]
    assert_same_rows(result_df.select("id", "sum"), expected)


def test_running_aggregates_include_ties_on_all_sort_columns(rows, any_split):
    tied_df = rows.selectExpr(
        "id", "key", "value", "sign(at) AS side", "id % 2 AS parity"
    )
    result_df = with_running_aggregates(
        tied_df, ["key"], ["side", "parity"], {"sum": total("value")}
    )

    def sort_key(pos: int, row_id: int) -> tuple[int, int]:
        return (pos > 0) - (pos < 0), row_id % 2

    expected = [
        (
            row_id,
            fold(sum, key, lambda *other: sort_key(*other) <= sort_key(pos, row_id)),
        )
        for row_id, key, pos, _ in ROWS
    ]
    assert_same_rows(result_df.select("id", "sum"), expected)


@pytest.mark.parametrize("span", [1, 40])
def test_trailing_aggregates_match_brute_force(rows, span, any_split):
    result_df = with_trailing_aggregates(
        rows,
        ["key"],
        "at",
        span,
        {"sum": total("value"), "top": max_aggregate("value")},
    )
    expected = [
        (
            row_id,
            *(
                fold(agg_func, key, lambda other, _: pos - span <= other <= pos)
                for agg_func in (sum, max)
            ),
        )
        for row_id, key, pos, _ in ROWS
    ]
    assert_same_rows(result_df.select("id", "sum", "top"), expected)


def test_only_hot_keys_are_split(rows):
    split_df = skew.split_hot_keys(rows, ["key"], "at", "block").rows
    assert rows_of(split_df.filter("block IS NOT NULL").select("key").distinct()) == [
        ("hot",)
    ]
    assert skew.split_hot_keys(rows, ["id"], "at", "block") is None


@pytest.mark.parametrize(
    "order", [["at"], ["at", "id"]], ids=["ties together", "ties broken"]
)
@pytest.mark.parametrize(
    "position",
    ["id * 1e9", "IF(id < 30, -id * 1e12, id)", "7"],
    ids=["steady", "burst", "tied"],
)
def test_hot_key_is_distributed_across_partitions(spark, position, order):
    key_expr = "IF(id % 3 = 0, 'hot', string(id)) AS key"
    skewed_df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "id", key_expr, f"{position} AS at", "1 AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_running_aggregates(
            skewed_df, ["key"], order, {"sum": total("value")}
        )
        result_rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    hot_rows = [row for row in result_rows if row.key == "hot"]
    assert max(Counter(row.task for row in hot_rows).values()) < len(hot_rows) / 4
    assert max(row.sum for row in hot_rows) == len(hot_rows) == 3000
    assert [row.sum for row in result_rows if row.key != "hot"] == [1] * 6000

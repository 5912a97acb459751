"""Stage narrow lookup tables of document metadata and join them back with bounded memory use."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.llm.columns import or_empty
from riskweir.operators.dedup import first_per_key
from riskweir.session import session_settings
from riskweir.sources.scratch import Stage

# Narrow tables with up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 100_000
# Target rows per salt bucket, raised to 1 / _LANE_SHARES of all rows if that is larger.
LANE_ROWS = 10_000
_LANE_SHARES = 50_000

_NULL_ID = -(2**63)
_STAGING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class KeyedDocuments(NamedTuple):
    """Documents with the columns ``key``, ``doc_id``, ``text`` and ``row`` (a struct of all input columns).

    Rows share a key only if they have the same ID and text. ``once`` is deduplicated by key, keeping the row whose
    JSON representation sorts first.
    """

    rows: DataFrame
    once: DataFrame


def stage_rows(rows: DataFrame, **metrics: Column) -> Stage:
    """Materialise rows in shared scratch storage and immediately clean up the upstream shuffle files."""
    with session_settings(rows.sparkSession, _STAGING):
        return Stage(rows, **metrics)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    rows: DataFrame, lookup: Stage, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table, broadcasting it to avoid shuffling ``rows`` when its row count allows."""
    return rows.join(
        F.broadcast(lookup.rows) if lookup.count <= BROADCAST_ROWS else lookup.rows,
        on,
        how,
    )


def aggregate_duplicate_groups(rows: DataFrame, key: str, *aggregates: Column) -> Stage:
    """Stage ``key``, ``group_size`` and the given aggregates for each group of two or more rows."""
    groups = rows.groupBy(key).agg(F.count("*").alias("group_size"), *aggregates)
    return stage_rows(groups.filter("group_size > 1"))


def join_skewed_groups(
    rows: DataFrame, groups: Stage, key: str, salt_by: Column | str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups`` on a possibly skewed ``key``. ``groups`` has one row per key, with ``group_size``.

    If there are too many groups to broadcast, hot keys are salted with a hash of ``salt_by``. Only groups above a
    fixed fraction of the rows are salted, which bounds the number of hot keys.
    """
    if groups.count <= BROADCAST_ROWS:
        return join_lookup(rows, groups, key, how)
    rows_per_bucket = max(
        LANE_ROWS, groups.rows.agg(F.sum("group_size")).first()[0] / _LANE_SHARES
    )
    n_buckets = F.ceil(F.col("group_size") / rows_per_bucket)
    hot_keys = groups.rows.filter(n_buckets > 1).select(key, n_buckets.alias("_lanes"))
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(salt_by), F.coalesce("_lanes", F.lit(1)))
    )
    replicated_groups = groups.rows.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated_groups, [key, "_lane"], how).drop("_lanes", "_lane")


def with_keys(docs: DataFrame, id_col: str, text_col: str) -> KeyedDocuments:
    """Assign each document a non-null join key: its ID, or a hash of ID and text if the ID is duplicated."""
    doc_id = F.col(id_col).cast("long")
    rows = docs.select(
        F.coalesce(doc_id, F.lit(_NULL_ID)).alias("key"),
        doc_id.alias("doc_id"),
        or_empty(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    duplicate_ids = aggregate_duplicate_groups(rows, "key")
    if not duplicate_ids.count:
        duplicate_ids.discard()
        return KeyedDocuments(rows, rows)
    unique = join_skewed_groups(rows, duplicate_ids, "key", "text", "anti")
    rekeyed = join_skewed_groups(rows, duplicate_ids, "key", "text", "semi").withColumn(
        "key", F.xxhash64("key", "text")
    )
    return KeyedDocuments(
        unique.unionByName(rekeyed),
        unique.unionByName(first_per_key(rekeyed, ["key"], [F.to_json("row")])),
    )

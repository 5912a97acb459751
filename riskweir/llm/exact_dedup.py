"""Exact deduplication by content hash, verified byte by byte. Uses built-in Spark functions only.

Texts are hashed map-side, and only the hashes are grouped. A text is re-read for comparison only if its hash is
duplicated, and each task shuffles one text per group, so even heavily duplicated texts are cheap to process.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.llm.joins import (
    KeyedDocuments,
    join_lookup,
    join_skewed_groups,
    aggregate_duplicate_groups,
    stage_rows,
    with_keys,
)
from riskweir.operators.skew import lookup_join

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

# Number of SHA-256 hex digits used as the content hash (128 bits).
HASH_DIGITS = 32


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Rows whose texts are byte-identical after ``normalise`` form a group, with null treated as empty. Exactly one row
    per group is kept, even if several share the selected ID. A null ID is selected only if the group has no other.
    Texts of any length are compared in full, other columns are ignored, and empty input produces no rows.
    """
    marked = _mark_duplicates(with_keys(docs, id_col, text_col), keep, normalise)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepPolicy = "smallest",
    normalise: Normaliser | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    keyed = with_keys(docs, id_col, text_col)
    keys_to_drop = stage_rows(
        _mark_duplicates(keyed, keep, normalise).filter("key != keep_key").select("key")
    )
    return join_lookup(keyed.once, keys_to_drop, "key", "anti").select("row.*")


def _mark_duplicates(
    keyed: KeyedDocuments, keep: KeepPolicy, normalise: Normaliser | None
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    content = (normalise(F.col("text")) if normalise else F.col("text")).cast("binary")
    digests = stage_rows(
        keyed.rows.select(
            "key",
            "doc_id",
            F.sha2(content, 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    hashed = digests.rows.withColumn("hash", F.substring("text_sha256", 1, HASH_DIGITS))
    marked = _select_representatives(hashed, keep)
    variants = _resolve_hash_collisions(
        keyed.once, content, marked.filter("group_size > 1").select("key", "hash")
    )
    if variants is None:
        return marked
    disambiguated = hashed.join(variants, "key", "left").withColumn(
        "hash", F.concat_ws("/", "hash", "variant")
    )
    return _select_representatives(disambiguated, keep)


def _select_representatives(hashed: DataFrame, keep: KeepPolicy) -> DataFrame:
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        rank.alias("rank"),
        "key",
        "serial",
        "doc_id",
    )
    groups = aggregate_duplicate_groups(hashed, "hash", F.min(sort_key).alias("keeper"))
    representative = F.coalesce("keeper", sort_key)
    return join_skewed_groups(hashed, groups, "hash", "serial", "left").withColumns(
        {
            "keep_id": representative["doc_id"],
            "keep_key": representative["key"],
            "kept": representative["serial"] == F.col("serial"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def _resolve_hash_collisions(
    docs: DataFrame, content: Column, candidates: DataFrame
) -> DataFrame | None:
    """Return ``key`` and a ``variant`` per distinct content for groups with a hash collision, or None if none exist."""
    candidate_keys = stage_rows(candidates.distinct())
    contents = join_lookup(docs, candidate_keys, "key").select(
        "key", "hash", content.alias("content")
    )
    collisions = aggregate_duplicate_groups(
        contents.select("hash", "content").distinct(), "hash"
    )
    if not collisions.count:
        candidate_keys.discard()
        collisions.discard()
        return None
    colliding_docs = join_lookup(contents, collisions, "hash", "semi")
    variants = colliding_docs.groupBy("content").agg(F.min("key").alias("variant"))
    return stage_rows(
        lookup_join(colliding_docs, variants, "content").select("key", "variant")
    ).rows

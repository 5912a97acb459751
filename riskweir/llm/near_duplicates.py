"""Jaccard similarity self-join over word n-grams, using MinHash LSH with exact verification.

1. Signatures are computed map-side. Documents with identical n-gram sets are collapsed into one *node*.
2. Nodes are shuffled by band hash. The minimum node in a bucket is its *pivot*, and buckets that share a pivot form a
   *pivot group*. Text is therefore shuffled once per pivot (typically once or twice) instead of once per band.
3. Each pivot group is split into blocks of bounded size. Each pair of blocks is a *tile*, an independent unit of work
   that verifies its candidates against their full n-gram sets with one matrix product. A pair is assigned to the pivot
   of its first colliding band, so it is found exactly once and candidate pairs are never materialized as rows.

Bucket sizes are not capped. *Oversized* pivot groups, which span several blocks, are pruned in two lossless ways.
Documents that only share a passage are filtered out if too many of their n-grams are unique to them. When only the
clusters are needed, documents already known to be connected are not compared. Counting the edges among n distinct
near-duplicates still takes (n / block)^2 / 2 tiles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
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
from riskweir.llm.shingles import (
    SIGNATURE_TYPE,
    count_exclusive_ngrams,
    compute_ngram_overlaps,
    compute_minhash_signatures,
)
from riskweir.llm.tokens import apply_text_udf
from riskweir.operators.graphs import connected_components
from riskweir.operators.skew import lookup_join
from riskweir.sources.scratch import Stage

# Target block size in bytes of text, and the approximate document limit per block when documents are short.
BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 1024

_LINK_SUMMARY_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching parameters: documents match if their ``words``-gram sets have Jaccard similarity >= ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, using at most ``max_hashes`` hash
    functions. The probability is higher for more similar pairs.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    max_hashes: int = 128

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.words > 0):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and words must be positive"
            )

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) meeting the target recall, maximizing rows to minimize candidate pairs."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


class _Links(NamedTuple):
    """Verified pairs in a tile. ``one`` and ``other`` are indices into ``nodes``, which is sorted ascending."""

    nodes: np.ndarray
    copies: np.ndarray
    one: np.ndarray
    other: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class _Candidates:
    """Colliding ``nodes`` and the ``members`` of each pivot group, with methods to verify their candidate pairs."""

    keyed: KeyedDocuments
    nodes: DataFrame
    members: DataFrame
    has_crowds: bool
    similarity: SimilarityConfig

    def pairs(self) -> DataFrame:
        return self._verify(
            self.members,
            F.lit(False),
            _list_links,
            "one long, other long, jaccard double",
        )

    def all_links(self) -> DataFrame:
        return self._verify(
            self.members, F.lit(False), _summarise_links, _LINK_SUMMARY_SCHEMA
        )

    def connecting_links(self) -> DataFrame:
        """Return enough edges to preserve the clusters, in linear time for an oversized group of close duplicates.

        Members of an oversized group are first compared with its pivot. Those that end up connected to the pivot do
        not need to be compared with each other.
        """
        initial_edges = self._verify(
            self.members,
            F.expr("crowded AND node != pivot"),
            _summarise_links,
            _LINK_SUMMARY_SCHEMA,
        )
        if not self.has_crowds:
            return initial_edges
        components = stage_rows(_components(initial_edges)).rows
        oversized_members = self.members.filter("crowded").join(
            components, "node", "left"
        )
        with stage_rows(
            lookup_join(
                oversized_members, components.toDF("pivot", "home"), "pivot", "left"
            )
        ) as labeled_members:
            in_pivot_component = F.expr("(component = home) IS TRUE")
            return initial_edges.union(
                self._verify(
                    labeled_members.rows,
                    in_pivot_component,
                    _summarise_links,
                    _LINK_SUMMARY_SCHEMA,
                )
            )

    def _verify(
        self,
        members: DataFrame,
        is_settled: Column,
        format_links: Callable[[_Links], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Verify pairs per tile and apply ``format_links``. Skip pairs where both members satisfy ``is_settled``."""
        similarity = self.similarity

        def verify_tile(tile_key: tuple, tile_rows: pa.Table) -> pa.Table:
            return format_links(
                _tile_links(tile_rows, *(part.as_py() for part in tile_key), similarity)
            )

        members = members.select("node", "weight", "pivot", is_settled.alias("settled"))
        with stage_rows(
            self.nodes.drop("weight").join(_assign_blocks(members), "node")
        ) as block_assignments:
            tiles = (
                join_lookup(
                    self.keyed.once.select("key", "text"), block_assignments, "key"
                )
                .selectExpr("node", "copies", "pivots", "text", "inline(seats)")
                .withColumn("facing", F.expr("explode(sequence(0, faced - 1))"))
                .withColumns(
                    {
                        "low": F.least("block", "facing"),
                        "high": F.greatest("block", "facing"),
                    }
                )
            )
            return stage_rows(
                tiles.groupBy("pivot", "low", "high").applyInArrow(verify_tile, schema)
            ).rows


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``representative_id`` for each input row.

    ``n_links`` counts the other similar rows, including exact duplicates and repeated rows. A class (cluster) is a
    connected component of the similarity graph, identified by its minimum ID. The representative is the minimum ID
    with an identical n-gram set. Null IDs sort last and null text is treated as empty. Other columns are ignored, and
    empty input returns no rows.
    """
    clusters = _classify(
        with_keys(docs, id_col, text_col), similarity, _Candidates.all_links
    )
    return clusters.select(
        "doc_id", "class_id", "class_size", "n_links", "representative_id"
    )


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for each pair of similar representatives, smaller ID first.

    Exact duplicates are not expanded; use ``similarity_classes`` to map each row to its representative.
    """
    keyed_docs = with_keys(docs, id_col, text_col)
    with _compute_signatures(keyed_docs, similarity) as signatures:
        nodes = _group_by_fingerprint(signatures.rows)
    with _find_band_collisions(nodes.rows, similarity) as collisions:
        pairs = _build_candidates(keyed_docs, collisions.rows, similarity).pairs()
    for side in ("one", "other"):
        pairs = pairs.join(
            nodes.rows.selectExpr(f"node AS {side}", f"first.doc_id AS {side}_id"), side
        )
    sorted_ids = F.array_sort(F.array("one_id", "other_id"))
    return pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID in each near-duplicate cluster, preserving all columns."""
    keyed_docs = with_keys(docs, id_col, text_col)
    clusters = _classify(keyed_docs, similarity, _Candidates.connecting_links)
    duplicate_keys = stage_rows(clusters.filter("key != class_key").select("key"))
    return join_lookup(keyed_docs.once, duplicate_keys, "key", "anti").select("row.*")


def _compute_signatures(
    keyed_docs: KeyedDocuments, similarity: SimilarityConfig
) -> Stage:
    num_bands, rows_per_band = similarity.banding()
    signature = apply_text_udf(
        lambda texts: compute_minhash_signatures(
            texts, similarity.words, num_bands, rows_per_band
        ),
        SIGNATURE_TYPE,
        "text",
    )
    signatures = keyed_docs.rows.select(
        "key",
        "doc_id",
        F.octet_length("text").alias("bytes"),
        signature.alias("signature"),
    )
    return stage_rows(signatures.select("key", "doc_id", "bytes", "signature.*"))


def _group_by_fingerprint(signatures: DataFrame) -> Stage:
    """Aggregate to one node per fingerprint, with its row count (``copies``) and representative (``first``)."""
    nodes = signatures.groupBy("fingerprint").agg(
        F.expr("min(struct(isnull(doc_id) AS unnamed, doc_id, key)) AS first"),
        F.count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
        F.max("grams").alias("grams"),
        F.first("buckets").alias("buckets"),
    )
    # Hashing a single long is collision-free, and keeps ID ordering from affecting the graph structure.
    return stage_rows(nodes.withColumn("node", F.xxhash64("first.key")))


def _classify(
    keyed_docs: KeyedDocuments,
    similarity: SimilarityConfig,
    find_edges: Callable[[_Candidates], DataFrame],
) -> DataFrame:
    signatures = _compute_signatures(keyed_docs, similarity).rows
    with _group_by_fingerprint(signatures) as nodes, _find_band_collisions(
        nodes.rows, similarity
    ) as collisions:
        edges = find_edges(_build_candidates(keyed_docs, collisions.rows, similarity))
        components = _components(edges)
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        clustered_nodes = stage_rows(
            nodes.rows.join(degrees.join(components, "node"), "node", "left")
            .withColumn("n_links", F.expr("copies - 1 + ifnull(links, 0)"))
            .filter("n_links > 0")
            .select(
                "fingerprint",
                "first",
                "copies",
                "n_links",
                F.coalesce("component", "node").alias("component"),
            )
        )
    cluster_stats = clustered_nodes.rows.groupBy("component").agg(
        F.count("*").alias("group_size"),
        F.sum("copies").alias("class_size"),
        F.min("first").alias("leader"),
    )
    with clustered_nodes, stage_rows(cluster_stats) as clusters:
        enriched_nodes = join_skewed_groups(
            clustered_nodes.rows, clusters, "component", "fingerprint"
        )
        by_fingerprint = stage_rows(
            enriched_nodes.withColumn("group_size", F.col("copies"))
        )
    return join_skewed_groups(
        signatures, by_fingerprint, "fingerprint", "key", "left"
    ).selectExpr(
        "key",
        "doc_id",
        "ifnull(leader.key, key) AS class_key",
        "ifnull(leader.doc_id, doc_id) AS class_id",
        "ifnull(class_size, 1) AS class_size",
        "ifnull(n_links, 0) AS n_links",
        "ifnull(first.doc_id, doc_id) AS representative_id",
    )


def _components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.selectExpr("node AS src", "root AS dst"))


def _find_band_collisions(nodes: DataFrame, similarity: SimilarityConfig) -> Stage:
    """Return nodes that share an LSH bucket, with a pivot per band. A node in a singleton bucket is its own pivot."""
    band_entries, (num_bands, _) = (
        nodes.select("node", F.posexplode("buckets").alias("band", "bucket")),
        similarity.banding(),
    )
    with aggregate_duplicate_groups(
        band_entries, "bucket", F.min("node").alias("pivot")
    ) as buckets:
        node_pivots = (
            join_skewed_groups(band_entries, buckets, "bucket", "node")
            .groupBy("node")
            .agg(
                F.expr("map_from_entries(collect_list(struct(band, pivot))) AS shared")
            )
        )
        return stage_rows(
            node_pivots.join(nodes, "node").selectExpr(
                "first.key",
                "node",
                "copies",
                "grams",
                f"least(greatest(bytes, {BLOCK_BYTES // BLOCK_TEXTS}), {BLOCK_BYTES}) AS weight",
                f"transform(sequence(0, {num_bands - 1}), band -> ifnull(shared[band], node)) AS pivots",
            )
        )


def _build_candidates(
    keyed_docs: KeyedDocuments, nodes: DataFrame, similarity: SimilarityConfig
) -> _Candidates:
    """Flag members of oversized pivot groups and prune those with too few shared n-grams to reach the threshold."""
    members = nodes.select(
        "key",
        "node",
        "grams",
        "weight",
        F.explode(F.array_distinct("pivots")).alias("pivot"),
    )
    is_oversized = (F.sum("weight") > BLOCK_BYTES).alias("crowded")
    group_sizes = members.groupBy("pivot").agg(
        F.count("*").alias("group_size"), is_oversized
    )
    with stage_rows(group_sizes.filter("crowded")) as oversized_groups:
        if not oversized_groups.count:
            return _Candidates(
                keyed_docs,
                nodes,
                members.withColumn("crowded", F.lit(False)),
                False,
                similarity,
            )
        members = join_skewed_groups(
            members, oversized_groups, "pivot", "node", "left"
        ).fillna({"crowded": False})
        with stage_rows(
            members.filter("crowded").select("key", "grams").distinct(),
            grams=F.sum("grams"),
        ) as oversized_members:
            texts = join_lookup(keyed_docs.once, oversized_members, "key", "semi")
            exclusive_counts = count_exclusive_ngrams(
                texts, similarity.words, oversized_members.metrics["grams"]
            )
            can_match = (
                F.expr("(grams - ifnull(private, 0)) / grams") >= similarity.threshold
            )
            pruned_members = stage_rows(
                members.join(exclusive_counts, "key", "left").filter(
                    can_match | ~F.col("crowded")
                )
            )
    return _Candidates(keyed_docs, nodes, pruned_members.rows, True, similarity)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each node to a block in each of its pivot groups.

    ``seats`` lists the pivot, the block and the number of blocks to compare against. Blocks of members that are not
    ``settled`` are numbered first.
    """
    pivot_groups = aggregate_duplicate_groups(
        members,
        "pivot",
        F.expr(f"ceil(sum(IF(settled, 0, weight)) / {BLOCK_BYTES}) AS open"),
        F.expr(f"ceil(sum(IF(settled, weight, 0)) / {BLOCK_BYTES}) AS closed"),
    )
    return (
        join_skewed_groups(members, pivot_groups, "pivot", "node")
        .filter("open > 0")
        .withColumn(
            "block", F.expr("IF(settled, open + pmod(node, closed), pmod(node, open))")
        )
        .groupBy("node")
        .agg(
            F.expr(
                "collect_list(struct(pivot, block, IF(settled, open, open + closed) AS faced)) AS seats"
            )
        )
    )


def _tile_links(
    members: pa.Table, pivot: int, low: int, high: int, similarity: SimilarityConfig
) -> _Links:
    members = members.sort_by("node").combine_chunks().to_batches()[0]
    blocks = members["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    pivots = members["pivots"].flatten().to_numpy().reshape(len(members), -1)
    collisions = pivots[left, None] == pivots[None, right]
    candidate_mask = collisions.any(axis=2) & (
        np.take_along_axis(pivots[left], collisions.argmax(axis=2), axis=1) == pivot
    )
    rows, columns = np.nonzero(
        np.triu(candidate_mask, 1) if low == high else candidate_mask
    )
    set_sizes, overlaps = compute_ngram_overlaps(
        members["text"], left, right, similarity.words
    )
    src = left[rows]
    dst = right[columns]
    intersection_sizes = overlaps[rows, columns]
    jaccard = intersection_sizes / (
        set_sizes[src] + set_sizes[dst] - intersection_sizes
    )
    is_match = jaccard >= similarity.threshold
    return _Links(
        members["node"].to_numpy(),
        members["copies"].to_numpy(),
        src[is_match],
        dst[is_match],
        jaccard[is_match],
    )


def _list_links(links: _Links) -> pa.Table:
    return pa.table(
        {
            "one": links.nodes[links.one],
            "other": links.nodes[links.other],
            "jaccard": links.jaccard,
        }
    )


def _summarise_links(links: _Links) -> pa.Table:
    """Return each matched node's degree (weighted by row count) and component root (minimum node) within the tile."""
    src = np.append(links.one, links.other)
    dst = np.append(links.other, links.one)
    roots = np.arange(len(links.nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    degrees = np.bincount(src, links.copies[dst], len(roots)).astype(np.int64)
    return pa.table(
        {"node": links.nodes, "root": links.nodes[roots], "links": degrees}
    ).filter(degrees > 0)

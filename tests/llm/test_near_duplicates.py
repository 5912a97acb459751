import random
from itertools import combinations

import pytest

from riskweir.llm import near_duplicates, queries
from riskweir.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from riskweir.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def cluster_by_brute_force(rows):
    """Cluster by all-pairs Jaccard similarity and return each row's id, cluster id, cluster size and edge count."""
    tokenised_texts = [split_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenised_texts
    ]
    edge_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b)):
            edge_counts[left] += 1
            edge_counts[right] += 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in clusters
    ]
    return [
        (row[0], cluster_ids[i], len(clusters[i]), edge_counts[i])
        for i, row in enumerate(rows)
    ]


def make_word_sequence(first: int, last: int) -> str:
    return " ".join(f"n{number}" for number in range(first, last + 1))


def test_lsh_banding_maximises_rows_per_band_for_target_recall():
    assert SimilarityConfig(recall=0.999).banding() == (18, 5)
    assert SimilarityConfig(threshold=1).banding() == (1, 128)
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.01).banding()


def test_report_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir).drop("representative_id"),
        cluster_by_brute_force(rows),
    )


@pytest.mark.usefixtures("either_join")
def test_tiling_preserves_all_pairs_for_large_clusters_chains_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    rng = random.Random(1)
    base_words = generate_text(77, 150).split()
    typo_variants = [
        " ".join(word if rng.random() > 0.012 else f"typo{n}" for word in base_words)
        for n in range(70)
    ]
    chained_texts = [
        make_word_sequence(start, start + 99) for start in range(0, 200, 8)
    ]
    shared_prefix_texts = [
        generate_text(78, 60) + " " + generate_text(n, 25) for n in range(100, 130)
    ]
    rows = (
        list(
            enumerate(
                typo_variants
                + chained_texts
                + shared_prefix_texts
                + ["a b", "A  b", "a b c"]
            )
        )
        + make_edge_case_rows()
    )
    docs_df = make_documents_df(spark, rows)
    expected = cluster_by_brute_force(rows)
    assert_same_rows(similarity_classes(docs_df).drop("representative_id"), expected)
    canonical_ids = [
        (doc_id,) for doc_id, cluster_id, _, _ in expected[:128] if doc_id == cluster_id
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df)
        .filter("doc_id BETWEEN 0 AND 127")
        .select("doc_id"),
        canonical_ids,
    )


@pytest.fixture
def shipped(spark, monkeypatch):
    """Count the texts sent to tile verification, with a block size so small that a few dozen form a large group."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    text_count = spark.sparkContext.accumulator(0)
    original_tile_links = near_duplicates._tile_links

    def counting_tile_links(texts, *tile_args):
        text_count.add(len(texts))
        return original_tile_links(texts, *tile_args)

    monkeypatch.setattr(near_duplicates, "_tile_links", counting_tile_links)
    return text_count


def test_verification_is_linear_for_many_near_duplicates_and_shared_passages(
    spark, shipped
):
    near_duplicate_rows = [
        (n, f"{make_word_sequence(1, 300)} end{n}") for n in range(400)
    ]
    shared_prefix_rows = [
        (n, f"{make_word_sequence(500, 600)} {make_word_sequence(30 * n, 30 * n + 25)}")
        for n in range(400, 800)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, near_duplicate_rows + shared_prefix_rows)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(400, 800),
    ]
    assert 400 <= shipped.value < 4 * 400


def test_similar_pairs_links_representatives_at_or_above_threshold(spark):
    docs_df = make_documents_df(
        spark,
        [
            (4, make_word_sequence(1, 14)),
            (2, make_word_sequence(1, 14)),
            (3, make_word_sequence(1, 12)),
            (1, make_word_sequence(1, 11)),
        ],
    )
    assert_same_rows(similar_pairs(docs_df), [(2, 3, 0.8), (1, 3, 0.875)])


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, make_word_sequence(1, 50)),
            (1, make_word_sequence(1, 49)),
            (1, make_word_sequence(1, 49)),
            (None, "other"),
            (2, "more"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, make_word_sequence(1, 49)), (None, "other"), (2, "more")],
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents_df(spark, [])).isEmpty()

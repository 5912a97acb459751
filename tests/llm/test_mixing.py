import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweir.llm import queries
from riskweir.llm.mixing import mix_sources, plan_mix, assign_cyclic_weights
from riskweir.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def make_corpus_df(spark, **doc_counts):
    """Build a corpus with the given number of one-word documents per source. The key ``null`` means a null source."""
    sources = [
        None if name == "null" else name
        for name, count in doc_counts.items()
        for _ in range(count)
    ]
    return make_documents_df(
        spark,
        [(n, "word", source) for n, source in enumerate(sources)],
        ", source string",
    )


def make_weights_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weight int")


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["B", *(f"a{n:02}" for n in range(70)), "é", "￿", "😀"]
    weights_df = assign_cyclic_weights(
        make_corpus_df(spark, null=2, **dict.fromkeys(names, 1)), (5, 2, 1)
    )
    assert_same_rows(
        weights_df,
        [(name, (5.0, 2.0, 1.0)[rank % 3]) for rank, name in enumerate([*names, None])],
    )


@pytest.mark.usefixtures("either_join")
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = make_corpus_df(spark, a=100, b=700, c=2200, null=1000)
    weights_df = make_weights_df(spark, ("a", 6), ("b", 2), ("c", 1), (None, 1))
    plan_df = plan_mix(docs_df, weights_df, scale=1.25, max_repeats=2)
    source_stats = (
        plan_df.groupBy("source", "target", "rate")
        .agg(F.sum("copies"), F.collect_set("copies"))
        .collect()
    )
    assert {row.source: row.target for row in source_stats} == {
        "a": 200,
        "b": 1400,
        "c": 1700,
        None: 1700,
    }
    for _, target, rate, total_copies, copy_counts in source_stats:
        assert total_copies == pytest.approx(target, rel=0.04) and set(copy_counts) == {
            math.floor(rate),
            math.ceil(rate),
        }


def test_upsamples_full_rows_independently_of_partitioning(spark):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [
        (1, "", "empty"),
        (2, "word", "unweighted"),
    ]
    docs_df = make_documents_df(spark, rows, ", source string")
    weights_df = make_weights_df(
        spark, ("odd", 1), ("odd", 1), ("empty", 5), ("absent", 5), ("unweighted", None)
    )
    mixed_df = mix_sources(docs_df, weights_df, scale=1.5)
    copy_counts = Counter(mixed_df.select("doc_id", "text", "source").collect())
    assert mixed_df.columns == docs_df.columns and set(copy_counts) == set(rows[:-2])
    assert {count // rows.count(row) for row, count in copy_counts.items()} == {1, 2}
    assert_same_rows(
        mix_sources(docs_df.repartition(5), weights_df, scale=1.5), mixed_df
    )


def test_report_is_within_tolerance_of_each_source_target(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    agg_exprs = [
        "sum(size) AS size",
        "sum(taken) AS taken",
        "sqrt(sum(size * size)) / 2 AS deviation",
    ]
    source_stats = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(row.size for row in source_stats)
    )
    assert all(
        row.size == row.source_size and abs(row.taken - row.target) <= 3 * row.deviation
        for row in source_stats
    )
    assert mixed_df.filter("taken > 2 * size").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(
        make_corpus_df(spark), assign_cyclic_weights(make_corpus_df(spark), (1,))
    ).isEmpty()

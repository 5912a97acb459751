import pytest

from riskweir.llm import phrase_index, queries
from riskweir.llm.decontamination import drop_contaminated, measure_contamination
from riskweir.llm.phrase_index import build_index, find_passages
from riskweir.llm.sql import load_sql
from riskweir.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
)

# A synthetic 14-word benchmark question.
QUESTION = "Which of the nine moons of Zorp is the largest, and who found it?"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_report_matches_reference_sql(spark, sample_dir):
    tables = {
        name: read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    }
    expected = run_sql(load_sql("benchmark_contamination"), **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_edge_cases_match_reference_sql_across_segments_and_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 500)
    monkeypatch.setattr(phrase_index, "QUERY_BLOCK_WORDS", 50)
    docs_df = make_documents_df(
        spark,
        [(n, generate_text(n, 40, 6)) for n in range(30)]
        + [(50, "la " * 200)]
        + make_edge_case_rows(),
    )
    benchmark_rows = [
        (1, generate_text(3, 20)),
        (1, generate_text(3, 20)),
        (1, generate_text(5, 30)),
        (10, "W1, w2; w1"),
        (2, "la " * 20),
    ]
    benchmark_df = make_benchmark_df(
        spark, benchmark_rows + [(None, "Ünï ÉÉ"), (3, None), (4, "?!"), (5, "ünï éé")]
    )
    columns = ["doc_id", "n_words", "n_hit", "n_items", "contaminated"]
    expected = run_sql(
        load_sql("benchmark_contamination"), documents=docs_df, benchmark=benchmark_df
    ).select(columns)
    contamination_df = measure_contamination(docs_df, benchmark_df).selectExpr(
        "*", "size(item_ids) AS n_items"
    )
    assert_same_rows(contamination_df.select(columns), expected)


@pytest.mark.parametrize(
    ("slop", "passages"),
    [
        (0, [(1, 1, 4)]),
        (1, [(1, 1, 4), (2, 0, 4)]),
        (2, [(1, 1, 4), (2, 0, 4), (3, 0, 5)]),
    ],
)
def test_persisted_index_matches_words_in_order_within_one_document(
    spark, tmp_path, slop, passages
):
    texts = ["x a b c", "a x b c", "a x b x c", "c b a", "x a b", "c x"]
    build_index(
        make_documents_df(spark, list(enumerate(texts, 1))).coalesce(1)
    ).write.parquet(str(tmp_path / "index"))
    queries_df = spark.createDataFrame([("q", "A b c")], "query_id string, text string")
    matches_df = find_passages(
        spark.read.parquet(str(tmp_path / "index")), queries_df, slop=slop
    )
    assert_same_rows(matches_df.select("key", "start", "end"), passages)


@pytest.mark.usefixtures("either_join")
def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    twelve_words = QUESTION.rsplit(" ", 2)[0]
    rows = [
        (1, f"{QUESTION} {generate_text(1, 266)}"),
        (2, f"{QUESTION} {generate_text(1, 267)}"),
    ] + [(3, twelve_words)] * 2
    docs_df = make_documents_df(spark, rows + [(3, QUESTION.upper())])
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, QUESTION)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), rows[1:])


def test_empty_benchmark_flags_nothing_and_empty_corpus_returns_no_rows(spark):
    contamination_df = measure_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert contamination_df.collect() == [(1, 14, 0, [], [], False)]
    assert measure_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()

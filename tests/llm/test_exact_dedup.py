from hashlib import sha256

import pytest

from riskweir.llm import exact_dedup, queries
from riskweir.llm.columns import lower_ascii
from riskweir.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from riskweir.llm.sql import load_sql
from riskweir.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, run_sql


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        load_sql("exact_copies"), documents=read_table(spark, sample_dir, "documents")
    )
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)


def test_keeps_smallest_id_and_ignores_only_ascii_case(spark):
    docs_df = make_documents_df(
        spark, [(3, "Aé"), (1, "aé"), (2, "aÉ"), (5, None), (4, ""), (None, "")]
    )
    lower_hash, upper_hash, empty_hash = (
        sha256(text.encode()).hexdigest() for text in ("aé", "aÉ", "")
    )
    assert_same_rows(
        find_exact_duplicates(docs_df, normalise=lower_ascii),
        [
            (1, 1, 2, True, lower_hash),
            (3, 1, 2, False, lower_hash),
            (2, 2, 1, True, upper_hash),
            (4, 4, 3, True, empty_hash),
            (5, 4, 3, False, empty_hash),
            (None, 4, 3, False, empty_hash),
        ],
    )


@pytest.mark.usefixtures("either_join")
def test_resolves_hash_collisions_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HASH_DIGITS", 1)
    docs_df = make_documents_df(
        spark,
        [(n, f"text {n % 40}" if n % 3 else "hot") for n in range(120)]
        + make_edge_case_rows(),
    )
    expected = run_sql(load_sql("exact_copies"), documents=docs_df)
    assert_same_rows(
        find_exact_duplicates(docs_df, keep="largest", normalise=lower_ascii), expected
    )


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(
        spark, [(2, "a"), (1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "a")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "key"),
        [(1, "a", "extra"), (1, "b", "extra"), (None, "c", "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()

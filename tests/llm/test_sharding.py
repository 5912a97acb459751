import zlib
from collections import Counter

import numpy as np
import pytest

from riskweir.llm import queries
from riskweir.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from riskweir.llm.tables import read_table
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def get_expected_shard_positions(
    num_rows: int, num_shards: int
) -> list[tuple[int, int]]:
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def test_shard_assignment_fills_every_slot_and_preserves_text(spark, sample_dir):
    report_df = queries.shard_assignment(spark, sample_dir)
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(report_df.select("doc_id", "size", "text_crc32"), expected)
    assert_same_rows(
        report_df.select("shard", "slot"), get_expected_shard_positions(len(texts), 8)
    )
    assert "Python" not in get_query_plan(report_df) and "RDD" not in get_query_plan(
        report_df
    )


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_edge_case_rows_are_written_exactly_once(spark, tmp_path, shards):
    docs_df = make_documents_df(spark, make_edge_case_rows() + [(7, "again")] * 30)
    write_shards(
        docs_df.selectExpr("*", "'old' AS shard"), str(tmp_path / "shards"), shards
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), docs_df)
    assert_same_rows(
        written_df.select("shard", "slot"), get_expected_shard_positions(42, shards)
    )


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    def collect_assignments(seed):
        return np.array(
            shuffle_into_shards(spark.range(0, 8000, 1, 5), 4, seed=seed)
            .orderBy("id")
            .collect()
        )

    baseline = collect_assignments(1)
    assert np.array_equal(baseline, collect_assignments(1)) and not np.array_equal(
        baseline, collect_assignments(2)
    )
    cell_counts = np.array(
        list(
            Counter(
                (row_id // 800, shard, slot // 400) for row_id, shard, slot in baseline
            ).values()
        )
    )
    # The chi-squared statistic has 171 degrees of freedom.
    assert len(cell_counts) == 200 and 110 < ((cell_counts - 40) ** 2 / 40).sum() < 240


@pytest.mark.parametrize("unit", [10, 10**9])
def test_communication_matrix_has_exact_marginals_and_hypergeometric_entries(unit):
    sizes = [unit, 0, 3 * unit]
    matrices = np.array(
        [sample_communication_matrix(sizes, 4, seed) for seed in range(150)]
    )
    assert (matrices.sum(axis=2) == sizes).all() and (
        matrices.sum(axis=1) == unit
    ).all()
    expected_std = (unit * 3 / 16 * 3 * unit / (4 * unit - 1)) ** 0.5
    assert matrices[:, 0, 1].mean() == pytest.approx(unit / 4, abs=expected_std / 3)
    assert matrices[:, 0, 1].std() == pytest.approx(expected_std, rel=0.2)


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 8).isEmpty()

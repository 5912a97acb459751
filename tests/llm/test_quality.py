import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweir.llm import queries
from riskweir.llm.quality import fit_hinge_loss, fit_quality, score_quality
from riskweir.llm.tables import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def make_labelled_corpus(spark, extra_labels=()):
    # Odd-numbered documents contain deliberately corrupted synthetic text.
    rows = [
        (n, generate_text(n, 50).replace(" ", "!! ") if n % 2 else generate_text(n, 50))
        for n in range(60)
    ]
    labels = [(n, 1 - n % 2) for n in range(40)] + list(extra_labels)
    return make_documents_df(
        spark, rows + make_edge_case_rows()
    ), spark.createDataFrame(labels, "doc_id long, label int")


def test_classifier_has_high_recall_on_held_out_documents(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    by_quality = scored_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).groupBy("quality")
    recalls = dict(by_quality.agg(F.avg(F.expr("int(predicted = quality)"))).collect())
    assert recalls[0] >= 0.9 and recalls[1] >= 0.98


def test_coordinate_descent_finds_maximum_margin():
    values = [np.array([x]) for x in (1.0, 3.0, 5.0, 0.0)]
    weights, bias = fit_hinge_loss(
        [np.array([0])] * 4,
        values,
        np.array([-1, 1, 1, -1]),
        1,
        cost=100,
        tolerance=1e-8,
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-6)


@pytest.mark.usefixtures("either_join")
def test_scores_every_row_and_ignores_invalid_labels(spark):
    docs_df, labels_df = make_labelled_corpus(
        spark, [(None, 1), (50, None), (51, 7), (52, 0), (52, 1), (0, 1), (777, 0)]
    )
    model = fit_quality(docs_df, labels_df)
    assert np.array_equal(
        model.weights, fit_quality(*make_labelled_corpus(spark)).weights
    )
    rows = score_quality(docs_df, model).collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.predicted == 1 - row.doc_id % 2 for row in rows if row.doc_id in range(60)
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_max_fit_rows_affects_weights_but_not_ratios(spark):
    full_model, sampled_model = (
        fit_quality(*make_labelled_corpus(spark), max_fit_rows=limit)
        for limit in (100, 4)
    )
    assert np.array_equal(full_model.ratios, sampled_model.ratios)
    assert (
        0
        < np.count_nonzero(sampled_model.weights)
        < np.count_nonzero(full_model.weights)
    )


def test_scores_default_to_half_without_labels(spark):
    docs_df, labels_df = make_labelled_corpus(spark)
    model = fit_quality(docs_df, labels_df.limit(0))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
    assert score_quality(make_documents_df(spark, []), model).isEmpty()

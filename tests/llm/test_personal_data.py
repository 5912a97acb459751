"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskweir.llm.crf import LinearChainCRF, fit_crf
from riskweir.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    pattern_examples,
    redact_personal_data,
)
from riskweir.llm.personal_patterns import pattern_spans
from riskweir.llm.queries import personal_data_digest
from riskweir.llm.tables import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_rows

FILLERS = ["ring", "é", "on", "Then,", "the"]
EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    rows = [(None, None), ("", []), ("a b", [None, (None, 0, 1)])]
    for kind, template in [
        ("phone", "(999) 999-9999"),
        ("ssn", "999-99-9999"),
        (None, "9999-99-99"),
        (None, "999"),
    ] * 25:
        prefix, suffix = (
            " ".join(rng.choices(FILLERS, k=rng.randrange(5))) for _ in range(2)
        )
        value = re.sub("9", lambda _: str(rng.randrange(10)), template)
        spans = [(kind, len(prefix) + 1, len(prefix) + 1 + len(value))] if kind else []
        rows.append((f"{prefix} {value} {suffix}", spans))
    return fit_tagger(spark.createDataFrame(rows, EXAMPLES_SCHEMA))


def score_path(model, features, path):
    return model.weights[features, path].sum() + sum(
        model.transitions[transition] for transition in pairwise(path)
    )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 2, 5])
    model = LinearChainCRF(rng.normal(size=(7, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(7, size=(2, lengths.sum()))
    best_paths = [
        max(
            product(range(3), repeat=sequence.shape[1]),
            key=lambda path: score_path(model, sequence, list(path)),
        )
        for sequence in np.split(features, lengths.cumsum()[:-1], axis=1)
    ]
    assert model.decode(features, lengths).tolist() == [
        label for path in best_paths for label in path
    ]


def test_fitted_crf_minimises_regularised_loss():
    rng = np.random.default_rng(1)
    features = rng.integers(4, size=(1, 12))
    labels = rng.integers(2, size=12)
    fitted = fit_crf(features, np.array([5, 3, 4]), labels, (4, 2), ridge=0.5)

    def compute_loss(model):
        loss = 0.25 * ((model.weights**2).sum() + (model.transitions**2).sum())
        for sequence, true_path in zip(
            np.split(features, [5, 8], axis=1), np.split(labels, [5, 8])
        ):
            scores = [
                score_path(model, sequence, list(path))
                for path in product(range(2), repeat=len(true_path))
            ]
            loss += np.logaddexp.reduce(scores) - score_path(model, sequence, true_path)
        return loss

    for _ in range(20):
        perturbed = [
            values + rng.normal(0, 0.03, values.shape)
            for values in (fitted.weights, fitted.transitions)
        ]
        assert compute_loss(LinearChainCRF(*perturbed)) > compute_loss(fitted)


@given(
    st.lists(
        st.sampled_from(
            ["a", "_", "@", ".", "1", "1.", "25.", "256", " ", "a@b.c", "1.2.3.4"]
        )
    ).map("".join)
)
def test_linear_time_patterns_match_reference_regexes(text):
    emails = [
        ("email", *m.span())
        for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ]
    ip_candidates = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
    ip_addresses = [
        ("ip", *m.span())
        for m in ip_candidates
        if max(map(int, m[0].split("."))) <= 255
    ]
    assert [
        span for span in pattern_spans(text) if span.kind in ("email", "ip")
    ] == emails + ip_addresses


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 4111 1111-1111 1111.", [("card", 2, 21)]),
        ("4111111111111112, 378282246310005, 4111111111111111 0000", []),
        ("+1 (555) 0100. +1234567, +1234567890123456", [("phone", 0, 13)]),
        ("0" * 5000 + "1.2.3.255 1.2.3.256", [("ip", 0, 5009)]),
        ("a" * 300_000 + " @", []),
    ],
    ids=["card", "no card", "phone", "address", "long run"],
)
def test_drops_matches_that_fail_validation(text, spans):
    assert pattern_spans(text) == spans


def test_tagger_adds_spans_for_learned_formats(spark, tagger):
    text = "Écris à ann@example.org\nring (202) 555-0100 on 2024-05-06 the 078-05-1120"
    tagged_df = find_personal_data(make_documents_df(spark, [(1, text)]), tagger)
    detected = [
        (span.kind, text[span.start : span.end], span.by_pattern)
        for span in tagged_df.first().spans
    ]
    assert detected == [
        ("email", "ann@example.org", True),
        ("phone", "(202) 555-0100", False),
        ("ssn", "078-05-1120", False),
    ]
    digest = personal_data_digest(tagged_df).first()
    assert (digest.n_email, digest.n_phone, digest.spans) == (
        1,
        0,
        "email:8:23,phone:29:43,ssn:62:73",
    )


def test_redaction_merges_overlapping_spans_and_preserves_nulls(spark, tagger):
    docs_df = make_documents_df(
        spark, [(1, "é a@10.0.0.1 on 078-05-1120"), (2, None), (3, "")]
    )
    assert [row.text for row in redact_personal_data(docs_df, tagger).collect()] == [
        "é [EMAIL] on [SSN]",
        None,
        "",
    ]


def test_edge_case_rows_have_no_spans(spark, tagger):
    assert [
        row.spans
        for row in find_personal_data(
            make_documents_df(spark, make_edge_case_rows()), tagger
        ).collect()
    ] == [[]] * 12
    assert find_personal_data(make_documents_df(spark, []), tagger).isEmpty()


def test_tagger_trained_on_pattern_labels_generalises_to_held_out_documents(
    spark, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    tagger = fit_tagger(pattern_examples(docs_df.filter("doc_id < 600")))
    texts = docs_df.filter("doc_id >= 600").toArrow()["text"].combine_chunks()
    predicted = {
        (i, span) for i, spans in enumerate(tagger.tag(texts)) for span in spans
    }
    expected = {
        (i, span)
        for i, text in enumerate(texts.to_pylist())
        for span in pattern_spans(text)
    }
    assert len(expected) > 10 and len(predicted & expected) >= 0.9 * len(
        predicted | expected
    )


def test_unmatched_phone_number_is_not_used_as_negative_example(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "ring (202) 555-0100"),
            (2, "ring +1 202 555 0100"),
            (3, "page 12"),
            (4, None),
        ],
    )
    examples = (
        pattern_examples(docs_df).filter("trim(text) != ''").orderBy("text").collect()
    )
    assert examples == [
        (" page 12 ", []),
        (" ring +1 202 555 0100 ", [("phone", 6, 21)]),
    ]


def test_empty_training_set_falls_back_to_patterns_and_oversized_set_raises(spark):
    untrained_tagger = fit_tagger(pattern_examples(make_documents_df(spark, [])))
    assert find_personal_data(
        make_documents_df(spark, [(1, "1.2.3.4 (555)")]), untrained_tagger
    ).first().spans == [("ip", 0, 7, True)]
    with pytest.raises(ValueError):
        fit_tagger(
            spark.createDataFrame([("a" * 100, [])], EXAMPLES_SCHEMA), max_bytes=50
        )

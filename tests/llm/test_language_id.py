import random

import numpy as np
import pytest

from riskweir.llm import queries
from riskweir.llm.language_id import (
    estimate_shares,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from riskweir.llm.tables import read_table
from tests.llm.corpora import make_documents_df, make_edge_case_rows

# Three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["ste", "rix", "wen", "dof"],
    "cc": ["жа", "бо", "ны", "лю"],
}


def generate_language_text(lang: str, min_bytes: int, seed: int = 0) -> str:
    rng, text = random.Random(seed), ""
    while len(text.encode()) < min_bytes:
        text += "".join(rng.choices(SYLLABLES[lang], k=3)) + " "
    return text


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_language_text(lang, 1000, n), lang)
        for lang in SYLLABLES
        for n in range(1, 6)
    ]
    invalid_rows = [
        (None, generate_language_text("aa", 500), None),
        (7, None, "aa"),
        (8, "123", "dd"),
    ]
    return fit_languages(make_documents_df(spark, rows + invalid_rows, ", lang string"))


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97


def test_expectation_maximisation_finds_maximum_likelihood_shares():
    likelihoods = np.array([[0.9, 0.2], [0.1, 0.8]])
    assert estimate_shares(likelihoods, likelihoods @ [30, 70]) == pytest.approx(
        [0.3, 0.7], abs=1e-3
    )


def test_detects_mixed_languages_and_ignores_single_foreign_word(spark, profiles):
    rows = [
        (
            1,
            generate_language_text("aa", 600)
            + generate_language_text("cc", 300)
            + generate_language_text("bb", 2100),
        ),
        (2, generate_language_text("aa", 3000) + "sterix"),
    ]
    multilingual, monolingual = (
        identify_languages(make_documents_df(spark, rows), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [share.lang for share in multilingual.languages] == ["bb", "aa", "cc"]
    assert [share.share for share in multilingual.languages] == pytest.approx(
        [0.7, 0.2, 0.1], abs=0.03
    )
    assert (multilingual.lang_pred, multilingual.score) == (
        "bb",
        multilingual.languages[0].share,
    )
    assert (monolingual.lang_pred, monolingual.score, len(monolingual.languages)) == (
        "aa",
        1.0,
        1,
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (1, "12 + 3 € 😀"), (2, "字")]
    )
    rows = identify_languages(docs_df, profiles).collect()
    assert len(rows) == docs_df.count() and profiles.names == tuple(SYLLABLES)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_filter_keeps_full_rows_for_requested_languages(spark, profiles):
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_language_text("aa", 90)),
            (1, generate_language_text("aa", 90)),
            (2, generate_language_text("bb", 90)),
            (3, "42"),
            (4, None),
        ],
    )
    assert sorted(
        row.doc_id for row in filter_by_language(docs_df, profiles).collect()
    ) == [1, 1, 2]
    assert (
        filter_by_language(docs_df, profiles, ["bb"]).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_empty_training_set_identifies_no_languages(spark):
    empty_df = make_documents_df(spark, [], ", lang string")
    profiles = fit_languages(empty_df)
    assert (
        identify_languages(make_documents_df(spark, [(1, "kalo")]), profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert filter_by_language(empty_df, profiles).isEmpty()

"""Language identification with support for multilingual texts.

A text is modelled as a bag of byte 4-grams drawn from a mixture of languages, with the proportions estimated by
expectation-maximisation. Languages are chosen by forward selection: start with the most likely one and keep adding
languages while the log-likelihood gain exceeds a penalty.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.llm.arrays import run_starts
from riskweir.llm.tokens import BYTE_CLASSES, apply_text_udf

UNDETERMINED = "und"
# Bounds the model size: it stores one value per language and hash bucket, and is sent to every task.
MAX_LANGUAGES = 256

_GRAM_BYTES = 4
_SLOT_BITS = 17
# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2654435761)
_LETTERS_ONLY = bytes(
    byte if symbol in b"Aa" else ord(" ")
    for byte, symbol in enumerate(BYTE_CLASSES.tolist())
)
_BLANK_NGRAM = int.from_bytes(b" " * _GRAM_BYTES)
# Weight for interpolating each language with the cross-language average, to allow for names and loanwords.
_SMOOTHING_WEIGHT = 0.05
_CONVERGENCE_TOLERANCE = 1e-4

_LANGUAGE_SHARE_TYPE = pa.struct([("lang", pa.string()), ("share", pa.float64())])
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("languages", pa.list_(_LANGUAGE_SHARE_TYPE)),
    ]
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-gram likelihoods for each language.

    ``likelihoods[bucket, language]`` is relative to the cross-language average, so unseen n-grams are neutral. Each
    additional language must improve a text's log-likelihood by more than ``penalty`` times the log of its length.
    """

    names: tuple[str, ...]
    likelihoods: np.ndarray
    penalty: float

    def verdicts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._verdict(text) for text in texts.to_pylist()], _PREDICTION_TYPE
        )

    def _verdict(self, text: str | None) -> tuple[str, float, list[tuple[str, float]]]:
        if text is None or not self.names:
            return UNDETERMINED, 0.0, []
        buckets = np.sort(_hash_ngrams(text))
        starts = run_starts(buckets)
        # N-grams overlap, so scale the counts to avoid counting each byte several times.
        weights = np.diff(starts, append=len(buckets)) / _GRAM_BYTES
        likelihoods = self.likelihoods.take(buckets[starts], axis=0).astype(np.float64)
        log_likelihoods = weights @ np.log(likelihoods)
        shares = _select_languages(
            likelihoods, weights, log_likelihoods, self.penalty * np.log1p(len(buckets))
        )
        primary, *secondary = sorted(shares, key=shares.get, reverse=True)
        log_likelihoods[secondary] = -np.inf
        confidence = np.exp(
            log_likelihoods[primary] - np.logaddexp.reduce(log_likelihoods)
        )
        mixture = [
            (self.names[language], shares[language])
            for language in (primary, *secondary)
        ]
        return self.names[primary], min(shares[primary] * confidence, 1.0), mixture


def fit_languages(
    docs: DataFrame,
    *,
    penalty: float = 2.0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Fit language profiles from the n-gram counts of labelled documents that contain at least one letter.

    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels, which suggests bad input.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        _null_unless_has_letters(text_col).alias("text"),
    )
    labelled = labelled.filter("lang IS NOT NULL")
    names = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    cell_counts = (
        labelled.mapInArrow(partial(_count_ngrams, names), "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(names), 1 << _SLOT_BITS), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    observed_langs = np.flatnonzero(counts.any(axis=1))
    freqs = counts[observed_langs] / counts[observed_langs].sum(axis=1, keepdims=True)
    mean_freqs = freqs.sum(axis=0) / max(len(observed_langs), 1)
    freq_ratios = np.divide(
        freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0
    )
    likelihoods = np.ascontiguousarray(
        ((1 - _SMOOTHING_WEIGHT) * freq_ratios + _SMOOTHING_WEIGHT).T
    )
    return LanguageProfiles(
        tuple(names[language] for language in observed_langs), likelihoods, penalty
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, text_col: str = "text"
) -> DataFrame:
    """Add ``languages`` (sorted by descending ``share``), ``lang_pred`` (the primary language) and ``score``.

    The score, from 0 to 1, is the primary language's share times the probability that no unselected language fits
    better. Ties are broken by language name. Texts that are null or contain no letters get ``und`` with score 0, as
    do all texts if the profiles are empty. Every row is classified on its full text. Existing columns with these
    three names are overwritten; all others are preserved.
    """
    prediction = apply_text_udf(
        profiles.verdicts, _PREDICTION_TYPE, _null_unless_has_letters(text_col)
    )
    fields = {name: F.col("languages")[name] for name in _PREDICTION_TYPE.names}
    return docs.withColumn("languages", prediction).withColumns(fields)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose primary language is in ``languages`` (default: all) and scores at least ``min_score``."""
    rows = docs.select(F.col(text_col).alias("text"), F.struct("*").alias("row"))
    is_allowed = F.col("lang_pred").isin(
        list(profiles.names if languages is None else languages)
    )
    return (
        identify_languages(rows, profiles)
        .filter(is_allowed & (F.col("score") >= min_score))
        .select("row.*")
    )


def estimate_shares(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Estimate the maximum-likelihood share of each language (column) by expectation-maximisation."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        expected_counts = shares * ((weights / (likelihoods @ shares)) @ likelihoods)
        prev_shares = shares
        shares = expected_counts / expected_counts.sum()
        if np.abs(shares - prev_shares).max() < _CONVERGENCE_TOLERANCE:
            return shares


def _select_languages(
    likelihoods: np.ndarray,
    weights: np.ndarray,
    log_likelihoods: np.ndarray,
    penalty: float,
) -> dict[int, float]:
    """Choose languages by forward selection and return their shares, keyed by language index."""
    selected = [int(log_likelihoods.argmax())]
    shares = np.ones(1)
    best_score = log_likelihoods.max()
    total_weight = weights.sum()
    while True:
        gradient = (
            (weights / (likelihoods[:, selected] @ shares)) @ likelihoods / total_weight
        )
        # By Jensen's inequality, this is an upper bound on the log-likelihood gain of any mixture.
        if total_weight * np.log(gradient.max()) <= penalty or len(selected) == len(
            gradient
        ):
            break
        gradient[selected] = 0
        candidate = [*selected, int(gradient.argmax())]
        candidate_shares = estimate_shares(likelihoods[:, candidate], weights)
        candidate_score = weights @ np.log(likelihoods[:, candidate] @ candidate_shares)
        if candidate_score - best_score <= penalty:
            break
        selected = candidate
        shares = candidate_shares
        best_score = candidate_score
    return dict(zip(selected, shares.tolist()))


def _null_unless_has_letters(text_col: str) -> Column:
    return F.when(F.col(text_col).rlike(r"\p{L}"), F.make_valid_utf8(text_col))


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of each n-gram in the lower-cased text, treating ASCII non-letters as spaces."""
    letters = f" {text.lower()}  ".encode().translate(_LETTERS_ONLY)
    ngrams = np.ndarray(
        len(letters) - _GRAM_BYTES + 1, "<u4", letters, strides=(1,)
    ).copy()
    return ngrams[ngrams != _BLANK_NGRAM] * _HASH_MULTIPLIER >> (32 - _SLOT_BITS)


def _count_ngrams(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams in one partition, keyed by flat index into the language-by-bucket matrix."""
    counts = np.zeros((len(names), 1 << _SLOT_BITS), np.int64)
    counts_by_lang = dict(zip(names, counts))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if text.is_valid:
                np.add.at(
                    counts_by_lang[lang], _hash_ngrams(text.as_py()).astype(np.intp), 1
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells]})

"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary n-gram features: token unigrams, token bigrams and token shape trigrams. Features
are scaled by the log-count ratio of the two classes, then L2-normalised so that short and long texts are comparable.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.llm.arrays import group_offsets, hash_columns, sorted_distinct
from riskweir.llm.joins import join_lookup, stage_rows
from riskweir.llm.tokens import (
    CHAR_CLASS_BYTE_TABLE,
    BYTE_CLASSES,
    Tokens,
    apply_text_udf,
)

_HASH_BITS = 20
NUM_FEATURES = 1 << _HASH_BITS
# With this slope, a text exactly on the margin scores 0.95 or 0.05.
_SIGMOID_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model with a log-count ratio and a weight for each hashed n-gram feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = _hash_ngram_features(texts)
        ratios = self.ratios[feature_idx]
        norms = np.sqrt(np.bincount(text_idx, ratios * ratios, len(texts)))
        dot_products = np.bincount(
            text_idx, ratios * self.weights[feature_idx], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(_SIGMOID_SLOPE * margins / 2))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    max_fit_rows: int = 10_000,
    max_fit_indicators: int = 10_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "label",
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in ``labels``.

    Log-count ratios use all labelled documents. Weights are fitted on a random sample of at most ``max_fit_rows``
    rows and ``max_fit_indicators`` n-grams; ``cost`` is the penalty for a margin violation (the SVM's C parameter).
    Labels with a null id or any other value are ignored. Multiple labels for one id are resolved by majority vote,
    and a tie leaves the document unlabelled. With no labels at all, every text scores 0.5.
    """
    vote = F.when(F.col(label_col).cast("int") == 1, 1).when(
        F.col(label_col).cast("int") == 0, -1
    )
    votes_df = labels.groupBy(F.col(id_col).alias("doc_id")).agg(
        F.signum(F.sum(vote)).alias("sign")
    )
    texts_df = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    with stage_rows(votes_df.filter("sign != 0")) as staged_labels:
        labelled_df = join_lookup(texts_df, staged_labels, "doc_id").select(
            F.xxhash64("doc_id", "text").alias("draw"),
            "sign",
            apply_text_udf(_feature_index_lists, pa.list_(pa.int32()), "text").alias(
                "slots"
            ),
        )
        with stage_rows(labelled_df) as staged_examples:
            ratios = _log_count_ratios(staged_examples.rows)
            sample = _bounded_sample(
                staged_examples.rows, max_fit_rows, max_fit_indicators
            )
    indices = [row.values.to_numpy() for row in sample["slots"]]
    values = [ratios[row] / (np.linalg.norm(ratios[row]) or 1) for row in indices]
    weights, bias = fit_hinge_loss(
        indices, values, sample["sign"].to_numpy(), NUM_FEATURES, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 when the score is at least 0.5.

    The score depends only on the text. Null or empty text has no n-grams and is scored from the model's bias alone.
    Every row is scored on its full text. Existing columns with these two names are overwritten; all others are kept.
    """
    scored_df = docs.withColumn(
        "score", apply_text_udf(model.scores, pa.float64(), text_col)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_hinge_loss(
    indices: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM on sparse rows labelled +1 or -1 by dual coordinate descent; return its weights and bias.

    Each step solves for one row's dual variable (Hsieh et al., 2008). Rows at a bound leave the active set until the
    others converge. Fitting stops when a pass over all rows finds no projected gradient above ``tolerance``.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    alphas = np.zeros(len(labels))
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    active_rows = all_rows = range(len(labels))
    while True:
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active_rows):
            gradient = labels[row] * (weights[indices[row]] @ values[row] + bias) - 1
            new_alpha = min(max(alphas[row] - gradient / hessian_diag[row], 0.0), cost)
            if step := (new_alpha - alphas[row]) * labels[row]:
                weights[indices[row]] += step * values[row]
                bias, alphas[row], max_gradient = (
                    bias + step,
                    new_alpha,
                    max(max_gradient, abs(gradient)),
                )
                updated_rows.append(row)
        if max_gradient <= tolerance and active_rows is all_rows:
            return weights, float(bias)
        active_rows = updated_rows if max_gradient > tolerance else all_rows


def _hash_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams and return the sorted, distinct (text index, feature index) pairs."""
    tokens = Tokens(texts, CHAR_CLASS_BYTE_TABLE)
    token_hashes = tokens.hashes()
    text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), tokens.counts)
    pairs = []
    for sequence, n in (
        (token_hashes, 1),
        (token_hashes, 2),
        (_token_shapes(tokens, token_hashes), 3),
    ):
        count = max(len(tokens) - n + 1, 0)
        feature_idx = hash_columns(
            (sequence[i : i + count] for i in range(n)), count
        ) >> (64 - _HASH_BITS)
        pairs.append(
            (text_idx[:count] << _HASH_BITS | feature_idx)[
                text_idx[:count] == text_idx[n - 1 :]
            ]
        )
    distinct_pairs = sorted_distinct(np.concatenate(pairs)).view(np.int64)
    return distinct_pairs >> _HASH_BITS, distinct_pairs & (NUM_FEATURES - 1)


def _token_shapes(tokens: Tokens, token_hashes: np.ndarray) -> np.ndarray:
    """Encode each token's first and last character class, and whether it repeats either of the previous two tokens."""
    first = BYTE_CLASSES[tokens.data[tokens.starts]]
    last = BYTE_CLASSES[tokens.data[tokens.ends - 1]]
    shapes = first.astype(np.uint64) << 8 | last
    for lag in (1, 2):
        shapes <<= 1
        shapes[lag:] |= token_hashes[lag:] == token_hashes[:-lag]
    return shapes


def _feature_index_lists(texts: pa.Array) -> pa.Array:
    text_idx, feature_idx = _hash_ngram_features(texts)
    offsets = group_offsets(np.bincount(text_idx, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), feature_idx.astype(np.int32)
    )


def _log_count_ratios(examples_df: DataFrame) -> np.ndarray:
    """Compute log-count ratios with add-one smoothing. Collects at most one row per feature to the driver."""
    feature_counts = (
        examples_df.select(F.explode("slots").alias("slot"), "sign")
        .groupBy("slot")
        .agg(F.expr("count_if(sign > 0) AS good"), F.expr("count_if(sign < 0) AS bad"))
        .toArrow()
    )
    feature_idx, *counts = (column.to_numpy() for column in feature_counts.columns)
    positive, negative = (
        1 + np.bincount(feature_idx, class_counts, NUM_FEATURES)
        for class_counts in counts
    )
    return np.log((positive / positive.sum()) / (negative / negative.sum())).astype(
        np.float32
    )


def _bounded_sample(
    examples_df: DataFrame, max_rows: int, max_indicators: int
) -> pa.Table:
    """Sample the examples with the lowest ``draw`` hashes, up to the row and n-gram limits."""
    candidates = (
        examples_df.select("draw", F.size("slots").alias("size"))
        .orderBy("draw")
        .take(max_rows)
    )
    sample_size = int(
        np.searchsorted(
            np.cumsum([row.size for row in candidates]), max_indicators, side="right"
        )
    )
    threshold = candidates[sample_size - 1].draw if sample_size else 0
    return (
        examples_df.filter(F.col("draw") <= threshold)
        .limit(sample_size)
        .toArrow()
        .sort_by("draw")
    )

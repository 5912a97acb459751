"""Weights for the five risk factors, learned from confirmed fraud by ridge logistic regression.

The factors are binary, so the payment and fraud counts of their 32 combinations are sufficient statistics. Spark
aggregates these in one pass, and the fit on them is exact; no further pass over the payments is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweir.operators.outcomes import count_factor_combinations
from riskweir.operators.scoring import FACTORS

_MAX_ITERATIONS = 200


def fit_factor_weights(
    silver: DataFrame, fraud_reports: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit the intercept and weights that minimise mean log loss plus ``l2_penalty`` times the sum of squared weights.

    Returns one row per term with its payment and fraud counts. Weights are null if only one class is present.
    """
    combinations = np.array(
        count_factor_combinations(silver, fraud_reports).collect(), dtype=np.int64
    ).reshape(-1, len(FACTORS) + 2)
    design_matrix = np.column_stack(
        [np.ones(len(combinations), dtype=np.int64), combinations[:, :-2]]
    )
    payment_counts = combinations[:, -2]
    fraud_counts = combinations[:, -1]
    has_both_classes = 0 < fraud_counts.sum() < payment_counts.sum()
    weights = (
        _fit_logistic_regression(
            design_matrix, payment_counts, fraud_counts, l2_penalty
        )
        if has_both_classes
        else [None] * design_matrix.shape[1]
    )
    terms = {
        "term": ["intercept", *FACTORS],
        "learned_weight": pa.array(weights, pa.float64()),
        "active_count": payment_counts @ design_matrix,
        "fraud_count": fraud_counts @ design_matrix,
    }
    return silver.sparkSession.createDataFrame(pa.table(terms))


def _fit_logistic_regression(
    design_matrix: np.ndarray,
    payment_counts: np.ndarray,
    fraud_counts: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit the weights by Newton's method, limiting each step to one unit of log odds to prevent overshooting."""
    payment_share = payment_counts / payment_counts.sum()
    fraud_share = fraud_counts / payment_counts.sum()
    ridge = 2 * l2_penalty * np.diag([0.0] + [1.0] * len(FACTORS))
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            payment_share * probability - fraud_share
        ) @ design_matrix + ridge @ weights
        hessian = (
            design_matrix.T
            * (payment_share * probability * (1 - probability))
            @ design_matrix
            + ridge
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(design_matrix @ step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights

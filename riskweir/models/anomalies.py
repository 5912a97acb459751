"""Unsupervised anomaly scoring of each payment against its own account's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.models.history import (
    BINARY_FEATURES,
    build_payment_features,
    with_account_history,
)

# Variance floor, so that tiny deviations do not score as anomalies for an account that always pays the same amount.
_MIN_VARIANCE = 0.25


def compute_anomaly_scores(
    silver_df: DataFrame, salt: Salt, prior_weight: float = 5.0
) -> DataFrame:
    """Compute each payment's surprisal in nats given the account's earlier payments, and its largest contributor.

    The amount is modelled as log-normal and each binary feature as Bernoulli, with parameters estimated per account.
    Estimates are smoothed towards the global mean with ``prior_weight`` pseudo-observations to avoid overfitting
    short histories.
    """
    features = build_payment_features(silver_df, salt)

    def smoothed_mean(feature: str) -> Column:
        prior_sum = prior_weight * features.metrics[feature]
        return (F.col(f"past_{feature}") + prior_sum) / (
            F.col("history_count") + prior_weight
        )

    variance = F.greatest(
        smoothed_mean("log_amount_squared") - smoothed_mean("log_amount") ** 2,
        F.lit(_MIN_VARIANCE),
    )
    surprisals = {
        "unusual_amount": (F.col("log_amount") - smoothed_mean("log_amount")) ** 2
        / (2 * variance)
    }
    surprisals |= {
        name: F.when(F.col(name) > 0, -F.log(smoothed_mean(name))).otherwise(0.0)
        for name in BINARY_FEATURES
    }
    reason_structs = ", ".join(
        f"({name} AS nats, '{name.removeprefix('risk_')}' AS reason)"
        for name in surprisals
    )
    return (
        with_account_history(features.rows)
        .withColumns(surprisals)
        .selectExpr(
            "transaction_id",
            "account_id_hash",
            "event_timestamp",
            "amount_gbp",
            "risk_label",
            "history_count",
            f"{' + '.join(surprisals)} AS anomaly_score",
            f"greatest({reason_structs}).reason AS main_reason",
        )
    )

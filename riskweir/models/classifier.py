"""A fraud classifier that is trained and evaluated on a time-based split."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.salt import Salt
from riskweir.models import UNLIMITED_ITERATIONS
from riskweir.models.history import (
    BINARY_FEATURES,
    build_payment_features,
    with_account_history,
)
from riskweir.operators.outcomes import with_fraud_flag
from riskweir.operators.running import with_running_aggregates, total
from riskweir.sources.scratch import Stage, materialize

log = logging.getLogger(__name__)

# A payment's profile: categorical and bucketed features derived from the payment and its account history.
_PROFILE_EXPRS = {
    "size": "floor(log_amount)",
    "fine_size": "floor(3 * log_amount)",
    "type": "transaction_type",
    "category": "upper(merchant_category)",
    "against_usual": "int(rint(log_amount - try_divide(past_log_amount, history_count)))",
    "activity": "least(3, floor(log(8, 1 + history_count)))",
    **{name: f"{name} > 0" for name in BINARY_FEATURES},
}
# Single features and feature crosses that get one weight per value. Most crosses include the amount's order of
# magnitude, since fraud is concentrated in very small and very large amounts.
_FEATURE_CROSSES = (
    *(
        (name,)
        for name in (
            "size",
            "fine_size",
            "type",
            "category",
            "against_usual",
            *BINARY_FEATURES,
        )
    ),
    *((name, "size") for name in ("type", "activity", *BINARY_FEATURES)),
    ("category", "type"),
    ("new_device", "new_payee", "type"),
)
_NUM_FEATURES = 2**14


class BacktestResult(NamedTuple):
    """Test set scores and the ROC AUC of the model and the rules. AUCs are None if only one class is present."""

    scores: DataFrame
    model_auc: float | None
    rules_auc: float | None


def build_payment_profiles(silver: DataFrame, salt: Salt) -> DataFrame:
    """Build each payment's feature profile from the payment itself and its account's earlier payments."""
    return with_account_history(
        build_payment_features(silver, salt).rows, ["log_amount"]
    ).selectExpr(
        "transaction_id",
        "event_timestamp",
        "risk_score",
        *(f"{expr} AS {name}" for name, expr in _PROFILE_EXPRS.items()),
    )


def train(profile_counts: DataFrame, model_path: str, reg_param: float = 0.01) -> None:
    """Fit a model to profiles with ``is_fraud`` and a ``count``, and save it to a path that must not exist yet."""
    estimator = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-4,
        family="binomial",
    )
    estimator.fit(
        _with_features(profile_counts).selectExpr(
            "features", "double(is_fraud) AS label", "count"
        )
    ).save(model_path)


def predict(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add ``fraud_probability`` from a saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _with_features(profiles)
    )
    return predictions.select(
        *profiles.columns,
        vector_to_array(F.col("probability"))[1].alias("fraud_probability"),
    )


def backtest(
    silver: DataFrame,
    fraud_reports: DataFrame,
    salt: Salt,
    cutoff: datetime,
    model_path: str,
) -> BacktestResult:
    """Train on payments and fraud reports before ``cutoff``, then score the remaining payments with the saved model."""
    profiles = materialize(build_payment_profiles(silver, salt))
    is_before_cutoff = F.col("event_timestamp") < cutoff
    train_df = with_fraud_flag(
        profiles.filter(is_before_cutoff),
        fraud_reports.filter(F.col("reported_at") < cutoff),
    )
    test_df = with_fraud_flag(profiles.filter(~is_before_cutoff), fraud_reports)
    # Aggregate identical profiles into one weighted row, so the cost per iteration barely grows with payment volume.
    profile_counts = Stage(
        train_df.groupBy(*_PROFILE_EXPRS, "is_fraud").count(),
        base_rate=F.expr("ifnull(sum(count * int(is_fraud)) / sum(count), 0)"),
    )
    if 0 < profile_counts.metrics["base_rate"] < 1:
        train(profile_counts.rows, model_path)
        test_df = predict(test_df, model_path)
    else:
        log.warning(
            "the training period holds one class only, so every payment gets its base rate"
        )
        test_df = test_df.withColumn(
            "fraud_probability", F.lit(profile_counts.metrics["base_rate"])
        )
    scores = materialize(
        test_df.select("transaction_id", "is_fraud", "risk_score", "fraud_probability")
    )
    aucs = compute_roc_aucs(scores, ["fraud_probability", "risk_score"])
    log.info("area under the ROC curve: model %s, rules %s", *aucs)
    return BacktestResult(scores, *aucs)


def compute_roc_aucs(
    scored: DataFrame, score_cols: Sequence[str]
) -> list[float | None]:
    """Compute ROC AUC per score column: the probability that a fraud outscores a non-fraud, with ties counting half."""
    class_counts = (
        scored.unpivot("is_fraud", list(score_cols), "name", "score")
        .groupBy("name", "score")
        .agg(
            F.expr("double(count_if(is_fraud)) AS frauds"),
            F.expr("count_if(NOT is_fraud) AS others"),
        )
    )
    auc_expr = F.expr(
        "try_divide(sum(frauds * (reached - others / 2)), sum(frauds) * sum(others))"
    )
    with Stage(class_counts) as staged_counts:
        cumulative_counts = with_running_aggregates(
            staged_counts.rows, ["name"], ["score"], {"reached": total("others")}
        )
        aucs = dict(cumulative_counts.groupBy("name").agg(auc_expr).collect())
    return [aucs.get(name) for name in score_cols]


def _with_features(profiles: DataFrame) -> DataFrame:
    # Feature hashing produces a fixed-size vector, so null and unseen values need no special handling.
    hash_exprs = ", ".join(
        f"xxhash64('{'*'.join(names)}', {', '.join(names)})"
        for names in _FEATURE_CROSSES
    )
    hashing_tf = HashingTF(
        inputCol="signals", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(
        profiles.selectExpr("*", f"array({hash_exprs}) AS signals")
    )

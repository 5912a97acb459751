"""Tests for ML models, covering held-out performance, synthetic cases and convergence to the optimum."""

import numpy as np
import pandas as pd
import pytest

from riskweir.models import anomalies, classifier, factor_weights, segments
from riskweir.operators.scoring import FACTORS
from riskweir.plans import learning, sql
from riskweir.plans.inputs import DEMO_SALT, silver
from riskweir.sources.feeds import read_feed
from tests.builders import (
    SALT,
    timestamp_at,
    make_feed_df,
    make_df,
    make_payment,
    make_silver_df,
)
from tests.comparing import assert_same_rows, rows_of, run_sql


def load_labelled_payments(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(data_dir, sql.load_sql("labelled_payments"))
        .to_pandas()
        .set_index("transaction_id")
        .sort_index()
    )


def index_by_transaction(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("transaction_id").sort_index()


def compute_roc_auc(scores: pd.Series, is_fraud: pd.Series) -> float:
    return (scores.rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_learned_weights_minimise_loss_on_unaggregated_payments(spark, request, data):
    data_dir = request.getfixturevalue(data)
    terms = (
        learning.learn_factor_weights(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[["intercept", *FACTORS]]
    )
    payments = load_labelled_payments(data_dir).assign(intercept=1.0)
    design_matrix = payments[terms.index].to_numpy()
    is_fraud = payments.is_fraud.to_numpy()
    weights = terms.learned_weight
    errors = 1 / (1 + np.exp(-design_matrix @ weights.to_numpy())) - is_fraud
    gradient = errors @ design_matrix / len(design_matrix) + 2 * 0.0005 * weights * (
        terms.index != "intercept"
    )
    assert gradient.abs().max() < 1e-9
    assert list(terms.active_count) == list(design_matrix.sum(0)) and list(
        terms.fraud_count
    ) == list(is_fraud @ design_matrix)


def test_learned_weights_are_null_for_single_class(spark):
    terms_df = factor_weights.fit_factor_weights(
        make_silver_df(spark, [make_payment(1)]),
        make_feed_df(spark, "fraud_reports", []),
    )
    assert rows_of(terms_df.select("learned_weight")) == [(None,)] * 6


def test_classifier_outperforms_rules_in_backtest(spark, sample_dir, tmp_path):
    reports_df = read_feed(spark, sample_dir, "fraud_reports")
    model_path = str(tmp_path / "model")
    result = classifier.backtest(
        silver(spark, sample_dir),
        reports_df,
        DEMO_SALT,
        learning.TRAINING_CUT_OFF,
        model_path,
    )
    scores = index_by_transaction(result.scores)
    ground_truth = load_labelled_payments(sample_dir)
    assert scores.is_fraud.equals(
        ground_truth.is_fraud[ground_truth.event_timestamp >= learning.TRAINING_CUT_OFF]
    )
    model_auc, rules_auc = (
        compute_roc_auc(scores[column], scores.is_fraud)
        for column in ("fraud_probability", "risk_score")
    )
    assert model_auc >= 0.75 and model_auc > rules_auc
    assert (result.model_auc, result.rules_auc) == pytest.approx(
        (model_auc, rules_auc), abs=1e-12
    )


def test_classifier_handles_null_and_unseen_values(spark, awkward_dir):
    scores = index_by_transaction(
        learning.fraud_classifier(spark, awkward_dir, cut_off=timestamp_at(days=31))
    )
    assert (
        scores.fraud_probability.between(0, 1).all()
        and scores.fraud_probability.nunique() > 1
    )


def test_payment_profiles_do_not_leak_future_data(spark):
    payments = [
        make_payment(
            n,
            event_timestamp=timestamp_at(hours=9 * n),
            amount_gbp=3.0**n,
            device_id=f"DEV-{n % 3}",
            counterparty_iban="ZZ",
        )
        for n in range(12)
    ]
    with_future_df = classifier.build_payment_profiles(
        make_silver_df(spark, payments), SALT
    )
    without_future_df = classifier.build_payment_profiles(
        make_silver_df(spark, payments[:6]), SALT
    )
    assert_same_rows(
        with_future_df.where(with_future_df.event_timestamp < timestamp_at(hours=54)),
        without_future_df,
    )


def test_segments_are_compact_and_stable(spark, sample_dir):
    accounts = (
        learning.account_segments(spark, sample_dir)
        .toPandas()
        .set_index("account_id_hash")
        .sort_index()
    )
    query = """
        SELECT ln(count(*)), ln(1 + avg(abs(amount_gbp))), avg((transaction_type = 'CARD')::INT), avg(risk_score)
        FROM (${current_payments}) GROUP BY account_id_hash ORDER BY account_id_hash"""
    features = accounts[list(segments.FEATURES)].to_numpy()
    assert features == pytest.approx(
        run_sql(sample_dir, sql.expand_sql_includes(query)).to_pandas().to_numpy()
    )
    assert set(accounts.segment) == set(range(6))
    scaled = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [scaled[accounts.segment == segment].mean(0) for segment in range(6)]
    )
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(2).argmin(1) == accounts.segment
    ).mean() >= 0.95
    assert ((scaled - centroids[accounts.segment]) ** 2).sum() <= 0.5 * (
        scaled**2
    ).sum()


def test_saved_segmentation_handles_constant_features_and_few_accounts(spark, tmp_path):
    schema = ", ".join(f"{name} double" for name in segments.FEATURES)
    features_df = make_df(
        spark,
        schema,
        [(0.0, 0.1, 1.0, 0.0), (0.0, 0.1, 1.0, 0.0), (5.0, 0.1, 1.0, 0.0)],
    )
    segments.Segmentation.fit(features_df).save(spark, str(tmp_path / "model.json"))
    assigned_df = segments.Segmentation.load(
        spark, str(tmp_path / "model.json")
    ).assign(features_df)
    assert rows_of(assigned_df.select("segment", "log_count")) == [
        (0, 0.0),
        (0, 0.0),
        (1, 5.0),
    ]


def test_amount_anomalies_are_relative_to_account_history(spark):
    history = [
        make_payment(
            100 * i + day,
            account_id=account,
            amount_gbp=base_amount + day,
            event_timestamp=timestamp_at(days=day),
        )
        for i, (account, base_amount) in enumerate(
            {"MODEST": 20.0, "WEALTHY": 9000.0}.items()
        )
        for day in range(60)
    ]
    edge_case = make_payment(
        998, account_id="", amount_gbp=0.0, device_id=None, merchant_category=None
    )
    outlier = make_payment(
        999,
        account_id="MODEST",
        amount_gbp=9059.0,
        event_timestamp=timestamp_at(days=60),
    )
    scores = index_by_transaction(
        anomalies.compute_anomaly_scores(
            make_silver_df(spark, [*history, edge_case, outlier]), SALT
        )
    )
    assert (
        np.isfinite(scores.anomaly_score).all()
        and scores.anomaly_score.idxmax() == "T999"
    )
    assert (scores.main_reason["T999"], scores.history_count["T999"]) == (
        "unusual_amount",
        60,
    )
    assert scores.anomaly_score["T159"] < scores.anomaly_score["T999"] / 10


def test_unsupervised_anomaly_scores_detect_fraud_missed_by_rules(spark, sample_dir):
    scores = index_by_transaction(learning.payment_anomaly_scores(spark, sample_dir))
    ground_truth = load_labelled_payments(sample_dir)
    assert scores.index.equals(ground_truth.index)
    unflagged = ground_truth.risk_label != "SAR_ELIGIBLE"
    assert (
        compute_roc_auc(
            scores.anomaly_score[unflagged], ground_truth.is_fraud[unflagged]
        )
        >= 0.75
    )

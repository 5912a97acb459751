"""Point-in-time payment and account history features. No feature depends on a later payment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.calendar import DAY, HOUR, floor_to
from riskweir.functions.salt import Salt
from riskweir.operators.running import with_running_aggregates, total
from riskweir.operators.scoring import FACTORS, with_factors
from riskweir.operators.skew import lookup_join
from riskweir.schemas import RISK_RESULT_FIELDS
from riskweir.sources.scratch import Stage, materialize

# Binary payment features, encoded as 1.0 or 0.0.
BINARY_FEATURES = (*FACTORS[1:], "new_device", "new_payee", "at_night")
PAYMENT_FEATURES = ("log_amount", "log_amount_squared", *BINARY_FEATURES)

_ACCOUNT_KEY = "account_id_hash"
_NIGHT_END_OFFSET = 6 * HOUR


def build_payment_features(silver: DataFrame, salt: Salt) -> Stage:
    """Stage each payment with its ``PAYMENT_FEATURES``, recording their overall means as the stage metrics.

    A device or payee is new for a day after the account first used it.
    """
    novelty_keys = {
        "new_device": F.when(
            F.col("device_id") != "", F.xxhash64(_ACCOUNT_KEY, "device_id")
        ),
        "new_payee": F.when(
            salt.is_filled("counterparty_iban_hash"),
            F.xxhash64(_ACCOUNT_KEY, "counterparty_iban_hash"),
        ),
    }
    payments = materialize(
        with_factors(silver).select(
            "transaction_id",
            "receipt_id",
            _ACCOUNT_KEY,
            "event_timestamp",
            "amount_gbp",
            "transaction_type",
            "merchant_category",
            *RISK_RESULT_FIELDS,
            *FACTORS,
            F.unix_micros("event_timestamp").alias("at"),
            *(key_expr.alias(name) for name, key_expr in novelty_keys.items()),
        )
    )
    features = payments
    for name in novelty_keys:
        features = _with_novelty_flag(features, payments, name)
    features = features.selectExpr(
        "*",
        "log1p(abs(amount_gbp)) AS log_amount",
        "pow(log1p(abs(amount_gbp)), 2) AS log_amount_squared",
        f"double(pmod(at, {DAY}) < {_NIGHT_END_OFFSET}) AS at_night",
    )
    return Stage(
        features,
        **{name: F.coalesce(F.avg(name), F.lit(0.0)) for name in PAYMENT_FEATURES},
    )


def with_account_history(
    features: DataFrame, feature_cols: Sequence[str] = PAYMENT_FEATURES
) -> DataFrame:
    """Add ``history_count`` and, for each feature, ``past_<name>``: its sum over the account's earlier payments."""
    aggregates = {"history_count": total("one")} | {
        f"past_{name}": total(name) for name in feature_cols
    }
    with_ones = features.withColumn("one", F.lit(1))
    return with_running_aggregates(
        with_ones, [_ACCOUNT_KEY], ["at", "receipt_id"], aggregates, inclusive=False
    ).fillna(0, list(aggregates))


def _with_novelty_flag(df: DataFrame, payments: DataFrame, key_col: str) -> DataFrame:
    """Replace the key in ``key_col`` with 1.0 if it was first used at most a day earlier, otherwise 0.0.

    The day is part of the join key to avoid skew from hot keys and null keys.
    """
    first_day = floor_to(F.col("first_use"), DAY)
    first_uses = (
        payments.dropna(subset=key_col)
        .groupBy(key_col)
        .agg(F.min("at").alias("first_use"))
    )
    first_uses_by_day = first_uses.withColumn(
        "day", F.explode(F.array(first_day, first_day + DAY))
    )
    joined = lookup_join(
        df.withColumn("day", floor_to(F.col("at"), DAY)),
        first_uses_by_day,
        [key_col, "day"],
        "left",
    )
    return joined.withColumn(
        key_col, F.expr(f"double((at - first_use <= {DAY}) IS TRUE)")
    ).drop("day", "first_use")

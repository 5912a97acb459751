"""Detectors for suspicious payment patterns. Each expects a silver DataFrame with one row per transaction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweir.functions.calendar import DAY, HOUR, SECOND, floor_to, utc_date
from riskweir.functions.money import at_least_percent, split_pounds_and_fraction
from riskweir.functions.salt import Salt
from riskweir.operators.dedup import first_per_key
from riskweir.operators.rules import HIGH_VALUE_GBP, STANDARD_RULES, RiskRules
from riskweir.operators.running import (
    max_aggregate,
    min_aggregate,
    with_range_aggregates,
    with_running_aggregates,
    total,
    with_trailing_aggregates,
)
from riskweir.operators.scoring import (
    FACTORS,
    is_high_value,
    with_factors,
    with_score_and_label,
)
from riskweir.schemas import RISK_RESULT_FIELDS
from riskweir.sources.scratch import materialize

PROBE_LIMIT_GBP = 5.0


def select_transfers(silver: DataFrame, salt: Salt) -> DataFrame:
    """Return payments with a positive amount between two different, known bank accounts."""
    return silver.filter(
        F.expr("amount_gbp > 0")
        & salt.is_filled("counterparty_iban_hash")
        & salt.is_filled("iban_hash")
        & F.expr("iban_hash != counterparty_iban_hash")
    )


def with_velocity(silver: DataFrame, *columns: str) -> DataFrame:
    """Return each payment's account, timestamp and ``columns``, plus the account's velocity over the trailing hour.

    ``count_1h`` is the payment count and ``amount_1h_gbp`` the total. Both include the current row and timestamp ties.
    """
    payments = materialize(
        silver.select(*columns, "account_id_hash", "event_timestamp", "amount_gbp")
    )
    window_input = payments.withColumns(
        {"at": F.unix_micros("event_timestamp"), "one": F.lit(1)}
    )
    aggregates = {"count_1h": total("one"), "amount_1h_gbp": total("amount_gbp")}
    return with_trailing_aggregates(
        window_input, ["account_id_hash"], "at", HOUR, aggregates
    ).drop("at", "one", "amount_gbp")


def score_with_velocity(
    silver: DataFrame, min_payments: int = 3, rules: RiskRules = STANDARD_RULES
) -> DataFrame:
    """Rescore with hourly velocity in place of the round-amount factor, keeping the stored score and label alongside."""
    factors = [*FACTORS[:-1], "risk_velocity"]
    result_columns = ("velocity_score", "velocity_label")
    is_high_velocity = (F.col("count_1h") >= min_payments).cast("double")
    velocity = with_velocity(
        with_factors(silver, rules),
        "transaction_id",
        *RISK_RESULT_FIELDS,
        *FACTORS[:-1],
    )
    return with_score_and_label(
        velocity.withColumn("risk_velocity", is_high_velocity),
        rules,
        factors,
        result_columns,
    ).select("transaction_id", *RISK_RESULT_FIELDS, "risk_velocity", *result_columns)


def detect_impossible_travel(silver: DataFrame, window_micros: int = HOUR) -> DataFrame:
    """Return payments made within ``window_micros`` of the account's previous payment but in a different country."""
    locations = silver.selectExpr(
        "transaction_id",
        "account_id_hash",
        "receipt_id",
        "event_timestamp",
        "upper(trim(country_code)) AS to_country",
    )
    payments = materialize(locations.filter("to_country != ''")).selectExpr(
        "*",
        "unix_micros(event_timestamp) AS at",
        "struct(at, receipt_id, transaction_id, to_country) AS stop",
    )
    return (
        with_running_aggregates(
            payments,
            ["account_id_hash"],
            ["at", "receipt_id"],
            {"previous": max_aggregate("stop")},
            inclusive=False,
        )
        .filter(
            f"previous.to_country != to_country AND at - previous.at <= {window_micros}"
        )
        .selectExpr(
            "transaction_id",
            "account_id_hash",
            "previous.transaction_id AS previous_transaction_id",
            "previous.to_country AS from_country",
            "to_country",
            "event_timestamp",
            f"(at - previous.at) / {SECOND} AS gap_seconds",
        )
    )


def is_probe(limit_gbp: float = PROBE_LIMIT_GBP) -> Column:
    """Return a predicate for payments small enough to be card testing with stolen details."""
    return (F.col("amount_gbp") > 0) & (F.col("amount_gbp") <= limit_gbp)


def detect_large_payments_after_probes(
    silver: DataFrame, window_micros: int = DAY
) -> DataFrame:
    """Return high-value payments preceded by card-testing probes on the same account, with a summary of the probes."""
    output_columns = [
        "transaction_id",
        "account_id_hash",
        "event_timestamp",
        "amount_gbp",
    ]
    candidates = materialize(
        silver.filter(is_probe() | is_high_value()).select(
            *output_columns, "receipt_id"
        )
    )
    probes = candidates.filter(is_probe()).selectExpr(
        "*",
        "1 AS one",
        "event_timestamp AS probe_at",
        "struct(event_timestamp, receipt_id, transaction_id) AS probe",
    )
    aggregates = {
        "probe_count": total("one"),
        "first_probe_at": min_aggregate("probe_at"),
        "last_probe": max_aggregate("probe"),
    }
    return (
        with_range_aggregates(
            candidates.filter(is_high_value()).select(*output_columns),
            probes,
            "account_id_hash",
            (-window_micros, -1),
            aggregates,
        )
        .filter("probe_count > 0")
        .selectExpr(
            *output_columns,
            "probe_count",
            "first_probe_at",
            "last_probe.transaction_id AS last_probe_id",
        )
    )


def detect_structuring(
    silver: DataFrame,
    salt: Salt,
    floor_gbp: float = 4000.0,
    threshold_gbp: float = HIGH_VALUE_GBP,
) -> DataFrame:
    """Days on which an account paid one payee several times, each time just under the due-diligence threshold."""
    is_near_threshold = (F.col("amount_gbp") >= floor_gbp) & (
        F.col("amount_gbp") < threshold_gbp
    )
    return (
        silver.filter(is_near_threshold & salt.is_filled("counterparty_iban_hash"))
        .groupBy(
            "account_id_hash",
            "counterparty_iban_hash",
            utc_date("event_timestamp").alias("event_date"),
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("amount_gbp").alias("total_amount_gbp"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
        .filter("payment_count >= 2")
    )


def detect_pass_through_transfers(
    silver: DataFrame, salt: Salt, min_percent: int = 80, window_micros: int = DAY
) -> DataFrame:
    """Return high-value transfers whose recipient forwards at least ``min_percent`` of the amount within ``window_micros``."""
    transfers = materialize(
        select_transfers(silver, salt).select(
            "transaction_id",
            "iban_hash",
            "counterparty_iban_hash",
            "event_timestamp",
            "amount_gbp",
        )
    )
    incoming = transfers.filter(is_high_value()).selectExpr(
        "transaction_id",
        "counterparty_iban_hash AS recipient_iban_hash",
        "event_timestamp",
        "amount_gbp",
    )
    pounds, fraction = split_pounds_and_fraction("amount_gbp")
    outgoing = transfers.select(
        F.col("iban_hash").alias("recipient_iban_hash"),
        "event_timestamp",
        F.lit(1).alias("one"),
        F.col("event_timestamp").alias("sent_at"),
        pounds.alias("sent_pounds"),
        fraction.alias("sent_rest"),
        F.when(pounds.isNull(), F.col("amount_gbp")).alias("sent_outsize"),
    )
    aggregates = {name: total(f"sent_{name}") for name in ("pounds", "rest", "outsize")}
    aggregates |= {
        "onward_count": total("one"),
        "first_onward_at": min_aggregate("sent_at"),
    }
    onward = with_range_aggregates(
        incoming, outgoing, "recipient_iban_hash", (1, window_micros), aggregates
    ).withColumn(
        "onward_amount_gbp",
        F.expr("ifnull(double(pounds) + double(rest) / 1e18, 0) + ifnull(outsize, 0)"),
    )
    meets_min_percent = F.coalesce(
        F.when(
            F.isnull("outsize"),
            at_least_percent(
                (F.col("pounds"), F.col("rest")), (pounds, fraction), min_percent
            ),
        ),
        F.col("onward_amount_gbp") >= min_percent / 100 * F.col("amount_gbp"),
    )
    return onward.filter(meets_min_percent).select(
        *incoming.columns, "onward_count", "onward_amount_gbp", "first_onward_at"
    )


def detect_large_first_payments(silver: DataFrame, salt: Salt) -> DataFrame:
    """Return high-value first payments to a payee, with the count and maximum amount of the account's prior payments."""
    output_columns = [
        "transaction_id",
        "account_id_hash",
        "counterparty_iban_hash",
        "event_timestamp",
        "amount_gbp",
    ]
    payments = materialize(
        silver.filter("amount_gbp > 0").select(*output_columns, "receipt_id")
    )
    first_payments = first_per_key(
        payments.filter(salt.is_filled("counterparty_iban_hash")),
        ["account_id_hash", "counterparty_iban_hash"],
        ["event_timestamp", "receipt_id"],
    )
    # Shift each first payment back one microsecond so that its window covers only strictly earlier payments.
    timeline = (
        first_payments.filter(is_high_value())
        .selectExpr(*output_columns, "unix_micros(event_timestamp) - 1 AS at")
        .transform(materialize)
        .unionByName(
            payments.selectExpr(
                "account_id_hash",
                "unix_micros(event_timestamp) AS at",
                "1 AS one",
                "amount_gbp AS paid",
            ),
            allowMissingColumns=True,
        )
    )
    return (
        with_running_aggregates(
            timeline,
            ["account_id_hash"],
            ["at"],
            {"prior_count": total("one"), "prior_max_gbp": max_aggregate("paid")},
        )
        .filter("transaction_id IS NOT NULL")
        .selectExpr(
            *output_columns, "ifnull(prior_count, 0) AS prior_count", "prior_max_gbp"
        )
    )


def detect_payee_fan_in(
    silver: DataFrame, salt: Salt, window_micros: int = DAY, min_payers: int = 2
) -> DataFrame:
    """Return payees with at least ``min_payers`` distinct payers in a sliding window, with the peak count and its time.

    A payer is active for ``window_micros`` after each payment. Overlapping intervals are merged and converted to
    +1 start and -1 end events, whose running sum is the exact distinct payer count at any point in time.
    """
    payee = "counterparty_iban_hash"
    payer = "account_id_hash"
    intervals = materialize(
        silver.filter(F.expr("amount_gbp > 0") & salt.is_filled(payee))
        .withColumn("at", F.unix_micros("event_timestamp"))
        .groupBy(payee, payer, floor_to(F.col("at"), window_micros).alias("period"))
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.count("*").alias("payments"),
            F.sum("amount_gbp").alias("amount"),
        )
        .withColumns(
            {
                "before": F.lag("last").over(
                    Window.partitionBy(payee, payer).orderBy("period")
                ),
                "after": F.lead("first").over(
                    Window.partitionBy(payee, payer).orderBy("period")
                ),
            }
        )
        .drop(payer, "period")
    )
    start_event = f"named_struct('at', first, 'step', IF(first - before <= {window_micros}, 0, 1))"
    end_event = f"named_struct('at', last + {window_micros} + 1, 'step', IF(after - last <= {window_micros}, 0, -1))"
    deltas = (
        intervals.selectExpr(payee, f"inline(array({start_event}, {end_event}))")
        .filter("step != 0")
        .groupBy(payee, "at")
        .agg(F.sum("step").alias("step"))
    )
    peaks = (
        with_running_aggregates(deltas, [payee], ["at"], {"payers": total("step")})
        .filter(F.col("payers") >= min_payers)
        .groupBy(payee)
        .agg(
            F.max("payers").alias("peak_payers"),
            F.expr("timestamp_micros(max_by(at, (payers, -at))) AS peak_at"),
        )
    )
    totals = intervals.groupBy(payee).agg(
        F.count_if(F.col("before").isNull()).alias("payer_count"),
        F.sum("payments").alias("transaction_count"),
        F.sum("amount").alias("total_amount_gbp"),
    )
    return peaks.join(totals, payee)

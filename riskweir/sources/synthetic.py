"""Synthetic payments for load tests and demos.

Random values are derived by hashing the seed and row number, so the data is deterministic across clusters and retries.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweir.functions.calendar import SECOND, to_micros

# Sampling weights for payment types, merchant categories and standard-risk countries in typical UK traffic.
TYPE_WEIGHTS = {"CARD": 0.65, "FPS": 0.20, "BACS": 0.10, "CHAPS": 0.05}
CATEGORY_WEIGHTS = {
    "GROCERY": 0.20,
    "RETAIL": 0.18,
    "FUEL": 0.10,
    "RESTAURANT": 0.12,
    "TRAVEL": 0.08,
    "UTILITIES": 0.07,
    "HEALTHCARE": 0.05,
    "EDUCATION": 0.04,
    "ENTERTAINMENT": 0.06,
    "CRYPTO": 0.02,
    "GAMBLING": 0.02,
    "WIRE_TRANSFER": 0.02,
    "MONEY_TRANSFER": 0.02,
    "PREPAID_CARDS": 0.01,
    "JEWELLERY": 0.01,
}
COUNTRY_WEIGHTS = {
    "GB": 0.85,
    "US": 0.05,
    "DE": 0.03,
    "FR": 0.02,
    "ES": 0.02,
    "NL": 0.01,
    "BE": 0.01,
    "IT": 0.005,
}
# 1% of payments come from these high-risk countries; 2% of the rest get an independently sampled IP country.
HIGH_RISK_COUNTRIES = ("KP", "IR", "MM", "RU", "SY")
HIGH_RISK_RATE = 0.01
ROAMING_RATE = 0.02
# Mean and standard deviation of log(amount). The first matching condition applies.
AMOUNT_DISTRIBUTION_PARAMS = {
    "transaction_type = 'CHAPS'": (9.0, 1.2),
    "merchant_category IN ('CRYPTO', 'WIRE_TRANSFER', 'MONEY_TRANSFER', 'GAMBLING')": (
        7.5,
        1.5,
    ),
    "transaction_type = 'BACS'": (6.5, 1.0),
    "true": (4.5, 1.2),
}
# One message body template per dead-letter failure mode; %d is replaced with the row number.
MALFORMED_BODIES = (
    '{"account_id": "ACC-%d", "amount_gbp": 42.5}',
    '{"transaction_id": "TXN-%d", "account_id": "ACC-7"}',
    '{"transaction_id": "TXN-%d", "amount_gbp": "plenty"}',
    "{}",
    '{"transaction_id": null, "amount_gbp": -%d.25}',
)


def generate_payments(
    spark: SparkSession,
    num_rows: int,
    seed: int = 0,
    *,
    num_accounts: int = 90_000,
    num_devices: int = 9_000,
    start_time: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    interval_micros: int = 36 * SECOND,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``num_rows`` valid payments in the payments feed schema, spaced ``interval_micros`` apart."""

    def random_int(label: str, upper_bound: int, source_col: str = "id") -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{seed}/{label}"), source_col), F.lit(upper_bound)
        )

    def random_uniform(label: str) -> Column:
        return (random_int(label, 2**52) + 0.5) / 2**52

    def random_choice(label: str, values: Sequence[str]) -> Column:
        return _weighted_choice(random_uniform(label), dict.fromkeys(values, 1.0))

    def generate_iban(country: Column, source_col: str) -> Column:
        return F.format_string(
            "%s%02d%018d",
            country,
            random_int("check", 90, source_col) + 10,
            random_int("iban", 10**18, source_col),
        )

    is_high_risk = random_uniform("high risk") < HIGH_RISK_RATE
    samples_df = spark.range(0, num_rows, numPartitions=partitions).withColumns(
        {
            "account": random_int("account", num_accounts),
            "transaction_type": _weighted_choice(random_uniform("type"), TYPE_WEIGHTS),
            "merchant_category": _weighted_choice(
                random_uniform("category"), CATEGORY_WEIGHTS
            ),
            "country_code": F.when(
                is_high_risk, random_choice("country", HIGH_RISK_COUNTRIES)
            ).otherwise(_weighted_choice(random_uniform("country"), COUNTRY_WEIGHTS)),
            "is_roaming": ~is_high_risk & (random_uniform("roaming") < ROAMING_RATE),
            # Box-Muller transform: convert two uniform samples into one standard normal sample.
            "normal": F.sqrt(-2 * F.log(random_uniform("radius")))
            * F.cos(2 * math.pi * random_uniform("angle")),
            "at": to_micros(start_time) + F.col("id") * interval_micros,
        }
    )
    normal = F.col("normal")
    log_amounts = [
        F.when(F.expr(condition), mean + stddev * normal)
        for condition, (mean, stddev) in AMOUNT_DISTRIBUTION_PARAMS.items()
    ]
    ip_country = F.when(
        F.col("is_roaming"), random_choice("ip", list(COUNTRY_WEIGHTS))
    ).otherwise(F.col("country_code"))
    return samples_df.select(
        F.col("id").alias("receipt_id"),
        F.format_string(f"TXN-{seed}-%012X", "id").alias("transaction_id"),
        F.format_string("ACC-%010d", "account").alias("account_id"),
        generate_iban(F.lit("GB"), "account").alias("iban"),
        F.when(
            F.col("transaction_type") != "CARD",
            generate_iban(F.col("country_code"), "normal"),
        ).alias("counterparty_iban"),
        F.round(F.exp(F.coalesce(*log_amounts)), 2).alias("amount_gbp"),
        F.lit("GBP").alias("currency"),
        "transaction_type",
        "merchant_category",
        "country_code",
        F.timestamp_micros("at").alias("event_timestamp"),
        F.format_string("DEV-%08d", random_int("device", num_devices)).alias(
            "device_id"
        ),
        ip_country.alias("ip_country"),
        (F.col("country_code") != "GB").alias("is_international"),
        F.timestamp_micros(F.col("at") + random_int("delay", 5 * SECOND)).alias(
            "enqueued_time"
        ),
    )


def generate_malformed_bodies(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate ``num_rows`` message bodies that will be dead-lettered, cycling through the failure modes."""
    template = F.lit(list(MALFORMED_BODIES))[
        (F.col("id") % len(MALFORMED_BODIES)).cast("int")
    ]
    return spark.range(num_rows).select(F.printf(template, "id").alias("body"))


def _weighted_choice(uniform_sample: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform sample in [0, 1] to a value using cumulative weights. Weights need not sum to 1."""
    cumulative_weights = list(accumulate(weights.values()))
    scaled_sample = uniform_sample * cumulative_weights[-1]
    return F.coalesce(
        *(
            F.when(scaled_sample <= bound, value)
            for value, bound in zip(weights, cumulative_weights)
        )
    )

"""Fraud investigation plans that find suspicious payment sequences, accounts, devices and networks."""

from pyspark.sql import DataFrame, SparkSession

from riskweir.functions.salt import Salt
from riskweir.jobs.gold import export_case_files
from riskweir.operators import accounts, networks, patterns, sketches
from riskweir.plans.inputs import DEMO_SALT, create_temp_lake, create_temp_table, silver
from riskweir.sources.feeds import read_feed


def velocity_1h(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Compute the account's payment count and total over the trailing hour for each transaction."""
    return patterns.with_velocity(silver(spark, data_dir, salt), "transaction_id")


def country_hop(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Detect impossible travel: an account's consecutive payments in two countries within an hour."""
    return patterns.detect_impossible_travel(silver(spark, data_dir, salt))


def probe_then_large(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Detect high-value payments that follow small test payments from the same account within a day."""
    return patterns.detect_large_payments_after_probes(silver(spark, data_dir, salt))


def split_payments(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Structuring: several payments to one payee in a day, each just under the due-diligence threshold."""
    return patterns.detect_structuring(silver(spark, data_dir, salt), salt)


def mule_pass_through(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Detect high-value transfers whose recipient forwards at least 80% within a day."""
    return patterns.detect_pass_through_transfers(silver(spark, data_dir, salt), salt)


def new_payee_high_value(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Detect likely push-payment scams, where an account's first payment to a payee is high-value."""
    return patterns.detect_large_first_payments(silver(spark, data_dir, salt), salt)


def shared_counterparty(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Detect possible money mules: payees paid by several distinct accounts within 24 hours."""
    return patterns.detect_payee_fan_in(silver(spark, data_dir, salt), salt)


def shared_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices used by multiple accounts."""
    return accounts.find_shared_devices(silver(spark, data_dir))


def top_accounts(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT, count: int = 100
) -> DataFrame:
    """Return the top ``count`` accounts by risk-weighted payment value."""
    return accounts.rank_accounts_by_risk(silver(spark, data_dir, salt), count)


def account_risk_profile(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """A due-diligence profile of each account's usual behaviour and risk."""
    return accounts.build_account_profiles(silver(spark, data_dir, salt))


def sar_case_files(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Write the pending cases as JSON report entries, one per account and day, and return them."""
    table = create_temp_lake(spark).case_files
    export_case_files(
        silver(spark, data_dir, salt), read_feed(spark, data_dir, "sar_reviews"), table
    )
    return table.read()


def shared_device_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts per device from the raw feed."""
    return sketches.estimate_accounts_per_device(read_feed(spark, data_dir, "payments"))


def active_accounts_sketch(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Store daily account sketches per risk label, and use them to estimate daily and 30-day active accounts."""
    table = create_temp_table(spark, "account-sketches")
    table.append(sketches.build_daily_account_sketches(silver(spark, data_dir, salt)))
    return sketches.estimate_active_accounts(table.read())


def heavy_counterparties_approx(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Find payees that receive at least 0.5% of all transfers, using bounded memory."""
    return sketches.find_heavy_hitter_payees(
        read_feed(spark, data_dir, "payments"), salt
    )


def device_rings(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Find rings of accounts linked directly or transitively by shared devices."""
    return networks.find_shared_device_rings(silver(spark, data_dir, salt))


def round_trip_groups(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Find groups of bank accounts connected by cycles of high-value transfers."""
    return networks.find_circular_transfer_groups(silver(spark, data_dir, salt), salt)


def scam_money_trace(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Trace funds from confirmed push-payment scams forward in time through chains of onward transfers."""
    return networks.trace_scam_funds(
        silver(spark, data_dir, salt), read_feed(spark, data_dir, "fraud_reports"), salt
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Compute each bank account's exposure to confirmed fraud by propagating risk along outgoing transfers."""
    return networks.compute_fraud_exposure(
        silver(spark, data_dir, salt), read_feed(spark, data_dir, "fraud_reports"), salt
    )


def mule_communities(
    spark: SparkSession, data_dir: str, salt: Salt = DEMO_SALT
) -> DataFrame:
    """Detect each bank account's community and rank the communities by their share of confirmed fraud."""
    return networks.rank_communities(
        silver(spark, data_dir, salt), read_feed(spark, data_dir, "fraud_reports"), salt
    )

"""Network analysis of accounts linked by shared devices or transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.functions.calendar import DAY, floor_to
from riskweir.functions.salt import Salt
from riskweir.operators import graphs
from riskweir.operators.outcomes import filter_confirmed_reports, with_fraud_flag
from riskweir.operators.patterns import select_transfers
from riskweir.operators.running import (
    min_aggregate,
    with_range_aggregates,
    with_running_aggregates,
    total,
)
from riskweir.operators.scoring import is_high_value, is_sar
from riskweir.operators.skew import lookup_join
from riskweir.sources.scratch import Stage, materialize, read_stages

_EDGE_COLUMN_MAPPING = {"iban_hash": "src", "counterparty_iban_hash": "dst"}


def find_shared_device_rings(silver: DataFrame) -> DataFrame:
    """Find accounts linked directly or transitively by shared devices, with each ring's size and SAR count."""
    device_usage = materialize(
        silver.groupBy(F.col("account_id_hash").alias("node"), "device_id").agg(
            F.count_if(is_sar()).alias("sars")
        )
    )
    # Linking each user of a device to the user with the minimum hash connects them all with one edge per user.
    device_users = device_usage.filter("device_id != ''")
    shared_devices = (
        device_users.groupBy("device_id")
        .agg(F.min("node").alias("src"), F.count("*").alias("users"))
        .filter("users > 1")
    )
    rings = graphs.indexed_connected_components(
        lookup_join(device_users, shared_devices, "device_id").selectExpr(
            "src", "node AS dst"
        )
    )
    members = materialize(
        rings.join(
            device_usage.groupBy("node").agg(F.sum("sars").alias("sars")), "node"
        )
    )
    totals = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("sars").alias("ring_sar_count"),
    )
    return lookup_join(members, totals, "component").selectExpr(
        "node AS account_id_hash", "ring_id", "ring_size", "ring_sar_count"
    )


def find_circular_transfer_groups(silver: DataFrame, salt: Salt) -> DataFrame:
    """Find bank accounts strongly connected by high-value transfers, with each group's internal transfer totals."""
    edges = materialize(
        select_transfers(silver.filter(is_high_value()), salt)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("payments"), F.sum("amount_gbp").alias("amount"))
    )
    members = materialize(graphs.strongly_connected_components(edges))
    totals = (
        edges.join(members.toDF("src", "component"), "src")
        .join(members.toDF("dst", "component"), ["dst", "component"])
        .groupBy("component")
        .agg(
            F.min("src").alias("group_id"),
            F.count_distinct("src").alias("group_size"),
            F.sum("payments").alias("internal_count"),
            F.sum("amount").alias("internal_amount_gbp"),
        )
    )
    return lookup_join(members, totals, "component").selectExpr(
        "node AS iban_hash",
        "group_id",
        "group_size",
        "internal_count",
        "internal_amount_gbp",
    )


def compute_fraud_exposure(
    silver: DataFrame,
    fraud_reports: DataFrame,
    salt: Salt,
    steps: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score each bank account's exposure using amount-weighted personalised PageRank seeded at fraud payees."""
    edges = (
        with_fraud_flag(select_transfers(silver, salt), fraud_reports)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("src", "dst")
        .agg(
            F.sum("amount_gbp").alias("weight"), F.bool_or("is_fraud").alias("to_seed")
        )
    )
    return graphs.personalised_pagerank(edges, steps, damping).toDF(
        "iban_hash", "is_seed", "exposure"
    )


def trace_scam_funds(
    silver: DataFrame, fraud_reports: DataFrame, salt: Salt, max_gap_micros: int = DAY
) -> DataFrame:
    """Return confirmed push-payment scams and all downstream transfers, each with its minimum hop count.

    A transfer is downstream of another if its payer received that transfer earlier, by at most ``max_gap_micros``.
    The breadth-first search runs until no new transfers are reached.
    """
    detail_columns = [
        "iban_hash",
        "counterparty_iban_hash",
        "amount_gbp",
        "event_timestamp",
    ]
    # Sort by time so that each hop can skip data outside the time range reachable from its frontier.
    timestamped = select_transfers(silver, salt).select(
        "transaction_id", *detail_columns, F.unix_micros("event_timestamp").alias("at")
    )
    transfers = materialize(timestamped.sortWithinPartitions("at"))
    scams = transfers.join(
        filter_confirmed_reports(fraud_reports).filter("fraud_type = 'PUSH_PAYMENT'"),
        "transaction_id",
        "left_semi",
    )
    frontier = scams.withColumn("origin_transaction_id", F.col("transaction_id"))
    levels: list[Stage] = []
    while True:
        level = frontier.select(
            "transaction_id",
            F.lit(len(levels)).alias("hops"),
            "origin_transaction_id",
            *detail_columns
        )
        event_micros = F.unix_micros("event_timestamp")
        levels.append(Stage(level, first=F.min(event_micros), last=F.max(event_micros)))
        if not levels[-1].count:
            return read_stages(levels)
        transfers_in_range = transfers.filter(
            F.col("at").between(
                levels[-1].metrics["first"], levels[-1].metrics["last"] + max_gap_micros
            )
        )
        frontier = _expand_frontier(
            transfers_in_range, levels[-1].rows, read_stages(levels), max_gap_micros
        )


def _expand_frontier(
    transfers: DataFrame, frontier: DataFrame, visited: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Return unvisited transfers one hop downstream of ``frontier``, each with its minimum origin transaction ID."""
    time_bucket = floor_to(F.unix_micros("event_timestamp"), max_gap_micros)
    incoming_transfers = frontier.selectExpr(
        "counterparty_iban_hash AS iban_hash",
        "event_timestamp",
        "origin_transaction_id AS origin",
    )
    frontier_keys = incoming_transfers.select(
        "iban_hash",
        F.explode(F.array(time_bucket, time_bucket + max_gap_micros)).alias("period"),
    )
    bucket_matches = (
        transfers.withColumn("period", time_bucket)
        .join(frontier_keys, ["iban_hash", "period"], "left_semi")
        .drop("period", "at")
    )
    candidates = materialize(
        bucket_matches.join(visited, "transaction_id", "left_anti")
    )
    candidates_with_origin = with_range_aggregates(
        candidates,
        incoming_transfers,
        "iban_hash",
        (-max_gap_micros, -1),
        {"origin_transaction_id": min_aggregate("origin")},
    )
    return candidates_with_origin.filter("origin_transaction_id IS NOT NULL")


def rank_communities(
    silver: DataFrame, fraud_reports: DataFrame, salt: Salt
) -> DataFrame:
    """Return one row per bank account with its community in the transfer network and that community's metrics.

    ``fraud_share`` is the fraction of transfers sent or received by members that are confirmed fraud, and
    ``cohesion`` is the fraction that are internal to the community. Rank 1 has the highest fraud share; ties get
    the same rank.
    """
    edges = materialize(
        with_fraud_flag(select_transfers(silver, salt), fraud_reports)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"), F.count_if("is_fraud").alias("frauds"))
    )
    members = materialize(graphs.detect_communities(edges))
    transfer_metrics = (
        edges.join(members.toDF("src", "paying"), "src")
        .join(members.toDF("dst", "paid"), "dst")
        .selectExpr("*", "explode(array_distinct(array(paying, paid))) AS community")
        .groupBy("community")
        .agg(
            F.sum("weight").alias("transfer_count"),
            F.sum("frauds").alias("fraud_count"),
            F.expr("sum(IF(paying = paid, weight, 0)) / sum(weight) AS cohesion"),
            F.expr("sum(frauds) / sum(weight) AS fraud_share"),
        )
    )
    sizes = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    community_metrics = materialize(sizes.join(transfer_metrics, "community"))
    ranked = lookup_join(
        community_metrics, _rank_fraud_shares(community_metrics), "fraud_share"
    )
    return lookup_join(members, ranked, "community").selectExpr(
        "node AS iban_hash",
        "community_id",
        "community_rank",
        "community_size",
        "transfer_count",
        "fraud_count",
        "fraud_share",
        "cohesion",
    )


def _rank_fraud_shares(community_metrics: DataFrame) -> DataFrame:
    share_counts = (
        community_metrics.groupBy("fraud_share")
        .count()
        .withColumn("descending", -F.col("fraud_share"))
    )
    cumulative_counts = with_running_aggregates(
        share_counts, [], ["descending"], {"ahead": total("count")}, inclusive=False
    )
    return cumulative_counts.selectExpr(
        "fraud_share", "ifnull(ahead, 0) + 1 AS community_rank"
    )

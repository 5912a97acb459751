"""Tests for graph algorithms, using brute-force references and synthetic graphs with known structure."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from riskweir.operators import graphs
from riskweir.operators.networks import rank_communities
from tests.builders import (
    SALT,
    START,
    make_feed_df,
    make_df,
    make_payment,
    make_silver_df,
)
from tests.comparing import get_query_plan, rows_of


def name(number: int) -> str:
    return hashlib.sha256(str(number).encode()).hexdigest()[:12]


def make_edges_df(spark, edges):
    return make_df(
        spark, "src string, dst string", [(name(src), name(dst)) for src, dst in edges]
    )


def collect_components(memberships) -> set[frozenset]:
    nodes_by_component = defaultdict(set)
    for node, component in memberships:
        nodes_by_component[component].add(node)
    return {frozenset(nodes) for nodes in nodes_by_component.values() if len(nodes) > 1}


def to_named_components(*groups) -> set[frozenset]:
    return {frozenset(map(name, group)) for group in groups}


def test_connected_components_on_long_chain_and_star(spark):
    chain = [(n, n + 1) for n in range(199)]
    star = [(1000, n) for n in range(1001, 1100)]
    memberships = rows_of(
        graphs.connected_components(
            make_edges_df(spark, chain + star + star + [(5000, 5000)])
        )
    )
    assert collect_components(memberships) == to_named_components(
        range(200), range(1000, 1100)
    )
    assert {component for _, component in memberships} == set(
        map(min, collect_components(memberships))
    )


def test_one_way_edges_do_not_merge_strongly_connected_components(spark):
    cycles = [range(0, 12), range(20, 23), range(30, 32)]
    edges = [
        (node, cycle[(i + 1) % len(cycle)])
        for cycle in cycles
        for i, node in enumerate(cycle)
    ]
    edges += [(3, 50), (50, 20), (21, 30), (60, 0), (31, 61)]
    assert collect_components(
        rows_of(graphs.strongly_connected_components(make_edges_df(spark, edges)))
    ) == to_named_components(*cycles)


def test_pagerank_matches_reference_when_hub_edges_are_salted(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_LANE", 2)
    rng, seeds = random.Random(5), {0, 3, 29}
    weights = {
        (rng.choice([0, rng.randrange(20)]), dst): rng.uniform(1, 9)
        for dst in [*range(30)] * 2
    }
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    mass = Counter(dict.fromkeys(seeds, 1 / 3))
    for _ in range(3):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += 0.85 * mass[src] * weight / out_weights[src]
        mass = contributions + Counter(
            dict.fromkeys(seeds, (1 - contributions.total()) / 3)
        )
    rows = [
        (name(src), name(dst), weight, dst in seeds)
        for (src, dst), weight in weights.items()
    ]
    edges_df = make_df(
        spark, "src string, dst string, weight double, to_seed boolean", rows
    )
    result_df = graphs.personalised_pagerank(edges_df, steps=3, damping=0.85).select(
        "node", "mass"
    )
    assert dict(rows_of(result_df)) == pytest.approx(
        {name(node): mass[node] for node in range(30)}
    )


def test_detects_communities_despite_shared_biller_and_ranks_fraud_first(spark):
    groups = [[f"ZZ{group}-{member}" for member in range(7)] for group in range(6)]
    edges = [pair for group in groups for pair in combinations(group, 2)]
    edges += [(member, "ZZ-BILLER") for group in groups for member in group[:3]]
    edges += [("ZZ0-0", "ZZ0-0"), ("ZZ0-0", ""), (None, "ZZ0-0")]
    payments = [
        make_payment(i, iban=payer, counterparty_iban=payee)
        for i, (payer, payee) in enumerate(edges)
    ]
    confirmed_fields = {"reported_at": START, "outcome": "CONFIRMED"}
    reports = [
        confirmed_fields | {"report_id": n, "transaction_id": f"T{n}"} for n in (0, 1)
    ]
    ranked_rows = rank_communities(
        make_silver_df(spark, payments),
        make_feed_df(spark, "fraud_reports", reports),
        SALT,
    ).collect()
    assert len(ranked_rows) == 43
    members = [row for row in ranked_rows if row.iban_hash != SALT.digest("ZZ-BILLER")]
    expected = [frozenset(map(SALT.digest, group)) for group in groups]
    assert collect_components(
        (row.iban_hash, row.community_id) for row in members
    ) == set(expected)
    for row in members:
        assert (row.community_rank, row.fraud_count) == (
            (1, 2) if row.iban_hash in expected[0] else (2, 0)
        )


def test_communities_merge_until_modularity_stops_improving(spark):
    # Nodes form nested groups of 2, 4 and 8. A separate high-weight edge makes all three merges increase modularity.
    edges = [
        (n, n + step, 16 // step**2)
        for step in (1, 2, 4)
        for n in range(0, 32, 2 * step)
    ] + [(98, 99, 4000)]
    edges_df = make_df(
        spark,
        "src string, dst string, weight long",
        [(name(src), name(dst), weight) for src, dst, weight in edges],
    )
    assert collect_components(
        rows_of(graphs.detect_communities(edges_df))
    ) == to_named_components(*(range(n, n + 8) for n in range(0, 32, 8)), (98, 99))


def test_community_detection_avoids_broadcast_joins(spark, monkeypatch):
    original_stage, plans = graphs.Stage, []

    def stage_spy(df, **metrics):
        plans.append(get_query_plan(df))
        return original_stage(df, **metrics)

    monkeypatch.setattr(graphs, "Stage", stage_spy)
    edges_df = make_df(
        spark,
        "src string, dst string, weight long",
        [(name(n), name(n + 1), 1) for n in (0, 2)],
    )
    communities_df = graphs.detect_communities(edges_df)
    assert collect_components(rows_of(communities_df)) == to_named_components(
        (0, 1), (2, 3)
    )
    assert plans and not [
        plan
        for plan in (*plans, get_query_plan(communities_df))
        if "BroadcastExchange" in plan
    ]

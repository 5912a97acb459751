"""Graph algorithms implemented as iterative joins over an edge list (``src``, ``dst``).

Iterations are staged on shared storage to truncate lineage and tolerate executor loss. High-degree nodes only
pass through aggregations with a map-side phase and joins whose skewed partitions Spark can split. Node names are
expected to be hashes, so their order is independent of the graph structure, which keeps the iteration count low.
Algorithms that scan the same edges many times first map names to numeric IDs, which are much cheaper to shuffle
and aggregate.
"""

import math
from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweir.operators.skew import lookup_join
from riskweir.sources.scratch import Stage, materialize

_EDGES_PER_LANE = 100_000
_STEPS_PER_STAGE = 7
_POOL_NODE_ID = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to another, with its ``component``: the minimum node connected to it.

    Contracts each node into its minimum neighbour until no edges remain, then resolves the mappings in reverse.
    """
    contractions = []
    graph = Stage(_to_undirected(edges))
    while graph.count:
        contraction = materialize(
            graph.rows.selectExpr("explode(array(src, dst)) AS node", "src")
            .groupBy("node")
            .agg(F.min("src").alias("component"))
        )
        contractions.append(contraction)
        with graph:
            graph = Stage(_to_undirected(_relabel_edges(graph.rows, contraction)))
    components = (
        contractions.pop() if contractions else graph.rows.toDF("node", "component")
    )
    for contraction in reversed(contractions):
        components = lookup_join(
            contraction, components.toDF("component", "root"), "component", "left"
        ).selectExpr("node", "coalesce(root, component) AS component")
    return components


def indexed_connected_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on numeric IDs, for nodes with long names. ``component`` is a numeric ID."""
    with Stage(_to_undirected(edges)) as graph:
        node_ids = _assign_node_ids(graph.rows)
        components = connected_components(_relabel_edges(graph.rows, node_ids))
    return components.join(node_ids, "node").selectExpr("name AS node", "component")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, a numeric ID shared by mutually reachable nodes.

    Includes every node on a cycle; other nodes are either omitted or form singleton components. A node is assigned
    a component when its minimum ancestor equals its minimum descendant. Nodes that differ in either label cannot
    share a component, so the edges between them are removed and the search repeats on the remaining graph.
    """
    trimmed_edges = _trim_sources_and_sinks(edges.select("src", "dst")).rows
    node_ids = _assign_node_ids(trimmed_edges)
    assignments = [node_ids.selectExpr("node", "node AS component").limit(0)]
    graph = Stage(_relabel_edges(trimmed_edges, node_ids))
    while graph.count:
        labels = materialize(_propagate_min_labels(graph.rows))
        assignments.append(
            labels.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS component"
            )
        )
        unassigned = labels.filter("ancestor != descendant")
        graph = _trim_sources_and_sinks(
            graph.rows.join(unassigned.withColumnRenamed("node", "src"), "src")
            .join(
                unassigned.withColumnRenamed("node", "dst"),
                ["dst", "ancestor", "descendant"],
            )
            .select("src", "dst")
        )
    return (
        reduce(DataFrame.union, assignments)
        .join(node_ids, "node")
        .selectExpr("name AS node", "component")
    )


def personalised_pagerank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Run ``steps`` iterations of personalised PageRank and return ``node``, ``is_seed`` and ``mass``.

    Expects distinct edges with ``weight`` and ``to_seed``. Seeds are the destinations of edges marked ``to_seed``
    and start with equal shares of a total mass of 1. In each iteration a node distributes the fraction ``damping``
    of its mass along its outgoing edges. The remainder, or all of a dangling node's mass, teleports to the seeds.
    """
    edges = materialize(edges)
    nodes = Stage(
        edges.selectExpr(
            "stack(2, src, weight, false, dst, NULL, to_seed) AS (name, sent, seed)"
        )
        .groupBy("name")
        .agg(
            F.bool_or("seed").alias("is_seed"),
            F.sum("sent").alias("sent"),
            F.ceil(F.count("sent") / _EDGES_PER_LANE).alias("lanes"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        seeds=F.count_if("is_seed"),
    )
    seed_count = nodes.metrics["seeds"]
    if not seed_count:
        return nodes.rows.selectExpr("name AS node", "is_seed", "0D AS mass")
    pool_salt_buckets = math.ceil(seed_count / _EDGES_PER_LANE)
    transitions = materialize(
        _build_transition_weights(
            edges, nodes.rows, damping, seed_count, pool_salt_buckets
        )
    )
    single_row = edges.sparkSession.range(0, 1, numPartitions=1)
    mass = single_row.selectExpr(
        f"{_POOL_NODE_ID}L AS dst", f"{pool_salt_buckets}L AS lanes", "1D AS mass"
    )
    # An extra initial iteration distributes the mass from the pool node to the seeds.
    for step in range(1, steps + 2):
        salted_mass = mass.filter("lanes > 0").selectExpr(
            "dst AS src", "explode(sequence(0, lanes - 1)) AS lane", "mass"
        )
        mass = (
            transitions.join(salted_mass, ["src", "lane"])
            .groupBy("dst", "lanes")
            .agg(F.expr("sum(mass * share) AS mass"))
        )
        if step % _STEPS_PER_STAGE == 0:
            mass = materialize(mass)
    final_mass = mass.selectExpr("dst AS node", "mass")
    return nodes.rows.join(final_mass, "node", "left").selectExpr(
        "name AS node", "is_seed", "ifnull(mass, 0) AS mass"
    )


def detect_communities(edges: DataFrame, min_gain: float = 1e-4) -> DataFrame:
    """Return each ``node`` with its Louvain ``community``. Edges need a ``weight`` and are treated as undirected.

    Nodes move to the neighbouring community with the highest modularity gain, which prevents a hub from merging all
    its neighbours into one community. Each level treats the previous level's communities as nodes. Moves and levels
    continue until the modularity gain is at most ``min_gain``.
    """
    node_ids = _assign_node_ids(edges)
    indexed_edges = _relabel_edges(edges, node_ids.hint("merge"))
    symmetric_edges = indexed_edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    arcs = Stage(_sum_arc_weights(symmetric_edges), sum=F.sum("weight"))
    total_weight = arcs.metrics["sum"] or 1
    membership = node_ids.selectExpr("name AS node", "node AS community")
    while (
        assignments := _run_louvain_level(arcs.rows, total_weight, min_gain)
    ) is not None:
        assignments = assignments.hint("merge")
        membership = lookup_join(
            membership.toDF("node", "part"),
            assignments.toDF("part", "community"),
            "part",
        ).drop("part")
        with arcs:
            arcs = Stage(_sum_arc_weights(_relabel_edges(arcs.rows, assignments)))
    return membership


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Assign a numeric ``node`` ID to each ``name``, in an order that is independent of the partitioning.

    The most connected nodes get the lowest IDs, so minimum labels propagate from the centre of the graph.
    """
    degrees = (
        edges.selectExpr("stack(2, src, true, dst, false) AS (name, is_source)")
        .groupBy("name")
        .agg(F.expr("double(count_if(is_source)) * count_if(NOT is_source) AS paths"))
    )
    ordered = degrees.orderBy(F.desc("paths"), "name")
    return materialize(
        ordered.select("name", F.monotonically_increasing_id().alias("node"))
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge using a two-column (node, label) lookup table."""
    for endpoint in ("src", "dst"):
        edges = (
            lookup_join(edges, labels.toDF(endpoint, "label"), endpoint)
            .withColumn(endpoint, F.col("label"))
            .drop("label")
        )
    return edges


def _trim_sources_and_sinks(edges: DataFrame) -> Stage:
    """Repeatedly remove edges that start at a source or end at a sink, until a pass removes under 25% of the edges."""
    graph = Stage(edges)
    while graph.count:
        internal_nodes = (
            graph.rows.selectExpr(
                "stack(2, src, true, dst, false) AS (node, is_source)"
            )
            .groupBy("node")
            .agg(F.expr("min(is_source) != max(is_source) AS both_ways"))
            .filter("both_ways")
            .select("node")
        )
        trimmed_edges = lookup_join(
            lookup_join(graph.rows, internal_nodes.toDF("src"), "src"),
            internal_nodes.toDF("dst"),
            "dst",
        )
        previous_graph = graph
        graph = Stage(trimmed_edges.select("src", "dst"))
        previous_graph.discard()
        if graph.count > 0.75 * previous_graph.count:
            break
    return graph


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return each node's minimum ``ancestor`` and minimum ``descendant``, including the node itself.

    Uses pointer jumping to converge faster: a node receives labels from its neighbours and from the node that its
    current label points to.
    """
    arcs = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, giver, node)"
    )
    labels = Stage(
        arcs.selectExpr("forward", "explode(array(giver, node)) AS node", "giver")
        .groupBy("forward", "node")
        .agg(F.min("giver").alias("label"))
    )
    while True:
        arcs_with_shortcuts = arcs.union(
            labels.rows.filter("label != node").selectExpr(
                "forward", "label AS giver", "node"
            )
        )
        candidate_labels = arcs_with_shortcuts.join(
            labels.rows.selectExpr("forward", "node AS giver", "label"),
            ["forward", "giver"],
        )
        updated_labels = (
            candidate_labels.selectExpr("forward", "node", "label", "NULL AS old")
            .union(labels.rows.selectExpr("forward", "node", "label", "label AS old"))
            .groupBy("forward", "node")
            .agg(
                F.min("label").alias("label"),
                F.expr("min(label) < min(old) AS changed"),
            )
        )
        previous_labels = labels
        labels = Stage(updated_labels, changed=F.count_if("changed"))
        previous_labels.discard()
        if not labels.metrics["changed"]:
            return labels.rows.groupBy("node").agg(
                F.expr("min(label) FILTER (WHERE forward) AS ancestor"),
                F.expr("min(label) FILTER (WHERE NOT forward) AS descendant"),
            )


def _build_transition_weights(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float,
    seed_count: int,
    pool_salt_buckets: int,
) -> DataFrame:
    """Return the ``share`` of its mass that each node transfers to another in one iteration.

    A virtual pool node collects the destinations' teleport mass in advance and distributes it to the seeds in the
    next iteration. Each iteration is then one join and one sum, with no global aggregation. Edges of high-degree
    nodes are salted: ``lane`` is the salt bucket and ``lanes`` is the destination node's bucket count.
    """
    from_nodes = edges.join(
        nodes.selectExpr("name AS src", "node", "sent", "lanes"), "src"
    ).selectExpr(
        "node AS src",
        "pmod(xxhash64(dst), lanes) AS lane",
        "dst AS name",
        f"{damping}D * (weight / sent) AS share",
    )
    from_pool = nodes.filter("is_seed").selectExpr(
        f"{_POOL_NODE_ID}L AS src",
        f"pmod(xxhash64(name), {pool_salt_buckets}) AS lane",
        "name",
        f"1D / {seed_count} AS share",
    )
    to_nodes = (
        from_nodes.union(from_pool)
        .join(nodes.selectExpr("name", "node AS dst", "lanes"), "name")
        .drop("name")
    )
    to_pool = (
        to_nodes.groupBy("src", "lane")
        .agg(F.expr(f"sum(share * IF(lanes > 0, 1 - {damping}D, 1)) AS share"))
        .selectExpr("*", f"{_POOL_NODE_ID}L AS dst", f"{pool_salt_buckets}L AS lanes")
    )
    return to_nodes.unionByName(to_pool)


def _sum_arc_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _run_louvain_level(
    arcs: DataFrame, total_weight: float, min_gain: float
) -> DataFrame | None:
    """Run one Louvain level over symmetric arcs. Return the assignments, or None if modularity does not improve."""
    degrees = arcs.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    initial_state = state = best_state = Stage(
        degrees.withColumn("community", F.col("node"))
    )
    best_modularity = -math.inf
    sweeps_without_gain = 0
    # All nodes move at once. Alternating between lower and higher IDs per sweep stops two from swapping forever.
    for choose_community in cycle((F.least, F.greatest)):
        moves = _find_best_moves(arcs, state.rows, total_weight).withColumn(
            "community", choose_community("community", "choice")
        )
        next_state = Stage(
            moves.drop("choice"), modularity=F.expr("ifnull(sum(present), 0)")
        )
        modularity = next_state.metrics["modularity"] / total_weight
        sweeps_without_gain = sweeps_without_gain + 1
        if modularity > best_modularity + min_gain:
            state, best_state, best_modularity, sweeps_without_gain = (
                best_state,
                state,
                modularity,
                0,
            )
        if state is not best_state:
            state.discard()
        state = next_state
        if sweeps_without_gain == 2:
            state.discard()
            return (
                None
                if best_state is initial_state
                else best_state.rows.select("node", "community")
            )


def _find_best_moves(
    arcs: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's best community (``choice``) and its current modularity contribution (``present``)."""
    # Use sort-merge joins: broadcast joins would collect all nodes on the driver three times per sweep.
    community_weights = (
        arcs.filter("src != dst")
        .join(
            nodes.selectExpr("node AS dst", "community AS choice").hint("merge"), "dst"
        )
        .selectExpr("src AS node", "choice", "weight")
        .union(nodes.selectExpr("node", "community AS choice", "0 AS weight"))
        .groupBy("node", "choice")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy(F.col("community").alias("choice")).agg(
        F.sum("degree").alias("volume")
    )
    gain_sql = f"weight - degree / {total_weight} * (volume - IF(choice = community, degree, 0))"
    return (
        lookup_join(community_weights, volumes.hint("merge"), "choice")
        .join(nodes.hint("merge"), "node")
        .groupBy("node", "degree", "community")
        .agg(
            F.expr(
                f"max_by(choice, ({gain_sql}, choice = community, choice)) AS choice"
            ),
            F.expr(f"max({gain_sql}) FILTER (WHERE choice = community) AS present"),
        )
    )

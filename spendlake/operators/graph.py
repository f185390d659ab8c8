"""Iterative graph algorithms implemented with joins and aggregations.

No step collects a node's adjacency list, so high-degree nodes cost no more than their share of the edges. Iterations
are materialized to shared storage, which truncates lineage and limits recomputation after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup
from spendlake.runtime import materialize, materialize_with_metric

MAX_BROADCAST_NODES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until no edge changes. Long chains converge in a logarithmic number of iterations.
    Self-loops are ignored, so nodes with no other edges are omitted.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links, n_changed = materialize_with_metric(links, "links", F.count("*"))
    while n_changed:
        links, n_changed = materialize_with_metric(
            _small_star(_large_star(links)), "links", F.count_if("moved")
        )
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = leaves.select(F.col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, ["low"]).select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    is_changed = F.col("low") != F.col("smallest")
    return (
        lookup(edges, min_neighbours, ["high"])
        .select(
            F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("smallest").alias("low"),
            (F.col("moved") | is_changed).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def k_core(nodes: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Return each ``node`` and its ``degree`` in the largest subgraph where every degree is at least ``k``.

    Each node represents a clique of ``size`` equivalent vertices, all adjacent to every vertex of the nodes it is
    connected to by ``edges`` ``(a, b)``. Edges are materialized once; each pruning iteration only updates degrees.
    """
    directed_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    directed_edges = materialize(lookup(directed_edges, nodes, ["node"]), "arcs")

    def update_degrees(
        degrees: DataFrame, changed_edges: DataFrame, sign: int
    ) -> DataFrame:
        deltas = (
            changed_edges.groupBy("neighbour")
            .agg(sign * F.sum("size"))
            .toDF("node", "change")
        )
        degree = F.col("degree") + F.coalesce("change", F.lit(0))
        return degrees.join(deltas, "node", "left").select(
            "node", degree.alias("degree")
        )

    is_below_k = F.col("degree") < k
    degrees = update_degrees(
        nodes.select("node", (F.col("size") - 1).alias("degree")), directed_edges, 1
    )
    while True:
        degrees, n_pruned = materialize_with_metric(
            degrees, "degrees", F.count_if(is_below_k)
        )
        if not n_pruned:
            return degrees
        pruned = degrees.filter(is_below_k).select("node")
        removed_edges = directed_edges.join(
            F.broadcast(pruned) if n_pruned <= MAX_BROADCAST_NODES else pruned,
            "node",
            "left_semi",
        )
        degrees = update_degrees(degrees.filter(~is_below_k), removed_edges, -1)


def page_rank(
    nodes: DataFrame,
    senders: DataFrame,
    receivers: DataFrame,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, where every sender of a hub links to all its receivers.

    ``senders`` and ``receivers`` contain distinct ``(node, hub)`` rows. Scores propagate from node to hub to node, so
    each iteration is linear in those rows and the full edge list is never built. The remaining rank (teleportation
    and dangling nodes) is distributed uniformly and tracked as a scalar. Iterations use shuffle joins only, since
    a broadcast would collect all scores on the driver every time.
    """
    fanouts = receivers.groupBy("hub").agg(F.count("*").alias("fanout"))
    active_senders = lookup(senders, fanouts, ["hub"], "inner")
    out_edges = materialize(
        lookup(
            active_senders,
            active_senders.groupBy("node").agg(F.sum("fanout").alias("weight")),
            ["node"],
        ),
        "outlets",
    )
    nodes, n_nodes = materialize_with_metric(
        nodes, "nodes", F.greatest(F.count("*"), F.lit(1))
    )

    inflows = nodes.limit(0).withColumn("inflow", F.lit(0.0))
    base_score = 1 / n_nodes
    damped_inflow = damping * F.coalesce("inflow", F.lit(0.0))
    for _ in range(iterations):
        flow = F.sum((damped_inflow + base_score) / F.col("weight")).alias("flow")
        flows = (
            lookup(out_edges, inflows.hint("merge"), ["node"])
            .groupBy("hub", "fanout")
            .agg(flow)
        )
        flows, total_flow = materialize_with_metric(
            flows, "flows", F.sum(F.col("flow") * F.col("fanout"))
        )
        contributions = lookup(receivers, flows.hint("merge"), ["hub"], "inner")
        inflows = contributions.groupBy("node").agg(F.sum("flow").alias("inflow"))
        base_score = (1 - damping * (total_flow or 0)) / n_nodes
    return nodes.join(inflows, "node", "left").select(
        "node", (damped_inflow + base_score).alias("score")
    )

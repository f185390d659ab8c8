"""Find connected components under an expensive similarity test, without enumerating all similar pairs.

A cheap, lossless blocking step has already grouped the members into neighbourhoods that no edge can cross. Each
neighbourhood is searched by one task, which returns a spanning forest. A neighbourhood too large for one task is
split into tiles. Adjacent tiles in a ring are compared first, which merges a large cluster of near-duplicates in
linear time. After that, only tile pairs that could still add an edge are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.frames import Columns, map_batches, repartition_for_compute
from spendlake.operators.graph import connected_components
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_running_sum
from spendlake.runtime import materialize, materialize_with_metric

EDGES_PER_TASK = 1 << 20
TILE_MEMBERS = 1024
MAX_RING_TILES = 3

Linker = Callable[[pa.Table, np.ndarray], None]
"""Takes a table of members and their component labels, and calls ``union_pairs`` to merge the members that match.

Members with the same non-zero ``party`` (side of a tile pair) are compared elsewhere, so those pairs can be skipped.
"""


def union_pairs(
    labels: np.ndarray, left: np.ndarray | int, right: np.ndarray | int
) -> None:
    """Merge the components of each pair in place (union-find). Each label is the smallest element of its component."""
    while np.count_nonzero(
        (left_roots := labels[left]) != (right_roots := labels[right])
    ):
        np.minimum.at(
            labels,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while np.count_nonzero((roots := labels[labels]) != labels):
            labels[:] = roots


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node of its ``component``.

    Each task first contracts a bounded partition of the edges to star graphs, which avoids most distributed iterations.
    """
    edges, n_edges = materialize_with_metric(
        edges.filter(F.col("a") != F.col("b")), "edges", F.count("*")
    )
    n_tasks = max(math.ceil(n_edges / edges_per_task), 1)

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if pairs := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            nodes, endpoints = np.unique(
                np.concatenate(pairs, axis=1), return_inverse=True
            )
            labels = np.arange(len(nodes))
            union_pairs(labels, *endpoints.reshape(2, -1))
            yield nodes, nodes[labels]

    stars = map_batches(
        edges.repartition(n_tasks), contract_edges, "node long, component long"
    )
    return (
        materialize(stars, "components")
        if n_tasks == 1
        else connected_components(stars.toDF("a", "b"))
    )


def assign_neighbourhoods(nodes: DataFrame, pool_size: int) -> DataFrame:
    """Assign each ``node`` a ``neighbourhood``. Most components are just pairs, so small ones are bucketed together."""
    sizes, n_nodes = materialize_with_metric(
        nodes.groupBy("component").count(), "sizes", F.sum("count")
    )
    bucket = F.pmod("component", F.lit((n_nodes or 0) // pool_size + 1))
    neighbourhood = F.when(F.col("count") < pool_size, bucket).otherwise(
        F.col("component")
    )
    return materialize(
        lookup(nodes, sizes, ["component"]).select(
            "node", neighbourhood.alias("neighbourhood")
        ),
        "near",
    )


def link_neighbourhoods(
    members: DataFrame, linker: Linker, tile_size: int, min_size_percent: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge.

    ``members`` must have a unique ``node``, its ``neighbourhood``, its ``size`` and any columns the linker needs.
    The sizes in a tile sum to about ``tile_size``. Two members can match only if the smaller one's size
    is at least ``min_size_percent`` percent of the larger one's.
    """
    members = materialize(members, "members")
    weight = F.greatest("size", F.lit(math.ceil(tile_size / TILE_MEMBERS)))
    tile_counts = members.groupBy("neighbourhood").agg(
        F.ceil(F.sum(weight) / tile_size).alias("n_tiles")
    )
    tile_counts, max_tiles = materialize_with_metric(
        tile_counts, "tilings", F.max("n_tiles")
    )
    members = lookup(members, tile_counts, ["neighbourhood"])

    tile = F.pmod(F.xxhash64("node"), F.col("n_tiles"))
    ring_pairs = F.posexplode(
        F.array_distinct(F.array(tile, (tile + 1) % F.col("n_tiles")))
    )
    ring_members = members.select(
        "*", F.col("node").alias("component"), ring_pairs.alias("party", "meeting")
    )
    ring_components = components(_find_new_edges(ring_members, linker))
    if (max_tiles or 0) <= MAX_RING_TILES:
        return ring_components

    oversized = lookup(
        members.filter(F.col("n_tiles") > MAX_RING_TILES), ring_components, ["node"]
    )
    oversized = oversized.withColumn("component", F.coalesce("component", "node"))
    tiled = _assign_tiles(
        oversized.select("node", "neighbourhood", "component", "size"),
        weight,
        tile_size,
    )
    comparisons = (
        tiled.select("node", "tile")
        .join(_build_tile_pairs(tiled, min_size_percent), "tile")
        .drop("tile")
    )
    return components(
        _find_new_edges(oversized.join(comparisons, "node"), linker).union(
            ring_components
        )
    )


def _find_new_edges(members: DataFrame, linker: Linker) -> DataFrame:
    """Run the linker on each tile pair (``meeting``), starting from the known components, and return new edges."""

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        _, roots, component_idx = np.unique(
            table["component"].to_numpy(), return_index=True, return_inverse=True
        )
        labels = roots[component_idx]
        nodes = table["node"].to_numpy()
        linker(table, labels)
        merged_roots = roots[labels[roots] != roots]
        return pa.table({"a": nodes[merged_roots], "b": nodes[labels[merged_roots]]})

    keys = ["neighbourhood", "meeting"]
    return (
        repartition_for_compute(members, *keys)
        .groupBy(*keys)
        .applyInArrow(build_spanning_forest, "a long, b long")
    )


def _assign_tiles(members: DataFrame, weight: Column, tile_size: int) -> DataFrame:
    """Assign tiles in size order, partitioned by ``camp``: the component id for large components, otherwise null."""
    large = (
        members.groupBy("component")
        .agg(F.sum(weight).alias("weight"))
        .filter(2 * F.col("weight") > tile_size)
    )
    keyed_members = lookup(
        members,
        large.select("component", F.col("component").alias("camp")),
        ["component"],
    )
    with_offsets = with_running_sum(
        keyed_members, ["neighbourhood", "camp"], ["size", "node"], weight, "load"
    )
    tile_index = F.floor((F.col("load") - weight) / tile_size).alias("number")
    return with_offsets.select(
        "node", "size", F.struct("neighbourhood", "camp", tile_index).alias("tile")
    )


def _build_tile_pairs(tiled: DataFrame, min_size_percent: int) -> DataFrame:
    """Map each ``tile`` to its pair ids (``meeting``), pruning pairs within one component or too different in size."""
    tiles = tiled.groupBy("tile").agg(
        F.min("size").alias("least"), F.max("size").alias("most")
    )
    tiles = materialize(tiles.select("*", "tile.neighbourhood", "tile.camp"), "tiles")
    other_tiles = tiles.withColumnsRenamed(
        {name: f"other_{name}" for name in ("tile", "camp", "least", "most")}
    )
    candidates = tiles.join(
        other_tiles.select("neighbourhood", "other_camp").distinct(), "neighbourhood"
    ).filter(F.coalesce(F.col("camp") != F.col("other_camp"), F.lit(True)))
    pairs = lookup(
        candidates, other_tiles, ["neighbourhood", "other_camp"], "inner"
    ).filter(
        (F.col("tile") <= F.col("other_tile"))
        & (
            100 * F.least("most", "other_most")
            >= min_size_percent * F.greatest("least", "other_least")
        )
    )
    pair_tiles = F.array_distinct(F.array("tile", "other_tile"))
    keyed_pairs = pairs.select(
        pair_tiles.alias("both"), F.xxhash64(F.to_json(pair_tiles)).alias("meeting")
    )
    exploded = keyed_pairs.select("*", F.posexplode("both").alias("side", "tile"))
    return exploded.select(
        "tile", "meeting", (F.col("side") + F.size("both") - 1).alias("party")
    )

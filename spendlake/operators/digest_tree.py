"""Diff two nearly identical DataFrames as multisets, without shuffling the matching rows.

A row's hash defines its path in a hash tree. A node's digest consists of its row count and hash sums, added for one
side and subtracted for the other, so it is zero where both sides match and supports map-side aggregation. The search
descends only into nodes with a nonzero digest, and only the rows under those nodes are shuffled.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import row_hash
from spendlake.operators.sets import differences, union_by_name
from spendlake.runtime import materialize_with_metric

TOP_BITS = 12
STEP_BITS = 6
MAX_NODES = 1 << 21
# Scan another level only while differing nodes average more than this many rows and exceed this fraction of all rows.
LEAF_ROWS = 256
WORTHWHILE_SHARE = 0.002


def differences_by_digests(
    source: DataFrame, target: DataFrame, **options: int
) -> DataFrame:
    """Return the same result as ``differences``, trading extra scans for far less shuffle on near-identical inputs."""
    return differences(*prune_matching_rows(source, target, **options))


def prune_matching_rows(
    source: DataFrame,
    target: DataFrame,
    top_bits: int = TOP_BITS,
    max_nodes: int = MAX_NODES,
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with the source's columns, dropping rows under nodes whose digests match.

    The first level has ``2 ** top_bits`` nodes. Each level scans both inputs once, then materializes and broadcasts
    the differing nodes. Pruning stops before a level with more than ``max_nodes`` of them, so inputs that differ
    throughout are compared in full. The probability of a digest collision is about 2 ** -64.
    """
    columns = source.columns
    # Hashes depend on the data type, so cast both inputs to the common types they would be compared in.
    common_schema = source.union(target.select(*columns)).schema
    candidates = inputs = source.to(common_schema), target.to(common_schema)
    path_hash = row_hash(*columns)
    checksum = row_hash(F.lit("check"), *columns)
    n_rows = None
    for bits in range(top_bits, 64, STEP_BITS):
        node = F.shiftrightunsigned(path_hash, 64 - bits)
        level = _compare_node_digests(candidates, node, checksum)
        differing_rows = F.sum(F.when(F.col("differs"), F.col("n_rows")))
        metrics = F.array(F.count_if("differs"), differing_rows, F.sum("n_rows"))
        level, (n_nodes, n_candidates, n_examined) = materialize_with_metric(
            level, "digests", metrics
        )
        if n_nodes > max_nodes:
            break
        if not n_nodes:
            return inputs[0].limit(0), inputs[1].limit(0)
        differing_nodes = F.broadcast(level.filter("differs").select("_node"))
        candidates = tuple(
            df.join(differing_nodes, node == F.col("_node"), "left_semi")
            for df in inputs
        )
        n_rows = n_rows or n_examined
        # Duplicate rows have the same hash path, so deeper levels cannot prune them further.
        is_stalled = (
            bits > top_bits
            and 2 * n_candidates > n_examined
            and 2 * n_nodes < 1 << bits
        )
        if is_stalled or n_candidates <= max(
            LEAF_ROWS * n_nodes, WORTHWHILE_SHARE * n_rows
        ):
            break
    return candidates


def _compare_node_digests(
    inputs: tuple[DataFrame, DataFrame], node: Column, checksum: Column
) -> DataFrame:
    """Return each ``_node`` with its combined ``n_rows`` and a ``differs`` flag. Sum overflow counts as a mismatch."""
    signed = union_by_name(
        df.select(
            node.alias("_node"), checksum.alias("check"), F.lit(sign).alias("sign")
        )
        for df, sign in zip(inputs, (1, -1))
    )
    digest_parts = (
        F.lit(1),
        F.shiftright("check", 32),
        F.col("check").bitwiseAND(0xFFFFFFFF),
    )
    digests_match = reduce(
        operator.and_,
        [F.try_sum(F.col("sign") * part).eqNullSafe(0) for part in digest_parts],
    )
    return signed.groupBy("_node").agg(
        F.count("*").alias("n_rows"), (~digests_match).alias("differs")
    )

"""Co-bidding network analysis. All functions expect current bids; large tenders are never capped or sampled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.layouts import BID_LOST, BID_WON
from spendlake.model import TENDER
from spendlake.operators.graph import connected_components, k_core, page_rank
from spendlake.operators.joins import lookup, tiled_join
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize

LARGE_TENDER_LOSERS = 100


def cobidding_pairs(bids: DataFrame) -> DataFrame:
    """Return supplier pairs sharing at least two tenders, with their wins in those tenders and Jaccard ``overlap``."""
    prepared = _prepare_bids(bids)
    pairs = _find_repeated_pairs(prepared)
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            prepared.groupBy("doc").count().toDF(f"doc_{side}", f"n_{side}"),
            [f"doc_{side}"],
        )
    overlap = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select(
        "doc_a", "doc_b", "n_shared", "wins_a", "wins_b", overlap.alias("overlap")
    )


def bidding_rings(bids: DataFrame, min_partners: int = 3) -> DataFrame:
    """Find connected components in which every supplier repeatedly co-bids with at least ``min_partners`` others.

    Suppliers with identical tender sets are collapsed into a single node before pairing.
    """
    prepared = _prepare_bids(bids)
    digests = (
        prepared.groupBy("doc")
        .agg(_set_digest("tender"), F.count("*").alias("count"))
        .filter(F.col("count") >= 2)
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc").alias("node"), F.count("*").alias("size")
    )
    supplier_nodes = materialize(
        lookup(digests, groups, ["digest"]).select("doc", "node", "size"), "twins"
    )
    nodes = supplier_nodes.filter(F.col("doc") == F.col("node")).drop("doc")

    prepared = materialize(
        lookup(
            prepared, nodes.select(F.col("node").alias("doc")), ["doc"], "left_semi"
        ),
        "bids",
    )
    edges = materialize(
        _find_repeated_pairs(prepared).select("doc_a", "doc_b").toDF("a", "b"),
        "partnerships",
    )
    core = k_core(nodes, edges, min_partners)
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, core.select(F.col("node").alias(endpoint)), [endpoint], "left_semi"
        )
    rings = core.join(connected_components(edges), "node", "left")
    members = lookup(supplier_nodes, rings, ["node"], "inner").select(
        "doc", "degree", F.coalesce("component", "node")
    )
    members = members.toDF("doc_fornecedor", "n_partners", "ring_id")
    return lookup(
        members,
        members.groupBy("ring_id").agg(F.count("*").alias("ring_size")),
        ["ring_id"],
    )


def bidder_strength(
    bids: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over each tender's loser-to-winner edges, and count the distinct bidders each supplier beat."""
    prepared = _prepare_bids(bids).withColumnsRenamed({"doc": "node", "tender": "hub"})
    losers, winners = (
        prepared.filter(outcome).select("node", "hub") for outcome in ("lost", "won")
    )
    scores = page_rank(
        prepared.select("node").distinct(), losers, winners, iterations, damping
    )
    ranked = scores.join(
        _count_distinct_losers(winners, losers), "node", "left"
    ).fillna(0, ["n_beaten"])
    return ranked.withColumnRenamed("node", "doc_fornecedor")


def _prepare_bids(bids: DataFrame) -> DataFrame:
    """Project bids to ``(tender, doc, won, lost)`` and materialize the result."""
    outcomes = [
        F.col("situacao_proposta").eqNullSafe(outcome)
        for outcome in (BID_WON, BID_LOST)
    ]
    projected = bids.select(
        F.to_json(F.array(*TENDER.key)), "doc_fornecedor", *outcomes
    )
    return materialize(projected.toDF("tender", "doc", "won", "lost"), "bids")


def _set_digest(column: Column | str) -> Column:
    """Aggregate values into a 128-bit set hash without collecting them. The values must be distinct."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), column)).alias(salt)
        for salt in ("low", "high")
    ]
    return F.struct(*hashes).alias("digest")


def _find_repeated_pairs(bids: DataFrame) -> DataFrame:
    """Find exactly the supplier pairs sharing at least two tenders, without enumerating all pairs in a large tender.

    Uses prefix filtering: each supplier's largest tender is excluded before the self-join. This removes at most
    one shared tender per pair, so a pair sharing two still matches on the other, and the excluded tender is
    then checked with a single lookup. The largest tender overall is never expanded into pairs; any other is
    expanded only for suppliers that also bid in a larger one.
    """
    pairs = _add_excluded_tender(_find_candidate_pairs(_build_prefixes(bids)), bids)
    return pairs.filter(F.col("n_shared") >= 2)


def _build_prefixes(bids: DataFrame) -> DataFrame:
    """Return each supplier's contested bids, excluding its largest tender, which is attached as ``largest``."""
    sizes = (
        bids.groupBy("tender").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    contested = lookup(bids, sizes, ["tender"], "inner")
    largest = contested.groupBy("doc").agg(
        F.max(F.struct("size", "tender", "won")).alias("largest")
    )
    prefixes = lookup(contested, largest, ["doc"]).filter(
        F.col("tender") != F.col("largest.tender")
    )
    return materialize(prefixes.select("tender", "doc", "won", "largest"), "prefixes")


def _find_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Find supplier pairs whose prefixes overlap, with the one excluded tender they may also share as ``aside``.

    This is the smaller of their two largest tenders, since its ``owner`` cannot have bid in the larger one.
    """
    left, right = (
        prefixes.toDF("tender", f"doc_{side}", f"won_{side}", f"largest_{side}")
        for side in "ab"
    )
    owner = F.when(F.col("largest_a") <= F.col("largest_b"), F.col("doc_a")).otherwise(
        F.col("doc_b")
    )
    return (
        tiled_join(left, right, ["tender"])
        .filter(F.col("doc_a") < F.col("doc_b"))
        .groupBy(
            "doc_a",
            "doc_b",
            F.least("largest_a", "largest_b").alias("aside"),
            owner.alias("owner"),
        )
        .agg(
            F.count("*").alias("n_shared"),
            F.count_if("won_a").alias("wins_a"),
            F.count_if("won_b").alias("wins_b"),
        )
    )


def _add_excluded_tender(candidate_pairs: DataFrame, bids: DataFrame) -> DataFrame:
    """Add each pair's excluded tender to its shared tender and win counts if both suppliers bid in it."""
    other_supplier = F.when(F.col("owner") == F.col("doc_a"), F.col("doc_b")).otherwise(
        F.col("doc_a")
    )
    probes = candidate_pairs.withColumns(
        {"tender": F.col("aside.tender"), "doc": other_supplier}
    )
    is_shared = F.col("won").isNotNull()

    def count_wins(side: str) -> Column:
        won = F.when(
            F.col(f"doc_{side}") == F.col("owner"), F.col("aside.won")
        ).otherwise(F.col("won"))
        return (F.col(f"wins_{side}") + (is_shared & won).cast("int")).alias(
            f"wins_{side}"
        )

    n_shared = (F.col("n_shared") + is_shared.cast("int")).alias("n_shared")
    return lookup(probes, bids, ["tender", "doc"]).select(
        "doc_a", "doc_b", n_shared, count_wins("a"), count_wins("b")
    )


def _count_distinct_losers(winners: DataFrame, losers: DataFrame) -> DataFrame:
    """Count the distinct losers across each winner's tenders, avoiding a winner-loser cross product on large tenders.

    The total is the sum of three disjoint parts. Losers of the winner's largest tender are counted without being
    enumerated. Losers of its other large tenders are enumerated once per ``league``, the group of winners with the
    same set of large tenders, identified by its smallest node id. Only the few losers of each small tender are
    enumerated per winner.
    """
    wins = lookup(
        winners, losers.groupBy("hub").agg(F.count("*").alias("size")), ["hub"], "inner"
    )
    wins = materialize(wins, "wins")
    is_large = F.col("size") > LARGE_TENDER_LOSERS
    digests = wins.filter(is_large).groupBy("node").agg(_set_digest("hub"))
    winner_groups = lookup(
        digests,
        digests.groupBy("digest").agg(F.min("node").alias("league")),
        ["digest"],
    )
    largest = wins.groupBy("node").agg(
        F.max("size").alias("count"),
        F.max(F.struct("size", "hub"))["hub"].alias("main"),
    )
    profiles = materialize(
        largest.join(winner_groups.drop("digest"), "node", "left"), "winners"
    )
    losing_bids = losers.withColumnRenamed("node", "rival")

    def drop_counted(candidates: DataFrame) -> DataFrame:
        counted_losers = losing_bids.withColumnRenamed("hub", "main")
        return lookup(
            candidates.drop("hub").distinct(),
            counted_losers,
            ["main", "rival"],
            "left_anti",
        )

    other_wins = lookup(wins, profiles, ["node"]).filter(F.col("hub") != F.col("main"))
    large_wins = other_wins.filter(
        is_large & (F.col("node") == F.col("league"))
    ).select("league", "main", "hub")
    group_losers = drop_counted(tiled_join(large_wins, losing_bids, ["hub"])).drop(
        "main"
    )
    small_wins = other_wins.filter(~is_large).select("node", "league", "main", "hub")
    remaining = lookup(
        drop_counted(small_wins.join(losing_bids, "hub")),
        group_losers,
        ["league", "rival"],
        "left_anti",
    )
    members = profiles.select("node", "league").dropna()
    group_counts = lookup(
        members, group_losers.groupBy("league").count(), ["league"], "inner"
    )
    counts = union_by_name(
        df.select("node", "count")
        for df in (profiles, group_counts, remaining.groupBy("node").count())
    )
    return counts.groupBy("node").agg(F.sum("count").alias("n_beaten"))

"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Signature trees generate the candidate pairs. A single tree over the whole corpus would not fit in a task, and its
upper bitmaps would be all ones, so the sets are first partitioned across many trees without losing any match:

1. Documents with identical sets are deduplicated into one member.
2. A set with too many shingles that occur in no other set cannot match, and is pruned.
3. Prefix filtering: with shingles ordered from rare to frequent, two matching sets share one of their first few.
   Sets connected through such shingles form a neighbourhood, and each neighbourhood gets its own trees.
4. In a large corpus, phrases shared by chance would merge all neighbourhoods into one. A shingle shared by only
   a few sets therefore connects them only if they also have enough of their smallest hashes in common.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    GOLDEN,
    from_list_array,
    mix,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    run_start_mask,
    to_list_array,
)
from spendlake.llm.clustering import (
    components,
    link_neighbourhoods,
    assign_neighbourhoods,
    union_pairs,
)
from spendlake.llm.exchange import map_buckets, pack_buckets
from spendlake.llm.frames import (
    BLOCK_BYTES,
    DOCUMENT_KEY,
    Columns,
    join_findings,
    select_versioned_texts,
    map_batches,
    map_texts,
    settled,
)
from spendlake.llm.signature_tree import SignatureTree
from spendlake.llm.words import sort_unique_per_row, shingles, split_on_whitespace
from spendlake.operators.joins import lookup
from spendlake.runtime import materialize, materialize_with_metric

BUCKET_SHINGLES = 1 << 20
TILE_SHINGLES = 1 << 19
POOL_SETS = 32
SMALL_GROUP_SIZE = 16
GROUP_HASH_BITS = 40
SHINGLES_PER_WITNESS = 16
OWNERS_PER_SET = 256
# Shingle hash bits that remain after reserving room for any row index within a block.
KEY_BITS = 64 - BLOCK_BYTES.bit_length()
# Marks a posting that holds a count instead of a shingle.
COUNT_FLAG = 1 << 31


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``version`` and ``is_first`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
    has one shingle. Two documents match if their intersection is at least ``percent`` of their union; null
    texts and texts without words never match. ``component_id`` is the smallest id in the connected component,
    ignoring null ids, and ``is_first`` flags the rows of one text with that id in each component. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = select_versioned_texts(docs)

    def build() -> DataFrame:
        summaries = materialize(_summarize_sets(texts, shingle_words), "described")
        sets = (
            summaries.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min(_document_sort_key()).alias("first"))
        )
        sets = sets.withColumn("node", F.monotonically_increasing_id())
        sets, (n_sets, n_shingles) = materialize_with_metric(
            sets, "sets", F.array(F.count("*"), F.sum("size"))
        )

        n_owners = OWNERS_PER_SET * (n_sets + 1)
        owner = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(n_owners)).alias("owner")
        deduplicated = _drop_duplicate_sets(texts, summaries, sets).select(
            owner, "text"
        )
        shared_counts = _count_shared_shingles(
            deduplicated, shingle_words, n_owners, _n_buckets(n_shingles)
        )
        keyed_sets = sets.select("node", "size", "first.*").select("*", owner)
        candidates = keyed_sets.join(shared_counts, "owner").filter(
            100 * F.col("n_shared") >= percent * F.col("size")
        )
        members = _shingle_lists(_join_set_texts(candidates, texts), shingle_words)
        members, n_member_shingles = materialize_with_metric(
            members, "lists", F.sum("size")
        )
        candidate_components = components(
            _find_candidate_edges(members, percent, _n_buckets(n_member_shingles))
        )
        members = members.join(
            assign_neighbourhoods(candidate_components, POOL_SETS), "node"
        )
        verified_components = link_neighbourhoods(
            members, partial(_link_similar, percent), tile_shingles, percent
        )
        return _assign_document_components(
            summaries, sets.join(verified_components, "node", "left")
        )

    return settled(docs.sparkSession, build)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unmodified row per component, choosing a row with the smallest id."""
    counts = (
        jaccard_components(docs, **options).groupBy(*DOCUMENT_KEY, "is_first").count()
    )
    joined, finding_col = join_findings(
        docs, counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    deduplicated = joined.filter(F.col(finding_col)["is_first"]).dropDuplicates(
        [finding_col]
    )
    return (
        joined.filter(F.col(finding_col).isNull()).union(deduplicated).drop(finding_col)
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    return sort_unique_per_row(*shingles(words.hashes(), words.bounds, shingle_words))


def _summarize_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the ``size`` and ``digest`` of each row's shingle set."""

    def summarize_block(block: pa.RecordBatch) -> Columns:
        tokens, offsets = _shingle_sets(block["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_digest(row_tokens)
            for row_tokens in np.split(tokens, offsets[1:-1])
        ]
        return block["doc_id"], block["version"], np.diff(offsets), digests

    return map_texts(
        texts, summarize_block, "doc_id long, version int, size long, digest binary"
    )


def _n_buckets(n_shingles: int | None) -> int:
    return math.ceil((n_shingles or 1) / BUCKET_SHINGLES)


def _drop_duplicate_sets(
    texts: DataFrame, summaries: DataFrame, sets: DataFrame
) -> DataFrame:
    """Drop texts whose set duplicates an earlier document's. Only those are looked up, to avoid shuffling the rest."""
    with_first = lookup(summaries, sets.select("digest", "first"), ["digest"], "inner")
    joined, finding_col = join_findings(
        texts,
        with_first.filter(F.col("first") != _document_sort_key())
        .select(*DOCUMENT_KEY)
        .distinct(),
    )
    return joined.filter(F.col(finding_col).isNull()).drop(finding_col)


def _join_set_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each set's ``node`` with the text of its document."""
    joined, finding_col = join_findings(
        texts, sets.select(*DOCUMENT_KEY, "node"), how="inner"
    )
    return joined.select(F.col(finding_col)["node"].alias("node"), "text")


def _shingle_lists(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_block(block: pa.RecordBatch) -> Columns:
        tokens, offsets = _shingle_sets(block["text"], shingle_words)
        return (
            block["node"],
            np.diff(offsets),
            to_list_array(tokens.view(np.int64), offsets),
        )

    return map_texts(
        texts.dropDuplicates(["node"]),
        shingle_block,
        "node long, size long, shingles array<long>",
    )


def _count_shared_shingles(
    texts: DataFrame, shingle_words: int, n_owners: int, n_buckets: int
) -> DataFrame:
    """Return ``n_shared``, an upper bound on the shingles shared with other texts, for each ``owner`` that has any.

    This is the only shuffle of all shingles, so they are packed as 31-bit values within a bucket, and only shared
    ones are reported back. Owners are integer ids below ``n_owners``. Shingle or owner hash collisions can only
    raise a bound. Each block emits a shingle once, and counts shingles shared within the block on the map side.
    """
    owner_dtype = np.uint32 if n_owners < 1 << 32 else np.int64

    def build_postings(block: pa.RecordBatch) -> Columns:
        tokens, offsets = _shingle_sets(block["text"], shingle_words)
        owners = block["owner"].to_numpy().astype(owner_dtype)
        # Pack the row index into each key's low bits, because sort is much faster than argsort.
        row_bits = len(block).bit_length()
        keys = np.sort(
            tokens >> row_bits << row_bits
            | offsets_to_row_indices(offsets).view(np.uint64)
        )
        rows = (keys & (1 << row_bits) - 1).view(np.int64)
        is_first = run_start_mask(keys >> row_bits)
        is_singleton = is_first & np.roll(is_first, -1)
        counts = np.bincount(rows[~is_singleton], minlength=len(block))
        hashes = (keys[is_first] >> 64 - KEY_BITS).view(np.int64)
        return pack_buckets(
            np.append(
                hashes // -(-(1 << KEY_BITS) // n_buckets),
                owners[counts > 0] % n_buckets,
            ),
            np.append(hashes & COUNT_FLAG - 1, counts[counts > 0] | COUNT_FLAG).astype(
                np.uint32
            ),
            np.append(
                np.where(is_singleton, owners[rows], n_owners)[is_first],
                owners[counts > 0],
            ),
        )

    def count_shared(tokens: np.ndarray, owners: np.ndarray) -> Columns:
        postings = np.sort(
            tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
        )
        is_first = run_start_mask(postings >> 32)
        is_count = tokens >= COUNT_FLAG
        counts = np.zeros(len(tokens), np.uint32)
        counts[postings[~(is_first & np.roll(is_first, -1))].astype(np.uint32)] = 1
        counts[is_count] = tokens[is_count] - COUNT_FLAG
        should_emit = (counts > 0) & (owners != n_owners)
        owners, counts = sum_by_owner(owners[should_emit], counts[should_emit])
        return pack_buckets(owners % n_buckets, owners, counts)

    def sum_by_owner(owners: np.ndarray, counts: np.ndarray) -> Columns:
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return owners.astype(np.int64), np.bincount(owner_indices, counts).astype(
            np.int64
        )

    postings = map_texts(
        texts, build_postings, "bucket int, tokens binary, owners binary", BLOCK_BYTES
    )
    partial_counts = map_buckets(
        postings,
        [np.uint32, owner_dtype],
        count_shared,
        "bucket int, owners binary, counts binary",
    )
    return map_buckets(
        partial_counts, [np.int64, np.int64], sum_by_owner, "owner long, n_shared long"
    )


def _build_prefix_groups(members: DataFrame, percent: int, n_buckets: int) -> DataFrame:
    """Return each ``node`` with the group ids (``circle``) of the shared shingles in its rarest-first prefix.

    Shingles that occur in the same sets share a group id: the number of those sets, followed by a hash of them.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens, offsets = from_list_array(batch["shingles"])
            yield pack_buckets(
                tokens % n_buckets,
                tokens,
                batch["node"].to_numpy()[offsets_to_row_indices(offsets)],
            )

    def assign_groups(tokens: np.ndarray, nodes: np.ndarray) -> Columns:
        order = np.argsort(tokens)
        offsets = run_offsets(tokens[order])
        group_hashes = (
            row_sums(mix(nodes[order].view(np.uint64) + GOLDEN), offsets, np.uint64)
            >> 64 - GROUP_HASH_BITS
        )
        frequencies = np.minimum(np.diff(offsets), 1 << 62 - GROUP_HASH_BITS)
        group_ids = np.empty_like(nodes)
        group_ids[order] = np.repeat(
            frequencies << GROUP_HASH_BITS | group_hashes.view(np.int64),
            np.diff(offsets),
        )
        group_ids[group_ids < 2 << GROUP_HASH_BITS] = 0
        return pack_buckets(nodes % n_buckets, nodes, group_ids)

    def filter_to_prefix(nodes: np.ndarray, group_ids: np.ndarray) -> Columns:
        order = np.lexsort((group_ids, nodes))
        nodes, group_ids = nodes[order], group_ids[order]
        offsets = run_offsets(nodes)
        rows = offsets_to_row_indices(offsets)
        in_prefix = (
            100 * (offsets[rows + 1] - np.arange(len(nodes)))
            >= percent * np.diff(offsets)[rows]
        )
        keep_mask = (
            in_prefix
            & (group_ids > 0)
            & (run_start_mask(nodes) | run_start_mask(group_ids))
        )
        return nodes[keep_mask], group_ids[keep_mask]

    postings = map_batches(
        members.select("node", "shingles"),
        build_postings,
        "bucket int, tokens binary, nodes binary",
    )
    node_groups = map_buckets(
        postings,
        [np.int64, np.int64],
        assign_groups,
        "bucket int, nodes binary, circles binary",
    )
    return map_buckets(
        node_groups, [np.int64, np.int64], filter_to_prefix, "node long, circle long"
    )


def _find_candidate_edges(
    members: DataFrame, percent: int, n_buckets: int
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all matching sets: a star per large group, filtered pairs per small group.

    A set's hash prefix holds its smallest hashes: as many as a matching set may lack, plus ``min_prefix_overlap``.
    It therefore contains at least ``min_prefix_overlap`` of the smallest hashes that the two sets have in common.
    """
    node_groups = materialize(
        _build_prefix_groups(members, percent, n_buckets), "prefixes"
    )
    groups = node_groups.groupBy("circle").agg(
        F.count("*").alias("count"), F.min("node").alias("first")
    )
    node_groups = materialize(
        lookup(node_groups, groups.filter(F.col("count") > 1), ["circle"], "inner"),
        "circles",
    )
    is_small = F.col("count") <= SMALL_GROUP_SIZE
    left, right = (
        node_groups.filter(is_small).select("circle", F.col("node").alias(side))
        for side in "ab"
    )
    pairs = (
        left.join(right, "circle")
        .filter(F.col("a") < F.col("b"))
        .select("a", "b")
        .distinct()
    )

    min_overlap = F.ceil(percent * F.col("size") / 100)
    min_prefix_overlap = F.ceil(min_overlap / SHINGLES_PER_WITNESS)
    hash_prefix = F.slice(
        "shingles", 1, (F.col("size") - min_overlap + min_prefix_overlap).cast("int")
    )
    for side in "ab":
        pairs = pairs.join(
            members.select("node", hash_prefix, min_prefix_overlap).toDF(
                side, f"head_{side}", f"least_{side}"
            ),
            side,
        )
    filtered_pairs = pairs.filter(
        F.size(F.array_intersect("head_a", "head_b")) >= F.least("least_a", "least_b")
    )
    return filtered_pairs.select("a", "b").union(
        node_groups.filter(~is_small).select("node", "first")
    )


def _link_similar(percent: int, members: pa.Table, labels: np.ndarray) -> None:
    tokens, offsets = from_list_array(members["shingles"])
    tokens = tokens.view(np.uint64)
    sets = np.split(tokens, offsets[1:-1])
    for left, right in SignatureTree(tokens, offsets).candidates(percent, labels):
        if labels[left] != labels[right]:
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            if 100 * overlap >= percent * (
                len(sets[left]) + len(sets[right]) - overlap
            ):
                union_pairs(labels, left, right)


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def _assign_document_components(summaries: DataFrame, sets: DataFrame) -> DataFrame:
    """Label each row with the first document in its set's connected component."""
    sets = sets.withColumn("component", F.coalesce("component", "node"))
    representatives = lookup(
        sets,
        sets.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    return lookup(
        summaries, representatives.select("digest", "leader"), ["digest"]
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        "version",
        (F.col("leader").isNull() | (F.col("leader") == _document_sort_key())).alias(
            "is_first"
        ),
    )

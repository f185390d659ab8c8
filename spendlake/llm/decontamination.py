"""Detect documents that contain items from an evaluation benchmark.

Every item-sized window of a text gets a SimHash fingerprint. A multi-index on Hamming blocks returns all item windows
within a given radius, and each candidate (text, item) pair is verified by exact weighted shingle similarity.

For a small benchmark, the index is sent to the executors. A large one stays a DataFrame and is joined to the text
windows on block keys. Before that join, a bounded-size bitmap filters out windows with too few benchmark shingles.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    counts_to_offsets,
    find_sorted,
    from_binary_array,
    offsets_to_row_indices,
    ranges,
    row_sums,
    slice_by_weight,
    run_start_mask,
)
from spendlake.llm.frames import (
    BITS_PER_ID,
    DOCUMENT_KEY,
    MAX_PAGES,
    PAGE_BITS,
    Columns,
    Shipped,
    annotate,
    join_findings,
    select_versioned_texts,
    map_batches,
    map_texts,
    settled,
    text,
    unique_column_name,
)
from spendlake.llm.simhash import window_fingerprints
from spendlake.llm.window_index import (
    MAX_PAIRS,
    HammingIndex,
    block_keys,
    text_windows,
    window_size,
)
from spendlake.llm.words import (
    sort_unique_per_row,
    extract_alphanumeric_words,
    shingles,
)
from spendlake.operators.joins import lookup
from spendlake.runtime import materialize, materialize_with_metric

# Weights are fixed-point multiples of 1 / WEIGHT_SCALE, so their sums are exact in any order.
WEIGHT_SCALE = 1 << 36
# On the join path, at least 1 / SCREENING_STRIDE of a window's shingles must occur in the benchmark.
SCREENING_STRIDE = 3
CANDIDATE_BATCH_BYTES = 1 << 16
_MATCHES_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"
_WINDOW_KEY = ["size", "print"]

Item = tuple[int | None, str]


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for matching a text to a benchmark item; see ``find_contamination``."""

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    min_line_words: int = 13


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    index_bytes: int = 1 << 17,
    column: str = "matches",
    **options,
) -> DataFrame:
    """Add or replace ``column`` with an array of each row's matches against benchmark items (``item_id``, ``text``).

    Case and punctuation are ignored, and in scripts without spaces each character is a word. A match has the
    ``item_id``, the ``first_word`` of the best item-length window, and its ``similarity``: the weighted fraction of
    the item's shingles (of ``shingle_words`` words) in that window, with shingles common to many items weighted
    lower. The similarity must reach ``threshold``. Verbatim quotations are always detected, even if truncated by up
    to a fifth; edited ones are detected if some window's 64-bit fingerprint is within Hamming distance ``radius``.

    Item lines with at least ``min_line_words`` words are also matched individually. Set it to 1 to match every line;
    shorter lines are mostly boilerplate and answer options that also occur in uncontaminated texts.

    Null texts and items without words never match. Duplicate items count once, duplicate rows are preserved, and
    empty input gives empty output. A benchmark with over ``index_bytes`` of text is joined instead of collected.
    """
    spark = docs.sparkSession
    criteria = MatchCriteria(**options)
    items = benchmark.select(
        F.col("item_id").cast("long"), text().alias("text")
    ).distinct()
    n_items, n_bytes = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    items = _with_idf_weights(
        items.filter(F.col("text") != ""), n_items, criteria.shingle_words
    )
    if (n_bytes or 0) <= index_bytes:
        index = Shipped(spark, _build_index(items.collect(), criteria))
        annotated = annotate(
            docs, lambda texts: index.value.search(texts), f"{column} {_MATCHES_SCHEMA}"
        )
        return annotated.withColumn(column, F.array_sort(column))

    matches = settled(
        spark,
        lambda: _find_matches_by_join(
            select_versioned_texts(docs), materialize(items, "items"), criteria
        ),
    )
    # The empty placeholder reserves the output column name so the joined findings cannot collide with it.
    joined, findings_col = join_findings(
        docs.withColumn(column, F.array().cast(_MATCHES_SCHEMA)),
        matches,
        40 * F.size("matches"),
    )
    return joined.withColumn(
        column, F.array_sort(F.coalesce(F.col(findings_col)["matches"], column))
    ).drop(findings_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    column = unique_column_name(docs)
    return (
        find_contamination(docs, benchmark, column=column, **options)
        .filter(F.size(column) == 0)
        .drop(column)
    )


class ItemIndex:
    """Index of item passages by window fingerprint and shingle. Shingles missing from ``weights`` have weight 1."""

    def __init__(
        self,
        items: Sequence[Item],
        weights: Mapping[int, float],
        criteria: MatchCriteria = MatchCriteria(),
    ):
        item_passages = [
            (item_id, passage)
            for item_id, item_text in items
            for passage in _hash_passages(item_text, criteria)
        ]
        self.item_ids = [item_id for item_id, _ in item_passages]
        passages = [passage for _, passage in item_passages]
        lengths = np.array([len(passage) for passage in passages], np.int64)
        self.threshold = criteria.threshold
        self.widths = np.minimum(lengths, criteria.shingle_words)
        self.spans = lengths - self.widths + 1
        self.window_passages, sizes, fingerprints = _passage_windows(passages, criteria)
        self.windows = HammingIndex(
            sizes, fingerprints.view(np.uint64), criteria.radius
        )

        entries = [
            (
                shingle,
                passage_id,
                count,
                round(weights.get(shingle, 1.0) * WEIGHT_SCALE),
            )
            for passage_id, (passage, width) in enumerate(zip(passages, self.widths))
            for shingle, count in Counter(_hash_shingles(passage, width)).items()
        ]
        hashes, self.numbers, self.counts, self.weights = (
            np.array(entries, np.int64).reshape(-1, 4).T.copy()
        )
        self.keys, self.slots = np.unique(hashes, return_inverse=True)
        self.bounds = np.searchsorted(self.numbers, np.arange(len(passages) + 1))
        self.totals = row_sums(self.counts * self.weights, self.bounds)

    def search(self, texts: pa.Array) -> Columns:
        """Return each text's best match per item, breaking ties by earliest position."""
        candidates = set()
        for rows, window_ids in self.windows.near_windows(*_hash_words(texts)):
            candidates.update(
                zip(rows.tolist(), self.window_passages[window_ids].tolist())
            )
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        if candidates:
            rows, passage_ids = (sorted(set(column)) for column in zip(*candidates))
            for neg_similarity, first_word, row, passage_id in sorted(
                self.verify(texts.take(rows), passage_ids)
            ):
                if (rows[row], passage_id) in candidates:
                    best_matches[rows[row]].setdefault(
                        self.item_ids[passage_id],
                        (self.item_ids[passage_id], -neg_similarity, first_word),
                    )
        return [[list(matches.values()) for matches in best_matches]]

    def verify(self, texts: pa.Array, passage_ids: Sequence[int]) -> list:
        """Return (negated similarity, first word, row, passage ID) for text-passage pairs that reach the threshold."""
        hashes, rows, word_positions = _text_shingles(
            texts, np.unique(self.widths[passage_ids]).tolist()
        )
        slots = find_sorted(self.keys, hashes)
        hits = np.flatnonzero(slots >= 0)
        hits = hits[np.argsort(slots[hits], kind="stable")]
        n_hits = np.bincount(slots[hits], minlength=len(self.keys))
        hit_offsets = counts_to_offsets(n_hits)[self.slots]
        n_hits = n_hits[self.slots]

        # The weight matched across all texts is an upper bound for any single window.
        max_weights = row_sums(
            np.minimum(n_hits, self.counts) * self.weights, self.bounds
        )
        candidates = np.flatnonzero(
            (max_weights > 0) & ((max_weights / self.totals).round(9) >= self.threshold)
        )
        candidates = np.intersect1d(candidates, passage_ids)
        matches = []
        for batch in slice_by_weight(
            row_sums(n_hits, self.bounds)[candidates], MAX_PAIRS
        ):
            entries = ranges(
                self.bounds[candidates[batch]], np.diff(self.bounds)[candidates[batch]]
            )
            positions = hits[ranges(hit_offsets[entries], n_hits[entries])]
            matches += self._best_windows(
                np.repeat(entries, n_hits[entries]), positions, rows, word_positions
            )
        return matches

    def _best_windows(
        self,
        entries: np.ndarray,
        positions: np.ndarray,
        rows: np.ndarray,
        words: np.ndarray,
    ) -> list:
        """Return (negated similarity, first word, row, passage ID) per match, from hits sorted by entry and position.

        Only windows that start at a hit need to be scored. A hit counts toward every window that contains it, unless
        earlier hits in that window already match its shingle as many times as it occurs in the passage.
        """
        passage_ids, weights = self.numbers[entries], self.weights[entries]
        min_starts = positions - np.minimum(
            self.spans[passage_ids] - 1, words[positions]
        )
        prior_hits = np.arange(len(entries)) - self.counts[entries]
        is_excess = (prior_hits >= 0) & (
            entries.take(prior_hits, mode="clip") == entries
        )
        min_starts[is_excess] = np.maximum(
            min_starts[is_excess], positions[prior_hits[is_excess]] + 1
        )

        passage_offsets = passage_ids * len(rows)
        starts = np.sort(passage_offsets + positions)
        deltas = np.zeros(len(positions) + 1, np.int64)
        np.add.at(deltas, starts.searchsorted(passage_offsets + min_starts), weights)
        np.subtract.at(
            deltas, starts.searchsorted(passage_offsets + positions, "right"), weights
        )
        passage_ids, positions = np.divmod(starts, len(rows))
        similarity = (deltas.cumsum()[:-1] / self.totals[passage_ids]).round(9)

        group_keys, best = starts - words[positions], np.flatnonzero(
            similarity >= self.threshold
        )
        best = best[np.lexsort((-similarity[best], group_keys[best]))]
        best = best[run_start_mask(group_keys[best])]
        return list(
            zip(
                *(
                    column[best].tolist()
                    for column in (
                        -similarity,
                        words[positions],
                        rows[positions],
                        passage_ids,
                    )
                )
            )
        )


def _with_idf_weights(items: DataFrame, n_items: int, shingle_words: int) -> DataFrame:
    """Add a hash key, ``item``, and ``weights``, the inverse document frequencies of shingles in multiple items."""
    items = items.withColumn("item", F.xxhash64("item_id", "text"))

    def extract_distinct_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = sort_unique_per_row(
            *shingles(*_hash_words(batch["text"]), shingle_words)
        )
        return batch["item"].take(offsets_to_row_indices(offsets)), hashes.view(
            np.int64
        )

    weight = (F.log1p(n_items / F.col("count")) / math.log1p(max(n_items, 1))).alias(
        "weight"
    )
    item_shingles = map_texts(
        items, extract_distinct_shingles, "item long, shingle long"
    )
    shared_shingles = lookup(
        item_shingles,
        item_shingles.groupBy("shingle").count().filter(F.col("count") > 1),
        ["shingle"],
        "inner",
    )
    weights = shared_shingles.groupBy("item").agg(
        F.collect_list(F.struct("shingle", weight)).alias("weights")
    )
    return items.join(weights, "item", "left")


def _build_index(items: Sequence[Mapping], criteria: MatchCriteria) -> ItemIndex:
    weights = {
        entry["shingle"]: entry["weight"]
        for item in items
        for entry in item["weights"] or ()
    }
    return ItemIndex(
        [(item["item_id"], item["text"]) for item in items], weights, criteria
    )


def _find_matches_by_join(
    texts: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return ``matches`` for each contaminated document, verifying its candidate items in bounded-size batches."""
    n_bytes = (
        64 + F.octet_length("text") + 32 * F.coalesce(F.array_size("weights"), F.lit(0))
    )
    candidates = (
        _find_candidate_items(texts, items, criteria)
        .join(items.hint("merge"), "item")
        .withColumn("n_bytes", n_bytes)
    )
    candidates = materialize(candidates, "suspects")
    batch_counts = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.ceil(F.sum("n_bytes") / CANDIDATE_BATCH_BYTES).alias("n_parts")
    )
    batch_id = F.pmod(F.xxhash64("item_id"), F.col("n_parts")).alias("part")
    item_list = F.collect_list(F.struct("item_id", "text", "weights")).alias("items")
    batches = (
        lookup(candidates, batch_counts, DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, batch_id)
        .agg(item_list, F.sum("n_bytes").alias("n_bytes"))
    )
    joined, findings_col = join_findings(texts, batches, F.col("n_bytes"), "inner")

    def verify_candidates(batch: pa.RecordBatch) -> Columns:
        indexes = (
            _build_index(row_items.as_py(), criteria) for row_items in batch["items"]
        )
        matches = [
            index.search(batch["text"][row : row + 1])[0][0]
            for row, index in enumerate(indexes)
        ]
        return *batch.select(DOCUMENT_KEY).columns, matches

    joined = joined.select(
        *DOCUMENT_KEY, "text", F.col(findings_col)["items"].alias("items")
    )
    verified = map_texts(
        joined,
        verify_candidates,
        f"doc_id long, version int, matches {_MATCHES_SCHEMA}",
    )
    verified = verified.select(*DOCUMENT_KEY, F.explode("matches").alias("match"))
    return verified.groupBy(*DOCUMENT_KEY).agg(F.collect_set("match").alias("matches"))


def _find_candidate_items(
    texts: DataFrame, items: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return (document, ``item``) pairs with windows within the Hamming radius. Duplicate windows are joined once."""

    def extract_item_windows(batch: pa.RecordBatch) -> Columns:
        row_passages = [
            (row, passage)
            for row, item_text in enumerate(batch["text"].to_pylist())
            for passage in _hash_passages(item_text, criteria)
        ]
        passage_ids, *windows = _passage_windows(
            [passage for _, passage in row_passages], criteria
        )
        return (
            batch["item"].take(
                np.array([row for row, _ in row_passages], np.int64)[passage_ids]
            ),
            *windows,
        )

    def explode_block_keys(windows: DataFrame, radius: int) -> DataFrame:
        def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                sizes, fingerprints = (column.to_numpy() for column in batch.columns)
                yield from (
                    (keys, sizes, fingerprints)
                    for keys in block_keys(fingerprints.view(np.uint64), radius)
                )

        return map_batches(
            windows.select(*_WINDOW_KEY).distinct(),
            generate_keys,
            "key long, size long, print long",
        )

    item_windows = map_texts(
        items, extract_item_windows, "item long, size long, print long"
    )
    item_windows, sizes = materialize_with_metric(
        item_windows, "item-windows", F.collect_set("size")
    )
    doc_windows = materialize(
        _prefilter_windows(texts, items, sizes, criteria), "text-windows"
    )
    # Force a sort-merge join: the stored windows are far smaller than their exploded keys and could trigger a broadcast.
    index = (
        explode_block_keys(item_windows, criteria.radius)
        .selectExpr("key", "size", "print AS their_print")
        .hint("merge")
    )
    neighbors = (
        explode_block_keys(doc_windows, 0)
        .join(index, ["key", "size"])
        .filter(f"bit_count(print ^ their_print) <= {criteria.radius}")
    )
    neighbors = (
        neighbors.drop("key")
        .distinct()
        .join(
            item_windows.withColumnRenamed("print", "their_print"),
            ["size", "their_print"],
        )
    )
    return (
        lookup(
            doc_windows,
            neighbors.select(*_WINDOW_KEY, "item").distinct(),
            _WINDOW_KEY,
            "inner",
        )
        .select(*DOCUMENT_KEY, "item")
        .distinct()
    )


def _prefilter_windows(
    texts: DataFrame, items: DataFrame, sizes: list[int], criteria: MatchCriteria
) -> DataFrame:
    """Return the ``size`` and fingerprint (``print``) of each document window with enough benchmark shingles."""
    bitmap = Shipped(texts.sparkSession, _build_shingle_bitmap(items, criteria))

    def count_cumulative_hits(words: np.ndarray, width: int) -> np.ndarray:
        bits = (
            shingles(words, np.array([0, len(words)]), width)[0]
            & 8 * len(bitmap.value) - 1
        )
        return counts_to_offsets(
            bitmap.value.take(bits.view(np.int64) >> 3) >> bits.astype(np.uint8) % 8 & 1
        )

    def filter_windows(batch: pa.RecordBatch) -> Columns:
        (words, offsets), results = _hash_words(batch["text"]), [
            np.zeros((3, 0), np.int64)
        ]
        widths, rows = {
            size: min(size, criteria.shingle_words) for size in sizes
        }, offsets_to_row_indices(offsets)
        cumulative_hits = {
            width: count_cumulative_hits(words, width) for width in set(widths.values())
        }
        for size, start, fingerprints in text_windows(words, sizes):
            prefix_sums = cumulative_hits[widths[size]][start:]
            n_shingles = size - widths[size] + 1
            n_hits = (
                prefix_sums[n_shingles : n_shingles + len(fingerprints)]
                - prefix_sums[: len(fingerprints)]
            )
            selected = np.flatnonzero(SCREENING_STRIDE * n_hits >= n_shingles)
            selected = selected[
                rows[start + selected] == rows[start + selected + size - 1]
            ]
            results.append(
                np.stack(
                    [
                        rows[start + selected],
                        np.full(len(selected), size),
                        fingerprints[selected].view(np.int64),
                    ]
                )
            )
        rows, *windows = np.concatenate(results, axis=1)
        return *(batch[name].take(rows) for name in DOCUMENT_KEY), *windows

    return map_texts(
        texts, filter_windows, "doc_id long, version int, size long, print long"
    )


def _build_shingle_bitmap(items: DataFrame, criteria: MatchCriteria) -> np.ndarray:
    """Build a bitmap of the items' shingles, indexed by the low bits of each hash and capped at 32 MB."""

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        passages = [
            passage
            for item_text in batch["text"].to_pylist()
            for passage in _hash_passages(item_text, criteria)
        ]
        widths = [
            min(window_size(len(passage), criteria.threshold), criteria.shingle_words)
            for passage in passages
        ]
        return [
            [
                shingle
                for hashes in map(_hash_shingles, passages, widths)
                for shingle in hashes
            ]
        ]

    item_shingles, n_shingles = materialize_with_metric(
        map_texts(items, extract_shingles, "shingle long"), "shingles", F.count("*")
    )
    n_pages = min(1 << (n_shingles * BITS_PER_ID // PAGE_BITS).bit_length(), MAX_PAGES)
    bit_index = F.col("shingle").bitwiseAND(n_pages * PAGE_BITS - 1)
    page_ids, bits = (
        item_shingles.groupBy(F.floor(bit_index / PAGE_BITS))
        .agg(F.bitmap_construct_agg(bit_index % PAGE_BITS))
        .toArrow()
    )
    pages = np.zeros((n_pages, PAGE_BITS // 8), np.uint8)
    pages[page_ids.to_numpy()] = from_binary_array(bits)[0].reshape(-1, pages.shape[1])
    return pages.ravel()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offsets into it."""
    words = extract_alphanumeric_words(texts).split_unspaced()
    return words.hashes(), words.bounds


def _hash_passages(item_text: str, criteria: MatchCriteria) -> list[np.ndarray]:
    """Return the word hashes of the whole item and of each of its long lines."""
    words, offsets = _hash_words(pa.array(item_text.split("\n")))
    long_lines = [
        line
        for line in np.split(words, offsets[1:-1])
        if max(criteria.min_line_words, 1) <= len(line) < len(words)
    ]
    return [words, *long_lines] if len(words) else []


def _passage_windows(
    passages: Sequence[np.ndarray], criteria: MatchCriteria
) -> np.ndarray:
    """Return the passage ID, size and fingerprint of every window."""
    windows = [np.zeros((3, 0), np.int64)]
    for passage_id, passage in enumerate(passages):
        size = window_size(len(passage), criteria.threshold)
        (fingerprints,) = window_fingerprints(passage, [size])
        windows.append(
            np.stack(np.broadcast_arrays(passage_id, size, fingerprints.view(np.int64)))
        )
    return np.concatenate(windows, axis=1)


def _text_shingles(texts: pa.Array, widths: Sequence[int]) -> np.ndarray:
    """Return the hash, row index and first word position of every shingle, grouped by width."""
    words = _hash_words(texts)
    results = [np.zeros((3, 0), np.int64)]
    for width in widths:
        hashes, offsets = shingles(*words, width)
        rows = offsets_to_row_indices(offsets)
        results.append(
            np.stack(
                [hashes.view(np.int64), rows, np.arange(len(rows)) - offsets[rows]]
            )
        )
    return np.concatenate(results, axis=1)


def _hash_shingles(words: np.ndarray, width: int) -> list[int]:
    return shingles(words, np.array([0, len(words)]), width)[0].view(np.int64).tolist()

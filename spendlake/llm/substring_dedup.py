"""Exact substring deduplication: use suffix arrays to remove long substrings that occur more than once.

Equal substrings are adjacent in a suffix array (Lee et al., "Deduplicating Training Data Makes Language
Models Better", 2022). Sorting all suffixes at once would shuffle dozens of bytes for each byte of the corpus,
so the array is built in shards, without missing any duplicates:

1. Each sliding window has an anchor (minimizer): its substring with the smallest hash. Equal windows have equal
   anchors. Consecutive windows with the same anchor form a chunk, which is skipped if its anchor occurs only once.
2. Chunks are deduplicated by anchor hash and a 64-bit content hash, so each distinct chunk is sorted once.
3. Distinct chunks are partitioned by anchor. Within each shard, the difference-cover algorithm sorts the
   suffixes and adjacent ones are compared byte by byte.
4. Chunks of a hot anchor (one too frequent for a shard) are split again with longer anchors. Any that remain
   after the last anchor size are sorted by a distributed version of the same algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    GOLDEN,
    from_binary_array,
    mix,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
    slice_by_weight,
    run_start_mask,
)
from spendlake.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    join_findings,
    select_versioned_texts,
    map_batches,
    settled,
    repartition_for_compute,
    text,
    rebatch_by_key,
    evaluate_once,
)
from spendlake.llm.suffix_array import SUFFIX_KEY, suffix_array, suffix_ranks
from spendlake.llm.words import byte_lanes
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_previous
from spendlake.runtime import materialize, materialize_with_metric

STRIDE_BITS = 15
STRIDES_PER_BATCH = 32
SHARD_BYTES = 1 << 16
MAX_ANCHOR_BYTES = 1 << 20
_CHUNK_KEY = ["anchor", "digest"]
_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "length"]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    anchor_sizes: Sequence[int] | None = None,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Add each row's duplicate byte ranges as ``spans`` (``start``, ``end``) and its remaining bytes as ``kept``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs elsewhere, in
    the same document or another. All occurrences are removed. A span may split a multi-byte character, so ``kept``
    is binary. Null text is treated as empty, and duplicate rows match each other. Existing columns with the output
    names are overwritten, and empty input returns an empty DataFrame.

    The other arguments only affect the execution plan. The default ``anchor_sizes`` are a quarter of a window
    and then a full window, which splits any frequent passage. If empty, all suffixes are sorted in one array.
    """
    text_bytes = F.col("text").cast("binary")
    texts = select_versioned_texts(docs).withColumns(
        {"start": F.lit(0), "length": F.length(text_bytes), "text": text_bytes}
    )
    sizes = (
        [max(min_bytes // 4, 1), min_bytes] if anchor_sizes is None else anchor_sizes
    )
    spans = settled(
        docs.sparkSession,
        lambda: _merge_spans(
            _find_duplicate_spans(texts, texts, min_bytes, sizes, max_anchor_bytes)
        ),
    )
    joined, findings_col = join_findings(docs, spans, 32 * F.size("spans"))
    spans = F.coalesce(F.col(findings_col)["spans"], F.array())
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text()))

    def extract_kept_segments(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    kept_bytes = F.array_join(
        evaluate_once(text().cast("binary"), extract_kept_segments), ""
    ).cast("binary")
    return joined.withColumns({"spans": spans, "kept": kept_bytes}).drop(findings_col)


def _find_duplicate_spans(
    segments: DataFrame,
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    max_anchor_bytes: int,
) -> DataFrame:
    """Return possibly overlapping spans that cover the duplicate windows in ``segments`` of ``texts``."""
    if not anchor_sizes:
        return _find_duplicates_distributed(segments, window)
    schema = "doc_id long, version int, start int, length int, anchor long, digest long, periodic boolean"
    chunks = materialize(
        map_batches(
            segments, partial(_split_into_chunks, window, anchor_sizes[0]), schema
        ),
        "pieces",
    )
    n_occurrences = F.sum(F.col("periodic").cast("int") + 1).alias("n_places")
    shared_anchors = (
        chunks.groupBy("anchor")
        .agg(n_occurrences)
        .filter(F.col("n_places") > 1)
        .select("anchor")
    )
    chunks = materialize(
        lookup(chunks, shared_anchors, ["anchor"], "left_semi"), "shared"
    )

    distinct_chunks = chunks.groupBy(*_CHUNK_KEY).agg(
        F.count("*").alias("copies"), F.min(F.struct(*_SPAN_COLUMNS)).alias("first")
    )
    distinct_chunks = materialize(
        distinct_chunks.select(*_CHUNK_KEY, "copies", "first.*"), "distinct"
    )
    duplicate_chunks = lookup(
        chunks,
        distinct_chunks.filter(F.col("copies") > 1).select(*_CHUNK_KEY),
        _CHUNK_KEY,
        "left_semi",
    )
    anchor_stats = distinct_chunks.groupBy("anchor").agg(
        (F.sum("length") > max_anchor_bytes).alias("hot"),
        F.min("copies").alias("fewest"),
    )
    candidates = lookup(
        distinct_chunks, anchor_stats.filter(F.col("fewest") == 1), ["anchor"], "inner"
    )
    candidates, has_hot_anchors = materialize_with_metric(
        candidates, "wanted", F.bool_or("hot")
    )

    shards = repartition_for_compute(
        _with_chunk_bytes(candidates.filter(~F.col("hot")), texts), "anchor"
    ).sortWithinPartitions("anchor")
    spans = map_batches(
        shards,
        partial(_find_duplicates_in_shards, window),
        "doc_id long, version int, start int, length int",
    )
    spans = spans.union(duplicate_chunks.select(*_SPAN_COLUMNS))
    if has_hot_anchors:
        spans = spans.union(
            _find_duplicate_spans(
                _with_chunk_bytes(candidates.filter("hot"), texts),
                texts,
                window,
                anchor_sizes[1:],
                max_anchor_bytes,
            )
        )
    return spans


def _split_into_chunks(
    window: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split texts into chunks. A chunk is ``periodic`` if its windows are anchored at more than one position."""
    stride = 1 << STRIDE_BITS
    for batch in batches:
        data, offsets = from_binary_array(batch["text"])
        view, n_windows = memoryview(data), len(data) - window + 1
        for range_start in range(0, n_windows, stride * STRIDES_PER_BATCH):
            range_stop = min(range_start + stride * STRIDES_PER_BATCH, n_windows)
            stride_bounds = pairwise(
                [*range(range_start, range_stop, stride), range_stop]
            )
            stride_anchors = [
                _find_anchors(data, start, stop, window, anchor_size)
                for start, stop in stride_bounds
            ]
            change_points, anchors = map(np.concatenate, zip(*stride_anchors))
            text_starts = offsets[
                np.searchsorted(offsets, range_start) : np.searchsorted(
                    offsets, range_stop
                )
            ]
            starts = np.sort(
                np.concatenate(
                    [_find_chunk_starts(change_points, anchors, window), text_starts]
                )
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            stops = np.minimum(
                np.append(starts[1:], range_stop), offsets[rows + 1] - window + 1
            )
            starts, rows, stops = (
                column[starts < stops] for column in (starts, rows, stops)
            )
            change_indices = np.searchsorted(change_points, starts, "right") - 1
            ends = stops + window - 1
            digests = [
                xxhash.xxh3_64_digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield (
                *(batch[name].take(rows) for name in DOCUMENT_KEY),
                batch["start"].to_numpy()[rows] + starts - offsets[rows],
                ends - starts,
                mix(anchors[change_indices]).view(np.int64),
                np.frombuffer(b"".join(digests), np.int64),
                np.append(change_points, range_stop)[change_indices + 1] < stops,
            )


def _find_chunk_starts(
    change_points: np.ndarray, anchors: np.ndarray, window: int
) -> np.ndarray:
    """Return the offsets where the anchor hash changes. Periodic text also splits into equal chunks, about once per window."""
    runs = run_offsets(anchors)
    offsets_in_run = change_points - change_points[runs[offsets_to_row_indices(runs)]]
    return change_points[
        (offsets_in_run == 0) | run_start_mask(offsets_in_run // window)
    ]


def _find_anchors(
    data: np.ndarray, start: int, stop: int, window: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in ``start:stop`` where the anchor position changes, and the anchor hash at each."""
    data = data[start : stop + window - 1]
    covered = min(anchor_size, 8)
    hashes = mix(byte_lanes(data)[: len(data) - covered + 1] << 64 - 8 * covered)
    while step := min(covered, anchor_size - covered):
        mixed = hashes[:-step] * GOLDEN
        mixed ^= mixed >> 29
        hashes = mixed + hashes[step:]
        covered = covered + step
    position_bits = ((1 << STRIDE_BITS) + window).bit_length()
    minimizers = hashes << position_bits | np.arange(len(hashes), dtype=np.uint64)
    while step := min(covered - anchor_size + 1, window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    change_points = np.flatnonzero(run_start_mask(minimizers))
    return (
        start + change_points,
        hashes[minimizers[change_points] & (1 << position_bits) - 1],
    )


def _with_chunk_bytes(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Join chunks to their documents and extract each chunk's bytes as ``text``."""
    doc_chunks = F.collect_list(F.struct("anchor", "start", "length")).alias("wanted")
    joined, findings_col = join_findings(
        texts,
        chunks.groupBy(*DOCUMENT_KEY).agg(doc_chunks),
        40 * F.size("wanted"),
        "inner",
    )
    doc_chunks = F.col(findings_col)["wanted"]

    def extract_chunks(data: Column) -> Column:
        return F.transform(
            doc_chunks,
            lambda chunk: chunk.withField(
                "text", F.substring(data, chunk.start + 1, chunk.length)
            ),
        )

    exploded_chunks = F.inline(evaluate_once(F.col("text"), extract_chunks))
    return joined.select(*DOCUMENT_KEY, exploded_chunks).distinct()


def _find_duplicates_in_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build a suffix array per shard of complete anchor groups and yield the runs of duplicate windows."""
    for batch in rebatch_by_key(batches, "anchor"):
        group_offsets = run_offsets(batch["anchor"].to_numpy())
        for group_slice in slice_by_weight(
            row_sums(batch["length"].to_numpy(), group_offsets), SHARD_BYTES
        ):
            shard = batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            data, offsets = from_binary_array(shard["text"])
            is_window_start, is_duplicate = np.zeros((2, len(data) + 1), bool)
            is_window_start[ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
            suffixes = suffix_array(data.astype(np.int64) + 1)
            suffixes = suffixes[is_window_start[suffixes]]
            prefixes = sliding_window_view(data, window)
            for block_start in range(0, len(suffixes), SHARD_BYTES):
                block_suffixes = suffixes[block_start : block_start + SHARD_BYTES + 1]
                block_prefixes = prefixes[block_suffixes]
                matches_next = (block_prefixes[1:] == block_prefixes[:-1]).all(axis=1)
                is_duplicate[block_suffixes[1:][matches_next]] = is_duplicate[
                    block_suffixes[:-1][matches_next]
                ] = True
            starts, stops = (
                np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
            )
            rows = offsets_to_row_indices(offsets)[starts]
            offset_deltas = shard["start"].to_numpy()[rows] - offsets[rows]
            yield *(
                shard[name].take(rows) for name in DOCUMENT_KEY
            ), starts + offset_deltas, stops - starts + window - 1


def _find_duplicates_distributed(chunks: DataFrame, window: int) -> DataFrame:
    """Sort the suffixes of all chunks globally and return the windows that equal an adjacent one in that order."""
    chunks = chunks.filter(F.col("length") >= window)
    position = F.col("position")
    chunks = materialize(
        chunks.withColumn("string", F.monotonically_increasing_id()), "strings"
    )
    suffixes = repartition_for_compute(chunks, "string").withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    symbol = (
        F.conv(F.hex(F.substring("text", position + 1, 1)), 16, 10).cast("long") + 1
    )
    ranks = suffix_ranks(suffixes.select(*SUFFIX_KEY, symbol.alias("symbol")), window)

    span = F.struct(
        *DOCUMENT_KEY,
        (F.col("start") + position).alias("start"),
        F.lit(window).alias("length"),
    )
    current = F.struct(
        F.substring("text", position + 1, window).alias("prefix"), span.alias("span")
    )
    windows = chunks.join(ranks, "string").filter(position + window <= F.col("length"))
    sort_keys = ["rank", *SUFFIX_KEY]
    windows = with_previous(
        windows.select(*sort_keys, current.alias("own")),
        [],
        sort_keys,
        F.col("own"),
        "before",
    )
    previous = F.get("before", 0)
    return windows.filter(previous["prefix"] == F.col("own.prefix")).select(
        F.inline(F.array(previous["span"], "own.span"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per document."""
    end = F.col("start") + F.col("length")
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max(end).alias("end"))
        .withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )

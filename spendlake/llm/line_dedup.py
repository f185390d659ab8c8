"""Deduplicate exact and near-duplicate lines across a corpus, keeping one occurrence of each.

Lines are normalised to lower-cased words, and exact duplicates are grouped by a 128-bit hash. Each distinct line
gets a SimHash, fingerprints are joined on pigeonhole blocks, and candidate pairs are verified by edit similarity.
The first occurrence in each connected component is kept.

Long lines are fingerprinted by their distinct words, and their text is fetched only for candidate pairs. Short
lines have too few words for that, so they are fingerprinted by character bigrams and carry their text as a payload.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    GOLDEN,
    binary_to_matrix,
    counts_to_offsets,
    from_binary_array,
    matrix_to_binary,
    mix,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_start_mask,
    to_binary_array,
)
from spendlake.llm.clustering import (
    components,
    link_neighbourhoods,
    assign_neighbourhoods,
)
from spendlake.llm.edit_distance import SHORT_LENGTH, batch_short_distances
from spendlake.llm.edit_join import judge_pairs, link_pairs, find_similar_components
from spendlake.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    join_findings,
    select_versioned_texts,
    map_texts,
    settled,
    text,
    evaluate_once,
)
from spendlake.llm.hamming_join import (
    LANES,
    TASK_MEMBERS,
    BlockingScheme,
    find_hamming_edges,
)
from spendlake.llm.simhash import row_fingerprints
from spendlake.llm.words import Words, extract_alphanumeric_words
from spendlake.operators.joins import lookup
from spendlake.runtime import materialize

LINE_KEY = ["node", "low"]
TILE_CHARACTERS = 1 << 21
POOL_LINES = 128
SMALL_PAIR_COUNT = 100
# Words are weighted by byte length, up to this cap: short words are common and cheap to edit.
MAX_SIMHASH_WEIGHT = 6
# Hamming distances out of 256 bits: similar lines are usually below REACH and very rarely above RADIUS.
LONG_REACH, LONG_RADIUS = 42, 72
SHORT_REACH, SHORT_RADIUS = 62, 84


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add or replace ``n_lines`` and ``n_removed``.

    See ``find_repeated_lines`` for what counts as a duplicate. A null text stays null and has no lines; a text
    with all its lines removed becomes empty. Empty input returns an empty DataFrame.
    """
    annotated, findings_col, n_removed, cleaned_text = _with_removals(docs, options)
    n_lines = (
        F.when(text() == "", 0).otherwise(F.size(F.split(text(), "\n"))).cast("long")
    )
    return annotated.withColumns(
        {"text": cleaned_text, "n_lines": n_lines, "n_removed": n_removed}
    ).drop(findings_col)


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines and drop rows that become blank as a result. Update ``n_chars`` if present."""
    annotated, findings_col, n_removed, cleaned_text = _with_removals(docs, options)
    deduped = annotated.withColumn("text", cleaned_text).filter(
        (n_removed == 0) | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", F.when(n_removed == 0, F.col("n_chars")).otherwise(n_chars)
        )
    return deduped.drop(findings_col)


def find_repeated_lines(
    docs: DataFrame,
    percent: int = 80,
    recall: float = 0.95,
    exhaustive: bool = False,
    task_lines: int = TASK_MEMBERS,
    tile_characters: int = TILE_CHARACTERS,
) -> DataFrame:
    """Return the duplicates to remove (``doc_id``, ``version``, 0-based ``line``), each with its ``kept`` occurrence.

    Edit similarity is one minus the edit distance between two normalised lines divided by the longer length, and
    must be at least ``percent``. Each component keeps its earliest line in the document with the smallest id, null
    ids last. Lines without letters or digits are never removed. Rows with the same id and text are one document.

    Exact duplicates are always found, and there are no false positive links. Lines that differ in an eighth of
    their words become candidates with probability ``recall`` regardless of corpus size, and more similar lines
    with higher probability. ``exhaustive`` compares all lines of similar length instead, which has no false
    negatives but only suits small corpora. Verifying two long lines with the same words in a different order
    takes time proportional to the product of their lengths.
    """
    texts = select_versioned_texts(docs)

    def build() -> DataFrame:
        location = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, "line"
        )
        schema = "doc_id long, version int, line int, node long, low long, size long, fingerprint binary, short string"
        occurrences = materialize(
            map_texts(texts, describe_lines, schema), "occurrences"
        )
        lines = materialize(
            occurrences.groupBy(*LINE_KEY, "size", "fingerprint", "short").count(),
            "lines",
        )
        fetch_texts = partial(_with_texts, occurrences, texts)
        if exhaustive:
            line_components = find_similar_components(
                fetch_texts(lines.select("node")), percent, tile_characters
            )
        else:
            line_components = _link_by_fingerprints(
                lines, fetch_texts, percent, recall, task_lines, tile_characters
            )

        repeated = lines.join(line_components, "node", "left").filter(
            F.col("component").isNotNull() | (F.col("count") > 1)
        )
        repeated = materialize(
            repeated.select(
                *LINE_KEY, F.coalesce("component", "node").alias("component")
            ),
            "repeated",
        )
        duplicates = lookup(occurrences, repeated, LINE_KEY, "inner").select(
            *DOCUMENT_KEY, "line", "component"
        )
        duplicates = materialize(duplicates, "rivals")
        return (
            lookup(
                duplicates,
                duplicates.groupBy("component").agg(F.min(location).alias("kept")),
                ["component"],
            )
            .filter(location != F.col("kept"))
            .select(
                *DOCUMENT_KEY,
                "line",
                F.struct("kept.doc_id", "kept.line").alias("kept"),
            )
        )

    return settled(docs.sparkSession, build)


def describe_lines(block: pa.RecordBatch) -> Columns:
    """Return the location, hash, length, SimHash and normalised text ('' unless short) of each line with words."""
    words = extract_alphanumeric_words(block["text"])
    line_offsets = np.append(
        0, np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    )
    nonempty_lines = np.flatnonzero(np.diff(line_offsets))
    counts = np.diff(line_offsets)[nonempty_lines]
    lines = Words(words.data, words.starts, words.ends, counts_to_offsets(counts))

    data, offsets = from_binary_array(block["text"])
    first_lines = np.flatnonzero(data == ord("\n")).searchsorted(offsets) + np.arange(
        len(offsets)
    )
    rows = np.searchsorted(first_lines, nonempty_lines, "right") - 1
    location = (
        *(block[name].take(rows) for name in DOCUMENT_KEY),
        nonempty_lines - first_lines[rows],
    )
    hashes, sizes = lines.hashes(), _sizes(lines)
    positional_hashes = mix(
        hashes + ranges(np.zeros_like(counts), counts).view(np.uint64) * GOLDEN
    )
    hash_halves = [
        row_sums(half, lines.bounds, np.uint64).view(np.int64)
        for half in (positional_hashes, mix(positional_hashes))
    ]
    is_short = sizes <= SHORT_LENGTH
    word_idx = ranges(lines.bounds[:-1], counts * is_short)
    short_texts = _normalise_lines(
        Words(
            lines.data,
            lines.starts[word_idx],
            lines.ends[word_idx],
            counts_to_offsets(counts * is_short),
        )
    )
    return (
        *location,
        *hash_halves,
        sizes,
        matrix_to_binary(_word_fingerprints(lines, hashes)),
        short_texts,
    )


def _with_removals(
    docs: DataFrame, options: dict
) -> tuple[DataFrame, str, Column, Column]:
    """Return ``docs`` with a findings column, its name, and expressions for the removed line count and cleaned text."""
    removals = (
        find_repeated_lines(docs, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line").alias("lines"))
    )
    annotated, findings_col = join_findings(docs, removals, 4 * F.size("lines"))
    removed = F.col(findings_col)["lines"]

    def filter_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.transform(indices, lambda i: lines[i])

    remaining_text = F.array_join(
        evaluate_once(F.split("text", "\n"), filter_lines), "\n"
    )
    cleaned_text = F.when(removed.isNull(), F.col("text")).otherwise(remaining_text)
    return (
        annotated,
        findings_col,
        F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
        cleaned_text,
    )


def _normalise_lines(lines: Words) -> pa.Array:
    """Join the words of each line with single spaces."""
    separators_and_words = to_binary_array(
        lines.data, np.append(0, np.column_stack([lines.starts, lines.ends]))
    )
    words = separators_and_words.take(np.arange(1, len(separators_and_words), 2))
    return pc.binary_join(
        pa.LargeListArray.from_arrays(lines.bounds, words), b" "
    ).view(pa.string())


def _sizes(lines: Words) -> np.ndarray:
    """Return the character count of each normalised line: its byte length minus UTF-8 continuation bytes."""
    continuation_idx = np.flatnonzero(lines.data.view(np.int8) < -64)
    word_idx = lines.ends.searchsorted(continuation_idx, "right")
    word_idx = word_idx[
        np.append(lines.starts, len(lines.data))[word_idx] < continuation_idx
    ]
    return (
        row_sums(lines.ends - lines.starts + 1, lines.bounds)
        - 1
        - np.diff(word_idx.searchsorted(lines.bounds))
    )


def _word_fingerprints(lines: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each line's distinct words, using character bigrams for scripts without spaces."""
    if (tokens := lines.split_unspaced()) is not lines:
        hashes = tokens.hashes()
        hashes[1:] += mix(hashes[:-1]) * (tokens.starts[1:] == tokens.ends[:-1])
    weights = np.minimum(tokens.ends - tokens.starts, MAX_SIMHASH_WEIGHT).view(
        np.uint64
    )
    features = np.sort(
        offsets_to_row_indices(tokens.bounds).view(np.uint64) << 36
        | hashes >> 32 << 4
        | weights
    )
    features = features[run_start_mask(features)]
    offsets = np.searchsorted(
        features, np.arange(len(tokens.bounds), dtype=np.uint64) << 36
    )
    return row_fingerprints(features << 28, features & 15, offsets, LANES)


def _fingerprint_short_lines(block: pa.RecordBatch) -> Columns:
    """Compute the SimHash of each line's character bigrams, padded at both ends, with its code points as the payload."""
    sizes = pc.utf8_length(block["text"]).to_numpy()
    codepoints = np.zeros((len(block), SHORT_LENGTH + 2), np.uint32)
    encoded = "".join(block["text"].to_pylist()).encode("utf-32-le")
    codepoints[:, 1:-1][np.arange(SHORT_LENGTH) < sizes[:, None]] = np.frombuffer(
        encoded, np.uint32
    )
    bigrams = (codepoints[:, :-1].astype(np.uint64) << 32 | codepoints[:, 1:])[
        np.arange(SHORT_LENGTH + 1) <= sizes[:, None]
    ]
    # Vary the weights so that a line with few features does not tie on many bits.
    fingerprints = row_fingerprints(
        mix(bigrams), 8 + mix(bigrams) % 4, counts_to_offsets(sizes + 1), LANES
    )
    return (
        block["node"],
        matrix_to_binary(fingerprints),
        matrix_to_binary(codepoints[:, 1:-1]),
    )


def _link_by_fingerprints(
    lines: DataFrame,
    fetch_texts: Callable,
    percent: int,
    recall: float,
    task_lines: int,
    tile_characters: int,
) -> DataFrame:
    """Return the ``component`` of each linked ``node``. A short line that could match a long one is treated as both."""

    def find_edges(
        members: DataFrame, count: int, reach: int, radius: int, predicate: Callable
    ) -> DataFrame:
        scheme = BlockingScheme.choose(count, reach, recall, task_lines)
        return find_hamming_edges(
            members, count, scheme, radius, partial(predicate, percent), task_lines
        )

    is_short = F.col("size") <= SHORT_LENGTH
    is_long = 100 * F.col("size") > percent * SHORT_LENGTH
    n_short, n_long = lines.agg(F.count_if(is_short), F.count_if(is_long)).first()
    short_lines = lines.filter(is_short).select("node", F.col("short").alias("text"))
    short_lines = map_texts(
        short_lines,
        _fingerprint_short_lines,
        "node long, fingerprint binary, payload binary",
        1 << 16,
    )
    # Materialize here: two Python steps in one task would double the Python workers on every executor.
    short_lines = materialize(short_lines, "short-lines")
    size_bytes = F.unhex(F.lpad(F.hex("size"), 16, "0"))
    long_lines = lines.filter(is_long).select(
        "node", "fingerprint", size_bytes.alias("payload")
    )

    candidates = assign_neighbourhoods(
        components(
            find_edges(
                long_lines, n_long, LONG_REACH, LONG_RADIUS, _passes_length_filter
            )
        ),
        POOL_LINES,
    )
    long_edges = link_neighbourhoods(
        fetch_texts(candidates),
        partial(_link_similar, percent),
        tile_characters,
        percent,
    )
    return components(
        find_edges(
            short_lines, n_short, SHORT_REACH, SHORT_RADIUS, _texts_are_similar
        ).union(long_edges)
    )


def _passes_length_filter(
    percent: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left = left.view(">u8").ravel()
    right = right.view(">u8").ravel()
    return 100 * np.minimum(left, right) >= percent * np.maximum(left, right)


def _texts_are_similar(percent: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.view(np.uint32)
    right = right.view(np.uint32)
    left_lengths = np.count_nonzero(left, axis=1)
    right_lengths = np.count_nonzero(right, axis=1)
    max_edits = np.maximum(left_lengths, right_lengths) * (100 - percent) // 100
    is_similar = (abs(left_lengths - right_lengths) <= max_edits) & (max_edits > 0)
    is_similar[is_similar] = (
        batch_short_distances(left[is_similar], right[is_similar])
        <= max_edits[is_similar]
    )
    return is_similar


def _with_texts(
    occurrences: DataFrame, texts: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add the normalised ``text``, ``size`` and ``fingerprint`` of each ``node`` to a DataFrame of integer columns.

    Each line is re-read from one of its occurrences, so only the integer columns are sent to the document join.
    """
    node_cols = nodes.columns
    locations = lookup(occurrences, nodes, ["node"], "inner").groupBy(*node_cols)
    locations = locations.agg(
        F.min(F.struct(*DOCUMENT_KEY, "line")).alias("place")
    ).select(*node_cols, "place.*")
    requests = locations.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("line", *node_cols)).alias("wanted")
    )
    annotated, findings_col = join_findings(
        texts, requests, 40 * F.size("wanted"), "inner"
    )
    requests = F.col(findings_col)["wanted"]
    fetched = evaluate_once(
        F.split("text", "\n"),
        lambda lines: F.transform(
            requests, lambda x: x.withField("text", lines[x["line"]])
        ),
    )

    def normalise(block: pa.RecordBatch) -> Columns:
        words = extract_alphanumeric_words(block["text"])
        normalised = _normalise_lines(words)
        fingerprints = _word_fingerprints(words, words.hashes())
        return (
            *block.select(node_cols).columns,
            normalised,
            pc.utf8_length(normalised),
            matrix_to_binary(fingerprints),
        )

    schema = (
        "".join(f"{column} long, " for column in node_cols)
        + "text string, size long, fingerprint binary"
    )
    return map_texts(
        annotated.select(F.inline(fetched)).dropDuplicates(["node"]), normalise, schema
    )


def _link_similar(percent: int, members: pa.Table, labels: np.ndarray) -> None:
    """Verify all pairs within the Hamming radius and update ``labels`` in place.

    Each line is checked against its nearest candidate first, which leaves few cross-component pairs to verify.
    """
    lanes = binary_to_matrix(members["fingerprint"], np.uint64).T.copy()
    lines = members["text"].to_pylist()
    distances = sum(
        np.bitwise_count(lane ^ lane[:, None]).astype(np.uint16) for lane in lanes
    )
    pairs = np.stack(np.nonzero(np.tril(distances <= LONG_RADIUS, -1)))
    sizes, parties = (members[name].to_numpy()[pairs] for name in ("size", "party"))
    needs_check = (parties[0] != parties[1]) | (parties[0] == 0)
    pairs = pairs[
        :, needs_check & (100 * sizes.min(axis=0) >= percent * sizes.max(axis=0))
    ]
    pairs = pairs[:, np.argsort(pairs[0] * (LONG_RADIUS + 1) + distances[tuple(pairs)])]
    is_nearest = run_start_mask(pairs[0])
    judge_pairs(lines, pairs[:, is_nearest], labels, percent)
    remaining_pairs = pairs[:, ~is_nearest & (labels[pairs[0]] != labels[pairs[1]])]
    link_fn = (
        judge_pairs if remaining_pairs.shape[1] <= SMALL_PAIR_COUNT else link_pairs
    )
    link_fn(lines, remaining_pairs, labels, percent)

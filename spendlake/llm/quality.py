"""A fastText-style document quality classifier using supervised subword embeddings.

Each document is represented by the mean embedding of its hashed words, word bigrams and character n-grams, and
a softmax layer maps that mean to class probabilities (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). Training uses a bounded sample of labelled rows. Scoring applies a fixed-size model to
the full text of every document in a single pass, without a shuffle.
"""

from __future__ import annotations

import statistics
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.arrays import (
    GOLDEN,
    counts_to_offsets,
    mix,
    offsets_to_row_indices,
    row_sums,
    to_binary_array,
)
from spendlake.llm.frames import (
    Columns,
    annotate,
    select_versioned_texts,
    map_texts,
    unique_column_name,
)
from spendlake.llm.words import split_on_whitespace, encode_utf8

BUCKET_BITS = 18
CHARACTER_GRAMS = (2, 3, 4)
THRESHOLD = 0.3
EXAMPLES_PER_FETCH = 250
_HASH_MULTIPLIER = np.uint32(GOLDEN >> 32)

Example = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the softmax weights and biases for labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. False when ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    dimensions: int = 8,
    epochs: int = 30,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train the model on ``labels`` (``doc_id``, ``quality`` 0 or 1) with stochastic gradient descent.

    At most ``max_examples`` labelled documents are sampled by a hash of their id, and each is collected to the
    driver as a sparse vector with at most one weight per bucket. Null and conflicting labels are ignored, and
    duplicate rows count once. Training makes ``epochs`` full passes over the sample. With no examples, the model
    scores every document 0.5.
    """
    return fit_sgd(
        _sample_examples(docs, labels, max_examples),
        dimensions,
        epochs,
        learning_rate,
        seed,
    )


def fit_sgd(
    examples: list[Example],
    dimensions: int,
    epochs: int,
    learning_rate: float,
    seed: int,
) -> QualityModel:
    """Minimise cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)
    # Mean pooling shrinks embedding updates by the squared norm of the frequencies, so rescale steps to compensate.
    squared_norms = [
        float(np.square(frequencies, dtype=np.float32).sum()) or 1.0
        for _, _, frequencies in examples
    ]
    median_squared_norm = statistics.median(squared_norms or [1.0])
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    # Writing an embedding back as one opaque element is several times faster than writing its components.
    row_view = embeddings.view(f"V{embeddings[0].nbytes}")
    for step, index in enumerate(order):
        label, buckets, frequencies = examples[index]
        rows, frequencies = embeddings.take(buckets, axis=0), frequencies.astype(
            np.float32
        )
        doc_embedding = frequencies @ rows
        logits = doc_embedding @ weights + biases
        error = (
            learning_rate
            * (1 - step / len(order))
            * (targets[label] - np.exp(logits - np.logaddexp(*logits)))
        )
        rows += np.einsum(
            "i,j->ij",
            frequencies,
            weights @ error / max(median_squared_norm, squared_norms[index]),
        )
        row_view.put(buckets, rows.view(row_view.dtype))
        weights += np.outer(doc_embedding, error) / (
            dimensions + doc_embedding @ doc_embedding
        )
        biases += error / dimensions
    return QualityModel(embeddings, weights, biases)


def score(docs: DataFrame, model: QualityModel, score_col: str = "score") -> DataFrame:
    """Add or replace ``score_col`` with the probability of label 1, based only on each row's text.

    Null text is scored as an empty string. Duplicate rows get identical scores, and empty input returns an
    empty DataFrame.
    """
    # The logits are linear in the mean embedding, so each bucket's log-odds contribution can be precomputed.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
    )
    bias = float(model.biases[1] - model.biases[0])

    def score_batch(texts: pa.Array) -> Columns:
        logit_sums = np.zeros(len(texts))
        feature_counts = np.zeros(len(texts))
        for buckets, offsets in _features(texts):
            logit_sums += row_sums(
                bucket_logits.value.take(buckets), offsets, np.float64
            )
            feature_counts += np.diff(offsets)
        return [
            np.exp(-np.logaddexp(0, -bias - logit_sums / np.maximum(feature_counts, 1)))
        ]

    return annotate(docs, score_batch, f"{score_col} double")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs)
    return (
        score(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and per-text offsets for each feature type."""
    words = split_on_whitespace(texts)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[words.bounds < len(hashes)]] = 0
    # Bigrams are hashed by the difference of their word hashes, so all doubled words share one embedding.
    for feature_hashes in (hashes, mix(hashes - prev_hashes + GOLDEN)):
        yield (feature_hashes >> (64 - BUCKET_BITS)).astype(np.int32), words.bounds

    padding = max(CHARACTER_GRAMS) - 1
    data, _ = encode_utf8(texts, " " * padding, "")
    code_points = np.frombuffer(
        (data.tobytes().decode() + " " * padding).encode("utf-32-le"), np.uint32
    )
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + padding)
    ngrams = code_points[: offsets[-1]] * _HASH_MULTIPLIER
    for size in range(2, padding + 2):
        ngrams = (
            (ngrams ^ (ngrams >> 15)) + code_points[size - 1 : size - 1 + len(ngrams)]
        ) * _HASH_MULTIPLIER
        if size in CHARACTER_GRAMS:
            yield (ngrams >> (32 - BUCKET_BITS)).view(np.int32), offsets


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> list[Example]:
    """Return (label, buckets, relative frequencies) for each sampled document, sorted by ``doc_id``."""
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    grouped_texts = (
        select_versioned_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        keys = [
            offsets_to_row_indices(offsets) << BUCKET_BITS | buckets
            for buckets, offsets in _features(batch["text"])
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        row_indices, buckets = np.divmod(keys, 1 << BUCKET_BITS)
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        frequencies = (counts / row_sums(counts, offsets)[row_indices]).astype(
            np.float16
        )
        return (
            batch["doc_id"],
            batch["label"],
            to_binary_array(buckets.astype(np.int32), offsets),
            to_binary_array(frequencies, offsets),
        )

    schema = "doc_id long, label int, buckets binary, shares binary"
    examples = map_texts(
        grouped_texts.agg(F.max("text").alias("text")), featurize_batch, schema
    )
    rows = sorted(
        examples.repartition(max_examples // EXAMPLES_PER_FETCH + 1).toLocalIterator()
    )
    return [
        (
            row.label,
            np.frombuffer(row.buckets, np.int32),
            np.frombuffer(row.shares, np.float16),
        )
        for row in rows
    ]

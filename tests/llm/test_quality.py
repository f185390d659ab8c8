"""Tests for the quality classifier. All inline texts, including the spam, are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendlake.llm import quality, queries
from spendlake.llm.arrays import GOLDEN, mix
from spendlake.llm.words import split_on_whitespace
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_rows, get_final_plan, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_spammy(text: str) -> str:
    return text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples() -> list[tuple[int, str]]:
    rng = Random(1)
    return [
        (
            doc_id,
            (
                generate_text(rng, 40)
                if doc_id % 2
                else make_spammy(generate_text(rng, 40))
            ),
        )
        for doc_id in range(60)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return quality.train(
        documents(spark, examples),
        make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(60)]),
    )


def reference_feature_buckets(text: str) -> list[int]:
    """Return the hash buckets of a text's words, word bigrams and character n-grams, computed one at a time."""
    word_hashes = [
        int(split_on_whitespace(pa.array([word.decode()])).hashes()[0])
        for word in text.encode().split()
    ]
    bigram_keys = [
        (curr - prev + int(GOLDEN)) % 2**64
        for prev, curr in zip([0, *word_hashes], word_hashes)
    ]
    buckets = [
        hashed >> 64 - quality.BUCKET_BITS
        for hashed in word_hashes + mix(np.array(bigram_keys, np.uint64)).tolist()
    ]
    padded = f"   {text}   "
    for ngram in [
        padded[start : start + size]
        for size in quality.CHARACTER_GRAMS
        for start in range(len(text) + 3)
    ]:
        hashed = 0
        for character in ngram:
            hashed = (
                ((hashed ^ hashed >> 15) + ord(character)) * int(GOLDEN >> 32) % 2**32
            )
        buckets.append(hashed >> 32 - quality.BUCKET_BITS)
    return buckets


def reference_probabilities(
    model: quality.QualityModel, buckets, feature_weights=None
) -> np.ndarray:
    exp_logits = np.exp(
        np.average(model.vectors[buckets].astype(float), 0, feature_weights)
        @ model.weights
        + model.biases
    )
    return exp_logits / exp_logits.sum()


def test_scores_match_softmax_of_averaged_vectors(spark):
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        *(
            rng.normal(size=shape)
            for shape in [(1 << quality.BUCKET_BITS, 4), (4, 2), 2]
        )
    )
    texts = [*EDGE_CASE_TEXTS, "The the THE", generate_text(Random(3), 50)]
    expected = [
        (
            doc_id,
            reference_probabilities(model, reference_feature_buckets(text or ""))[1],
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        quality.score(documents(spark, enumerate(texts), 1), model).select(
            "doc_id", "score"
        ),
        expected,
    )


def test_sgd_step_matches_numerical_gradient():
    buckets = np.array([3, 9])
    feature_weights = np.array([0.25, 0.75])
    trained = quality.fit_sgd(
        [(1, buckets, feature_weights)],
        dimensions=4,
        epochs=1,
        learning_rate=0.5,
        seed=0,
    )
    gradients = np.zeros((2, 4))
    for row, axis in np.ndindex(2, 4):
        perturbed = quality.QualityModel(
            np.zeros((10, 4)), trained.weights, np.zeros(2)
        )
        perturbed.vectors[buckets[row], axis] = 1e-6
        gradients[row, axis] = (
            np.log(2 * reference_probabilities(perturbed, buckets, feature_weights)[1])
            / 1e-6
        )
    assert np.allclose(
        trained.vectors[buckets],
        0.5 * gradients / (feature_weights @ feature_weights),
        atol=1e-5,
    )
    assert (
        np.count_nonzero(trained.vectors.any(axis=1)) == 2
        and trained.biases[1] == -trained.biases[0] > 0
    )


def test_predicts_held_out_labels(spark, sample_dir):
    rows = collect_rows(queries.quality_scores(spark, sample_dir))
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    assert [row[:1] for row in rows] == sorted(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            >= 0.9
        )


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    labels = [(n, n % 2) for n in range(60)] * 2 + [
        (70, 0),
        (70, 1),
        (71, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(
        spark, examples * 2 + [(70, "both"), (71, "neither"), (None, "nobody")], 5
    )
    assert np.array_equal(
        quality.train(docs_df, make_df(spark, LABELS_SCHEMA, labels)).vectors,
        model.vectors,
    )


def test_score_depends_only_on_full_text(spark, model):
    rng = Random(2)
    clean_text = generate_text(rng, 300)
    texts = [
        clean_text,
        clean_text,
        clean_text + " " + make_spammy(generate_text(rng, 100_000)),
        *EDGE_CASE_TEXTS,
    ]
    scores = dict(
        collect_rows(
            quality.score(documents(spark, enumerate(texts)), model).select(
                "doc_id", "score"
            )
        )
    )
    assert scores[0] == scores[1] > 0.9 and scores[2] < 0.1
    assert scores[3] == scores[4] and all(0 <= score <= 1 for score in scores.values())


def test_filter_preserves_accepted_rows_and_scores_once_without_shuffle(
    spark, examples, model
):
    docs_df = documents(spark, examples)
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert_rows(filtered_df, collect_rows(docs_df.filter("doc_id % 2 = 1")))
    plan = get_final_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and plan.count(
        "Exchange"
    ) == get_final_plan(docs_df).count("Exchange")


def test_model_trained_on_empty_input_scores_one_half(spark):
    untrained = quality.train(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert_rows(
        quality.score(documents(spark, [(1, "text")]), untrained).select("score"),
        [(0.5,)],
    )
    assert_rows(quality.score(documents(spark, []), untrained), [])

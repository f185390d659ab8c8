"""Tests for unigram token counts against a dynamic programming reference. Inline texts are synthetic."""

import re
from functools import cache
from random import Random

import pytest
import sentencepiece

from spendlake.llm import queries
from spendlake.llm.token_counts import (
    FALLBACK_PENALTY,
    SCALE,
    count_tokens,
    load_piece_scores,
)
from tests.llm.brute_force import best_segmentation
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows
from tests.support import assert_rows, collect_rows

RESULT_COLUMNS = ["doc_id", "n_pretokens", "n_tokens", "log_probability"]


def compute_token_counts(docs: list[tuple], scores: dict[str, float]) -> list[tuple]:
    piece_scores = {
        piece.encode(): round(score * SCALE) / SCALE for piece, score in scores.items()
    }
    fallback_score = min(piece_scores.values()) - FALLBACK_PENALTY
    segment = cache(
        lambda word: best_segmentation(word.encode(), piece_scores, fallback_score)
    )
    rows = []
    for doc_id, text in docs:
        segmentations = (
            [segment(word) for word in re.findall(" +[^ ]*", f" {text}")]
            if text
            else []
        )
        rows.append(
            (
                doc_id,
                len(segmentations),
                sum(count for _, count in segmentations),
                -float(sum(cost for cost, _ in segmentations)),
            )
        )
    return rows


def test_sample_counts_match_reference_and_approximate_sentencepiece(spark, sample_dir):
    model_file = queries.tokenizer_file(queries.SENTENCEPIECE_FILE)
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = compute_token_counts(docs, load_piece_scores(model_file))
    assert_rows(queries.unigram_token_counts(spark, sample_dir), expected)
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_file=model_file
    ).encode([text for _, text in docs])
    assert sum(row[2] for row in expected) == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.05
    )


def test_handles_ties_unknown_characters_and_edge_case_rows(spark):
    rng = Random(11)
    scores = {
        "a": -1.0,
        "b": -1.0,
        "ab": -2.0,
        "aba": -2.5,
        "baab": -9.0,
        " ": -1.0,
        " a": -1.5,
        "  ": -1.0,
        "é": -3.0,
    }
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aaabb é\nü", k=rng.randint(1, 40))) for _ in range(300)),
        "ab " * 10**6,
    ]
    rows = [*enumerate(texts), (None, "ab"), (None, "ab")]
    assert_rows(
        count_tokens(documents(spark, rows), scores).select(*RESULT_COLUMNS),
        compute_token_counts(rows, scores),
    )


def test_text_without_spaces_is_one_pretoken(spark):
    ((n_pretokens, n_tokens),) = collect_rows(
        count_tokens(documents(spark, [(1, "é" * 100_000)]), {"é": -1.0}).select(
            *RESULT_COLUMNS[1:3]
        )
    )
    assert n_pretokens == 1 and n_tokens == 100_001


def test_long_pretokens_are_segmented_optimally(spark):
    rng = Random(29)
    scores = {
        "a": -1.0,
        "b": -1.0,
        "ab": -2.0,
        "aba": -2.5,
        "baab": -3.0,
        " ": -1.0,
        "  ": -1.0,
        "é\n": -3.0,
    }
    pretokens = [
        "".join(rng.choices(["a", "b", "aba", "é\n", "日"], k=size))
        for size in (600, 5000)
    ]
    texts = [
        *pretokens,
        f"ab {pretokens[0]} a {pretokens[0]}",
        " " * 3000,
        *(("aba" * 700)[:size] for size in (1023, 1024, 2100)),
    ]
    rows = list(enumerate(texts))
    assert_rows(
        count_tokens(documents(spark, rows), scores).select(*RESULT_COLUMNS),
        compute_token_counts(rows, scores),
    )


def test_handles_empty_input(spark):
    assert_rows(count_tokens(documents(spark, []), {}), [])

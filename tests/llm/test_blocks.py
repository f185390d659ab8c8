"""Test that per-text results do not depend on how texts are batched. All texts are synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendlake.llm import crf, line_dedup, pii
from spendlake.llm.decontamination import ItemIndex
from spendlake.llm.words import (
    sort_unique_per_row,
    extract_alphanumeric_words,
    shingles,
    split_on_whitespace,
)
from tests.llm.brute_force import shingle_set
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    "A",
    "@",
    "+1",
    "x" * 100,
    "Ana a@b.example 7",
    generate_text(Random(24), 30),
    "",
]
INDEX = ItemIndex([(1, "one"), (2, TEXTS[-2])], {})
CRF_MODEL = crf.ConditionalRandomField(
    np.random.default_rng(0).normal(size=(len(pii.LABELS), 1 << pii.FEATURE_BITS)),
    np.random.default_rng(1).normal(size=(2, len(pii.LABELS), len(pii.LABELS))),
)


def shingle_sets(texts: list[str]) -> list:
    words = split_on_whitespace(pa.array(texts))
    hashes, offsets = sort_unique_per_row(*shingles(words.hashes(), words.bounds, 5))
    return [row_hashes.tolist() for row_hashes in np.split(hashes, offsets[1:-1])]


def line_prints(texts: list[str]) -> list:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "version": [0] * len(texts), "text": texts}
    )
    lines = list(zip(*(column.tolist() for column in line_dedup.describe_lines(batch))))
    return [[line[1:] for line in lines if line[0] == row] for row in range(len(texts))]


def quotations(texts: list[str]) -> list:
    return INDEX.search(pa.array(texts))[0]


def personal_spans(texts: list[str]) -> list:
    return pii.tag_texts(texts, pii.Tagger(CRF_MODEL, pii.HashedLexicon()))


@pytest.mark.parametrize(
    "compute", [shingle_sets, line_prints, quotations, personal_spans]
)
def test_results_are_independent_of_batching(compute):
    assert [compute([text])[0] for text in TEXTS] == compute(TEXTS)


def test_distinct_shingles_and_words_have_distinct_hashes():
    assert list(map(len, shingle_sets(TEXTS))) == [
        len(shingle_set(text)) for text in TEXTS
    ]
    distinct_words = [
        "a" * length + suffix for length in range(1, 70) for suffix in ("", "b", "\0")
    ]
    assert len(
        set(split_on_whitespace(pa.array([" ".join(distinct_words * 2)])).hashes())
    ) == len(distinct_words)


def test_alphanumeric_words_are_split_on_unicode_punctuation():
    text = "«Olá», DISSE—ele… 日本語。テキスト，中文！１ x_1"
    words = extract_alphanumeric_words(pa.array([text]))
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == re.findall(r"[^\W_]+", text.lower())


def test_scripts_without_spaces_are_split_into_characters():
    words = extract_alphanumeric_words(
        pa.array(["né日本x 한국어", "", "𠀀ก ok"])
    ).split_unspaced()
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [
        "né",
        "日",
        "本",
        "x",
        "한국어",
        "𠀀",
        "ก",
        "ok",
    ] and words.bounds.tolist() == [0, 5, 5, 8]

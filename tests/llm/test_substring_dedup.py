"""Tests for suffix sorting and substring deduplication against brute-force references. Inline texts are synthetic."""

import hashlib
from random import Random

import numpy as np
import pytest

from spendlake.llm import frames, queries
from spendlake.llm.substring_dedup import remove_duplicate_substrings
from spendlake.llm.suffix_array import suffix_array, suffix_ranks
from tests.llm.brute_force import without_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, make_df, collect_rows


def assert_removes(spark, rows: list[tuple], window: int, **options) -> None:
    expected = [
        (*row, *result)
        for row, result in zip(
            rows, without_repeats([text for _, text in rows], window)
        )
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, rows), window, **options)
    assert_rows(deduped_df.select("doc_id", "text", "spans", "kept"), expected)


def test_suffix_array_matches_sorted_suffixes():
    rng = Random(12)
    for size in [*range(1, 40), 243, 1000]:
        for alphabet in ([1], [1, 2], range(1, 257)):
            symbols = rng.choices(alphabet, k=size)
            assert suffix_array(np.array(symbols)).tolist() == sorted(
                range(size), key=lambda start: symbols[start:]
            )


@pytest.mark.usefixtures("like_a_cluster")
def test_distributed_ranks_order_suffixes_by_prefix(spark):
    rng = Random(13)
    strings = [
        rng.choices([1, 1, 1, 2], k=size) for size in (1, 2, 3, 10, 50, 51, 52)
    ] + [[1] * 30] * 2
    rows = [
        (string_id, pos, symbol)
        for string_id, string in enumerate(strings)
        for pos, symbol in enumerate(string)
    ]
    ranks_df = suffix_ranks(
        make_df(spark, "string long, position int, symbol long", rows), depth=9
    )
    prefixes = [
        strings[string_id][pos : pos + 9]
        for _, string_id, pos in collect_rows(
            ranks_df.select("rank", "string", "position")
        )
    ]
    assert len(prefixes) == len(rows) and prefixes == sorted(prefixes)


def test_repeated_substrings_match_brute_force_on_sample(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            docs, without_repeats([text for _, text in docs], 200)
        )
    ]
    assert_rows(queries.repeated_substrings(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_boundary_lengths_overlaps_split_characters_and_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = Random(14)
    passages = [
        "".join(rng.choices("abcdefgh", k=size)) for size in (199, 200, 201, 300)
    ]
    long_text = generate_text(rng, 180_000)
    texts = [
        *[
            f"{delimiter}{passage}{delimiter}"
            for passage in passages[:3]
            for delimiter in "12"
        ],
        *[
            passages[3][:150],
            passages[3][150:],
            passages[3],
            "z" * 200,
            "y" * 201,
            "q" * 70_000,
            "日本" * 200,
        ],
        *[f"{generate_text(rng, 3)}é{long_text[:250]}{suffix}" for suffix in "éèê"],
        *[
            long_text,
            replace_random_words(rng, long_text[-200_000:], 400),
            long_text[500:700] * 3,
            *EDGE_CASE_TEXTS,
        ],
    ]
    duplicate_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    assert_removes(
        spark,
        [
            *enumerate(texts),
            (99, duplicate_text),
            (99, duplicate_text),
            (99, null_id_text + "!"),
            (None, null_id_text),
        ],
        200,
    )


@pytest.mark.parametrize(
    "anchor_sizes",
    [None, [2], []],
    ids=["cut again", "rest in one array", "all in one array"],
)
def test_skewed_anchors_exceeding_shard_size_do_not_affect_results(spark, anchor_sizes):
    rng = Random(15)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(15)] + [
        "c" * 10,
        *EDGE_CASE_TEXTS,
    ]
    assert_removes(
        spark, list(enumerate(texts)), 9, anchor_sizes=anchor_sizes, max_anchor_bytes=40
    )


def test_handles_empty_input(spark):
    assert_removes(spark, [], 200)

"""Tests for benchmark contamination detection. Hand-built items and texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spendlake.llm import decontamination, queries
from spendlake.llm.decontamination import (
    MatchCriteria,
    ItemIndex,
    drop_contaminated,
    find_contamination,
)
from spendlake.llm.frames import Shipped
from spendlake.llm.window_index import HammingIndex
from tests.llm.brute_force import max_shingle_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, make_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 2, 5, 8])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(0)
    fingerprints = rng.integers(0, 1 << 64, 3000, np.uint64)
    sizes = rng.choice([7, 244], 3000)
    noise = rng.permuted(np.arange(64) < rng.integers(0, 11, (3000, 1)), axis=1)
    probes = fingerprints ^ np.packbits(noise).view(np.uint64)
    actual = {
        pair
        for batch in HammingIndex(sizes, fingerprints, radius).near(244, probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(
            *np.nonzero(
                (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
                & (sizes == 244)
            )
        )
    )


@pytest.mark.parametrize("options", [{}, {"index_bytes": 0}])
def test_recall_against_weighted_brute_force(spark, options):
    rng = Random(35)
    prefix = generate_text(rng, 12)
    items = [f"{prefix} {generate_text(rng, rng.randint(8, 70))}" for _ in range(30)]
    quotations = [
        f"{generate_text(rng, 3)} {replace_random_words(rng, item, n_edits)}"
        for n_edits in (1, 1, 2, 2, 3, 4)
        for item in items
    ]
    overlaps = {
        doc_id: max_shingle_overlap(text, items[doc_id % 30], items)
        for doc_id, text in enumerate(quotations)
    }
    docs = documents(spark, enumerate(quotations))
    benchmark = make_df(spark, ITEMS_SCHEMA, [*enumerate(items)])
    matches = collect_rows(
        find_contamination(docs, benchmark, **options).selectExpr(
            "doc_id", "inline(matches)"
        )
    )
    assert all(
        item_id == doc_id % 30 and similarity == pytest.approx(overlaps[doc_id])
        for doc_id, item_id, similarity, _ in matches
    )
    assert (
        len(matches) >= 0.95 * sum(overlap >= 0.8 for overlap in overlaps.values()) > 50
    )


def test_matches_unsegmented_text_and_respects_min_line_words(spark):
    rng = Random(36)
    chinese = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(300))
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, f"{chinese[100:120]}，{chinese[120:140]}"), (2, "which fox\nis red then")],
    )
    docs = documents(spark, enumerate([chinese, chinese[:120], "say which fox"]))
    for options, short_line_matches in (
        ({}, []),
        ({"min_line_words": 1}, [(2, 1.0, 1)]),
    ):
        result_df = find_contamination(docs, benchmark, **options).select(
            "doc_id", "matches"
        )
        assert_rows(result_df, [(0, [(1, 1.0, 100)]), (1, []), (2, short_line_matches)])


@pytest.mark.parametrize("options", [{}, {"index_bytes": 1000}])
def test_truncated_and_edited_quotations_match_brute_force(spark, options):
    rng = Random(26)
    items, quotations = [
        generate_text(rng, size) for size in (15, 18, 22, 27, 33, 41, 51, 60) * 4
    ], []
    for item_id, item in enumerate(items):
        words = item.split()
        n_trimmed = len(words) * 15 // 100
        variants = (
            words[:-n_trimmed],
            words[n_trimmed:],
            [*words[:7], "x", "y", "z", *words[10:]],
            [*words[:7], "x", *words[7:]],
        )
        quotations += [
            (
                item_id,
                " ".join([generate_text(rng, n), *variant, generate_text(rng, n)]),
            )
            for variant in variants
            for n in (0, 9)
        ]
    overlaps = [
        (doc_id, item_id, round(max_shingle_overlap(text, items[item_id]), 9))
        for doc_id, (item_id, text) in enumerate(quotations)
    ]
    expected = [match for match in overlaps if match[2] >= 0.8]
    assert len(quotations) / 2 < len(expected) < len(quotations)
    docs = documents(spark, enumerate(text for _, text in quotations))
    benchmark = make_df(spark, ITEMS_SCHEMA, [*enumerate(items)])
    result_df = find_contamination(docs, benchmark, **options)
    assert_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("first_word"), expected
    )


def test_shingle_counts_are_capped_at_item_frequency():
    rng = Random(27)
    items, texts = (
        [" ".join(rng.choices("aab", k=size)) for size in range(n, n + 20)]
        for n in (5, 20)
    )
    all_matches = ItemIndex(list(enumerate(items)), {}, MatchCriteria(0.6)).verify(
        pa.array(texts), list(range(len(items)))
    )
    for row, text in enumerate(texts):
        overlaps = [round(max_shingle_overlap(text, item), 9) for item in items]
        matches = [
            (item_id, -neg_similarity)
            for neg_similarity, _, match_row, item_id in all_matches
            if match_row == row
        ]
        assert sorted(matches) == [
            pair for pair in enumerate(overlaps) if pair[1] >= 0.6
        ]


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        text.lower() for (text,) in read_table_rows(sample_dir, "benchmark", "text")
    ]
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in docs
    ]
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_detects_lightly_edited_quotations():
    rng = Random(5)
    items = [generate_text(rng, rng.randint(35, 70)) for _ in range(100)]
    texts = [
        f"{generate_text(rng, 30)} {replace_random_words(rng, item, 1)} {generate_text(rng, 30)}"
        for item in items
    ]
    (matches,) = ItemIndex(list(enumerate(items)), {}).search(pa.array(texts))
    # With an edit near either end, windows offset by up to one shingle can tie for the best score.
    for expected_id, ((item_id, similarity, first_word),) in enumerate(matches):
        assert (
            item_id == expected_id
            and 0.8 <= similarity < 1
            and abs(first_word - 30) <= 5
        )


def test_downweights_text_shared_by_many_items(spark):
    rng = Random(6)
    instruction = generate_text(rng, 45)
    items = [
        (item_id, f"{instruction} {generate_text(rng, 7)}") for item_id in range(30)
    ]
    docs = documents(
        spark, enumerate([f"{instruction} {generate_text(rng, 7)}", items[4][1]])
    )
    result_df = find_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, items), index_bytes=4000
    )
    assert_rows(result_df.select("doc_id", "matches"), [(0, []), (1, [(4, 1.0, 0)])])


def test_sharded_index_detects_quotations_of_any_length_and_position(spark):
    rng = Random(7)
    item = generate_text(rng, 30)
    long_item = generate_text(rng, 700)
    line = generate_text(rng, 15)
    null_id_item = generate_text(rng, 30)
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (3, "red fox"),
        (4, f"{line}\n{generate_text(rng, 40)}"),
        (None, null_id_item),
        (6, None),
        (7, "?"),
    ]
    first_half = " ".join(item.split()[:15])
    cases = [
        (
            f"{generate_text(rng, 100_000)} “{item.upper().replace('SS', 'ẞ').replace(' ', ', ')}”",
            [(1, 1.0, 100_000)],
        ),
        (f"{long_item} {item}", [(1, 1.0, 700), (2, 1.0, 0)]),
        ("the red fox", [(3, 1.0, 1)]),
        (line, [(4, 1.0, 0)]),
        (null_id_item, [(None, 1.0, 0)]),
        *[
            (text, [])
            for text in (
                first_half,
                item.removeprefix(first_half),
                " ".join(reversed(item.split())),
                *EDGE_CASE_TEXTS,
            )
        ],
    ]
    docs = documents(spark, [(None, text) for text, _ in cases * 2], 1)
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    assert_rows(
        find_contamination(docs, benchmark, index_bytes=2500).select("text", "matches"),
        cases * 2,
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert_rows(
        clean_df.select("text"), [(text,) for text, matches in cases * 2 if not matches]
    )


def test_large_benchmark_is_indexed_only_on_executors(spark, monkeypatch):
    def ship_bitmap_only(session, model):
        assert isinstance(model, np.ndarray), "an index was built outside the tasks"
        return Shipped(session, model)

    monkeypatch.setattr(decontamination, "Shipped", ship_bitmap_only)
    rng = Random(28)
    items = [(item_id, generate_text(rng, 30)) for item_id in range(20)]
    docs = documents(spark, enumerate([generate_text(rng, 30), items[7][1]]))
    result_df = find_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, items), index_bytes=1000
    )
    assert_rows(result_df.select("doc_id", "matches"), [(0, []), (1, [(7, 1.0, 0)])])


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    assert_rows(
        drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [])), collect_rows(docs)
    )
    assert_rows(
        find_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "one")])
        ),
        [],
    )

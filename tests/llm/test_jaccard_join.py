"""Tests for the Jaccard similarity join against brute force. Hand-built texts are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from spendlake.llm import clustering, frames, jaccard_join, queries
from spendlake.llm.arrays import counts_to_offsets, mix
from spendlake.llm.jaccard_join import drop_near_duplicates, jaccard_components
from spendlake.llm.signature_tree import SignatureTree
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_signature_tree_prunes_most_pairs_without_false_negatives(percent):
    rng = Random(percent)
    base_sets = [
        rng.sample(range(10**6), rng.choice([1, 3, 20, 200])) for _ in range(30)
    ]
    sets = [
        set(rng.sample(base, len(base) - rng.randint(0, len(base) // 5)))
        for base in base_sets * 7
    ]
    tokens = np.concatenate(
        [np.sort(mix(np.array(list(token_set), np.uint64))) for token_set in sets]
    )
    tree = SignatureTree(
        tokens, counts_to_offsets(np.array([len(token_set) for token_set in sets]))
    )
    candidates = [
        tuple(sorted(pair)) for pair in tree.candidates(percent, np.arange(len(sets)))
    ]
    pairs = list(combinations(range(len(sets)), 2))
    similar = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert (
        similar
        and similar <= set(candidates)
        and len(candidates) == len(set(candidates)) < len(pairs) / 20
    )
    assert not list(tree.candidates(percent, np.zeros(len(sets), np.int64)))


def test_sample_components_match_brute_force(spark, sample_dir):
    expected = brute_force.jaccard_components(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicate_components(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_handles_thresholds_transitive_matches_edge_cases_and_multi_tile_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BUCKET_SHINGLES", 500)
    rng = Random(3)
    base = generate_text(rng, 120)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [
        *[numbered(0, 104), numbered(0, 84), numbered(200, 304), numbered(200, 283)],
        *[numbered(1000 + 10 * step, 1104 + 10 * step) for step in range(12)],
        *[replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(120)],
        *[f"{boilerplate} {generate_text(rng, rng.randint(0, 20))}" for _ in range(40)],
        *[
            long_text,
            replace_random_words(rng, long_text, 500),
            "A b\tC",
            "a  B\nc",
            "É",
            "é",
            "a b c d e",
            "a b c d",
            "x " * 50,
            "x " * 9,
        ],
        *[
            "y" * 999 + "a",
            "y" * 999 + "b",
            "a\N{NO-BREAK SPACE}b",
            "a b",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    components_df = jaccard_components(documents(spark, rows), tile_shingles=1500)
    assert_rows(
        components_df.select(*RESULT_COLUMNS), brute_force.jaccard_components(rows)
    )


def test_keeps_one_unchanged_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = (numbered(start, start + 50) for start in (0, 100, 200))
    rows = [
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (3, text_a + " more"),
        (2, text_b),
        (None, text_c),
        (5, None),
        (6, None),
        (6, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, text_a), (2, text_b), (None, text_c), (5, None), (6, None)],
    )


def test_unique_texts_do_not_trigger_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 20 * frames.ROW_BYTES)
    monkeypatch.setattr(
        frames, "screen", lambda *_: pytest.fail("the texts were joined by a shuffle")
    )
    rng = Random(6)
    texts = [generate_text(rng, 100) for _ in range(200)]
    rows = list(enumerate([*texts, texts[0], replace_random_words(rng, texts[1], 1)]))
    assert_rows(
        jaccard_components(documents(spark, rows)).select(*RESULT_COLUMNS),
        brute_force.jaccard_components(rows),
    )


def test_incidental_shared_phrases_do_not_merge_clusters_into_one_neighbourhood(
    spark, monkeypatch
):
    rng, texts, sizes = Random(7), [], []
    for i in range(300):
        text, (prefix, suffix) = generate_text(rng, 150), (
            numbered(5 * j, 5 * j + 5) for j in (i, i + 1)
        )
        texts += [f"{prefix} {text} {suffix}", f"{text} one", f"{text} two"]

    def link_and_record_sizes(members, *args):
        sizes.extend(
            row["count"] for row in members.groupBy("neighbourhood").count().collect()
        )
        return clustering.link_neighbourhoods(members, *args)

    monkeypatch.setattr(jaccard_join, "link_neighbourhoods", link_and_record_sizes)
    components_df = jaccard_components(documents(spark, enumerate(texts)))
    assert_rows(
        components_df.select("doc_id", "component_id"),
        [(doc_id, doc_id // 3 * 3) for doc_id in range(len(texts))],
    )
    assert max(sizes) < len(texts) / 4


def test_handles_empty_corpus(spark):
    assert_rows(jaccard_components(documents(spark, [])), [])

"""Tests for fuzzy line deduplication against brute force. Hand-built texts are synthetic."""

import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from spendlake.llm import frames, queries
from spendlake.llm.edit_distance import (
    SHORT_LENGTH,
    edit_distance,
    batch_short_distances,
    within_distance,
)
from spendlake.llm.edit_join import link_pairs
from spendlake.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    find_repeated_lines,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, make_df, collect_rows


def brute_force_components(lines: list[str]) -> dict[int, int]:
    def is_similar(a: int, b: int) -> bool:
        return 5 * edit_distance(lines[a], lines[b]) <= max(
            len(lines[a]), len(lines[b])
        )

    line_ids = range(len(lines))
    return brute_force.connected_components(
        line_ids, [pair for pair in combinations(line_ids, 2) if is_similar(*pair)]
    )


@pytest.mark.parametrize("alphabet", ["abé", "ab  "])
def test_edit_distance_matches_brute_force(alphabet):
    rng = Random(19)
    for _ in range(500):
        left, right = (
            "".join(rng.choices(alphabet, k=rng.randint(0, 70))) for _ in range(2)
        )
        distance = brute_force.edit_distance(left, right)
        assert edit_distance(left, right) == distance
        assert all(
            min(edit_distance(left, right, limit), limit + 1)
            == min(distance, limit + 1)
            for limit in (3, 30)
        )
        assert within_distance(left, right, distance) and not within_distance(
            left, right, distance - 1
        )


def test_batch_short_distances_match_brute_force():
    rng = Random(29)
    pairs = [
        [rng.choices([1, 2, 70_000], k=rng.randint(0, SHORT_LENGTH)) for _ in range(2)]
        for _ in range(500)
    ]
    padded = np.array(
        [
            [codepoints + [0] * (SHORT_LENGTH - len(codepoints)) for codepoints in pair]
            for pair in pairs
        ],
        np.uint32,
    )
    assert batch_short_distances(padded[:, 0], padded[:, 1]).tolist() == [
        brute_force.edit_distance(*pair) for pair in pairs
    ]


def test_within_distance_is_exact_for_long_lines():
    rng = Random(20)
    line = generate_text(rng, 1500)
    edited = replace_random_words(rng, line, 60)
    distance = edit_distance(line, edited)
    assert within_distance(line, edited, distance) and not within_distance(
        line, edited, distance - 1
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_groups_match_brute_force(spark):
    rng = Random(21)
    bases = [generate_text(rng, 40) for _ in range(12)]
    lines = [
        replace_random_words(rng, base, rng.randint(0, 3))
        for base in bases * 10 + bases[:1] * 80
    ]
    lines += [" ".join(rng.sample(base.split(), 40)) for base in bases]
    rng.shuffle(lines)
    components = brute_force_components(lines)
    assert len(set(components.values())) < len(set(lines)) / 2
    duplicates_df = find_repeated_lines(
        documents(spark, enumerate(lines)), tile_characters=3000
    )
    assert_rows(
        duplicates_df.selectExpr("doc_id", "kept.doc_id AS first"),
        [pair for pair in components.items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("options", [{}, {"tile_characters": 2000}])
def test_exhaustive_search_matches_at_threshold_for_any_edit_position(spark, options):
    # Each synthetic line is deliberately corrupted with the maximum allowed number of edits, or one more.
    rng, lines = Random(25), []
    for size, extra_edits, edit, spacing in product(
        (5, 19, 64, 65, 129, 330), (0, 1), ("", "x", "x{}"), range(4)
    ):
        line = rng.choices("abcdefghijklmnopé日本", k=size)
        n_edits = size // (4 if edit == "x{}" else 5) + extra_edits
        evenly_spaced = [i * size // n_edits for i in range(n_edits)]
        scattered = rng.sample(range(size), n_edits)
        positions = (
            range(n_edits),
            range(size - n_edits, size),
            evenly_spaced,
            scattered,
        )[spacing]
        lines += [
            "".join(line),
            "".join(
                edit.format(char) if i in positions else char
                for i, char in enumerate(line)
            ),
        ]
    expected = [
        pair for pair in brute_force_components(lines).items() if pair[0] != pair[1]
    ]
    assert len(expected) == len(lines) // 4
    duplicates_df = find_repeated_lines(
        documents(spark, enumerate(lines)), exhaustive=True, **options
    )
    assert_rows(duplicates_df.selectExpr("doc_id", "kept.doc_id AS first"), expected)


def test_sample_recall_against_exhaustive_search(spark, sample_dir):
    lines = {
        line
        for (text,) in read_table_rows(sample_dir, "documents", "text")
        for line in text.lower().split("\n")
    }
    docs = documents(
        spark,
        enumerate(sorted({" ".join(re.findall(r"[^\W_]+", line)) for line in lines})),
    )
    actual, expected = (
        {
            row[0]
            for row in collect_rows(find_repeated_lines(docs, exhaustive=exhaustive))
        }
        for exhaustive in (False, True)
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 100


def test_handles_short_lines_unsegmented_lines_and_cluster_exceeding_task_size(spark):
    rng = Random(30)
    chinese = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(120))
    base = generate_text(rng, 60)
    pairs = [
        ("subscribe now", "subscribed now!"),
        ("copyright", "copyrights"),
        (chinese, chinese[:50] + chinese[53:]),
    ]
    lines = [
        *(line for pair in pairs for line in pair),
        "copy",
        "cops",
        *(replace_random_words(rng, base, 1) for _ in range(400)),
    ]
    duplicates_df = find_repeated_lines(
        documents(spark, enumerate(lines)), task_lines=40
    )
    expected = [
        (1, 0),
        (3, 2),
        (5, 4),
        *((doc_id, 8) for doc_id in range(9, len(lines))),
    ]
    assert_rows(duplicates_df.selectExpr("doc_id", "kept.doc_id AS first"), expected)


def test_preserves_blank_lines_and_first_occurrences_in_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = Random(22)
    long_line = generate_text(rng, 50_000)
    line = generate_text(rng, 2000)
    reversed_line = " ".join(reversed(line.split()))
    cases = [
        (2, "Accept cookies!\n\n---\nown\r\nOWN", "\n---\nown\r", 5, 2),
        *[(1, "accept  COOKIES\n\n---\n", "accept  COOKIES\n\n---\n", 4, 0)] * 2,
        (2, "second text\naccept cookies", "second text", 2, 1),
        (None, "“Accept” cookies\nunnamed", "unnamed", 2, 1),
        (3, "again\n" * 30_000, "again\n", 30_001, 29_999),
        (4, long_line, long_line, 1, 0),
        (5, replace_random_words(rng, long_line, 20), "", 1, 1),
        (6, None, None, 0, 0),
        (7, "", "", 0, 0),
        (8, f"{line}\n{reversed_line}", f"{line}\n{reversed_line}", 2, 0),
    ]
    deduped_df = dedup_lines(documents(spark, [case[:2] for case in cases], 8))
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"),
        [(case[0], *case[2:]) for case in cases],
    )


def test_drops_rows_left_blank_and_updates_n_chars(spark):
    rows = [
        (1, "one\ntwo", 7),
        (2, "two\n\none", 8),
        (3, "one\nthree", 9),
        (4, None, None),
        (5, " ", 1),
    ]
    deduped_df = drop_repeated_lines(
        make_df(spark, "doc_id long, text string, n_chars long", rows)
    )
    assert_rows(deduped_df, [rows[0], (3, "three", 5), *rows[3:]])


def test_sample_dedup_removes_duplicates_and_retains_most_distinct_lines(
    spark, sample_dir
):
    def normalise_lines(texts) -> list[str]:
        lines = (
            " ".join(re.findall(r"[^\W_]+", line.lower()))
            for text in texts
            for line in text.split("\n")
        )
        return [line for line in lines if line]

    before = set(
        normalise_lines(
            text for (text,) in read_table_rows(sample_dir, "documents", "text")
        )
    )
    after = normalise_lines(
        row[3] for row in collect_rows(queries.deduplicated_lines(spark, sample_dir))
    )
    assert set(after) < before and len(after) == len(set(after)) > 0.9 * len(before)


def test_shared_bound_pruning_preserves_components_for_lines_with_common_passage():
    rng = Random(31)
    passage = generate_text(rng, 30)
    lines = [
        f" {passage} ".join(generate_text(rng, rng.randint(1, 9)) for _ in range(2))
        for _ in range(80)
    ]
    labels = np.arange(len(lines))
    link_pairs(lines, np.array(list(combinations(labels, 2))).T, labels, 80)
    assert dict(enumerate(labels.tolist())) == brute_force_components(
        lines
    ) and 1 < len(set(labels)) < len(lines)


def test_handles_empty_corpus(spark):
    assert_rows(dedup_lines(documents(spark, [])), [])

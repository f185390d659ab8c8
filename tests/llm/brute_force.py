"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations, groupby


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted([find_root(left), find_root(right)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def jaccard_components(docs: list[tuple], percent: int = 80) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= percent * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in connected_components(shingles, edges).items()
    ]


def max_shingle_overlap(text: str, item: str, benchmark: Sequence[str] = ()) -> float:
    """Return the item's maximum shingle containment in any item-length window, IDF-weighted if given a benchmark."""

    def count_shingles(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def sum_weights(shingles: Counter) -> float:
        return sum(
            n * (math.log1p(len(corpus) / frequencies[shingle]) if corpus else 1)
            for shingle, n in shingles.items()
        )

    text_words, item_words, *corpus = (
        re.findall(r"[^\W_]+", raw.lower()) for raw in (text, item, *benchmark)
    )
    item_shingles = count_shingles(item_words)
    frequencies = Counter(shingle for doc in corpus for shingle in count_shingles(doc))
    return max(
        sum_weights(count_shingles(text_words[i : i + len(item_words)]) & item_shingles)
        for i in range(len(text_words))
    ) / sum_weights(item_shingles)


def without_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicated substrings and return the removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
                ),
            )
        )
    return results


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], list(rules).index(span[0])))


def best_segmentation(
    word: bytes, piece_scores: dict[bytes, float], fallback_score: float
) -> tuple[float, int]:
    """Return the negated score and token count of the most likely segmentation, breaking ties by fewest tokens."""
    best = [(0.0, 0)] + [(math.inf, 0)] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(max(end - 64, 0), end):
            score = piece_scores.get(
                word[start:end], fallback_score if end - start == 1 else -math.inf
            )
            best[end] = min(best[end], (best[start][0] - score, best[start][1] + 1))
    return best[-1]


def sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return each sequence's length from (sequence, offset, length) tuples, asserting its segments are contiguous."""
    lengths = []
    for _, segments in groupby(sorted(placements), key=lambda segment: segment[0]):
        total_length = 0
        for _, offset, length in segments:
            assert offset == total_length
            total_length += length
        lengths.append(total_length)
    return lengths

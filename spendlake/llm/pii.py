"""Detect PII with regex patterns and a skip-chain conditional random field (CRF).

Regexes match well-formed addresses and numbers. The CRF (Sutton and McCallum, "Collective Segmentation and
Labeling of Distant Entities in Information Extraction", 2004) adds names, secrets and malformed numbers.
Chain edges link adjacent tokens and skip edges link distant tokens that are equal or similar, so evidence from
one mention propagates to the others in the document. A token with no uppercase letter, digit or @ is a CRF node
only if it follows a cue word, is a proper noun or is similar to a node in the same text; the rest are treated as
non-PII. A lexicon tells the CRF which words are too common to be names or secrets. Detection needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm import crf
from spendlake.llm.arrays import (
    GOLDEN,
    counts_to_offsets,
    find_sorted,
    offsets_to_row_indices,
    ranges,
    run_offsets,
)
from spendlake.llm.frames import Columns, Shipped, annotate, bounded_sample, text
from spendlake.llm.lexicon import Lexicon
from spendlake.llm.pii_examples import (
    STRONG_CUE_WORDS,
    CUE_WORDS,
    generate_synthetic_examples,
)
from spendlake.llm.pii_patterns import BASE_KINDS, Span, base_spans, digits
from spendlake.llm.words import Words, hash_spans

LABELS = (None, *BASE_KINDS, "name", "secret")
FEATURE_BITS = 15
SIMILAR_DIGITS = 7
CUE_WINDOW = 3
UNKNOWN, COMMON, RARE, PROPER = range(4)
SMALL, CAPITAL, DIGIT, AT, DOT, DASH, PLUS, JOINER = (1 << bit for bit in range(8))
_PUNCTUATION_CLASSES = {
    "@": AT,
    ".": DOT,
    "-": DASH,
    "+": PLUS,
    "_": JOINER,
    "/": JOINER,
    "%": JOINER,
}
_LENGTH_BIN_EDGES = np.array([2, 3, 4, 5, 7, 9, 11, 14, 20, 30])
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def _character_class(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else SMALL
    return DIGIT if "0" <= character <= "9" else _PUNCTUATION_CLASSES.get(character, 0)


_CHARACTER_CLASSES = np.array(
    [_character_class(chr(code)) for code in range(1 << 16)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(1 << 16)], np.uint16
)


class HashedLexicon:
    """A lookup table from word hash to lexicon category."""

    def __init__(self, lexicon: Lexicon = Lexicon()):
        hashed = [
            _word_hashes(words)
            for words in (lexicon.common, lexicon.rare, lexicon.proper)
        ]
        self._hashes, first_indices = np.unique(
            np.concatenate(hashed), return_index=True
        )
        self._kinds = np.append(
            np.repeat([COMMON, RARE, PROPER], list(map(len, hashed)))[first_indices],
            UNKNOWN,
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return self._kinds[find_sorted(self._hashes, unique_hashes)][inverse]


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and the lexicon it was trained with."""

    field: crf.ConditionalRandomField
    kinds: HashedLexicon


def train(
    examples: Sequence[tuple[str, Sequence[Span]]], lexicon: Lexicon = Lexicon()
) -> Tagger:
    """Train the CRF on texts with annotated spans."""
    texts = [doc_text for doc_text, _ in examples]
    hashed_lexicon = HashedLexicon(lexicon)
    tokens = Tokens(texts, hashed_lexicon)
    graph = tokens.graph(list(map(base_spans, texts)))
    labels = tokens.labels([spans for _, spans in examples])
    return Tagger(
        crf.fit(graph, labels, len(LABELS), 1 << FEATURE_BITS), hashed_lexicon
    )


def train_on_corpus(
    docs: DataFrame,
    lexicon: Lexicon = Lexicon(),
    n_examples: int = 1500,
    excerpt_length: int = 2000,
    seed: int = 0,
) -> Tagger:
    """Train the CRF on synthetic mentions inserted into excerpts of at most ``n_examples`` documents."""
    n_offsets = F.greatest(F.length("text") - excerpt_length, F.lit(0)) + 1
    excerpt = F.substring("text", F.pmod(F.hash("text"), n_offsets) + 1, excerpt_length)
    excerpts = docs.select(text().alias("text")).select(
        F.xxhash64("text").alias("key"), excerpt.alias("excerpt")
    )
    source_texts = sorted(
        {
            row["excerpt"]
            for row in bounded_sample(
                excerpts, "key", docs.count(), n_examples
            ).collect()
        }
    )
    return train(
        generate_synthetic_examples(source_texts, n_examples, seed, lexicon), lexicon
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace each row's ``spans``: ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_pattern``.

    All regex matches are retained, and the CRF only adds spans that do not overlap them. Spans are sorted by
    start offset, then by kind in ``LABELS`` order. Null and empty texts have no spans. Duplicate rows get
    identical spans, and empty input returns an empty DataFrame.
    """
    model = Shipped(docs.sparkSession, tagger)

    def tag_batch(texts: pa.Array) -> Columns:
        return [tag_texts(texts.to_pylist(), model.value)]

    return annotate(docs, tag_batch, f"spans {_SPANS_SCHEMA}")


def redact_text() -> Column:
    """Return ``text`` with each of its ``spans`` replaced by a ``<kind>`` placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring("text", acc["end"] + 1, span["start"] - acc["end"])
        redacted = F.concat(
            acc["done"], preceding_text, F.lit("<"), span["kind"], F.lit(">")
        )
        return F.struct(
            redacted.alias("done"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr("text", acc["end"] + 1))

    initial_state = F.struct(F.lit("").alias("done"), F.lit(0).alias("end"))
    return F.aggregate("spans", initial_state, redact_span, append_remainder)


def tag_texts(
    texts: list[str], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII spans of each text, merging adjacent tokens with the same label into one span."""
    tokens = Tokens(texts, tagger.kinds)
    pattern_spans = [base_spans(doc_text) for doc_text in texts]
    graph = tokens.graph(pattern_spans)
    labels = np.where(
        tokens.labels(pattern_spans) == 0,
        tagger.field.marginals(graph).argmax(axis=0),
        0,
    )
    left, right = graph.edges[0]
    continues_span = np.zeros(len(labels) + 1, bool)
    continues_span[right] = labels[left] == labels[right]
    first_nodes = np.flatnonzero((labels > 0) & ~continues_span[:-1])
    last_nodes = np.flatnonzero((labels > 0) & ~continues_span[1:])

    spans_by_text = [[(*span, True) for span in spans] for spans in pattern_spans]
    for first, last in zip(first_nodes.tolist(), last_nodes.tolist()):
        row = tokens.rows[first]
        start, end = (
            [tokens.starts[first], tokens.ends[last]] - tokens.offsets[row]
        ).tolist()
        spans_by_text[row].append((LABELS[labels[first]], start, end, False))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_text]


class Tokens:
    """A tokenized batch of texts.

    Tokens are alphanumeric runs joined by single punctuation characters. ``nodes`` indexes the tokens in the CRF.
    """

    def __init__(self, texts: Sequence[str], hashed_lexicon: HashedLexicon):
        joined = "\n\n".join(["", *texts, ""]).encode("utf-32-le")
        code_points = np.minimum(np.frombuffer(joined, np.uint32), 0xFFFF).astype(
            np.uint16
        )
        self.offsets = (
            counts_to_offsets(np.array([len(doc_text) + 2 for doc_text in texts])) + 2
        )
        self.classes = _CHARACTER_CLASSES.take(code_points)
        in_token = self.classes & (SMALL | CAPITAL | DIGIT) != 0
        in_token[1:-1] |= (
            (self.classes[1:-1] != 0)
            & in_token[2:]
            & (in_token[:-2] | (self.classes[1:-1] == PLUS))
        )
        self.words = Words.of(code_points, self.offsets, in_token)
        self.shapes = np.bitwise_or.reduceat(self.classes * in_token, self.words.starts)
        self.hashes = hash_spans(
            _LOWERCASE_TABLE.take(code_points).view(np.uint8),
            2 * self.words.starts,
            2 * self.words.ends,
        )
        self.keys, self.cued, self.kinds = (
            self._mention_keys(),
            self._after_cues(),
            hashed_lexicon.of(self.hashes),
        )
        is_candidate = (self.shapes & (CAPITAL | DIGIT | AT) != 0) | (
            self.kinds == PROPER
        )
        self.nodes = np.flatnonzero(self._similar_to(self.cued | is_candidate))
        self.starts, self.ends = (
            self.words.starts[self.nodes],
            self.words.ends[self.nodes],
        )
        self.rows = offsets_to_row_indices(
            np.searchsorted(self.nodes, self.words.bounds)
        )

    def labels(self, spans_by_text: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert the spans of each text to one label index per node."""
        labels = np.zeros(len(self.nodes), np.int64)
        for offset, spans in zip(self.offsets.tolist(), spans_by_text):
            for kind, start, end in spans:
                overlap = slice(
                    self.ends.searchsorted(offset + start, "right"),
                    self.starts.searchsorted(offset + end),
                )
                labels[overlap] = LABELS.index(kind)
        return labels

    def graph(self, pattern_spans: Sequence[Sequence[Span]]) -> crf.Graph:
        return crf.Graph(
            self._features(pattern_spans), [self._chain_edges(), self._skip_edges()]
        )

    def _after_cues(self) -> np.ndarray:
        """Return a mask of tokens at most ``CUE_WINDOW`` positions after a strong cue word in the same text."""
        follows_cue = np.zeros(len(self.hashes), bool)
        rows = offsets_to_row_indices(self.words.bounds)
        cues = np.flatnonzero(np.isin(self.hashes, _word_hashes(STRONG_CUE_WORDS)))
        follows_cue[
            ranges(
                cues + 1,
                np.minimum(self.words.bounds[rows[cues] + 1] - cues - 1, CUE_WINDOW),
            )
        ] = True
        return follows_cue

    def _similar_to(self, mask: np.ndarray) -> np.ndarray:
        return find_sorted(np.sort(self.keys[mask]), self.keys) >= 0

    def _features(self, pattern_spans: Sequence[Sequence[Span]]) -> np.ndarray:
        shape = self.shapes[self.nodes].astype(np.int64)
        length = self.ends - self.starts
        length_bin = np.searchsorted(_LENGTH_BIN_EDGES, length, "right")
        coarse_shape = shape & (SMALL | CAPITAL | DIGIT)
        dot_positions = np.flatnonzero(self.classes == DOT)
        n_dots = np.minimum(
            dot_positions.searchsorted(self.ends)
            - dot_positions.searchsorted(self.starts),
            4,
        )
        numeric_lengths = np.where(
            self.shapes & DIGIT, np.minimum(self.words.ends - self.words.starts, 15), 0
        )
        cue_hashes = _word_hashes(CUE_WORDS)

        def get_context(values: np.ndarray, offset: int) -> np.ndarray:
            positions = self.nodes + offset
            in_bounds = (positions >= self.words.bounds[self.rows]) & (
                positions < self.words.bounds[self.rows + 1]
            )
            return values.take(positions, mode="clip") * in_bounds

        def get_separator(positions: np.ndarray) -> np.ndarray:
            is_separator = self.classes[positions] & (SMALL | CAPITAL | DIGIT) == 0
            return (
                np.minimum(self.words.data[positions], 255).astype(np.int64)
                * is_separator
            )

        cue_ids = [
            find_sorted(cue_hashes, get_context(self.hashes, -lag)) + 1
            for lag in range(CUE_WINDOW + 1)
        ]
        leading_separators = get_separator(self.starts - 2) << 8 | get_separator(
            self.starts - 1
        )
        category = self.kinds[self.nodes]
        category_and_case = self.kinds << 2 | self.shapes & (SMALL | CAPITAL)
        left_context = get_context(category_and_case, -1) * (
            self.starts - get_context(self.words.ends, -1) == 1
        )
        right_context = get_context(category_and_case, 1) * (
            get_context(self.words.starts, 1) - self.ends == 1
        )
        observations = [
            category,
            category << 4 | left_context,
            category << 4 | right_context,
            category << 8 | cue_ids[1],
            category << 1 | self.cued[self.nodes],
            0,
            length_bin,
            shape,
            shape << 4 | length_bin,
            n_dots,
            self.labels(pattern_spans),
            leading_separators,
            get_separator(self.ends),
            get_context(self.shapes, -1),
            get_context(self.shapes, 1),
            get_context(numeric_lengths, -1) << 8
            | get_context(numeric_lengths, 0) << 4
            | get_context(numeric_lengths, 1),
            *cue_ids,
            (cue_ids[2] << 8 | cue_ids[1]) << 16 | leading_separators,
            (cue_ids[3] << 8 | cue_ids[2]) << 8 | get_context(self.shapes, -1),
            # Without this feature, repeats of an ordinary word can reinforce each other and be tagged as a name.
            self._similar_to(self.cued)[self.nodes] & (coarse_shape == SMALL),
        ]
        keys = [
            (np.int64(value) << 3 | coarse_shape) << 5 | template
            for template, value in enumerate(observations)
        ]
        return (np.stack(keys).view(np.uint64) * GOLDEN >> 64 - FEATURE_BITS).view(
            np.int64
        )

    def _chain_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Link consecutive nodes on the same line that are separated by spaces or parentheses.

        Lowercase tokens only link to other lowercase tokens, since one that follows a capitalised name is not
        part of that name.
        """
        separators = (
            self.words.data[self.ends[:-1]],
            self.words.data[self.starts[1:] - 1],
        )
        is_adjacent = (self.starts[1:] - self.ends[:-1] <= 2) & np.isin(
            separators, list(b" ()")
        ).all(axis=0)
        is_lowercase = self.shapes[self.nodes] & (CAPITAL | DIGIT | AT) == 0
        left = np.flatnonzero(is_adjacent & (is_lowercase[:-1] == is_lowercase[1:]))
        return left, left + 1

    def _skip_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Link each repeated mention to its previous and first occurrences."""
        keys = self.keys[self.nodes]
        order = np.argsort(keys, kind="stable")
        group_offsets = run_offsets(keys[order])
        positions = np.arange(len(order))
        group_starts = group_offsets[offsets_to_row_indices(group_offsets)]
        after_first = np.flatnonzero(positions > group_starts)
        after_second = np.flatnonzero(positions > group_starts + 1)
        return (
            order[np.append(after_first - 1, group_starts[after_second])],
            order[np.append(after_first, after_second)],
        )

    def _mention_keys(self) -> np.ndarray:
        """Return a grouping key per token, shared by similar tokens in the same text.

        Tokens are similar if they differ only in case, are numbers with the same trailing digits, or if one is
        an email address and the other is its local part.
        """
        keys = self.hashes.copy()
        starts = self.words.starts
        ends = self.words.ends
        at_positions = np.flatnonzero(self.classes == AT)
        email_tokens = np.flatnonzero(self.shapes & AT)
        if len(email_tokens):
            email_starts = starts[email_tokens]
            lowercased = _LOWERCASE_TABLE.take(self.words.data).view(np.uint8)
            keys[email_tokens] = hash_spans(
                lowercased,
                2 * email_starts,
                2 * at_positions[at_positions.searchsorted(email_starts)],
            )
        is_number = self.shapes & (SMALL | CAPITAL | AT) == 0
        for token in np.flatnonzero(is_number & (ends - starts >= SIMILAR_DIGITS)):
            number = (
                self.words.data[starts[token] : ends[token]]
                .tobytes()
                .decode("utf-16-le")
            )
            keys[token] = xxhash.xxh3_64_intdigest(
                digits(number)[-SIMILAR_DIGITS:].encode()
            )
        return keys + offsets_to_row_indices(self.words.bounds).view(np.uint64) * GOLDEN


def _word_hashes(words: Sequence[str]) -> np.ndarray:
    """Return the sorted token hashes of the given lowercase words."""
    offsets = 2 * counts_to_offsets(np.array([len(word) for word in words]))
    return np.sort(
        hash_spans(
            np.frombuffer("".join(words).encode("utf-16-le"), np.uint8),
            offsets[:-1],
            offsets[1:],
        )
    )

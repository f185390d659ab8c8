"""Count tokens under a unigram model by running the Viterbi algorithm over a trie.

A unigram tokenizer picks the segmentation whose pieces have the highest total score. The forward score of
a prefix does not depend on what follows it, so each task inserts the distinct pre-tokens of a block of text
into a trie and scores every node once. Terminal nodes then hold the token counts, and a document's count is
the sum over its pre-tokens. Pre-tokens too long to benefit from the trie are scored individually.
No shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from spendlake.llm.arrays import (
    find_sorted,
    from_binary_array,
    ranges,
    row_sums,
    run_offsets,
    to_binary_array,
)
from spendlake.llm.frames import BLOCK_BYTES, Columns, Shipped, annotate
from spendlake.llm.words import encode_utf8

TRIE_DEPTH = 1024
FALLBACK_PENALTY = 10.0
# A path's cost is packed into one integer: its negated score in units of 1 / SCALE, times STEPS, plus its token count.
SCALE, STEPS = 1 << 20, 1 << 12


@dataclass(frozen=True)
class Unigram:
    """A vocabulary stored as a byte trie. Edge ``256 * state + byte`` at ``edges[i]`` leads to state ``i + 1``."""

    edges: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, scores: Mapping[str, float]) -> Unigram:
        """Build the trie from piece log-probabilities. Out-of-vocabulary bytes become low-scoring fallback tokens."""
        fallback_score = min(scores.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback_score for byte in range(256)}
        pieces.update({piece.encode(): score for piece, score in scores.items()})
        piece_costs = np.array(
            [round(-score * SCALE) * STEPS + 1 for score in pieces.values()]
        )
        edges = []
        costs = [np.zeros(1, np.int64)]
        first_parent = 0
        first_node = 1
        for parents, labels, completed_indices, terminals in _build_trie_levels(
            *from_binary_array(pa.array(list(pieces)))
        ):
            edges.append((first_parent + parents) * 256 + labels)
            costs.append(np.zeros(len(parents), np.int64))
            costs[-1][terminals] = piece_costs[completed_indices]
            first_parent = first_node
            first_node = first_node + len(parents)
        return cls(np.concatenate(edges), np.concatenate(costs))


def load_piece_scores(model_file: str) -> dict[str, float]:
    """Load the pieces of a SentencePiece model with their log-probabilities.

    A BPE model stores ranks instead. Its pieces are assigned probabilities by rank using Zipf's law,
    so token counts only approximate those of the model's own merge procedure.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(scores) + 1)]
    return {
        model.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zip(piece_ids, scores)
    }


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_pretokens``, ``n_tokens`` and the ``log_probability`` of the best segmentation to every row.

    As in SentencePiece, each text gets a leading space, and a pre-token is a run of spaces plus the following
    word, of any length. Ties are broken by fewest tokens. Null and empty texts have no tokens. Existing columns
    with the output names are overwritten, duplicate rows get the same counts, and empty input returns an empty
    DataFrame.
    """
    model = Shipped(docs.sparkSession, Unigram.of(scores))

    def compute_counts(texts: pa.Array) -> Columns:
        data, offsets = encode_utf8(texts, " ", "")
        pretoken_offsets = _pretoken_bounds(data, offsets)
        pretokens = to_binary_array(data, pretoken_offsets).dictionary_encode()
        costs = _score_pretokens(pretokens.dictionary, model.value)[
            :, pretokens.indices.to_numpy()
        ]
        doc_offsets = np.searchsorted(pretoken_offsets, offsets)
        is_nonempty = np.diff(offsets) > 1
        neg_log_prob, n_tokens = (
            row_sums(component, doc_offsets) * is_nonempty for component in costs
        )
        return np.diff(doc_offsets) * is_nonempty, n_tokens, -neg_log_prob / SCALE

    return annotate(
        docs,
        compute_counts,
        "n_pretokens long, n_tokens long, log_probability double",
        BLOCK_BYTES,
    )


def _pretoken_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _score_pretokens(pretokens: pa.Array, model: Unigram) -> np.ndarray:
    """Return the negated score and token count of each pre-token's best segmentation."""
    is_short = pc.binary_length(pretokens).to_numpy() <= TRIE_DEPTH
    path_costs = np.zeros((2, len(pretokens)), np.int64)
    path_costs[:, is_short] = np.divmod(
        _terminal_costs(*from_binary_array(pretokens.filter(is_short)), model), STEPS
    )
    if not is_short.all():
        path_costs[:, ~is_short] = np.transpose(
            list(_score_long_pretokens(pretokens.filter(~is_short).to_pylist(), model))
        )
    return path_costs


def _score_long_pretokens(
    pretokens: list[bytes], model: Unigram
) -> Iterator[tuple[int, int]]:
    """Apply the ``_terminal_costs`` recurrence to one pre-token at a time, using Python integers to avoid overflow."""
    radix = max(map(len, pretokens)) + 1
    transitions = {edge: state for state, edge in enumerate(model.edges.tolist(), 1)}
    costs = [cost and cost // STEPS * radix + 1 for cost in model.costs.tolist()]
    for pretoken in pretokens:
        forward_cost, matches = 0, []
        for byte in pretoken:
            matches.append((0, forward_cost))
            matches = [
                (child, prefix_cost)
                for state, prefix_cost in matches
                if (child := transitions.get(state * 256 + byte))
            ]
            forward_cost = min(
                [
                    prefix_cost + costs[state]
                    for state, prefix_cost in matches
                    if costs[state]
                ]
            )
        yield divmod(forward_cost, radix)


def _build_trie_levels(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Insert strings into a trie, one level at a time.

    Yields the parent and byte of each new node, the indices of strings ending at this level, and their terminal nodes.
    """
    lengths = np.diff(offsets)
    active_indices = np.flatnonzero(lengths)
    nodes = np.zeros(len(active_indices), np.int64)
    for depth in range(lengths.max(initial=0)):
        edges, nodes = np.unique(
            nodes * 256 + data[offsets[active_indices] + depth], return_inverse=True
        )
        is_terminal = lengths[active_indices] == depth + 1
        yield edges >> 8, edges & 255, active_indices[is_terminal], nodes[is_terminal]
        active_indices = active_indices[~is_terminal]
        nodes = nodes[~is_terminal]


def _terminal_costs(
    data: np.ndarray, offsets: np.ndarray, model: Unigram
) -> np.ndarray:
    """Return the cost of the best segmentation of each string.

    Each node tracks its partial matches: the state of a partly matched piece and the forward cost before
    that piece. A child extends its parent's matches by its own byte and starts a new match.
    """
    costs = np.zeros(len(offsets) - 1, np.int64)
    states = np.zeros(1, np.int64)
    prefix_costs = np.zeros(1, np.int64)
    match_offsets = np.array([0, 1])
    for parents, labels, completed_indices, terminals in _build_trie_levels(
        data, offsets
    ):
        n_inherited = np.diff(match_offsets)[parents]
        inherited = ranges(match_offsets[parents], n_inherited)
        nodes = np.repeat(np.arange(len(parents)), n_inherited)
        states = find_sorted(model.edges, states[inherited] * 256 + labels[nodes]) + 1
        active = np.flatnonzero(states)
        states = states[active]
        prefix_costs = prefix_costs[inherited[active]]
        match_offsets = run_offsets(nodes[active])
        piece_costs = model.costs[states]
        path_costs = np.where(
            piece_costs != 0, prefix_costs + piece_costs, np.iinfo(np.int64).max
        )
        forward_costs = np.minimum.reduceat(path_costs, match_offsets[:-1])
        costs[completed_indices] = forward_costs[terminals]
        states = np.insert(states, match_offsets[1:], 0)
        prefix_costs = np.insert(prefix_costs, match_offsets[1:], forward_costs)
        match_offsets += np.arange(len(match_offsets))
    return costs

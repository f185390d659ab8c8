"""Align the output of two tokenizers, A and B, on the same texts, and count token id co-occurrences.

Each text is split into groups at the byte offsets where both tokenizers end a token. A link is the pair of tokens
that ends a group. Most groups have one token on each side, and the mapping from an A id to the B id with the same
bytes is precomputed. These plain links are therefore identified by their A id alone and are counted in a dense
vector the size of A's vocabulary. Only the remaining, irregular links are shuffled as pairs.

When two tokens end at the same offset, one is a suffix of the other. For any corpus, the number of distinct pairs
is therefore roughly bounded by the total bytes in both vocabularies, so the counts are small enough to broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spendlake.llm.arrays import (
    counts_to_offsets,
    find_sorted,
    from_binary_array,
    ranges,
    row_sums,
    to_binary_array,
)
from spendlake.llm.frames import (
    Columns,
    Shipped,
    annotate,
    map_batches,
    unique_column_name,
)
from spendlake.llm.tokenization import WordwiseEncoder, byte_alphabet
from spendlake.llm.words import encode_utf8

BLOCK_BYTES = 1 << 21
SPACE_SIGN = "\N{LOWER ONE EIGHTH BLOCK}"
_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, groups string, plain binary, irregular binary"
)
_SCORES_SCHEMA = "n_links long, n_best long, count_sum long"


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model that prepends a space to each text (B).

    ``identity`` maps each A id to the B id with the same bytes, or -1. Special tokens are encoded as plain text.
    """

    def __init__(self, bpe_file: str, sentencepiece_file: str):
        config = json.loads(Path(bpe_file).read_text(encoding="utf-8")) | {
            "added_tokens": []
        }
        self._a = WordwiseEncoder(json.dumps(config))
        self._b = PieceEncoder(sentencepiece_file)
        vocabulary = config["model"]["vocab"]
        alphabet = byte_alphabet()
        a_bytes = [
            token.translate(alphabet).encode("latin-1")
            for token in sorted(vocabulary, key=vocabulary.get)
        ]
        b_ids = {token: token_id for token_id, token in enumerate(self._b.token_bytes)}
        self.identity = np.array([b_ids.get(token, -1) for token in a_bytes], np.int32)
        self.n_b_ids = len(self._b.token_bytes)
        self.id_type, self.pair_type = map(
            np.min_scalar_type, (len(a_bytes), len(a_bytes) * self.n_b_ids)
        )
        self._sizes = [
            np.array(list(map(len, tokens)), np.int32)
            for tokens in (a_bytes, self._b.token_bytes)
        ]
        id_strings = [
            f"{token_id},".rjust(8, "\0")
            for token_id in range(max(len(a_bytes), self.n_b_ids))
        ]
        self._numerals = np.frombuffer("".join(id_strings).encode(), np.uint64)
        self._numeral_sizes = np.array(
            [8 - id_string.count("\0") for id_string in id_strings], np.uint8
        )

    def align(self, texts: pa.Array) -> Columns:
        """Compute the columns that ``align_tokens`` adds."""
        b_ids, b_offsets = self._b.encode(texts)
        prefixed = pc.binary_join_element_wise(
            pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type)
        )
        a_ids, a_offsets = self._a.encode(
            pc.if_else(np.diff(b_offsets) > 0, prefixed, pa.scalar("", texts.type))
        )

        a_ends, b_ends = (
            np.cumsum(sizes.take(ids))
            for sizes, ids in zip(self._sizes, (a_ids, b_ids))
        )
        boundary_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        boundary_flags[a_ends] = 1
        b_last_idx = np.flatnonzero(boundary_flags.take(b_ends))
        boundary_flags[b_ends] = 2
        a_last_idx = np.flatnonzero(boundary_flags.take(a_ends) == 2)
        group_offsets = a_last_idx.searchsorted(a_offsets)

        a_links = a_ids.take(a_last_idx)
        b_links = b_ids.take(b_last_idx)
        is_plain = self.identity.take(a_links) == b_links
        irregular_idx = np.flatnonzero(~is_plain)
        pairs = a_links.take(irregular_idx).astype(
            np.int64
        ) * self.n_b_ids + b_links.take(irregular_idx)
        pair_offsets = irregular_idx.searchsorted(group_offsets)
        return (
            *map(np.diff, (a_offsets, b_offsets, group_offsets)),
            self._spell(a_ids, b_ids, a_last_idx, b_last_idx, a_offsets + b_offsets),
            to_binary_array(
                a_links[is_plain].astype(self.id_type), group_offsets - pair_offsets
            ),
            to_binary_array(pairs.astype(self.pair_type), pair_offsets),
        )

    def _spell(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        a_last_idx: np.ndarray,
        b_last_idx: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups to a string, using a lookup table of NUL-padded decimal ids."""
        group_ends = a_last_idx + b_last_idx + 1
        a_side_ends = group_ends - np.diff(b_last_idx, prepend=-1)
        deltas = np.zeros(offsets[-1] + 1, np.int8)
        deltas[a_side_ends + 1], deltas[group_ends + 1] = 1, -1
        is_b = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        ids = np.empty(offsets[-1], np.intp)
        ids[np.flatnonzero(~is_b)], ids[np.flatnonzero(is_b)] = a_ids, b_ids

        chars = self._numerals.take(ids).view(np.uint8)
        non_empty = np.diff(offsets) > 0
        separators = chars[7::8]
        (
            separators[a_side_ends],
            separators[group_ends],
            separators[offsets[1:][non_empty] - 1],
        ) = (ord("|"), ord(";"), 0)
        sizes = row_sums(self._numeral_sizes.take(ids), offsets) - non_empty
        serialized = np.frombuffer(chars.tobytes().translate(None, b"\0"), np.uint8)
        return to_binary_array(serialized, counts_to_offsets(sizes)).view(pa.string())


class PieceEncoder:
    """Produces the same ids as SentencePiece, but encodes each distinct word in a block only once."""

    def __init__(self, model_file: str):
        self._model = model = SentencePieceProcessor(model_file=model_file)
        self.token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_SIGN, " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
        if any(b" " in token.lstrip(b" ") for token in self.token_bytes):
            raise ValueError(
                "the model must have no piece that reaches from one word into the next"
            )
        self._spellings = pa.array(self.token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and row offsets. A text gets no ids unless they decode to a space plus that text."""
        data, offsets = encode_utf8(texts, " ", "")
        is_boundary = np.append(
            np.diff((data == 32).view(np.int8), prepend=0) > 0, True
        )
        # A lone space cannot be encoded, so a trailing space stays with the preceding word.
        is_boundary[offsets[1:] - 1], is_boundary[offsets] = False, True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._model.encode(
            pc.binary_slice(words.dictionary, 1, len(data)).to_pylist(), num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        starts = counts_to_offsets(list(map(len, encoded)))

        decoded, ends = from_binary_array(self._spellings.take(ids))
        is_lossy = pc.not_equal(
            to_binary_array(decoded, ends[starts]), words.dictionary
        ).to_numpy(zero_copy_only=False)
        word_ids = words.indices.to_numpy()
        row_offsets = word_offsets.searchsorted(offsets)
        is_lossless = row_sums(is_lossy.take(word_ids), row_offsets) == 0
        sizes = np.diff(starts).take(word_ids) * np.repeat(
            is_lossless, np.diff(row_offsets)
        )
        return ids.take(ranges(starts.take(word_ids), sizes)), counts_to_offsets(
            row_sums(sizes, row_offsets)
        )


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide link counts per id pair. ``is_best`` flags the most frequent pair for each B id, including ties."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    counts: np.ndarray

    @property
    def is_best(self) -> np.ndarray:
        max_counts = np.zeros(self.b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, self.b_ids, self.counts)
        return self.counts == max_counts[self.b_ids]

    def to_arrow(self) -> pa.Table:
        """Return the counts as an Arrow table for building a mapping between the vocabularies."""
        return pa.table(
            {
                "a_id": self.a_ids,
                "b_id": self.b_ids,
                "count": self.counts,
                "is_best": self.is_best,
            }
        )


def align_tokens(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Encode each row's full ``text``, prefixed with a space, with both tokenizers and add or replace these columns.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups. ``groups`` lists all ids like ``a1,a2|b1;a3|b2,b3``.
    ``plain`` and ``irregular`` hold the links, packed for ``count_links`` and ``score_links``.

    A text that is null or empty, or that B cannot encode losslessly, gets zero counts and empty values. Duplicate
    rows are preserved, and empty input produces empty output. No shuffle is required.
    """
    shared_aligner = Shipped(docs.sparkSession, aligner)
    return annotate(
        docs,
        lambda texts: shared_aligner.value.align(texts),
        _ALIGNMENT_SCHEMA,
        BLOCK_BYTES,
    )


def parse_groups(column: str = "groups") -> Column:
    """Parse serialized groups into an array of structs with the id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(*(side_ids.alias(name) for side_ids, name in zip(ids, "ab")))

    return F.transform(F.array_remove(F.split(column, ";"), ""), parse_group)


def count_links(aligned: DataFrame, aligner: Aligner) -> LinkCounts:
    """Count links in all rows, including duplicates. Persist ``aligned`` first, as it is scanned once per link type."""
    identity = aligner.identity
    n_b_ids = aligner.n_b_ids
    id_type = aligner.id_type
    pair_type = aligner.pair_type
    n_a_ids = len(identity)

    def count_plain(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_a_ids, np.int64)
        for batch in batches:
            counts += np.bincount(
                from_binary_array(batch["plain"], id_type)[0], minlength=n_a_ids
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    def count_irregular(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield pc.value_counts(
                from_binary_array(batch["irregular"], pair_type)[0].astype(np.int64)
            ).flatten()

    def aggregate(column: str, count_fn) -> Sequence[np.ndarray]:
        partial = map_batches(aligned.select(column), count_fn, "key long, n long")
        return [
            values.to_numpy()
            for values in partial.groupBy("key")
            .sum("n")
            .toArrow()
            .sort_by("key")
            .columns
        ]

    (ids, id_counts), (pairs, pair_counts) = aggregate("plain", count_plain), aggregate(
        "irregular", count_irregular
    )
    a_ids, b_ids = np.divmod(pairs, n_b_ids)
    return LinkCounts(
        np.append(ids, a_ids),
        np.append(identity[ids], b_ids),
        np.append(id_counts, pair_counts),
    )


def score_links(aligned: DataFrame, aligner: Aligner, links: LinkCounts) -> DataFrame:
    """Add or replace ``n_links``, ``n_best`` and ``count_sum``, which score each row's links by corpus frequency.

    ``n_best`` counts the links whose pair is the most frequent for its B id, including ties, and ``count_sum`` sums
    the pair counts of the row's links. Pairs missing from ``links`` count as 0.
    """
    id_type = aligner.id_type
    pair_type = aligner.pair_type
    is_plain = aligner.identity[links.a_ids] == links.b_ids
    values = np.stack([links.is_best, links.counts])
    by_id = np.zeros((2, len(aligner.identity)), np.int64)
    by_id[:, links.a_ids[is_plain]] = values[:, is_plain]
    pairs, order = np.unique(
        (links.a_ids * aligner.n_b_ids + links.b_ids)[~is_plain], return_index=True
    )
    by_pair = np.pad(values[:, ~is_plain][:, order], ((0, 0), (0, 1)))
    lookup_tables = Shipped(
        aligned.sparkSession, (by_id, pairs.astype(pair_type), by_pair)
    )

    def score_batch(plain: pa.Array, irregular: pa.Array) -> pa.Array:
        by_id, pairs, by_pair = lookup_tables.value
        (ids, offsets), (keys, key_offsets) = from_binary_array(
            plain, id_type
        ), from_binary_array(irregular, pair_type)
        encoded_keys = pa.array(keys).dictionary_encode()
        pair_idx = find_sorted(pairs, encoded_keys.dictionary.to_numpy()).take(
            encoded_keys.indices.to_numpy()
        )
        sums = [
            row_sums(id_scores.take(ids), offsets)
            + row_sums(pair_scores.take(pair_idx), key_offsets)
            for id_scores, pair_scores in zip(by_id, by_pair)
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets + key_offsets), *sums], field_names
        )

    field_names = [field.split()[0] for field in _SCORES_SCHEMA.split(", ")]
    temp_col = unique_column_name(aligned)
    scored = aligned.withColumn(
        temp_col, F.arrow_udf(score_batch, _SCORES_SCHEMA)("plain", "irregular")
    )
    return scored.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)

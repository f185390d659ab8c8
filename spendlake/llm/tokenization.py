"""Encode documents into chunks of token ids with a byte-level BPE tokenizer stored as ``tokenizers`` JSON."""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendlake.llm.arrays import (
    counts_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    ranges,
    to_binary_array,
)
from spendlake.llm.frames import BLOCK_BYTES, Columns, Shipped, map_texts, text
from spendlake.llm.words import encode_utf8

LONG_WORD = 256
WORDS_PER_CHUNK = 1 << 15
# The pre-tokenization pattern that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each row's text, append ``eos_token_id``, and split only sequences longer than ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Only a document's first chunk can be shorter than ``max_tokens``. Null or empty text produces just
    the EOS token; duplicate rows produce duplicate chunks.
    """
    encoder = Shipped(
        docs.sparkSession,
        WordwiseEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_block(block: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(block["text"])
        ids = np.insert(ids, offsets[1:], eos_token_id)
        token_counts = np.diff(offsets) + 1
        n_chunks = -(-token_counts // max_tokens)
        rows = offsets_to_row_indices(counts_to_offsets(n_chunks))
        chunk_indices = ranges(np.zeros_like(n_chunks), n_chunks)
        ends = token_counts[rows] - (n_chunks[rows] - 1 - chunk_indices) * max_tokens
        lengths = np.minimum(ends, max_tokens)
        return (
            block["doc_id"].take(rows),
            chunk_indices,
            ends - lengths,
            lengths,
            to_binary_array(ids, counts_to_offsets(lengths)),
        )

    texts = docs.select(F.col("doc_id").cast("long"), text().alias("text"))
    return map_texts(
        texts,
        tokenize_block,
        "doc_id long, piece int, start long, length long, ids binary",
        BLOCK_BYTES,
    )


class WordwiseEncoder:
    """Produces the same ids as ``tokenizers``, but encodes each distinct word in a block only once.

    A space followed by a visible character always starts a new token, so texts can safely be split
    there. Latin-script words use ``tiktoken`` with the same vocabulary, which is several times faster.
    The rest, where the two libraries' Unicode tables or added tokens matter, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE without a normalizer or a prefix space"
            )
        added_tokens = [token["content"] for token in spec["added_tokens"]]
        alphabet = byte_alphabet()
        ranks = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in added_tokens
        }
        self._general = Tokenizer.from_str(tokenizer_json)
        self._latin = tiktoken.Encoding(
            "latin",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        added_lead_bytes = [token.encode()[0] for token in added_tokens]
        # In UTF-8, non-ASCII whitespace starts with one of four lead bytes, and Latin script ends at lead byte C9.
        self._is_visible = np.arange(256) > 32
        self._is_latin = np.arange(256) <= 0xC9
        self._is_visible[[0xC2, 0xE1, 0xE2, 0xE3, *added_lead_bytes]] = self._is_latin[
            added_lead_bytes
        ] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = encode_utf8(texts, "", "")
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids, token_starts, token_counts = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        index_chunks = np.array_split(
            word_indices, len(word_indices) // WORDS_PER_CHUNK + 1
        )
        expanded_ids = np.concatenate(
            [
                ids[ranges(token_starts[indices], token_counts[indices])]
                for indices in index_chunks
            ]
        )
        return (
            expanded_ids,
            counts_to_offsets(token_counts[word_indices])[
                np.searchsorted(word_offsets, offsets)
            ],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        is_word_start[spaces] = self._is_visible[data[spaces + 1]]
        return is_word_start

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of all words, with each word's start offset and token count."""
        data, offsets = from_binary_array(words)
        use_fast_path = (
            self._word_starts(data)[offsets[:-1]]
            & (np.diff(offsets) > 1)
            & (np.diff(offsets) <= LONG_WORD)
        )
        use_fast_path[
            np.searchsorted(offsets, np.flatnonzero(~self._is_latin[data]), "right") - 1
        ] = False
        fast_data, fast_offsets = from_binary_array(words.filter(use_fast_path))
        ids = self._latin.encode_to_numpy(
            fast_data.tobytes().decode(), disallowed_special=()
        )
        fast_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), fast_offsets
        )
        fallback_words = words.filter(~use_fast_path).to_pylist()
        fallback_ids = [
            self._general.encode(word, add_special_tokens=False).ids
            for word in fallback_words
        ]

        token_starts, token_counts = np.empty((2, len(words)), np.int32)
        token_counts[use_fast_path], token_counts[~use_fast_path] = np.diff(
            fast_offsets
        ), list(map(len, fallback_ids))
        token_starts[use_fast_path], token_starts[~use_fast_path] = (
            fast_offsets[:-1],
            len(ids) + counts_to_offsets(token_counts[~use_fast_path])[:-1],
        )
        return (
            np.append(ids, np.fromiter(chain.from_iterable(fallback_ids), "<u4")),
            token_starts,
            token_counts,
        )


def byte_alphabet() -> dict[int, int]:
    """Map a byte-level vocabulary's code points from U+0100 up back to bytes. Printable bytes represent themselves."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}

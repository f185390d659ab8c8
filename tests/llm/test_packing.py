"""Tests for tokenization, chunking and sequence packing. Hand-built texts are synthetic."""

import math
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendlake.llm import queries
from spendlake.llm.packing import assemble_sequences, place_pieces
from spendlake.llm.tokenization import WordwiseEncoder, tokenize_and_chunk
from tests.llm.brute_force import sequence_lengths
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.tokenizer_file(queries.BPE_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_wordwise_encoding_matches_full_text_encoding(tokenizer_file, encode):
    rng = Random(16)
    fragments = [
        *"    \n\n\t\r'.<1a\0\x1c\x85\xa0 　éß日🙂ǅ²",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
        "x" * 300,
        "2024",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)]
    token_ids, offsets = WordwiseEncoder(
        Path(tokenizer_file).read_text(encoding="utf-8")
    ).encode(pa.array(texts))
    assert [
        text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(encode, texts))


def test_sample_is_chunked_correctly_and_packed_within_one_percent_of_lower_bound(
    spark, sample_dir, encode
):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = np.array([*encode(text), 0], "<u4")
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % 2048 + 1, len(token_ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    rows = collect_rows(queries.packed_sequences(spark, sample_dir))
    assert [row[:5] for row in rows] == sorted(expected)
    lengths = sequence_lengths(
        [
            (sequence_id, offset, length)
            for _, _, _, length, _, sequence_id, offset in rows
        ]
    )
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )


def test_document_tokens_round_trip_through_packed_sequences(
    spark, tokenizer_file, encode
):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " a" * 7, " a" * 8, generate_text(Random(17), 20_000)]
        ),
        (None, "unnamed"),
    ]
    sequences = assemble_sequences(
        place_pieces(
            tokenize_and_chunk(documents(spark, rows * 2), tokenizer_file, 8), 8
        )
    )
    tokens_by_doc = defaultdict(list)
    for _, token_bytes, chunks in collect_rows(sequences):
        for offset, length, doc_id, start in chunks:
            tokens_by_doc[doc_id] += enumerate(
                np.frombuffer(token_bytes, "<u4")[offset : offset + length].tolist(),
                start,
            )
    assert {doc_id: sorted(tokens) for doc_id, tokens in tokens_by_doc.items()} == {
        doc_id: sorted([*enumerate([*encode(text), 0])] * 2) for doc_id, text in rows
    }


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("lengths", "expected"),
    [
        ([], []),
        ([1] * 30_001, [1] + [100] * 300),
        ([60, 70, 80, 40, 30, 20] * 200, [100] * 600),
    ],
    ids=["nothing", "one hot length", "each piece takes its tightest gap"],
)
def test_finds_optimal_packings(spark, lengths, expected):
    chunks_df = make_df(
        spark,
        "length int, size string, row string, offset string",
        [(length, "a", "b", "c") for length in lengths],
    )
    placements = collect_rows(
        place_pieces(chunks_df, 100).select("sequence_id", "offset", "length")
    )
    assert sorted(sequence_lengths(placements)) == expected


def test_sequence_count_is_within_one_percent_of_best_fit_decreasing(spark):
    rng, bin_capacities = Random(37), []
    lengths = [min(int(rng.lognormvariate(4.2, 0.8)) + 1, 256) for _ in range(1500)]
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in bin_capacities if capacity >= length), default=256
        )
        if best_fit < 256:
            bin_capacities.remove(best_fit)
        bin_capacities.append(best_fit - length)
    placements_df = place_pieces(
        make_df(spark, "length int", zip(lengths)), 256
    ).select("sequence_id", "offset", "length")
    packed_lengths = sequence_lengths(collect_rows(placements_df))
    assert (
        max(packed_lengths) <= 256
        and sum(packed_lengths) == sum(lengths)
        and len(packed_lengths) <= 1.01 * len(bin_capacities)
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(make_df(spark, "length int", [(None,), (0,), (5,), (6,)]), 5)

"""Test token alignment against both tokenizer libraries run on full texts. Inline texts are synthetic."""

import hashlib
from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spendlake.llm import queries
from spendlake.llm.alignment import (
    Aligner,
    align_tokens,
    count_links,
    parse_groups,
    score_links,
)
from spendlake.runtime import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_rows

TOKENIZER_FILES = [queries.BPE_FILE, queries.SENTENCEPIECE_FILE]


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return Aligner(*map(queries.tokenizer_file, TOKENIZER_FILES))


def reference_alignment_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    bpe_file, sp_file = map(queries.tokenizer_file, TOKENIZER_FILES)
    bpe = Tokenizer.from_file(bpe_file)
    sp = SentencePieceProcessor(model_file=sp_file)
    bpe.encode_special_tokens = True

    def align_text(text: str) -> list:
        a, b = bpe.encode(f" {text}", add_special_tokens=False), sp.encode(text)
        pieces = sp.id_to_piece(b)
        piece_bytes = [
            (
                bytes([int(p[1:-1], 16)])
                if p.startswith("<0x")
                else p.replace("▁", " ").encode()
            )
            for p in pieces
        ]
        if b"".join(piece_bytes) != f" {text}".encode():
            return []
        a, tokenizations = a.ids, (a.tokens, piece_bytes)
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in tokenizations
        )
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (a[a_ends[x] : a_ends[y]], b[b_ends[x] : b_ends[y]])
            for x, y in zip(boundaries, boundaries[1:])
        ]

    return [align_text(text) if text else [] for text in texts]


def written(groups: list) -> str:
    return ";".join(
        "|".join(",".join(map(str, token_ids)) for token_ids in group)
        for group in groups
    )


def reference_alignment_stats(corpus: list[list]) -> list[tuple]:
    links = [[(a[-1], b[-1]) for a, b in groups] for groups in corpus]
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(doc_links),
            sum(counts[link] == max_counts[link[1]] for link in doc_links),
            sum(counts[link] for link in doc_links),
        )
        for groups, doc_links in zip(corpus, links)
    ]


def test_aligns_edge_case_texts_individually_and_in_batch(aligner):
    rng = Random(33)
    fragments = [
        *"ab  \n\t\r'.é日🙂\0\xa0",
        "the",
        "'s",
        "123",
        "<|endoftext|>",
        "</s>",
        "<unk>",
        "<0x41>",
        " " * 17,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)
    ] + ["a▁b", "▁", " ", "", "a "]
    expected = list(map(written, reference_alignment_groups(texts)))
    assert aligner.align(pa.array(texts))[3].to_pylist() == expected
    assert [
        aligner.align(pa.array([text]))[3][0].as_py() for text in texts[-50:]
    ] == expected[-50:]


def test_sample_alignment_matches_reference(spark, sample_dir):
    ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    corpus = reference_alignment_groups(texts)
    digests = [
        hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
        for groups in corpus
    ]
    expected = [
        (doc_id, *stats, digest)
        for doc_id, stats, digest in zip(
            ids, reference_alignment_stats(corpus), digests
        )
    ]
    assert_rows(queries.token_alignment(spark, sample_dir), expected)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "texts",
    [
        [*EDGE_CASE_TEXTS * 2, "a▁b", "x" * 5000, generate_text(Random(34), 30_000)],
        [None],
        [],
    ],
)
def test_link_counts_and_scores_handle_edge_cases_and_ties(spark, aligner, texts):
    corpus = reference_alignment_groups(texts)
    aligned_df = materialize(
        align_tokens(documents(spark, [(None, text) for text in texts]), aligner),
        "aligned",
    )
    links = count_links(aligned_df, aligner)
    expected_counts = Counter((a[-1], b[-1]) for groups in corpus for a, b in groups)
    assert {
        (row["a_id"], row["b_id"]): row["count"] for row in links.to_arrow().to_pylist()
    } == expected_counts
    stat_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    expected = [
        (*stats, groups)
        for stats, groups in zip(reference_alignment_stats(corpus), corpus)
    ]
    assert_rows(
        score_links(aligned_df, aligner, links).select(*stat_columns, parse_groups()),
        expected,
    )

"""Tests for PII detection. Every name, address, number and credential here is synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from spendlake.llm import crf, pii, queries
from spendlake.llm.lexicon import Lexicon
from spendlake.llm.pii_examples import generate_synthetic_examples
from spendlake.llm.pii_patterns import BASE_KINDS, base_spans
from tests.llm.brute_force import find_pattern_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows
from tests.support import assert_rows, collect_rows

# Hand-written independently of the training templates. Square brackets label the synthetic names and secrets.
HAND_WRITTEN = """\
The password is required to log in.
It takes 20 ms longer than before.
Dear customer, thank you for your order. Every customer gets a receipt.
[John Smith] lives at 12 Baker Street.
The key difference is that the secret ballot protects voters.
Your password is case sensitive and must be changed every year.
The treaty was signed by both governments in Paris.
Dear Friends, the meeting has moved to Monday.
Each token represents one vote in the election.
We call this the second law, and Newton would agree.
Please forward the contract to [Maria Gonzalez] before Friday.
I spoke with Dr. [Okonkwo] yesterday, and [Okonkwo] agreed to operate.
Hello, my name is [Priya Raghavan] and I would like a refund.
The report by [Sarah Johnson] was late, so [Johnson] apologised.
Kind regards, [Tobias Lindqvist]
For the staging server the password is [hunter42] until tomorrow.
Set api_key=[9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c] in the settings file.
Mrs. [Whitfield] will take the class while Mr. [Adeyemi] is away.
The flight from New York to London takes seven hours.
She moved to Los Angeles after college.
Ask [Xiomara] about the invoice.
Version 3.2 adds support for Linux and fixes 14 bugs.
The secret is simple: practice every day.
[Peter Wagner] and [Anna Fischer] founded the company.
""".splitlines()


@pytest.fixture(scope="module")
def carriers(sample_dir) -> list[str]:
    return [text[:2000] for (text,) in read_table_rows(sample_dir, "documents", "text")]


@pytest.fixture(scope="module")
def lexicon() -> Lexicon:
    return Lexicon.of_vocabulary(queries.tokenizer_file(queries.BPE_FILE))


@pytest.fixture(scope="module")
def tagger(carriers, lexicon) -> pii.Tagger:
    return pii.train(
        generate_synthetic_examples(carriers[:700], 1500, lexicon=lexicon), lexicon
    )


def mentions(text: str, tagger: pii.Tagger) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in pii.tag_texts([text], tagger)[0]
    ]


def test_patterns_match_reference_implementation():
    rng = Random(8)
    fragments = [
        *"a1.@-+ (_é",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "🙂",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert base_spans(text) == find_pattern_spans(text)


def test_scans_long_character_runs_in_linear_time():
    assert base_spans("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1") == []


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    model = crf.ConditionalRandomField(
        rng.normal(size=(3, 4)), rng.normal(size=(2, 3, 3))
    )
    graph = crf.Graph(
        np.arange(4)[None],
        [(np.array([0, 1]), np.array([1, 2])), (np.array([1]), np.array([3]))],
    )
    exact = np.zeros((3, 4))
    for a, b, c, d in product(range(3), repeat=4):
        pairwise_score = (
            model.potentials[0, a, b]
            + model.potentials[0, b, c]
            + model.potentials[1, b, d]
        )
        exact[[a, b, c, d], range(4)] += np.exp(
            model.weights[[a, b, c, d], range(4)].sum() + pairwise_score
        )
    assert np.allclose(model.infer(graph, sweeps=30)[0], exact / exact.sum(axis=0))


def test_message_passing_approximates_marginals_on_a_cyclic_graph():
    rng = np.random.default_rng(1)
    model = crf.ConditionalRandomField(
        rng.normal(size=(3, 5)), np.stack([rng.normal(0, 0.5, (3, 3)), 0.8 * np.eye(3)])
    )
    edges = [
        (np.arange(4), np.arange(1, 5)),
        (np.array([0, 0, 2]), np.array([2, 4, 4])),
    ]
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            potential[labels[left], labels[right]].sum()
            for potential, (left, right) in zip(model.potentials, edges)
        )
        exact[labels, range(5)] += np.exp(
            model.weights[labels, range(5)].sum() + pairwise_score
        )
    assert np.allclose(
        model.marginals(crf.Graph(np.arange(5)[None], edges)),
        exact / exact.sum(axis=0),
        atol=0.03,
    )


def test_detects_held_out_mentions_and_recall_drops_without_skip_edges(
    carriers, lexicon, tagger
):
    texts, spans = zip(*generate_synthetic_examples(carriers[700:], 400, 1, lexicon))
    tokens = pii.Tokens(texts, tagger.kinds)
    graph = tokens.graph([base_spans(text) for text in texts])
    labels = tokens.labels(spans)
    linear_chain = crf.Graph(
        graph.features,
        [graph.edges[0], tuple(endpoints[:0] for endpoints in graph.edges[1])],
    )
    predicted, chain_predicted = (
        tagger.field.marginals(g).argmax(axis=0) for g in (graph, linear_chain)
    )
    assert (predicted == labels)[predicted > 0].mean() > 0.95 and (predicted == labels)[
        labels > 0
    ].mean() > 0.95
    assert (chain_predicted == labels)[labels > 0].mean() < 0.85


def test_context_cue_propagates_to_distant_and_similar_mentions_only_within_document(
    tagger,
):
    filler = generate_text(Random(9), 500)
    without_cue = f"we met Zorvath there {filler} ask ZORVATH about it"
    assert mentions(without_cue, tagger) == []
    with_cue = f"{without_cue} {filler} said Mrs. Zorvath today"
    assert mentions(with_cue, tagger) == [
        ("name", "Zorvath"),
        ("name", "ZORVATH"),
        ("name", "Zorvath"),
    ]
    assert pii.tag_texts(["said Mrs. Zorvath today", without_cue], tagger)[1] == []
    assert mentions(f"try 010-9999 {filler}", tagger) == []
    with_full_number = f"try 010-9999 {filler} +1-555-010-9999"
    assert mentions(with_full_number, tagger) == [
        ("phone", "010-9999"),
        ("phone", "+1-555-010-9999"),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        # These names and passwords are synthetic.
        ("password: swordfish", [("secret", "swordfish")]),
        ("my name is john smith", [("name", "john smith")]),
        (
            "said Mrs. Zorvath today, and we met zorvath there",
            [("name", "Zorvath"), ("name", "zorvath")],
        ),
        ("Name: زورفاث", [("name", "زورفاث")]),
        ("Name: 山田太郎", [("name", "山田太郎")]),
        ("the key point is that a swordfish has a secret life", []),
    ],
)
def test_mentions_without_capitals_or_digits(tagger, text, expected):
    assert mentions(text, tagger) == expected


def test_precision_and_recall_on_hand_written_texts(tagger):
    predicted = [
        [value for _, value in mentions(re.sub(r"[][]", "", text), tagger)]
        for text in HAND_WRITTEN
    ]
    expected = [re.findall(r"\[(.*?)]", text) for text in HAND_WRITTEN]
    assert predicted[:4] == expected[:4]
    true_positives = sum(
        (Counter(pred) & Counter(gold)).total()
        for pred, gold in zip(predicted, expected)
    )
    assert true_positives >= 0.85 * sum(
        map(len, predicted)
    ) and true_positives >= 0.85 * sum(map(len, expected))


def test_sample_retains_pattern_matches_with_few_false_positives(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    rows = collect_rows(queries.personal_data(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans, _ in rows:
        pattern_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_pattern_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in pattern_spans
        ] == pattern_spans
        assert "secret" in spans or 'token = "' not in texts[doc_id]
    assert (
        np.mean(
            [bool(row[6]) for row in rows if not re.search("[0-9@]", texts[row[0]])]
        )
        < 0.01
    )


def test_redaction_handles_edge_cases(spark, tagger):
    long_text = generate_text(Random(10), 100_000)
    cases = [(text, text) for text in EDGE_CASE_TEXTS] + [
        ("🙂 é a@b.example or 10.0.0.1.", "🙂 é <email> or <ip>.")
    ] * 2
    cases += [
        (f"{long_text} a@b.example", f"{long_text} <email>"),
        ("1.2.3.4@b.example!", "<email><ip>!"),
    ]
    tagged_df = pii.detect_pii(
        documents(spark, [(None, text) for text, _ in cases], 8), tagger
    )
    assert_rows(tagged_df.select("text", pii.redact_text()), cases)


def test_trains_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert_rows(
        pii.detect_pii(empty_df, pii.train_on_corpus(empty_df, n_examples=20)), []
    )

"""Test graph and similarity queries against brute-force results. Hand-built suppliers are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from spendlake.layouts import BID_LOST, BID_WON
from spendlake.networks import bidding, identity, queries
from spendlake.operators.graph import connected_components, k_core, page_rank
from spendlake.operators.similarity import MISS_RATE, choose_lsh_params
from spendlake.runtime import new_scratch_path, temporary_scratch
from spendlake.sources.dataset import SCHEMAS
from spendlake.specs import spec_sql
from tests.support import (
    assert_rows,
    make_df,
    reference_fold,
    record,
    collect_rows,
    sql_rows,
    capture_write_plans,
)

BID_SCHEMA = "cod_ug string, num_licitacao string, doc_fornecedor string, situacao_proposta string"


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def group_by_tender(bids) -> list[dict]:
    tenders = defaultdict(dict)
    for unit, tender_number, doc, outcome in bids:
        tenders[unit, tender_number][doc] = outcome
    return list(tenders.values())


def read_tenders(data_dir: str) -> list[dict]:
    columns = "cod_ug, num_licitacao, doc_fornecedor, situacao_proposta"
    return group_by_tender(
        sql_rows(data_dir, f"SELECT {columns} FROM ({spec_sql('current_bids')})")
    )


def find_similar_pairs(names: dict[str, str]) -> set[tuple]:
    trigrams = {
        doc: {name[start : start + 3] for start in range(len(name) - 2)}
        for doc, name in names.items()
    }
    scored = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    ]
    return {pair for pair in scored if pair[2] >= 0.8}


def assert_high_recall(actual: list[tuple], expected: set[tuple]) -> None:
    assert expected and len(actual) == len(set(actual))
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(actual) >= 0.99 * len(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *[(400, leaf) for leaf in range(300, 400)],
        *[tuple(rng.sample(range(500, 700), 2)) for _ in range(120)],
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    assert_rows(
        connected_components(make_df(spark, "a int, b int", edges * 2 + [(999, 999)])),
        expected.items(),
    )


def test_k_core_prunes_iteratively_and_writes_edges_once(spark):
    clique = list(combinations(range(4), 2))
    tail = [(node - offset, node) for node in range(4, 16) for offset in (1, 2)]
    nodes = make_df(spark, "node int, size int", [(node, 1) for node in range(16)])
    with temporary_scratch(spark):
        assert_rows(
            k_core(nodes, make_df(spark, "a int, b int", clique + tail), 3),
            [(node, 3) for node in range(4)],
        )
        scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
        assert Counter(
            path.name.partition("-")[0] for path in scratch_dir.iterdir()
        ) == {"arcs": 1, "degrees": 13}
    assert_rows(k_core(nodes, make_df(spark, "a int, b int", tail), 3), [])


def test_bidding_rings_handles_two_huge_tenders_without_pair_expansion(spark):
    bids = spark.range(100_000).selectExpr(
        "'u'", "string(id % 2)", "string(id div 2)", "''"
    )
    rings = bidding.bidding_rings(make_df(spark, BID_SCHEMA, []).union(bids))
    assert_rows(
        rings.groupBy("n_partners", "ring_id", "ring_size").count(),
        [(49_999, "0", 50_000, 50_000)],
    )


def test_bidder_strength_handles_one_winner_of_thousands_of_large_tenders(spark):
    doc_expr = "if(id % 120 = 0, 'winner', string(id div 120 + id % 120))"
    bids = spark.range(2000 * 120).selectExpr(
        "'u'",
        "string(id div 120)",
        doc_expr,
        f"if(id % 120 = 0, '{BID_WON}', '{BID_LOST}')",
    )
    strength = bidding.bidder_strength(
        make_df(spark, BID_SCHEMA, []).union(bids), iterations=0
    )
    assert_rows(strength.filter("n_beaten > 0").drop("score"), [("winner", 1999 + 119)])


def test_identity_groups_link_transitively_by_name_and_cnpj_root(spark, data_dir):
    docs_by_key = defaultdict(set)
    suppliers_sql = (
        f"SELECT doc_fornecedor, nome_fornecedor FROM ({spec_sql('union_extracts')})"
    )
    for doc, name in sql_rows(
        data_dir,
        f"{suppliers_sql} WHERE ano BETWEEN 2023 AND 2025 AND doc_fornecedor IS NOT NULL",
    ):
        docs_by_key[
            "root", doc[:8] if len(doc) == 14 and doc[:3] != "000" else (doc,)
        ].add(doc)
        docs_by_key["name", reference_fold(name) or (doc,)].add(doc)
    groups = components(
        set().union(*docs_by_key.values()),
        [edge for docs in docs_by_key.values() for edge in pairwise(docs)],
    )
    sizes = Counter(groups.values())
    expected = [(doc, group, sizes[group]) for doc, group in groups.items()]
    assert_rows(queries.supplier_identity_groups(spark, data_dir), expected)


def test_bidding_rings_are_connected_components_of_3_core(spark, data_dir):
    cobid_counts = Counter(
        pair
        for tender in read_tenders(data_dir)
        for pair in combinations(sorted(tender), 2)
    )
    edges = [pair for pair, count in cobid_counts.items() if count >= 2]
    while min((degrees := Counter(doc for edge in edges for doc in edge)).values()) < 3:
        edges = [(a, b) for a, b in edges if min(degrees[a], degrees[b]) >= 3]
    rings = components(degrees, edges)
    sizes = Counter(rings.values())
    expected = [(doc, degrees[doc], ring, sizes[ring]) for doc, ring in rings.items()]
    assert_rows(queries.bidding_rings(spark, data_dir), expected)


def test_bidder_strength_matches_page_rank_on_explicit_edges(spark, data_dir):
    tenders = read_tenders(data_dir)
    beaten_by = {doc: Counter() for tender in tenders for doc in tender}
    for tender in tenders:
        for loser in (doc for doc in tender if tender[doc] == BID_LOST):
            beaten_by[loser].update(doc for doc in tender if tender[doc] == BID_WON)
    scores = dict.fromkeys(beaten_by, 1 / len(beaten_by))
    for _ in range(20):
        dangling_mass = sum(
            scores[doc] for doc, winners in beaten_by.items() if not winners
        )
        contributions = dict.fromkeys(scores, dangling_mass / len(scores))
        for loser, winners in beaten_by.items():
            for winner, weight in winners.items():
                contributions[winner] += scores[loser] * weight / winners.total()
        scores = {
            doc: 0.15 / len(scores) + 0.85 * contribution
            for doc, contribution in contributions.items()
        }
    n_beaten = Counter(winner for winners in beaten_by.values() for winner in winners)
    assert_rows(
        queries.bidder_strength(spark, data_dir),
        [(doc, scores[doc], n_beaten[doc]) for doc in scores],
    )


def test_huge_tender_is_fully_counted_without_pair_expansion(spark):
    outcome_expr = f"if(id < 50000, '{BID_WON}', '{BID_LOST}')"
    huge_tender = spark.range(100_000).selectExpr(
        "'u'", "'giant'", "string(id)", outcome_expr
    )
    bids = make_df(
        spark, BID_SCHEMA, [("u", "small", "1", BID_WON), ("u", "small", "2", BID_LOST)]
    ).union(huge_tender)
    assert_rows(bidding.cobidding_pairs(bids), [("1", "2", 2, 2, 1, 1.0)])
    n_beaten_histogram = (
        bidding.bidder_strength(bids, iterations=1).groupBy("n_beaten").count()
    )
    assert_rows(n_beaten_histogram, [(0, 50_000), (50_000, 49_999), (50_001, 1)])


def test_n_beaten_counts_distinct_rivals_across_overlapping_large_tenders(spark):
    rng = random.Random(6)
    bids = [
        ("u", str(tender_number), str(doc), rng.choice([BID_WON, BID_LOST, BID_LOST]))
        for tender_number, size in enumerate([500, 400, 400, 300, 150, *[20] * 30])
        for doc in rng.sample(range(800), size)
    ]
    beaten_rivals = defaultdict(set)
    for tender in group_by_tender(bids):
        for doc, outcome in tender.items():
            beaten_rivals[doc] |= {
                rival
                for rival in tender
                if (outcome, tender[rival]) == (BID_WON, BID_LOST)
            }
    actual = bidding.bidder_strength(
        make_df(spark, BID_SCHEMA, bids), iterations=0
    ).drop("score")
    assert_rows(actual, [(doc, len(rivals)) for doc, rivals in beaten_rivals.items()])


def test_winners_of_same_two_huge_tenders_have_equal_n_beaten(spark):
    outcome_expr = f"if(id % 100000 < 50000, '{BID_WON}', '{BID_LOST}')"
    doc_expr = "string(if(id < 175000, id % 100000, id))"
    bids = make_df(spark, BID_SCHEMA, []).union(
        spark.range(200_000).selectExpr(
            "'u'", "string(id < 1e5)", doc_expr, outcome_expr
        )
    )
    n_beaten_histogram = (
        bidding.bidder_strength(bids, iterations=0).groupBy("n_beaten").count()
    )
    assert_rows(n_beaten_histogram, [(0, 75_000), (75_000, 50_000)])


def test_similar_names_recall_on_sample_data(spark, sample_dir):
    name_counts = defaultdict(Counter)
    records_sql = (
        "SELECT DISTINCT id_registro, doc_fornecedor, nome_fornecedor FROM despesas"
    )
    for _, doc, name in sql_rows(
        sample_dir, f"{records_sql} WHERE ano BETWEEN 2023 AND 2025"
    ):
        if doc is not None and len(reference_fold(name)) >= 3:
            name_counts[doc][reference_fold(name)] += 1
    names = {
        doc: max(sorted(counts), key=counts.get) for doc, counts in name_counts.items()
    }
    assert_high_recall(
        collect_rows(queries.similar_supplier_names(spark, sample_dir)),
        find_similar_pairs(names),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_similar_names_recall_near_threshold_and_with_many_duplicate_names(spark):
    rng = random.Random(5)
    prefixes = [
        "".join(rng.choices("ABCDEFGHIJKLMNOP", k=rng.randrange(6, 40)))
        for _ in range(150)
    ]
    variants = [
        prefix + suffix for prefix in prefixes for suffix in ("", "X", "XYZ", "QRSTUV")
    ]
    variants += prefixes[:2] * 20 + ["AAA", "AAAA"]
    names = {f"{i:04d}": name for i, name in enumerate(variants)}
    records = [
        record(int(doc), doc_fornecedor=doc, nome_fornecedor=name.lower())
        for doc, name in names.items()
    ]
    too_short = [
        record(-n, doc_fornecedor=str(n), nome_fornecedor=name)
        for n, name in enumerate(["é.", "E", None], 1)
    ]
    actual = identity.similar_names(
        make_df(spark, SCHEMAS["despesas"], records + too_short)
    )
    assert_high_recall(collect_rows(actual), find_similar_pairs(names))


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.95])
def test_lsh_params_meet_target_miss_rate(threshold):
    n_bands, hashes_per_band = choose_lsh_params(threshold)
    assert (1 - threshold**hashes_per_band) ** n_bands <= MISS_RATE


def test_page_rank_never_broadcasts_scores(spark, monkeypatch):
    edge_lists = [("a", 1), ("b", 2)], [("b", 1), ("a", 2)]
    sources, targets = (
        make_df(spark, "node string, hub int", rows) for rows in edge_lists
    )
    plans = capture_write_plans(monkeypatch)
    assert_rows(
        page_rank(sources.select("node"), sources, targets, 3, 0.85),
        [("a", 0.5), ("b", 0.5)],
    )
    assert ["Broadcast" in plan for path, plan in plans if "/flows-" in path] == [
        False
    ] * 3

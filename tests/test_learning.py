"""Tests for the ML models on held-out and injected data. Hand-built records are synthetic."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendlake.errors import EmptyTrainingSetError
from spendlake.layouts import BID_WON
from spendlake.learning import (
    expense_nature,
    forecast,
    outliers,
    peer_groups,
    queries,
    tender_links,
    tender_themes,
)
from spendlake.model import COMMITMENT, TENDER
from spendlake.runtime import materialize
from spendlake.sources.dataset import SCHEMAS, Dataset
from spendlake.specs import spec_sql
from tests.support import assert_rows, make_df, record, collect_rows, sql_rows

CURRENT_COMMITMENTS_SQL = f"({spec_sql('current_commitments')})"


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Dataset:
    return Dataset(spark, sample_dir)


@pytest.fixture(scope="module")
def commitments(sample):
    return materialize(sample.commitments(), "commitments")


def test_classifier_beats_majority_class_baseline_on_held_out_year(spark, sample_dir):
    predictions = queries.classify_expense_nature(spark, sample_dir).toPandas()
    ((majority_label, expected_count),) = sql_rows(
        sample_dir,
        f"SELECT mode(natureza) FILTER (ano < 2025), count(*) FILTER (ano = 2025 OR natureza IS NULL) FROM {CURRENT_COMMITMENTS_SQL}",
    )
    labelled = predictions.dropna(subset="natureza")
    assert len(predictions) == expected_count and predictions.predicted.notna().all()
    assert predictions.confidence.between(0, 1).all()
    assert (labelled.predicted != labelled.natureza).sum() < 0.15 * (
        labelled.natureza != majority_label
    ).sum()


def test_classifier_ignores_existing_labels_uses_full_text_and_predicts_every_row(
    spark, tmp_path
):
    def make_examples(*texts_and_labels):
        rows = [
            record(n, historico=text, natureza=label)
            for n, (text, label) in enumerate(texts_and_labels)
        ]
        return expense_nature.with_terms(make_df(spark, SCHEMAS["despesas"], rows))

    with pytest.raises(EmptyTrainingSetError):
        expense_nature.train(make_examples(("diesel", None)), str(tmp_path / "none"))
    expense_nature.train(
        make_examples(("diesel", "fuel"), ("diesel", "fuel"), ("pães", "")),
        str(tmp_path / "model"),
    )
    test_df = make_examples(
        ("1 " * 20_000 + "PAES", "fuel"), ("Diesel", "never seen"), (None, None)
    )
    predictions = expense_nature.predict(test_df, str(tmp_path / "model")).select(
        "num_empenho", "predicted"
    )
    assert_rows(predictions, [("0", ""), ("1", "fuel"), ("2", "fuel")])


def test_classifier_uses_rare_term_in_large_vocabulary(spark, tmp_path):
    common_text = " ".join(map("".join, product("ABCDEFGHIJK", repeat=4)))
    texts = [(common_text, "usual")] * 2 + [
        (common_text, "rare"),
        (f"{common_text} zzz", "rare"),
        ("zzz", None),
    ]
    rows = [
        record(n, historico=text, natureza=label)
        for n, (text, label) in enumerate(texts)
    ]
    examples = expense_nature.with_terms(make_df(spark, SCHEMAS["despesas"], rows))
    expense_nature.train(examples, str(tmp_path))
    predictions = expense_nature.predict(
        examples.where("natureza IS NULL"), str(tmp_path)
    )
    assert_rows(
        predictions.select("predicted", F.col("confidence") > 0.9), [("rare", True)]
    )


def test_forecasts_beat_seasonal_naive_baseline(spark, sample_dir):
    monthly_sql = "SELECT cod_municipio, date_trunc('month', data_empenho)::DATE, coalesce(sum(valor_empenhado), 0)"
    totals = Counter(
        {
            row[:2]: row[2]
            for row in sql_rows(
                sample_dir, f"{monthly_sql} FROM {CURRENT_COMMITMENTS_SQL} GROUP BY ALL"
            )
        }
    )
    rows = collect_rows(queries.forecast_monthly_spend(spark, sample_dir))
    assert set(Counter(row[0] for row in rows).values()) == {12}
    assert all(
        actual == totals[municipality, month] for municipality, month, actual, _ in rows
    )
    naive_error = sum(
        abs(actual - totals[municipality, month.replace(year=2024)])
        for municipality, month, actual, _ in rows
    )
    assert (
        sum(abs(float(actual) - predicted) for _, _, actual, predicted in rows)
        < naive_error
    )


def test_forecasts_have_no_data_leakage_and_are_finite_and_non_negative(
    spark, data_dir
):
    commitments_df = Dataset(spark, data_dir).commitments()
    with_target_year, without_target_year = (
        forecast.forecast_next_year(df, queries.EARLIER_YEARS).drop("actual")
        for df in (
            commitments_df,
            commitments_df.where(F.year("data_empenho") != 2025).repartition(3),
        )
    )
    forecasts = collect_rows(with_target_year)
    assert_rows(without_target_year, forecasts)
    assert all(0 <= value < math.inf for _, _, value in forecasts)


def test_peer_groups_are_compact_and_deterministic_with_correct_centroid_distances(
    spark, sample_dir, commitments
):
    assignments = queries.cluster_units(spark, sample_dir)
    units = assignments.toPandas().set_index("cod_ug")
    unit_natures = commitments.select("cod_ug", "natureza").toPandas()
    profiles = pd.crosstab(
        unit_natures.cod_ug, unit_natures.natureza, normalize="index"
    )
    distances = (
        (profiles - profiles.groupby(units.cluster).transform("mean")) ** 2
    ).sum(axis=1) ** 0.5
    assert (
        units.n_empenhos.to_dict()
        == unit_natures.dropna().cod_ug.value_counts().to_dict()
    )
    assert (
        units.cluster.between(0, 5).all()
        and (distances - units.distance).abs().max() < 1e-8
    )
    assert (distances**2).sum() < 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert_rows(
        peer_groups.assign_peer_groups(commitments.repartition(7)),
        collect_rows(assignments),
    )


@pytest.mark.parametrize("natures", ["", "x", "xxy"])
def test_fewer_profiles_than_clusters(spark, natures):
    rows = [
        record(n, cod_ug=str(n), natureza=nature)
        for n, nature in enumerate([*natures, None])
    ]
    assignments = peer_groups.assign_peer_groups(
        make_df(spark, SCHEMAS["despesas"], rows)
    )
    assert_rows(
        assignments.select("cod_ug", "distance"),
        [(str(n), 0.0) for n in range(len(natures))],
    )


def test_peer_groups_support_high_cardinality_natures(spark):
    unit_natures = spark.range(30_000).selectExpr(
        "string(id % 2) AS cod_ug", "string(id) AS natureza"
    )
    distance = round(math.sqrt(30_000) / 30_000, 9)
    assert_rows(
        peer_groups.assign_peer_groups(unit_natures, clusters=1),
        [(unit, 15_000, 0, distance) for unit in "01"],
    )


def test_peer_groups_separate_distinct_high_dimensional_profiles(spark):
    nature_expr = "string(10000 + id % 6 * 1024 + id div 12) AS natureza"
    unit_natures = spark.range(12 * 1024).selectExpr(
        "string(id % 12) AS cod_ug", nature_expr
    )
    assignments = peer_groups.assign_peer_groups(unit_natures).toPandas()
    assert assignments.cluster.nunique() == 6 and assignments.distance.max() == 0


def test_injected_outliers_rank_in_top_one_percent(sample, commitments):
    candidates = commitments.where(
        "valor_empenhado > 1000 AND doc_fornecedor IS NOT NULL"
    )
    injected = candidates.orderBy(F.xxhash64("id_registro")).limit(5)
    injected = injected.withColumns(
        {
            "num_empenho": F.concat(F.lit("planted"), "id_registro"),
            "valor_empenhado": F.col("valor_empenhado") * 10_000,
        }
    )
    ranked = outliers.score_outliers(
        commitments.unionByName(injected), sample.tenders()
    ).toPandas()
    ranked_injected = ranked[ranked.num_empenho.str.startswith("planted")]
    assert (
        len(ranked_injected) == 5
        and (
            ranked_injected["rank"]
            <= ranked_injected.ano.map(ranked.ano.value_counts()) / 100
        ).all()
    )
    assert ranked_injected.reason.str.startswith("amount").all()


@pytest.mark.usefixtures("like_a_cluster")
def test_every_commitment_gets_a_score_and_unique_rank_within_year(spark, hostile_dir):
    ranked = (
        queries.score_unusual_commitments(spark, hostile_dir)
        .toPandas()
        .sort_values("rank")
    )
    ((n_commitments,),) = sql_rows(
        hostile_dir, f"SELECT count(*) FROM {CURRENT_COMMITMENTS_SQL}"
    )
    assert len(ranked) == n_commitments and (ranked.score >= 0).all()
    for _, group in ranked.groupby("ano"):
        assert (
            list(group["rank"]) == list(range(1, len(group) + 1))
            and group.score.is_monotonic_decreasing
        )


def test_masked_tender_numbers_are_recovered(sample, commitments):
    tenders, bids = sample.tenders(), sample.bids()
    held_out = commitments.where("ano = 2025").join(
        tenders, list(TENDER.key), "left_semi"
    )
    rates = tender_links.fit_link_rates(commitments.where("ano < 2025"), tenders, bids)
    masked = held_out.withColumn("num_licitacao", F.lit("?"))
    suggestions = tender_links.suggest_tenders(masked, tenders, bids, rates).drop(
        "num_licitacao"
    )
    result = suggestions.join(
        held_out.select(*COMMITMENT.key, "num_licitacao"), list(COMMITMENT.key)
    ).toPandas()
    is_correct = result.suggested_licitacao == result.num_licitacao
    assert len(result) == held_out.count()
    assert is_correct.mean() > 0.75 and is_correct[result.confidence > 0.9].mean() > 0.9


def test_each_commitment_with_an_unknown_tender_gets_one_row(spark, hostile_dir):
    suggestions = collect_rows(queries.suggest_missing_tenders(spark, hostile_dir))
    unmatched_sql = f"SELECT ano, cod_ug, num_empenho FROM ({spec_sql('check_references')}) WHERE cause = 'unknown'"
    tender_keys = {row[:2] for row in sql_rows(hostile_dir, spec_sql("tenders"))}
    assert [row[:3] for row in suggestions] == sorted(
        sql_rows(hostile_dir, unmatched_sql)
    )
    assert all(
        (row[1], row[4]) in tender_keys and 0 < row[6] <= 1
        for row in suggestions
        if row[4] is not None
    )


def test_confidence_is_split_between_tied_tenders(spark):
    tender_dates = {
        "older": date(2024, 1, 1),
        "latest": date(2024, 1, 20),
        "future": date(2024, 3, 1),
    }
    rows = [
        record(
            0,
            num_licitacao=name,
            data_licitacao=day,
            doc_fornecedor="s",
            situacao_proposta=BID_WON,
        )
        for name, day in tender_dates.items()
    ]
    bids = make_df(spark, SCHEMAS["licitacoes"], rows)
    rates = make_df(
        spark,
        "role string, min_lag int, max_lag int, rate double",
        [("winner", 0, 29, 1.0)],
    )
    unlinked = [
        record(1, doc_fornecedor="s", data_empenho=date(2024, 1, 30)),
        record(2, doc_fornecedor="s"),
        record(3),
    ]
    result = tender_links.suggest_tenders(
        make_df(spark, SCHEMAS["despesas"], unlinked), bids, bids, rates
    )
    expected = [("1", "latest", 0.5), ("2", None, None), ("3", None, None)]
    assert_rows(
        result.select("num_empenho", "suggested_licitacao", "confidence"), expected
    )


def test_single_candidate_is_suggested_despite_old_or_null_dates(spark):
    day = date(2025, 6, 1)
    dates = {
        "old": (day - timedelta(1500), day),
        "undated tender": (None, day),
        "undated commitment": (day, None),
    }
    tender_rows = [
        record(0, cod_ug=unit, num_licitacao="t", data_licitacao=dates[unit][0])
        for unit in dates
    ]
    commitment_rows = [
        record(0, cod_ug=unit, doc_fornecedor="s", data_empenho=dates[unit][1])
        for unit in dates
    ]
    tenders = make_df(spark, SCHEMAS["licitacoes"], tender_rows)
    unlinked = make_df(spark, SCHEMAS["despesas"], commitment_rows)
    rates = materialize(
        tender_links.fit_link_rates(unlinked, tenders, tenders.limit(0)), "rates"
    )
    suggestions = tender_links.suggest_tenders(
        unlinked, tenders, tenders.limit(0), rates
    )
    assert_rows(
        suggestions.select("cod_ug", "suggested_licitacao", "confidence"),
        [(unit, "t", 1.0) for unit in dates],
    )


def test_topic_model_trains_on_large_corpus_without_subsampling(spark, monkeypatch):
    fit_calls = []
    original_fit = tender_themes.LDA.fit

    def recording_fit(lda, corpus):
        fit_calls.append((lda.getSubsamplingRate(), corpus.count()))
        return original_fit(lda.setMaxIter(1), corpus)

    monkeypatch.setattr(tender_themes.LDA, "fit", recording_fit)
    unique_word_expr = (
        "translate(string(id + 100000), '0123456789', 'BCDFGHJKLM') AS objeto"
    )
    tenders = spark.range(12_000).selectExpr(
        "'u' AS cod_ug",
        "string(id) AS num_licitacao",
        unique_word_expr,
        "'' AS doc_fornecedor",
    )
    topics = tender_themes.assign_tender_topics(tenders, tenders.limit(0), n_themes=2)
    assert (
        fit_calls == [(1.0, 12_000)]
        and topics.where("theme IS NOT NULL").count() == 12_000
    )


def test_topics_align_with_expense_natures_not_used_in_training(
    spark, sample, commitments
):
    topics = queries.tender_topics(spark, sample.folder)
    natures = commitments.groupBy(*TENDER.key).agg(
        F.mode("natureza", deterministic=True).alias("natureza")
    )
    joined = topics.join(natures, list(TENDER.key), "left").toPandas()
    counts = pd.crosstab(joined.theme, joined.natureza)
    assert len(joined) == sample.tenders().count()
    assert counts.max(axis=1).sum() > 2.5 * counts.sum().max()


@pytest.mark.parametrize("n_features", [None, 64])
def test_tender_without_tokens_has_no_topic(spark, n_features):
    descriptions = ["pneus", "merenda", "diesel", "soro", "tintas", None, "12 de 3"]
    tenders = make_df(
        spark,
        SCHEMAS["licitacoes"],
        [record(0, num_licitacao=str(text), objeto=text) for text in descriptions],
    )
    topics = tender_themes.assign_tender_topics(
        tenders, tenders.limit(0), n_themes=2, n_features=n_features
    )
    assert_rows(
        topics.where("theme IS NULL").select("num_licitacao", "themes"),
        [("None", []), ("12 de 3", [])],
    )

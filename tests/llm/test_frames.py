"""Tests for joining small and large sets of findings back to documents. All texts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from spendlake.llm import frames
from spendlake.llm.decontamination import drop_contaminated
from spendlake.llm.frames import (
    DOCUMENT_KEY,
    join_findings,
    select_versioned_texts,
    screen,
)
from spendlake.llm.jaccard_join import drop_near_duplicates
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, get_final_plan, make_df


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
@pytest.mark.usefixtures("like_a_cluster")
def test_findings_join_only_to_matching_rows(spark, monkeypatch, broadcast_bytes, how):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    matched = [(1, "a", "a"), (1, "a", "a"), (None, "a", "a"), (-2, None, "")]
    unmatched = [
        (1, "b", None),
        (None, "b", None),
        *[(doc_id, "b", None) for doc_id in range(3, 50)],
    ]
    docs = documents(spark, [row[:2] for row in matched + unmatched]).withColumn(
        "doc_id", F.col("doc_id").cast("int")
    )
    findings = (
        select_versioned_texts(docs)
        .filter("text != 'b'")
        .select(*DOCUMENT_KEY, F.col("text").alias("seen"))
        .distinct()
    )
    joined_df, findings_col = join_findings(docs, findings, how=how)
    assert joined_df.drop(findings_col).dtypes == docs.dtypes
    assert_rows(
        joined_df.select("doc_id", "text", f"{findings_col}.seen"),
        matched + unmatched if how == "left" else matched,
    )


@pytest.mark.parametrize(
    ("max_pages", "most_suspects"), [(frames.MAX_PAGES, 14_000), (1, 36_000)]
)
def test_bitmap_filter_prunes_most_rows_without_false_negatives(
    spark, monkeypatch, max_pages, most_suspects
):
    monkeypatch.setattr(frames, "MAX_PAGES", max_pages)
    docs = spark.range(-50_000, 50_000).toDF("doc_id")
    is_match = F.col("doc_id") % 10 == 0
    candidates_df, pruned_df = screen(docs, docs.filter(is_match), 10_000)
    assert pruned_df.filter(is_match).isEmpty()
    assert candidates_df.count() == 100_000 - pruned_df.count() < most_suspects


@pytest.mark.usefixtures("like_a_cluster")
def test_screening_shuffles_only_the_bitmap(spark):
    docs = spark.range(100).toDF("doc_id")
    plan = get_final_plan(screen(docs, docs.filter("doc_id < 10"), 10)[1])
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("BroadcastExchange") < plan.index("Exchange hashpartitioning")


def test_filters_drop_same_rows_when_findings_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = Random(25)
    rows = [(doc_id, generate_text(rng, 40)) for doc_id in range(8)] + [(8, None)]
    docs = documents(spark, [*rows, rows[0], (9, rows[1][1] + " more")])
    assert_rows(drop_near_duplicates(docs).select("doc_id", "text"), rows)
    benchmark = make_df(spark, "item_id long, text string", rows[:4])
    assert_rows(
        drop_contaminated(docs, benchmark, index_bytes=400).select("doc_id", "text"),
        rows[4:],
    )

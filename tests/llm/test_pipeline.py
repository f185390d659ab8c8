"""End-to-end corpus pipeline tests with injected cases. All texts, including the low-quality ones, are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from spendlake.runtime import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, make_df, collect_rows

JUNK, COPY, REWRAPPED, QUOTING, WITH_BANNER = range(100, 105)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> str:
    rng = Random(23)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: "\n".join(generate_text(rng, 30) for _ in range(4))
        for doc_id in (*range(80), JUNK, WITH_BANNER)
    }
    texts |= {
        doc_id: texts[doc_id].upper().replace(" ", "!! ")
        for doc_id in (*range(40, 80), JUNK)
    }
    item = generate_text(rng, 30)
    texts |= {
        COPY: texts[1],
        REWRAPPED: texts[2].replace("\n", " "),
        QUOTING: f"{generate_text(rng, 50)} {item}",
    }
    texts[WITH_BANNER] += "\n" + texts[3].split("\n")[0]
    texts[7] += "\n" + generate_text(rng, 60_000)
    tables = {
        "documents": documents(
            spark,
            [
                *texts.items(),
                (5, texts[5]),
                (None, generate_text(rng, 120)),
                (200, None),
                (201, ""),
            ],
        ),
        "labels": make_df(
            spark,
            "doc_id long, quality int",
            [(n, int(n < 40)) for n in range(80)] + [(200, 1), (201, 1)],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(0, item)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, dataset):
    docs = spark.read.parquet(f"{dataset}/documents.parquet")
    expected_removals = [{*range(40, 80), JUNK}, {COPY}, {REWRAPPED}, {QUOTING}, set()]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, expected_removals, strict=True
    ):
        output_df = materialize(stage(spark, docs, dataset), name)
        assert {row[0] for row in collect_rows(docs)} - {
            row[0] for row in collect_rows(output_df)
        } == removed_ids
        assert output_df.dtypes == docs.dtypes or stage is corpus_pipeline.pack
        if stage is corpus_pipeline.remove_repeated_lines:
            assert (
                output_df.filter(f"doc_id = {WITH_BANNER}").first()["text"].count("\n")
                == 3
            )
        docs = output_df
    assert (
        docs.filter("piece = 0").count() == 44
        and docs.filter("doc_id = 7").count() > 30
    )


def test_handles_empty_corpus(spark, dataset, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{dataset}/{name}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])

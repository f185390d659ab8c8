"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the dataset directory, which also contains
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. Each stage
can run independently and handles texts of any length as well as empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.llm import decontamination, jaccard_join, line_dedup, quality
from spendlake.llm.frames import configure_session
from spendlake.llm.queries import fit_quality, packing_plan, table
from spendlake.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    configure_session(spark)
    return quality.filter_by_quality(docs, fit_quality(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that become blank as a result.

    Null and empty texts are unchanged. Rows with the same id and text count as one document, so they are not
    deduplicated against each other.
    """
    configure_session(spark)
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicate or duplicate rows. Texts with no words are never near-duplicates."""
    configure_session(spark)
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    configure_session(spark)
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null or empty text yields only the end token."""
    configure_session(spark)
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

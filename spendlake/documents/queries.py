"""Named queries that build and read documents from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.documents import shapes
from spendlake.documents.store import collection
from spendlake.model import COMMITMENT, TENDER
from spendlake.runtime import new_scratch_path
from spendlake.sources.dataset import Dataset


def write_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the commitments to a flat JSON Lines collection and read the documents back."""
    commitments_df = Dataset(spark, data_dir).entities()[COMMITMENT.name]
    commitment_collection = collection(
        spark,
        new_scratch_path(spark, "commitment-documents"),
        shapes.flat_schema(COMMITMENT),
    )
    commitment_collection.replace(
        shapes.with_document_id(commitments_df, COMMITMENT.key)
    )
    return commitment_collection.read()


def embed_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build commitment documents that embed their managing unit, municipality, supplier and tender."""
    tables = Dataset(spark, data_dir).entities()
    return shapes.embed_parents(tables[COMMITMENT.name], tables).drop(
        "doc_fornecedor", "historico"
    )


def nest_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tender documents with their commitments nested as a sorted array."""
    dataset = Dataset(spark, data_dir)
    return shapes.nest_commitments(
        dataset.tenders().select(*TENDER.key, "valor_licitacao"), dataset.commitments()
    )


def bucket_supplier_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build paginated supplier documents with at most 100 commitments each."""
    return shapes.paginate_supplier_commitments(Dataset(spark, data_dir).commitments())


def query_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tender collection, then read it back to aggregate spending by managing unit and year."""
    tender_collection = collection(
        spark,
        new_scratch_path(spark, "tender-documents"),
        shapes.document_schema(TENDER),
    )
    tender_collection.replace(
        shapes.build_entity_documents(TENDER, Dataset(spark, data_dir).entities())
    )
    return shapes.aggregate_tendered_spending(tender_collection.read())

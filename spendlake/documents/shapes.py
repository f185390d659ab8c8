"""Document schemas and builders, and a spending report over tender documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from spendlake.functions.keys import stable_id
from spendlake.functions.numbers import max_by_weight, total
from spendlake.layouts import FIELD_TYPES
from spendlake.model import (
    COMMITMENT,
    MANAGING_UNIT,
    MUNICIPALITY,
    SUPPLIER,
    TENDER,
    Entity,
)
from spendlake.operators.nesting import embed_parent, nest_children, with_page

MAX_NESTED_COMMITMENTS = 1_000_000


def _build_struct(*names: str) -> StructType:
    return StructType([StructField(name, FIELD_TYPES[name]) for name in names])


_MUNICIPALITY = _build_struct("cod_municipio", "nome_municipio")

# Schema of the embedded sub-document for each parent entity.
SUB_DOCUMENTS = {
    MUNICIPALITY: _MUNICIPALITY,
    MANAGING_UNIT: _build_struct("cod_ug", "nome_ug").add(
        MUNICIPALITY.name, _MUNICIPALITY
    ),
    SUPPLIER: _build_struct("doc_fornecedor", "nome_fornecedor"),
    TENDER: _build_struct("num_licitacao", "valor_licitacao"),
}
EMBEDDED_PARENTS = (MANAGING_UNIT, SUPPLIER, TENDER)
NESTED_COMMITMENT = _build_struct("ano", "num_empenho", "valor_empenhado")


def flat_schema(entity: Entity) -> StructType:
    """Return the schema of a flat document: ``_id`` followed by the entity's columns."""
    return StructType([StructField("_id", StringType()), *entity.schema])


def document_schema(entity: Entity) -> StructType:
    """Return the output schema of ``build_entity_documents``."""
    schema = flat_schema(entity)
    if entity == COMMITMENT:
        for parent in EMBEDDED_PARENTS:
            schema.add(parent.name, SUB_DOCUMENTS[parent])
    if entity == TENDER:
        schema.add("empenhos", ArrayType(NESTED_COMMITMENT))
    return schema


def with_document_id(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Prepend an ``_id`` column that matches the row's ``id`` in the relational tables."""
    return df.select(stable_id(key_columns).alias("_id"), "*")


def build_entity_documents(
    entity: Entity, tables: Mapping[str, DataFrame], limit: int = MAX_NESTED_COMMITMENTS
) -> DataFrame:
    """Build one document per row. Commitments embed their parents, tenders nest commitments, and others are flat."""
    df = tables[entity.name].select(*entity.columns)
    if entity == COMMITMENT:
        # Exclude the long descriptions from the parent joins so they are shuffled at most once.
        descriptions_df = df.select(*entity.key, "historico")
        df = embed_parents(df.drop("historico"), tables).join(
            descriptions_df, list(entity.key)
        )
    if entity == TENDER:
        df = nest_commitments(df, tables[COMMITMENT.name], limit)
    return with_document_id(df, entity.key).select(*document_schema(entity).names)


def embed_parents(
    commitments_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each commitment's managing unit (with its municipality), supplier and tender as sub-documents."""
    documents_df = commitments_df
    for parent in (TENDER, MANAGING_UNIT, SUPPLIER):
        fields = SUB_DOCUMENTS[parent].names
        documents_df = embed_parent(
            documents_df,
            get_parent_rows(parent, tables),
            parent.key,
            parent.name,
            fields,
            parent == TENDER,
        )
    return documents_df.select(
        *commitments_df.columns, *[parent.name for parent in EMBEDDED_PARENTS]
    )


def get_parent_rows(parent: Entity, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a parent entity's rows with all the fields its sub-document needs."""
    parent_df = tables[parent.name]
    if parent == MANAGING_UNIT:
        return embed_parent(
            parent_df,
            tables[MUNICIPALITY.name],
            MUNICIPALITY.key,
            MUNICIPALITY.name,
            _MUNICIPALITY.names,
        )
    return parent_df


def nest_commitments(
    tenders_df: DataFrame,
    commitments_df: DataFrame,
    limit: int = MAX_NESTED_COMMITMENTS,
) -> DataFrame:
    """Add ``empenhos``, each tender's commitments sorted by year and number. Fail if a tender exceeds ``limit``."""
    return nest_children(
        tenders_df,
        commitments_df,
        TENDER.key,
        "empenhos",
        NESTED_COMMITMENT.names,
        limit,
    )


def explode_commitments(tender_documents_df: DataFrame) -> DataFrame:
    """Flatten tender documents to one row per nested commitment."""
    return tender_documents_df.select(*TENDER.key, F.inline("empenhos"))


def paginate_supplier_commitments(
    commitments_df: DataFrame, page_size: int = 100
) -> DataFrame:
    """Split each supplier's commitments, in key order, into numbered documents of at most ``page_size`` entries."""
    fields = [*COMMITMENT.key, "valor_empenhado"]
    supplier_commitments_df = commitments_df.filter(
        F.col("doc_fornecedor").isNotNull()
    ).select("doc_fornecedor", *fields)
    return (
        with_page(
            supplier_commitments_df, ["doc_fornecedor"], COMMITMENT.key, page_size
        )
        .groupBy("doc_fornecedor", "page")
        .agg(
            F.count("*").alias("n_empenhos"),
            total("valor_empenhado").alias("total_empenhado"),
            F.sort_array(F.collect_list(F.struct(*fields))).alias("empenhos"),
        )
    )


def aggregate_tendered_spending(tender_documents_df: DataFrame) -> DataFrame:
    """Return tendered spending and the largest tender per managing unit and year, using only tender documents."""
    return (
        explode_commitments(tender_documents_df)
        .groupBy("cod_ug", "ano", "num_licitacao")
        .agg(F.count("*").alias("n_empenhos"), total("valor_empenhado").alias("amount"))
        .groupBy("cod_ug", "ano")
        .agg(
            F.count("*").alias("n_licitacoes"),
            F.sum("n_empenhos").alias("n_empenhos"),
            total("amount").alias("total_empenhado"),
            max_by_weight("num_licitacao", F.col("amount")).alias("top_licitacao"),
        )
    )

"""Migration of the stored entity tables to document collections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.documents import shapes
from spendlake.documents.store import collection
from spendlake.errors import IntegrityError
from spendlake.functions.keys import row_hash
from spendlake.model import COMMITMENT, ENTITIES, TENDER, Entity
from spendlake.operators.sets import union_with_label
from spendlake.quality.integrity import require_same_rows
from spendlake.runtime import run_in_parallel, materialize, temporary_scratch
from spendlake.sources.document_database import DocumentDatabase
from spendlake.sources.stored_table import StagedWrite, StoredTable


def migrate(
    tables: Mapping[str, DataFrame],
    target_dir: str,
    limit: int = shapes.MAX_NESTED_COMMITMENTS,
    compression: str | None = None,
) -> dict[str, DataFrame]:
    """Write one JSON Lines collection per table under ``target_dir``, and return the collections as read back.

    ``tables`` is the ``scan()`` result of a warehouse or relational database. No collection is published until
    all ten have been reconciled with their tables. A tender with over ``limit`` commitments fails the job.
    Documents repeat field names and embedded parents, so a ``compression`` such as ``gzip`` greatly reduces their size.
    """
    spark = tables[COMMITMENT.name].sparkSession

    def stage_and_reconcile(entity: Entity) -> tuple[StagedWrite, DataFrame]:
        target = collection(
            spark,
            f"{target_dir}/{entity.name}",
            shapes.document_schema(entity),
            compression,
        )
        staged_write = target.draft(
            shapes.build_entity_documents(entity, tables, limit)
        )
        documents = staged_write.read()
        reconcile_documents(entity, documents, tables)
        return staged_write, documents

    with temporary_scratch(spark):
        staged_writes, collections = zip(
            *run_in_parallel(spark, stage_and_reconcile, ENTITIES.values())
        )
    run_in_parallel(spark, StagedWrite.replace_table, staged_writes)
    return dict(zip(ENTITIES, collections))


def reconcile_documents(
    entity: Entity, documents: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    """Raise ``IntegrityError`` unless the documents match the table's rows, ids, relationships and parent values.

    Rows are compared by id and hash to avoid shuffling long text columns.
    """
    digest = row_hash(*entity.columns).alias("digest")
    if entity == COMMITMENT:
        _reconcile_commitments(
            documents.to(shapes.document_schema(entity)), tables, digest
        )
        return
    expected = tables[entity.name].select(F.col("id").alias("_id"), digest)
    require_same_rows(
        expected, documents.select("_id", digest), f"collection {entity.name}"
    )
    if entity == TENDER:
        nested = shapes.explode_commitments(documents)
        linked = tables[COMMITMENT.name].filter(F.col("licitacao_id").isNotNull())
        require_same_rows(
            linked.select(*nested.columns),
            nested,
            f"the commitments in collection {entity.name}",
        )


def load_document_database(
    spark: SparkSession, source_dir: str, database: DocumentDatabase
) -> None:
    """Load the collections under ``source_dir`` into a document database, replacing documents by ``_id``.

    Nothing is written if any document exceeds the server's size limit.
    """
    collections = {
        name: StoredTable.open(spark, f"{source_dir}/{name}").read()
        for name in ENTITIES
    }
    for step in (database.check_sizes, database.replace_documents):
        run_in_parallel(spark, lambda name: step(name, collections[name]), collections)


def _reconcile_commitments(
    documents: DataFrame, tables: Mapping[str, DataFrame], digest: Column
) -> None:
    parent_names = [parent.name for parent in shapes.EMBEDDED_PARENTS]
    hashes = [
        _embedded_parent_hash(parent, F.col(parent.name)).alias(parent.name)
        for parent in shapes.EMBEDDED_PARENTS
    ]
    document_hashes = materialize(documents.select("_id", digest, *hashes), "digests")
    has_parent_flags = [
        F.col(f"{name}_id").isNotNull().alias(name) for name in parent_names
    ]
    expected = tables[COMMITMENT.name].select(
        F.col("id").alias("_id"), digest, *has_parent_flags
    )
    actual = document_hashes.withColumns(
        {name: F.col(name).isNotNull() for name in parent_names}
    )
    checks = [
        lambda: require_same_rows(expected, actual, f"collection {COMMITMENT.name}"),
        lambda: _require_matching_parents(
            document_hashes.unpivot([], parent_names, "parent", "shown"), tables
        ),
    ]
    run_in_parallel(documents.sparkSession, lambda check: check(), checks)


def _require_matching_parents(
    embedded_hashes: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    def hash_parent_rows(parent: Entity) -> DataFrame:
        sub_document = F.struct(*shapes.SUB_DOCUMENTS[parent].names)
        return shapes.get_parent_rows(parent, tables).select(
            _embedded_parent_hash(parent, sub_document).alias("shown")
        )

    expected = union_with_label(
        {parent.name: hash_parent_rows(parent) for parent in shapes.EMBEDDED_PARENTS},
        "parent",
    )
    mismatches = (
        embedded_hashes.dropna()
        .distinct()
        .join(expected, ["parent", "shown"], "left_anti")
    )
    n_mismatches, example = mismatches.agg(F.count("*"), F.min("parent")).first()
    if n_mismatches:
        raise IntegrityError(
            f"{n_mismatches} embedded parents differ from their tables, such as in {example}"
        )


def _embedded_parent_hash(parent: Entity, sub_document: Column) -> Column:
    """Hash a sub-document together with the row's parent key, so that embedding the wrong parent is detected."""
    return F.when(
        sub_document.isNotNull(), row_hash(*parent.key, F.to_json(sub_document))
    )

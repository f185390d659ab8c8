"""Document collections stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions.keys import hash_bucket
from spendlake.operators.ranking import deduplicate_by_max
from spendlake.runtime import materialize_with_metric, temporary_scratch
from spendlake.sources.stored_table import StoredTable


def collection(
    spark: SparkSession, path: str, schema: StructType, compression: str | None = None
) -> StoredTable:
    """Return a table stored as UTF-8 JSON Lines. Null fields are written out; a malformed line fails the read."""
    return StoredTable(spark, path, schema, file_format="json", compression=compression)


class VersionedCollection:
    """A collection that supports upserts, with a per-document ``revision`` starting at 1.

    Updates append only the changed documents, and reads return the latest revision of each ``_id``.
    ``compact`` drops superseded revisions, after which reads need no shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.table = collection(
            spark, path, StructType(list(schema)).add("revision", "integer")
        )
        self._fields = schema.names

    def read(self) -> DataFrame:
        folders = self.table.manifest()["folders"]
        documents = self.table.read_folders(folders)
        return (
            deduplicate_by_max(documents, ["_id"], ["revision"])
            if len(folders) > 1
            else documents
        )

    def replace(self, documents: DataFrame) -> None:
        """Overwrite the collection with ``documents`` at revision 1."""
        self.table.replace(documents.withColumn("revision", F.lit(1)))

    def update(self, documents: DataFrame, n_batches: int = 2) -> int:
        """Upsert new and changed documents and return their count.

        Changes are committed in ``n_batches`` batches, so an interruption loses at most one batch of work. They are
        detected by comparing digests with the stored documents, so a retry is idempotent and applies only the rest.
        """
        digest = F.sha2(F.to_json(F.struct(*self._fields)), 256)
        latest_revision = F.max(F.struct("revision", digest.alias("digest"))).alias(
            "stored"
        )
        changed_df = (
            documents.join(
                self.table.read().groupBy("_id").agg(latest_revision), "_id", "left"
            )
            .filter(~digest.eqNullSafe(F.col("stored.digest")))
            .select(
                *self._fields,
                (F.coalesce("stored.revision", F.lit(0)) + 1).alias("revision"),
            )
        )
        with temporary_scratch(self.table.spark):
            changed_df, n_changed = materialize_with_metric(
                changed_df, "changed", F.count("*")
            )
            for batch_id in range(n_batches if n_changed else 0):
                self.table.append(
                    changed_df.filter(hash_bucket(["_id"], n_batches) == batch_id)
                )
        return n_changed

    def compact(self) -> None:
        """Rewrite the collection with only the latest revision of each document."""
        self.table.replace(self.read())

"""Write collections to a document database through its Spark connector."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.errors import OversizedDocumentError

MAX_DOCUMENT_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class DocumentDatabase:
    """A MongoDB database. The MongoDB Spark connector (version 10 or later) must be on the classpath."""

    uri: str = field(repr=False)
    database: str
    connector: str = "mongodb"
    max_document_bytes: int = MAX_DOCUMENT_BYTES

    def check_sizes(self, collection: str, documents: DataFrame) -> None:
        """Raise if any document exceeds the server's size limit, estimating size from its JSON encoding."""
        size = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        sizes = documents.select("_id", size.alias("size"))
        for row in (
            sizes.filter(F.col("size") > self.max_document_bytes).orderBy("_id").take(1)
        ):
            raise OversizedDocumentError(
                f"{collection} document {row['_id']} has {row['size']} bytes; "
                f"the limit is {self.max_document_bytes}"
            )

    def replace_documents(self, collection: str, documents: DataFrame) -> None:
        """Upsert whole documents by ``_id``, so task retries and reruns are idempotent.

        The server creates the collection on the first insert.
        """
        options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
            "ordered": "false",
        }
        documents.write.format(self.connector).options(**options).mode("append").save()

"""Upserts of new and corrected commitments into a stored table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions.keys import all_not_null
from spendlake.layouts import EXPENSES
from spendlake.model import COMMITMENT, COMMITMENT_TERMS, STUDY_PERIOD, Period
from spendlake.normalize.entities import derive_entity
from spendlake.sources.dataset import received_schema
from spendlake.sources.stored_table import StoredTable


@dataclass(frozen=True)
class CommitmentLedger:
    """A commitment table under ``path`` that supports row-level upserts and never deletes.

    Each row records the ``edition`` (1-based merge number) that last included it and the resulting ``action``.
    """

    spark: SparkSession
    path: str
    period: Period = STUDY_PERIOD

    @property
    def table(self) -> StoredTable:
        schema = (
            StructType(list(COMMITMENT.schema))
            .add("edition", "integer")
            .add("action", "string")
        )
        return StoredTable(
            self.spark, f"{self.path}/{COMMITMENT.name}", schema, partition_by="ano"
        )

    @property
    def set_aside(self) -> StoredTable:
        """The quarantine table for rows with a null key column, partitioned by their source ``edition``."""
        schema = received_schema(EXPENSES).add("edition", "integer")
        return StoredTable(
            self.spark, f"{self.path}/set_aside", schema, partition_by="edition"
        )

    def merge(self, expenses: DataFrame) -> None:
        """Upsert the extract's current commitments. Matched rows are fully overwritten, even with nulls.

        Only the affected year partitions are rewritten, and they are published atomically.
        """
        edition = self.table.notes.get("edition", 0) + 1
        null_key_rows = expenses.filter(~all_not_null(COMMITMENT.key)).withColumn(
            "edition", F.lit(edition)
        )
        # If this merge fails, the next one reuses its edition number and overwrites these rows too.
        self.set_aside.draft(null_key_rows).replace_partitions(also=[edition])
        incoming = derive_entity(COMMITMENT, {EXPENSES.name: expenses}, self.period)
        existing = self.table.read_partitions_of(
            expenses.filter(self.period.has_year() & all_not_null(COMMITMENT.key))
        )
        merged = _upsert_rows(existing, incoming.withColumn("edition", F.lit(edition)))
        self.table.replace_partitions(merged, {"edition": edition})

    def last_merge(self) -> DataFrame:
        """Return all commitments, marked ``inserted``, ``updated``, ``unchanged`` or ``kept`` by the latest merge."""
        in_latest_merge = F.col("edition") == self.table.notes.get("edition", 0)
        action = F.when(in_latest_merge, F.col("action")).otherwise("kept")
        return self.table.read().select(
            *COMMITMENT.key, *COMMITMENT_TERMS, action.alias("action")
        )


def _upsert_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows tagged with their merge ``action``, plus the unmatched existing rows."""

    def terms_struct(side: str) -> Column:
        return F.struct(*[f"{side}.{name}" for name in COMMITMENT_TERMS])

    has_incoming = F.col("new.edition").isNotNull()
    action = (
        F.when(~has_incoming, F.col("old.action"))
        .when(F.col("old.edition").isNull(), "inserted")
        .when(terms_struct("old") == terms_struct("new"), "unchanged")
        .otherwise("updated")
    )
    merged_columns = [
        F.when(has_incoming, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in (*COMMITMENT.attributes, "edition")
    ]
    joined = existing.alias("old").join(
        incoming.alias("new"), list(COMMITMENT.key), "full"
    )
    return joined.select(*COMMITMENT.key, *merged_columns, action.alias("action"))

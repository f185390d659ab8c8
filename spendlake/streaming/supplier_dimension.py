"""Supplier dimension, updated incrementally from the expense and tender streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.layouts import LAYOUTS
from spendlake.model import STUDY_PERIOD, Period
from spendlake.operators.ranking import deduplicate_by_max
from spendlake.operators.sets import union_by_name
from spendlake.sources.dataset import received_schema
from spendlake.streaming.job import StreamJob, is_batch_pending


class SupplierDimension(StreamJob):
    """Upserts ``suppliers`` from ``inboxes``, which maps each extract category to its input directory.

    Dimension rows use only min and max aggregates, so out-of-order and duplicate records do not affect them.
    The aggregates live in Spark's state store. Each micro-batch appends its updated suppliers to ``table``
    without reading it, and the row from the latest batch is a supplier's current version.
    """

    columns = ("recebido_em", "ano", "doc_fornecedor", "nome_fornecedor")
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inboxes: Mapping[str, str],
        folder: str,
        period: Period = STUDY_PERIOD,
    ):
        super().__init__(spark, folder)
        self.inboxes = inboxes
        self.period = period
        self.table = self.stored(
            "suppliers",
            "doc_fornecedor string, nome_fornecedor string, ultimo_ano int, "
            "first_seen_at timestamp, last_seen_at timestamp, batch long",
        )

    def stream(self) -> DataFrame:
        records_df = union_by_name(
            self.watch(inbox, received_schema(LAYOUTS[name]))
            for name, inbox in self.inboxes.items()
        )
        return (
            records_df.filter(
                self.period.has_year() & F.col("doc_fornecedor").isNotNull()
            )
            .groupBy("doc_fornecedor")
            .agg(
                F.max(
                    F.struct(F.col("ano").alias("ultimo_ano"), "nome_fornecedor")
                ).alias("latest"),
                F.min("recebido_em").alias("first_seen_at"),
                F.max("recebido_em").alias("last_seen_at"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must be evaluated too, because evaluation is what updates the state store.
        staged = self.table.draft(
            batch_df.select("*", "latest.*", F.lit(batch_id).alias("batch"))
        )
        if is_batch_pending(self.table, batch_id):
            staged.append({"batch": batch_id})

    def suppliers(self) -> DataFrame:
        return self._latest().drop("batch")

    def compact(self) -> None:
        """Rewrite the table with only the latest row per supplier. Call only while the stream is stopped."""
        self.table.replace(self._latest(), self.table.notes)

    def _latest(self) -> DataFrame:
        return deduplicate_by_max(self.table.read(), ["doc_fornecedor"], ["batch"])

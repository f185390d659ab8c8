"""Streaming ingestion and validation of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions.numbers import total
from spendlake.layouts import EXPENSES, Layout
from spendlake.model import STUDY_PERIOD, Period
from spendlake.normalize.conform import REJECT_SCHEMA, accepted, rejected, validate
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize
from spendlake.sources.csv_files import read_lines, scan_lines
from spendlake.streaming.job import StreamJob, is_batch_pending


class CsvIngest(StreamJob):
    """Appends the records of each expense file in ``inbox`` to ``staging`` (partitioned by year) or ``rejects``.

    Files must arrive atomically, and each is loaded exactly once. With a ``multiline`` dialect, quoted fields may
    contain line breaks and large files remain splittable.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        period: Period = STUDY_PERIOD,
        layout: Layout = EXPENSES,
    ):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.period = period
        self.layout = layout
        self.staging = self.stored(
            "staging",
            StructType([REJECT_SCHEMA["source_file"], *EXPENSES.schema]),
            "ano",
        )
        self.rejects = self.stored("rejects", REJECT_SCHEMA)

    def stream(self) -> DataFrame:
        return read_lines(self.spark.readStream, self.inbox, self.layout)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        validated = materialize(
            validate(scan_lines(batch, self.layout).records, self.layout), "validated"
        )
        accepted_rows = accepted(validated).filter(self.period.has_year())
        for table, rows in (
            (self.staging, accepted_rows),
            (self.rejects, rejected(validated)),
        ):
            if is_batch_pending(table, batch_id):
                table.append(rows, {"batch": batch_id})

    def per_file(self) -> DataFrame:
        """Return the staged and rejected record counts and total staged amount for each file ingested so far."""
        return (
            union_by_name([self.staging.read(), self.rejects.read()])
            .groupBy(F.col("source_file").alias("arquivo"))
            .agg(
                F.count_if(F.col("reason").isNull()).alias("n_staged"),
                F.count("reason").alias("n_rejected"),
                total("valor_empenhado").alias("total_empenhado"),
            )
        )

"""Incremental monthly totals that handle late, duplicate and corrected expense records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.functions.keys import all_not_null
from spendlake.functions.numbers import total
from spendlake.layouts import EXPENSES
from spendlake.model import COMMITMENT, STUDY_PERIOD, Period
from spendlake.normalize.entities import current_commitments
from spendlake.operators.joins import filter_by_values, lookup
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize
from spendlake.sources.dataset import received_schema
from spendlake.streaming.job import StreamJob, is_batch_pending

_KEY = list(COMMITMENT.key)
_VERSION_KEY = [*_KEY, "id_registro"]
_VALUE_COLUMNS = ["id_registro", "cod_municipio", "data_empenho", "valor_empenhado"]


class MonthlySpend(StreamJob):
    """Maintains ``totals`` per municipality and month over the current version of each commitment.

    There is no watermark, so Spark's state store keeps the current version of every commitment. The aggregate
    also combines a commitment's corrections before the shuffle. Each batch appends its new versions to
    ``versions`` and updates the totals by the delta between the new and superseded versions.

    Superseded versions are looked up only for the batch's keys. Versions are partitioned by year and sorted by unit
    and number, so the keys of a small batch become pushdown filters that skip nearly all Parquet pages.
    """

    columns = (*_KEY, *_VALUE_COLUMNS)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        period: Period = STUDY_PERIOD,
    ):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.period = period
        input_schema = received_schema(EXPENSES)
        self.versions = self.stored(
            "versions", StructType([input_schema[name] for name in self.columns]), "ano"
        )
        self.totals = self.stored(
            "totals",
            "cod_municipio string, month_start date, n_empenhos long, total_empenhado decimal(38,2)",
        )

    def stream(self) -> DataFrame:
        records = self.watch(self.inbox, received_schema(EXPENSES)).filter(
            self.period.has_year() & all_not_null(_KEY)
        )
        return (
            records.groupBy(*_KEY)
            .agg(F.max(F.struct(*_VALUE_COLUMNS)).alias("current"))
            .select(*_KEY, "current.*")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the versions last, so a batch retried for either table computes the same changes.
        updates = materialize(batch, "named")
        existing = materialize(self.stored_versions(updates), "known")
        changes = lookup(
            updates, existing.select(*_VERSION_KEY), _VERSION_KEY, "left_anti"
        )
        if is_batch_pending(self.totals, batch_id):
            totals = (
                union_by_name(
                    [
                        self.totals.read(),
                        _compute_deltas(updates, 1),
                        _compute_deltas(existing, -1),
                    ]
                )
                .groupBy("cod_municipio", "month_start")
                .agg(
                    F.sum("n_empenhos").alias("n_empenhos"),
                    total("total_empenhado").alias("total_empenhado"),
                )
            )
            self.totals.replace(
                totals.filter(F.col("n_empenhos") > 0), {"batch": batch_id}
            )
        if is_batch_pending(self.versions, batch_id):
            self.versions.append(
                changes.repartitionByRange(*_KEY).sortWithinPartitions(*_KEY),
                {"batch": batch_id},
            )

    def stored_versions(self, updates: DataFrame) -> DataFrame:
        """Return the latest stored version of each commitment in ``updates``."""
        stored = self.versions.read()
        for column in _KEY if self.versions.folders() else ():
            stored = filter_by_values(stored, updates, column)
        return current_commitments(
            lookup(stored, updates.select(*_KEY), _KEY, "left_semi"), self.period
        )

    def commitments(self) -> DataFrame:
        """Return the current version of every commitment seen so far."""
        return current_commitments(self.versions.read(), self.period)


def _compute_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.select(
        "cod_municipio",
        F.trunc("data_empenho", "month").alias("month_start"),
        F.lit(sign).alias("n_empenhos"),
        (F.col("valor_empenhado") * sign).alias("total_empenhado"),
    )

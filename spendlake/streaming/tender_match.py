"""Match incoming expense records against the tender stream."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null
from spendlake.layouts import LAYOUTS, TENDERS
from spendlake.model import TENDER
from spendlake.operators.ranges import count_in_ranges
from spendlake.operators.sets import union_by_name
from spendlake.runtime import temporary_scratch
from spendlake.sources.dataset import received_schema
from spendlake.streaming.job import StreamJob, is_batch_pending

_KEY = list(TENDER.key)
# Timestamps are stored as epoch microseconds. This sentinel is later than any record's timestamp.
_MAX_TIME = 2**62


class _StreamProgress(NamedTuple):
    """High-water marks of both streams as of the latest batch, and that batch's earliest expense timestamp."""

    batch: int = -1
    last_tender: int = -_MAX_TIME
    last_expense: int = -_MAX_TIME
    oldest_new_expense: int = _MAX_TIME


class TenderMatch(StreamJob):
    """Writes one row to ``outcomes`` per expense record that references a tender.

    A tender record matches if it arrived between ``lookback`` before and ``wait`` after the expense. The
    expense is buffered in the ``arrivals`` log until the tender stream passes the end of that interval; matches
    are then counted by time range. A stream-stream join would instead pair every expense of a tender with
    every bid on that tender, all in a single task.
    """

    columns = ("id_registro", "recebido_em", *_KEY)

    def __init__(
        self,
        spark: SparkSession,
        inboxes: Mapping[str, str],
        folder: str,
        lookback: timedelta = timedelta(days=365),
        wait: timedelta = timedelta(days=30),
    ):
        super().__init__(spark, folder)
        self.inboxes = inboxes
        self._lookback, self._wait = (
            duration // timedelta(microseconds=1) for duration in (lookback, wait)
        )
        # The log is only queried by time range, so file statistics let reads skip old files.
        self.arrivals = self.stored(
            "arrivals",
            "is_tender boolean, id long, cod_ug string, num_licitacao string, at long, batch long",
        )
        self.outcomes = self.stored(
            "outcomes",
            "id_registro long, cod_ug string, num_licitacao string, n_matches long, first_match_at timestamp",
        )

    def stream(self) -> DataFrame:
        return union_by_name(
            self.watch(inbox, received_schema(LAYOUTS[name]))
            .filter(all_not_null(_KEY))
            .select(
                F.lit(name == TENDERS.name).alias("is_tender"),
                F.col("id_registro").alias("id"),
                *_KEY,
                F.unix_micros("recebido_em").alias("at"),
            )
            for name, inbox in self.inboxes.items()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.arrivals, batch_id):
            self._log(batch_df, batch_id)
        if is_batch_pending(self.outcomes, batch_id):
            self._settle(self._progress().last_tender - self._wait)

    def flush(self) -> None:
        """Write outcomes for all buffered expenses immediately. Call only while the stream is stopped."""
        with temporary_scratch(self.spark):
            self._settle(self._progress().last_expense + 1)

    def _progress(self) -> _StreamProgress:
        return _StreamProgress(**self.arrivals.notes)

    def _log(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._progress()
        staged = self.arrivals.draft(batch_df.withColumn("batch", F.lit(batch_id)))
        tender_ts = F.when(F.col("is_tender"), F.col("at"))
        expense_ts = F.when(~F.col("is_tender"), F.col("at"))
        bounds_df = staged.read().agg(
            F.greatest(F.max(tender_ts), F.lit(previous.last_tender)),
            F.greatest(F.max(expense_ts), F.lit(previous.last_expense)),
            F.least(F.min(expense_ts), F.lit(_MAX_TIME)),
        )
        staged.append(_StreamProgress(batch_id, *bounds_df.first())._asdict())

    def _settle(self, end_ts: int) -> None:
        """Write outcomes for expenses received before ``end_ts`` that do not have one yet.

        This covers expenses since the previous watermark and, if the expense stream is lagging, late-arriving
        expenses first seen in a batch whose outcomes are still pending.
        """
        progress = self._progress()
        watermark = self.outcomes.notes.get("settled_until", -_MAX_TIME)
        start_ts = (
            min(watermark, progress.oldest_new_expense)
            if is_batch_pending(self.outcomes, progress.batch)
            else watermark
        )
        end_ts = max(watermark, end_ts)
        arrivals_df = self.arrivals.read()
        arrival_ts = F.col("at")
        is_tender = F.col("is_tender")
        expenses_df = (
            arrivals_df.filter(
                ~is_tender & (arrival_ts >= start_ts) & (arrival_ts < end_ts)
            )
            .groupBy("id", *_KEY, "at")
            .agg(F.min("batch").alias("first_batch"))
            .filter(
                (arrival_ts >= watermark) | (F.col("first_batch") == progress.batch)
            )
            .withColumns(
                {"low": arrival_ts - self._lookback, "high": arrival_ts + self._wait}
            )
        )
        tenders_df = arrivals_df.filter(
            is_tender
            & arrival_ts.between(start_ts - self._lookback, end_ts + self._wait)
        )
        outcomes_df = count_in_ranges(
            expenses_df, tenders_df.select("id", *_KEY, "at").distinct(), _KEY
        ).select(
            F.col("id").alias("id_registro"),
            *_KEY,
            F.col("n_points").alias("n_matches"),
            F.timestamp_micros("first_at").alias("first_match_at"),
        )
        self.outcomes.append(
            outcomes_df, {"batch": progress.batch, "settled_until": end_ts}
        )

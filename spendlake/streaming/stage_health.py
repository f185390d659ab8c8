"""Health metrics for ETL stages, aggregated over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.metrics.recorder import ATTEMPT_KEY, METRICS_SCHEMA, OK
from spendlake.metrics.reports import valid_duration_seconds
from spendlake.runtime import materialize
from spendlake.streaming.job import StreamJob, is_batch_pending

# Spark aligns windows to the Unix epoch (a Thursday, UTC), so shift them to start on Monday.
_WINDOW_START_OFFSET = "4 days"


class StageHealth(StreamJob):
    """Maintains a per-stage ``summary`` over sliding windows of ``weeks`` weeks that start every Monday.

    There is no watermark, so each attempt is counted exactly once, no matter how late it arrives.
    """

    columns = (*ATTEMPT_KEY, "seconds", "rows_out", "status")
    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, folder: str, weeks: int = 4):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.weeks = weeks
        self.summary = self.stored(
            "summary",
            "stage string, window_start timestamp, n_attempts long, n_failed long, rows_written long, "
            "max_seconds double",
        )

    def stream(self) -> DataFrame:
        succeeded = F.col("status") == OK
        return (
            self.watch(self.inbox, METRICS_SCHEMA)
            .dropDuplicates(list(ATTEMPT_KEY))
            .groupBy(
                "stage",
                F.window(
                    "started_at", f"{self.weeks} weeks", "1 week", _WINDOW_START_OFFSET
                ),
            )
            .agg(
                F.count("*").alias("n_attempts"),
                F.count_if(~succeeded).alias("n_failed"),
                F.coalesce(F.sum(F.when(succeeded, F.col("rows_out"))), F.lit(0)).alias(
                    "rows_written"
                ),
                F.max(valid_duration_seconds()).alias("max_seconds"),
            )
            .withColumn("window_start", F.col("window.start"))
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Replayed batches must be evaluated too, because evaluation is what updates the state store.
        updates_df = materialize(batch_df, "windows")
        if is_batch_pending(self.summary, batch_id):
            self.summary.upsert(
                updates_df, ["stage", "window_start"], {"batch": batch_id}
            )

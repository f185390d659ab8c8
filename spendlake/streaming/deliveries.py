"""Group each managing unit's expense records into deliveries using session windows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.layouts import EXPENSES
from spendlake.operators.sets import create_placeholder_rows, union_by_name
from spendlake.runtime import materialize_with_metric
from spendlake.sources.dataset import received_schema
from spendlake.streaming.job import StreamJob, is_batch_pending

END_OF_TIME = datetime(9999, 12, 31, tzinfo=timezone.utc)

_SECONDS_PER_DAY = 86_400
# Watermarks start at the Unix epoch and would drop records at or before it, so event time is shifted forward.
_EVENT_TIME_OFFSET = timedelta(days=2000 * 365)


class DeliverySessionizer(StreamJob):
    """Appends a session to ``deliveries`` once a unit has been inactive for longer than ``gap``.

    Records must arrive ordered by receipt time, within ``watermark_delay``. A record behind the watermark may
    be omitted from an already closed session, so all such records are written to ``disordered``.
    A record counts as late if it was received more than ``late_after_days`` after its commitment date.
    """

    columns = ("id_registro", "recebido_em", "cod_ug", "data_empenho")
    # Also merge sessions before the shuffle, so a very large unit shuffles few rows.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        gap: str = "30 minutes",
        watermark_delay: str = "1 hour",
        late_after_days: int = 60,
    ):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.gap = gap
        self.disorder = watermark_delay
        self.late_after_days = late_after_days
        self.deliveries = self.stored(
            "deliveries",
            "cod_ug string, first_at timestamp, last_at timestamp, n_records long, n_late long",
        )
        self.disordered = self.stored(
            "disordered", "id_registro long, cod_ug string, recebido_em timestamp"
        )

    def stream(self) -> DataFrame:
        delay_days = F.floor(
            F.unix_seconds("recebido_em") / _SECONDS_PER_DAY
        ) - F.unix_date("data_empenho")
        records = (
            self.watch(self.inbox, received_schema(EXPENSES))
            .filter(F.col("cod_ug").isNotNull())
            .select(
                "id_registro",
                "cod_ug",
                "recebido_em",
                (delay_days > self.late_after_days).alias("late"),
            )
        )
        heartbeats = self.spark.readStream.schema("recebido_em timestamp").parquet(
            f"{self.folder}/clock/*.parquet"
        )
        events = union_by_name([records, heartbeats])
        event_time = F.timestamp_micros(
            F.unix_micros("recebido_em") + _EVENT_TIME_OFFSET // timedelta.resolution
        )
        sessions = (
            events.withColumn("clock", event_time)
            .withWatermark("clock", self.disorder)
            .dropDuplicates(["id_registro", "clock"])
            .groupBy("cod_ug", F.session_window("clock", self.gap))
            .agg(
                F.min("recebido_em").alias("first_at"),
                F.max("recebido_em").alias("last_at"),
                F.count("*").alias("n_records"),
                F.count_if("late").alias("n_late"),
            )
        )
        return union_by_name([sessions, events])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluate retried batches too, because evaluation is what updates the streaming state.
        watermark = F.lit(self.disordered.notes.get("horizon")).cast("long")
        batch_watermark = F.max(
            F.unix_micros(F.col("recebido_em") - F.expr(f"INTERVAL {self.disorder}"))
        )
        batch, next_watermark = materialize_with_metric(
            batch, "batch", F.greatest(batch_watermark, watermark)
        )
        batch = batch.filter(F.col("cod_ug").isNotNull())
        if is_batch_pending(self.deliveries, batch_id):
            self.deliveries.append(
                batch.filter(F.col("n_records").isNotNull()), {"batch": batch_id}
            )
        if is_batch_pending(self.disordered, batch_id):
            out_of_order_records = batch.filter(
                F.unix_micros("recebido_em") <= watermark
            )
            self.disordered.append(
                out_of_order_records, {"batch": batch_id, "horizon": next_watermark}
            )

    def advance_clock(self, event_time: datetime = END_OF_TIME) -> None:
        """Write a heartbeat at ``event_time`` to advance the watermark and close idle sessions."""
        create_placeholder_rows(
            self.spark, [{"recebido_em": event_time}]
        ).write.parquet(f"{self.folder}/clock", mode="append")

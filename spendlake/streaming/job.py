"""Base class for streaming jobs, with checkpointing and exactly-once table writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendlake.runtime import is_local_mode, temporary_scratch
from spendlake.sources.stored_table import StoredTable


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``folder``. A new instance resumes from the checkpoint.

    On restart, Spark retries the unfinished micro-batch with the same ID. Each table commit records its
    batch ID, so ``is_batch_pending`` can tell which tables still need the batch.
    """

    columns: ClassVar[Sequence[str]] = ()
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the stream with a trigger such as ``processingTime="5 minutes"``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.spark):
                self.apply(batch, batch_id)

        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _override_settings(
            self.spark, {**_state_partition_settings(self.spark), **self.settings}
        ):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def watch(self, inbox: str, schema: StructType) -> DataFrame:
        """Stream the job's ``columns`` from the Parquet files that arrive in ``inbox``."""
        return self.spark.readStream.schema(
            StructType([schema[name] for name in self.columns])
        ).parquet(inbox)

    def stored(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> StoredTable:
        """Return the named table under the job's directory."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, partition_by)


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be committed to the table."""
    return table.notes.get("batch", -1) < batch_id


def _state_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Cap shuffle partitions at the core count in local mode, where extra partitions only add state store files."""
    if not is_local_mode(spark):
        return {}
    conf_key = "spark.sql.shuffle.partitions"
    return {
        conf_key: str(
            min(int(spark.conf.get(conf_key)), spark.sparkContext.defaultParallelism)
        )
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them on start, so they can be restored right after."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)

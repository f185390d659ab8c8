"""Resource usage per ETL stage: CPU time, I/O and shuffle bytes, spill and task skew."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.filesystem import HadoopDirectory
from spendlake.metrics.event_log import logging_events, read_tasks
from spendlake.metrics.recorder import MetricsRecorder, StageCounts
from spendlake.runtime import shared_folder
from spendlake.sources.stored_table import StoredTable

RUN_PROPERTY = "spendlake.run"
STAGE_PROPERTY = "spendlake.stage"
_BYTE_COLUMNS = ["input_bytes", "output_bytes", "shuffle_bytes", "spill_bytes"]
_RESOURCE_SCHEMA = (
    "run_id string, stage string, rows_out long, n_tasks long, task_seconds double, cpu_seconds double, "
    "max_task_seconds double, skew double, input_bytes long, output_bytes long, shuffle_bytes long, spill_bytes long"
)


class ResourceRecorder(MetricsRecorder):
    """A recorder that also appends each stage's resource usage to the table at ``resources_path``.

    Each stage tags its thread with local properties, which Spark propagates to every job the thread submits,
    including broadcasts. This distinguishes concurrent stages, other runs and unrelated jobs in the session.
    The caller's job group is left unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, resources_path: str):
        super().__init__(spark, path)
        self.resources = StoredTable(
            spark, resources_path, StructType.fromDDL(_RESOURCE_SCHEMA)
        ).create()

    @contextmanager
    def measure_run(self) -> Iterator[None]:
        """Log task events within the context, then append one row per stage measured in it, even on failure."""
        spark, prior = self.table.spark, self.this_run()
        with HadoopDirectory(spark, shared_folder(spark)).temporary_child() as log_dir:
            try:
                with logging_events(spark, log_dir):
                    yield
            finally:
                self.resources.append(
                    aggregate_resource_usage(
                        self.this_run().exceptAll(prior), read_tasks(spark, log_dir)
                    )
                )

    @contextmanager
    def measure_stage(self, stage: str) -> Iterator[StageCounts]:
        sc = self.table.spark.sparkContext
        properties = {RUN_PROPERTY: self.run_id, STAGE_PROPERTY: stage}
        previous_properties = {name: sc.getLocalProperty(name) for name in properties}
        with super().measure_stage(stage) as counts:
            try:
                for name, value in properties.items():
                    sc.setLocalProperty(name, value)
                yield counts
            finally:
                for name, value in previous_properties.items():
                    sc.setLocalProperty(name, value)

    def resources_of_run(self) -> DataFrame:
        """Return the resource metrics recorded for this run."""
        return self.resources.read().filter(F.col("run_id") == self.run_id)


def aggregate_resource_usage(stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Aggregate the metrics of tagged event log ``tasks`` for each recorded stage.

    ``skew`` is the ratio of maximum to mean task duration, from 1 to ``n_tasks``, or null if total task time is zero.
    """
    properties = F.col("properties")
    duration_ms = F.col("milliseconds")
    aggregations = {
        "n_tasks": F.count("*"),
        "task_seconds": F.sum(duration_ms) / 1e3,
        "cpu_seconds": F.sum("cpu_nanoseconds") / 1e9,
        "max_task_seconds": F.max(duration_ms) / 1e3,
        "skew": F.try_divide(F.max(duration_ms) * F.count("*"), F.sum(duration_ms)),
        **{name: F.sum(name) for name in _BYTE_COLUMNS},
    }
    tasks_by_stage = tasks.groupBy(
        properties[RUN_PROPERTY].alias("run_id"),
        properties[STAGE_PROPERTY].alias("stage"),
    )
    usage = tasks_by_stage.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    stage_usage = stages.select("run_id", "stage", "rows_out").join(
        usage, ["run_id", "stage"], "left"
    )
    return stage_usage.fillna(0, [name for name in aggregations if name != "skew"])

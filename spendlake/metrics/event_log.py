"""Capture a Spark event log for part of a session and parse its task metrics, without the Spark UI."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup

DRAIN_TIMEOUT_MS = 300_000
_STAGE_ATTEMPT_SCHEMA = "`Stage ID` int, `Stage Attempt ID` int"
_STAGE_SUBMITTED_SCHEMA = (
    f"`Stage Info` struct<{_STAGE_ATTEMPT_SCHEMA}>, Properties map<string, string>"
)
_TASK_END_SCHEMA = f"""{_STAGE_ATTEMPT_SCHEMA}, `Task Metrics` struct<
    `Executor Run Time` long, `Executor CPU Time` long, `Disk Bytes Spilled` long,
    `Input Metrics` struct<`Bytes Read` long, `Records Read` long>, `Output Metrics` struct<`Bytes Written` long>,
    `Shuffle Write Metrics` struct<`Shuffle Bytes Written` long>>"""
# Maps each task metric to its field path in the event log.
TASK_METRICS = {
    "milliseconds": "`Executor Run Time`",
    "cpu_nanoseconds": "`Executor CPU Time`",
    "input_bytes": "`Input Metrics`.`Bytes Read`",
    "input_rows": "`Input Metrics`.`Records Read`",
    "output_bytes": "`Output Metrics`.`Bytes Written`",
    "shuffle_bytes": "`Shuffle Write Metrics`.`Shuffle Bytes Written`",
    "spill_bytes": "`Disk Bytes Spilled`",
}


@contextmanager
def logging_events(spark: SparkSession, folder: str) -> Iterator[None]:
    """Log Spark events within the context to an existing folder, whether or not session event logging is enabled.

    The log is complete once the context exits.
    """
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.org.apache.hadoop.fs.Path(folder).toUri()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty(DRAIN_TIMEOUT_MS)
        sc.removeSparkListener(listener)
        listener.stop()


def read_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Read a single application's uncompressed event log into one row per task attempt.

    Each row holds the ``TASK_METRICS`` and, in ``properties``, the local properties of the submitting thread.
    Failed and speculative attempts are included because they also consume resources. Attempts whose executor
    was lost report zeros.
    """
    lines = spark.read.text(path)

    def parse_events(event_type: str, schema: str) -> DataFrame:
        matching_lines = lines.filter(
            F.col("value").startswith(f'{{"Event":"{event_type}"')
        )
        return matching_lines.select(
            F.from_json("value", schema).alias("event")
        ).select("event.*")

    stages = parse_events(
        "SparkListenerStageSubmitted", _STAGE_SUBMITTED_SCHEMA
    ).select("`Stage Info`.*", "Properties")
    metrics = [
        F.coalesce(f"`Task Metrics`.{field_path}", F.lit(0))
        for field_path in TASK_METRICS.values()
    ]
    tasks = parse_events("SparkListenerTaskEnd", _TASK_END_SCHEMA).select(
        "Stage ID", "Stage Attempt ID", *metrics
    )
    join_keys = ["stage_id", "attempt"]
    return lookup(
        tasks.toDF(*join_keys, *TASK_METRICS),
        stages.toDF(*join_keys, "properties"),
        join_keys,
        "inner",
    )

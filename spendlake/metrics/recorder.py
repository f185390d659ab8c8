"""Record each ETL stage attempt as a row in a metrics table."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.operators.sets import create_placeholder_rows
from spendlake.sources.stored_table import StoredTable

OK = "ok"
FAILED = "failed"

ATTEMPT_KEY = ("run_id", "stage", "started_at")

METRICS_SCHEMA = (
    StructType()
    .add("run_id", "string")
    .add("stage", "string")
    .add("started_at", "timestamp")
    .add("seconds", "double")
    .add("rows_in", "long")
    .add("rows_out", "long")
    .add("rows_rejected", "long")
    .add("status", "string")
)


@dataclass
class StageCounts:
    """Row counts reported by a stage. A count stays null if the stage fails before setting it."""

    rows_in: int | None = None
    rows_out: int | None = None
    rows_rejected: int | None = None


class MetricsRecorder:
    """Appends one run's stage metrics to the table at ``path``, creating the table if it does not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, METRICS_SCHEMA).create()
        self.run_id = uuid.uuid4().hex
        self._one_writer = threading.Lock()

    @contextmanager
    def measure_run(self) -> Iterator[None]:
        """Wrap all stages of a run. A no-op here, since row counts and timings need no run-level setup."""
        yield

    @contextmanager
    def measure_stage(self, stage: str) -> Iterator[StageCounts]:
        """Time a stage and yield counts for the caller to populate. Failures are recorded before they propagate."""
        counts, status = StageCounts(), FAILED
        started_at = datetime.now(timezone.utc)
        start = time.monotonic()
        try:
            yield counts
            status = OK
        finally:
            timing = {"started_at": started_at, "seconds": time.monotonic() - start}
            row = {
                "run_id": self.run_id,
                "stage": stage,
                **timing,
                **asdict(counts),
                "status": status,
            }
            with self._one_writer:
                self.table.append(create_placeholder_rows(self.table.spark, [row]))

    def this_run(self) -> DataFrame:
        """Return the stage metrics recorded for this run."""
        return self.table.read().filter(F.col("run_id") == self.run_id)

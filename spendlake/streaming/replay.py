"""Backfill a streaming job by replaying stored tables in their original arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.sets import union_by_name
from spendlake.runtime import run_in_parallel
from spendlake.streaming.job import StreamJob

Job = TypeVar("Job", bound=StreamJob)

BATCHES = 3


def replay(
    job_factory: Callable[[], Job],
    sources: Mapping[str, DataFrame],
    time_column: str,
    n_batches: int = BATCHES,
) -> Job:
    """Write each source to its input directory in equal time ranges, running the job after each range.

    The job is recreated after every range, so it can rely only on persisted state.
    """
    job = job_factory()
    for time_filter in _build_time_range_filters(
        sources.values(), time_column, n_batches
    ):
        pending_writes = [
            (rows.filter(time_filter).select(*job.columns), inbox)
            for inbox, rows in sources.items()
        ]
        run_in_parallel(job.spark, _write_to_inbox, pending_writes)
        job.catch_up()
        job = job_factory()
    return job


def _build_time_range_filters(
    sources: Iterable[DataFrame], time_column: str, n_ranges: int
) -> list[Column]:
    """Build filters that split the sources' overall time range into ``n_ranges`` equal intervals."""
    timestamps = union_by_name(
        rows.select(F.unix_micros(time_column).alias("time")) for rows in sources
    )
    min_ts, max_ts = (
        ts or 0 for ts in timestamps.agg(F.min("time"), F.max("time")).first()
    )
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // n_ranges))
        for i in range(n_ranges + 1)
    ]
    return [
        (F.col(time_column) >= start) & (F.col(time_column) < end)
        for start, end in pairwise(bounds)
    ]


def _write_to_inbox(delivery: tuple[DataFrame, str]) -> None:
    rows, inbox = delivery
    rows.write.parquet(inbox, mode="append")

"""Runtime helpers for multi-step jobs: shared scratch storage, lineage truncation and parallel actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spendlake.filesystem import HadoopDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

_active_scratch_dir: ContextVar[str | None] = ContextVar("open_scratch", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set in ``spark.checkpoint.dir``.

    The directory is optional only in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_active_scratch_dir.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a temporary directory that is deleted on exit.

    Intended for steps that write out their results. DataFrames materialized in the block must not be used after it.
    """
    with HadoopDirectory(spark, shared_folder(spark)).temporary_child() as path:
        token = _active_scratch_dir.set(path)
        try:
            yield
        finally:
            _active_scratch_dir.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, truncating its lineage.

    The data survives executor loss. Unlike an RDD checkpoint, it also allows downstream column pruning
    and gives the optimizer an actual size instead of an estimate compounded over many joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute an aggregate metric over it in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, metric.alias("metric")), label)
    return materialized, observation.get["metric"]


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, so small jobs use task slots that large ones leave idle.

    All actions finish before the first failure, if any, is raised. Each thread uses the caller's session
    and scratch directory, and inherits a copy of its job group, tags and scheduler pool.
    """

    def run_action(item: Item) -> Result:
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action(item)

    with ThreadPoolExecutor() as pool:
        # Wrap once per item: local properties are copied per wrapper, so threads reusing one would share that copy.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), x
            )
            for x in items
        ]
    return [future.result() for future in futures]

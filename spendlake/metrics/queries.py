"""Named queries on the ETL metrics table. Each reads from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.metrics import reports
from spendlake.sources.dataset import Dataset


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage attempt's throughput, share of run time and duration rank (slowest first)."""
    return reports.stage_report(Dataset(spark, data_dir).table("metricas_etl"))


def metrics_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful attempts, flagging those below half their stage's recent median throughput."""
    return reports.stage_regressions(Dataset(spark, data_dir).table("metricas_etl"))

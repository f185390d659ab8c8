"""Named queries that replay a dataset through a streaming job, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.functions.keys import hash_bucket
from spendlake.layouts import LAYOUTS
from spendlake.runtime import new_scratch_path
from spendlake.sources.dataset import Dataset
from spendlake.sources.line_archive import unpack_lines
from spendlake.streaming.csv_ingest import CsvIngest
from spendlake.streaming.deliveries import DeliverySessionizer
from spendlake.streaming.monthly_spend import MonthlySpend
from spendlake.streaming.replay import BATCHES, Job, replay
from spendlake.streaming.stage_health import StageHealth
from spendlake.streaming.supplier_dimension import SupplierDimension
from spendlake.streaming.tender_match import TenderMatch


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the expense CSV files as a stream and return staged and rejected record counts per file."""
    lines = Dataset(spark, data_dir).table("despesas_csv")
    inbox = new_scratch_path(spark, "inbox")
    folder = new_scratch_path(spark, "csv-ingest")
    for batch_index in range(BATCHES):
        unpack_lines(
            lines.filter(hash_bucket(["arquivo"], BATCHES) == batch_index), inbox
        )
        CsvIngest(spark, inbox, folder).catch_up()
    return CsvIngest(spark, inbox, folder).per_file()


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per municipality, updated incrementally as corrections arrive."""
    return _replay_table(
        MonthlySpend, Dataset(spark, data_dir).table("despesas"), "recebido_em"
    ).totals.read()


def stream_supplier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier dimension, updated incrementally from both streams."""
    return _replay_extracts(SupplierDimension, Dataset(spark, data_dir)).suppliers()


def stream_tender_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each expense record that references a tender to the tender records received around the same time."""
    job = _replay_extracts(TenderMatch, Dataset(spark, data_dir))
    job.flush()
    return job.outcomes.read()


def stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each managing unit's expense records into deliveries and count the late records in each."""
    job = _replay_table(
        DeliverySessionizer, Dataset(spark, data_dir).table("despesas"), "recebido_em"
    )
    job.advance_clock()
    job.catch_up()
    return job.deliveries.read()


def stream_stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts, failures and volume per load stage over sliding four-week windows."""
    return _replay_table(
        StageHealth, Dataset(spark, data_dir).table("metricas_etl"), "started_at"
    ).summary.read()


def _replay_table(job_type: type[Job], rows: DataFrame, time_column: str) -> Job:
    spark = rows.sparkSession
    inbox = new_scratch_path(spark, "inbox")
    folder = new_scratch_path(spark, "stream")
    return replay(lambda: job_type(spark, inbox, folder), {inbox: rows}, time_column)


def _replay_extracts(job_type: type[Job], dataset: Dataset) -> Job:
    spark = dataset.spark
    inboxes = {category: new_scratch_path(spark, "inbox") for category in LAYOUTS}
    folder = new_scratch_path(spark, "stream")
    sources = {inboxes[category]: rows for category, rows in dataset.extracts().items()}
    return replay(lambda: job_type(spark, inboxes, folder), sources, "recebido_em")

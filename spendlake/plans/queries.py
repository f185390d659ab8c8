"""Named queries that run a full job on a dataset directory, write to a new target, and summarize the output."""

from __future__ import annotations

import uuid
from contextlib import nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.documents import shapes
from spendlake.documents.store import VersionedCollection
from spendlake.errors import EmptyLoadError
from spendlake.functions.numbers import array_sum
from spendlake.layouts import EXPENSES, LAYOUTS, TENDERS
from spendlake.metrics.recorder import MetricsRecorder
from spendlake.metrics.resources import ResourceRecorder
from spendlake.model import COMMITMENT, ENTITIES, STUDY_PERIOD, TENDER
from spendlake.normalize.entities import get_latest_tenders
from spendlake.operators.sets import create_placeholder_rows, union_with_label
from spendlake.plans import end_to_end, screening
from spendlake.plans.ledger import CommitmentLedger
from spendlake.plans.migration import migrate
from spendlake.plans.rekeying import BudgetKeyMigration
from spendlake.plans.relational_load import RelationalLoad
from spendlake.plans.reprocessing import Reprocessing
from spendlake.plans.republication import (
    load_commitment_years,
    load_years,
    replace_years,
    tender_changes,
)
from spendlake.runtime import run_in_parallel, materialize, new_scratch_path
from spendlake.sources.dataset import Dataset
from spendlake.sources.loose_files import unpack_files

JDBC_URL_SETTING = "spark.spendlake.jdbc.url"


def load_migrate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into tables and documents, and return each unit's yearly spending in both stores."""
    return end_to_end.load_migrate_report(
        spark, _csv_inputs(spark, data_dir), new_scratch_path(spark, "stores")
    )


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected expense records, each with the first validation rule it failed."""
    source_path = Dataset(spark, data_dir).unpack_csv(EXPENSES.name)
    _, rejects = screening.quarantine(
        spark, source_path, EXPENSES, new_scratch_path(spark, "screened")
    )
    return rejects


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CSV records by load outcome: rejected, out of period, deduplicated or loaded."""
    return screening.count_records_by_outcome(spark, _csv_inputs(spark, data_dir))


def upsert_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the commitments, upsert the republished ones, and return each with its merge action."""
    dataset = Dataset(spark, data_dir)
    ledger = CommitmentLedger(spark, new_scratch_path(spark, "ledger"))
    for table_name in ("despesas", "despesas_republicadas"):
        ledger.merge(dataset.table(table_name))
    return ledger.last_merge()


def _csv_inputs(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return dict(
        zip(
            LAYOUTS,
            run_in_parallel(spark, Dataset(spark, data_dir).unpack_csv, LAYOUTS),
        )
    )

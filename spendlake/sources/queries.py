"""Named queries that read CSV files from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.layouts import EXPENSES
from spendlake.runtime import run_in_parallel, materialize, new_scratch_path
from spendlake.sources import loose_files
from spendlake.sources.csv_files import scan_csv
from spendlake.sources.dataset import Dataset
from spendlake.sources.headers import select_valid_rows


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published expense files as string columns. Files with an invalid header are listed in a report."""
    scan = scan_csv(spark, Dataset(spark, data_dir).unpack_csv(EXPENSES.name), EXPENSES)
    scan.refused_files().write.json(new_scratch_path(spark, "refused-files"))
    return scan.rows().withColumnRenamed("source_file", "arquivo")


def csv_scan_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the small expense files into one extract, quarantining undecodable files and malformed records."""
    files = Dataset(spark, data_dir).table("arquivos_avulsos")
    is_valid = F.col("problem").isNull()
    records = loose_files.parse_files(files, EXPENSES).withColumn(
        "raw", F.when(~is_valid, F.col("raw"))
    )
    records = materialize(records, "loose-records")
    reports = {
        "undecodable-files": loose_files.undecodable_files(files),
        "unfit-records": records.filter(~is_valid).select(
            "source_file", "problem", "raw"
        ),
    }
    run_in_parallel(
        spark,
        lambda name: reports[name].write.json(new_scratch_path(spark, name)),
        reports,
    )
    return select_valid_rows(records, EXPENSES).withColumnRenamed(
        "source_file", "arquivo"
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each small file's encoding, and its header against the expense layout."""
    return loose_files.check_headers(
        Dataset(spark, data_dir).table("arquivos_avulsos"), EXPENSES
    )

"""Named queries that train a model on a dataset directory and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.learning import (
    expense_nature,
    forecast,
    outliers,
    peer_groups,
    tender_links,
    tender_themes,
)
from spendlake.model import STUDY_PERIOD, TENDER
from spendlake.quality.integrity import find_orphans
from spendlake.runtime import materialize, new_scratch_path
from spendlake.sources.dataset import Dataset

EARLIER_YEARS, LAST_YEAR = STUDY_PERIOD.split_last_year()


def classify_expense_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier years and predict the expense nature of unlabeled and final-year commitments."""
    examples = materialize(
        expense_nature.with_terms(Dataset(spark, data_dir).commitments()), "examples"
    )
    model_path = new_scratch_path(spark, "expense-nature-model")
    expense_nature.train(examples.filter(EARLIER_YEARS.has_year()), model_path)
    return expense_nature.predict(
        examples.filter(LAST_YEAR.has_year() | F.col("natureza").isNull()), model_path
    )


def forecast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each municipality's monthly spend for the final year from the earlier years, alongside actuals."""
    return forecast.forecast_next_year(
        Dataset(spark, data_dir).commitments(), EARLIER_YEARS
    )


def cluster_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster managing units into up to six peer groups by spending profile."""
    return peer_groups.assign_peer_groups(Dataset(spark, data_dir).commitments())


def score_unusual_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's commitments by descending outlier score, with the main reason for each."""
    dataset = Dataset(spark, data_dir)
    return outliers.score_outliers(dataset.commitments(), dataset.tenders())


def suggest_missing_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely tender for each commitment whose tender number has no match in any year."""
    dataset = Dataset(spark, data_dir)
    commitments = dataset.commitments()
    tenders = dataset.tenders()
    bids = dataset.bids()
    rates = materialize(
        tender_links.fit_link_rates(commitments, tenders, bids), "link-rates"
    )
    unlinked = find_orphans(commitments, dataset.table("licitacoes"), TENDER.key)
    return tender_links.suggest_tenders(unlinked, tenders, bids, rates)


def tender_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to each tender based on its free-text description."""
    dataset = Dataset(spark, data_dir)
    return tender_themes.assign_tender_topics(dataset.tenders(), dataset.bids())

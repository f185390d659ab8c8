"""Named report queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.reports import audit, spending, suppliers, tenders
from spendlake.sources.dataset import Dataset


def spend_by_municipality_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total committed amount and supplier count per municipality and year."""
    tables = Dataset(spark, data_dir).entities()
    return spending.spending_by_municipality_year(
        tables["empenho"], tables["unidade_gestora"], tables["municipio"]
    )


def budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending by year, managing unit, budget unit, programme and action."""
    return spending.budget_rollup(Dataset(spark, data_dir).commitments())


def funding_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending by municipality and funding source, with the three years pivoted into columns."""
    return spending.funding_by_year(Dataset(spark, data_dir).commitments())


def monthly_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly time series per managing unit, with cumulative and year-on-year metrics."""
    return spending.monthly_trend(Dataset(spark, data_dir).commitments())


def public_work_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost, dates, tenders and main contractor of each public works project."""
    return spending.public_work_costs(Dataset(spark, data_dir).commitments())


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's annual total as of year-end close with its current total."""
    return spending.restatements(Dataset(spark, data_dir).table("despesas"))


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by committed amount per municipality and year."""
    return suppliers.top_suppliers(Dataset(spark, data_dir).commitments())


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the supplier concentration of each managing unit's annual spending."""
    return suppliers.concentration(Dataset(spark, data_dir).commitments())


def supplier_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bids, wins and commitments per supplier."""
    dataset = Dataset(spark, data_dir)
    return suppliers.track_record(dataset.commitments(), dataset.bids())


def supplier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's name history with validity periods."""
    return suppliers.build_name_history(Dataset(spark, data_dir).table("despesas"))


def tender_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tender's value with the amount committed against it."""
    dataset = Dataset(spark, data_dir)
    return tenders.execution(dataset.tenders(), dataset.commitments())


def spend_by_tender_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each municipality's spending by whether it references a tender and whether the supplier won it."""
    dataset = Dataset(spark, data_dir)
    return tenders.summarize_spending_by_tender_link(
        dataset.commitments(), dataset.tenders(), dataset.bids()
    )


def tender_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tender's bidders and lowest bids, and flag whether a higher bid won."""
    dataset = Dataset(spark, data_dir)
    return tenders.summarize_competition(dataset.tenders(), dataset.bids())


def split_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untendered purchases that are individually within the limit but exceed it over a rolling 30-day window."""
    return audit.split_purchases(Dataset(spark, data_dir).commitments())


def duplicate_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate commitments with the same unit, supplier and amount within seven days."""
    return audit.duplicate_commitments(Dataset(spark, data_dir).commitments())


def numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each unit's sequence of reported commitment numbers."""
    return audit.numbering_gaps(Dataset(spark, data_dir).table("despesas"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a deterministic monetary-unit sample of each year's commitments."""
    return audit.monetary_unit_sample(Dataset(spark, data_dir).commitments())

"""Named queries on supplier networks. Each reads from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.networks import bidding, identity
from spendlake.sources.dataset import Dataset


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax ids into suppliers by shared names and company tax id roots."""
    return identity.identity_groups(Dataset(spark, data_dir).extracts().values())


def similar_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate registrations: suppliers with different tax ids and near-identical names."""
    return identity.similar_names(Dataset(spark, data_dir).table("despesas"))


def cobidding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier pairs that repeatedly bid in the same tenders, with each supplier's win count."""
    return bidding.cobidding_pairs(Dataset(spark, data_dir).bids())


def bidding_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find densely connected groups of suppliers that repeatedly bid in the same tenders."""
    return bidding.bidding_rings(Dataset(spark, data_dir).bids())


def bidder_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score suppliers with PageRank, giving more weight to wins against strong bidders."""
    return bidding.bidder_strength(Dataset(spark, data_dir).bids())

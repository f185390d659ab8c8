"""Named data quality and profiling queries that run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.layouts import EXPENSES, LAYOUTS
from spendlake.model import COMMITMENT, COMMITMENT_TERMS, STUDY_PERIOD, TENDER
from spendlake.operators.digest_tree import differences_by_digests
from spendlake.operators.ranking import deduplicate_by_max, deduplicate_sparse_by_max
from spendlake.quality import (
    dependency_discovery,
    integrity,
    key_discovery,
    profiling,
    reference_discovery,
    sketches,
)
from spendlake.runtime import materialize
from spendlake.sources.dataset import Dataset

_RECONCILED_COLUMNS = [
    *COMMITMENT.key,
    "data_empenho",
    "valor_empenhado",
    "doc_fornecedor",
]


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and null commitment keys, distinguishing harmless copies from conflicting versions."""
    return integrity.find_key_violations(
        Dataset(spark, data_dir).table("despesas"), COMMITMENT.key, COMMITMENT_TERMS
    )


def check_tender_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenders whose bid rows have year, date, value or procedure conflicts that the load must resolve."""
    df = Dataset(spark, data_dir).table("licitacoes").filter(STUDY_PERIOD.has_year())
    return integrity.find_value_conflicts(
        df, TENDER.key, ["ano", "data_licitacao", "valor_licitacao", "modalidade"]
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commitments whose tender is missing from the study period, and report the cause."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_missing_tenders(
        dataset.commitments(), dataset.table("licitacoes")
    )


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality of the model's twelve relationships and of the join between the two raw extracts."""
    dataset = Dataset(spark, data_dir)
    links = [
        *integrity.MODEL_LINKS,
        integrity.Link("despesas", "licitacoes", TENDER.key),
    ]
    return integrity.cardinalities({**dataset.entities(), **dataset.extracts()}, links)


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expense rows added or removed in the republished edition."""
    editions = map(
        Dataset(spark, data_dir).table, ("despesas", "despesas_republicadas")
    )
    return integrity.edition_differences(*editions, _RECONCILED_COLUMNS)


def reconcile_by_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``reconcile``, comparing digests to avoid shuffling unchanged rows."""
    editions = map(
        Dataset(spark, data_dir).table, ("despesas", "despesas_republicadas")
    )
    return integrity.edition_differences(
        *editions, _RECONCILED_COLUMNS, differences_by_digests
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw expense column to help choose its data type, width and nullability."""
    return profiling.profile_columns(
        Dataset(spark, data_dir).table("despesas_texto").drop("id_registro")
    )


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the ten entities with its data type, null count and maximum string length."""
    return profiling.data_dictionary(Dataset(spark, data_dir).entities())


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and records by category and year, with subtotals."""
    return profiling.profile_sources(Dataset(spark, data_dir).extracts())


def check_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the expense extract against the functional dependencies that normalisation assumes."""
    return profiling.check_dependencies(Dataset(spark, data_dir).table("despesas"))


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys for expense records among the combinations of six identifier columns."""
    columns = [
        "ano",
        "cod_municipio",
        "cod_ug",
        "cod_uo",
        "num_empenho",
        "doc_fornecedor",
    ]
    return key_discovery.discover_keys(
        Dataset(spark, data_dir).table("despesas"), columns
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal functional dependencies on up to three identifier columns that hold for 95% of expense records."""
    deduped_df = deduplicate_sparse_by_max(
        Dataset(spark, data_dir).table("despesas"), ["id_registro"], ["recebido_em"]
    )
    determinants = ["ano", *EXPENSES.code_widths, "num_licitacao"]
    return dependency_discovery.discover_dependencies(
        deduped_df.select(*EXPENSES.names), determinants
    )


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys in the two extracts by value containment, globally and within managing units."""
    deduped_tables = {
        category: deduplicate_by_max(df, ["id_registro"], ["recebido_em"]).select(
            *LAYOUTS[category].names
        )
        for category, df in Dataset(spark, data_dir).extracts().items()
    }
    return reference_discovery.discover_references(deduped_tables)


def approx_distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct suppliers per municipality and year, with rollup totals, from materialized sketches."""
    expenses = (
        Dataset(spark, data_dir).table("despesas").filter(STUDY_PERIOD.has_year())
    )
    group_cols = ["cod_municipio", "ano"]
    hll_df = materialize(
        sketches.build_distinct_sketches(expenses, group_cols, "doc_fornecedor"),
        "supplier-summaries",
    )
    return sketches.roll_up_distinct(hll_df, group_cols, "n_fornecedores")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of commitment amounts per year and programme."""
    commitments = Dataset(spark, data_dir).commitments()
    quantiles_df = sketches.amount_quantiles(
        commitments, ["ano", "cod_programa"], "valor_empenhado", [50, 90, 99]
    )
    return quantiles_df.withColumnRenamed("count", "n_empenhos")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of the expense rows, using approximate counts."""
    columns = ["cod_municipio", "cod_ug", "doc_fornecedor", "cod_fonte", "cod_programa"]
    return sketches.find_hot_keys(Dataset(spark, data_dir).table("despesas"), columns)

"""Named queries that conform records and derive entities from a dataset directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.conversions import conversion_status
from spendlake.layouts import EXPENSES
from spendlake.model import COMMITMENT
from spendlake.normalize import column_matching, conform, links
from spendlake.operators.sets import union_by_name, union_with_label
from spendlake.runtime import new_scratch_path
from spendlake.sources.dataset import Dataset
from spendlake.sources.loose_files import parse_positional_records


def conform_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each text record's amount as an exact decimal, with a status of ok, blank or invalid."""
    return _conformed_with_status(
        Dataset(spark, data_dir), "valor_empenhado", conform.conform_amounts
    )


def conform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each text record's date, with a status of ok, blank or invalid."""
    return _conformed_with_status(
        Dataset(spark, data_dir), "data_empenho", conform.conform_dates
    )


def _conformed_with_status(
    dataset: Dataset, column: str, conform_fn: Callable[..., DataFrame]
) -> DataFrame:
    records = conform_fn(
        dataset.table("despesas_texto").withColumn("text", F.col(column)), [column]
    )
    return records.select(
        "id_registro",
        column,
        conversion_status(F.col("text"), F.col(column)).alias("status"),
    )


def conform_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in each text record's names and description."""
    columns = ["nome_municipio", "nome_ug", "nome_fornecedor", "historico"]
    records = Dataset(spark, data_dir).table("despesas_texto")
    return conform.conform_text(records, columns).select("id_registro", *columns)


def conform_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each text record's codes and tax id to fixed-width digit strings."""
    records = Dataset(spark, data_dir).table("despesas_texto")
    return conform.conform_codes(records, EXPENSES.code_widths).select(
        "id_registro", *EXPENSES.code_widths
    )


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter expense records to the study period and select the model's commitment columns."""
    in_period = conform.filter_by_period(
        Dataset(spark, data_dir).table("despesas"), "data_empenho"
    )
    mapping = {"id_registro": "id_registro", "arquivo": "source_file"} | {
        name: name for name in COMMITMENT.columns
    }
    return conform.project_model(in_period, mapping)


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the expense and tender extracts by column name."""
    return union_with_label(Dataset(spark, data_dir).extracts(), "categoria")


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities from both extracts, with one name per code."""
    return Dataset(spark, data_dir).entities()["municipio"]


def managing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managing units from both extracts, each with one name and one municipality."""
    return Dataset(spark, data_dir).entities()["unidade_gestora"]


def suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payees and bidders, with one name per tax id."""
    return Dataset(spark, data_dir).entities()["fornecedor"]


def budget_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget units within each managing unit."""
    return Dataset(spark, data_dir).entities()["unidade_orcamentaria"]


def public_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public works referenced by expense records."""
    return Dataset(spark, data_dir).entities()["obra"]


def funding_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funding sources, with one name per code."""
    return Dataset(spark, data_dir).entities()["fonte_recurso"]


def programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget programmes, with one name per code."""
    return Dataset(spark, data_dir).entities()["programa"]


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget actions within each programme."""
    return Dataset(spark, data_dir).entities()["acao"]


def tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tender. Its value is repeated on every bid, so it is deduplicated rather than summed."""
    return Dataset(spark, data_dir).entities()["licitacao"]


def commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each commitment, with its date, amount and parent keys."""
    return Dataset(spark, data_dir).entities()["empenho"]


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign commitment surrogate keys independently in the original and republished extracts."""
    dataset = Dataset(spark, data_dir)
    keys_by_source = {
        name: links.assign_keys(
            dataset.table(name).select(*COMMITMENT.key).distinct(), COMMITMENT.key
        )
        for name in ("despesas", "despesas_republicadas")
    }
    return union_with_label(keys_by_source, "source")


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve republished commitments against the original parents, writing rejects to a separate partition."""
    dataset = Dataset(spark, data_dir)
    incoming = dataset.commitments("despesas_republicadas").select(*COMMITMENT.columns)
    resolved = links.resolve_keys(
        COMMITMENT, incoming, dataset.entities().with_shared_pass()
    )
    stored = links.write_resolved(
        resolved, new_scratch_path(spark, "resolved-commitments")
    )
    return stored.select(
        *COMMITMENT.key,
        "valor_empenhado",
        "rejected_for",
        F.col("licitacao_id").isNotNull().alias("has_licitacao"),
        F.col("obra_id").isNotNull().alias("has_obra"),
        "fornecedor_id",
        "licitacao_id",
    )


def join_related(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per commitment, with its parents' attributes."""
    return links.denormalize_commitments(
        Dataset(spark, data_dir).entities().with_shared_pass()
    )


def join_colocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store commitments and tenders in matching buckets, then join each commitment to its tender without a shuffle."""
    colocated = links.colocate_tenders(
        Dataset(spark, data_dir).entities(), new_scratch_path(spark, "colocated")
    )
    tender_cols = ["data_licitacao", "modalidade", "valor_licitacao"]
    return colocated.joined(tender_cols).select(
        *COMMITMENT.key, COMMITMENT.amount, "num_licitacao", *tender_cols
    )


def match_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each column of the text records and loose files to an expense field based on its values."""
    dataset = Dataset(spark, data_dir)
    text_cells = column_matching.table_cells(
        dataset.table("despesas_texto").drop("id_registro"), "despesas_texto"
    )
    file_cells = column_matching.record_cells(
        parse_positional_records(dataset.table("arquivos_avulsos"), EXPENSES.dialect)
    )
    feature_weights = column_matching.fit_feature_weights(
        dataset.table("despesas"), EXPENSES
    )
    return column_matching.match_columns(
        union_by_name([text_cells, file_cells]), feature_weights, EXPENSES
    )

"""Supplier reports: rankings, spending concentration, track records and name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null
from spendlake.functions.numbers import cast_to_total, max_by_weight, ratio, total
from spendlake.functions.text import fold
from spendlake.layouts import BID_WON
from spendlake.model import STUDY_PERIOD, Period
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_running_sum
from spendlake.operators.ranking import top_n_per_key
from spendlake.reports.spending import count_and_total


def top_suppliers(commitments: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` suppliers by committed amount for each municipality and year."""
    totals = (
        commitments.filter(
            all_not_null(["cod_municipio", "doc_fornecedor", "valor_empenhado"])
        )
        .groupBy("cod_municipio", "ano", "doc_fornecedor")
        .agg(*count_and_total())
    )
    ranked = top_n_per_key(
        totals,
        ["cod_municipio", "ano"],
        [F.desc("total_empenhado"), "doc_fornecedor"],
        n,
    )
    return ranked.select(
        "cod_municipio",
        "ano",
        "position",
        "doc_fornecedor",
        "n_empenhos",
        "total_empenhado",
    )


def concentration(commitments: DataFrame, percent: int = 80) -> DataFrame:
    """Measure supplier concentration per managing unit and year, using positive amounts only.

    Returns the largest share, the Herfindahl-Hirschman index (``hhi``, the sum of squared shares) and the
    minimum number of suppliers that account for ``percent`` percent of spending.
    """
    group_cols = ["cod_ug", "ano"]
    amounts = (
        commitments.filter(
            F.col("doc_fornecedor").isNotNull() & (F.col("valor_empenhado") > 0)
        )
        .groupBy(*group_cols, "doc_fornecedor")
        .agg(F.sum("valor_empenhado").alias("amount"))
    )
    ranked = with_running_sum(
        amounts,
        group_cols,
        [F.desc("amount"), "doc_fornecedor"],
        F.col("amount"),
        "running",
    )
    totals = ranked.groupBy(*group_cols).agg(total("amount").alias("whole"))
    share = ratio(F.col("amount"), F.col("whole"))
    prior_sum_below_threshold = (F.col("running") - F.col("amount")) * 100 < F.col(
        "whole"
    ) * percent
    return (
        lookup(ranked, totals, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_fornecedores"),
            total("amount").alias("total_empenhado"),
            F.max(share).alias("top_share"),
            F.sum(share * share).alias("hhi"),
            F.count_if(prior_sum_below_threshold).alias(f"n_for_{percent}"),
        )
    )


def track_record(commitments: DataFrame, bids: DataFrame) -> DataFrame:
    """Summarize each supplier's bids, wins and commitments across all municipalities."""
    bid_stats = bids.groupBy("doc_fornecedor").agg(
        F.count("*").alias("n_bids"),
        F.count_if(F.col("situacao_proposta") == BID_WON).alias("n_wins"),
    )
    commitment_stats = commitments.filter(F.col("doc_fornecedor").isNotNull()).groupBy(
        "doc_fornecedor"
    )
    commitment_stats = commitment_stats.agg(
        *count_and_total(),
        F.count_distinct("cod_municipio").alias("n_municipios"),
        total("valor_empenhado", F.col("num_licitacao").isNull()).alias(
            "total_without_tender"
        ),
    )
    supplier_stats = bid_stats.join(commitment_stats, "doc_fornecedor", "full")
    return supplier_stats.fillna(
        0, ["n_bids", "n_wins", "n_empenhos", "n_municipios"]
    ).select(
        "doc_fornecedor",
        "n_bids",
        "n_wins",
        ratio(F.col("n_wins"), F.col("n_bids")).alias("win_rate"),
        "n_empenhos",
        "n_municipios",
        *[
            cast_to_total(F.col(name)).alias(name)
            for name in ("total_empenhado", "total_without_tender")
        ],
    )


def get_most_common_names(
    expenses: DataFrame, keys: list[str], min_length: int = 1
) -> DataFrame:
    """Return the most frequent normalized supplier name (``nome``) in each group of expense records.

    Duplicate records count once, and ties go to the name that sorts first. Records are aggregated before
    normalization, so each spelling is normalized only once per group.
    """
    name_counts = expenses.groupBy(*keys, "nome_fornecedor").agg(
        F.count_distinct("id_registro").alias("n_records")
    )
    return (
        name_counts.withColumn("folded", fold(F.col("nome_fornecedor")))
        .groupBy(
            *keys,
            F.when(F.length("folded") >= min_length, F.col("folded")).alias("nome"),
        )
        .agg(F.sum("n_records").alias("n_records"))
        .groupBy(*keys)
        .agg(max_by_weight("nome", F.col("n_records")).alias("nome"))
        .filter(F.col("nome").isNotNull())
    )


def build_name_history(expenses: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Build an SCD Type 2 history of each supplier's normalized name at monthly granularity.

    Expects the expense extract with all record versions. The windows run over one row per supplier and month.
    """
    filtered = expenses.filter(
        period.has_date("data_empenho") & F.col("doc_fornecedor").isNotNull()
    )
    monthly = get_most_common_names(
        filtered.withColumn("month", F.trunc("data_empenho", "month")),
        ["doc_fornecedor", "month"],
    )
    month_window = Window.partitionBy("doc_fornecedor").orderBy("month")
    version_window = Window.partitionBy("doc_fornecedor").orderBy("valid_from")
    return (
        monthly.withColumn("renamed", F.col("nome") != F.lag("nome").over(month_window))
        .withColumn("version", F.count_if("renamed").over(month_window))
        .groupBy("doc_fornecedor", "version", "nome")
        .agg(F.min("month").alias("valid_from"), F.count("*").alias("n_months"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select("doc_fornecedor", "valid_from", "valid_to", "nome", "n_months")
    )

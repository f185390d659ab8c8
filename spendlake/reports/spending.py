"""Spending reports. Totals are exact and include negative amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null
from spendlake.functions.numbers import (
    TOTAL_TYPE,
    cast_to_total,
    max_by_weight,
    ratio,
    total,
)
from spendlake.model import COMMITMENT, PUBLIC_WORK, STUDY_PERIOD, Period
from spendlake.operators.joins import lookup
from spendlake.operators.totals import subtotals
from spendlake.runtime import materialize

BUDGET_HIERARCHY = ("ano", "cod_ug", "cod_uo", "cod_programa", "cod_acao")


def count_and_total() -> list[Column]:
    """Return the two aggregates shared by most reports: ``n_empenhos`` and ``total_empenhado``."""
    return [
        F.count("*").alias("n_empenhos"),
        total("valor_empenhado").alias("total_empenhado"),
    ]


def spending_by_municipality_year(
    commitments: DataFrame, units: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count commitments and distinct suppliers and sum spending, by year and the managing unit's municipality."""
    with_municipality = lookup(
        commitments.select("ano", "cod_ug", "doc_fornecedor", "valor_empenhado"),
        units.select("cod_ug", "cod_municipio"),
        ["cod_ug"],
    )
    totals = with_municipality.groupBy("cod_municipio", "ano").agg(
        *count_and_total(), F.count_distinct("doc_fornecedor").alias("n_fornecedores")
    )
    enriched = lookup(
        totals,
        municipalities.select("cod_municipio", "nome_municipio"),
        ["cod_municipio"],
    )
    return enriched.select(
        "cod_municipio",
        "nome_municipio",
        "ano",
        "n_empenhos",
        "n_fornecedores",
        "total_empenhado",
    )


def budget_rollup(commitments: DataFrame) -> DataFrame:
    """Roll up totals to each ``depth`` of the budget hierarchy, with each node's share of its parent's total."""
    depth = F.col("depth")
    leaves = materialize(
        commitments.groupBy(*BUDGET_HIERARCHY).agg(*count_and_total()), "budget-leaves"
    )
    measures = [
        F.sum("n_empenhos").alias("n_empenhos"),
        total("total_empenhado").alias("total_empenhado"),
    ]
    nodes = subtotals(leaves, BUDGET_HIERARCHY, measures).withColumn(
        "depth", len(BUDGET_HIERARCHY) - F.col("level")
    )

    def path_columns(length: Column) -> dict[str, Column]:
        levels = {
            f"_{name}": F.when(length > index, F.col(name))
            for index, name in enumerate(BUDGET_HIERARCHY[:-1])
        }
        return {"_depth": length, **levels}

    join_keys = list(path_columns(depth))
    parents = nodes.filter(F.col("level") > 0).withColumns(path_columns(depth))
    parents = parents.select(*join_keys, F.col("total_empenhado").alias("parent_total"))
    return lookup(
        nodes.withColumns(path_columns(depth - 1)), parents, join_keys
    ).select(
        "depth",
        *BUDGET_HIERARCHY,
        "n_empenhos",
        "total_empenhado",
        ratio(F.col("total_empenhado"), F.col("parent_total")).alias("parent_share"),
    )


def funding_by_year(commitments: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Pivot spending by year for each municipality and funding source, with the source's growth and share."""
    yearly_totals = [
        total("valor_empenhado", F.col("ano") == year).alias(f"total_{year}")
        for year in period.years
    ]
    first_year_total = F.col(f"total_{period.first}")
    last_year_total = F.col(f"total_{period.last}")
    source_total = sum(F.col(f"total_{year}") for year in period.years)
    # Window partitions stay small: one row per funding source, which is a low-cardinality code.
    municipality_total = F.sum(source_total).over(Window.partitionBy("cod_municipio"))
    return (
        commitments.groupBy("cod_municipio", "cod_fonte")
        .agg(*yearly_totals)
        .withColumn(
            "growth",
            F.when(first_year_total > 0, ratio(last_year_total, first_year_total)),
        )
        .withColumn(
            "source_share",
            F.when(municipality_total > 0, ratio(source_total, municipality_total)),
        )
    )


def monthly_totals(commitments: DataFrame, key: str, period: Period) -> DataFrame:
    """Return a gap-filled monthly ``total`` over the period for each ``key`` with a commitment dated in it."""
    return (
        commitments.filter(period.has_date("data_empenho"))
        .groupBy(key, F.trunc("data_empenho", "month").alias("month_start"))
        .agg(total("valor_empenhado").alias("total"))
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_start", "total"))).alias(
                "by_month"
            )
        )
        .withColumn("month_start", F.explode(period.months()))
        .select(
            key,
            "month_start",
            cast_to_total(F.try_element_at("by_month", "month_start")).alias("total"),
        )
    )


def monthly_trend(commitments: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return each managing unit's monthly totals with year-to-date, trailing 12-month and year-over-year figures."""
    unit_window = Window.partitionBy("cod_ug").orderBy("month_start")
    ytd_window = Window.partitionBy("cod_ug", F.year("month_start")).orderBy(
        "month_start"
    )
    trailing_window = unit_window.rowsBetween(-11, 0)
    return monthly_totals(commitments, "cod_ug", period).withColumns(
        {
            "year_to_date": F.sum("total").over(ytd_window),
            "trailing_12": F.when(
                F.row_number().over(unit_window) >= 12,
                F.sum("total").over(trailing_window),
            ),
            "yearly_change": (
                F.col("total") - F.lag("total", 12).over(unit_window)
            ).cast(TOTAL_TYPE),
        }
    )


def public_work_costs(commitments: DataFrame) -> DataFrame:
    """Return each public work's total cost across years, with its date range, tender count and main contractor."""
    keys = list(PUBLIC_WORK.key)
    partial_totals = (
        commitments.filter(F.col("cod_obra").isNotNull())
        .groupingSets(
            [[*keys, "doc_fornecedor"], [*keys, "num_licitacao"]],
            *keys,
            "doc_fornecedor",
            "num_licitacao",
        )
        .agg(
            (F.grouping("doc_fornecedor") == 0).alias("by_supplier"),
            *count_and_total(),
            F.min("data_empenho").alias("first_date"),
            F.max("data_empenho").alias("last_date"),
        )
    )
    by_supplier = F.col("by_supplier")
    return partial_totals.groupBy(*keys).agg(
        F.sum(F.when(by_supplier, F.col("n_empenhos"))).alias("n_empenhos"),
        total("total_empenhado", by_supplier).alias("total_empenhado"),
        F.count("doc_fornecedor").alias("n_fornecedores"),
        F.count("num_licitacao").alias("n_licitacoes"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        max_by_weight("doc_fornecedor", F.col("total_empenhado")).alias(
            "main_fornecedor"
        ),
    )


def restatements(expenses: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Report how late-arriving and corrected records changed each unit's yearly total after year-end close.

    Expects the expense extract with all record versions. A year closes on 1 February (UTC) of the following year.
    """
    close_timestamp = F.expr("make_timestamp(ano + 1, 2, 1, 0, 0, 0, 'UTC')")
    on_time_record = F.when(
        F.col("recebido_em") < close_timestamp, F.col("id_registro")
    )
    is_revised = F.col("on_time") & ~F.col("at_close").eqNullSafe(F.col("now"))
    return (
        expenses.filter(period.has_year() & all_not_null(COMMITMENT.key))
        .withColumn("on_time_record", on_time_record)
        .groupBy(*COMMITMENT.key)
        .agg(
            F.max_by("valor_empenhado", "id_registro").alias("now"),
            F.max_by("valor_empenhado", "on_time_record").alias("at_close"),
            (F.count("on_time_record") > 0).alias("on_time"),
        )
        .groupBy("cod_ug", "ano")
        .agg(
            total("at_close").alias("total_at_close"),
            total("now").alias("total_now"),
            F.count_if(~F.col("on_time")).alias("n_late"),
            F.count_if(is_revised).alias("n_revised"),
        )
    )

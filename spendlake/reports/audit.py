"""Red flag detection and sampling for audits."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null
from spendlake.functions.numbers import TOTAL_TYPE
from spendlake.functions.text import matches
from spendlake.model import COMMITMENT, STUDY_PERIOD, Period
from spendlake.operators.ordering import with_previous, with_running_sum
from spendlake.reports.spending import count_and_total


def split_purchases(
    commitments: DataFrame, limit: Decimal = Decimal("50000.00"), days: int = 30
) -> DataFrame:
    """Find dates on which the rolling total of a unit's untendered purchases from one supplier exceeds ``limit``.

    The window covers the current day and the preceding ``days - 1``, and includes only purchases within the
    limit. Purchases are pre-aggregated by date, so the window processes one row per calendar day.
    """
    amount = F.col("valor_empenhado")
    is_small_untendered = (
        F.col("num_licitacao").isNull() & (amount > 0) & (amount <= limit)
    )
    window = (
        Window.partitionBy("cod_ug", "doc_fornecedor")
        .orderBy(F.unix_date("window_end"))
        .rangeBetween(1 - days, 0)
    )
    return (
        commitments.filter(
            is_small_untendered & all_not_null(["doc_fornecedor", "data_empenho"])
        )
        .groupBy("cod_ug", "doc_fornecedor", F.col("data_empenho").alias("window_end"))
        .agg(*count_and_total())
        .withColumns(
            {
                name: F.sum(name).over(window)
                for name in ("n_empenhos", "total_empenhado")
            }
        )
        .filter(F.col("total_empenhado") > limit)
    )


def duplicate_commitments(commitments: DataFrame, days: int = 7) -> DataFrame:
    """Find commitments made within ``days`` days of a previous one with the same unit, supplier and amount."""
    eligible_df = commitments.filter(
        all_not_null(["doc_fornecedor", "data_empenho"])
        & (F.col("valor_empenhado") > 0)
    )
    eligible_df = eligible_df.select(
        *COMMITMENT.key, "doc_fornecedor", "valor_empenhado", "data_empenho"
    )
    order = ["data_empenho", "ano", "num_empenho"]
    previous = F.get("previous", 0)
    return (
        with_previous(
            eligible_df,
            ["cod_ug", "doc_fornecedor", "valor_empenhado"],
            order,
            F.struct(*order),
            "previous",
        )
        .select(
            *COMMITMENT.key,
            "doc_fornecedor",
            "valor_empenhado",
            previous["ano"].alias("previous_ano"),
            previous["num_empenho"].alias("previous_empenho"),
            F.datediff("data_empenho", previous["data_empenho"]).alias("days_apart"),
        )
        .filter(F.col("days_apart") <= days)
    )


def numbering_gaps(expenses: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Find gaps in the commitment number sequence per unit and year. Expects the extract with all record versions."""
    is_valid = (
        period.has_year()
        & F.col("cod_ug").isNotNull()
        & matches(F.col("num_empenho"), r"\d{1,18}")
    )
    numbers_df = expenses.filter(is_valid).select(
        "cod_ug", "ano", F.col("num_empenho").try_cast("long").alias("number")
    )
    number = F.col("number")
    previous = F.get("previous", 0)
    return (
        with_previous(
            numbers_df.distinct(), ["cod_ug", "ano"], ["number"], number, "previous"
        )
        .filter(number - previous > 1)
        .select(
            "cod_ug",
            "ano",
            (previous + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous - 1).alias("n_missing"),
        )
    )


def monetary_unit_sample(
    commitments: DataFrame,
    start: Decimal = Decimal("250000.00"),
    interval: Decimal = Decimal("500000.00"),
) -> DataFrame:
    """Select a deterministic monetary-unit sample, in which larger commitments are more likely to be included.

    Positive amounts are accumulated per year in key order. A commitment is selected if its range of the
    running total contains a selection point: ``start``, or ``start`` plus a multiple of ``interval``.
    """
    start_cents = int(start * 100)
    interval_cents = int(interval * 100)
    if interval_cents < 1:
        raise ValueError("the sampling interval must be at least one cent")

    def count_points_up_to(offset_col: str) -> Column:
        cents = F.col(offset_col)
        # Decimal division is slow, so fall back to it only when the value overflows a long.
        quotients = [
            F.call_function("div", value, F.lit(interval_cents))
            for value in (cents.try_cast("long"), cents)
        ]
        return F.when(cents >= 0, F.coalesce(*quotients) + 1).otherwise(0)

    amount = F.col("valor_empenhado")
    running_total = F.col("running")
    population_df = commitments.filter(amount > 0).select(*COMMITMENT.key, amount)
    return (
        with_running_sum(
            population_df, ["ano"], ["cod_ug", "num_empenho"], amount, "running"
        )
        .withColumns(
            {
                "end": running_total * 100 - start_cents,
                "begin": (running_total - amount) * 100 - start_cents,
            }
        )
        .select(
            *population_df.columns,
            running_total.cast(TOTAL_TYPE).alias("running_total"),
            (count_points_up_to("end") - count_points_up_to("begin")).alias("n_hits"),
        )
        .filter(F.col("n_hits") > 0)
    )

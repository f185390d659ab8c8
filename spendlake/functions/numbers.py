"""Exact monetary totals and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(38, 2)


def cast_to_total(amount: Column) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount_column: str, condition: Column | None = None) -> Column:
    """Return the exact sum of a column, optionally filtered by ``condition``. Nulls are ignored; an empty sum is 0."""
    return cast_to_total(
        F.sum(
            amount_column
            if condition is None
            else F.when(condition, F.col(amount_column))
        )
    )


def array_sum(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts. Nulls are ignored; an empty sum is 0."""
    return F.aggregate(
        amounts,
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: acc + cast_to_total(amount),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def amount_band(amount: Column) -> Column:
    """Return the label of an amount's log-scale bin, with two bins per order of magnitude."""
    log_bin = F.floor(F.log10(amount) * 2).cast("string")
    return (
        F.when(amount > 0, log_bin)
        .when(amount == 0, "zero")
        .when(amount < 0, "negative")
        .otherwise("none")
    )


def max_by_weight(value_column: str, weight: Column) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by the smallest value."""
    candidate = F.struct((-weight).alias("rank"), F.col(value_column).alias("value"))
    return F.min(F.when(F.col(value_column).isNotNull(), candidate))["value"]


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, averaging the two middle values if its length is even."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2

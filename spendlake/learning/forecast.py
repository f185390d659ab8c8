"""Forecasting each municipality's monthly commitments for the year after a period."""

from __future__ import annotations

import statistics

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null
from spendlake.functions.numbers import TOTAL_TYPE, cast_to_total, ratio, total
from spendlake.model import Period
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize

# Candidates for the monthly commitment count at which a municipality's estimate and the pooled one have equal weight.
SHRINKAGE_CANDIDATES = (10, 30, 100, 300, 1000)
# The fraction of the observed annual growth that is expected to continue.
GROWTH_DAMPING = 0.5


def forecast_next_year(commitments: DataFrame, history: Period) -> DataFrame:
    """Return the monthly ``forecast`` and ``actual`` totals for the year after ``history``.

    A forecast is the municipality's median monthly total times a seasonal index times damped growth. A few large
    amounts can dominate a month, so seasonality and growth are estimated from commitment counts and shrunk
    toward their medians across all municipalities, more strongly for smaller ones. The first aggregation
    reduces the data to one row per municipality and month. No data after ``history`` is used for fitting.
    """
    target = Period(history.last + 1, history.last + 1)
    in_period = Period(history.first, target.last).has_date("data_empenho")
    totals = materialize(
        commitments.filter(
            in_period & all_not_null(["cod_municipio", "valor_empenhado"])
        )
        .groupBy("cod_municipio", F.trunc("data_empenho", "month").alias("month_start"))
        .agg(total("valor_empenhado").alias("actual"), F.count("*").alias("count")),
        "monthly-sums",
    )
    return _forecast_with_actuals(totals, history, _tune_shrinkage(totals, history))


def _tune_shrinkage(totals: DataFrame, history: Period) -> int:
    """Select the shrinkage by backtesting on the last year; use the median candidate if there is no earlier year."""
    if len(history.years) < 2:
        return statistics.median_low(SHRINKAGE_CANDIDATES)
    train_period, _ = history.split_last_year()
    error = cast_to_total(
        F.sum(F.abs(F.col("actual") - F.col("forecast").cast(TOTAL_TYPE)))
    )
    trials = [
        _forecast_with_actuals(totals, train_period, k).agg(error, F.lit(k))
        for k in SHRINKAGE_CANDIDATES
    ]
    return min(
        union_by_name(trial.toDF("error", "choice") for trial in trials).collect()
    ).choice


def _forecast_with_actuals(
    totals: DataFrame, history: Period, shrinkage: int
) -> DataFrame:
    forecasts = _forecast_months(
        totals.filter(history.has_date("month_start")), history, shrinkage
    ).select(
        "cod_municipio",
        F.make_date(F.lit(history.last + 1), "month", F.lit(1)).alias("month_start"),
        "forecast",
    )
    joined = forecasts.join(totals, ["cod_municipio", "month_start"], "left")
    return joined.select(
        "cod_municipio",
        "month_start",
        cast_to_total(F.col("actual")).alias("actual"),
        "forecast",
    )


def _forecast_months(totals: DataFrame, history: Period, shrinkage: int) -> DataFrame:
    """Return one ``forecast`` per municipality and calendar ``month``."""
    month_spine = (
        totals.select("cod_municipio")
        .distinct()
        .withColumn("month_start", F.explode(history.months()))
    )
    midpoint = (history.first + history.last) / 2
    window = Window.partitionBy("cod_municipio")
    offset = F.year("month_start") - midpoint
    relative_count = F.col("count") / F.col("volume")
    weight = F.col("volume") / (F.col("volume") + shrinkage)

    def shrink_to_median(col_name: str) -> Column:
        return weight * F.col(col_name) + (1 - weight) * F.median(col_name).over(
            Window.partitionBy("month")
        )

    def scale(year_offset: Column | float) -> Column:
        return F.col("season") * (1 + F.col("growth") * year_offset)

    forecast = F.median(ratio(F.col("amount"), scale(offset))).over(window) * scale(
        history.last - midpoint + GROWTH_DAMPING
    )
    return (
        month_spine.join(totals, ["cod_municipio", "month_start"], "left")
        .fillna(0, ["count"])
        .withColumns(
            {"month": F.month("month_start"), "amount": F.greatest("actual", F.lit(0))}
        )
        .withColumn("volume", F.avg("count").over(window))
        .withColumn(
            "season",
            F.avg(relative_count).over(Window.partitionBy("cod_municipio", "month")),
        )
        .withColumn(
            "growth",
            ratio(
                F.sum(relative_count * offset).over(window),
                F.sum(offset * offset).over(window),
            ),
        )
        .fillna(0, ["growth"])
        .withColumns(
            {"season": shrink_to_median("season"), "growth": shrink_to_median("growth")}
        )
        .withColumn("forecast", F.round(F.greatest(forecast, F.lit(0.0)), 2))
        .filter(F.year("month_start") == history.last)
        .select("cod_municipio", "month", "forecast")
    )

"""Reports on throughput, bottlenecks and performance regressions in past ETL runs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.numbers import array_median, ratio
from spendlake.metrics.recorder import ATTEMPT_KEY, OK
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_previous, with_running_sum


def valid_duration_seconds() -> Column:
    """Return the logged duration, or null if it is negative or not finite. Spark orders NaN above infinity."""
    seconds = F.col("seconds")
    return F.when((seconds >= 0) & (seconds < math.inf), seconds)


def stage_report(metrics: DataFrame) -> DataFrame:
    """Report each attempt's throughput, share of run time and duration rank (slowest first). Ties share a rank."""
    attempts = metrics.select(
        *ATTEMPT_KEY, "status", "rows_in", valid_duration_seconds().alias("seconds")
    ).distinct()
    durations = (
        attempts.filter(F.col("seconds").isNotNull())
        .groupBy("run_id", "seconds")
        .count()
    )
    durations = with_running_sum(
        durations, ["run_id"], [F.desc("seconds")], F.col("count"), "n_as_slow"
    )
    run_totals = durations.groupBy("run_id").agg(
        F.sum(F.col("seconds") * F.col("count")).alias("run_seconds")
    )
    return lookup(
        lookup(attempts, durations, ["run_id", "seconds"]), run_totals, ["run_id"]
    ).select(
        *ATTEMPT_KEY,
        "status",
        "seconds",
        ratio(F.col("rows_in"), F.col("seconds")).alias("rows_per_second"),
        ratio(F.col("seconds"), F.col("run_seconds")).alias("time_share"),
        (F.col("n_as_slow") - F.col("count") + 1).cast("int").alias("slow_rank"),
    )


def stage_regressions(
    metrics: DataFrame,
    max_history: int = 10,
    min_history: int = 3,
    slowdown_factor: float = 2.0,
) -> DataFrame:
    """Flag successful attempts that ran more than ``slowdown_factor`` times slower than their stage's baseline.

    ``baseline`` is the median throughput of up to ``max_history`` previous attempts, or null if there are fewer
    than ``min_history``.
    """
    throughput = F.col("rows_per_second")
    attempts = (
        metrics.filter(
            (F.col("status") == OK)
            & (F.col("rows_in") > 0)
            & (valid_duration_seconds() > 0)
        )
        .select(
            *ATTEMPT_KEY, (F.col("rows_in") / F.col("seconds")).alias("rows_per_second")
        )
        .distinct()
    )
    return (
        with_previous(
            attempts,
            ["stage"],
            ["started_at", "run_id"],
            throughput,
            "recent",
            max_history,
        )
        .withColumn(
            "baseline",
            F.when(F.size("recent") >= min_history, array_median(F.col("recent"))),
        )
        .withColumn(
            "regressed",
            F.coalesce(throughput < F.col("baseline") / slowdown_factor, F.lit(False)),
        )
        .drop("recent")
    )

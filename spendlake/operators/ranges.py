"""Sweep-line counting of points in ranges, avoiding a full range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_running_sum
from spendlake.operators.sets import union_by_name

# Events at the same position sort as range start, point, range end, which makes both bounds inclusive.
_OPEN, _POINT, _CLOSE = range(3)


def count_in_ranges(
    ranges: DataFrame, points: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the points ``(*key, at)`` in each range ``(id, *key, low, high)``; return ``n_points`` and ``first_at``.

    Range bounds and points are sorted together to compute a running count of points. Each range's count is
    the difference between the running counts at its bounds, so the work is linear even if all rows share one key.
    """
    bound_kinds = {"low": _OPEN, "high": _CLOSE}
    bounds = [
        F.struct(F.col(bound).alias("at"), F.lit(kind).alias("kind"))
        for bound, kind in bound_kinds.items()
    ]
    events = union_by_name(
        [
            ranges.select(
                *key, "id", F.inline(F.array(*bounds)), F.lit(0).alias("count")
            ),
            points.groupBy(*key, "at").count().withColumn("kind", F.lit(_POINT)),
        ]
    )
    events = with_running_sum(events, key, ["at", "kind", "id"], F.col("count"), "seen")
    is_point = F.col("kind") == _POINT
    range_counts = events.filter(~is_point).groupBy("id", *key)
    range_counts = range_counts.agg(
        F.min("seen").alias("before"), (F.max("seen") - F.min("seen")).alias("n_points")
    )
    next_points = events.filter(is_point).select(
        *key, (F.col("seen") - F.col("count")).alias("before"), "at"
    )
    first_at = F.when(F.col("n_points") > 0, F.col("at"))
    return lookup(range_counts, next_points, [*key, "before"]).select(
        "id", *key, "n_points", first_at.alias("first_at")
    )

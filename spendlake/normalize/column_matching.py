"""Infer which field each source column holds from its values, for deliveries with unreliable headers.

Each value yields a few features: its type, its length, its first and last tokens, and the value itself. Feature
weights for each field are fitted on labelled records. A column's score for a field is the mean over its values, and
each source's columns get the one-to-one assignment with the highest total score. Features are counted and joined as
DataFrames, so neither the labelled records nor a source need to fit in memory.

A cells DataFrame is in long format, with one row per value: ``source``, a ``record`` id unique within that source,
the column's 1-based ``position`` and its ``heading``, and the ``value`` as a string.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.errors import IntegrityError
from spendlake.functions.conversions import DATE_FORMATS, to_amount
from spendlake.functions.quoting import sql_name
from spendlake.functions.text import clean_text, fold, matches
from spendlake.layouts import Dialect, FieldKind, Layout
from spendlake.operators.assignment import best_assignment
from spendlake.operators.joins import lookup
from spendlake.runtime import materialize

N_FEATURES = 4
# Expected fraction of corrupt or misplaced values, which should not count as evidence against a field.
NOISE = 0.05
# Weights are fixed-point integers in units of 1 / SCALE, so sums do not depend on aggregation order.
SCALE = 1000
# Minimum lead over the next best assignment for an unambiguous match: per value and in total, in natural log units.
CLEAR_MARGIN, CLEAR_EVIDENCE = 0.25, 3.0
_COLUMN_KEY = ["source", "position", "heading"]


def table_cells(records: DataFrame, source: str) -> DataFrame:
    """Unpivot a DataFrame into one row per cell, labelled with ``source``."""
    values = F.array(
        *[F.col(sql_name(name)).cast("string") for name in records.columns]
    )
    with_ids = records.select(
        F.monotonically_increasing_id().alias("record"), values.alias("fields")
    )
    return record_cells(
        with_ids.withColumns(
            {"source": F.lit(source), "headings": F.lit(records.columns)}
        )
    )


def record_cells(records: DataFrame) -> DataFrame:
    """Explode rows of ``source``, ``record`` id and equal-length ``headings`` and ``fields`` arrays into cells."""
    cells = records.select(
        "source", "record", F.posexplode(F.arrays_zip("headings", "fields"))
    )
    position = (F.col("pos") + 1).alias("position")
    return cells.select(
        "source",
        "record",
        position,
        F.expr("col.headings AS heading"),
        F.expr("col.fields AS value"),
    )


def fit_feature_weights(training_df: DataFrame, layout: Layout) -> DataFrame:
    """Fit feature weights on typed records.

    Returns one row per feature (``trait``), whose ``weights`` map each field index to a gain over the minimum score.
    """

    def format_field(name: str, kind: FieldKind) -> Column:
        text = F.col(name).cast("string")
        return (
            F.translate(text, ".", layout.dialect.decimal_mark)
            if kind is FieldKind.AMOUNT
            else text
        ).alias(name)

    cells = table_cells(
        training_df.select(
            *[format_field(field.name, field.kind) for field in layout.fields]
        ),
        layout.name,
    )
    counts = _count_features(
        cells.groupBy("position", "value").count(), ["position"], layout.dialect
    )
    # Every field has one value per record, so a feature's counts are proportional to the odds of each field.
    odds = (1 - NOISE) / NOISE * len(layout.fields) / F.sum("count")
    by_field = F.map_from_entries(
        F.collect_list(F.struct(F.col("position") - 1, "count"))
    )
    weights = F.transform_values(
        by_field, lambda _, count: F.round(SCALE * F.log1p(odds * count)).cast("long")
    )
    return materialize(counts.groupBy("trait").agg(weights.alias("weights")), "traits")


def match_columns(
    cells: DataFrame, feature_weights: DataFrame, layout: Layout
) -> DataFrame:
    """Return each source column with its ``n_records``, matched ``field`` (or null) and an ``ambiguous`` flag.

    A match is ambiguous if another assignment scores nearly as well, if another column is identical in every record,
    or if the column has only one distinct value. Headers do not affect the score, and positions only break ties.
    """
    checksum = F.bit_xor(F.xxhash64("record", "value")).alias("checksum")
    values = cells.withColumn("value", clean_text(F.col("value"))).groupBy(
        *_COLUMN_KEY, "value"
    )
    values = materialize(values.agg(F.count("*").alias("count"), checksum), "values")
    column_stats = values.groupBy(*_COLUMN_KEY).agg(
        F.sum("count").alias("n_records"),
        F.count("*").alias("n_values"),
        F.bit_xor("checksum").alias("checksum"),
    )

    def sum_weights(field_idx: int) -> Column:
        weight = F.coalesce(
            F.try_element_at("weights", F.lit(field_idx)), F.lit(0)
        ) + round(SCALE * math.log(NOISE))
        return F.sum(
            F.when(F.col("weights").isNotNull(), F.col("count") * weight).otherwise(0)
        )

    totals = lookup(
        _count_features(values, _COLUMN_KEY, layout.dialect), feature_weights, ["trait"]
    ).groupBy(*_COLUMN_KEY)
    totals = totals.agg(
        F.array(*map(sum_weights, range(len(layout.fields)))).alias("totals")
    )

    def score_field(total: Column, field_idx: Column) -> Column:
        position_penalty = F.pow(F.col("position") - 1 - field_idx, 2)
        return (
            total / (SCALE * N_FEATURES * F.col("n_records")) - 1e-9 * position_penalty
        )

    column_profile = F.struct(
        *column_stats.columns[1:], F.transform("totals", score_field).alias("scores")
    )
    sources = lookup(column_stats, totals, _COLUMN_KEY).groupBy("source")
    sources = sources.agg(F.sort_array(F.collect_list(column_profile)).alias("own"))
    matched = sources.withColumn("match", best_assignment(F.col("own.scores"))).select(
        "source",
        F.col("own.checksum").alias("checksums"),
        F.inline(F.arrays_zip("own", "match")),
    )
    has_duplicate = (
        F.size(F.filter("checksums", lambda other: other == F.col("own.checksum"))) > 1
    )
    has_low_margin = F.col("match.margin") < F.greatest(
        F.lit(CLEAR_MARGIN), CLEAR_EVIDENCE / F.col("own.n_records")
    )
    return matched.select(
        "source",
        *(f"own.{name}" for name in ("position", "heading", "n_records")),
        F.get(F.lit(layout.names), F.col("match.role")).alias("field"),
        (has_low_margin | has_duplicate | (F.col("own.n_values") == 1)).alias(
            "ambiguous"
        ),
    )


def resolve_column_mapping(
    matched: DataFrame, source: str, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return one source's header-to-field mapping, in the form ``project_model`` expects.

    Raises ``IntegrityError`` if an ambiguous match is not resolved by the manually confirmed ``overrides``.
    """
    overrides = dict(overrides or {})
    rows = (
        matched.filter((F.col("source") == source) & F.col("field").isNotNull())
        .orderBy("position")
        .collect()
    )
    rows = [
        row
        for row in rows
        if row.heading not in overrides and row.field not in overrides.values()
    ]
    if ambiguous := [f"{row.heading} ({row.field}?)" for row in rows if row.ambiguous]:
        raise IntegrityError(
            f"confirm these columns of {source}: {', '.join(ambiguous)}"
        )
    return {row.heading: row.field for row in rows} | overrides


def _count_features(
    value_counts: DataFrame, group_cols: list[str], dialect: Dialect
) -> DataFrame:
    """Aggregate the ``count`` of each distinct ``value`` into a count per hashed feature (``trait``).

    Features ignore formatting differences: punctuation and leading zeros in codes, date formats,
    thousands separators in amounts, and case and accents in names.
    """
    value = F.col("value")
    digits = F.col("digits")
    words = F.col("words")
    kind = (
        F.when(value.isNull(), "blank")
        .when(matches(value, "|".join(DATE_FORMATS.values())), "date")
        .when(
            value.contains(dialect.decimal_mark)
            & to_amount(value, dialect).isNotNull(),
            "amount",
        )
    )
    unpadded = F.ltrim(digits, F.lit("0"))
    numeric_features = {
        "width": [F.length(digits)],
        "figures": [F.length(unpadded)],
        "range": [F.length(unpadded), F.left(unpadded, F.length(unpadded) - 1)],
        "number": [unpadded],
    }
    text_features = {
        "opening": [F.slice(words, 1, 1), F.least(F.size(words), F.lit(6))],
        "phrase": [F.slice(words, 1, 2)],
        "ending": [F.try_element_at(words, F.lit(-1))],
        "text": [words],
    }

    def hash_features(features: dict[str, list[Column]]) -> Column:
        return F.array(
            *[F.xxhash64(F.lit(name), *parts) for name, parts in features.items()]
        )

    feature_hashes = (
        F.when(
            F.col("kind").isNotNull(), F.array_repeat(F.xxhash64("kind"), N_FEATURES)
        )
        .when(matches(digits, r"\d++"), hash_features(numeric_features))
        .otherwise(hash_features(text_features))
    )
    helper_cols = {
        "kind": kind,
        "digits": F.translate(value, "-./ ", ""),
        "words": F.split(fold(value), " "),
    }
    normalized = value_counts.withColumn("value", clean_text(value)).withColumns(
        helper_cols
    )
    exploded = normalized.select(
        *group_cols, "count", F.explode(feature_hashes).alias("trait")
    )
    return exploded.groupBy(*group_cols, "trait").agg(F.sum("count").alias("count"))

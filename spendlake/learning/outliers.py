"""Outlier detection that ranks commitments by surprisal."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.numbers import amount_band
from spendlake.model import COMMITMENT, TENDER
from spendlake.operators.joins import lookup, lookup_optional
from spendlake.operators.ordering import with_row_number
from spendlake.runtime import materialize

# Pseudo-count that smooths contexts with few commitments toward the global frequencies.
PRIOR_WEIGHT = 5


class OutlierFactor(NamedTuple):
    """A component of the outlier score: a low-cardinality feature (``trait``) conditioned on a ``context`` column."""

    name: str
    trait: str
    context: str


OUTLIER_FACTORS = (
    OutlierFactor("amount_for_supplier", "amount", "doc_fornecedor"),
    OutlierFactor("amount_for_programme", "amount", "cod_programa"),
    OutlierFactor("nature_for_supplier", "natureza", "doc_fornecedor"),
    OutlierFactor("programme_for_unit", "cod_programa", "cod_ug"),
    OutlierFactor("timing_for_unit", "timing", "cod_ug"),
    OutlierFactor("tender_for_amount", "tender", "amount"),
)


def score_outliers(commitments: DataFrame, tenders: DataFrame) -> DataFrame:
    """Return each commitment's outlier ``score``, ``rank`` within its year (highest first) and main ``reason``.

    The score is the total surprisal, in bits, of the commitment's features given all the other commitments.
    The model is a frequency table, so it needs no labels and every score can be explained to an auditor.
    """
    features = materialize(_extract_features(commitments, tenders), "traits")
    model = materialize(_compute_surprisal(features), "surprises")
    scored = features
    for factor in OUTLIER_FACTORS:
        table = model.filter(F.col("factor") == factor.name).drop("factor")
        scored = lookup(
            scored,
            table.toDF(factor.context, factor.trait, factor.name),
            [factor.context, factor.trait],
        )
    top_factor = F.greatest(
        *[
            F.struct(F.col(name).alias("bits"), F.lit(name).alias("name"))
            for name, _, _ in OUTLIER_FACTORS
        ]
    )
    scored = scored.select(
        *COMMITMENT.key,
        "doc_fornecedor",
        "valor_empenhado",
        F.round(sum(F.col(factor.name) for factor in OUTLIER_FACTORS), 6).alias(
            "score"
        ),
        top_factor["name"].alias("reason"),
    )
    return with_row_number(
        scored, ["ano"], [F.desc("score"), "cod_ug", "num_empenho"], "rank"
    )


def _extract_features(commitments: DataFrame, tenders: DataFrame) -> DataFrame:
    commitment_date = F.col("data_empenho")
    timing = (
        F.when(commitment_date.isNull(), "undated")
        .when(F.year(commitment_date) != F.col("ano"), "outside_budget_year")
        .when(F.weekday(commitment_date) >= 5, "weekend")
        .otherwise("working_day")
    )
    tender_status = (
        F.when(F.col("num_licitacao").isNull(), "none")
        .when(F.col("found").isNull(), "unknown")
        .when(commitment_date < F.col("data_licitacao"), "before_tender")
        .when(F.col("valor_empenhado") > F.col("valor_licitacao"), "above_tender_value")
        .otherwise("regular")
    )
    tender_lookup = tenders.select(
        *TENDER.key, "data_licitacao", "valor_licitacao", F.lit(True).alias("found")
    )
    return lookup_optional(commitments, tender_lookup, TENDER.key).select(
        *COMMITMENT.key,
        "doc_fornecedor",
        "cod_programa",
        "natureza",
        "valor_empenhado",
        amount_band(F.col("valor_empenhado")).alias("amount"),
        timing.alias("timing"),
        tender_status.alias("tender"),
    )


def _compute_surprisal(features: DataFrame) -> DataFrame:
    """Return leave-one-out surprisal estimates as ``(factor, context, value, bits)`` rows.

    Both windows run over aggregated feature values, never over individual commitments.
    """
    observations = [
        F.struct(
            F.lit(name).alias("factor"),
            F.col(context).alias("context"),
            F.col(feature).alias("value"),
        )
        for name, feature, context in OUTLIER_FACTORS
    ]
    counts = (
        features.select(F.inline(F.array(*observations)))
        .groupBy("factor", "context", "value")
        .count()
    )
    priors = (
        counts.groupBy("factor", "value")
        .agg(F.sum("count").alias("count"))
        .select(
            "factor",
            "value",
            (F.col("count") / F.sum("count").over(Window.partitionBy("factor"))).alias(
                "prior"
            ),
        )
    )
    n_others = F.sum("count").over(Window.partitionBy("factor", "context")) - 1
    probability = (F.col("count") - 1 + PRIOR_WEIGHT * F.col("prior")) / (
        n_others + PRIOR_WEIGHT
    )
    surprisal = (-F.log2(probability)).alias("bits")
    return lookup(counts, priors, ["factor", "value"]).select(
        "factor", "context", "value", surprisal
    )

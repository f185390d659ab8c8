"""Naive Bayes classification of a commitment's expense nature from its description."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.errors import EmptyTrainingSetError
from spendlake.functions.numbers import amount_band
from spendlake.functions.text import words
from spendlake.model import COMMITMENT
from spendlake.operators.joins import lookup
from spendlake.operators.sets import create_placeholder_rows
from spendlake.runtime import materialize_with_metric

SMOOTHING = 0.1
# Sentinel term added to every commitment; its weights are the class priors.
PRIOR_TERM = ""
# Log-probabilities are stored as fixed-point integers at this scale, so that their sums are order-independent.
WEIGHT_SCALE = 1e9


def with_terms(commitments: DataFrame) -> DataFrame:
    """Return each commitment's key, ``natureza`` and ``terms`` (description, supplier and categorical tokens)."""
    categorical_terms = F.array(
        F.concat(F.lit("amount:"), amount_band(F.col("valor_empenhado"))),
        *[
            F.concat(F.lit(f"{name}:"), F.col(name).isNull().cast("string"))
            for name in ("num_licitacao", "cod_obra")
        ],
    )
    supplier_terms = F.transform(
        words(F.col("nome_fornecedor")), lambda word: F.concat(F.lit("supplier:"), word)
    )
    terms = F.array_distinct(
        F.concat(words(F.col("historico")), supplier_terms, categorical_terms)
    )
    return commitments.select(*COMMITMENT.key, "natureza", terms.alias("terms"))


def train(examples: DataFrame, model_path: str) -> None:
    """Fit naive Bayes to the labeled rows of ``with_terms`` and save the model to a new directory.

    The model is a table with one row per term, with no frequency cutoff, and is independent of partitioning.
    """
    counts = (
        examples.filter(F.col("natureza").isNotNull())
        .select("natureza", _explode_terms())
        .groupBy("term", "natureza")
        .count()
        .groupBy("term")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("natureza", "count"))).alias(
                "counts"
            )
        )
    )
    is_prior = F.col("term") == PRIOR_TERM
    counts, n_terms = materialize_with_metric(
        counts, "term-counts", F.count_if(~is_prior)
    )
    totals = dict(
        sorted(
            counts.filter(~is_prior)
            .select(F.explode("counts"))
            .groupBy("key")
            .sum("value")
            .collect()
        )
    )
    if not totals:
        raise EmptyTrainingSetError("there are no labelled examples to learn from")

    def compute_weight(label: str) -> Column:
        count = F.coalesce(F.try_element_at("counts", F.lit(label)), F.lit(0))
        log_likelihood = F.log(count + SMOOTHING) - math.log(
            totals[label] + SMOOTHING * n_terms
        )
        return (
            F.when(is_prior, F.log(count)).otherwise(log_likelihood) * WEIGHT_SCALE
        ).cast("long")

    counts.select(
        "term", F.array(*map(compute_weight, totals)).alias("weights")
    ).write.parquet(f"{model_path}/terms")
    create_placeholder_rows(
        examples.sparkSession, [{"labels": list(totals)}]
    ).write.parquet(f"{model_path}/labels")


def predict(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted`` nature and its ``confidence``. The existing label is not used in scoring."""
    reader = examples.sparkSession.read
    labels = reader.parquet(f"{model_path}/labels").first()["labels"]
    max_score = F.array_max("scores")
    normalizer = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc + F.exp((score - max_score) / WEIGHT_SCALE),
    )
    terms = examples.select(*COMMITMENT.key, "natureza", _explode_terms())
    return (
        lookup(terms, reader.parquet(f"{model_path}/terms"), ["term"], "inner")
        .groupBy(*COMMITMENT.key, "natureza")
        .agg(
            F.array(
                *[F.sum(F.col("weights")[index]) for index in range(len(labels))]
            ).alias("scores")
        )
        .select(
            *COMMITMENT.key,
            "natureza",
            F.element_at(
                F.lit(labels), F.array_position("scores", max_score).cast("int")
            ).alias("predicted"),
            (1 / normalizer).alias("confidence"),
        )
    )


def _explode_terms() -> Column:
    return F.explode(F.array_append("terms", PRIOR_TERM)).alias("term")

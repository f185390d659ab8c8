"""Dry-run validation: classify each CSV record by its load outcome without loading it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.errors import IntegrityError
from spendlake.functions.numbers import TOTAL_TYPE, total
from spendlake.layouts import LAYOUTS, Layout
from spendlake.model import FACTS, STUDY_PERIOD, Entity, Period
from spendlake.normalize.conform import accepted, rejected, validate
from spendlake.operators.sets import (
    create_placeholder_rows,
    union_by_name,
    union_with_label,
)
from spendlake.runtime import run_in_parallel, materialize, temporary_scratch
from spendlake.sources.csv_files import BAD_HEADER, scan_csv
from spendlake.sources.stored_table import StoredTable

REJECTED_OUTCOMES = ("bad_header", "malformed", "invalid")
ACCEPTED_OUTCOMES = ("out_of_period", "loaded", "collapsed")


def quarantine(
    spark: SparkSession, source: str, layout: Layout, target: str
) -> tuple[DataFrame, DataFrame]:
    """Split CSV files into the tables ``<target>/accepted`` (typed) and ``<target>/quarantine``.

    Returns both. Neither is committed unless their combined row count matches the source record count.
    """
    with temporary_scratch(spark):
        scan = scan_csv(spark, source, layout)
        validated_df = materialize(validate(scan.records, layout), "validated")
        outputs = {
            "accepted": accepted(validated_df),
            "quarantine": rejected(validated_df),
        }
        tables = {
            name: StoredTable(spark, f"{target}/{name}", df.schema)
            for name, df in outputs.items()
        }
        accepted_write, rejected_write = run_in_parallel(
            spark, lambda name: tables[name].draft(outputs[name]), outputs
        )
        n_read = scan.count_records()
    if accepted_write.n_rows + rejected_write.n_rows != n_read:
        raise IntegrityError(
            f"read {n_read} records, but accepted {accepted_write.n_rows} and rejected {rejected_write.n_rows}"
        )
    accepted_write.replace_table()
    rejected_write.replace_table()
    return accepted_write.read(), rejected_write.read()


def count_records_by_outcome(
    spark: SparkSession,
    inputs: Mapping[str, str],
    period: Period = STUDY_PERIOD,
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Count each category's CSV records by load outcome, with control totals."""

    def compute_outcomes(category: str) -> DataFrame:
        layout, fact = layouts[category], FACTS[category]
        validated_df = validate(
            scan_csv(spark, inputs[category], layout).records, layout
        )
        projected_df = validated_df.select(
            "stage", "reason", *dict.fromkeys(("ano", *fact.key, *fact.precedence))
        )
        return _aggregate_outcomes(materialize(projected_df, "validated"), fact, period)

    outcomes_df = union_with_label(
        dict(zip(inputs, run_in_parallel(spark, compute_outcomes, inputs))), "categoria"
    )
    zero_counts = [
        {"categoria": category, "fate": outcome, "n_records": 0}
        for category in inputs
        for outcome in REJECTED_OUTCOMES + ACCEPTED_OUTCOMES
    ]
    return (
        union_by_name([outcomes_df, create_placeholder_rows(spark, zero_counts)])
        .groupBy("categoria", "fate")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.when(F.col("fate").isin(*ACCEPTED_OUTCOMES), total("amount")).alias(
                "total"
            ),
        )
    )


def _aggregate_outcomes(
    validated_df: DataFrame, fact: Entity, period: Period
) -> DataFrame:
    """Return ``(fate, n_records, amount)`` rows. One record per key counts as loaded and its duplicates as collapsed."""
    drop_reason = (
        F.when(F.col("reason") == BAD_HEADER, "bad_header")
        .when(F.col("stage") == "read", "malformed")
        .when(F.col("stage") == "conform", "invalid")
        .when(~period.has_year(), "out_of_period")
    )
    dropped_df = validated_df.filter(drop_reason.isNotNull()).select(
        drop_reason.alias("fate"),
        F.lit(1).alias("n_records"),
        F.col(fact.amount).alias("amount"),
    )

    def build_outcome(name: str, n_records: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(name).alias("fate"),
            n_records.alias("n_records"),
            amount.cast(TOTAL_TYPE).alias("amount"),
        )

    loaded_amount = F.max(F.struct(*fact.precedence))[fact.amount]
    loaded = build_outcome("loaded", F.lit(1), loaded_amount)
    duplicates = build_outcome(
        "collapsed", F.count("*") - 1, F.sum(fact.amount) - loaded_amount
    )
    per_key_df = (
        validated_df.filter(drop_reason.isNull())
        .groupBy(*fact.key)
        .agg(F.array(loaded, duplicates).alias("shares"))
    )
    return dropped_df.unionByName(per_key_df.select(F.inline_outer("shares")))

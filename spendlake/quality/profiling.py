"""Exact profiling of columns, sources and functional dependencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from spendlake.functions.keys import all_not_null
from spendlake.functions.numbers import max_by_weight
from spendlake.functions.text import is_blank
from spendlake.model import ENTITIES, Entity
from spendlake.operators.sets import (
    create_placeholder_rows,
    union_by_name,
    union_with_label,
)
from spendlake.operators.totals import with_grand_total


class Dependency(NamedTuple):
    """A candidate functional dependency in which the ``left`` columns determine the ``right`` column."""

    left: tuple[str, ...]
    right: str

    @property
    def name(self) -> str:
        return f"{'+'.join(self.left)}>{self.right}"


# Dependencies assumed when normalising the expense extract, plus alternatives with more or fewer determinant columns.
EXPENSE_DEPENDENCIES = (
    Dependency(("cod_municipio",), "nome_municipio"),
    Dependency(("cod_ug",), "cod_municipio"),
    Dependency(("cod_uo",), "nome_uo"),
    Dependency(("cod_ug", "cod_uo"), "nome_uo"),
    Dependency(("doc_fornecedor",), "nome_fornecedor"),
    Dependency(("cod_programa",), "nome_programa"),
    Dependency(("cod_municipio", "cod_programa"), "nome_programa"),
    Dependency(("cod_acao",), "nome_acao"),
    Dependency(("cod_programa", "cod_acao"), "nome_acao"),
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null, blank and distinct counts, length range and mode of each string column in one scan."""
    value, n_rows = F.col("value"), F.col("count")
    counts_df = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zeros_df = create_placeholder_rows(
        df.sparkSession, [{"column_name": name, "count": 0} for name in df.columns]
    )
    return (
        union_by_name([counts_df, zeros_df])
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), n_rows)).alias("n_null"),
            F.sum(
                F.when(value.isNotNull() & is_blank(value), n_rows).otherwise(0)
            ).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            max_by_weight("value", n_rows).alias("top_value"),
            F.max(F.when(value.isNotNull(), n_rows).otherwise(0)).alias("top_count"),
        )
    )


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, key membership, null count and maximum string length of each entity column.

    Use these statistics to choose NOT NULL constraints and column widths for a database schema.
    """

    def profile_field(entity: Entity, field: StructField) -> Column:
        max_length = (
            F.max(F.length(field.name))
            if field.dataType == StringType()
            else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(entity.name).alias("entity"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name in entity.key).alias("in_key"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(field.name)).alias("n_null"),
            max_length.alias("max_length"),
        )

    def profile_entity(entity: Entity) -> DataFrame:
        field_profiles = F.array(
            *[profile_field(entity, field) for field in entity.schema]
        )
        return (
            tables[entity.name]
            .agg(field_profiles.alias("entries"))
            .select(F.inline("entries"))
        )

    return union_by_name(profile_entity(ENTITIES[name]) for name in tables)


def profile_sources(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count files, records and duplicates by category and year (``level`` 0), by category (1) and overall (2)."""
    # Duplicates of a record share the same file and year, so the per-file counts are additive.
    file_counts_df = (
        union_with_label(extracts, "categoria")
        .groupBy("categoria", "ano", "arquivo")
        .agg(
            F.count("*").alias("n_records"),
            (F.count("*") - F.count_distinct("id_registro")).alias("n_repeats"),
        )
        .withColumn("file", F.struct("categoria", "arquivo"))
    )
    measures = [
        F.count_distinct("file").alias("n_files"),
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_records", "n_repeats")
        ],
    ]
    return with_grand_total(file_counts_df, ["categoria", "ano"], measures)


def check_dependencies(
    df: DataFrame, dependencies: Sequence[Dependency] = EXPENSE_DEPENDENCIES
) -> DataFrame:
    """Count the violations of each functional dependency.

    ``n_deviating`` is the minimum number of records to remove for the dependency to hold. Each record ID is
    counted once, and records with a null in a dependency's columns are excluded from that check.
    """
    columns = dict.fromkeys(
        name for dep in dependencies for name in (*dep.left, dep.right)
    )
    dependency_structs = [
        F.when(
            all_not_null((*dep.left, dep.right)),
            F.struct(
                F.lit(dep.name).alias("dependency"),
                F.array(*[F.col(name).cast("string") for name in dep.left]).alias(
                    "left"
                ),
                F.col(dep.right).cast("string").alias("right"),
            ),
        )
        for dep in dependencies
    ]
    group_counts_df = (
        df.select("id_registro", *columns)
        .distinct()
        .select(F.inline(F.array(*dependency_structs)))
        .filter(F.col("dependency").isNotNull())
        .groupBy("dependency", "left", "right")
        .count()
        .groupBy("dependency", "left")
        .agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("deviating"),
        )
    )
    zero_rows = [
        {"dependency": dep.name, "size": 0, "deviating": 0} for dep in dependencies
    ]
    return (
        union_by_name(
            [group_counts_df, create_placeholder_rows(df.sparkSession, zero_rows)]
        )
        .groupBy("dependency")
        .agg(
            F.sum("size").alias("n_records"),
            F.count("left").alias("n_groups"),
            F.count_if(F.col("deviating") > 0).alias("n_broken_groups"),
            F.sum("deviating").alias("n_deviating"),
        )
    )

"""Data quality checks for key uniqueness, referential integrity and cardinality."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.errors import IntegrityError
from spendlake.functions.keys import all_not_null
from spendlake.model import (
    COMMITMENT,
    RELATIONSHIPS,
    STUDY_PERIOD,
    TENDER,
    Entity,
    Period,
)
from spendlake.operators.joins import filter_by_values, lookup
from spendlake.operators.sets import differences, create_placeholder_rows, union_by_name


class Link(NamedTuple):
    """A relationship defined by the child and parent table names and their join key."""

    child: str
    parent: str
    key: tuple[str, ...]


MODEL_LINKS = tuple(
    Link(link.child.name, link.parent.name, link.parent.key) for link in RELATIONSHIPS
)


def find_key_violations(
    df: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return keys that contain a null (``null_key``) or are duplicated.

    A duplicate key is labelled ``conflict`` if its records differ in ``compare_cols``, and ``copy`` otherwise.
    """
    variants_df = df.groupBy(*key, *compare_cols).agg(
        F.count("*").alias("n_rows"), F.count_distinct("id_registro").alias("n_records")
    )
    violation = (
        F.when(~all_not_null(key), "null_key")
        .when(F.col("n_variants") > 1, "conflict")
        .otherwise("copy")
    )
    return (
        variants_df.groupBy(*key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_variants"),
        )
        .filter(~all_not_null(key) | (F.col("n_rows") > 1))
        .withColumn("problem", violation)
    )


def find_value_conflicts(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key and column with conflicting values, treating null as a value.

    ``lowest`` and ``highest`` are the minimum and maximum non-null values cast to strings. Together with
    ``has_null``, they detect conflicts without a distinct count.
    """
    ranges = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.min(name).cast("string").alias("lowest"),
            F.max(name).cast("string").alias("highest"),
            (F.count(name) < F.count("*")).alias("has_null"),
        )
        for name in columns
    ]
    ranges_df = (
        df.filter(all_not_null(key)).groupBy(*key).agg(F.array(*ranges).alias("ranges"))
    )
    has_conflict = (F.col("lowest") != F.col("highest")) | (
        F.col("has_null") & F.col("lowest").isNotNull()
    )
    return ranges_df.select(*key, F.inline("ranges")).filter(has_conflict)


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent, ignoring rows with a null in any key column."""
    return lookup(
        child_df.filter(all_not_null(key)),
        parent_df.select(*key).distinct(),
        key,
        "left_anti",
    )


def find_missing_tenders(
    commitments: DataFrame, tender_records: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return commitments that reference an unknown tender or one outside ``period``, with the ``cause``."""
    tender_counts_df = tender_records.groupBy(*TENDER.key).agg(
        F.count_if(period.has_year()).alias("n_in_period")
    )
    n_in_period = F.col("n_in_period")
    return (
        lookup(
            commitments.filter(all_not_null(TENDER.key)), tender_counts_df, TENDER.key
        )
        .filter(n_in_period.isNull() | (n_in_period == 0))
        .select(
            *COMMITMENT.key,
            "num_licitacao",
            "valor_empenhado",
            F.when(n_in_period.isNull(), "unknown")
            .otherwise("outside_period")
            .alias("cause"),
        )
    )


def require_integrity(
    entity: Entity, df: DataFrame, parents: Mapping[str, DataFrame]
) -> None:
    """Raise ``IntegrityError`` unless keys are non-null and unique and all required parent rows exist."""
    invalid_keys_df = (
        df.groupBy(*entity.key)
        .count()
        .filter((F.col("count") > 1) | ~all_not_null(entity.key))
    )
    findings = [
        invalid_keys_df.select(
            _format_finding("repeated or incomplete key", entity.key).alias("finding")
        )
    ]
    if required := [
        relationship.parent
        for relationship in entity.relationships
        if relationship.required
    ]:
        findings.append(_find_missing_parents(df, required, parents))
    n_findings, example = (
        union_by_name(findings).agg(F.count("*"), F.min("finding")).first()
    )
    if n_findings:
        raise IntegrityError(
            f"{entity.name} has {n_findings} violations, such as: {example}"
        )


def require_same_rows(source_df: DataFrame, target_df: DataFrame, label: str) -> None:
    """Raise ``IntegrityError`` unless ``target_df`` contains exactly the same rows as ``source_df``."""
    diff_df = differences(source_df, target_df)
    n_rows, example = diff_df.agg(
        F.sum("n_rows"), F.min(_to_json(diff_df.columns))
    ).first()
    if n_rows:
        raise IntegrityError(
            f"{label} lost or gained {n_rows} rows, such as: {example}"
        )


def edition_differences(
    original: DataFrame,
    republished: DataFrame,
    columns: Sequence[str],
    diff_fn: Callable[..., DataFrame] = differences,
) -> DataFrame:
    """Return rows added or removed in a republished edition, limited to the years it covers."""
    republished = republished.filter(F.col("ano").isNotNull())
    return diff_fn(
        filter_by_values(original, republished, "ano").select(*columns), republished
    )


def cardinalities(
    tables: Mapping[str, DataFrame], links: Sequence[Link] = MODEL_LINKS
) -> DataFrame:
    """Profile the cardinality, fan-out, orphan count and unreferenced parent count of each relationship.

    Each table is scanned once and counted by key for all of its relationships. This avoids joins, so a
    many-to-many relationship costs no more than any other.
    """
    names = dict.fromkeys(name for link in links for name in (link.child, link.parent))
    keys_df = union_by_name(
        tables[name].select(F.inline(F.array(*_link_contributions(name, links))))
        for name in names
    )
    zero_rows = [
        {"child": link.child, "parent": link.parent, "children": 0, "parents": 0}
        for link in links
    ]
    key_counts_df = (
        union_by_name(
            [keys_df, create_placeholder_rows(keys_df.sparkSession, zero_rows)]
        )
        .groupBy("child", "parent", "key")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
    )
    n_children = F.col("children")
    n_parents = F.col("parents")
    has_key = F.col("key").isNotNull()
    is_matched = has_key & (n_children > 0) & (n_parents > 0)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    many_children = F.bool_or(is_matched & (n_children > 1))
    many_parents = F.bool_or(is_matched & (n_parents > 1))
    cardinality = (
        F.when(many_children & many_parents, "N:M")
        .when(many_children, "N:1")
        .when(many_parents, "1:N")
    )
    return key_counts_df.groupBy("child", "parent").agg(
        F.sum(n_children).alias("n_children"),
        F.sum(n_parents).alias("n_parents"),
        sum_if(n_children, ~has_key).alias("n_null_keys"),
        sum_if(n_children, has_key & ~is_matched).alias("n_orphans"),
        sum_if(n_parents, ~is_matched).alias("n_childless"),
        F.min(F.when(is_matched, n_children)).alias("min_fanout"),
        F.max(F.when(is_matched, n_children)).alias("max_fanout"),
        cardinality.otherwise("1:1").alias("shape"),
    )


def _link_contributions(table_name: str, links: Sequence[Link]) -> list[Column]:
    """Build a struct with a row's join key and count increments for each relationship involving the table."""
    return [
        F.struct(
            F.lit(link.child).alias("child"),
            F.lit(link.parent).alias("parent"),
            F.when(
                all_not_null(link.key),
                F.array(*[F.col(name).cast("string") for name in link.key]),
            ).alias("key"),
            F.lit(int(table_name == link.child)).alias("children"),
            F.lit(int(table_name == link.parent)).alias("parents"),
        )
        for link in links
        if table_name in (link.child, link.parent)
    ]


def _find_missing_parents(
    df: DataFrame, required: Sequence[Entity], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a ``finding`` for each foreign key missing from a required parent. Keys containing nulls never match.

    All parent keys are checked in a single aggregation, so ``df`` is scanned once regardless of the number of parents.
    """
    slots = [
        f"key_{index}" for index in range(max(len(parent.key) for parent in required))
    ]
    foreign_keys, key_dfs, findings = [], [], []
    for parent_index, parent in enumerate(required):
        padded = [
            (F.col(name) if name else F.lit(None)).alias(slot)
            for slot, name in zip_longest(slots, parent.key)
        ]
        key = [F.lit(parent_index).alias("parent"), *padded]
        foreign_keys.append(F.struct(*key, F.lit(False).alias("found")))
        key_dfs.append(
            parents[parent.name]
            .filter(all_not_null(parent.key))
            .select(*key, F.lit(True).alias("found"))
        )
        key_cols = [F.col(slot).alias(name) for slot, name in zip(slots, parent.key)]
        findings.append(
            F.when(
                F.col("parent") == parent_index,
                _format_finding(f"no {parent.name} for", key_cols),
            )
        )
    keys_df = union_by_name([df.select(F.inline(F.array(*foreign_keys))), *key_dfs])
    missing_df = (
        keys_df.groupBy("parent", *slots)
        .agg(F.bool_or("found").alias("found"))
        .filter(~F.col("found"))
    )
    return missing_df.select(F.coalesce(*findings).alias("finding"))


def _format_finding(message: str, key: Sequence[Column | str]) -> Column:
    return F.concat(F.lit(f"{message} "), _to_json(key))


def _to_json(columns: Sequence[Column | str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

"""Incrementally load new or republished years into existing tables.

Each year with incoming commitments or tenders is fully overwritten in that fact table, which deletes withdrawn
records. Other years are preserved, except that a tender found in two years is deduplicated to the later one.
Dimensions keep their existing members and IDs, and new members are inserted. The load is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null, stable_id
from spendlake.functions.numbers import total
from spendlake.model import (
    COMMITMENT,
    ENTITIES,
    STUDY_PERIOD,
    TENDER,
    Entity,
    Period,
    topological_levels,
)
from spendlake.normalize.entities import DerivedEntities, merge_members
from spendlake.normalize.links import with_surrogate_keys
from spendlake.operators.joins import filter_by_values, lookup
from spendlake.operators.ranking import deduplicate_by_max
from spendlake.plans.warehouse import Warehouse
from spendlake.runtime import run_in_parallel, materialize, temporary_scratch
from spendlake.sources.stored_table import TableMetadata


def load_years(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    period: Period = STUDY_PERIOD,
) -> None:
    """Merge typed extracts of one or both categories into the warehouse in dependency order."""
    warehouse.create_tables()
    with temporary_scratch(warehouse.spark), warehouse.loading(merge=True):
        incoming = DerivedEntities(extracts, period).with_shared_pass()
        for level in topological_levels(ENTITIES[name] for name in incoming):
            run_in_parallel(
                warehouse.spark,
                lambda entity: merge_entity(warehouse, entity, incoming[entity.name]),
                level,
            )
        # Relink even without new tenders, since an earlier merge may have been interrupted before this step.
        if warehouse.table(TENDER).folders():
            relink_commitments(warehouse)


def load_commitment_years(warehouse: Warehouse, commitments_df: DataFrame) -> None:
    """Overwrite each year partition present in ``commitments_df``, leaving all other tables unchanged."""
    with warehouse.loading(merge=True):
        merge_entity(warehouse, COMMITMENT, commitments_df.select(*COMMITMENT.columns))


def merge_entity(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    metadata: TableMetadata | None = None,
) -> int:
    """Merge an entity's rows into its table and return the number of rows written."""
    table = warehouse.table(entity)
    parents = warehouse.parents_of(entity)
    if "ano" in entity.key:
        return table.replace_partitions(
            with_surrogate_keys(entity, df, parents), metadata
        )
    existing_df = table.read().select(*entity.columns)
    if not entity.is_fact:
        return table.replace(
            with_surrogate_keys(
                entity, merge_members(existing_df.unionByName(df), entity), parents
            ),
            metadata,
        )

    # The year is not part of the key, so also rewrite any partition from which a row moves to a later year.
    df = materialize(df, entity.name)
    incoming_years = _distinct_years(df)
    other_years_df = existing_df.filter(~F.col("ano").isin(incoming_years))
    moved_df = other_years_df.join(
        df.select(*entity.key, F.col("ano").alias("new_ano")), list(entity.key)
    )
    changed_years = incoming_years + _distinct_years(
        moved_df.filter(F.col("ano") < F.col("new_ano"))
    )
    merged_df = deduplicate_by_max(
        other_years_df.unionByName(df), entity.key, ["ano"]
    ).filter(F.col("ano").isin(changed_years))
    return table.draft(
        with_surrogate_keys(entity, merged_df, parents)
    ).replace_partitions(metadata, also=changed_years)


def replace_years(existing_df: DataFrame, republished_df: DataFrame) -> DataFrame:
    """Return the republished rows plus the existing rows from years that were not republished."""
    return filter_by_values(
        existing_df, republished_df, "ano", present=False
    ).unionByName(republished_df)


def relink_commitments(warehouse: Warehouse) -> None:
    """Rewrite the commitment partitions whose foreign keys are stale because a tender was added or removed."""
    table = warehouse.table(COMMITMENT)
    parents = warehouse.parents_of(COMMITMENT)
    commitments_df = table.read()
    join_key = list(TENDER.key)
    links_df = (
        commitments_df.filter(all_not_null(join_key))
        .select("ano", *join_key, "licitacao_id")
        .distinct()
    )
    links_df = lookup(links_df, parents[TENDER.name].select(*join_key, "id"), join_key)
    stale_df = filter_by_values(
        commitments_df,
        links_df.filter(~F.col("licitacao_id").eqNullSafe(F.col("id"))),
        "ano",
    )
    table.replace_partitions(
        with_surrogate_keys(COMMITMENT, stale_df.select(*COMMITMENT.columns), parents),
        table.notes,
    )


def tender_changes(
    before_df: DataFrame, republished_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each tender's change type after loading ``republished_df``, with link metrics for its stored commitments."""
    join_key = list(TENDER.key)
    attributes = F.struct(*TENDER.attributes)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "withdrawn")
        .when(~new["ano"].isin(_distinct_years(republished_df)), "kept")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    is_linked = F.col("licitacao_id") == stable_id(join_key)
    link_metrics_df = (
        tables[COMMITMENT.name]
        .filter(all_not_null(join_key))
        .groupBy(*join_key)
        .agg(
            F.count_if(is_linked).alias("n_linked"),
            total(COMMITMENT.amount, is_linked).alias("total_linked"),
            F.count_if(F.col("licitacao_id").isNull()).alias("n_unlinked"),
        )
    )
    return (
        before_df.select(*join_key, attributes.alias("old"))
        .join(
            tables[TENDER.name].select(*join_key, attributes.alias("new")),
            join_key,
            "full",
        )
        .select(*join_key, "new.ano", "new.valor_licitacao", action.alias("action"))
        .join(link_metrics_df, join_key, "left")
        .fillna(0, ["n_linked", "total_linked", "n_unlinked"])
    )


def _distinct_years(df: DataFrame) -> list[int]:
    return [row.ano for row in df.select("ano").distinct().collect()]

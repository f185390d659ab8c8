"""Surrogate key generation, foreign key resolution and joins to parent entities."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null, stable_id
from spendlake.model import COMMITMENT, ENTITIES, TENDER, Entity, Relationship
from spendlake.operators.joins import lookup, lookup_optional
from spendlake.operators.sets import union_with_label
from spendlake.runtime import materialize
from spendlake.sources.colocated import ColocatedPair

Tables = Mapping[str, DataFrame]


def assign_keys(df: DataFrame, key: Sequence[str], id_column: str = "id") -> DataFrame:
    """Add a deterministic surrogate key derived only from the natural key."""
    return df.withColumn(id_column, stable_id(key))


def link_parent(
    child: DataFrame, parent: DataFrame, relationship: Relationship
) -> DataFrame:
    """Add the parent's id as a foreign key, or null if the join key contains nulls or has no match.

    Only the parent's key and an existence flag are joined; the id is computed from the key on the child side.
    """
    key = relationship.parent.key
    parent_keys = parent.filter(all_not_null(key)).select(
        *key, F.lit(True).alias("_present")
    )
    joined = lookup_optional(child, parent_keys, key)
    return joined.select(
        *child.columns,
        F.when(F.col("_present"), stable_id(key)).alias(relationship.id_column),
    )


def with_surrogate_keys(entity: Entity, df: DataFrame, parents: Tables) -> DataFrame:
    """Add the surrogate and foreign keys required by the entity's table schema.

    Dimensions are derived from the same records that reference them, so a key without nulls always matches
    and needs no join. Only a fact parent (the tender) may be missing, so it is looked up in ``parents``.
    """
    ids = {"id": stable_id(entity.key)}
    for relationship in entity.relationships:
        parent = relationship.parent
        if parent.is_fact:
            df = link_parent(df, parents[parent.name], relationship)
        else:
            ids[relationship.id_column] = F.when(
                all_not_null(parent.key), stable_id(parent.key)
            )
    return df.withColumns(ids).select(*entity.table_schema.names)


def resolve_keys(entity: Entity, df: DataFrame, parents: Tables) -> DataFrame:
    """Resolve the foreign keys of incoming rows against previously loaded parents.

    Adds each parent's id and ``rejected_for``: the first required parent without a match, or null. An
    unmatched optional parent gives a null id but does not reject the row. ``df`` must have unique keys.

    Only keys without nulls are anti-joined to the parents. The few orphans are joined back to the full rows
    in a single join.
    """
    df = materialize(df, "incoming")

    def find_orphans(parent: Entity) -> DataFrame:
        keys = df.select(*dict.fromkeys([*entity.key, *parent.key])).filter(
            all_not_null(parent.key)
        )
        return lookup(
            keys, parents[parent.name].select(*parent.key), parent.key, "left_anti"
        ).select(*entity.key)

    orphans = union_with_label(
        {rel.parent.name: find_orphans(rel.parent) for rel in entity.relationships},
        "parent",
    )
    orphans = orphans.groupBy(*entity.key).agg(
        F.collect_set("parent").alias("_missing")
    )
    ids, reject_reasons = {}, []
    for relationship in entity.relationships:
        parent = relationship.parent
        has_match = all_not_null(parent.key) & ~F.array_contains(
            "_missing", parent.name
        ).eqNullSafe(True)
        ids[relationship.id_column] = F.when(has_match, stable_id(parent.key))
        if relationship.required:
            reject_reasons.append(F.when(~has_match, parent.name))
    reason = F.coalesce(*reject_reasons, F.lit(None).cast("string"))
    return (
        lookup(df, orphans, entity.key)
        .withColumns({**ids, "rejected_for": reason})
        .drop("_missing")
    )


def write_resolved(resolved: DataFrame, path: str) -> DataFrame:
    """Write rows to the ``outcome=linked`` and ``outcome=rejected`` partitions in one pass, and read them back."""
    outcome = F.when(F.col("rejected_for").isNull(), "linked").otherwise("rejected")
    labelled = resolved.withColumn("outcome", outcome)
    labelled.write.parquet(path, partitionBy="outcome")
    return resolved.sparkSession.read.schema(labelled.schema).parquet(path)


def join_related(
    tables: Tables,
    entity: Entity,
    cols_by_path: Mapping[str, Sequence[str]],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Enrich an entity with columns from its ancestors, preserving its row count.

    ``cols_by_path`` maps a dotted entity path, such as ``"acao.programa"``, to the columns to add. Parents are
    enriched first, so the large child table is joined only once per direct parent.
    ``extra_cols`` lists columns of the entity's table to keep in addition to ``entity.columns``.
    """
    df = tables[entity.name].select(*entity.columns, *extra_cols)
    required = {
        relationship.parent.name: relationship.required
        for relationship in entity.relationships
    }
    parent_names = dict.fromkeys(path.partition(".")[0] for path in cols_by_path)
    # Join optional parents first: each splits the DataFrame in two, which is cheapest before any other join.
    for name in sorted(parent_names, key=lambda name: required.get(name, False)):
        if name not in required:
            raise ValueError(f"{name} is no parent of {entity.name}")
        parent = ENTITIES[name]
        nested = {
            path.partition(".")[2]: cols_by_path[path]
            for path in cols_by_path
            if path.startswith(f"{name}.")
        }
        columns = [
            *cols_by_path.get(name, ()),
            *(column for names in nested.values() for column in names),
        ]
        join = lookup if required[name] else lookup_optional
        df = join(
            df,
            join_related(tables, parent, nested).select(*parent.key, *columns),
            parent.key,
        )
    return df


def colocate_tenders(tables: Tables, path: str) -> ColocatedPair:
    """Store commitments and tenders in matching buckets.

    The tenders table is too large to broadcast, so joining them would otherwise shuffle both sides.
    """
    commitments = tables[COMMITMENT.name]
    pair = ColocatedPair(commitments.sparkSession, path)
    return pair.store(commitments, tables[TENDER.name], TENDER.key, COMMITMENT.key)


def denormalize_commitments(
    tables: Tables, colocated: ColocatedPair | None = None
) -> DataFrame:
    """Return each commitment's amount with the descriptive columns of its related entities.

    Pass the result of ``colocate_tenders`` as ``colocated`` to join commitments to tenders without a shuffle.
    """
    cols_by_path = {
        "unidade_gestora": ["nome_ug", "cod_municipio"],
        "unidade_gestora.municipio": ["nome_municipio"],
        "unidade_orcamentaria": ["nome_uo"],
        "fornecedor": ["nome_fornecedor"],
        "fonte_recurso": ["nome_fonte"],
        "acao": ["nome_acao"],
        "acao.programa": ["nome_programa"],
        "licitacao": ["modalidade", "valor_licitacao"],
    }
    added_cols = [column for columns in cols_by_path.values() for column in columns]
    tender_cols = cols_by_path.pop(TENDER.name) if colocated else []
    if colocated:
        tables = ChainMap({COMMITMENT.name: colocated.joined(tender_cols)}, tables)
    return join_related(tables, COMMITMENT, cols_by_path, tender_cols).select(
        *COMMITMENT.key, COMMITMENT.amount, *added_cols
    )

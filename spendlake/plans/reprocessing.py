"""Repair rejected expense records using already loaded data, without a full reload."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.errors import TargetStateError
from spendlake.functions.keys import all_not_null
from spendlake.functions.numbers import total
from spendlake.layouts import EXPENSES
from spendlake.model import (
    COMMITMENT,
    ENTITIES,
    MANAGING_UNIT,
    Entity,
    topological_levels,
)
from spendlake.normalize.conform import rejected
from spendlake.normalize.entities import derive_entity
from spendlake.operators.joins import lookup
from spendlake.operators.sets import union_by_name
from spendlake.plans.relational_load import RelationalLoad
from spendlake.plans.republication import merge_entity
from spendlake.runtime import run_in_parallel, materialize, temporary_scratch
from spendlake.sources.stored_table import TableMetadata, StoredTable


@dataclass(frozen=True)
class Reprocessing:
    """Retries the expense records that a completed ``load`` rejected because of a mandatory field.

    A missing year is filled from the commitment date, and a missing municipality from the loaded managing unit.
    Records that then pass validation are merged, giving the same tables as a single load of the accepted and
    recovered records. Reprocessing is idempotent and does not read the source files.
    It fails if the commitments and the staged records come from different loads.
    """

    load: RelationalLoad

    @property
    def recovered(self) -> StoredTable:
        """The recovered records, with their raw line, the ``repaired`` field names and an ``is_new`` flag for new keys."""
        audit_schema = StructType.fromDDL(
            "source_file string, raw string, repaired array<string>, is_new boolean"
        )
        warehouse = self.load.warehouse
        return StoredTable(
            warehouse.spark,
            f"{warehouse.path}/recovered",
            StructType([*audit_schema, *EXPENSES.schema]),
        )

    def run(self) -> None:
        warehouse = self.load.warehouse
        staging_metadata = self.load.staging(EXPENSES.name).notes
        if staging_metadata.get("load") != warehouse.table(COMMITMENT).notes.get(
            "load"
        ):
            raise TargetStateError(
                f"the staged records in {warehouse.path} are not those of its last finished load"
            )
        with temporary_scratch(warehouse.spark):
            # Merging may change a unit's municipality, so compute the repairs only once per load.
            if not staging_metadata or self.recovered.notes != staging_metadata:
                self._recover(staging_metadata)
            expense_entities = [
                entity for entity in ENTITIES.values() if EXPENSES.name in entity.fed_by
            ]
            with warehouse.loading(merge=True):
                for level in topological_levels(expense_entities):
                    run_in_parallel(warehouse.spark, self._merge, level)

    def summary(self) -> DataFrame:
        """Return commitment counts and totals per managing unit and year, with the added and recovered counts."""
        commitments_df = self.load.warehouse.scan()[COMMITMENT.name].select(
            *COMMITMENT.key, COMMITMENT.amount
        )
        return (
            union_by_name(
                [
                    commitments_df,
                    self.recovered.read().select(*COMMITMENT.key, "is_new"),
                ]
            )
            .groupBy("cod_ug", "ano")
            .agg(
                F.count_if(F.col("is_new").isNull()).alias("n_empenhos"),
                total(COMMITMENT.amount).alias("total_empenhado"),
                F.count_distinct(F.when(F.col("is_new"), F.col("num_empenho"))).alias(
                    "n_added"
                ),
                F.count("is_new").alias("n_recovered"),
            )
        )

    def _recover(self, staging_metadata: TableMetadata) -> None:
        load = self.load
        tables = self.load.warehouse.scan()
        rejected_df = (
            load.staging(EXPENSES.name).read().filter(F.col("reason").isNotNull())
        )
        units_df = tables[MANAGING_UNIT.name].select(
            "cod_ug", F.col("cod_municipio").alias("known_municipio")
        )
        fallbacks = {
            "ano": F.year("data_empenho"),
            "cod_municipio": F.col("known_municipio"),
        }
        mandatory_cols = [field.name for field in EXPENSES.fields if field.mandatory]
        retried_df = (
            lookup(rejected_df, units_df, MANAGING_UNIT.key)
            .withColumn(
                "repaired",
                F.array_compact(
                    F.array(*[F.when(F.isnull(name), name) for name in fallbacks])
                ),
            )
            .withColumns(
                {
                    name: F.coalesce(name, fallback)
                    for name, fallback in fallbacks.items()
                }
            )
            .withColumn(
                "passes",
                (F.col("stage") == "conform")
                & all_not_null(mandatory_cols)
                & load.period.has_year(),
            )
        )
        retried_df = materialize(retried_df, "retried")

        other_dfs = [
            load.staging(category).read()
            for category in load.layouts
            if category != EXPENSES.name
        ]
        load.rejects.replace(
            union_by_name(
                map(rejected, [retried_df.filter(~F.col("passes")), *other_dfs])
            ),
            load.rejects.notes,
        )
        valid_df = lookup(
            retried_df.filter("passes"),
            tables[COMMITMENT.name].select(*COMMITMENT.key, "id"),
            COMMITMENT.key,
        )
        self.recovered.replace(
            valid_df.withColumn("is_new", F.col("id").isNull()), staging_metadata
        )

    def _merge(self, entity: Entity) -> None:
        table = self.load.warehouse.table(entity)
        records_df = self.recovered.read()
        if entity.is_fact:
            records_df = union_by_name(
                [records_df, table.read_partitions_of(records_df)]
            )
        entity_df = derive_entity(entity, {EXPENSES.name: records_df}, self.load.period)
        merge_entity(self.load.warehouse, entity, entity_df, table.notes)

"""Pipeline that loads CSV files into tables, migrates them to documents and reconciles the two stores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.documents.shapes import explode_commitments
from spendlake.functions.numbers import total
from spendlake.layouts import LAYOUTS, Layout
from spendlake.model import COMMITMENT, STUDY_PERIOD, TENDER, Period
from spendlake.operators.sets import union_with_label
from spendlake.plans.migration import migrate
from spendlake.plans.relational_load import RelationalLoad
from spendlake.plans.warehouse import Warehouse
from spendlake.sources.stored_table import StoredTable


def load_migrate_report(
    spark: SparkSession,
    input_paths: Mapping[str, str],
    target_dir: str,
    period: Period = STUDY_PERIOD,
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Write ``tables``, ``documents`` and ``report`` under ``target_dir``, in that order, and return the report."""
    warehouse = Warehouse(spark, f"{target_dir}/tables")
    RelationalLoad(input_paths, warehouse, period, layouts=layouts).run()
    collections = migrate(warehouse.scan(), f"{target_dir}/documents")
    report_df = compare_spending_across_stores(
        warehouse.table(COMMITMENT).read(), collections
    )
    report_table = StoredTable(spark, f"{target_dir}/report", report_df.schema)
    report_table.replace(report_df)
    return report_table.read()


def compare_spending_across_stores(
    commitments: DataFrame, collections: Mapping[str, DataFrame]
) -> DataFrame:
    """Sum committed amounts per managing unit and year in the table, commitment documents and tender documents."""
    stores = {
        "tables": commitments,
        "documents": collections[COMMITMENT.name],
        "nested": explode_commitments(collections[TENDER.name]),
    }
    amounts = {
        name: df.select("cod_ug", "ano", "valor_empenhado")
        for name, df in stores.items()
    }
    store = F.col("store")
    return (
        union_with_label(amounts, "store")
        .groupBy("cod_ug", "ano")
        .agg(
            F.count_if(store == "tables").alias("n_empenhos"),
            *[
                total("valor_empenhado", store == name).alias(f"total_{name}")
                for name in stores
            ],
        )
    )

"""Entity resolution: find tax ids that may belong to the same supplier."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import stable_id
from spendlake.functions.text import fold, trigrams
from spendlake.model import STUDY_PERIOD, Period
from spendlake.operators.graph import connected_components
from spendlake.operators.joins import lookup, tiled_join
from spendlake.operators.sets import union_by_name
from spendlake.operators.similarity import find_similar_pairs
from spendlake.reports.suppliers import get_most_common_names
from spendlake.runtime import materialize

# Tax ids have 14 digits. An individual's id starts with 000; branches of a company share the first eight digits.
TAX_ID_LENGTH = 14
PERSON_PREFIX = "000"
FIRM_ROOT_LENGTH = 8


def identity_groups(
    extracts: Iterable[DataFrame], period: Period = STUDY_PERIOD
) -> DataFrame:
    """Group suppliers that are transitively connected by a shared normalized name or company tax id root.

    Suppliers sharing a name or root are linked to the smallest tax id among them rather than pairwise, so the
    number of edges stays linear in the group size.
    """
    doc = F.col("doc_fornecedor")
    records = (
        union_by_name(extracts)
        .filter(period.has_year() & doc.isNotNull())
        .select(doc, "nome_fornecedor")
    )
    is_firm = (F.length(doc) == TAX_ID_LENGTH) & ~doc.startswith(PERSON_PREFIX)
    # Normalized names never contain "#", so the prefix prevents collisions between names and roots.
    root = F.when(is_firm, F.concat(F.lit("#"), F.substring(doc, 1, FIRM_ROOT_LENGTH)))
    name = F.nullif(fold(F.col("nome_fornecedor")), F.lit(""))
    match_keys = materialize(
        records.distinct().select(
            doc, F.explode_outer(F.array(root, name)).alias("trait")
        ),
        "traits",
    )

    non_null_keys = match_keys.filter(F.col("trait").isNotNull())
    min_tax_ids = non_null_keys.groupBy("trait").agg(F.min(doc).alias("b"))
    edges = lookup(non_null_keys, min_tax_ids, ["trait"]).select(doc.alias("a"), "b")
    components = connected_components(edges).toDF("doc_fornecedor", "group_id")
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members = (
        match_keys.select(doc)
        .distinct()
        .join(lookup(components, sizes, ["group_id"]), "doc_fornecedor", "left")
    )
    return members.withColumn("group_id", F.coalesce("group_id", doc)).fillna(
        1, ["group_size"]
    )


def similar_names(
    expenses: DataFrame, threshold: float = 0.8, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find supplier pairs whose most common names have a trigram similarity of at least ``threshold``.

    Identical trigram sets are deduplicated before comparison, and their suppliers are always paired. For other
    pairs, see ``find_similar_pairs``: similarity scores are exact, and at most one pair in a thousand is missed.
    """
    records = expenses.filter(period.has_year() & F.col("doc_fornecedor").isNotNull())
    names = get_most_common_names(records, ["doc_fornecedor"], min_length=3)
    suppliers = names.select(
        F.col("doc_fornecedor").alias("doc"), trigrams(F.col("nome")).alias("items")
    )
    suppliers = materialize(
        suppliers.withColumn("id", F.unhex(stable_id(["items"]))), "trigrams"
    )
    trigram_sets = suppliers.select("id", "items").dropDuplicates(["id", "items"])

    exact_matches = suppliers.groupBy("id").count().filter(F.col("count") > 1)
    exact_matches = exact_matches.select(
        F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("similarity")
    )
    pairs = find_similar_pairs(trigram_sets, threshold).unionByName(exact_matches)
    for side in ("a", "b"):
        supplier_ids = suppliers.select("id", "doc").toDF(side, f"doc_{side}")
        pairs = tiled_join(materialize(pairs, "similar-names"), supplier_ids, [side])
    return pairs.filter(
        (F.col("a") != F.col("b")) | (F.col("doc_a") < F.col("doc_b"))
    ).select(
        F.least("doc_a", "doc_b").alias("doc_a"),
        F.greatest("doc_a", "doc_b").alias("doc_b"),
        "similarity",
    )

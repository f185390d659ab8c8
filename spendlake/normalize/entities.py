"""Deduplicate flat extracts into entities with one row per natural key, regardless of row order or duplicates."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.keys import all_not_null
from spendlake.layouts import TENDERS
from spendlake.model import (
    BID_KEY,
    COMMITMENT,
    ENTITIES,
    STUDY_PERIOD,
    TENDER,
    Entity,
    Period,
)
from spendlake.operators.ranking import deduplicate_by_max
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize

RECORD_NUMBER = "id_registro"
_DIMENSIONS = [entity for entity in ENTITIES.values() if not entity.is_fact]
_KEY_SLOTS = tuple(
    f"key_{slot}" for slot in range(max(len(entity.key) for entity in _DIMENSIONS))
)
_VALUE_SLOTS = tuple(
    f"value_{slot}"
    for slot in range(max(len(entity.attributes) for entity in _DIMENSIONS))
)


def get_latest_records(
    extract: DataFrame, fact: Entity, key: Sequence[str], period: Period
) -> DataFrame:
    """Return the latest record per key within the period, dropping keys that contain nulls.

    One whole record is kept; versions are never summed. Records are ranked by record number, highest first.
    Without one, as in the CSV files, they are ranked by the fact's precedence, with other columns breaking ties.
    """
    order_by = [RECORD_NUMBER]
    if RECORD_NUMBER not in extract.columns:
        order_by = list(
            dict.fromkeys([*fact.precedence, *fact.attributes, *extract.columns])
        )
    return deduplicate_by_max(
        extract.filter(period.has_year() & all_not_null(key)), key, order_by
    )


def current_commitments(
    expenses: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the latest record for each commitment, with all extract columns."""
    return get_latest_records(expenses, COMMITMENT, COMMITMENT.key, period)


def get_latest_tenders(tenders: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the latest record for each tender, without the bid-level columns."""
    return derive_entity(TENDER, {TENDERS.name: tenders}, period)


def current_bids(tenders: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the latest bid record for each tender and supplier."""
    return get_latest_records(tenders, TENDER, BID_KEY, period)


def merge_members(members: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate dimension members, keeping the latest year and breaking ties by the highest attribute values.

    The merge is associative, so merging stored members with new ones gives the same result as a full rebuild.
    A hash aggregate first reduces the records to their few distinct attribute variants, so only those
    reach the second, sort-based aggregate.
    """
    variants = members.groupBy(*entity.key, *entity.attributes).agg(
        F.max("ultimo_ano").alias("ultimo_ano")
    )
    if not entity.attributes:
        return variants
    latest = F.max(F.struct("ultimo_ano", *entity.attributes)).alias("winner")
    return (
        variants.groupBy(*entity.key)
        .agg(latest)
        .select(*entity.key, "winner.*")
        .select(*entity.columns)
    )


def derive_entity(
    entity: Entity, extracts: Mapping[str, DataFrame], period: Period = STUDY_PERIOD
) -> DataFrame:
    """Derive an entity from its typed source ``extracts``, using only records within the period."""
    required_cols = {*entity.key, *entity.attributes, "ano", RECORD_NUMBER}
    source_dfs = [
        extracts[category] for category in entity.fed_by if category in extracts
    ]
    records = union_by_name(
        df.select(*[name for name in df.columns if name in required_cols])
        for df in source_dfs
    )
    if entity.is_fact:
        return get_latest_records(records, entity, entity.key, period).select(
            *entity.columns
        )
    candidates = records.filter(period.has_year() & all_not_null(entity.key))
    return merge_members(candidates.withColumnRenamed("ano", "ultimo_ano"), entity)


class DerivedEntities(Mapping[str, DataFrame]):
    """Lazy mapping of entity names to DataFrames derived from typed extracts. Each plan is built on access."""

    def __init__(
        self, extracts: Mapping[str, DataFrame], period: Period = STUDY_PERIOD
    ):
        self._extracts = extracts
        self._period = period
        self._fed = {
            name: entity
            for name, entity in ENTITIES.items()
            if extracts.keys() & entity.fed_by
        }
        self._stored: dict[str, DataFrame] = {}

    def with_shared_pass(self) -> DerivedEntities:
        """Materialize all dimensions in a single scan of the extracts. Use for jobs that need most of them."""
        dimensions = [entity for entity in self._fed.values() if not entity.is_fact]
        if dimensions:
            members = materialize(
                _union_dimension_members(dimensions, self._extracts, self._period),
                "members",
            )
            for entity in dimensions:
                dim_df = members.filter(F.col("entity") == entity.name)
                self._stored[entity.name] = dim_df.withColumnsRenamed(
                    _slot_mapping(entity)
                ).select(*entity.columns)
        return self

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        return derive_entity(self._fed[name], self._extracts, self._period)

    def __iter__(self) -> Iterator[str]:
        return iter(self._fed)

    def __len__(self) -> int:
        return len(self._fed)


def _slot_mapping(entity: Entity) -> dict[str, str]:
    """Map the generic key and value columns shared by all dimensions to this dimension's column names."""
    return {
        **dict(zip(_KEY_SLOTS, entity.key)),
        **dict(zip(_VALUE_SLOTS, entity.attributes)),
    }


def _union_dimension_members(
    dimensions: Sequence[Entity], extracts: Mapping[str, DataFrame], period: Period
) -> DataFrame:
    """Union and deduplicate the members of all dimensions as one dimension whose key is prefixed with ``entity``."""

    def build_member_struct(entity: Entity) -> Column:
        mapping = _slot_mapping(entity)
        null_col = F.lit(None).cast("string")
        slots = [
            (F.col(mapping[slot]) if slot in mapping else null_col).alias(slot)
            for slot in (*_KEY_SLOTS, *_VALUE_SLOTS)
        ]
        return F.struct(
            F.when(all_not_null(entity.key), entity.name).alias("entity"), *slots
        )

    candidates = union_by_name(
        records.filter(period.has_year()).select(
            F.col("ano").alias("ultimo_ano"),
            F.inline(
                F.array(
                    *[
                        build_member_struct(entity)
                        for entity in dimensions
                        if category in entity.fed_by
                    ]
                )
            ),
        )
        for category, records in extracts.items()
    )
    combined_entity = Entity(
        "members", tuple(extracts), ("entity", *_KEY_SLOTS), _VALUE_SLOTS
    )
    return merge_members(
        candidates.filter(F.col("entity").isNotNull()), combined_entity
    )

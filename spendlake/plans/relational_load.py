"""Full load of the published CSV files into ten related tables and a rejects table."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.errors import EmptyLoadError, IntegrityError
from spendlake.filesystem import Journal
from spendlake.layouts import LAYOUTS, Layout
from spendlake.metrics.recorder import MetricsRecorder, StageCounts
from spendlake.model import (
    ENTITIES,
    FACTS,
    STUDY_PERIOD,
    Entity,
    Period,
    topological_levels,
)
from spendlake.normalize.conform import (
    REJECT_SCHEMA,
    accepted,
    rejected,
    validate,
    validated_schema,
)
from spendlake.normalize.entities import DerivedEntities
from spendlake.normalize.links import with_surrogate_keys
from spendlake.operators.sets import union_by_name, union_with_label
from spendlake.plans.republication import merge_entity, relink_commitments
from spendlake.plans.warehouse import Warehouse
from spendlake.quality.integrity import require_integrity
from spendlake.runtime import run_in_parallel, materialize, temporary_scratch
from spendlake.sources.csv_files import BAD_HEADER, CsvScan, scan_csv
from spendlake.sources.loose_files import (
    LooseSource,
    list_files,
    read_listed_files,
    parse_files,
    undecodable_files,
)
from spendlake.sources.stored_table import StagedWrite, TableMetadata, StoredTable


@dataclass(frozen=True)
class RelationalLoad:
    """Overwrites the warehouse tables with the period's records from ``inputs``, one CSV path per category.

    ``layouts`` defines the format of those files, and ``loose`` adds directories of small files with their own
    layouts. Each file is parsed once into a typed staging table, from which all entities are derived. Every table
    is committed with its load ID, so rerunning an unfinished load with the same files and period skips the
    completed tables. Any other run starts a new load.

    If a category's rejection rate exceeds ``max_rejected``, no table is modified, including staging. The same
    applies if a category has no records to load but its table has data, unless ``allow_empty`` is set.
    With ``keep_other_years``, records are merged into the existing tables instead (see ``republication``).
    """

    inputs: Mapping[str, str]
    warehouse: Warehouse
    period: Period = STUDY_PERIOD
    recorder: MetricsRecorder | None = None
    layouts: Mapping[str, Layout] = field(default_factory=LAYOUTS.copy)
    max_rejected: float = 1.0
    keep_other_years: bool = False
    loose: Sequence[LooseSource] = ()
    allow_empty: bool = False

    @property
    def rejects(self) -> StoredTable:
        """Every rejected record of the latest load, with its file, reason and raw line."""
        return StoredTable(
            self.warehouse.spark, f"{self.warehouse.path}/rejects", REJECT_SCHEMA
        )

    @property
    def undecodable(self) -> StoredTable:
        """The small files that could not be decoded with their declared encoding."""
        schema = StructType().add("arquivo", "string").add("codificacao", "string")
        return StoredTable(
            self.warehouse.spark, f"{self.warehouse.path}/undecodable", schema
        )

    def staging(self, category: str) -> StoredTable:
        """Return a category's staging table, which holds both accepted and rejected records."""
        schema = validated_schema(self.layouts[category])
        return StoredTable(
            self.warehouse.spark, f"{self.warehouse.path}/staging_{category}", schema
        )

    def extracts(self) -> dict[str, DataFrame]:
        """Return each category's accepted records with all fields, for reports that need columns outside the model."""
        return {
            category: accepted(self.staging(category).read())
            for category in self.layouts
        }

    def run(self) -> None:
        """Stage the files, then derive, validate and write each entity in dependency order."""
        spark = self.warehouse.spark
        listings = {
            source.path: list_files(spark, source.path) for source in self.loose
        }
        attempt = self._begin_attempt(listings)
        self.warehouse.create_tables()

        def is_pending(table: StoredTable) -> bool:
            return table.notes.get("load") != attempt["load"]

        def read_small_files(source: LooseSource) -> DataFrame:
            return materialize(
                read_listed_files(
                    listings[source.path], source.layout.dialect.encoding
                ),
                "loose",
            )

        with temporary_scratch(spark), (
            self.recorder.measure_run() if self.recorder else nullcontext()
        ):
            categories = [
                category
                for category in self.layouts
                if is_pending(self.staging(category))
            ]
            file_dfs = (
                run_in_parallel(spark, read_small_files, self.loose)
                if categories or is_pending(self.undecodable)
                else []
            )
            for staged_write, rows_kept in run_in_parallel(
                spark, partial(self._checked_draft, file_dfs), categories
            ):
                staged_write.replace_table({**attempt, "rows_kept": rows_kept})
            if is_pending(self.rejects):
                self.rejects.replace(
                    union_by_name(
                        rejected(self.staging(name).read()) for name in self.layouts
                    ),
                    attempt,
                )
            if self.loose and is_pending(self.undecodable):
                self.undecodable.replace(
                    undecodable_files(union_by_name(file_dfs)), attempt
                )

            derived = DerivedEntities(self.extracts(), self.period).with_shared_pass()
            pending_entities = [
                entity
                for entity in ENTITIES.values()
                if is_pending(self.warehouse.table(entity))
            ]
            with self.warehouse.loading(merge=self.keep_other_years):
                for level in topological_levels(pending_entities):
                    run_in_parallel(
                        spark,
                        lambda entity: self._load_entity(
                            entity, derived[entity.name], attempt
                        ),
                        level,
                    )
                if self.keep_other_years:
                    relink_commitments(self.warehouse)
        self._attempts.add({**attempt, "unfinished": None})

    @property
    def _attempts(self) -> Journal:
        return Journal(self.warehouse.spark, f"{self.warehouse.path}/_attempts")

    def _begin_attempt(self, listings: Mapping[str, DataFrame]) -> TableMetadata:
        last_attempt = self._attempts.latest()
        fingerprint = self._fingerprint(listings)
        if last_attempt.get("unfinished") == fingerprint:
            attempt = {
                "load": last_attempt["load"],
                "attempt": last_attempt["attempt"] + 1,
            }
        else:
            attempt = {"load": uuid.uuid4().hex, "attempt": 1}
        self._attempts.add({**attempt, "unfinished": fingerprint})
        return attempt

    def _fingerprint(self, listings: Mapping[str, DataFrame]) -> str:
        """Hash the load settings and the input files' paths, sizes and modification times, without reading the files."""
        csv_listings = {
            name: list_files(self.warehouse.spark, self.inputs[name])
            for name in self.layouts
        }
        files_df = union_with_label({**csv_listings, **listings}, "category")
        checksum = files_df.agg(
            F.bit_xor(F.xxhash64("category", "path", "length", "modificationTime"))
        ).first()[0]
        arguments = (
            self.period,
            dict(self.layouts),
            list(self.loose),
            self.keep_other_years,
            checksum,
        )
        return hashlib.sha256(repr(arguments).encode()).hexdigest()

    def _checked_draft(
        self, file_dfs: Sequence[DataFrame], category: str
    ) -> tuple[StagedWrite, int]:
        """Return a category's staged write and loadable row count. Nothing is committed until all categories pass."""
        table = self.staging(category)
        with self._measure(f"staging_{category}") as counts:
            scan = scan_csv(
                self.warehouse.spark, self.inputs[category], self.layouts[category]
            )
            self._refuse_by_headers(category, scan, counts)
            observation = Observation()
            is_loadable = F.col("reason").isNull() & self.period.has_year()
            metrics = F.count_if(is_loadable).alias("kept"), F.count("reason").alias(
                "rejected"
            )
            staged_write = table.draft(
                self._validated(scan, file_dfs, category).observe(observation, *metrics)
            )
            counts.rows_in = staged_write.n_rows
            counts.rows_out, counts.rows_rejected = (
                observation.get["kept"],
                observation.get["rejected"],
            )
            self._require_enough(
                category,
                counts,
                lambda: staged_write.read().agg(F.mode("reason")).first()[0],
            )
        return staged_write, counts.rows_out

    def _validated(
        self, scan: CsvScan, file_dfs: Sequence[DataFrame], category: str
    ) -> DataFrame:
        """Validate and union a category's records from the CSV ``scan`` and the small-file sources in ``file_dfs``."""
        csv_df = validate(scan.records, scan.layout)
        sources = [
            (df, source.layout)
            for df, source in zip(file_dfs, self.loose)
            if source.layout.name == category
        ]
        return union_by_name(
            [
                csv_df,
                *[validate(parse_files(df, layout), layout) for df, layout in sources],
            ]
        )

    def _refuse_by_headers(
        self, category: str, scan: CsvScan, counts: StageCounts
    ) -> None:
        """Fail fast, before parsing and staging, if the headers show that the load would empty a table."""
        has_small_files = any(source.layout.name == category for source in self.loose)
        if (
            not has_small_files
            and self._needs_records(category)
            and (n_records := scan.count_if_all_refused())
        ):
            counts.rows_in, counts.rows_out, counts.rows_rejected = (
                n_records,
                0,
                n_records,
            )
            self._require_enough(category, counts, lambda: BAD_HEADER)

    def _needs_records(self, category: str) -> bool:
        may_be_empty = self.allow_empty or self.keep_other_years
        return not may_be_empty and bool(
            self.warehouse.table(FACTS[category]).folders()
        )

    def _require_enough(
        self, category: str, counts: StageCounts, get_top_reason: Callable[[], str]
    ) -> None:
        def describe_rejections() -> str:
            return f"{counts.rows_rejected} of {counts.rows_in} {category} were rejected, mainly for {get_top_reason()}"

        if counts.rows_rejected > self.max_rejected * counts.rows_in:
            raise IntegrityError(describe_rejections())
        if not counts.rows_out and self._needs_records(category):
            cause = (
                describe_rejections()
                if counts.rows_rejected
                else "there are none in the period"
            )
            raise EmptyLoadError(
                f"no record would replace the loaded {category}: {cause}"
            )

    def _load_entity(
        self, entity: Entity, df: DataFrame, attempt: TableMetadata
    ) -> None:
        with self._measure(entity.name) as counts:
            counts.rows_in = sum(
                self.staging(category).notes["rows_kept"] for category in entity.fed_by
            )
            counts.rows_rejected = 0
            parents = self.warehouse.parents_of(entity)
            if self.keep_other_years:
                df = materialize(df, entity.name)
                require_integrity(entity, df, parents)
                counts.rows_out = merge_entity(self.warehouse, entity, df, attempt)
            else:
                staged_write = self.warehouse.table(entity).draft(
                    with_surrogate_keys(entity, df, parents)
                )
                require_integrity(entity, staged_write.read(), parents)
                counts.rows_out = staged_write.replace_table(attempt)

    def _measure(self, stage: str) -> AbstractContextManager[StageCounts]:
        return (
            self.recorder.measure_stage(stage)
            if self.recorder
            else nullcontext(StageCounts())
        )

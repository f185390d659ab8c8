"""Tables of plain Parquet or JSON Lines files with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are committed, and cannot read the table it
overwrites. Here each write is staged in a new directory and committed by listing it in a small manifest::

    <path>/data/write=v3-5f0c.../ano=2024/part-....parquet
    <path>/_versions/00000003.json

A manifest also stores commit metadata (``notes``), such as the load or micro-batch that produced it, so data and
progress are committed atomically. Files are only deleted on request. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.errors import TargetStateError
from spendlake.filesystem import HadoopDirectory, Journal
from spendlake.operators.joins import filter_by_values, lookup

TableMetadata = dict[str, Any]
Manifest = dict[str, Any]

_WRITE_OPTIONS = {"parquet": {}, "json": {"ignoreNullFields": "false"}}
_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}
COMPRESSED_FILE_ROWS = 250_000


def compression_options(codec: str | None) -> dict[str, str]:
    """Return writer options for an optional codec. Compressed text is not splittable, so rows per file are capped."""
    return (
        {"compression": codec, "maxRecordsPerFile": str(COMPRESSED_FILE_ROWS)}
        if codec
        else {}
    )


@dataclass(frozen=True)
class StoredTable:
    """A typed table at ``path``, optionally partitioned by one low-cardinality column, such as the year."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    file_format: str = "parquet"
    compression: str | None = field(default=None, kw_only=True)
    _own_writes: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table, reading its schema, partitioning and format from the manifest."""
        manifest = cls(spark, path, StructType()).manifest()
        if not manifest["version"]:
            raise TargetStateError(f"there is no table at {path}")
        schema = StructType.fromJson(manifest["schema"])
        return cls(
            spark, path, schema, manifest["partition_by"], manifest["file_format"]
        )

    def create(self) -> StoredTable:
        """Create an empty table if none exists; otherwise only validate its schema."""
        manifest = self._checked_manifest()
        if not manifest["version"]:
            self.publish(manifest, [], None)
        return self

    def manifest(self) -> Manifest:
        """Return the current manifest. Its version is 0 if the table does not exist yet."""
        return {"folders": [], "notes": {}, **self._versions.latest()}

    @property
    def notes(self) -> TableMetadata:
        """The commit metadata of the current version."""
        return self.manifest()["notes"]

    def folders(self) -> list[str]:
        """Return the current version's data directories, for readers that do not use this class."""
        return self._locate(self.manifest()["folders"])

    def obsolete_folders(self) -> list[str]:
        """Return the directories of superseded and failed writes, for a retention job to delete while no write runs."""
        current_writes = {
            folder.partition("/")[0] for folder in self.manifest()["folders"]
        }
        return self._locate(
            [name for name in self._data.names("write=*") if name not in current_writes]
        )

    def remove_own_obsolete(self) -> None:
        """Delete the obsolete directories written by this instance. Call only once those versions have no readers."""
        obsolete = self.obsolete_folders()
        for name in [
            name for name in self._own_writes if self._locate([name])[0] in obsolete
        ]:
            self._data.remove(name)
            self._own_writes.remove(name)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_folders(self.manifest()["folders"])

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the current snapshot, pruned to the partitions present in ``rows``."""
        if not (self.partition_by and self.folders()):
            return self.read()
        return filter_by_values(self.read(), rows, self.partition_by)

    def replace(self, rows: DataFrame, notes: TableMetadata | None = None) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self.draft(rows).replace_table(notes)

    def redefine(self, rows: DataFrame, notes: TableMetadata | None = None) -> int:
        """Overwrite the table's data and schema with those of ``rows``. Reopen the table afterwards."""
        new_table = StoredTable(
            self.spark,
            self.path,
            rows.schema.toNullable(),
            self.partition_by,
            self.file_format,
        )
        return new_table._draft(rows, self._checked_manifest()).replace_table(notes)

    def replace_partitions(
        self, rows: DataFrame, notes: TableMetadata | None = None
    ) -> int:
        """Overwrite the partitions present in ``rows``, leaving the others untouched."""
        return self.draft(rows).replace_partitions(notes)

    def append(self, rows: DataFrame, notes: TableMetadata | None = None) -> int:
        """Append ``rows`` and return the number of rows written."""
        return self.draft(rows).append(notes)

    def upsert(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        notes: TableMetadata | None = None,
    ) -> None:
        """Upsert ``rows`` by key, rewriting only the affected partitions.

        The key must determine the partition. ``rows`` is read several times and should be materialized.
        """
        unchanged = lookup(
            self.read_partitions_of(rows),
            rows.select(*key_columns),
            key_columns,
            "left_anti",
        )
        self.replace_partitions(
            unchanged.unionByName(rows.select(*unchanged.columns)), notes
        )

    def compact(self) -> None:
        """Compact the table into fewer files. Intended for tables that streams or metrics append to."""
        partition_columns = [self.partition_by] if self.partition_by else []
        self.replace(self.read().hint("rebalance", *partition_columns), self.notes)

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage ``rows`` without committing, so they can be validated before becoming visible to readers."""
        return self._draft(rows, self._checked_manifest())

    def _draft(self, rows: DataFrame, base: Manifest) -> StagedWrite:
        observation = Observation()
        write_dir = f"write=v{base['version'] + 1}-{uuid.uuid4().hex}"
        observed_rows = (
            rows.select(*self.schema.names)
            .to(self.schema)
            .observe(observation, F.count("*").alias("n_rows"))
        )
        self._own_writes.add(write_dir)
        self.write_files(observed_rows, *self._locate([write_dir]))
        n_rows = observation.get["n_rows"]
        folders = [write_dir] if n_rows else []
        if self.partition_by:
            folders = [
                f"{write_dir}/{partition}"
                for partition in self._data.names(f"{write_dir}/{self.partition_by}=*")
            ]
        return StagedWrite(self, base, folders, n_rows)

    def write_files(self, rows: DataFrame, folder: str) -> None:
        """Write staged data files to a directory that does not exist yet."""
        writer = rows.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        writer.options(**compression_options(self.compression)).save(
            folder, partitionBy=self.partition_by
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given directories of a manifest or staged write using the declared schema."""
        if not folders:
            nulls = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            ]
            return self.spark.range(0).selectExpr(*nulls).filter("false")
        reader = self.spark.read.format(self.file_format).options(
            **_READ_OPTIONS[self.file_format]
        )
        if self.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.load(self._locate(folders), schema=self.schema).select(
            *self.schema.names
        )

    def publish(
        self, base: Manifest, folders: list[str], notes: TableMetadata | None
    ) -> None:
        """Create the version after ``base``. Fails if another writer has done so in the meantime."""
        manifest = {
            "file_format": self.file_format,
            "partition_by": self.partition_by,
            "folders": folders,
            "notes": notes or {},
            "schema": self.schema.jsonValue(),
        }
        self._versions.add(manifest, after=base["version"])

    @cached_property
    def _versions(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_versions")

    @cached_property
    def _data(self) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/data")

    def _locate(self, folders: list[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _checked_manifest(self) -> Manifest:
        manifest = self.manifest()
        if manifest["version"]:
            stored_schema = StructType.fromJson(manifest["schema"]).simpleString()
            if stored_schema != self.schema.simpleString():
                raise TargetStateError(
                    f"{self.path} holds a table with other columns: {stored_schema}"
                )
        return manifest


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed. Each commit method returns the staged row count."""

    table: StoredTable
    base: Manifest
    folders: list[str]
    n_rows: int

    def read(self) -> DataFrame:
        return self.table.read_folders(self.folders)

    def replace_table(self, notes: TableMetadata | None = None) -> int:
        return self._publish([], notes)

    def replace_partitions(
        self, notes: TableMetadata | None = None, also: Iterable[int] = ()
    ) -> int:
        """Overwrite the staged partitions and those listed in ``also``, even if that leaves them empty."""
        replaced = {
            *map(_parse_partition_value, self.folders),
            *(f"{self.table.partition_by}={value}" for value in also),
        }
        return self._publish(
            [
                folder
                for folder in self.base["folders"]
                if _parse_partition_value(folder) not in replaced
            ],
            notes,
        )

    def append(self, notes: TableMetadata | None = None) -> int:
        return self._publish(self.base["folders"], notes)

    def _publish(self, retained_folders: list[str], notes: TableMetadata | None) -> int:
        self.table.publish(self.base, retained_folders + self.folders, notes)
        return self.n_rows


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2]

"""Store a large child table and its parent with matching bucketing and sort order for shuffle-free joins.

Bucketing by the parent key alone causes skew: all children of a hot key land in one bucket, as do all children
with a null key. The tables are therefore also bucketed by a salt column, ``_part``. Children of a hot key are
spread over several salt values, with the parent row replicated for each, and children with a null in any key
column are spread over all buckets.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.errors import TargetStateError
from spendlake.filesystem import HadoopDirectory, Journal
from spendlake.functions.keys import all_not_null
from spendlake.functions.quoting import schema_to_ddl, sql_name, quote_sql_string
from spendlake.operators.joins import lookup
from spendlake.runtime import (
    run_in_parallel,
    materialize_with_metric,
    temporary_scratch,
)

PART = "_part"
MIN_BUCKETS = 8
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
PARTS_PER_BUCKET = 4


@dataclass(frozen=True)
class ColocatedPair:
    """A pair of bucketed tables under ``path``, readable from any session given only the path."""

    spark: SparkSession
    path: str

    def store(
        self,
        children: DataFrame,
        parents: DataFrame,
        join_key: Sequence[str],
        child_key: Sequence[str],
        bucket_rows: int = 2_000_000,
    ) -> ColocatedPair:
        """Write both tables with one file per bucket, replacing any previous pair once both writes complete.

        ``parents`` must be unique on ``join_key`` and ``children`` on ``child_key``. Each salted key fills at most
        about a quarter of a bucket, so there are at most four hot keys per bucket, few enough to broadcast.
        """
        with temporary_scratch(self.spark):
            counts, n_children = materialize_with_metric(
                children.groupBy(*join_key).count(), "sizes", F.sum("count")
            )
            n_buckets = min(
                max(math.ceil((n_children or 0) / bucket_rows), MIN_BUCKETS),
                MAX_BUCKETS,
            )
            rows_per_salt = (n_children or 0) // (n_buckets * PARTS_PER_BUCKET) + 1
            hot_keys = counts.filter(
                all_not_null(join_key) & (F.col("count") > rows_per_salt)
            )
            hot_keys = F.broadcast(
                hot_keys.select(
                    *join_key,
                    F.ceil(F.col("count") / rows_per_salt).cast("int").alias(PART),
                )
            )
            n_salts = F.coalesce(PART, F.lit(1))
            row_hash = F.hash(F.xxhash64(*child_key))
            salt_specs = {
                "children": (
                    children,
                    F.when(all_not_null(join_key), F.pmod(row_hash, n_salts)).otherwise(
                        row_hash
                    ),
                ),
                "parents": (
                    parents.filter(all_not_null(join_key)),
                    F.explode(F.sequence(F.lit(0), n_salts - 1)),
                ),
            }
            salted = {
                side: lookup(df, hot_keys, join_key).withColumn(PART, salt)
                for side, (df, salt) in salt_specs.items()
            }
            version = f"colocated_{uuid.uuid4().hex}"
            bucket_cols = [*join_key, PART]

            def write_table(side: str) -> None:
                writer = (
                    salted[side]
                    .repartition(n_buckets, *bucket_cols)
                    .write.bucketBy(n_buckets, *bucket_cols)
                    .sortBy(*bucket_cols)
                )
                writer.saveAsTable(
                    f"default.{version}_{side}",
                    "parquet",
                    path=self._location(version, side),
                )

            run_in_parallel(self.spark, write_table, salted)
        schemas = {side: schema_to_ddl(df.schema) for side, df in salted.items()}
        self._versions.add(
            {
                "name": version,
                "by": bucket_cols,
                "n_buckets": n_buckets,
                "columns": schemas,
            }
        )
        return self

    def joined(self, columns: Sequence[str]) -> DataFrame:
        """Left join the given parent ``columns`` onto the child table without a shuffle."""
        metadata = self._versions.latest()
        if not metadata["version"]:
            raise TargetStateError(f"there are no co-located tables at {self.path}")
        children, parents = (
            self._side(metadata, side) for side in ("children", "parents")
        )
        enriched = children.join(
            parents.select(*metadata["by"], *columns).hint("merge"),
            metadata["by"],
            "left",
        )
        return enriched.select(*children.drop(PART).columns, *columns)

    def _side(self, metadata: dict, side: str) -> DataFrame:
        """Load one table, registering it if needed because Spark reads bucket specs only from the catalog."""
        table_name = f"default.{metadata['name']}_{side}"
        bucket_cols = ", ".join(map(sql_name, metadata["by"]))
        location = quote_sql_string(self._location(metadata["name"], side))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({metadata['columns'][side]}) USING parquet "
            f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {metadata['n_buckets']} BUCKETS LOCATION {location}"
        )
        return self.spark.table(table_name)

    def _location(self, version: str, side: str) -> str:
        return HadoopDirectory(self.spark, f"{self.path}/{version}/{side}").absolute

    @property
    def _versions(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_versions")

"""Schemaless reads and schema drift detection across versions of a document collection.

Each document is parsed as a single VARIANT value, so values are not coerced to a common type and unexpected
fields are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlake.operators.sets import union_by_name, union_with_label
from spendlake.runtime import materialize, materialize_with_metric

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Maps the first character of a masked JSON value to its type. Null is treated as having no type.
_JSON_TYPES_BY_PREFIX = {
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "0": "number",
    "{": "object",
    '"': "string",
}


def read_document_versions(
    spark: SparkSession, paths_by_version: Mapping[str, str | list[str]]
) -> DataFrame:
    """Read JSON Lines files or directories into a ``document`` column, with the version name in ``edition``.

    Blank lines are skipped. A malformed line or a document with duplicate keys fails the read.
    """

    def read_documents(paths: str | list[str]) -> DataFrame:
        lines_df = spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).filter(F.col("value").rlike(r"\S"))
        return lines_df.select(F.parse_json("value").alias("document"))

    return union_with_label(
        {version: read_documents(paths) for version, paths in paths_by_version.items()},
        "edition",
    )


def profile_json_paths(documents_df: DataFrame) -> DataFrame:
    """Return the document count (``n_documents``) and non-null ``types`` for each ``edition`` and ``path``.

    The count includes documents where the value is null. Paths use ``a.b`` for nested fields and ``a[]`` for array
    elements. Field names that are empty or contain a dot, bracket or backtick are quoted with backticks. Top-level
    field values are first masked and counted, mostly by map-side aggregation, so only distinct structures are
    exploded, one nesting level at a time.
    """
    level_df = materialize(
        _count_field_structures(documents_df).withColumn(
            "shape", F.monotonically_increasing_id()
        ),
        "shapes",
    )
    level_dfs = [level_df.filter(F.col("path").isNotNull())]
    n_containers = 1
    is_container = F.col("json").rlike(r"\A[\[{]")
    while n_containers:
        members_df = _explode_json_members(level_df.filter(is_container))
        level_df, n_containers = materialize_with_metric(
            members_df, "paths", F.count_if(is_container)
        )
        level_dfs.append(level_df)

    json_type = F.try_element_at(
        F.create_map(*map(F.lit, sum(_JSON_TYPES_BY_PREFIX.items(), ()))),
        F.substring("json", 1, 1),
    )
    path_types_df = (
        union_by_name(level_dfs)
        .groupBy("edition", "path", "shape", "count")
        .agg(F.collect_set(json_type).alias("types"))
    )
    # Count each structure once per path, even if an array has elements of several types.
    exploded_df = path_types_df.select(
        "edition", "path", "count", F.posexplode_outer("types").alias("place", "type")
    )
    n_documents = F.sum(
        F.when(F.coalesce("place", F.lit(0)) == 0, F.col("count"))
    ).alias("n_documents")
    return exploded_df.groupBy("edition", "path").agg(
        n_documents, F.sort_array(F.collect_set("type")).alias("types")
    )


def detect_schema_drift(
    profile_df: DataFrame, old_version: str, new_version: str
) -> DataFrame:
    """Compare two versions in the output of ``profile_json_paths``.

    Each path's ``change`` is ``added``, ``removed``, ``retyped`` or ``same``. A path that is always null in one
    version has no type there, so it is not reported as ``retyped``.
    """

    def get_version_value(version: str, column: str, default: Column) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("edition") == version, F.col(column))), default
        )

    versions = {"old": old_version, "new": new_version}
    paths = profile_df.filter(F.col("edition").isin(old_version, new_version)).groupBy(
        "path"
    )
    paths = paths.agg(
        *[
            get_version_value(version, "n_documents", F.lit(0)).alias(f"n_{side}")
            for side, version in versions.items()
        ],
        *[
            get_version_value(version, "types", F.array()).alias(f"{side}_types")
            for side, version in versions.items()
        ],
    )
    type_changed = (F.least(F.size("old_types"), F.size("new_types")) > 0) & (
        F.col("old_types") != F.col("new_types")
    )
    change = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .when(type_changed, "retyped")
    )
    return paths.withColumn("change", change.otherwise("same"))


def parse_documents(
    documents_df: DataFrame,
    schema: StructType,
    fallback_paths: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Parse documents from all versions into typed rows, keeping the ``edition`` column.

    Each column is read from the field of the same name or, if that is null, from its ``fallback_paths``, such as
    ``fornecedor.nome`` or ``obras[0]``. A value that cannot be cast to the column's type fails the job.
    """

    def extract_column(name: str) -> Column:
        paths = [name, *(fallback_paths or {}).get(name, ())]
        target_type = schema[name].dataType.simpleString()
        return F.coalesce(
            *[F.variant_get("document", f"$.{path}", target_type) for path in paths]
        ).alias(name)

    return documents_df.select("edition", *map(extract_column, schema.names))


def _count_field_structures(documents_df: DataFrame) -> DataFrame:
    """Count occurrences of each structure (masked JSON value) per top-level field.

    A top-level array is treated as one field with a null path. Fields are counted separately because n optional
    fields can produce up to 2^n distinct document structures.
    """
    key = F.col("key")
    members_df = documents_df.select("edition", "document")
    members_df = members_df.lateralJoin(
        documents_df.sparkSession.tvf.variant_explode(F.col("document").outer())
    )
    fields_df = members_df.filter(key.isNotNull() | (F.col("pos") == 0))
    value = F.when(key.isNull(), F.col("document")).otherwise(F.col("value"))
    # Skip to_json for strings: serializing them only to mask them would dominate the cost.
    masked_json = F.when(F.schema_of_variant(value) == "STRING", '""').otherwise(
        _mask_json_values(F.to_json(value))
    )
    counts_df = fields_df.groupBy("edition", "key", masked_json.alias("json")).count()
    return counts_df.select(
        "edition", _quote_path_segment(key).alias("path"), "json", "count"
    )


def _quote_path_segment(key: Column) -> Column:
    quoted = F.concat(F.lit("`"), F.replace(key, F.lit("`"), F.lit("``")), F.lit("`"))
    return F.when(key.rlike(r"[.\[\]`]|\A\z"), quoted).otherwise(key)


def _mask_json_values(json: Column) -> Column:
    """Replace string values with ``""`` and numbers with 0 in compact JSON.

    Each regex match is anchored to the end of the previous one.
    """
    strings_masked = F.regexp_replace(
        json, rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}:)*+){_JSON_STRING_PATTERN}', '$1""'
    )
    return F.regexp_replace(
        strings_masked,
        rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+)[\d-][\d.eE+-]*+',
        r"$1\0",
    )


def _explode_json_members(containers_df: DataFrame) -> DataFrame:
    """Explode each object or array in ``json`` into one row per field or element, with its ``path``."""
    key = F.col("key")
    field_path = F.concat_ws(".", "path", _quote_path_segment(key))
    path = F.when(key.isNull(), F.concat_ws("", "path", F.lit("[]"))).otherwise(
        field_path
    )
    members_df = containers_df.lateralJoin(
        containers_df.sparkSession.tvf.variant_explode(
            F.parse_json(F.col("json").outer())
        )
    )
    return members_df.select(
        "edition",
        "shape",
        "count",
        path.alias("path"),
        F.to_json("value").alias("json"),
    )

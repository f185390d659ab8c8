"""Small CSV files sent directly by units, stored one file per row as ``(arquivo, codificacao, conteudo)``.

Unlike the published files, they come in mixed encodings and may have missing or extra columns or
multiline quoted fields. Reading them requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.filesystem import HadoopDirectory
from spendlake.functions.delimited import is_blank_line, split_fields, split_records
from spendlake.layouts import ENCODINGS, Dialect, Layout
from spendlake.sources.csv_files import FIELD_COUNT
from spendlake.sources.headers import (
    resolve_field_names,
    field_positions,
    matches_layout,
    header_mismatch_columns,
    named_fields,
)
from spendlake.sources.line_archive import source_file_name

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Above 32 sibling directories, Spark lists files in parallel with one task per directory.
MIN_SHARDS = 48
TASKS_PER_CORE = 2


@dataclass(frozen=True)
class LooseSource:
    """A directory of small files. The layout defines their category, encoding, dialect and headers."""

    path: str
    layout: Layout

    def read(self, spark: SparkSession) -> DataFrame:
        return read_small_files(spark, self.path, self.layout.dialect.encoding)


def unpack_files(
    files: DataFrame, output_dir: str, layout: Layout
) -> list[LooseSource]:
    """Write each file's raw bytes plus a trailing LF to a new directory and return one source per declared encoding.

    Files are sharded across subdirectories, each of which is written, committed and later listed as a unit.
    """
    encoding = F.coalesce("codificacao", F.lit("UTF-8"))
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    n_shards = max(MIN_SHARDS, TASKS_PER_CORE * n_cores)
    sharded = files.select(
        F.when(encoding.isin(*ENCODINGS), encoding)
        .otherwise("unknown")
        .alias("encoding"),
        F.concat(F.url_encode("arquivo"), F.lit(".pieces")).alias("file"),
        F.col("conteudo").cast("string"),
    ).repartition(n_shards, "file")
    writer = sharded.withColumn("shelf", F.spark_partition_id()).write.option(
        "maxRecordsPerFile", 1
    )
    writer.partitionBy("encoding", "shelf", "file").text(output_dir)
    names = HadoopDirectory(files.sparkSession, output_dir).names("encoding=*")
    return [
        LooseSource(
            f"{output_dir}/{name}", layout.with_dialect(encoding=name.partition("=")[2])
        )
        for name in names
    ]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List all files under a path recursively. The listing runs once, even if the DataFrame is reused.

    Spark would start a task for every few dozen files regardless of their size, so partitions are coalesced.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    listing = files.select(
        "*", source_file_name(F.col("_metadata.file_path")).alias("arquivo")
    )
    return listing.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def read_listed_files(listing: DataFrame, encoding: str | None) -> DataFrame:
    """Read a ``list_files`` result as ``(arquivo, codificacao, conteudo)`` rows with one declared encoding."""
    encoding_col = F.lit(encoding).cast("string")
    return listing.select(
        "arquivo", encoding_col.alias("codificacao"), F.col("content").alias("conteudo")
    )


def read_small_files(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read a directory of small files as ``(arquivo, codificacao, conteudo)`` rows with one declared encoding."""
    return read_listed_files(list_files(spark, path), encoding)


def decode_files(files: DataFrame) -> DataFrame:
    """Decode the bytes into ``text`` and strip any BOM. ``text`` is null if the declared encoding cannot decode them."""
    encoding = F.coalesce("codificacao", F.lit("UTF-8"))
    decoded = F.when(
        encoding == "UTF-8", F.try_validate_utf8(F.col("conteudo").cast("string"))
    ).when(encoding == "ISO-8859-1", F.decode("conteudo", "ISO-8859-1"))
    text = F.col("text")
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return files.select("arquivo", "codificacao", decoded.alias("text")).withColumn(
        "text", without_bom
    )


def undecodable_files(files: DataFrame) -> DataFrame:
    """Return the files whose declared encoding is unknown or whose bytes are invalid in that encoding."""
    return decode_files(files).filter(F.col("text").isNull()).drop("text")


def check_headers(files: DataFrame, layout: Layout) -> DataFrame:
    """Classify each file's header as ``undecodable``, ``empty``, ``different``, ``reordered`` or ``ok``.

    Column names are read verbatim from the first line: case, whitespace and quotes are all significant.
    """
    text, names = F.col("text"), F.col("names")
    first_line = F.regexp_extract(text, r"\A(?:[^\r\n]++|\r(?!\n))*+", 0)
    status = (
        F.when(text.isNull(), "undecodable")
        .when(text == "", "empty")
        .when(~matches_layout(names, layout), "different")
        .when(names != F.lit(layout.names), "reordered")
        .otherwise("ok")
    )
    return (
        decode_files(files)
        .withColumn(
            "names",
            F.when(text != "", F.split(first_line, rf"\Q{layout.dialect.separator}\E")),
        )
        .withColumn("names", resolve_field_names(names, layout))
        .select(
            "arquivo", status.alias("status"), *header_mismatch_columns(names, layout)
        )
    )


def parse_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse the decodable files into one row per record, with the same columns as ``CsvScan.records``.

    The header is the first non-blank line. Columns are matched by name: missing columns are null and unknown
    ones are ignored. The only ``problem`` reported is a field count that differs from the header's.
    """
    dialect = layout.dialect
    return (
        _with_records(files, dialect)
        .withColumn("names", resolve_field_names(F.col("headings"), layout))
        .withColumns(
            {
                "width": F.size("names"),
                "positions": field_positions(F.col("names"), layout),
            }
        )
        .select(
            "arquivo",
            "width",
            "positions",
            F.posexplode_outer("records").alias("number", "raw"),
        )
        .filter(F.col("number") > 0)
        .withColumn("fields", split_fields(F.col("raw"), dialect))
        .select(
            F.col("arquivo").alias("source_file"),
            "raw",
            F.when(F.size("fields") != F.col("width"), FIELD_COUNT).alias("problem"),
            *named_fields(layout),
        )
    )


def parse_positional_records(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse files with an unknown layout, keeping all columns of the records whose field count matches the header.

    Each row has the ``source`` file, the ``record`` number within it, and the ``headings`` and ``fields`` arrays.
    """
    return (
        _with_records(files, dialect)
        .select(
            F.col("arquivo").alias("source"),
            "headings",
            F.posexplode_outer("records").alias("record", "raw"),
        )
        .filter(F.col("record") > 0)
        .select(
            "source",
            "record",
            "headings",
            split_fields(F.col("raw"), dialect).alias("fields"),
        )
        .filter(F.size("fields") == F.size("headings"))
    )


def _with_records(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Add each file's non-blank ``records`` and the ``headings`` parsed from its first record."""
    records = F.filter(
        split_records(F.col("text"), dialect), lambda line: ~is_blank_line(line)
    )
    with_records = decode_files(files).withColumn("records", records)
    return with_records.withColumn(
        "headings", split_fields(F.get("records", 0), dialect)
    )

"""Read large CSV files in splits and map their columns to a layout by header name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spendlake.functions.delimited import is_blank_line, split_fields
from spendlake.layouts import Layout
from spendlake.operators.joins import lookup
from spendlake.runtime import materialize, materialize_with_metric
from spendlake.sources.headers import (
    resolve_field_names,
    field_positions,
    matches_layout,
    header_mismatch_columns,
    named_fields,
    select_valid_rows,
)
from spendlake.sources.line_archive import source_file_name
from spendlake.sources.multiline import assemble_records

BAD_HEADER = "bad_header"
BAD_ENCODING = "bad_encoding"
FIELD_COUNT = "field_count"
OPEN_QUOTE = "open_quote"

MAX_BROADCAST_HEADER_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class CsvScan:
    """The result of scanning a set of CSV files.

    ``headers`` has one row per physical file. ``records`` has one row per record, valid or malformed:
    ``source_file``, the ``raw`` line, an error code in ``problem`` (null if valid), and the
    layout's fields as strings. Records of a ``multiline`` dialect also have their starting ``line_number``.
    """

    layout: Layout
    headers: DataFrame
    records: DataFrame

    def rows(self, *metadata_cols: str) -> DataFrame:
        """Return the valid records: ``source_file``, any ``metadata_cols``, then the fields as strings."""
        return select_valid_rows(self.records, self.layout, *metadata_cols)

    def count_records(self) -> int:
        """Return the record count computed during the header scan."""
        return self.headers.agg(F.sum("n_records")).first()[0] or 0

    def count_if_all_refused(self) -> int:
        """Return the record count if every record was rejected for a header mismatch, otherwise 0."""
        rejected_per_file = F.when(~F.col("fits"), F.col("n_records"))
        n_records, n_rejected = self.headers.agg(
            F.sum("n_records"), F.sum(rejected_per_file)
        ).first()
        return n_rejected if n_rejected and n_rejected == n_records else 0

    def refused_files(self) -> DataFrame:
        """Return the files whose header does not match the layout, with their missing and unknown columns."""
        rejected = self.headers.filter(~F.col("fits"))
        return rejected.select(
            "source_file",
            "header",
            *header_mismatch_columns(F.col("names"), self.layout),
        ).distinct()


def scan_csv(spark: SparkSession, path: str, layout: Layout) -> CsvScan:
    """Scan a file, a glob pattern or a directory (recursively)."""
    return scan_lines(read_lines(spark.read, path, layout), layout)


def scan_records(records: DataFrame, layout: Layout) -> CsvScan:
    """Scan the output of ``assemble_records``. The record on a file's first line is its header."""
    is_header = F.col("line_number") == 1
    is_non_blank = ~is_blank_line(F.col("raw"))
    records = records.withColumn("raw", _strip_carriage_return(F.col("raw")))
    is_record = ~is_header & (is_non_blank | ~F.col("is_closed"))
    header = F.first(F.when(is_header, F.col("raw")), ignorenulls=True).alias("header")
    # Count with a hash aggregate first, to avoid sorting every line just to extract the headers.
    grouped = records.groupBy(
        "uri", F.when(is_header, F.struct("line_number", "raw")).alias("first")
    )
    grouped = grouped.agg(F.count_if(is_record).alias("n")).select(
        "uri", "first.*", "n"
    )
    headers = _match_headers_to_layout(
        grouped.groupBy("uri").agg(header, F.sum("n").alias("n_records")), layout
    )
    headers, n_bytes = materialize_with_metric(headers, "headers", _header_bytes())
    body = lookup(
        records.filter(is_record), _broadcast_if_small(headers, n_bytes), ["uri"]
    ).withColumnRenamed("raw", "line")
    return CsvScan(
        layout, headers, _parse_lines(body, layout, F.col("is_closed"), "line_number")
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, layout: Layout
) -> DataFrame:
    """Read each ``line`` without its LF or CRLF, along with its file ``uri`` and split ``offset``.

    The underlying line reader strips a leading byte-order mark. A ``multiline`` dialect keeps each CR,
    since it may be part of a quoted value.
    """
    raw_lines = reader.schema("value string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    line = F.col("value")
    if layout.dialect.encoding != "UTF-8":
        line = F.decode(line.cast("binary"), layout.dialect.encoding)
    return raw_lines.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("offset"),
        (line if layout.dialect.multiline else _strip_carriage_return(line)).alias(
            "line"
        ),
    )


def scan_lines(lines: DataFrame, layout: Layout) -> CsvScan:
    """Scan the output of ``read_lines``, which must not have been shuffled.

    Text files have no row numbers, so the header is removed by filtering out every line equal to it.
    Later duplicates of the header are ordinary records, so they are counted in the header scan and added back.
    """
    if layout.dialect.multiline:
        return scan_records(assemble_records(lines, layout.dialect), layout)
    metrics = F.array(_header_bytes(), F.count_if(F.col("n_copies").isNull()))
    headers, (n_bytes, n_uncounted_files) = materialize_with_metric(
        _extract_headers(lines, layout), "headers", metrics
    )

    def join_headers(file_headers: DataFrame) -> DataFrame:
        return lookup(
            lines.filter(~is_blank_line(F.col("line"))),
            _broadcast_if_small(file_headers, n_bytes),
            ["uri"],
        )

    is_header = F.col("line") == F.col("header")
    if n_uncounted_files:
        counts = (
            join_headers(headers)
            .filter(is_header)
            .groupBy("uri")
            .agg((F.count("*") - 1).alias("n_copies"))
        )
        headers = materialize(
            lookup(headers.drop("n_copies"), counts, ["uri"]), "headers"
        )
    duplicate_headers = headers.withColumn(
        "line", F.explode(F.array_repeat("header", F.col("n_copies").cast("int")))
    )
    body = (
        join_headers(headers)
        .filter(~is_header)
        .drop("offset")
        .unionByName(duplicate_headers)
    )
    return CsvScan(layout, headers, _parse_lines(body, layout, F.lit(True)))


def _strip_carriage_return(line: Column) -> Column:
    without_last_byte = (
        line.cast("binary").substr(F.lit(1), F.octet_length(line) - 1).cast("string")
    )
    return F.when(line.endswith("\r"), without_last_byte).otherwise(line)


def _header_bytes() -> Column:
    return F.coalesce(
        F.sum(
            F.octet_length(
                F.to_json(F.struct("uri", "source_file", "header", "positions"))
            )
        ),
        F.lit(0),
    )


def _broadcast_if_small(headers: DataFrame, n_bytes: int) -> DataFrame:
    """Broadcast the headers up to a threshold well above Spark's default, to avoid shuffling every line."""
    return (
        F.broadcast(headers)
        if n_bytes <= MAX_BROADCAST_HEADER_BYTES
        else headers.hint("merge")
    )


def _parse_lines(
    body: DataFrame, layout: Layout, is_closed: Column, *metadata_cols: str
) -> DataFrame:
    """Split each ``line`` into fields, map them to columns using the file's header, and flag malformed records."""
    error_code = (
        F.when(~F.col("fits"), BAD_HEADER)
        .when(~is_closed, OPEN_QUOTE)
        .when(~F.is_valid_utf8("line"), BAD_ENCODING)
        .when(F.size("fields") != len(layout.fields), FIELD_COUNT)
    )
    return body.withColumn(
        "fields", split_fields(F.col("line"), layout.dialect)
    ).select(
        "source_file",
        *metadata_cols,
        F.col("line").alias("raw"),
        error_code.alias("problem"),
        *named_fields(layout),
    )


def _extract_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Extract each file's header: the first row read from the file's first split.

    The same pass counts identical lines that contain the layout's longest field name or that field's heading.
    This gives ``n_copies``, the number of duplicates of the header. It is null for a non-blank header with neither.
    """
    line = F.col("line")
    in_first_split = F.col("offset") == 0
    marker_field = max(layout.fields, key=lambda field: len(field.name))
    is_header_candidate = line.contains(marker_field.name) | line.contains(
        marker_field.heading or marker_field.name
    )
    grouped = (
        lines.select(
            "uri",
            F.when(is_header_candidate, line).alias("lookalike"),
            F.when(in_first_split, line).alias("early"),
            F.when(in_first_split, F.monotonically_increasing_id()).alias("arrival"),
            (~is_blank_line(line)).alias("filled"),
        )
        .groupBy("uri", "lookalike")
        .agg(
            F.min_by("early", "arrival").alias("line"),
            F.min("arrival").alias("arrival"),
            F.count_if("filled").alias("n"),
        )
    )
    header = F.min_by("line", "arrival")
    n_records = F.sum("n") - (~is_blank_line(header)).cast("int")
    n_copies = F.when(F.col("lookalike").isNotNull(), F.col("n") - 1).when(
        is_blank_line(line), 0
    )
    headers = grouped.groupBy("uri").agg(
        header.alias("header"),
        n_records.alias("n_records"),
        F.min_by(n_copies, "arrival").alias("n_copies"),
    )
    return _match_headers_to_layout(headers, layout)


def _match_headers_to_layout(headers: DataFrame, layout: Layout) -> DataFrame:
    """Parse each file's ``header``, validate it against the layout and add the position of each field."""
    return headers.withColumn(
        "names",
        resolve_field_names(split_fields(F.col("header"), layout.dialect), layout),
    ).select(
        "*",
        source_file_name(F.col("uri")).alias("source_file"),
        matches_layout(F.col("names"), layout).alias("fits"),
        field_positions(F.col("names"), layout).alias("positions"),
    )

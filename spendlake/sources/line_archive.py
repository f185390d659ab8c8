"""Restore CSV files from an archive table with one row ``(arquivo, num_linha, linha)`` per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES_PER_CHUNK = 250_000


def unpack_lines(
    lines: DataFrame, output_dir: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Append the archived files to ``output_dir`` as UTF-8 with CRLF line endings.

    Each file becomes a ``file=<name>.pieces`` directory of chunks that each start with the header, like
    Spark's own CSV output. This spreads the writing of a large file across tasks.
    """
    chunked = lines.withColumn("piece", F.expr(f"num_linha div {lines_per_chunk}"))
    header = F.min("start").over(Window.partitionBy("arquivo"))
    repeated_headers = (
        chunked.groupBy("arquivo", "piece")
        .agg(F.min_by(F.struct("num_linha", "linha"), "num_linha").alias("start"))
        .withColumn("header", header)
        .filter(F.col("start") != F.col("header"))
        .select("arquivo", "piece", "header.*")
    )
    (
        chunked.unionByName(repeated_headers)
        .withColumn("file", F.concat(F.url_encode("arquivo"), F.lit(".pieces")))
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", "num_linha")
        .select("file", "piece", "linha")
        .write.mode("append")
        .partitionBy("file", "piece")
        .text(output_dir, lineSep="\r\n")
    )


def source_file_name(uri: Column) -> Column:
    """Return the basename of ``uri``, or the original file name if it points to a chunk of an archived file."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    pattern = r"/file=([^/]*)\.pieces/(?:piece=[^/]+/)?[^/]+\z"
    # The name was escaped twice: by ``unpack_lines``, and by Spark as a partition value.
    original_name = F.url_decode(F.url_decode(F.regexp_extract(path, pattern, 1)))
    return F.when(path.rlike(pattern), original_name).otherwise(
        F.substring_index(path, "/", -1)
    )

"""Splittable reader for large CSV files with multiline quoted fields.

A task cannot tell whether its split begins inside quotes, which is why Spark's built-in reader uses one task per
file. However, only a line with an odd number of quotes toggles the quote state, so the state follows from the number
of such lines before it. Each task counts them as it reads, and a prefix sum over one row per split propagates the
count across splits. Single-line records stay in their partition; only the lines of multiline records are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.errors import IntegrityError
from spendlake.layouts import Dialect
from spendlake.operators.joins import lookup
from spendlake.operators.sets import union_by_name
from spendlake.runtime import materialize, materialize_with_metric

MAX_RECORD_BYTES = 16 << 20
MAX_BROADCAST_SPLIT_BYTES = 256 << 20
# Per-line memory overhead while a record is being assembled.
LINE_BYTES = 32
_SPLIT_KEY = ["uri", "offset"]
_RECORD_KEY = ["uri", "record"]


def assemble_records(
    lines: DataFrame, dialect: Dialect, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Assemble lines into records with ``raw`` text (no trailing LF), file ``uri`` and starting ``line_number``.

    ``lines`` must contain every ``line`` in read order, with its file ``uri`` and split ``offset``.
    If a quote is never closed, or not closed within ``max_bytes``, no record is assembled. The lines it spans are
    returned individually with ``is_closed`` false, so they can be quarantined without truncation or data loss.
    """
    # Split boundaries depend on the available cores, so read the files once and materialize the numbered lines.
    lines = _add_file_positions(
        materialize(_add_partition_counts(lines, dialect), "lines")
    )
    is_single_line = ~F.col("toggles") & (F.col("n_before") % 2 == 0)
    fragments = lines.filter(~is_single_line).withColumn(
        "record", F.shiftright("n_before", 1)
    )
    is_valid = (F.count_if("toggles") == 2) & (
        F.sum(F.col("n_bytes") + LINE_BYTES) <= max_bytes
    )
    invalid_keys = (
        fragments.groupBy(*_RECORD_KEY)
        .agg(is_valid.alias("is_sound"))
        .filter("NOT is_sound")
        .select(*_RECORD_KEY)
    )
    invalid_keys, n_invalid = materialize_with_metric(
        invalid_keys, "open-quotes", F.count("*")
    )

    def to_records(df: DataFrame, is_closed: bool) -> DataFrame:
        return df.select(
            "uri",
            "line_number",
            F.col("line").alias("raw"),
            F.lit(is_closed).alias("is_closed"),
        )

    records = [to_records(lines.filter(is_single_line), True)]
    if n_invalid:
        records.append(
            to_records(lookup(fragments, invalid_keys, _RECORD_KEY, "left_semi"), False)
        )
        fragments = lookup(fragments, invalid_keys, _RECORD_KEY, "left_anti")
    raw = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_number", "line")))["line"], "\n"
    )
    assembled = fragments.groupBy(*_RECORD_KEY).agg(
        F.min("line_number").alias("line_number"), raw.alias("line")
    )
    return union_by_name([*records, to_records(assembled, True)])


def _add_partition_counts(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Flag lines that toggle the quote state, and count the preceding lines and toggles in each partition."""
    # Each ID expression is an independent counter that only increments on rows that evaluate its branch.
    row_index, n_toggling, n_non_toggling = (
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) for _ in range(3)
    )
    line_columns = {
        "toggles": _toggles_quote_state(F.col("line"), dialect),
        "n_bytes": F.octet_length("line"),
        "arrival": row_index,
    }
    n_before = F.when(F.col("toggles"), n_toggling).otherwise(
        F.col("arrival") - n_non_toggling
    )
    return lines.withColumns(line_columns).withColumn("n_before", n_before)


def _toggles_quote_state(line: Column, dialect: Dialect) -> Column:
    """Return whether a line opens or closes a multiline field. A lone mid-field quote, such as an inch sign, does not."""
    quote = re.escape(dialect.quote)
    separator = re.escape(dialect.separator)
    without_quotes = F.replace(line, F.lit(dialect.quote))
    n_quotes = (F.octet_length(line) - F.octet_length(without_quotes)) / len(
        dialect.quote.encode()
    )
    n_literal_quotes = F.regexp_count(
        line, F.lit(rf"(?<=[^{quote}{separator}]){quote}(?=[^{quote}{separator}\r])")
    )
    return (n_quotes % 2 == 1) & (n_literal_quotes % 2 == 0)


def _add_file_positions(lines: DataFrame) -> DataFrame:
    """Convert per-partition counts into a per-file ``line_number`` and count of preceding quote toggles."""
    preceding_splits = (
        Window.partitionBy("uri")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_if("toggles").alias("n_toggling"),
        F.min("arrival").alias("arrival"),
        F.min("n_before").alias("n_before"),
        F.max(F.col("n_before") + F.col("toggles").cast("int")).alias("n_after"),
    )
    shifts = {
        "line_shift": F.coalesce(F.sum("n_lines").over(preceding_splits), F.lit(0))
        + 1
        - F.col("arrival"),
        "toggle_shift": F.coalesce(F.sum("n_toggling").over(preceding_splits), F.lit(0))
        - F.col("n_before"),
    }
    n_miscounted = F.count_if(
        F.col("n_after") - F.col("n_before") != F.col("n_toggling")
    )
    metrics = F.array(
        F.coalesce(F.sum(F.octet_length("uri") + 64), F.lit(0)), n_miscounted
    )
    splits, (n_bytes, n_miscounted) = materialize_with_metric(
        splits.withColumns(shifts), "splits", metrics
    )
    if n_miscounted:
        raise IntegrityError(
            f"the running count of quotes disagrees with their total in {n_miscounted} splits"
        )
    splits = splits.select(*_SPLIT_KEY, *shifts)
    # Without this broadcast every line is shuffled, so the threshold is well above Spark's default.
    splits = (
        F.broadcast(splits)
        if n_bytes <= MAX_BROADCAST_SPLIT_BYTES
        else splits.hint("merge")
    )
    return lookup(lines, splits, _SPLIT_KEY).withColumns(
        {
            "line_number": F.col("arrival") + F.col("line_shift"),
            "n_before": F.col("n_before") + F.col("toggle_shift"),
        }
    )

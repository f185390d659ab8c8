"""Match the column names in a CSV header against a declared layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.layouts import Layout


def resolve_field_names(headings: Column, layout: Layout) -> Column:
    """Map CSV headings to the layout's field names, leaving unmapped headings unchanged."""
    map_args = [
        F.lit(text)
        for field in layout.fields
        if field.heading
        for text in (field.heading, field.name)
    ]
    if not map_args:
        return headings
    heading_to_name = F.create_map(*map_args)
    return F.transform(
        headings,
        lambda heading: F.coalesce(F.try_element_at(heading_to_name, heading), heading),
    )


def matches_layout(names: Column, layout: Layout) -> Column:
    """Check that ``names`` holds exactly the layout's field names, in any order and without duplicates."""
    return F.sort_array(names) == F.lit(sorted(layout.names))


def header_mismatch_columns(names: Column, layout: Layout) -> list[Column]:
    """Return the ``missing_columns`` and ``unknown_columns`` arrays, each sorted and deduplicated."""
    expected = F.lit(layout.names)
    return [
        F.sort_array(F.array_except(expected, names)).alias("missing_columns"),
        F.sort_array(F.array_except(names, expected)).alias("unknown_columns"),
    ]


def field_positions(names: Column, layout: Layout) -> Column:
    """Return a struct with the zero-based index of each field's first occurrence in ``names``, or -1 if missing."""
    positions = [
        (F.array_position(names, name) - 1).cast("int") for name in layout.names
    ]
    return F.struct(
        *[position.alias(name) for position, name in zip(positions, layout.names)]
    )


def named_fields(layout: Layout) -> list[Column]:
    """Return one string column per field by indexing ``fields`` with ``positions``. Missing fields are null."""
    return [F.get("fields", f"positions.{name}").alias(name) for name in layout.names]


def select_valid_rows(
    records: DataFrame, layout: Layout, *metadata_cols: str
) -> DataFrame:
    """Select the records whose ``problem`` is null. Empty fields become null; values are not trimmed or cast."""
    valid_rows = records.filter(F.col("problem").isNull()).select(
        "source_file", *metadata_cols, *layout.names
    )
    return valid_rows.replace("", None, layout.names)

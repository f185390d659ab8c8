"""Convert strings to typed values. Formats are validated before casting, so invalid values become null."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import (
    WHITE_SPACE,
    is_blank,
    matches,
    null_if_empty,
    squeeze,
)
from spendlake.layouts import AMOUNT, Dialect, Field, FieldKind

# Date formats used in the extracts, each mapped to its validation regex. Years are limited to 1900-2099.
DATE_FORMATS = {
    "d/M/yyyy": r"\d{1,2}/\d{1,2}/(?:19|20)\d{2}",
    "yyyy-MM-dd": r"(?:19|20)\d{2}-\d{2}-\d{2}",
}


def to_amount(text: Column, dialect: Dialect = Dialect()) -> Column:
    """Parse an amount like ``-1.234,5`` as an exact decimal. Other formats, such as ``1234.56``, yield null."""
    group_pattern = re.escape(dialect.group_mark)
    decimal_pattern = re.escape(dialect.decimal_mark)
    number = _extract_if_matches(
        text,
        rf"-?(?:\d++|\d{{1,3}}(?:{group_pattern}\d{{3}})++)(?:{decimal_pattern}\d{{1,2}})?",
    )
    ungrouped = F.replace(number, F.lit(dialect.group_mark))
    return F.replace(ungrouped, F.lit(dialect.decimal_mark), F.lit(".")).try_cast(
        AMOUNT
    )


def to_date(text: Column, formats: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse a valid calendar date using the first matching format."""
    return F.coalesce(
        *[
            F.try_to_date(_extract_if_matches(text, pattern), fmt)
            for fmt, pattern in formats.items()
        ]
    )


def to_year(text: Column) -> Column:
    """Parse exactly four digits as a year."""
    return _extract_if_matches(text, r"\d{4}").try_cast("int")


def to_code(text: Column, width: Column | int) -> Column:
    """Strip punctuation from a numeric code and zero-pad it to ``width``. Longer codes are nulled, never truncated."""
    digits = F.regexp_replace(text, f"[-./{WHITE_SPACE}]", "")

    def zero_pad(code: Column) -> Column:
        return F.when(
            matches(code, r"\d++") & (F.octet_length(code) <= width),
            F.lpad(code, F.lit(width), "0"),
        )

    # Most codes have no punctuation, so try the raw text first to skip regexp_replace.
    return F.coalesce(zero_pad(text), zero_pad(digits))


def convert_fields(
    fields: Sequence[Field], kind: FieldKind, dialect: Dialect = Dialect()
) -> Column:
    """Convert string columns of the same field kind into an array of typed values, preserving order.

    Using one expression per kind rather than per field keeps the generated code for wide records below the
    JVM's size limit for compilation.
    """
    raw_values = F.array(*[field.name for field in fields])
    match kind:
        case FieldKind.CODE:
            return F.zip_with(
                raw_values, F.lit([field.width for field in fields]), to_code
            )
        case FieldKind.YEAR:
            return F.transform(raw_values, to_year)
        case FieldKind.DATE:
            return F.transform(raw_values, lambda text: to_date(text))
        case FieldKind.AMOUNT:
            return F.transform(raw_values, lambda text: to_amount(text, dialect))
        case FieldKind.TEXT:
            return F.transform(F.transform(raw_values, squeeze), null_if_empty)


def conversion_status(text: Column, value: Column) -> Column:
    """Return ``ok`` if ``text`` was converted to a non-null value, otherwise ``blank`` or ``invalid``."""
    return (
        F.when(value.isNotNull(), "ok")
        .when(is_blank(text), "blank")
        .otherwise("invalid")
    )


def _extract_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise null."""
    padding = f"[{WHITE_SPACE}]*+"
    return F.get(
        F.regexp_extract_all(text, F.lit(rf"\A{padding}({pattern}){padding}\z"), 1), 0
    )

"""Split CSV text into arrays of fields.

Spark's CSV reader binds columns by position and discards each record's source line. Parsing into arrays lets
a single scan handle files with any column order, count each record's fields and keep its raw text. The regexes
use possessive quantifiers, so fields of any length are matched in linear time and constant stack space.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.text import matches
from spendlake.layouts import Dialect


def is_blank_line(line: Column) -> Column:
    """Check whether a line is empty or only spaces and tabs. The comparison short-circuits the regex for most lines."""
    return (line < "!") & matches(line, r"[ \t]*+")


def split_records(text: Column, dialect: Dialect) -> Column:
    """Split text into non-empty records. LF and CRLF terminate a record only outside quotes."""
    quote = re.escape(dialect.quote)
    record_pattern = rf"(?:[^{quote}\r\n]++|{quote}[^{quote}]*+{quote}?|\r(?!\n))++"
    return F.regexp_extract_all(text, F.lit(record_pattern), 0)


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into field values, stripping enclosing quotes and unescaping doubled quotes."""
    quote = re.escape(dialect.quote)
    separator = re.escape(dialect.separator)
    field_pattern = f"((?:{quote}[^{quote}]*+{quote})++|[^{separator}]*+){separator}"
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(dialect.separator)), F.lit(field_pattern), 1
    )

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit(dialect.quote * 2), F.lit(dialect.quote))
        return F.when(field.startswith(dialect.quote), unescaped).otherwise(field)

    return F.when(
        record.contains(dialect.quote), F.transform(fields, unquote)
    ).otherwise(F.split(record, separator))

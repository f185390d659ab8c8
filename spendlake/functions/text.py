"""Cleaning and normalization of free text."""

from __future__ import annotations

import operator
import re
import unicodedata
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters in the extracts: space, tab, CR, LF and no-break space.
WHITE_SPACE = " \t\r\n\N{NO-BREAK SPACE}"

# The accented Latin letters and their combining marks all lie below this code point.
_LATIN_CODE_POINT_LIMIT = 0x2200


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex. Unlike ``$``, this allows no trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | matches(text, f"[{WHITE_SPACE}]*+")


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def squeeze(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    # A substring search is much cheaper than the regex, and most values need no change.
    needs_cleanup = reduce(
        operator.or_,
        [text.contains(substring) for substring in ("  ", *WHITE_SPACE.lstrip(" "))],
    )
    return F.trim(
        F.when(
            needs_cleanup, F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")
        ).otherwise(text)
    )


def clean_text(text: Column) -> Column:
    """Normalize whitespace and convert blanks to null. Preserves case and accents, and does not truncate."""
    return F.nullif(squeeze(text), F.lit(""))


def fold(text: Column) -> Column:
    """Normalize text to unaccented uppercase words, so that spelling variants of a name compare equal."""
    return F.array_join(
        F.regexp_extract_all(_unaccented_upper(text), F.lit("[A-Z0-9]++"), 0), " "
    )


def words(text: Column, min_length: int = 3) -> Column:
    """Tokenize text into normalized words in order, dropping numbers and short words. Null yields an empty array."""
    return F.regexp_extract_all(
        _unaccented_upper(F.coalesce(text, F.lit(""))),
        F.lit(f"[A-Z]{{{min_length},}}+"),
        0,
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text in ascending order."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))
    )


def _unaccented_upper(text: Column) -> Column:
    return F.translate(text, *_build_translation_table())


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map accented or lowercase Latin letters to A-Z and drop combining marks."""
    characters = [chr(code) for code in range(_LATIN_CODE_POINT_LIMIT)]
    bases = {char: unicodedata.normalize("NFD", char)[0].upper() for char in characters}
    letters = {
        char: base
        for char, base in bases.items()
        if base != char and re.fullmatch("[A-Z]", base)
    }
    combining_marks = [
        char
        for char in characters
        if unicodedata.name(char, "").startswith("COMBINING")
    ]
    return "".join([*letters, *combining_marks]), "".join(letters.values())

"""Column expressions for natural keys and the surrogate keys derived from them."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_LENGTH = 32


def all_not_null(key_columns: Sequence[str]) -> Column:
    """Check whether all key columns are non-null."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in key_columns])


def stable_id(key_columns: Sequence[str]) -> Column:
    """Return a deterministic, shuffle-free surrogate key: the first 128 bits of the key's SHA-256, in hex.

    Each part is length-prefixed and nulls use a dedicated marker, so distinct keys never serialize to
    the same string.
    """
    parts = [F.col(name).cast("string") for name in key_columns]
    encoded_parts = [
        F.coalesce(F.concat(F.length(part), F.lit(":"), part), F.lit("-"))
        for part in parts
    ]
    return F.substring(F.sha2(F.concat(*encoded_parts), 256), 1, ID_LENGTH)


def hash_bucket(key_columns: Sequence[str], n_buckets: int) -> Column:
    """Hash the key to a deterministic bucket number from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(n_buckets)).cast("int")


def row_hash(*columns: Column | str) -> Column:
    """Return a 64-bit hash for comparing rows without shuffling them in full.

    Unlike plain ``xxhash64``, it accounts for which columns are null.
    """
    return F.xxhash64(*columns, *map(F.isnull, columns))

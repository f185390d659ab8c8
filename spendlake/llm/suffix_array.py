"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

The triples at positions 1 and 2 modulo 3 are sorted and given lexicographic names, the suffixes of those names
are sorted recursively, and the remaining suffixes are merged in. Any two suffixes can then be compared by at most
two symbols and one rank. ``suffix_array`` runs in memory on a shard that fits in one task; ``suffix_ranks`` is
the distributed, shuffle-based version for input of any size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.arrays import run_start_mask
from spendlake.operators.joins import lookup
from spendlake.operators.ordering import with_row_number
from spendlake.runtime import materialize

NAME_BITS = 21
MAX_SYMBOLS = 3_000_000
SUFFIX_KEY = ["string", "position"]
_TRIPLE = ["symbol", "second", "third"]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, for up to ``MAX_SYMBOLS`` positive 64-bit symbols."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"three names of {size} symbols would not fit 64 bits")
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    # The first half of the sample must end in a padded triple, so suffix comparisons never cross into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    pairs = padded[:-1] << NAME_BITS | padded[1:]
    triples = pairs[sample] << NAME_BITS | padded[sample + 2]
    order = np.argsort(triples)
    is_new_triple = run_start_mask(triples[order])
    if not is_new_triple.all():
        names = np.empty_like(order)
        names[order] = np.cumsum(is_new_triple)
        order = suffix_array(names)
    sample = sample[order]
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    one_symbol_keys = padded[:size] << NAME_BITS | ranks[1:-2]
    two_symbol_keys = pairs[:size] << NAME_BITS | ranks[2:-1]
    non_sample = 3 * np.argsort(one_symbol_keys[::3])
    sample = sample[sample < size]
    is_mod1 = sample % 3 == 1
    n_preceding = np.searchsorted(
        one_symbol_keys[sample[is_mod1]], one_symbol_keys[non_sample]
    )
    n_preceding += np.searchsorted(
        two_symbol_keys[sample[~is_mod1]], two_symbol_keys[non_sample]
    )
    merged = np.full(size, -1)
    merged[n_preceding + np.arange(len(non_sample))] = non_sample
    merged[merged < 0] = sample
    return merged


def suffix_ranks(symbols: DataFrame, depth: int, stride: int = 1) -> DataFrame:
    """Rank the suffixes of many short strings, given as rows of ``string``, ``position`` and a positive ``symbol``.

    ``rank`` orders suffixes by their first ``depth`` symbols, which bounds the recursion depth. Each recursion
    level keeps the original positions, with consecutive symbols ``stride`` positions apart.
    """
    if stride >= depth:
        return symbols.select(*SUFFIX_KEY, F.col("symbol").alias("rank"))
    window_spec = Window.partitionBy("string", F.col("position") % stride).orderBy(
        "position"
    )
    residue = F.col("residue")
    triples = symbols.select(
        *SUFFIX_KEY,
        "symbol",
        F.lead("symbol", 1, 0).over(window_spec).alias("second"),
        F.lead("symbol", 2, 0).over(window_spec).alias("third"),
        (F.floor(F.col("position") / stride) % 3).alias("residue"),
    )
    triples = materialize(triples, "triples")
    sample = triples.filter(residue != 0)
    names = with_row_number(sample.select(*_TRIPLE).distinct(), [], _TRIPLE, "name")
    reduced_symbols = lookup(sample, names, _TRIPLE).select(
        *SUFFIX_KEY, F.col("name").alias("symbol")
    )
    ranked = triples.join(
        suffix_ranks(reduced_symbols, depth, 3 * stride), SUFFIX_KEY, "left"
    ).withColumns(
        {
            "next": F.lead("rank", 1, 0).over(window_spec),
            "after": F.lead("rank", 2, 0).over(window_spec),
        }
    )

    # No single sort key orders all three residues, but each pair has one. By inclusion-exclusion, a suffix's rank is
    # the sum of its row numbers in its two pairwise lists, minus its row number within its own residue.
    sort_keys = {
        (1, 2): ["rank"],
        (0, 1): ["symbol", "next"],
        (0, 2): ["symbol", "second", "after"],
    }
    sort_keys |= {(0,): sort_keys[0, 1], (1,): ["rank"], (2,): ["rank"]}
    entries = [
        F.struct(
            residue.isin(*residues).alias("listed"),
            F.lit(list_id).alias("list"),
            F.array(*key).alias("key"),
            F.lit(1 if len(residues) == 2 else -1).alias("sign"),
        )
        for list_id, (residues, key) in enumerate(sort_keys.items())
    ]
    list_entries = materialize(
        ranked.select(*SUFFIX_KEY, F.inline(F.array(*entries))).filter("listed"),
        "lists",
    )
    numbered_entries = with_row_number(
        list_entries, ["list"], ["key", *SUFFIX_KEY], "place"
    )
    return numbered_entries.groupBy(*SUFFIX_KEY).agg(
        F.sum(F.col("sign") * F.col("place")).alias("rank")
    )

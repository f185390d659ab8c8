"""Match URLs against allowlists and blocklists with an equi-join on hash prefixes.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These candidates are joined
to the rules on the first bytes of their SHA-256 digests; the full digest confirms a match, and the longest rule
takes precedence. The rules table can be any size: it is only broadcast when Spark estimates it is small enough.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.llm.frames import unique_column_name

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for each row's ``url``, overwriting columns with those names.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    when its path is a prefix of the URL's. A null path matches any path, and a rule without a host or verdict is
    ignored. Among rules of equal length, block takes precedence over allow. An unmatched URL gets a null ``rule``
    and the ``default`` verdict, as does a URL that is null or lacks ``://``, whose host and path are empty.
    Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull()).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    host_depths, path_lengths = rules.agg(
        F.collect_set(F.size(_host_labels())), F.collect_set(F.length("path"))
    ).first()
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )

    # Truncate URLs to the longest host and path any rule can match, so a large site deduplicates to a few rows before any shuffle.
    site_key = F.struct(
        _host_suffix(F.lit(max(host_depths, default=0))),
        _path_prefix(F.lit(max(path_lengths, default=0))),
    )
    candidates = (
        parsed.select(site_key.alias("site"))
        .distinct()
        .select(
            "site",
            "site.*",
            F.explode(F.lit(host_depths).cast("array<int>")).alias("depth"),
        )
        .select("*", F.explode(F.lit(path_lengths).cast("array<int>")).alias("length"))
        .filter(
            (F.col("depth") <= F.size(_host_labels()))
            & (F.col("length") <= F.length("path"))
        )
        .select("site", _host_suffix(F.col("depth")), _path_prefix(F.col("length")))
    )
    rule_text = F.concat("host", "path")
    digest = F.sha2(F.concat_ws("#", "host", "path"), 256)
    hash_prefix = (
        F.conv(F.substring(digest, 1, 2 * prefix_bytes), 16, -10)
        .cast("long")
        .alias("short")
    )
    precedence = F.struct(
        F.length(rule_text).alias("length"), "verdict", rule_text.alias("rule")
    )
    best_matches = (
        candidates.select("site", "host", "path", hash_prefix)
        .join(
            rules.select(hash_prefix, digest.alias("digest"), precedence.alias("best")),
            "short",
        )
        .filter(digest == F.col("digest"))
        .groupBy("site")
        .agg(F.max("best").alias("best"))
    )

    match_col = unique_column_name(parsed)
    rule_match = F.col(match_col)
    return (
        parsed.join(
            best_matches.select(F.struct("*").alias(match_col)),
            site_key == rule_match["site"],
            "left",
        )
        .withColumns(
            {
                "rule": rule_match["best"]["rule"],
                "verdict": F.coalesce(rule_match["best"]["verdict"], F.lit(default)),
            }
        )
        .drop(match_col)
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_labels() -> Column:
    return F.split("host", r"\.")


def _host_suffix(depth: Column) -> Column:
    return F.call_function("substring_index", F.col("host"), F.lit("."), -depth).alias(
        "host"
    )


def _path_prefix(length: Column) -> Column:
    return F.left("path", length).alias("path")
